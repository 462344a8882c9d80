"""Keyed state from change logs: last change per key, upserts and deletes by id.

The fold is a keyed aggregate, ``max_by(struct(...), lsn)``. It combines
partially before the shuffle, so a hot id that holds a large share of the log
is reduced to one row per map task before anything moves. Truncates are
applied after the fold: an id's winner survives only when it is newer than
the last truncate, which is the same as voiding the older changes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.joins import has_at_most
from cdcflow.session import work_root

# Bound on distinct truncated tables for broadcasting their truncate markers.
MAX_TRUNCATED_TABLES = 100_000


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Per key, the columns of the change with the highest ``order``.

    Insensitive to input order, repeats and batching: it is a max.
    """
    carried = [c for c in dict.fromkeys([order, *columns]) if c not in keys]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*carried), F.col(order)).alias("_last"))
        .select(*keys, *[F.col("_last." + c).alias(c) for c in carried])
    )


def fold_changes(
    changes: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("source_table", "id"),
    order: str = "lsn",
    keep_deletes: bool = False,
    keep_truncates: bool = False,
    materialize: bool = True,
    is_delete: Column | None = None,
) -> DataFrame:
    """Current rows of a change log: per key the last change wins, deletes and
    truncates applied.

    ``changes`` holds valid changes with ``op`` in r, c, u, d or t; a truncate
    (``t``) has a null id and voids every change with a lower ``order``: of its
    table if ``keys`` starts with the table, else of all changes. Rows whose last change is a delete are dropped unless
    ``keep_deletes``; they are kept in stored indexes so an older replayed
    change can never revive an id. ``keep_truncates`` also returns each
    table's last truncate as a row with a null id, for storing next to the
    rows it voids. ``materialize`` checkpoints the fold so the input is read
    once; pass False when the input is already a stored table.
    ``is_delete`` decides which changes delete their row (default: op ``d``);
    the result's ``op`` follows it, so a stored index keeps the decision.
    Output: keys, ``op``, ``order``, columns.
    """
    keys = list(keys)
    if len(keys) == 1:
        return _fold_one_table(changes, columns, keys[0], order, keep_deletes, keep_truncates, materialize, is_delete)
    table = keys[0]
    marked = _with_delete_rule(changes.where(F.col("op").isin([*ROW_OPS, "t"])), is_delete)
    carried = ["op", *columns]
    if materialize:
        # One fold computes the rows and (as the groups with a null id) each
        # table's last truncate; it is checkpointed to the shared work folder
        # so both are read from it without decoding the input again.
        work_root(changes.sparkSession)
        folded = latest_per_key(marked, keys, order, carried).checkpoint(eager=True)
        rows = folded.where(F.col("op").isin(list(ROW_OPS)))
        markers = folded.where(F.col("op") == F.lit("t"))
    else:
        # The input is cheap to read again (stored or persisted): the markers
        # come from a filter and a small aggregate beside the fold.
        rows = latest_per_key(marked.where(F.col("op").isin(list(ROW_OPS))), keys, order, carried)
        last_truncate = marked.where(F.col("op") == F.lit("t")).groupBy(table).agg(F.max(order).alias(order))
        fixed = {table: F.col(table), order: F.col(order), "op": F.lit("t")}
        markers = last_truncate.select(
            *[fixed.get(c, F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in rows.columns]
        )
    truncated_at = markers.select(F.col(table).alias("_t_table"), F.col(order).alias("_truncated_at"))
    # One row per table that was ever truncated. The join key is the table, so
    # a shuffle join would put a whole table in one task; the markers are
    # broadcast once a bounded count proves them small.
    if has_at_most(truncated_at, MAX_TRUNCATED_TABLES):
        truncated_at = F.broadcast(truncated_at)
    live = rows.join(truncated_at, rows[table] == truncated_at["_t_table"], "left").where(
        F.col("_truncated_at").isNull() | (F.col(order) > F.col("_truncated_at"))
    )
    if not keep_deletes:
        live = live.where(F.col("op") != F.lit("d"))
    live = live.drop("_t_table", "_truncated_at")
    if keep_truncates:
        live = live.unionByName(markers)
    return live


def _with_delete_rule(changes: DataFrame, is_delete: Column | None) -> DataFrame:
    """Changes whose ``op`` is ``d`` exactly where the rule holds; truncates stay."""
    if is_delete is None:
        return changes
    kept_op = F.when(F.col("op") == F.lit("d"), F.lit("u")).otherwise(F.col("op"))
    return changes.withColumn("op", F.when((F.col("op") != F.lit("t")) & is_delete, F.lit("d")).otherwise(kept_op))


def _fold_one_table(
    changes: DataFrame, columns: Sequence[str], key: str, order: str, keep_deletes: bool, keep_truncates: bool, materialize: bool, is_delete: Column | None
) -> DataFrame:
    """The fold of a single table, whatever table names its changes carry: the last truncate is one number."""
    marked = _with_delete_rule(changes.where(F.col("op").isin([*ROW_OPS, "t"])), is_delete)
    if materialize:
        work_root(changes.sparkSession)
        marked = latest_per_key(marked, [key], order, ["op", *columns]).checkpoint(eager=True)
    truncated_at = marked.where(F.col("op") == F.lit("t")).agg(F.max(order)).first()[0]
    rows = marked.where(F.col("op").isin(list(ROW_OPS)))
    if truncated_at is not None:
        rows = rows.where(F.col(order) > F.lit(truncated_at))
    live = rows if materialize else latest_per_key(rows, [key], order, ["op", *columns])
    if not keep_deletes:
        live = live.where(F.col("op") != F.lit("d"))
    if keep_truncates and truncated_at is not None:
        fixed = {order: F.lit(truncated_at), "op": F.lit("t")}
        marker = changes.sparkSession.range(1).select(*[fixed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in live.schema])
        live = live.unionByName(marker)
    return live


def upsert_documents(
    index: DataFrame,
    changes: DataFrame,
    key: str,
    sent: Sequence[str],
    order: str = "lsn",
    apply_deletes: bool = True,
) -> DataFrame:
    """Apply keyed changes to an existing table with partial-update semantics.

    Per key the last change decides: a delete removes the row; an upsert
    overwrites the ``sent`` columns, explicit nulls included, and keeps the
    target's other columns. A delete anywhere in a key's log removes what the
    target held, so a later create starts those columns as null. Keys new to
    the target are inserted with the other columns null.

    ``changes`` has ``key``, ``op``, ``order`` and the sent columns. The
    changes are folded first, so the join sees one row per key on each side.
    """
    ops = list(ROW_OPS) if apply_deletes else ["r", "c", "u"]
    kept = changes.where(F.col("op").isin(ops))
    last = kept.groupBy(key).agg(
        F.max_by(F.struct(order, "op", *sent), F.col(order)).alias("_last"),
        F.max(F.col("op") == F.lit("d")).alias("_had_delete"),
    )
    last = last.select(
        F.col(key), "_had_delete", *[F.col("_last." + c).alias(c) for c in [order, "op", *sent]]
    )
    target = index.select(key, *[F.col(c).alias("_old_" + c) for c in index.columns if c != key])
    merged = target.join(last, key, "full_outer")
    changed = F.col("op").isNotNull()
    keep_old = ~changed | ~F.col("_had_delete")
    out = merged.where(~changed | (F.col("op") != F.lit("d"))).select(
        F.col(key),
        *[
            F.when(changed, F.col(c)).otherwise(F.col("_old_" + c)).alias(c)
            if c in sent
            else F.when(keep_old, F.col("_old_" + c)).alias(c)
            for c in [c for c in index.columns if c != key]
        ],
        *[F.col(c) for c in sent if c not in index.columns],
    )
    return out


def delete_by_id(index: DataFrame, changes: DataFrame, key: str, order: str = "lsn") -> DataFrame:
    """Remove index rows whose key's last change is a delete; others stay whole."""
    last = latest_per_key(changes.where(F.col("op").isin(list(ROW_OPS))), [key], order, ["op"])
    deleted = last.where(F.col("op") == F.lit("d")).select(key)
    return index.join(deleted, key, "left_anti")
