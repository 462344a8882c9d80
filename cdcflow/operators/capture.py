"""Capture changes from table versions and publish them as change records.

Capture compares two full versions of a keyed table with one full outer
join on the key, so it reports the net change between versions (not the
steps in between). Publishing writes keyed JSON envelopes, each delete
followed by its tombstone in the same topic partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.time import ntz_to_micros


def version_rows(table: DataFrame, key: str) -> DataFrame:
    """One row per key: exact repeated rows (retried export chunks) count once.

    Rows are hash-partitioned by the key, then made distinct within each
    partition: the distinct needs no second shuffle (it groups on a superset
    of the key) and a later join on the key reuses the same partitioning.
    """
    return table.repartition(key).distinct()


def snapshot_changes(table: DataFrame, key: str, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Snapshot reads: one ``r`` change per row of a table version."""
    return version_rows(table, key).select(
        F.lit("r").alias("op"), F.lit(table_name).alias("source_table"), key, *columns
    )


def capture_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Net changes from ``old`` to ``new``: ``c`` only in new, ``d`` only in old,
    ``u`` in both with any column different (null equals null, NaN equals NaN).

    Output: ``op``, key, ``before_<c>`` and ``after_<c>`` for each column.
    """
    o = version_rows(old, key).select(key, F.lit(True).alias("_in_old"), *[F.col(c).alias("before_" + c) for c in columns])
    n = version_rows(new, key).select(key, F.lit(True).alias("_in_new"), *[F.col(c).alias("after_" + c) for c in columns])
    both = o.join(n, key, "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col("before_" + c).eqNullSafe(F.col("after_" + c))
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    return both.select(
        op.alias("op"), key, *["before_" + c for c in columns], *["after_" + c for c in columns]
    ).where(F.col("op").isNotNull())


def update_rows(
    table: DataFrame, key: str, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """``UPDATE table SET col = expr [WHERE p]`` as update changes.

    One ``u`` row per affected row (a null predicate counts as false), with
    the unchanged columns and ``before_<col>``/``after_<col>`` for each
    assigned column.
    """
    rows = version_rows(table, key)
    if where is not None:
        rows = rows.where(F.coalesce(where, F.lit(False)))
    unchanged = [c for c in rows.columns if c not in assignments and c != key]
    return rows.select(
        F.lit("u").alias("op"),
        key,
        *unchanged,
        *[F.col(c).alias("before_" + c) for c in assignments],
        *[expr.alias("after_" + c) for c, expr in assignments.items()],
    )


def apply_changes(old: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Apply net changes to a table version: ``c`` inserts and ``u`` replaces the row
    with the after image, ``d`` removes it."""
    o = version_rows(old, key).select(key, *[F.col(c).alias("_old_" + c) for c in columns])
    ch = changes.select(key, "op", *["after_" + c for c in columns])
    both = o.join(ch, key, "full_outer")
    replaced = F.col("op").isin("c", "u")
    return both.where(F.col("op").isNull() | (F.col("op") != F.lit("d"))).select(
        key, *[F.when(replaced, F.col("after_" + c)).otherwise(F.col("_old_" + c)).alias(c) for c in columns]
    )


def _image(key: str, prefix: str, columns: Sequence[str], ts_columns: Sequence[str]) -> Column:
    fields = [F.col(key).alias(key)]
    for c in columns:
        col = F.col(prefix + c)
        fields.append((ntz_to_micros(col) if c in ts_columns else col).alias(c))
    return F.struct(*fields)


def publish_changes(
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    topic: str,
    schema: str,
    table: str,
    num_partitions: int,
    ts_columns: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Change rows (``op``, key, ``before_*``, ``after_*``) as topic records.

    Output columns: ``topic``, ``key`` (``{"id": ...}``), ``value`` (the JSON
    envelope, explicit nulls kept; null for a tombstone), ``tombstone``,
    ``partition``, ``offset`` and ``timestamp``. Records of one key share a partition, and a
    delete's tombstone takes the next offset after it. Row times of
    ``ts_columns`` are written as epoch microseconds; non-finite doubles are
    written as the JSON strings ``"NaN"``, ``"Infinity"`` and ``"-Infinity"``.
    """
    envelope = F.struct(
        F.struct(
            F.col("op").alias("op"),
            F.struct(F.lit(schema).alias("schema"), F.lit(table).alias("table")).alias("source"),
            F.when(F.col("op") != F.lit("c"), _image(key, "before_", columns, ts_columns)).alias("before"),
            F.when(F.col("op") != F.lit("d"), _image(key, "after_", columns, ts_columns)).alias("after"),
        ).alias("payload")
    )
    value = F.to_json(envelope, {"ignoreNullFields": "false"})
    record = F.struct(value.alias("value"), F.lit(False).alias("tombstone"))
    tomb = F.struct(F.lit(None).cast("string").alias("value"), F.lit(True).alias("tombstone"))
    keyed = changes.select(F.to_json(F.struct(F.col(key).alias(key))).alias("key"), "op", record.alias("_rec"), tomb.alias("_tomb"))
    keyed = keyed.repartition(num_partitions, "key")
    exploded = keyed.select(
        "key",
        F.explode(F.when(F.col("op") == F.lit("d"), F.array("_rec", "_tomb")).otherwise(F.array("_rec"))).alias("r"),
    )
    # Offsets are consecutive within a partition, in the order rows are produced,
    # so each tombstone gets its delete's offset plus one.
    return exploded.select(
        F.lit(topic).alias("topic"),
        "key",
        F.col("r.value").alias("value"),
        F.col("r.tombstone").alias("tombstone"),
        F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
