"""A table of the terms in each product's description, kept current from the change stream.

Streaming state remembers the last change per id. Ids share ``ID_GROUPS`` pieces
of state, and each micro-batch touches only the pieces of the ids in it. When an
id's description changes, the terms that it has now and those that it lost are
stored with the change's log position. Each stored entry stays true whatever
arrives later: of two entries for one term and id, the newer one decides. A
stream that starts over, or a second one beside it, therefore leaves the same
table. Files are sorted by term, so a search reads only the row groups that can
hold its terms.

For many ids, keep the state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cdcflow.functions.operations import ROW_OPS
from cdcflow.functions.text import analyze_text, usable_terms
from cdcflow.operators.batch_store import BatchStore, writer_of
from cdcflow.operators.envelope import decode_changes, valid_changes
from cdcflow.plans.catalog import PRODUCTS, stream_path
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE, tokens
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes_stream
from cdcflow.streaming.table_sync import run_available

CHANGE = "id string, lsn bigint, description string"
LAST_CHANGES = "ids array<string>, lsns array<bigint>, descriptions array<string>"
REPLACED = f"{CHANGE}, before string"
# A call of the state function costs milliseconds, whether it serves one id or
# thousands, so a batch of very many ids makes at most this many calls. A
# checkpoint is tied to this number.
ID_GROUPS = 16_384


def last_per_id(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each id's last change per Arrow batch, so that a hot id sends few rows to its task."""
    for rows in batches:
        yield rows.sort_values("lsn").drop_duplicates("id", keep="last")


def replace_descriptions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The new last change of each id of a group that has a newer one in the batch, with the description that it replaces."""
    known = {i: (lsn, text) for i, lsn, text in zip(*state.get)} if state.exists else {}
    newer = {}
    for rows in batches:
        ids, texts = ([v if isinstance(v, str) else None for v in rows[c]] for c in ("id", "description"))
        for i, lsn, text in zip(ids, rows["lsn"].tolist(), texts):
            last = newer.get(i) or known.get(i)
            if last is None or lsn > last[0]:
                newer[i] = (lsn, text)
    if newer:
        replaced = [(i, lsn, text, known[i][1] if i in known else None) for i, (lsn, text) in newer.items()]
        known |= newer
        state.update((list(known), [lsn for lsn, _ in known.values()], [text for _, text in known.values()]))
        yield pd.DataFrame(replaced, columns=["id", "lsn", "description", "before"])


def replaced_descriptions(records: DataFrame) -> DataFrame:
    """Per micro-batch and id, the new description and the one before. A truncate comes as a row without id."""
    changes = valid_changes(decode_changes(records.where(F.col("value").isNotNull()), PRODUCTS), (*ROW_OPS, "t"))
    text = F.when(F.col("op") != F.lit("d"), F.col("description")).alias("description")
    last = changes.select("id", "lsn", text).mapInPandas(last_per_id, CHANGE)
    groups = last.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))).groupBy("group")
    return groups.applyInPandasWithState(replace_descriptions, REPLACED, LAST_CHANGES, "update", GroupStateTimeout.NoTimeout)


def term_store(spark: SparkSession, out: str) -> BatchStore:
    """Entries (``term``, ``id``, ``lsn``, ``present``); the last truncate is the entry without a term."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("term", "id").agg(F.max("lsn").alias("lsn"), F.max_by("present", "lsn").alias("present"))

    return BatchStore(spark, f"{out}/terms", "term string, id string, lsn bigint, present boolean", fold, ("term", "id"))


def store_terms(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store the terms that the descriptions of one micro-batch gained, kept or lost."""
    rows = batch.persist()
    try:
        none = F.array().cast("array<string>")
        now, before = [F.coalesce(F.array_distinct(analyze_text(F.col(c))), none) for c in ("description", "before")]
        of_ids = rows.where(F.col("id").isNotNull()).select("id", "lsn", now.alias("now"), F.array_except(before, now).alias("lost"))
        held = of_ids.select(F.explode("now").alias("term"), "id", "lsn", F.lit(True).alias("present"))
        lost = of_ids.select(F.explode("lost").alias("term"), "id", "lsn", F.lit(False).alias("present"))
        truncates = rows.where(F.col("id").isNull()).select(F.lit(None).cast("string").alias("term"), "id", "lsn", F.lit(False).alias("present"))
        term_store(batch.sparkSession, out).write(held.unionByName(lost).unionByName(truncates), writer_of(batch), batch_id)
    finally:
        rows.unpersist()


def run_term_table(spark: SparkSession, source: str, out: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Bring the term table under ``out`` up to every change available now, then stop."""
    prepare(spark)
    records = read_changes_stream(spark, source, [PRODUCTS.topic], None, max_files_per_trigger)
    run_available(replaced_descriptions(records), lambda df, n: store_terms(df, n, out), checkpoint or f"{out}/_checkpoint")


def current_terms(spark: SparkSession, out: str, terms: Sequence[str | None] | None = None) -> DataFrame:
    """(``term``, ``id``) of current descriptions: all of them, or only the entries of ``terms``, the others unread."""
    entries = term_store(spark, out).table()
    truncated_at = entries.where(F.col("term").isNull()).agg(F.max("lsn")).first()[0]
    wanted = F.col("term").isNotNull() if terms is None else F.col("term").isin(usable_terms(terms))
    live = entries.where(wanted).where("present")
    if truncated_at is not None:
        live = live.where(F.col("lsn") > F.lit(truncated_at))
    return live.select("term", "id")


def ids_with_any_term(spark: SparkSession, out: str, terms: Sequence[str | None]) -> DataFrame:
    """Ids of the products whose description holds any of ``terms``, answered from the term table alone."""
    return current_terms(spark, out, terms).select("id").distinct()


def term_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The term table once all records of the change stream are applied: one row per product and distinct term."""
    out = run_dir(spark, "term_index_stream")
    run_term_table(spark, stream_path(folder, "change_records"), out)
    return current_terms(spark, out)


TERM_TABLE_SQL = CURRENT_PRODUCTS_CTE + f"""
SELECT DISTINCT unnest({tokens("description")}) AS term, id FROM cur"""
