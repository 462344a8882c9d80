"""The search index as a folder of Parquet batches.

Each write lands in its own ``batch=<id>`` folder, in overwrite mode, so
writing the same batch again replaces its own output and nothing else. A
batch holds one row per id it touched: the id's last change in that batch
turned into a document, deletes kept as ``is_deleted`` rows and truncates as
markers with a null id. Reading folds all batches again by ``lsn``, so an
older change replayed in a later batch can never revive a deleted id, and
the cost of a write is the size of the batch, not of the index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.documents import document_fields
from cdcflow.operators.envelope import distinct_changes
from cdcflow.operators.state import fold_changes

STORED_SCHEMA = (
    "source_table string, id string, op string, lsn bigint, is_deleted boolean, "
    "description string, value double, timestamp string, derived double"
)
DOC_COLUMNS = ["description", "value", "timestamp", "derived"]
BASE_BATCH = -1  # what a stream continues on; streams number their own batches from 0


def stored_rows(folded: DataFrame) -> DataFrame:
    """Folded changes (``source_table, id, op, lsn, description, value, timestamp_us``)
    as stored index rows. Deletes and truncate markers carry no fields."""
    live = F.col("op").isin("r", "c", "u")
    fields = document_fields(F.col("description"), F.col("value"), F.col("timestamp_us"))
    return folded.select(
        "source_table",
        "id",
        "op",
        "lsn",
        (F.col("op") == F.lit("d")).alias("is_deleted"),
        *[F.when(live, c).alias(n) for c, n in zip(fields, DOC_COLUMNS, strict=True)],
    )


def write_batch(rows: DataFrame, index_path: str, batch_id: int, mode: str = "overwrite") -> None:
    """Write one batch of stored rows to ``<index_path>/batch=<id>``.

    The index folder belongs to its sink: writing a batch id again replaces
    that batch's own earlier output and nothing else.
    """
    rows.write.mode(mode).parquet(f"{index_path.rstrip('/')}/batch={int(batch_id)}")


def stored_versions(spark: SparkSession, index_path: str) -> DataFrame:
    """Every stored row of every committed batch."""
    return spark.read.schema(STORED_SCHEMA + ", batch bigint").parquet(index_path)


def current_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Live documents: per id the highest-lsn stored row, truncates and deletes applied."""
    live = fold_changes(stored_versions(spark, index_path), DOC_COLUMNS, keys=["id"], materialize=False)
    return live.select("id", F.lit(False).alias("is_deleted"), *DOC_COLUMNS)


def compact_index(spark: SparkSession, index_path: str, out_path: str) -> None:
    """Rewrite a batched index as one folded batch in a new folder ``out_path``.

    Deletes and truncate markers are kept, and the result is ``BASE_BATCH``, so
    a stream may go on writing on top of it, with its old progress or afresh. Reading the compacted index
    gives the same documents as reading the original.
    """
    versions = stored_versions(spark, index_path)
    folded = fold_changes(
        versions, ["source_table", "is_deleted", *DOC_COLUMNS], keys=["id"], keep_deletes=True, keep_truncates=True, materialize=False
    )
    stored = folded.select("source_table", "id", "op", "lsn", "is_deleted", *DOC_COLUMNS)
    write_batch(stored, out_path, BASE_BATCH, mode="errorifexists")


def earlier_rows(spark: SparkSession, columns: str, seqs: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The ``columns`` (DDL) of rows that batches before ``batch_id`` wrote, within the range of ``seqs``."""
    low, high = seqs.agg(F.min("seq"), F.max("seq")).first()
    stored = spark.read.schema(f"{columns}, batch bigint").parquet(path)
    return stored.where(F.col("seq").between(low, high) & (F.col("batch") < batch_id)).drop("batch")


def write_once(rows: DataFrame, seqs: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write a batch's rows to ``<path>/batch=<id>``, except those whose ``keys`` an earlier batch wrote.

    Batches arrive roughly in the order of ``seq`` (one of the keys), so of the
    earlier ones only the row groups within the range of ``seqs``, the changes
    that this batch saw, are read. Writing a batch again replaces its own rows.
    """
    if batch_id > 0:
        columns = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        earlier = earlier_rows(rows.sparkSession, columns, seqs, path, batch_id)
        rows = rows.join(earlier.select(*keys), list(keys), "left_anti")
    write_batch(rows, path, batch_id)


def audit_rows(changes: DataFrame) -> DataFrame:
    """One audit row per distinct applied change: ``seq``, ``id``, ``action``
    (``index`` or ``delete``), its commit time and the time the batch was written."""
    return distinct_changes(changes.where(F.col("op").isin(list(ROW_OPS))), ["id", "op", "commit_ms"]).select(
        F.col("lsn").alias("seq"),
        "id",
        F.when(F.col("op") == F.lit("d"), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        F.timestamp_millis("commit_ms").alias("commit_ts"),
        F.current_timestamp().alias("written_at"),
    )


def sync_lag(spark: SparkSession, out: str) -> DataFrame:
    """Per synced batch: changes applied and the commit-to-index delay in ms
    (smallest, median, largest), from the audit rows under ``out``."""
    audit = spark.read.parquet(f"{out}/audit")
    delay = F.unix_millis("written_at") - F.unix_millis("commit_ts")
    return audit.groupBy("batch").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min(delay).alias("min_delay_ms"),
        F.percentile_approx(delay, 0.5, 10000).alias("p50_delay_ms"),
        F.max(delay).alias("max_delay_ms"),
    )
