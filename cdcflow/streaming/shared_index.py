"""One index that two streams fill: live product changes, and full exports that arrive again and again.

Each stream has its own progress and its own documents. A newer export voids
every row of the older ones, as a truncate voids the changes before it, so both
kinds of source fold by the same rule, in any order and any batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.functions.time import ntz_to_micros
from cdcflow.operators.batch_store import BatchStore, writer_of
from cdcflow.operators.documents import document_fields
from cdcflow.operators.envelope import decode_changes, rejected_records, valid_changes
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import PRODUCTS, stream_path
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE, iso
from cdcflow.plans.sync import narrow_decoded
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes_stream
from cdcflow.streaming.table_sync import run_available

EXPORT_SCHEMA = "id string, exported_at timestamp, description string, value double, timestamp timestamp_ntz"
FIELDS = ["description", "value", "timestamp_us"]
STORED = ["source_table", "id", "op", "lsn", *FIELDS]


def shared_store(spark: SparkSession, out: str) -> BatchStore:
    def fold(rows: DataFrame) -> DataFrame:
        return fold_changes(rows, FIELDS, keep_deletes=True, keep_truncates=True, materialize=False).select(*STORED)

    ddl = "source_table string, id string, op string, lsn bigint, description string, value double, timestamp_us bigint"
    return BatchStore(spark, f"{out}/index", ddl, fold)


def add_changes(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of product changes, and its rejected records."""
    records = batch.where(F.col("value").isNotNull())
    decoded = narrow_decoded(decode_changes(records, PRODUCTS).withColumnRenamed("timestamp", "timestamp_us")).persist()
    try:
        writer, store = writer_of(batch), shared_store(batch.sparkSession, out)
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects/changes/writer={writer}/batch={batch_id}")
        changes = valid_changes(decoded, (*ROW_OPS, "t")).withColumn("source_table", F.lit("changes"))
        store.write(store.fold(changes.select(*STORED)), writer, batch_id)
    finally:
        decoded.unpersist()


def add_exports(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of exported rows, ordered by export time; rows without an id are rejected."""
    rows = batch.persist()
    try:
        writer, store = writer_of(batch), shared_store(batch.sparkSession, out)
        rejected = rows.where(F.col("id").isNull()).withColumn("reason", F.lit("missing_id"))
        rejected.write.mode("overwrite").parquet(f"{out}/rejects/exports/writer={writer}/batch={batch_id}")
        exported = rows.where(F.col("id").isNotNull()).select(
            F.lit("exports").alias("source_table"), "id", F.lit("r").alias("op"), F.unix_micros("exported_at").alias("lsn"),
            "description", "value", ntz_to_micros(F.col("timestamp")).alias("timestamp_us"),
        )
        newest = exported.groupBy("source_table").agg((F.max("lsn") - 1).alias("lsn")).withColumn("op", F.lit("t"))
        store.write(store.fold(exported.unionByName(newest, allowMissingColumns=True)), writer, batch_id)
    finally:
        rows.unpersist()


def run_changes(spark: SparkSession, source: str, out: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Add every product change available now, then stop. Without its ``checkpoint`` a run starts over and the index stays right."""
    prepare(spark)
    records = read_changes_stream(spark, source, [PRODUCTS.topic], None, max_files_per_trigger)
    run_available(records, lambda df, n: add_changes(df, n, out), checkpoint or f"{out}/_changes")


def run_exports(spark: SparkSession, source: str, out: str, checkpoint: str | None = None, max_files_per_trigger: int = 1000) -> None:
    """Add every exported row available now, then stop; see ``run_changes``."""
    prepare(spark)
    exports = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    run_available(exports, lambda df, n: add_exports(df, n, out), checkpoint or f"{out}/_exports")


def shared_documents(spark: SparkSession, out: str) -> DataFrame:
    """The documents of both sources; an id that both hold gives two rows."""
    live = shared_store(spark, out).table().where(F.col("op").isin("r", "c", "u"))
    fields = document_fields(F.col("description"), F.col("value"), F.col("timestamp_us"))
    return live.select(F.col("source_table").alias("source"), "id", F.lit(False).alias("is_deleted"), *fields)


def shared_index_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Fill one index from the product changes and from the table exports, each read as a stream; return its documents."""
    out = run_dir(spark, "shared_index_streams")
    run_changes(spark, stream_path(folder, "change_records"), out)
    run_exports(spark, stream_path(folder, "table_exports"), out)
    return shared_documents(spark, out)


SHARED_INDEX_SQL = CURRENT_PRODUCTS_CTE + f"""
SELECT 'changes' AS source, * FROM cur UNION ALL
SELECT DISTINCT 'exports', id, false, description, "value", {iso('epoch_us("timestamp")')}, "value" * 2
FROM table_exports WHERE exported_at = (SELECT max(exported_at) FROM table_exports)"""
