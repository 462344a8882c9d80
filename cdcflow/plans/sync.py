"""Change-log sync jobs: from change topics to current-state tables and the index.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``. Jobs that must persist their result write under a new run
folder in the session's shared work root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.documents import live_documents
from cdcflow.operators.envelope import decode_changes, rejected_records, valid_changes
from cdcflow.operators.index_store import BASE_BATCH, current_index, stored_rows, write_batch
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import PRODUCTS, PRODUCTS_TOPIC, table_path
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes

log = logging.getLogger(__name__)

PRODUCT_COLUMNS = ["description", "value", "timestamp_us", "category"]


def decoded_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product topic records, decoded, with a reject reason (null when valid).

    Tombstones are dropped first; the row time is ``timestamp_us``.
    """
    prepare(spark)
    records = read_changes(spark, table_path(folder, "change_records"), [PRODUCTS_TOPIC])
    records = records.where(F.col("value").isNotNull())
    return decode_changes(records, PRODUCTS).withColumnRenamed("timestamp", "timestamp_us")


def narrow_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded changes without the raw record text, except on rejected rows."""
    return decoded.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value")))


def product_changes(spark: SparkSession, folder: str, with_truncates: bool = True) -> DataFrame:
    """Valid product changes (r, c, u, d and, optionally, t), repeats not removed."""
    ops = (*ROW_OPS, "t") if with_truncates else ROW_OPS
    return valid_changes(decoded_products(spark, folder), ops)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product index the change log implies, computed without writing anything.

    Per id the highest-lsn change wins; deletes and truncates are applied.
    Replayed copies need no dedupe: they fold to the same winner.
    """
    folded = fold_changes(product_changes(spark, folder), PRODUCT_COLUMNS, keys=["id"])
    return live_documents(folded)


def cdc_sync_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the product change topic into a new search index and return its live documents.

    Reads the records with a declared schema, drops tombstones, writes
    rejected records with their reason to a dead-letter table, folds the
    valid changes by id and writes the index (deletes kept, so later batches
    fold correctly), reporting how many ids were written and deleted.
    """
    out = run_dir(spark, "cdc_sync_batch")
    # Decoded once for both outputs: the dead-letter table and the index.
    # Only rejected rows keep their raw text.
    decoded = narrow_decoded(decoded_products(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
        folded = fold_changes(
            valid_changes(decoded, (*ROW_OPS, "t")),
            ["source_table", *PRODUCT_COLUMNS],
            keys=["id"],
            keep_deletes=True,
            keep_truncates=True,
            materialize=False,
        )
        counts = Observation("index_write")
        rows = stored_rows(folded).observe(
            counts,
            F.count(F.when(F.col("op").isin("r", "c", "u"), 1)).alias("written"),
            F.count(F.when(F.col("op") == F.lit("d"), 1)).alias("deleted"),
        )
        write_batch(rows, f"{out}/index", BASE_BATCH)
    finally:
        decoded.unpersist()
    report = {"index": f"{out}/index", "rejects": f"{out}/rejects", **counts.get}
    log.info("cdc_sync_batch %s", json.dumps(report))
    spark.createDataFrame([report]).coalesce(1).write.mode("overwrite").json(f"{out}/report")
    return current_index(spark, f"{out}/index")


CDC_SYNC_BATCH_SQL = CURRENT_PRODUCTS_CTE + "\nSELECT * FROM cur"
