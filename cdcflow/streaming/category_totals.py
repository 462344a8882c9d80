"""Number and total value of live products per category, kept current from the change stream.

The stored state has one narrow row per id. After each micro-batch the totals
are summed afresh from it: taking replaced values back out of a running sum of
doubles would leave rounding errors, as large as the largest value ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.batch_store import BatchStore, writer_of
from cdcflow.operators.envelope import decode_changes, rejected_records, valid_changes
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import PRODUCTS, stream_path
from cdcflow.plans.result_sql import CURRENT_PRODUCTS_CTE
from cdcflow.plans.sync import narrow_decoded
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes_stream
from cdcflow.streaming.table_sync import run_available

STORED = ["id", "op", "lsn", "category", "value"]


def category_store(spark: SparkSession, out: str) -> BatchStore:
    """Last change per product. Compact it from time to time: every micro-batch reads it."""

    def fold(rows: DataFrame) -> DataFrame:
        folded = fold_changes(rows, ["category", "value"], keys=["id"], keep_deletes=True, keep_truncates=True, materialize=False)
        return folded.select(*STORED)

    return BatchStore(spark, f"{out}/products", "id string, op string, lsn bigint, category string, value double", fold)


def totals_store(spark: SparkSession, out: str) -> BatchStore:
    return BatchStore(spark, f"{out}/totals", "category string, products bigint, total_value double", lambda rows: rows.drop("batch"))


def totals_micro_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Store one micro-batch of product changes and its rejected records, then write the new totals."""
    spark, writer = batch.sparkSession, writer_of(batch)
    decoded = narrow_decoded(decode_changes(batch.where(F.col("value").isNotNull()), PRODUCTS)).persist()
    try:
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects/writer={writer}/batch={batch_id}")
        store = category_store(spark, out)
        store.write(store.fold(valid_changes(decoded, (*ROW_OPS, "t")).select(*STORED)), writer, batch_id)
    finally:
        decoded.unpersist()
    live = store.table().where(F.col("op").isin("r", "c", "u"))
    total = F.coalesce(F.sum("value"), F.lit(0.0)).alias("total_value")
    totals_store(spark, out).replace_with(live.groupBy("category").agg(F.count(F.lit(1)).alias("products"), total))


def run_category_totals(spark: SparkSession, source: str, out: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Bring the totals under ``out`` up to every change available now, then stop."""
    prepare(spark)
    records = read_changes_stream(spark, source, [PRODUCTS.topic], None, max_files_per_trigger)
    run_available(records, lambda df, n: totals_micro_batch(df, n, out), checkpoint or f"{out}/_checkpoint")


def category_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per category once all records of the change stream are applied; null is a category of its own."""
    out = run_dir(spark, "category_totals_stream")
    run_category_totals(spark, stream_path(folder, "change_records"), out)
    return totals_store(spark, out).table()


CATEGORY_TOTALS_SQL = CURRENT_PRODUCTS_CTE + """
SELECT category, count(*) AS products, coalesce(sum(l."value"), 0) AS total_value
FROM last l SEMI JOIN cur USING (id) GROUP BY category"""
