"""Repair rejected product changes and apply them to the index, below whatever is newer there."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.envelope import STRICT_JSON, decode_changes, envelope_schema, parse_objects, read_leaf, rejected_records, valid_changes
from cdcflow.operators.index_store import BASE_BATCH, stored_rows, stored_versions, write_batch
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import PRODUCTS
from cdcflow.plans.result_sql import PRODUCT_CHANGES_CTE
from cdcflow.plans.sync import PRODUCT_COLUMNS, decoded_products, narrow_decoded
from cdcflow.session import run_dir

POSITION = ["topic", "partition", "offset"]
REPAIR_BATCH = BASE_BATCH - 1  # below the numbers that syncs use


def repair_image(records: DataFrame) -> DataFrame:
    """Take a missing id from the record key, and make a value that is no number null.

    Only records whose row image is an object change; their other fields stay.
    """
    parsed = parse_objects(records, envelope_schema([PRODUCTS.key, *PRODUCTS.field_names]))
    payload = F.col("_e.payload")
    deleted = F.coalesce(read_leaf(payload.op, "string") == F.lit("d"), F.lit(False))
    image = F.when(deleted, payload.before).otherwise(payload.after)
    key_id = read_leaf(F.from_json("key", "id variant", STRICT_JSON)["id"], "string").cast("variant")
    has_id = ~F.is_variant_null(image["id"]) & image["id"].isNotNull()
    is_number = read_leaf(image["value"], "number").isNotNull()
    mended = image.withField("id", F.when(has_id, image["id"]).otherwise(key_id)).withField("value", F.when(is_number, image["value"]))
    envelope = F.struct(payload.withField("before", F.when(deleted, mended)).withField("after", F.when(~deleted, mended)).alias("payload"))
    value = F.when(image.isNotNull(), F.to_json(envelope)).otherwise(F.col("value"))
    return parsed.select(*[value.alias(c) if c == "value" else c for c in records.columns])


def fold_for_index(changes: DataFrame) -> DataFrame:
    columns = ["source_table", *PRODUCT_COLUMNS]
    return stored_rows(fold_changes(changes, columns, keys=["id"], keep_deletes=True, keep_truncates=True, materialize=False))


def redrive(rejected: DataFrame, index_path: str, out: str, repair: Callable[[DataFrame], DataFrame], batch_id: int = REPAIR_BATCH) -> DataFrame:
    """Repair ``rejected`` records, apply what is valid now to the index, and report each record's outcome.

    ``rejected`` holds topic records with their ``reason``. ``repair`` gets the
    records without it and returns them with a new ``value``. Records that still fail go to
    ``<out>/rejects``. The repaired changes become batch ``batch_id`` of the
    index; redriving the same records again replaces it, other records need a
    number of their own. Outcomes: ``applied``, ``superseded`` by a newer
    change of the id or a truncate, or ``rejected``.
    """
    spark = rejected.sparkSession
    again = narrow_decoded(decode_changes(repair(rejected.drop("reason")), PRODUCTS).withColumnRenamed("timestamp", "timestamp_us")).persist()
    try:
        rejected_records(again).write.mode("overwrite").parquet(f"{out}/rejects")
        repaired = valid_changes(again, (*ROW_OPS, "t"))
        write_batch(fold_for_index(repaired), index_path, batch_id)
        stored = stored_versions(spark, index_path)
        truncated_at = stored.where(F.col("op") == F.lit("t")).agg(F.max("lsn")).first()[0]
        newest = stored.where(F.col("id").isNotNull()).groupBy("id").agg(F.max("lsn").alias("newest"))
        newer = F.greatest("newest", F.lit(truncated_at).cast("long")) > F.col("lsn")
        outcome = F.when(newer, F.lit("superseded")).otherwise(F.lit("applied"))
        done = repaired.join(newest, "id", "left").select(*POSITION, outcome.alias("outcome"))
        report = rejected.select(*POSITION, "reason").join(done, POSITION, "left")
        report = report.select("partition", "offset", "reason", F.coalesce("outcome", F.lit("rejected")).alias("outcome"))
        report.write.mode("overwrite").parquet(f"{out}/outcomes")
    finally:
        again.unpersist()
    return spark.read.parquet(f"{out}/outcomes")


def redrive_rejects(spark: SparkSession, folder: str, repair: Callable[[DataFrame], DataFrame] = repair_image, out: str | None = None) -> DataFrame:
    """Sync the product changes into an index, then redrive the rejected ones onto it; one row per rejected record."""
    out = out or run_dir(spark, "redrive_rejects")
    decoded = narrow_decoded(decoded_products(spark, folder)).persist()
    try:
        write_batch(fold_for_index(valid_changes(decoded, (*ROW_OPS, "t"))), f"{out}/index", BASE_BATCH)
        failed = decoded.where(F.col("reason").isNotNull()).dropDuplicates(POSITION)
        rejected = failed.select("key", F.col("raw_value").alias("value"), *POSITION, F.col("record_ts").alias("timestamp"), "reason")
        return redrive(rejected, f"{out}/index", out, repair)
    finally:
        decoded.unpersist()


# Rejected records (``bad``), what the repair makes of them (``fixed``) and all changes that count afterwards (``every``).
_REPAIRED_CTE = PRODUCT_CHANGES_CTE + """, bad AS (
  SELECT DISTINCT d."partition", d."offset", d.reason, d.op, d.lsn, i.im, i."key" AS k
  FROM dec d JOIN img i ON d."partition" = i."partition" AND d."offset" = i."offset" WHERE d.reason IS NOT NULL
), fixed AS (
  SELECT *, CASE WHEN coalesce(json_type(im, '$.id'), 'NULL') <> 'NULL'
      THEN CASE WHEN json_type(im, '$.id') = 'VARCHAR' THEN json_extract_string(im, '$.id') END
      WHEN json_valid(k) AND json_type(k::JSON, '$.id') = 'VARCHAR' THEN json_extract_string(k::JSON, '$.id') END AS id
  FROM bad WHERE reason IN ('missing_id', 'bad_type') AND json_type(im) = 'OBJECT'
    AND coalesce(json_type(im, '$.timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
), every AS (
  SELECT id, lsn FROM rc UNION ALL SELECT id, lsn FROM fixed WHERE id IS NOT NULL
), newest AS (SELECT id, max(lsn) AS newest FROM every GROUP BY id)
"""
REDRIVE_REJECTS_SQL = _REPAIRED_CTE + """
SELECT b."partition", b."offset", b.reason, CASE WHEN f.id IS NULL THEN 'rejected'
  WHEN greatest(n.newest, t.truncated_at) > f.lsn THEN 'superseded' ELSE 'applied' END AS outcome
FROM bad b CROSS JOIN trunc t LEFT JOIN fixed f ON b."partition" = f."partition" AND b."offset" = f."offset" LEFT JOIN newest n ON f.id = n.id"""
