"""Capture jobs over full table exports: snapshots, diffs, updates, publishing, round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions.time import ntz_to_micros
from cdcflow.operators import capture as cap
from cdcflow.operators.envelope import decode_changes, valid_changes
from cdcflow.operators.index_store import BASE_BATCH, current_index, stored_rows, write_batch
from cdcflow.operators.state import latest_per_key
from cdcflow.plans.catalog import PUBLISHED_PRODUCTS, load
from cdcflow.session import run_dir
from cdcflow.sources.records import read_changes, write_topic_folder

OLD_EXPORT = "2026-03-01T02:00:00Z"
NEW_EXPORT = "2026-03-11T02:00:00Z"
LATEST_EXPORT = "2026-03-21T02:00:00Z"
EXPORT_COLUMNS = ["description", "value", "timestamp"]


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def export_at(spark: SparkSession, folder: str, exported_at: str | None = None) -> DataFrame:
    """Rows of one export; the earliest export when ``exported_at`` is None."""
    exports = load(spark, folder, "table_exports")
    if exported_at is None:
        first = exports.agg(F.min("exported_at").alias("t")).first()["t"]
        at = F.lit(first)
    else:
        at = F.lit(_instant(exported_at)).cast("timestamp")
    return exports.where(F.col("exported_at") == at).select("id", *EXPORT_COLUMNS)


def snapshot_to_changes(spark: SparkSession, folder: str, exported_at: str | None = None) -> DataFrame:
    """One snapshot-read change (op ``r``) per row of an export."""
    rows = cap.snapshot_changes(export_at(spark, folder, exported_at), "id", "products", ["description", "value", "timestamp"])
    return rows.select(
        "op", "source_table", "id", "description", "value", ntz_to_micros(F.col("timestamp")).alias("timestamp_us")
    )


def _export_sql(at: str) -> str:
    return f"SELECT DISTINCT id, description, \"value\", \"timestamp\" FROM table_exports WHERE exported_at = TIMESTAMPTZ '{at.replace('T', ' ').replace('Z', '+00')}'"


SNAPSHOT_TO_CHANGES_SQL = f"""SELECT 'r' AS op, 'products' AS source_table, id, description, "value",
  epoch_us("timestamp") AS timestamp_us FROM ({_export_sql(OLD_EXPORT)})"""


def capture_changes(
    spark: SparkSession, folder: str, old: str = OLD_EXPORT, new: str = NEW_EXPORT
) -> DataFrame:
    """Create, update and delete changes between two exports of the product table."""
    return cap.capture_changes(
        export_at(spark, folder, old), export_at(spark, folder, new), "id", EXPORT_COLUMNS
    )


CAPTURE_CHANGES_SQL = f"""WITH o AS ({_export_sql(OLD_EXPORT)}), n AS ({_export_sql(NEW_EXPORT)})
SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  coalesce(o.id, n.id) AS id,
  o.description AS before_description, o."value" AS before_value, o."timestamp" AS before_timestamp,
  n.description AS after_description, n."value" AS after_value, n."timestamp" AS after_timestamp
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.description IS DISTINCT FROM n.description OR o."value" IS DISTINCT FROM n."value"
   OR o."timestamp" IS DISTINCT FROM n."timestamp\""""


def published_records(
    spark: SparkSession, folder: str, prefix: str = "shopsrv", schema: str = "public", table: str = "products"
) -> DataFrame:
    """Captured product changes as topic records with tombstones (not yet written)."""
    changes = capture_changes(spark, folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cap.publish_changes(changes, "id", EXPORT_COLUMNS, f"{prefix}.{schema}.{table}", schema, table, n)


def publish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write captured changes as keyed JSON envelopes to the topic's folder, a
    tombstone right after each delete, and return the written records."""
    records = published_records(spark, folder)
    topic = "shopsrv.public.products"
    path = write_topic_folder(records, run_dir(spark, "publish_changes") + "/topics", topic)
    return spark.read.parquet(path).select("topic", "key", "value", "tombstone")


def update_rows(
    spark: SparkSession,
    folder: str,
    exported_at: str = LATEST_EXPORT,
    set_value: Column | None = None,
    where: Column | None = None,
) -> DataFrame:
    """``UPDATE products SET value = value * 2 [WHERE p]`` on an export, as update changes."""
    rows = export_at(spark, folder, exported_at)
    expr = set_value if set_value is not None else F.col("value") * F.lit(2.0)
    out = cap.update_rows(rows, "id", {"value": expr}, where)
    return out.select("op", "id", "description", "timestamp", "before_value", "after_value")


UPDATE_ROWS_SQL = f"""SELECT 'u' AS op, id, description, "timestamp", "value" AS before_value, "value" * 2 AS after_value
FROM ({_export_sql(LATEST_EXPORT)})"""


def apply_diff_to_export(
    spark: SparkSession, folder: str, old: str = OLD_EXPORT, new: str = NEW_EXPORT
) -> DataFrame:
    """Apply the captured changes to the older export; the result is the newer export."""
    changes = capture_changes(spark, folder, old, new)
    return cap.apply_changes(export_at(spark, folder, old), changes, "id", EXPORT_COLUMNS)


APPLY_DIFF_TO_EXPORT_SQL = _export_sql(NEW_EXPORT)


def bootstrap_rows(export: DataFrame) -> DataFrame:
    """Snapshot rows of an export as stored index rows (ordered before any change)."""
    folded = cap.version_rows(export, "id").select(
        F.lit("products").alias("source_table"),
        "id",
        F.lit("r").alias("op"),
        F.lit(-1).cast("long").alias("lsn"),
        "description",
        "value",
        ntz_to_micros(F.col("timestamp")).alias("timestamp_us"),
    )
    return stored_rows(folded)


def snapshot_bootstrap_index(spark: SparkSession, folder: str, exported_at: str | None = None) -> DataFrame:
    """Build and write the initial index from one full export; return its documents."""
    out = run_dir(spark, "snapshot_bootstrap_index") + "/index"
    write_batch(bootstrap_rows(export_at(spark, folder, exported_at)), out, BASE_BATCH)
    return current_index(spark, out)


def _bootstrap_sql(at: str) -> str:
    return f"""SELECT id, false AS is_deleted, description, "value",
  strftime(make_timestamp(epoch_us("timestamp") - (epoch_us("timestamp") % 1000)), '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp",
  "value" * 2 AS derived
FROM ({_export_sql(at)})"""


SNAPSHOT_BOOTSTRAP_INDEX_SQL = _bootstrap_sql(OLD_EXPORT)


def export_roundtrip_sync(
    spark: SparkSession, folder: str, old: str = OLD_EXPORT, new: str = NEW_EXPORT
) -> DataFrame:
    """Bootstrap the index from ``old``, publish the changes to ``new`` to a topic
    folder, sync that topic into the index, and return the index.

    The published envelopes carry no log position, so a key's changes are
    ordered by offset within its partition; the bootstrap rows sort first.
    """
    out = run_dir(spark, "export_roundtrip_sync")
    write_batch(bootstrap_rows(export_at(spark, folder, old)), f"{out}/index", BASE_BATCH)
    topic = "shopsrv.public.products"
    path = write_topic_folder(published_records(spark, folder), f"{out}/topics", topic)
    records = read_changes(spark, path).where(F.col("value").isNotNull())
    decoded = decode_changes(records, PUBLISHED_PRODUCTS, position="offset").withColumnRenamed("timestamp", "timestamp_us")
    changes = valid_changes(decoded)
    folded = latest_per_key(changes, ["source_table", "id"], "lsn", ["op", "description", "value", "timestamp_us"])
    write_batch(stored_rows(folded), f"{out}/index", 0)
    return current_index(spark, f"{out}/index")


EXPORT_ROUNDTRIP_SYNC_SQL = _bootstrap_sql(NEW_EXPORT)
