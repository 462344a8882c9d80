"""Streaming jobs: continuous index sync, windowed hit counts and percolation alerts.

Sinks are idempotent per micro-batch: each batch writes to its own
``batch=<id>`` folders in overwrite mode, and the checkpoint records which
batches committed. A restart replays at most the last uncommitted batch,
which then replaces its own output. Nothing is kept in streaming state
except the window counts, which a watermark bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdcflow.functions.operations import ROW_OPS
from cdcflow.operators.envelope import decode_changes, rejected_records, valid_changes
from cdcflow.operators.index_store import audit_rows, current_index, earlier_rows, stored_rows, write_batch, write_once
from cdcflow.operators.joins import broadcast_if_small
from cdcflow.operators.search import matches_others, near_queries, one_per_key, small_entries
from cdcflow.operators.state import fold_changes
from cdcflow.plans.catalog import PRODUCTS, PRODUCTS_TOPIC, load, stream_path
from cdcflow.plans.sync import PRODUCT_COLUMNS, narrow_decoded
from cdcflow.session import prepare, run_dir
from cdcflow.sources.records import read_changes_stream, read_kafka

HIT_SCHEMA = "element bigint, ts timestamp, received_at timestamp"
ALERTS = "seq bigint, id string, query_id bigint"


def sync_micro_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Sync one micro-batch of product records into the index under ``out``.

    Writes the batch's rejects, its folded index rows (deletes and truncate
    markers kept), each to ``batch=<id>``, and an audit row for every change
    that no earlier batch has one for.
    """
    decoded = decode_changes(batch.where(F.col("value").isNotNull()), PRODUCTS).withColumnRenamed("timestamp", "timestamp_us")
    kept = ["topic", "partition", "offset", "raw_value", "reason", "op", "source_table", "lsn", "commit_ms", "id", *PRODUCT_COLUMNS]
    decoded = narrow_decoded(decoded).select(*kept).persist()
    try:
        rejected_records(decoded).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        changes = valid_changes(decoded, (*ROW_OPS, "t"))
        folded = fold_changes(
            changes, ["source_table", *PRODUCT_COLUMNS], keys=["id"], keep_deletes=True, keep_truncates=True, materialize=False
        )
        write_batch(stored_rows(folded), f"{out}/index", batch_id)
        audit = audit_rows(changes)
        write_once(audit, changes.select(F.col("lsn").alias("seq")), f"{out}/audit", batch_id, ["seq", "id", "action"])
    finally:
        decoded.unpersist()


def run_sync_stream(
    spark: SparkSession,
    source_folder: str,
    out: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the product sync over every record file available now, then stop.

    Progress lives in ``<out>/_checkpoint``: calling this again with the same
    ``out`` resumes after the last committed batch.
    """
    prepare(spark)
    source = read_changes_stream(spark, source_folder, [PRODUCTS_TOPIC], glob, max_files_per_trigger)
    sync_stream(source, out).awaitTermination()


def sync_stream(source: DataFrame, out: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the product sync from any record stream (file folder or Kafka, same columns).

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs every ``interval``. Returns the running query.
    """
    writer = source.writeStream.foreachBatch(lambda df, batch_id: sync_micro_batch(df, batch_id, out)).option(
        "checkpointLocation", f"{out}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def sync_from_kafka(
    spark: SparkSession, bootstrap_servers: str, out: str, interval: str = "1 minute"
) -> StreamingQuery:
    """Run the product sync continuously from the Kafka topic, from its earliest offset.

    The same idempotent sink as the file source; progress (Kafka offsets)
    lives in ``<out>/_checkpoint``. Needs the ``spark-sql-kafka`` package.
    """
    prepare(spark)
    source = read_kafka(spark, bootstrap_servers, [PRODUCTS_TOPIC], stream=True)
    return sync_stream(source, out, available_now=False, interval=interval)


def cdc_sync_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the product index current from the change topic read as a stream;
    return the index once every available record is processed."""
    out = run_dir(spark, "cdc_sync_stream")
    run_sync_stream(spark, stream_path(folder, "change_records"), out)
    return current_index(spark, f"{out}/index")


def run_windowed_counts(
    spark: SparkSession,
    source_folder: str,
    out: str,
    glob: str | None = None,
    delay: str = "10 minutes",
    size: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> None:
    """Count hits per element per window on the hit stream, in append mode.

    A window is emitted once the watermark (largest event time seen minus
    ``delay``) passes its end; rows arriving after that are dropped. State
    for closed windows is evicted, so it stays bounded by ``delay``.
    """
    prepare(spark)
    reader = spark.readStream.schema(HIT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    hits = reader.parquet(source_folder).where(F.col("ts").isNotNull())
    counts = (
        hits.withWatermark("ts", delay)
        .groupBy(F.window("ts", size).alias("w"), "element")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "element", "hits")
    )
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out}/counts")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def windowed_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-element one-minute counts from the hit stream, emitted as windows close."""
    out = run_dir(spark, "windowed_count_stream")
    run_windowed_counts(spark, stream_path(folder, "hit_events"), out)
    return spark.read.parquet(f"{out}/counts")


def percolate_micro_batch(batch: DataFrame, batch_id: int, entries: DataFrame, out: str) -> None:
    """Write this batch's alerts: (seq, id, query_id) for each valid non-delete
    product change and each saved query (``query_entries``) all of whose clauses
    match it. A replayed change writes no second alert."""
    decoded = decode_changes(batch.where(F.col("value").isNotNull()), PRODUCTS)
    changes = valid_changes(decoded, ("r", "c", "u")).select(F.col("lsn").alias("seq"), "id", "description", "category")
    docs = one_per_key(changes, ["seq", "id"]).persist()
    try:
        alerts = lambda found: near_queries(found, entries).where(matches_others("terms")).select("seq", "id", "query_id")
        if batch_id == 0:
            write_batch(alerts(docs), f"{out}/alerts", batch_id)
            return
        # Only changes that have alerts already are compared alert by alert.
        earlier = earlier_rows(docs.sparkSession, ALERTS, docs, f"{out}/alerts", batch_id)
        known = earlier.select("seq", "id").distinct().join(docs.select("seq", "id"), ["seq", "id"], "left_semi").persist()
        try:
            known_alerts = broadcast_if_small(known)
            fresh = alerts(docs.join(known_alerts, ["seq", "id"], "left_anti"))
            again = alerts(docs.join(known_alerts, ["seq", "id"], "left_semi"))
            stored = earlier.join(known_alerts, ["seq", "id"], "left_semi")
            write_batch(fresh.unionByName(again.join(stored, ["seq", "id", "query_id"], "left_anti")), f"{out}/alerts", batch_id)
        finally:
            known.unpersist()
    finally:
        docs.unpersist()


def run_percolate_stream(
    spark: SparkSession,
    source_folder: str,
    saved_queries: DataFrame,
    out: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Match saved searches against product changes as they stream in."""
    prepare(spark)
    entries = small_entries(saved_queries)
    source = read_changes_stream(spark, source_folder, [PRODUCTS_TOPIC], glob, max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(lambda df, batch_id: percolate_micro_batch(df, batch_id, entries, out))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.parquet(f"{out}/alerts").select("seq", "id", "query_id")


def percolate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts from streaming the product changes past the saved term searches."""
    out = run_dir(spark, "percolate_stream")
    run_percolate_stream(spark, stream_path(folder, "change_records"), load(spark, folder, "saved_queries"), out)
    return read_alerts(spark, out)
