"""Monitoring jobs over the change topics: replays, offsets, delivery lag, hot keys,
late records and tombstone pairing.

Counts that must ignore replayed copies aggregate twice: first by topic
position (spread evenly, every copy of a record meets there), then by the
report's key with partial aggregation, so nothing collects a whole topic in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.operators.envelope import distinct_changes, parse_envelopes, valid_changes
from cdcflow.operators.sequence import with_neighbours
from cdcflow.plans.catalog import table_path
from cdcflow.plans.result_sql import PRODUCT_CHANGES_CTE
from cdcflow.plans.sync import decoded_products
from cdcflow.session import prepare
from cdcflow.sources.records import read_changes


def _records(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_changes(spark, table_path(folder, "change_records"))


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic position: copies delivered and whether it is a tombstone."""
    return _records(spark, folder).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("value").isNull()).alias("tombstone")
    )


def replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: records delivered, distinct records, replayed copies, tombstones."""
    return _positions(spark, folder).groupBy("topic").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed"),
        F.count_if("tombstone").alias("tombstones"),
    )


REPLAY_REPORT_SQL = """SELECT topic, count(*) AS delivered,
  count(DISTINCT ("partition", "offset")) AS distinct_records,
  count(*) - count(DISTINCT ("partition", "offset")) AS replayed,
  count(DISTINCT CASE WHEN "value" IS NULL THEN ("partition", "offset") END) AS tombstones
FROM change_records GROUP BY topic"""


def consumer_offsets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: first and last offsets, the offset to resume at, records, tombstones."""
    return _positions(spark, folder).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") + F.lit(1)).alias("next_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_if("tombstone").alias("tombstones"),
    )


CONSUMER_OFFSETS_REPORT_SQL = """SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records,
  count(DISTINCT CASE WHEN "value" IS NULL THEN "offset" END) AS tombstones
FROM change_records GROUP BY topic, "partition\""""


def delivery_lag_stats(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per topic and commit hour: changes, the largest delay and its 50/95/99th percentiles.

    Percentiles are approximate with relative rank error ``1/accuracy``
    (exact for groups smaller than ``accuracy``), computed by mergeable
    sketches in a partial aggregate.
    """
    env = parse_envelopes(_records(spark, folder).where(F.col("value").isNotNull()))
    timed = env.where(F.col("emit_ms").isNotNull() & F.col("commit_ms").isNotNull()).select(
        "topic", "partition", "offset", "commit_ms", (F.col("emit_ms") - F.col("commit_ms")).alias("delay_ms")
    )
    distinct = timed.dropDuplicates(["topic", "partition", "offset"])
    hour = F.date_trunc("hour", F.timestamp_millis("commit_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    out = distinct.groupBy("topic", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"), F.max("delay_ms").alias("max_delay_ms"), q.alias("_q")
    )
    return out.select(
        "topic",
        "hour_start",
        "changes",
        "max_delay_ms",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


DELIVERY_LAG_STATS_SQL = """WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "value" FROM change_records WHERE "value" IS NOT NULL
), j AS (
  SELECT topic, CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT' THEN "value"::JSON END AS j FROM rec
), d AS (
  SELECT topic, CAST(json_extract(j, '$.payload.source.ts_ms') AS BIGINT) AS commit_ms,
         CAST(json_extract(j, '$.payload.ts_ms') AS BIGINT) - CAST(json_extract(j, '$.payload.source.ts_ms') AS BIGINT) AS delay_ms
  FROM j WHERE json_type(j, '$.payload.ts_ms') IN ('BIGINT','UBIGINT') AND json_type(j, '$.payload.source.ts_ms') IN ('BIGINT','UBIGINT')
), r AS (
  SELECT topic, date_trunc('hour', make_timestamp(commit_ms * 1000)) AT TIME ZONE 'UTC' AS hour_start, delay_ms,
         row_number() OVER (PARTITION BY topic, hour_start ORDER BY delay_ms) AS rk,
         count(*) OVER (PARTITION BY topic, hour_start) AS n
  FROM d
)
SELECT topic, hour_start, any_value(n) AS changes, max(delay_ms) AS max_delay_ms,
  max(CASE WHEN rk = greatest(1, ceil(0.5 * n)) THEN delay_ms END) AS p50_ms,
  max(CASE WHEN rk = greatest(1, ceil(0.95 * n)) THEN delay_ms END) AS p95_ms,
  max(CASE WHEN rk = greatest(1, ceil(0.99 * n)) THEN delay_ms END) AS p99_ms
FROM r GROUP BY topic, hour_start"""


def distinct_ids_per_day(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Per commit day: exact number of product changes and an estimate of distinct ids changed.

    The estimate is a HyperLogLog++ sketch (relative standard deviation
    ``relative_sd``), merged across tasks; no id set is ever collected.
    """
    changes = distinct_changes(valid_changes(decoded_products(spark, folder)), ["id", "commit_ms"])
    day = F.to_date(F.timestamp_millis("commit_ms"))
    return (
        changes.where(F.col("commit_ms").isNotNull())
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("changes"), F.approx_count_distinct("id", relative_sd).alias("approx_ids"))
    )


# Exact per-day figures; ``approx_ids`` must lie within 5% of ``exact_ids``.
EXACT_IDS_PER_DAY_SQL = PRODUCT_CHANGES_CTE + """
SELECT CAST(make_timestamp(commit_ms * 1000) AS DATE) AS day, count(*) AS changes, count(DISTINCT id) AS exact_ids
FROM rc WHERE commit_ms IS NOT NULL GROUP BY 1"""


def hot_keys_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the most distinct valid changes; ties by id."""
    changes = distinct_changes(valid_changes(decoded_products(spark, folder)), ["id"])
    counts = changes.groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    top = counts.orderBy(F.col("changes").desc(), F.col("id").asc()).limit(k)
    # The window ranks at most k rows, all already in one final partition.
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "changes")


HOT_KEYS_TOP_SQL = PRODUCT_CHANGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes
FROM (SELECT id, count(*) AS changes FROM rc GROUP BY id) ORDER BY changes DESC, id LIMIT 10"""


def late_records_report(spark: SparkSession, folder: str, threshold_ms: int = 600_000) -> DataFrame:
    """Product changes delivered more than ``threshold_ms`` after their commit."""
    changes = distinct_changes(
        valid_changes(decoded_products(spark, folder)), ["partition", "offset", "id", "commit_ms", "record_ts"]
    )
    delay = F.unix_millis("record_ts") - F.col("commit_ms")
    return changes.where(delay > F.lit(threshold_ms)).select(
        "partition",
        "offset",
        "id",
        F.timestamp_millis("commit_ms").alias("commit_ts"),
        F.col("record_ts"),
        delay.alias("delay_ms"),
    )


LATE_RECORDS_REPORT_SQL = PRODUCT_CHANGES_CTE.replace(
    "SELECT DISTINCT op, source_table, lsn, commit_ms,", "SELECT DISTINCT op, source_table, lsn, commit_ms, \"partition\", \"offset\", record_ts,"
) + """
SELECT "partition", "offset", id, make_timestamp(commit_ms * 1000) AT TIME ZONE 'UTC' AS commit_ts, record_ts,
  epoch_ms(record_ts) - commit_ms AS delay_ms
FROM rc WHERE epoch_ms(record_ts) - commit_ms > 600000"""


def tombstone_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes without their tombstone and tombstones without their delete.

    A delete's tombstone is the next record of its topic partition: same key,
    null value. Neighbours come from a range-partitioned search, so a busy
    topic partition is never read by a single task.
    """
    env = parse_envelopes(_records(spark, folder))
    # Replayed copies are removed after the records are reduced to a few
    # narrow columns, so the raw values never cross the shuffle.
    marked = env.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.col("value").isNull().alias("is_tomb"),
        F.coalesce(F.col("op") == F.lit("d"), F.lit(False)).alias("is_delete"),
    ).dropDuplicates(["topic", "partition", "offset"])
    linked = with_neighbours(marked, ["topic", "partition"], "offset", ["key", "is_tomb", "is_delete"])
    missing = F.col("is_delete") & ~(
        F.coalesce(F.col("next_is_tomb"), F.lit(False)) & F.col("next_key").eqNullSafe(F.col("key"))
    )
    orphan = F.col("is_tomb") & ~(
        F.coalesce(F.col("prev_is_delete"), F.lit(False)) & F.col("prev_key").eqNullSafe(F.col("key"))
    )
    problem = F.when(missing, F.lit("missing_tombstone")).when(orphan, F.lit("orphan_tombstone"))
    return linked.select("topic", "partition", "offset", "key", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


TOMBSTONE_AUDIT_SQL = """WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM change_records
), m AS (
  SELECT topic, "partition", "offset", "key", "value" IS NULL AS is_tomb,
    coalesce(CASE WHEN json_valid("value") AND json_type("value"::JSON) = 'OBJECT'
             THEN json_type("value"::JSON, '$.payload.op') = 'VARCHAR' AND json_extract_string("value"::JSON, '$.payload.op') = 'd' END, false) AS is_delete
  FROM rec
), l AS (
  SELECT *, lead(is_tomb) OVER w AS next_tomb, lead("key") OVER w AS next_key,
            lag(is_delete) OVER w AS prev_delete, lag("key") OVER w AS prev_key
  FROM m WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset", "key",
  CASE WHEN is_delete AND NOT (coalesce(next_tomb, false) AND next_key IS NOT DISTINCT FROM "key") THEN 'missing_tombstone'
       WHEN is_tomb AND NOT (coalesce(prev_delete, false) AND prev_key IS NOT DISTINCT FROM "key") THEN 'orphan_tombstone' END AS problem
FROM l WHERE problem IS NOT NULL"""
