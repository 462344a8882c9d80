"""Event-time window jobs: tumbling counts, result times, lags and lateness.

Windows are epoch-aligned UTC intervals ``[start, start + size)`` from
Spark's ``window``. Counts are partial aggregates before the shuffle, so a
hot element collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.operators.envelope import distinct_changes, valid_changes
from cdcflow.operators.windows import (
    count_per_window,
    late_per_window,
    tumble,
    window_end_time,
    window_lag as lag_in_window,
)
from cdcflow.plans.catalog import load
from cdcflow.plans.result_sql import PRODUCT_CHANGES_CTE
from cdcflow.plans.sync import decoded_products

MINUTE = "1 minute"


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "hit_events").where(F.col("ts").isNotNull())


def tumble_assign(spark: SparkSession, folder: str, size: str = MINUTE) -> DataFrame:
    """Each hit with non-null ts and its one-minute window."""
    return tumble(_hits(spark, folder), "ts", size).select("element", "ts", "window_start", "window_end")


_MINUTE_START = "time_bucket(INTERVAL 1 minute, ts)"

TUMBLE_ASSIGN_SQL = f"""SELECT element, ts, {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 minute AS window_end
FROM hit_events WHERE ts IS NOT NULL"""


def click_count_per_minute(spark: SparkSession, folder: str, size: str = MINUTE) -> DataFrame:
    """Hits per element in each one-minute event-time window; every row counts."""
    return count_per_window(_hits(spark, folder), "ts", size, ["element"], "hits").select(
        "window_start", "window_end", "element", "hits"
    )


CLICK_COUNT_PER_MINUTE_SQL = f"""SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 minute AS window_end,
  element, count(*) AS hits
FROM hit_events WHERE ts IS NOT NULL GROUP BY ALL"""


def counts_only(spark: SparkSession, folder: str) -> DataFrame:
    """Only the count of each (window, element) group; equal counts are kept apart."""
    return click_count_per_minute(spark, folder).select("hits")


COUNTS_ONLY_SQL = f"""SELECT hits FROM ({CLICK_COUNT_PER_MINUTE_SQL})"""


def window_result_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute element counts stamped with the window's last millisecond."""
    counts = click_count_per_minute(spark, folder)
    return counts.select(
        "window_start",
        "element",
        "hits",
        window_end_time("window_end").alias("result_ts"),
    )


WINDOW_RESULT_TIME_SQL = f"""SELECT window_start, element, hits, window_end - INTERVAL 1 millisecond AS result_ts
FROM ({CLICK_COUNT_PER_MINUTE_SQL})"""


def hits_per_minute_total(spark: SparkSession, folder: str) -> DataFrame:
    """All hits per one-minute window, with no key."""
    return count_per_window(_hits(spark, folder), "ts", MINUTE, [], "hits").select(
        "window_start", "window_end", "hits"
    )


HITS_PER_MINUTE_TOTAL_SQL = f"""SELECT {_MINUTE_START} AS window_start, {_MINUTE_START} + INTERVAL 1 minute AS window_end,
  count(*) AS hits
FROM hit_events WHERE ts IS NOT NULL GROUP BY ALL"""


def late_hits_per_minute(spark: SparkSession, folder: str, allowed_delay: str = "10 minutes") -> DataFrame:
    """Per window: hits, hits that arrived after ``window_end + allowed_delay``, and the
    largest arrival delay in whole milliseconds (floored)."""
    return late_per_window(_hits(spark, folder), "ts", "received_at", MINUTE, allowed_delay)


LATE_HITS_PER_MINUTE_SQL = f"""SELECT {_MINUTE_START} AS window_start, count(*) AS hits,
  count(*) FILTER (WHERE received_at > {_MINUTE_START} + INTERVAL 1 minute + INTERVAL 10 minute) AS late_hits,
  max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000))::BIGINT AS max_arrival_ms
FROM hit_events WHERE ts IS NOT NULL GROUP BY 1"""


def window_lag(spark: SparkSession, folder: str, size: str = "2 seconds") -> DataFrame:
    """Each event's distance in ms to the last millisecond of its two-second window."""
    events = load(spark, folder, "timed_events")
    return lag_in_window(events, "event_ts", size).select(
        "event_id", "name", "event_ts", "window_start", "window_end", "lag_ms"
    )


_TWO_SECONDS = "time_bucket(INTERVAL 2 second, event_ts)"

WINDOW_LAG_SQL = f"""SELECT event_id, name, event_ts, {_TWO_SECONDS} AS window_start,
  {_TWO_SECONDS} + INTERVAL 2 second AS window_end,
  epoch_ms(event_ts) - (epoch_ms({_TWO_SECONDS} + INTERVAL 2 second) - 1) AS lag_ms
FROM timed_events"""


def change_ops_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid product changes per operation in each one-minute commit-time window."""
    changes = distinct_changes(valid_changes(decoded_products(spark, folder)), ["op", "commit_ms"])
    committed = changes.where(F.col("commit_ms").isNotNull()).withColumn(
        "commit_ts", F.timestamp_millis(F.col("commit_ms"))
    )
    return count_per_window(committed, "commit_ts", MINUTE, ["op"], "changes").select(
        "window_start", "window_end", "op", "changes"
    )


CHANGE_OPS_PER_MINUTE_SQL = PRODUCT_CHANGES_CTE + """
SELECT time_bucket(INTERVAL 1 minute, make_timestamp(commit_ms * 1000)) AT TIME ZONE 'UTC' AS window_start,
  (time_bucket(INTERVAL 1 minute, make_timestamp(commit_ms * 1000)) + INTERVAL 1 minute) AT TIME ZONE 'UTC' AS window_end,
  op, count(*) AS changes
FROM rc WHERE commit_ms IS NOT NULL GROUP BY ALL"""
