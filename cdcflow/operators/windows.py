"""Tumbling event-time windows as DataFrame operators (batch or stream)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumble(df: DataFrame, ts: str, size: str) -> DataFrame:
    """Add ``window_start``/``window_end``: the epoch-aligned window ``[start, end)`` holding ``ts``."""
    w = F.window(F.col(ts), size)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def count_per_window(
    df: DataFrame, ts: str, size: str, keys: Sequence[str], name: str = "count"
) -> DataFrame:
    """Rows per window and key; rows with a null ``ts`` fall in no window.

    With an empty key list it is the per-window total.
    """
    keyed = df.where(F.col(ts).isNotNull()).groupBy(F.window(F.col(ts), size).alias("_w"), *keys)
    counted = keyed.agg(F.count(F.lit(1)).alias(name))
    return counted.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, name
    )


def window_end_time(window_end: str = "window_end") -> F.Column:
    """A window result's timestamp: its last millisecond."""
    return F.col(window_end) - F.expr("INTERVAL 1 MILLISECOND")


def window_lag(df: DataFrame, ts: str, size: str) -> DataFrame:
    """Add the window and ``lag_ms``: the event's epoch ms minus the window's last ms.

    It lies in ``[1 - size_ms, 0]``; stateless, no shuffle, no watermark.
    """
    out = tumble(df, ts, size)
    return out.withColumn(
        "lag_ms", F.unix_millis(F.col(ts)) - (F.unix_millis(F.col("window_end")) - F.lit(1))
    )


def late_per_window(df: DataFrame, ts: str, arrival: str, size: str, allowed_delay: str) -> DataFrame:
    """Per window: rows, rows arriving after ``end + allowed_delay`` and the largest
    arrival delay (``arrival - ts``) in whole milliseconds, rounded down."""
    w = F.window(F.col(ts), size)
    deadline = w.end + F.expr(f"INTERVAL {allowed_delay}")
    delay_us = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(ts))
    delay_ms = (delay_us - F.pmod(delay_us, F.lit(1000))) / F.lit(1000)
    grouped = df.where(F.col(ts).isNotNull()).select(
        w.start.alias("window_start"),
        (F.col(arrival) > deadline).alias("_late"),
        delay_ms.cast("long").alias("_delay_ms"),
    )
    return grouped.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_late")).alias("late_hits"),
        F.max("_delay_ms").alias("max_arrival_ms"),
    )
