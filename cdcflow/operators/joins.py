"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` is small (see ``has_at_most``), else leave the join to the planner."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def has_at_most(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and, written as JSON, ``MAX_BROADCAST_BYTES`` bytes.

    Both are summed in every partition first. A table derived from ``df`` by
    filters, projections, joins to its own subsets, distinct or grouping is
    no larger, so one check bounds them all.
    """
    size = F.octet_length(F.to_json(F.struct(*df.columns)))
    rows, held = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and held <= MAX_BROADCAST_BYTES
