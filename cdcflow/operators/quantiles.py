"""Exact percentiles of whole numbers per group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 16


def exact_percentiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Per group, p<percent>: the smallest value that at least so many percent of the group's do not exceed.

    Values are counted, the counts added up over ranges of 2**16 values, and
    only the range that holds the wanted rank is looked at value by value. A
    window thus sees one row per range of a group, or one per value of a range.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.shiftright(value, RANGE_BITS))
    ranges = counts.groupBy(group, "_range").agg(F.sum("_n").alias("_n"))
    so_far = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumns({"_upto": F.sum("_n").over(so_far), "_all": F.sum("_n").over(Window.partitionBy(group))})
    ranks = ranges.withColumn("_percent", F.explode(F.array(*[F.lit(p) for p in percents]))).withColumn("_rank", F.expr("(_all * _percent + 99) div 100"))
    wanted = ranks.where((F.col("_rank") > F.col("_upto") - F.col("_n")) & (F.col("_rank") <= F.col("_upto")))
    wanted = wanted.select(group, "_range", "_percent", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rest"))
    inside = Window.partitionBy(group, "_percent").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = counts.join(wanted, [group, "_range"]).withColumn("_upto", F.sum("_n").over(inside)).where(F.col("_upto") >= F.col("_rest"))
    return found.groupBy(group).agg(*[F.min(F.when(F.col("_percent") == p, F.col(value))).alias(f"p{p}") for p in percents])
