"""Snapshot reads straight from a database table over JDBC.

The table is scanned in ``num_partitions`` ranges of a numeric, date or
timestamp column, so the snapshot is read by many tasks in parallel instead
of one connection; each range is one query with a ``WHERE`` on that column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cdcflow.operators.capture import snapshot_changes


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into ranges of ``partition_column`` when given.

    The bounds only decide the range boundaries; rows outside them are still
    read (by the first and last ranges).
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
        properties=props,
    )


def snapshot_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    columns: Sequence[str],
    table_name: str | None = None,
    **partitioning,
) -> DataFrame:
    """Snapshot-read changes (op ``r``) for every row of a database table."""
    rows = read_table(spark, url, table, **partitioning)
    return snapshot_changes(rows, key, table_name or table, list(columns))
