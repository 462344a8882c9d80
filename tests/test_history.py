"""Jobs about change over time, on rows worked out by hand."""

import datetime as dt
import json
import os

import pytest

from cdcflow.operators.quantiles import exact_percentiles
from cdcflow.plans.catalog import PRODUCTS_TOPIC

DAY = 86_400_000


@pytest.fixture()
def products(spark, scratch, request):
    """Write made-up product changes (lsn, day, op, row) as a change log; return its folder."""

    def write(changes):
        folder = f"{scratch}/{request.node.name}"
        values = [
            json.dumps({"payload": {"op": op, "source": {"table": "products", "lsn": lsn, "ts_ms": day * DAY + lsn}, "before" if op == "d" else "after": row}})
            for lsn, day, op, row in changes
        ]
        rows = [(None, v, PRODUCTS_TOPIC, 0, i, None) for i, v in enumerate(values + values[:2])]
        spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp").write.parquet(f"{folder}/change_records.parquet")
        return folder

    return write


def test_percentiles_by_rank(spark):
    values = {1: list(range(1, 101)), 2: [7], 3: [-200_000, -1, 0, 70_000, 10**12], 4: [5] * 99 + [10**9]}
    table = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g int, v bigint")
    got = {r["g"]: (r["p50"], r["p95"], r["p100"]) for r in exact_percentiles(table, "g", "v", [50, 95, 100]).collect()}
    assert got == {1: (50, 95, 100), 2: (7, 7, 7), 3: (0, 10**12, 10**12), 4: (5, 5, 10**9)}
