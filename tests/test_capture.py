import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cdcflow.operators.capture import publish_changes, update_rows
from cdcflow.plans.changes import select_sources

TABLE = "id string, description string, value double"


def test_update_with_predicate_null_counts_as_false(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("b", "y", None), ("c", "z", 5.0), ("a", "x", 1.0)], TABLE)
    out = update_rows(rows, "id", {"value": F.col("value") * 2}, where=F.col("value") > 2)
    got = [tuple(r) for r in out.select("op", "id", "description", "before_value", "after_value").collect()]
    assert got == [("u", "c", "z", 5.0, 10.0)]


def test_publish_puts_tombstone_right_after_delete(spark):
    changes = spark.createDataFrame(
        [("d", "a", "x", 1.0, None, None), ("c", "b", None, None, "y", 2.0), ("u", "c", "z", 1.0, "z", 3.0)],
        "op string, id string, before_description string, before_value double, "
        "after_description string, after_value double",
    )
    records = publish_changes(changes, "id", ["description", "value"], "p.s.t", "s", "t", 4, ts_columns=())
    rows = sorted(records.collect(), key=lambda r: (r["partition"], r["offset"]))
    by_key = {}
    for r in rows:
        by_key.setdefault(json.loads(r["key"])["id"], []).append(r)
    delete, tomb = by_key["a"]
    assert json.loads(delete["value"])["payload"]["after"] is None and not delete["tombstone"]
    assert tomb["value"] is None and tomb["tombstone"] and tomb["offset"] == delete["offset"] + 1
    create = json.loads(by_key["b"][0]["value"])["payload"]
    assert create["before"] is None and create["after"] == {"id": "b", "description": "y", "value": 2.0}
    assert create["source"] == {"schema": "s", "table": "t"}


def test_select_sources_lists(spark):
    def env(db, schema, table):
        return json.dumps({"payload": {"op": "c", "source": {"db": db, "schema": schema, "table": table}}})

    # Made-up records for the test.
    values = [env("shop", "inventory", "members"), env("shop", "public", "products"), env("other", "inventory", "x"), None, "{x"]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = len(values)
    pq.write_table(
        pa.table(
            {
                "key": pa.array([None] * n, pa.string()),
                "value": values,
                "topic": ["t1", "t2", "t1", "t1", "t1"],
                "partition": pa.array([0] * n, pa.int32()),
                "offset": pa.array(list(range(n)), pa.int64()),
                "timestamp": pa.array([0] * n, pa.timestamp("us", tz="UTC")),
            }
        ),
        os.path.join(folder, "change_records.parquet"),
    )
    def offsets(df):
        return sorted(r["offset"] for r in df.collect())

    assert offsets(select_sources(spark, folder)) == [0, 2]
    assert offsets(select_sources(spark, folder, databases=["shop"], schemas=None)) == [0, 1]
    assert offsets(select_sources(spark, folder, schemas=None, tables=["x"], topics=["t1"])) == [2]
    assert offsets(select_sources(spark, folder, schemas=None, topics=["t2"])) == [1]
