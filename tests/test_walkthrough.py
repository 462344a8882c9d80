"""The capture walkthrough: seed five rows, then double every value.

The change records are made up for the test.
"""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cdcflow.plans.search import term_search
from cdcflow.plans.sync import cdc_sync_batch
from cdcflow.operators.documents import document_size, source_size

SEED = [
    ("Product A", 10.5),
    ("Product B", 20.75),
    ("Product C", 15.0),
    ("Product D", 8.99),
    ("Product E", 12.25),
]
TS = 1700000000123456


def row(n, description, value):
    return {"id": f"00000000-0000-4000-8000-00000000000{n}", "description": description, "value": value, "timestamp": TS}


def envelope(op, before, after, lsn):
    source = {"db": "demo", "schema": "public", "table": "my_table", "lsn": lsn, "ts_ms": 1700000000000 + lsn}
    return json.dumps({"payload": {"op": op, "source": source, "before": before, "after": after}})


def walkthrough_folder() -> str:
    records = []
    for n, (description, value) in enumerate(SEED, start=1):
        records.append(envelope("r", None, row(n, description, value), n))
    for n, (description, value) in enumerate(SEED, start=1):
        records.append(envelope("u", None, row(n, description, value * 2), 10 + n))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pa.table(
        {
            "key": [json.dumps({"id": f"00000000-0000-4000-8000-00000000000{(i % 5) + 1}"}) for i in range(10)],
            "value": records,
            "topic": ["shopsrv.public.products"] * 10,
            "partition": pa.array([0] * 10, pa.int32()),
            "offset": pa.array(list(range(10)), pa.int64()),
            "timestamp": pa.array([0] * 10, pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, "change_records.parquet"))
    return folder


def test_walkthrough_index_and_search(spark):
    folder = walkthrough_folder()
    docs = {r["id"][-1]: r for r in cdc_sync_batch(spark, folder).collect()}
    assert sorted(docs) == ["1", "2", "3", "4", "5"]
    for n, (description, value) in enumerate(SEED, start=1):
        d = docs[str(n)]
        assert (d["is_deleted"], d["description"], d["timestamp"]) == (False, description, "2023-11-14T22:13:20.123Z")
        assert d["value"] == value * 2 and d["derived"] == value * 4
    assert len(term_search(spark, folder).collect()) == 5


def test_walkthrough_seed_document_sizes(spark):
    seed = spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000001", False, "Product A", 10.5, "2023-11-14T22:13:20.123Z", 21.0)],
        "id string, is_deleted boolean, description string, value double, timestamp string, derived double",
    )
    assert source_size(seed).first()["source_size"] == 157
    assert document_size(seed).first()["document_size"] == 82
