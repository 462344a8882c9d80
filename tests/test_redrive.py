"""Repaired rejects and export histories, with rows worked out by hand."""

import datetime as dt
import json
import math

from cdcflow.operators.index_store import current_index
from cdcflow.plans.catalog import PRODUCTS_TOPIC, table_path
from cdcflow.plans.redrive import redrive_rejects
from tests.test_table_sync import change, new_folder


def test_repaired_changes_never_undo_newer_ones(spark):
    folder, out = new_folder(), new_folder()
    rows = [  # made up: record key, value
        (None, change(5, "c", {"id": "a", "value": 1})),
        ('{"id":"a"}', change(4, "u", {"value": 2})),
        ('{"id":"b"}', change(6, "c", {"id": None, "value": "many", "description": 'say "é"'})),
        ('{"id":"b"}', change(3, "u", {"value": 9})),
        ('{"id":7}', change(8, "u", {"value": 9})),
        ('{"id":"a"}', "{broken"),
        ('{"id":"a"}', change(9, "u", None)),
        ('{"id":"c"}', change(7, "d", {"id": None})),
        (None, change(2, "c", {"id": "c", "value": 3})),
        ("no json", change(10, "u", {"id": "d", "value": True, "timestamp": "today"})),
    ]
    records = [(k, v, PRODUCTS_TOPIC, 0, n, None) for n, (k, v) in enumerate(rows)]
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    spark.createDataFrame(records + records[2:4], schema).write.parquet(table_path(folder, "change_records"))
    for _ in range(2):  # running it again changes nothing
        report = {r["offset"]: (r["reason"], r["outcome"]) for r in redrive_rejects(spark, folder, out=out).collect()}
        assert report == {
            1: ("missing_id", "superseded"), 2: ("missing_id", "applied"), 3: ("missing_id", "superseded"), 4: ("missing_id", "rejected"),
            5: ("invalid_json", "rejected"), 6: ("missing_id", "rejected"), 7: ("missing_id", "applied"), 9: ("bad_type", "rejected"),
        }
        index = {r["id"]: (r["value"], r["description"]) for r in current_index(spark, f"{out}/index").collect()}
        assert index == {"a": (1.0, None), "b": (None, 'say "é"')}
        assert spark.read.parquet(f"{out}/rejects").count() == 4


def test_a_repair_of_the_users_own(spark):
    folder, out = new_folder(), new_folder()
    bad = json.dumps({"payload": {"op": "c", "source": {"table": "products", "lsn": 1}, "after": {"id": "a", "value": "1"}}})
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    spark.createDataFrame([(None, bad, PRODUCTS_TOPIC, 0, 0, None)], schema).write.parquet(table_path(folder, "change_records"))
    report = redrive_rejects(spark, folder, lambda r: r.selectExpr("key", "replace(value, '\"1\"', '1') AS value", "topic", "partition", "offset", "timestamp"), out)
    assert [tuple(r) for r in report.collect()] == [(0, 0, "bad_type", "applied")]
    assert [r["value"] for r in current_index(spark, f"{out}/index").collect()] == [1.0]
