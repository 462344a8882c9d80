"""Streams that keep an index: late deletes, replays, restarts, lost progress and compaction under way."""

import json
import os
import tempfile

import pyarrow.parquet as pq

from cdcflow.plans.catalog import MEMBERS_TOPIC, PRODUCTS_TOPIC, table_path
from cdcflow.plans.state import CDC_SYNC_ONTO_INDEX_SQL
from cdcflow.streaming import table_sync
from tests.compare import assert_same_rows
from tests.test_streams import split_topic


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def staged(names: list[str], folder: str) -> str:
    for n in names:
        os.link(n, os.path.join(folder, os.path.basename(n)))
    return folder


def test_upserts_survive_restarts_replays_lost_progress_and_compaction(spark, sf001):
    _, names = split_topic(sf001, 5)
    source, out = staged(names[3:], new_folder()), new_folder()  # later changes arrive first
    index = spark.read.parquet(table_path(sf001, "index_docs"))
    table_sync.run_upsert_stream(spark, source, index, out, max_files_per_trigger=1)
    table_sync.upsert_store(spark, f"{out}/index").compact()
    staged(names[:3], source)
    pq.write_table(pq.read_table(names[1]), os.path.join(source, "again.parquet"))
    table_sync.run_upsert_stream(spark, source, index.limit(0), out, max_files_per_trigger=2)
    assert_same_rows(table_sync.upserted_index(spark, out), CDC_SYNC_ONTO_INDEX_SQL, sf001)
    rows = table_sync.upserted_index(spark, out).count()
    table_sync.upsert_store(spark, f"{out}/index").compact()
    table_sync.run_upsert_stream(spark, source, index, out, checkpoint=f"{out}/_second", max_files_per_trigger=3)
    assert_same_rows(table_sync.upserted_index(spark, out), CDC_SYNC_ONTO_INDEX_SQL, sf001)
    assert table_sync.upsert_store(spark, f"{out}/index").compact(running=False).count() >= rows
    assert_same_rows(table_sync.upserted_index(spark, out), CDC_SYNC_ONTO_INDEX_SQL, sf001)


def change(lsn, op, row, table="products"):
    """A made-up change."""
    image = {"before": row} if op == "d" else {"after": row}
    return json.dumps({"payload": {"op": op, "source": {"table": table, "lsn": lsn, "ts_ms": lsn}, **image}})


def add_file(spark, folder, topic, values, start):
    rows = [(None, v, topic, 0, start + i, None) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    table.coalesce(1).write.mode("append").parquet(folder)


def test_a_delete_that_arrives_late_still_clears_the_category(spark):
    source, out = new_folder() + "/in", new_folder()
    index = spark.createDataFrame(
        [("a", False, "old", 1.0, None, 2.0, "toys"), ("b", None, "old", 1.0, None, 9.0, "toys"), ("c", False, "old", None, None, None, "toys")],
        "id string, is_deleted boolean, description string, value double, timestamp string, derived double, category string",
    )
    add_file(spark, source, PRODUCTS_TOPIC, [change(9, "c", {"id": "a", "description": "new", "category": "x"}), change(8, "u", {"id": "c", "value": 2}), "{broken"], 0)
    table_sync.run_upsert_stream(spark, source, index, out)
    got = {r["id"]: tuple(r)[1:] for r in table_sync.upserted_index(spark, out).collect()}
    assert got == {"a": (False, "new", None, None, None, "toys"), "b": (None, "old", 1.0, None, 9.0, "toys"), "c": (False, None, 2.0, None, 4.0, "toys")}
    add_file(spark, source, PRODUCTS_TOPIC, [change(5, "d", {"id": "a"}), change(4, "u", {"id": "c", "value": 7}), change(10, "d", {"id": "b"})], 5)
    table_sync.run_upsert_stream(spark, source, index, out)
    got = {r["id"]: tuple(r)[1:] for r in table_sync.upserted_index(spark, out).collect()}
    assert got == {"a": (False, "new", None, None, None, None), "c": (False, None, 2.0, None, 4.0, "toys")}
    assert [r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["invalid_json"]


def test_user_tables_equal_their_sql_in_any_batching(spark, sf001, data_root):
    settings = table_sync.label_settings()
    for folder in (sf001, os.path.join(data_root, "odd")):
        _, names = split_topic(folder, 4)
        source, out = staged(names[2:], new_folder()), new_folder()
        table_sync.run_table_sync(spark, source, out, settings, max_files_per_trigger=1)
        staged(names[:2], source)
        table_sync.run_table_sync(spark, source, out, settings)
        table_sync.table_store(spark, f"{out}/index", settings).compact()
        assert_same_rows(table_sync.synced_tables(spark, out, settings), table_sync.USER_TABLES_SYNC_SQL, folder)


def test_rows_deleted_by_the_rule_stay_deleted(spark):
    source, out, settings = new_folder() + "/in", new_folder(), table_sync.label_settings()
    add_file(spark, source, MEMBERS_TOPIC, [change(7, "u", {"id": 1, "first_name": "  "}, "members"), change(5, "c", {"id": 2, "first_name": " Éva "}, "members")], 0)
    table_sync.run_table_sync(spark, source, out, settings)
    add_file(spark, source, MEMBERS_TOPIC, [change(3, "c", {"id": 1, "first_name": "Ann"}, "members"), change(4, "t", None, "members")], 5)
    table_sync.run_table_sync(spark, source, out, settings)
    assert [tuple(r) for r in table_sync.synced_tables(spark, out, settings).collect()] == [("members", "2", "Éva", "éva")]
