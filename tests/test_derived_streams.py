"""Streams that keep a term table, category totals and a shared index: restarts, replays, late changes and lost progress."""

import os

import pyarrow.parquet as pq

from cdcflow.plans.catalog import PRODUCTS_TOPIC, table_path
from cdcflow.plans.search import TERM_SEARCH_SQL
from cdcflow.streaming import category_totals, shared_index, term_table
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_streams import split_topic
from tests.test_table_sync import add_file, change, new_folder, staged


def test_terms_equal_their_sql_after_restarts_replays_and_lost_progress(spark, sf001):
    _, names = split_topic(sf001, 4)
    source, out = staged(names[2:], new_folder()), new_folder()  # later changes arrive first
    term_table.run_term_table(spark, source, out, max_files_per_trigger=1)
    staged(names[:2], source)
    pq.write_table(pq.read_table(names[3]), os.path.join(source, "again.parquet"))
    term_table.run_term_table(spark, source, out)
    assert_same_rows(term_table.current_terms(spark, out), term_table.TERM_TABLE_SQL, sf001)
    found = {r["id"] for r in term_table.ids_with_any_term(spark, out, ["product", None]).collect()}
    assert found == {r[0] for r in duckdb_rows(TERM_SEARCH_SQL, sf001)[1]}
    term_table.term_store(spark, out).compact()
    term_table.run_term_table(spark, source, out, checkpoint=f"{out}/_second")
    assert_same_rows(term_table.current_terms(spark, out), term_table.TERM_TABLE_SQL, sf001)


def test_terms_of_earlier_descriptions_and_truncated_rows_go(spark):
    source, out = new_folder() + "/in", new_folder()
    rows = [change(5, "c", {"id": "a", "description": "Red red box"}), change(6, "c", {"id": "b", "description": "box"}), change(7, "c", {"id": "c", "description": None})]
    add_file(spark, source, PRODUCTS_TOPIC, rows, 0)
    term_table.run_term_table(spark, source, out)
    assert sorted(tuple(r) for r in term_table.current_terms(spark, out).collect()) == [("box", "a"), ("box", "b"), ("red", "a")]
    add_file(spark, source, PRODUCTS_TOPIC, [change(8, "u", {"id": "a", "description": "blue box"}), change(4, "u", {"id": "b", "description": "old"}), change(9, "d", {"id": "c"})], 5)
    term_table.run_term_table(spark, source, out)
    assert sorted(tuple(r) for r in term_table.current_terms(spark, out).collect()) == [("blue", "a"), ("box", "a"), ("box", "b")]
    add_file(spark, source, PRODUCTS_TOPIC, [change(7, "t", None), change(3, "c", {"id": "c", "description": "late"})], 9)
    term_table.run_term_table(spark, source, out)
    assert sorted(tuple(r) for r in term_table.current_terms(spark, out, ["box", "late"]).collect()) == [("box", "a")]


def test_many_ids_share_few_pieces_of_state(spark, monkeypatch):
    monkeypatch.setattr(term_table, "ID_GROUPS", 3)
    source, out = new_folder() + "/in", new_folder()
    add_file(spark, source, PRODUCTS_TOPIC, [change(i + 1, "c", {"id": f"p{i}", "description": f"box n{i}"}) for i in range(40)], 0)
    term_table.run_term_table(spark, source, out)
    newer = [change(100 + i, "u", {"id": f"p{i}", "description": "bag"}) for i in range(0, 40, 2)]
    add_file(spark, source, PRODUCTS_TOPIC, newer + [change(0, "u", {"id": "p1", "description": "late"})], 50)
    term_table.run_term_table(spark, source, out)
    expected = [("bag", f"p{i}") for i in range(0, 40, 2)] + [(t, f"p{i}") for i in range(1, 40, 2) for t in ("box", f"n{i}")]
    assert sorted(tuple(r) for r in term_table.current_terms(spark, out).collect()) == sorted(expected)
    assert spark.read.format("statestore").load(f"{out}/_checkpoint").count() <= 3


def test_a_term_search_filters_the_stored_files_by_term(spark):
    source, out = new_folder() + "/in", new_folder()
    add_file(spark, source, PRODUCTS_TOPIC, [change(5, "c", {"id": "a", "description": "box"})], 0)
    term_table.run_term_table(spark, source, out)
    plan = term_table.ids_with_any_term(spark, out, ["box"])._jdf.queryExecution().toString()
    assert "EqualTo(term,box)" in plan or "In(term, [box])" in plan


def test_category_totals_leave_no_trace_of_old_values(spark):
    source, out = new_folder() + "/in", new_folder()
    rows = [change(1, "c", {"id": "a", "value": 1e300, "category": "x"}), change(2, "c", {"id": "b", "value": 0.25, "category": "x"}), change(3, "c", {"id": "c", "category": ""}), "{broken"]
    add_file(spark, source, PRODUCTS_TOPIC, rows, 0)
    category_totals.run_category_totals(spark, source, out)
    add_file(spark, source, PRODUCTS_TOPIC, [change(5, "u", {"id": "a", "value": 3, "category": 7})], 5)
    category_totals.run_category_totals(spark, source, out)
    totals = category_totals.totals_store(spark, out).table()
    assert {tuple(r) for r in totals.collect()} == {("x", 1, 0.25), ("", 1, 0.0), (None, 1, 3.0)}
    assert [r["reason"] for r in spark.read.parquet(f"{out}/rejects").collect()] == ["invalid_json"]
    add_file(spark, source, PRODUCTS_TOPIC, [change(9, "t", None)], 9)
    category_totals.run_category_totals(spark, source, out)
    assert category_totals.totals_store(spark, out).table().count() == 0


def test_category_totals_equal_their_sql(spark, sf001):
    _, names = split_topic(sf001, 3)
    source, out = staged(names[1:], new_folder()), new_folder()
    category_totals.run_category_totals(spark, source, out, max_files_per_trigger=1)
    staged(names[:1], source)
    category_totals.run_category_totals(spark, source, out)
    assert_same_rows(category_totals.totals_store(spark, out).table(), category_totals.CATEGORY_TOTALS_SQL, sf001)


def test_two_streams_share_an_index_even_if_one_starts_over(spark, sf001, data_root):
    for folder in (sf001, os.path.join(data_root, "odd")):
        _, names = split_topic(folder, 2)
        exports = pq.read_table(table_path(folder, "table_exports"))
        changes, exported, out = staged(names[1:], new_folder()), new_folder(), new_folder()
        pq.write_table(exports.slice(exports.num_rows // 2), os.path.join(exported, "new.parquet"))
        shared_index.run_exports(spark, exported, out)
        shared_index.run_changes(spark, changes, out)
        pq.write_table(exports.slice(0, exports.num_rows // 2), os.path.join(exported, "old.parquet"))
        staged(names[:1], changes)
        shared_index.run_changes(spark, changes, out)
        shared_index.run_exports(spark, exported, out, checkpoint=f"{out}/_afresh", max_files_per_trigger=1)
        assert_same_rows(shared_index.shared_documents(spark, out), shared_index.SHARED_INDEX_SQL, folder)
