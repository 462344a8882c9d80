import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcflow.operators.index_store import current_index, stored_rows, write_batch
from cdcflow.operators.state import delete_by_id, fold_changes, upsert_documents

SCHEMA = "source_table string, id string, op string, lsn bigint, description string"


def fold(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    out = fold_changes(df, ["description"], materialize=False, **kw)
    return sorted((r["id"], r["op"], r["lsn"], r["description"]) for r in out.collect())


def replay(rows):
    """Sequential dictionary replay of a change log, the definition of current state."""
    state, truncated = {}, {}
    for table, key, op, lsn, desc in sorted(rows, key=lambda r: r[3]):
        if op == "t":
            state = {k: v for k, v in state.items() if k[0] != table}
            truncated[table] = lsn
        elif op == "d":
            state.pop((table, key), None)
        else:
            state[(table, key)] = (key, op, lsn, desc)
    return sorted(state.values())


def test_last_change_wins_and_deletes_remove(spark):
    rows = [
        ("p", "a", "c", 1, "one"),
        ("p", "a", "u", 3, "three"),
        ("p", "b", "c", 2, "b"),
        ("p", "b", "d", 5, None),
        ("p", "b", "u", 4, "late older update"),
    ]
    assert fold(spark, rows) == [("a", "u", 3, "three")]


def test_truncate_voids_earlier_changes(spark):
    rows = [("m", "1", "c", 3, "x"), ("m", None, "t", 5, None), ("m", "2", "c", 7, "y")]
    assert fold(spark, rows) == [("2", "c", 7, "y")]


changes = st.lists(
    st.tuples(
        st.sampled_from(["p", "q"]),
        st.sampled_from(["a", "b", "c"]),
        st.sampled_from(["r", "c", "u", "d", "u", "t"]),
        st.text(alphabet="xyz", max_size=2),
    ),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(changes, st.randoms(use_true_random=False))
def test_fold_equals_sequential_replay_and_ignores_order_and_copies(spark, log, rnd):
    rows = [(t, None if op == "t" else k, op, i + 1, d) for i, (t, k, op, d) in enumerate(log)]
    expected = replay(rows)
    copies = rows + rnd.sample(rows, len(rows) // 2)
    random.Random(1).shuffle(copies)
    assert fold(spark, copies) == expected


INDEX = "id string, description string, category string"
CHANGES = "id string, op string, lsn bigint, description string"


def test_upsert_keeps_unsent_fields_until_a_delete(spark):
    index = spark.createDataFrame([("a", "old", "tools"), ("b", "old", "toys"), ("c", "keep", "home")], INDEX)
    log = spark.createDataFrame(
        [
            ("a", "u", 1, None),  # explicit null overwrites
            ("b", "d", 2, None),
            ("b", "c", 3, "new"),  # recreated: category starts null
            ("d", "u", 4, "fresh"),  # unknown id is inserted
            ("e", "d", 5, None),  # delete of an absent id does nothing
        ],
        CHANGES,
    )
    out = upsert_documents(index, log, "id", ["description"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", None, "tools"), ("b", "new", None), ("c", "keep", "home"), ("d", "fresh", None)]


def test_delete_by_id_only_when_last_change_is_delete(spark):
    index = spark.createDataFrame([("a", "x", None), ("b", "y", None)], INDEX)
    log = spark.createDataFrame([("a", "d", 1, None), ("b", "d", 1, None), ("b", "c", 2, "z")], CHANGES)
    assert [r["id"] for r in delete_by_id(index, log, "id").collect()] == ["b"]


def test_fold_is_one_partial_aggregate_per_key(spark):
    df = spark.createDataFrame([("p", "a", "c", 1, "x")], SCHEMA)
    plan = fold_changes(df, ["description"], materialize=False)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_fold_of_decoded_changes_shuffles_once(spark):
    import json
    import re

    from cdcflow.operators.envelope import decode_changes, valid_changes
    from cdcflow.plans.catalog import PRODUCTS

    # Made-up change records for the test.
    values = [
        json.dumps({"payload": {"op": "c", "source": {"table": "p", "lsn": i}, "after": {"id": f"k{i % 3}"}}})
        for i in range(40)
    ]
    records = spark.createDataFrame(
        [(None, v, "t", 0, i, None) for i, v in enumerate(values)],
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
    ).repartition(spark.sparkContext.defaultParallelism)
    changes = valid_changes(decode_changes(records, PRODUCTS), ("r", "c", "u", "d", "t"))
    folded = fold_changes(changes, ["description"], materialize=False)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    # The rows cross the network once, keyed by (table, id); the truncate
    # markers (one row per table) are broadcast, never joined by table alone.
    by_key = re.findall(r"^[\s:+\-|]*Exchange hashpartitioning\(source_table#\d+, id#\d+", plan, re.M)
    assert len(by_key) == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert sorted(r["id"] for r in folded.collect()) == ["k0", "k1", "k2"]


def test_a_custom_delete_rule_holds_in_a_stored_index(spark, tmp_path):
    """An empty description deletes a row here, and op d does not."""
    rows = [("p", "a", "c", 1, "x"), ("p", "a", "u", 2, ""), ("p", "b", "c", 3, "y"), ("p", "c", "c", 4, "z"), ("p", "c", "d", 5, "last")]
    rule = F.col("description") == ""
    assert fold(spark, rows, is_delete=rule) == [("b", "c", 3, "y"), ("c", "u", 5, "last")]
    changes = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1D AS value", "0L AS timestamp_us")
    folded = fold_changes(changes, ["description", "value", "timestamp_us"], keep_deletes=True, materialize=False, is_delete=rule)
    write_batch(stored_rows(folded), str(tmp_path), 0)
    assert sorted((r["id"], r["description"]) for r in current_index(spark, str(tmp_path)).collect()) == [("b", "y"), ("c", "last")]


def test_one_row_per_id_whatever_table_its_changes_name(spark, scratch):
    """Made-up member and product changes that name two tables, or none."""
    import json

    from cdcflow.plans.catalog import MEMBERS_TOPIC, PRODUCTS_TOPIC
    from cdcflow.plans.state import current_state
    from cdcflow.plans.sync import cdc_sync_batch

    def change(lsn, row, table, op="c"):
        return json.dumps({"payload": {"op": op, "source": {"lsn": lsn, "ts_ms": lsn} | ({"table": table} if table else {}), "after": row}})

    rows = [
        (MEMBERS_TOPIC, change(1, {"id": 1, "first_name": "Ann"}, "members")),
        (MEMBERS_TOPIC, change(2, {"id": 1, "first_name": "Anna"}, "members_new")),
        (MEMBERS_TOPIC, change(3, {"id": 2, "first_name": "Bob"}, None)),
        (PRODUCTS_TOPIC, change(4, {"id": "a", "description": "old"}, "products")),
        (PRODUCTS_TOPIC, change(5, {"id": "b"}, "products")),
        (PRODUCTS_TOPIC, change(6, None, "products_new", "t")),
        (PRODUCTS_TOPIC, change(7, {"id": "a", "description": "mid"}, "products")),
        (PRODUCTS_TOPIC, change(8, {"id": "a", "description": "new"}, "products_new")),
    ]
    table = spark.createDataFrame([(None, v, t, 0, i, None) for i, (t, v) in enumerate(rows)], "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    table.write.parquet(f"{scratch}/two-names/change_records.parquet")
    assert sorted(map(tuple, current_state(spark, f"{scratch}/two-names").collect())) == [(1, "Anna", 2), (2, "Bob", 3)]
    assert [(r["id"], r["description"]) for r in cdc_sync_batch(spark, f"{scratch}/two-names").collect()] == [("a", "new")]
