"""Laws checked on random small inputs, against plain Python definitions."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cdcflow.operators.capture import apply_changes, capture_changes
from cdcflow.operators.state import upsert_documents

INDEX = "id string, description string, category string"
CHANGES = "id string, op string, lsn bigint, description string"

ids = st.sampled_from(["a", "b", "c", "d"])
texts = st.one_of(st.none(), st.sampled_from(["x", "y", "X ", ""]))


def replay_upserts(index, log):
    """Apply changes one by one in lsn order: upserts overwrite the sent field and
    keep the category, deletes drop the whole document."""
    docs = {i: {"description": d, "category": c} for i, d, c in index}
    for i, op, _lsn, d in sorted(log, key=lambda r: r[2]):
        if op == "d":
            docs.pop(i, None)
        else:
            docs.setdefault(i, {"category": None})["description"] = d
    return sorted((i, v["description"], v["category"]) for i, v in docs.items())


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(ids, st.tuples(texts, texts), max_size=4),
    st.lists(st.tuples(ids, st.sampled_from(["c", "u", "d", "r"]), texts), max_size=8),
)
def test_upsert_equals_sequential_replay(spark, index, changes):
    index_rows = [(i, d, c) for i, (d, c) in index.items()]
    log = [(i, op, n + 1, d) for n, (i, op, d) in enumerate(changes)]
    target = spark.createDataFrame(index_rows, INDEX)
    out = upsert_documents(target, spark.createDataFrame(log, CHANGES), "id", ["description"])
    assert sorted(tuple(r) for r in out.collect()) == replay_upserts(index_rows, log)


values = st.one_of(st.none(), st.sampled_from([1.5, -2.0, 0.0, float("nan")]))
TABLE = "id string, description string, value double"


def canon(rows):
    return sorted((i, d, "NaN" if v is not None and math.isnan(v) else v) for i, d, v in rows)


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(ids, st.tuples(texts, values), max_size=4),
    st.dictionaries(ids, st.tuples(texts, values), max_size=4),
    st.booleans(),
)
def test_applying_captured_changes_to_old_gives_new(spark, old, new, repeat):
    old_rows = [(i, d, v) for i, (d, v) in old.items()]
    new_rows = [(i, d, v) for i, (d, v) in new.items()]
    # Retried export chunks repeat rows exactly; they must count once.
    old_df = spark.createDataFrame(old_rows + (old_rows[:1] if repeat else []), TABLE)
    new_df = spark.createDataFrame(new_rows, TABLE)
    changes = capture_changes(old_df, new_df, "id", ["description", "value"])
    ops = {r["id"]: r["op"] for r in changes.collect()}
    for i in set(old) | set(new):
        if i not in old:
            assert ops[i] == "c"
        elif i not in new:
            assert ops[i] == "d"
        elif canon([(i, *old[i])]) != canon([(i, *new[i])]):
            assert ops[i] == "u"
        else:
            assert i not in ops
    rebuilt = apply_changes(old_df, changes, "id", ["description", "value"])
    assert canon(tuple(r) for r in rebuilt.collect()) == canon(new_rows)
