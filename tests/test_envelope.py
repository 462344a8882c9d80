import json


from cdcflow.operators.envelope import decode_changes, rejected_records, valid_changes
from cdcflow.plans.catalog import MEMBERS, PRODUCTS

SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
TOPIC = "shopsrv.public.products"


def env(op, before=None, after=None, lsn=1, table="products"):
    return json.dumps(
        {"payload": {"op": op, "source": {"table": table, "lsn": lsn, "ts_ms": 0}, "before": before, "after": after}}
    )


def records(spark, values, topic=TOPIC):
    rows = [(None, v, topic, 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def reasons(spark, values, spec=PRODUCTS, topic=TOPIC):
    decoded = decode_changes(records(spark, values, topic), spec)
    return [r["reason"] for r in decoded.orderBy("offset").collect()]


def test_reject_reasons_in_order(spark):
    # Made-up records for the test, several deliberately broken.
    row = {"id": "a", "description": "d", "value": 1.5, "timestamp": 5}
    values = [
        '{"payload":{"op":"c"',  # cut off
        "{x",
        "",
        "just some junk words",
        '{"payload":{}} trailing words',
        "{}",
        '{"payload":"text"}',
        env("x", after=row),
        json.dumps({"payload": {"op": "c", "after": row}}),
        env("c", after={"id": None}),
        env("d", before=None),
        env("c", after={**row, "value": "abc"}),
        env("c", after={**row, "timestamp": 1.5}),
        env("c", after={**row, "id": 7}),
        env("c", after=row),
        env("d", before={"id": "a"}),
        env("m"),
        env("t"),
    ]
    assert reasons(spark, values) == [
        "invalid_json",
        "invalid_json",
        "invalid_json",
        "invalid_json",
        "invalid_json",
        "no_payload",
        "no_payload",
        "unknown_op",
        "no_source",
        "missing_id",
        "missing_id",
        "bad_type",
        "bad_type",
        "bad_type",
        None,
        None,
        None,
        None,
    ]


def test_member_ids_must_be_integers(spark):
    topic = "shopsrv.inventory.members"
    values = [env("c", after={"id": 5, "first_name": "Ann"}, table="members"), env("c", after={"id": "5"}, table="members")]
    assert reasons(spark, values, MEMBERS, topic) == [None, "bad_type"]


def test_delete_image_and_fields(spark):
    values = [
        env("d", before={"id": "a", "description": "old", "value": None}, lsn=2),
        env("u", after={"id": "b", "description": None, "value": None, "timestamp": None, "extra": 1}, lsn=3),
    ]
    decoded = valid_changes(decode_changes(records(spark, values), PRODUCTS)).orderBy("lsn").collect()
    assert [(r["op"], r["id"], r["description"], r["value"], r["timestamp"]) for r in decoded] == [
        ("d", "a", "old", None, None),
        ("u", "b", None, None, None),
    ]


def test_rejected_records_keep_raw_value(spark):
    decoded = decode_changes(records(spark, ["{x", env("c", after={"id": "a"})]), PRODUCTS)
    rows = rejected_records(decoded).collect()
    assert [(r["value"], r["reason"]) for r in rows] == [("{x", "invalid_json")]


def test_parse_happens_once_per_record(spark):
    decoded = decode_changes(records(spark, [env("c", after={"id": "a"})]), PRODUCTS)
    plan = valid_changes(decoded).select("id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    # The second parse only runs for records the first one flags as unusable.
    assert plan.count("parseJson") <= 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


VALID = (
    '{"payload": {"op": "c", "ts_ms": 2, "source": {"db": "shop", "schema": "public", "table": "products", "lsn": 1, "ts_ms": 1},'
    ' "before": null, "after": {"id": "a", "description": "x", "value": 1.5, "timestamp": 3, "category": null}}}'
)
# Deliberately corrupted copies of a valid change.
NOT_ONE_OBJECT = [
    VALID + "}", VALID + VALID, VALID + " junk }", VALID + " junk", VALID.replace('"', "'"), VALID.replace("1.5", "NaN"),
    "[" + VALID + "]", VALID + "," + VALID, "null", "1", '"text"', "", VALID[:-2],
]


def test_text_that_is_not_one_json_object_is_invalid_everywhere(spark):
    from cdcflow.operators.envelope import decode_changes, parse_envelopes
    from cdcflow.plans.catalog import PRODUCTS, PRODUCTS_TOPIC

    rows = [(None, v, PRODUCTS_TOPIC, 0, i, None) for i, v in enumerate([VALID, " \n" + VALID + "\t\n", '{"a": 1}', '{"payload": 7}', *NOT_ONE_OBJECT])]
    records = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    reasons = [r["reason"] for r in decode_changes(records, PRODUCTS).orderBy("offset").collect()]
    assert reasons == [None, None, "no_payload", "no_payload"] + ["invalid_json"] * len(NOT_ONE_OBJECT)
    parsed = parse_envelopes(records).where("offset > 3")
    made = [c for c in parsed.columns if c not in (*records.columns, "is_object", "has_payload", "has_source")]
    assert all(r[c] is None for r in parsed.collect() for c in made)


def test_text_that_closes_the_wrapping_list_is_invalid(spark):
    """Corrupted on purpose: a valid change followed by text that would open another list."""
    nested = VALID.replace('"category": null', '"category": null, "tags": [{"a": 1}], "more": 2')
    values = [VALID + '],"q":[1', VALID + '],"r":[' + VALID, VALID + ' ] , "z":1,"q":[1', nested]
    assert reasons(spark, values) == ["invalid_json"] * 3 + [None]
