import pytest
from pyspark.sql import functions as F

from cdcflow.functions import OPERATION_LABELS, micros_to_iso, operation_name
from cdcflow.operators.documents import document_size, documents_to_json, source_size

MATCH = ["Product A", "PRODUCT", "by-product", "a product."]
NO_MATCH = ["Products", "byproduct", "product_a", "product's", "", None]


def test_micros_to_iso(spark):
    df = spark.createDataFrame([(1700000000123456,), (-1500,), (0,), (None,)], "us bigint")
    got = [r[0] for r in df.select(micros_to_iso(F.col("us"))).collect()]
    assert got == ["2023-11-14T22:13:20.123Z", "1969-12-31T23:59:59.999Z", "1970-01-01T00:00:00.000Z", None]


def test_operation_labels(spark):
    codes = [*OPERATION_LABELS, "x", None]
    df = spark.createDataFrame([(c,) for c in codes], "op string")
    got = [r[0] for r in df.select(operation_name(F.col("op"))).collect()]
    assert got == [*OPERATION_LABELS.values(), None, None]
    assert OPERATION_LABELS["r"] == "read (applies to only snapshots)"


def _walkthrough_doc(spark):
    return spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000001", False, "Product A", 10.5, "2023-11-14T22:13:20.123Z", 21.0)],
        "id string, is_deleted boolean, description string, value double, timestamp string, derived double",
    )


def test_document_and_source_size(spark):
    doc = _walkthrough_doc(spark)
    assert document_size(doc).first()["document_size"] == 82
    assert source_size(doc).first()["source_size"] == 157


def test_document_size_spells_doubles_like_the_jvm(spark):
    doc = spark.createDataFrame(
        [("a", False, None, 1.0e7, None, 1.2345678e8)],
        "id string, is_deleted boolean, description string, value double, timestamp string, derived double",
    )
    # "a" + "false" + "1.0E7" + "1.2345678E8"
    assert document_size(doc).first()["document_size"] == 1 + 5 + 5 + 11


def test_documents_to_json_stub_and_nulls(spark):
    rows = spark.createDataFrame(
        [("x", True, None, None, None, None), ("y", False, None, 2.0, None, 4.0)],
        "id string, is_deleted boolean, description string, value double, timestamp string, derived double",
    )
    out = {r["id"]: r["json"] for r in documents_to_json(rows).collect()}
    assert out["x"] == '{"id":"x","is_deleted":true}'
    assert out["y"] == (
        '{"id":"y","is_deleted":false,"description":null,"value":2.0,"timestamp":null,"derived":4.0}'
    )
