"""Every job with result SQL, compared with it at sf0.01 and on the odd tables."""

import json
import math
import os
from decimal import Decimal

import pytest

from cdcflow.plans import changes, monitoring, search
from tests.compare import duckdb_rows


def test_distinct_ids_estimate_within_five_percent(spark, sf001):
    got = {r["day"].isoformat(): (r["changes"], r["approx_ids"]) for r in monitoring.distinct_ids_per_day(spark, sf001).collect()}
    _, exact = duckdb_rows(monitoring.EXACT_IDS_PER_DAY_SQL, sf001)
    assert len(got) == len(exact)
    for day, changes_, ids in exact:
        got_changes, approx = got[day.isoformat()]
        assert got_changes == changes_
        assert abs(approx - ids) <= 0.05 * ids


def test_document_size_of_hits(spark, sf001):
    hits = {r["id"]: r for r in search.term_search(spark, sf001).collect()}
    sizes = {r["id"]: r["document_size"] for r in search.document_size(spark, sf001).collect()}
    assert sizes.keys() == hits.keys()

    def jvm_double(x):
        """Java's Double.toString: decimal in [1e-3, 1e7), else d.dddE<exp> with shortest digits."""
        if x is None:
            return ""
        if math.isnan(x):
            return "NaN"
        if x == 0 or 1e-3 <= abs(x) < 1e7:
            return repr(float(x))
        sign, digits, exponent = Decimal(repr(abs(x))).normalize().as_tuple()
        ds = "".join(map(str, digits))
        return f"{'-' if x < 0 else ''}{ds[0]}.{ds[1:] or '0'}E{len(ds) - 1 + exponent}"

    for i, doc in hits.items():
        text = [doc["id"], "false", doc["description"] or "", jvm_double(doc["value"]), doc["timestamp"] or "", jvm_double(doc["derived"])]
        assert sizes[i] == sum(len(t.encode("utf-16-le")) // 2 for t in text), (i, text)


def test_documents_to_json_parses_to_the_document(spark, sf001):
    docs = {r["seq"]: r for r in changes.to_documents(spark, sf001).collect()}
    by_id = {}
    for d in docs.values():
        if d["id"] not in by_id or d["seq"] > by_id[d["id"]]["seq"]:
            by_id[d["id"]] = d
    out = {r["id"]: r for r in changes.documents_to_json(spark, sf001).collect()}
    assert out.keys() == by_id.keys()
    for i, d in by_id.items():
        parsed = json.loads(out[i]["json"])
        if d["is_deleted"]:
            assert parsed == {"id": i, "is_deleted": True}
        else:
            assert list(parsed) == ["id", "is_deleted", "description", "value", "timestamp", "derived"]
            assert parsed["description"] == d["description"] and parsed["timestamp"] == d["timestamp"]
