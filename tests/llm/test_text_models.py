"""Language, toxicity and personal-data operators on small tables."""

import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cdcflow.llm import language_id, toxicity

DOCS = "doc_id long, text string, lang string, spans string, toxicity string"
ODD_TEXTS = [None, "", "   ", "123 456", "\n\n", "word " * 50_000, "é" * 100_000, "9" * 200_000, "a@" * 5_000]


def odd_docs(spark):
    """Odd texts, each twice, with columns whose names clash with new ones."""
    return spark.createDataFrame([(i // 2, t, None, "x", "y") for i, t in enumerate(t for t in ODD_TEXTS for _ in (0, 1))], DOCS)


# --- personal data -------------------------------------------------------

# Made-up text for the test; none of it belongs to a person.
PERSONAL = [
    "mail a.b@c.d.e, x@y and p@q.r_s@t.uv now 1.2.3.4.5.6.7.8 or 300.1.1.1",
    "card 4000 0000 0000 0002 or 4000-0000-0000-0003; +1 (212) 555-0147 and +12 3 or +1",
    "é é 10.0.0.1 a@b.c@d.e +49 30 5550 0123. 4000000000000002",
]


def plain_spans(text):
    """The documented patterns, run as they are written."""
    found = []
    for k, (kind, pattern) in enumerate(
        [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
        ]
    ):
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
            if {"email": True, "ip": max(map(int, re.findall("[0-9]+", m[0]) or [0])) < 256, "card": 14 <= len(d) <= 19 and luhn, "phone": 10 <= len(d) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


# --- toxicity ------------------------------------------------------------


def test_factorization_machine_learns_a_pair_of_terms():
    """Neither word alone is toxic; both together are."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 2, 800), rng.integers(0, 2, 800)
    texts = [" ".join(["filler"] + ["aaaa"] * x + ["bbbb"] * y) for x, y in zip(a, b)]
    model = toxicity.train([toxicity.hashed_terms(t) for t in texts], (a & b).astype(float))
    score = lambda t: toxicity._scorer(model)([t])[0][0].as_py()
    assert score("aaaa bbbb") > 0.5 > max(score("aaaa"), score("bbbb"), score("filler"))


def test_terms_that_tell_nothing_alone_are_learned_as_a_pair():
    """Texts are marked if exactly one of two words occurs, among many other words; half of them are held out."""
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2, 3000), rng.integers(0, 2, 3000)
    others = [f"w{i}" for i in range(300)]
    texts = [" ".join([*rng.choice(others, 20), *["aaaa"] * x, *["bbbb"] * y]) for x, y in zip(a, b)]
    model = toxicity.train([toxicity.hashed_terms(t) for t in texts[:1500]], (a ^ b)[:1500].astype(float))
    scores = toxicity._scorer(model)(texts[1500:])[0].to_numpy()
    assert ((scores >= 0.5) == (a ^ b)[1500:]).mean() > 0.95


def test_training_looks_at_term_pairs_in_bounded_memory():
    rng = np.random.default_rng(4)
    terms = [rng.choice(3000, 50, replace=False) for _ in range(1000)]
    tracemalloc.start()
    toxicity.train(terms, rng.integers(0, 2, 1000).astype(float), steps=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (got["predicted"] == got["toxic"]).mean() > 0.98


def test_toxicity_of_odd_rows_and_of_no_labels(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(0, None), (1, 0), (1, 0)], "doc_id long, toxic int")
    for marks in (labels, labels.limit(0)):
        got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, marks)).collect()
        assert len(got) == docs.count()
        assert all(0 <= r["toxicity"] < 0.5 for r in got)


# --- language ------------------------------------------------------------


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_id.language_report(spark, folder).where("held_out").join(docs, "doc_id").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 4 == 2 for i in got["doc_id"])
    assert (got["lang_pred"] == got["lang"]).mean() > 0.97


def test_language_of_odd_rows_and_without_training_rows(spark):
    docs = odd_docs(spark)
    taught = docs.withColumn("lang", F.when(F.col("text").startswith("word"), "en").otherwise("fr"))
    got = language_id.predict_languages(docs, language_id.fit_languages(taught)).collect()
    for r in got:
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")), r["text"][:20]
        assert 0 <= r["lang_score"] <= 1
    none = language_id.predict_languages(docs, language_id.fit_languages(docs)).collect()
    assert {r["lang_pred"] for r in none} == {"und"}
