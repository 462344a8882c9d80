"""Phrase counts and scores against a count of all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cdcflow.llm import collocations

from .test_text_models import ODD_TEXTS


def expected(docs, longest, least, top):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(low)):
            words = re.findall(r"[^ \t]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for size in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        inside = {(p[i:j], n) for p, n in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in found.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top]):
            rows.append((lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def made_up_docs():
    rng = np.random.default_rng(6)
    words = np.array(["a", "B", "the", "of", "é", "Zürich", "東京", "x1", "ha", "to", *[f"w{i}" for i in range(30)]])
    share = 1 / np.arange(1, 41)
    docs = []
    for _ in range(300):
        text = "".join(str(w) + str(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"])) for w in rng.choice(words, int(rng.integers(1, 60)), p=share / share.sum()))
        docs.append((str(rng.choice(["en", "de"])) if rng.random() < 0.9 else None, text))
    return docs + [("en", t) for t in ODD_TEXTS] + [("", "ha ha ha ha ha ha ha ha ha"), ("en", "ha " * 300)]


@pytest.mark.parametrize("small", [False, True])
def test_scores_equal_counting_all_phrases(spark, monkeypatch, small):
    if small:  # many slices, a word table that is too small, leading words that are spread over buckets
        monkeypatch.setattr(collocations, "SLICE_BYTES", 500)
        monkeypatch.setattr(collocations, "TABLE_WORDS", 7)
        route = collocations._route
        monkeypatch.setattr(collocations, "_route", lambda longest, buckets, limit, *a: route(longest, buckets, 20, *a))
    docs = made_up_docs()
    table = spark.createDataFrame([(g, t, 1, "x") for g, t in docs], "lang string, text string, n int, word string")
    for longest, least, top in ((5, 3, 10_000), (3, 10, 25)):
        got = sorted(tuple(r) for r in collocations.collocations(table, longest=longest, least=least, top=top).collect())
        assert got == expected(docs, longest, least, top)


def test_no_words(spark):
    table = spark.createDataFrame([("en", None), ("en", " .,"), (None, "")], "lang string, text string")
    assert collocations.collocations(table, least=1).count() == 0
    assert collocations.collocations(table.limit(0)).count() == 0
