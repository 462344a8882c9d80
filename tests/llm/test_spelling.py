"""Spelling variants against comparing all words."""

import re
from collections import Counter
from zlib import crc32

import numpy as np

from cdcflow.llm import spelling

from .test_text_models import ODD_TEXTS


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(docs, letters, least, ratio, every):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter()
    for key, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(low)
            h = crc32(f"{key}:{word}".encode())
            if every and h % every == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            count[word] += 1
    count = {w: n for w, n in count.items() if len(w) >= letters and n >= least}
    forms, near_count = {}, {}
    for w, n in count.items():
        near = [v for v in count if one_edit(w, v)]
        near_count[w] = len(near)
        best = min(near, key=lambda v: (-count[v], v), default=None)
        forms[w] = best if best and count[best] >= ratio * n else None
    out = {}
    for w, n in count.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, near_count[w], count.get(forms[w]))
    return out


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    rng = np.random.default_rng(4)
    stems = ["".join(rng.choice(list("abÀé"), int(rng.integers(3, 8)))) for _ in range(25)]
    texts = []
    for _ in range(150):
        words = []
        for stem in rng.choice(stems, 30, p=np.arange(1, 26) ** 2 / 5525):
            if rng.random() < 0.3:  # a made-up slip of the pen
                i = int(rng.integers(len(stem)))
                stem = stem[:i] + str(rng.choice(["", "z", "AB", "÷"])) + stem[i + 1 :]
            words.append(stem)
        texts.append(" ".join(words))
    long = "longword" * 40
    texts += [*ODD_TEXTS, *[f"{long} {long}x"] * 3, f"{long} " * 20]
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, n int, word string")
    for letters, least, ratio, every in ((3, 2, 5, None), (4, 3, 2, 7)):
        monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 10 * letters)
        got = spelling.spelling_variants(table, least_letters=letters, least_count=least, ratio=ratio, slip_every=every).collect()
        got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in got}
        assert got == expected(docs, letters, least, ratio, every)
        assert any(a != w and a != root for w, (a, root, *_) in got.items() if a)  # some chains are longer than one step


def test_full_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", 1)
    table = spark.createDataFrame([("abcdef",), ("abcdeg",), ("abcde",), ("zzzzzz",)], "word string").selectExpr("word", "5L n")
    got = {(r["word"], r["near"]) for r in spelling.near_words(table).collect()}
    assert got == {(a, b) for a in ("abcdef", "abcdeg", "abcde") for b in ("abcdef", "abcdeg", "abcde") if a != b}


def test_no_words(spark):
    empty = spark.createDataFrame([(None, None), (1, ""), (2, "12 34")], "doc_id long, text string")
    assert spelling.spelling_variants(empty).count() == 0
    assert spelling.spelling_variants(empty.limit(0)).count() == 0
