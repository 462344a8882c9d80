"""Removal of repeated passages against comparing all windows."""

import re

import numpy as np

from cdcflow.llm import hashed_words, repeated_passages

from .test_text_models import ODD_TEXTS


def expected(docs: dict, width: int) -> dict:
    """Kept text, words and removed words by definition."""
    seen, out = set(), {}
    for key in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[key] or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out[key] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return out


def made_up_texts(seed: int) -> dict:
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcé"), rng.integers(1, 4))) for _ in range(60)]
    passages = [list(rng.choice(words, int(rng.integers(5, 70)))) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [passages[rng.integers(12)] if rng.random() < 0.4 else list(rng.choice(words, int(rng.integers(0, 40)))) for _ in range(4)]
        texts.append(" ".join(w for p in parts for w in p))
    texts += [*ODD_TEXTS, *ODD_TEXTS, " ".join(["ha"] * 100), "ha\t" * 61, texts[3], texts[3].upper()]
    return {int(k): t for k, t in zip(rng.permutation(5 * len(texts)), texts)}


def kept(spark, docs: dict, width: int) -> dict:
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in docs.items()], "doc_id long, text string, n_words int, doc string")
    return {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in repeated_passages.drop_repeated_passages(table, width=width).collect()}


def test_removed_words_equal_comparing_all_windows(spark):
    docs = made_up_texts(1)
    for width in (20, 3):
        assert kept(spark, docs, width) == expected(docs, width)


def test_small_slices_and_spread_minimisers_change_nothing(spark, monkeypatch):
    docs = made_up_texts(2)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 300)
    everything = np.concatenate([hashed_words.run_hashes(hashed_words.find_words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])).hash, 8) for t in docs.values() if t])
    pack = repeated_passages._pack
    monkeypatch.setattr(repeated_passages, "_pack", lambda width, buckets, _: pack(width, buckets, everything[::2]))
    assert kept(spark, docs, 20) == expected(docs, 20)


def test_rows_without_key_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    table = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text), (10, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in repeated_passages.drop_repeated_passages(table).collect()))
    assert got == [(0, 30, 0), (7, 30, 0), (7, 30, 0), (9, 30, 30), (10, 0, 0)]
    assert repeated_passages.drop_repeated_passages(table.limit(0)).count() == 0


def test_words_longer_than_a_part_are_hashed_whole(monkeypatch):
    text = "one " + "x" * 50 + " two" + "\x0b" + "y" * 9
    data = np.frombuffer(text.encode() * 2, np.uint8)
    edges = np.array([0, len(text), 2 * len(text)])
    whole = hashed_words.find_words(data, edges)
    monkeypatch.setattr(hashed_words, "BYTES_AT_ONCE", 7)
    parts = hashed_words.find_words(data, edges)
    assert all((a == b).all() for a, b in zip(whole, parts))
    assert hashed_words.texts_at(data, whole.start, whole.size).to_pylist() == text.replace("\x0b", " ").split() * 2
    assert (whole.hash[:4] == whole.hash[4:]).all() and len(set(whole.hash[:4].tolist())) == 4
