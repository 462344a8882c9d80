"""Byte-pair encoding against the tokenizers library, and token counts of sections."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cdcflow.llm import byte_pair, token_counts

from .test_text_models import ODD_TEXTS, odd_docs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return byte_pair.read_vocabulary(path)


def odd_strings(n, length):
    """Random mixtures of words, white space of all kinds, marks, digits and special tokens."""
    rng = np.random.default_rng(5)
    parts = ["the", " the", " ", "  ", "\n", "\t", " ", " ", "\u0085", "\x1c", "é", "ß", "中文", "😀", "'s", "'ll", "12", "...", "́", "<|endoftext|>", "　", "a", "'", "\r\n", "​", "﻿"]
    return ["".join(rng.choice(parts, length)) for _ in range(n)]


@pytest.mark.parametrize("bits", [2, 4, 10])
def test_encoding_equals_the_tokenizers_library(vocabulary, path, bits):
    library, encoder = Tokenizer.from_file(path), byte_pair.Encoder(vocabulary, bits)
    for text in odd_strings(300, 60) + [t for t in ODD_TEXTS if t] + ["word " * 3000 + "x" * 9000 + " end" * 2000]:
        assert encoder(text).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_chunks_cover_the_text_and_recur_in_other_documents():
    rng = np.random.default_rng(1)
    make = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))
    shared = make(2000)
    first, second = make(500) + " " + shared, make(700) + " " + shared
    cut = [[t[a:b] for a, b, _ in byte_pair.chunks(t, 6)] for t in (first, second)]
    assert ["".join(c) for c in cut] == [first, second]
    assert len(set(cut[0]) & set(cut[1])) > 50


def test_round_trip_of_odd_rows(spark, vocabulary):
    docs = odd_docs(spark).withColumnRenamed("spans", "ids")
    got = byte_pair.decode(byte_pair.encode(docs, vocabulary), vocabulary, into="lang").collect()
    assert len(got) == docs.count()
    assert all(r["lang"] == (r["text"] or "") for r in got)


@pytest.mark.parametrize("rule,expected", [("start", [0, 0, 2]), ("end", [0, 1, 2]), ("largest", [0, 1, 2])])
def test_token_across_sections_follows_the_rule(rule, expected):
    """Tokens end at bytes 2, 8 and 9; sections end at 3, 8 and 9, so the second token crosses from 0 to 1."""
    owner = token_counts.section_of_tokens(np.array([2, 8, 9]), np.array([3, 8, 9]), rule)
    assert owner.tolist() == expected


def test_section_counts_add_up(spark, vocabulary):
    texts = odd_strings(50, 80) + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoder = byte_pair.Encoder(vocabulary)
    for rule in token_counts.RULES:
        for r in token_counts.count_section_tokens(docs, vocabulary, rule=rule).collect():
            s = r["sections"]
            assert sum(x["tokens"] for x in s) == len(encoder(r["text"]))
            assert "".join(r["text"][x["start"] : x["end"]] for x in s) == (r["text"] or "")
