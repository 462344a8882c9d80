"""Group spelling variants: words that one edit turns into each other.

Every word generates the words that one deletion or one replaced letter makes
of it; an insertion is the other word's deletion. Their hashes are probed
against Bloom filters of the vocabulary, one per word length, which every task
holds. Only edits that pass are spelled out and joined with the vocabulary,
which removes the filters' false positives.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.components import durable
from cdcflow.llm.hashed_words import mixed, powers
from cdcflow.plans.catalog import load

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LONG_TEXT = 1_000_000
WORDS_AT_ONCE = 200_000
EDITS_AT_ONCE = 1_000_000

LONGEST_SHARD = 64  # longer words share one filter
BITS_PER_WORD = 20
MAX_BLOCKS = 8_000_000  # 64 MB of filters, whatever the vocabulary; fuller filters only pass more edits on

_BASE = 0x9E3779B97F4A7C15
_LETTER = np.random.default_rng(3).integers(1, 2**63, 0x100, dtype=np.uint64) | np.uint64(1)


def runs_of(text: str) -> Counter:
    """The runs of Latin letters in a text, A-Z in lower case, with their counts."""
    found = Counter(RUN.findall(text) if len(text) < LONG_TEXT else (m.group() for m in RUN.finditer(text)))
    low = Counter()
    for word, n in found.items():
        low[word.lower() if word.isascii() else word.translate(SMALL)] += n
    return low


def slipped(doc_id: int | None, word: str, every: int) -> str:
    """The word, without one letter if the checksum of document and word is a multiple of ``every``."""
    h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    return word[: h % len(word)] + word[h % len(word) + 1 :] if h % every == 0 else word


def count_words(docs: DataFrame, key: str, text: str, least_letters: int, least_count: int, slip_every: int | None) -> DataFrame:
    """word, n: every run of at least ``least_letters`` letters that occurs ``least_count`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held)), pa.array(list(held.values()))], ["word", "n"])

        for batch in batches:
            for i in range(batch.num_rows):
                found = runs_of(batch.column(1)[i].as_py() or "")
                if slip_every:
                    doc_id = batch.column(0)[i].as_py()
                    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word in [w for w in found if crc32(w.encode(), start) % slip_every == 0]:
                        n = found.pop(word)
                        held[slipped(doc_id, word, slip_every)] += n
                for word, n in found.items():
                    if len(word) >= least_letters:
                        held[word] += n
                if len(held) >= WORDS_AT_ONCE:
                    yield full()
                    held.clear()
        if held:
            yield full()

    counts = docs.select(F.col(key).cast("string"), F.col(text)).mapInArrow(run, "word string, n long")
    return counts.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _codes(words: list[str], length: int) -> np.ndarray:
    """One row of code points per word; all words have ``length`` letters."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length).astype(np.int64)


def _hash(codes: np.ndarray) -> np.ndarray:
    return (_LETTER[codes] * powers(_BASE, codes.shape[1])).sum(axis=1, dtype=np.uint64)


def _block(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each word in its filter, and its five bits there."""
    h = mixed(hashes)
    bits = np.zeros(len(h), np.uint64)
    for i in range(5):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(30)) % np.uint64(blocks)).astype(np.int64), bits


def _by_length(words: list[str], most: int) -> Iterator[list[str]]:
    """Words of one length, at most ``most`` letters at a time (or one word)."""
    words = sorted(words, key=len)
    lo = 0
    while lo < len(words):
        size, hi = len(words[lo]), lo + 1
        while hi < len(words) and len(words[hi]) == size and (hi - lo + 1) * size <= most:
            hi += 1
        yield words[lo:hi]
        lo = hi


def _shard(length: int) -> int:
    return min(length, LONGEST_SHARD)


def build_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter per word length, built by all tasks together. Their total size is bounded."""
    shard = F.least(F.char_length("word"), F.lit(LONGEST_SHARD))
    counts = {r["shard"]: r["n"] for r in words.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}
    scale = min(BITS_PER_WORD / 64, MAX_BLOCKS / max(1, sum(counts.values())))
    blocks = {s: int(n * scale) + 1 for s, n in counts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in _by_length(batch.column(0).to_pylist(), EDITS_AT_ONCE):
                s = _shard(len(same[0]))
                at, bits = _block(_hash(_codes(same, len(same[0]))), blocks[s])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), s, np.int32)), pa.array(at), pa.array(bits.view(np.int64))], ["shard", "block", "bits"])

    filled = words.select("word").mapInArrow(run, "shard int, block long, bits long").groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = {s: np.zeros(n, np.uint64) for s, n in blocks.items()}
    shards, at, bits = (filled.column(c).to_numpy() for c in ("shard", "block", "bits"))
    for s, f in filters.items():
        f[at[shards == s]] = bits[shards == s].view(np.uint64)
    return filters


def edits_in(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """(word, edited word) for each deletion and each replacement by a larger letter that the filters let pass.

    The words have the same length.
    """

    def pass_filter(hashes: np.ndarray, length: int) -> np.ndarray:
        held = filters.get(_shard(length))
        if held is None:
            return np.zeros(0, np.int64)
        at, bits = _block(hashes, len(held))
        return np.flatnonzero(held[at] & bits == bits)

    length = len(words[0])
    codes, power = _codes(words, length), powers(_BASE, length)
    parts = _LETTER[codes] * power
    whole = parts.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(parts, axis=1, dtype=np.uint64) - parts
    shorter = before + (whole[:, None] - before - parts) * np.uint64(pow(_BASE, -1, 2**64))
    new = np.flatnonzero(np.diff(codes, axis=1, prepend=-1))  # any letter of a row of equal ones leaves the same word
    for n in new[pass_filter(shorter.ravel()[new], length - 1)]:
        word, i = words[n // length], n % length
        yield word, word[:i] + word[i + 1 :]
    step = max(1, EDITS_AT_ONCE // (len(words) * len(LETTERS)))
    for lo in range(0, length, step):
        old = codes[:, lo : lo + step]
        row, place, letter = np.nonzero(LETTERS[None, None, :] > old[:, :, None])
        place += lo
        changed = whole[row] - parts[row, place] + _LETTER[LETTERS[letter]] * power[place]
        for n in pass_filter(changed, length):
            word, i = words[row[n]], place[n]
            yield word, word[:i] + chr(LETTERS[letter[n]]) + word[i + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one edit turns into each other, each in both directions: word, n, near, near_n."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = dict(zip(*(c.to_pylist() for c in batch.columns)))
            for same in _by_length(list(count), EDITS_AT_ONCE // len(LETTERS)):
                pairs = list(edits_in(same, filters.value))
                if pairs:
                    word, near = zip(*pairs)
                    yield pa.RecordBatch.from_arrays([pa.array(word), pa.array([count[w] for w in word]), pa.array(near)], ["word", "n", "near"])

    tried = words.select("word", "n").mapInArrow(run, "word string, n long, near string")
    found = durable(tried.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"))
    return found.union(found.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word, root: the last word that the forms (word, form) lead to. Forms must not lead in a circle.

    Each step doubles the distance that a word has come.
    """
    roots = durable(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = durable(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            return roots


def spelling_variants(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5, slip_every: int | None = None
) -> DataFrame:
    """One row per word of all texts: word, n, n_near, form, form_n, root.

    Words are runs of Latin letters, A-Z in lower case, with at least
    ``least_letters`` letters and ``least_count`` occurrences. ``n_near`` counts
    the words one edit away. The form is the most frequent of them (of equal
    ones the smallest), if it occurs at least ``ratio`` times as often; the root
    is the last word that forms lead to. With ``slip_every``, about one in so
    many words of a document first loses a letter, to measure how variants are
    found. Null texts hold no words; a null key counts as empty. Repeated rows
    count as often as they occur.
    """
    words = durable(count_words(docs, key, text, least_letters, least_count, slip_every))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    table = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    known = F.col("form_n") >= ratio * F.col("n")
    table = durable(table.withColumns({"form": F.when(known, F.col("form")), "form_n": F.when(known, F.col("form_n"))}))
    roots = follow_forms(table.where("form is not null"))
    return table.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents, one in 199 of which first loses a letter."""
    found = spelling_variants(load(spark, folder, "documents"), slip_every=199)
    return found.select("word", "form", "root", "n", "n_near", "form_n")
