"""Remove passages that stand earlier in the corpus, by super-k-mer partitioning.

A window is ``width`` consecutive words. Its minimiser is the smallest hash
among the shorter runs of ``CORE`` words in it, so equal windows have equal
minimisers, and neighbouring windows mostly share theirs. Consecutive windows
with one minimiser travel together, packed, to the bucket of that minimiser.
There a sort brings equal windows together, and all but the earliest are
reported back to their documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.components import durable
from cdcflow.llm.hashed_words import find_words, mixed, run_hashes, text_slices
from cdcflow.llm.text_batches import add_columns
from cdcflow.operators.joins import broadcast_if_small
from cdcflow.plans.catalog import load

CORE = 8
SLICE_BYTES = 8_000_000
BUCKET_BYTES = 16_000_000
FREQUENT_SHARE = 0.05  # of a bucket: a minimiser with more windows than this is spread over all buckets
SEEN_IN_SAMPLE = 20
MAX_FREQUENT = 1_000_000
BROADCAST_DOCS = 1_000_000

PACKED = "bucket int, low array<bigint>, doc array<bigint>, at array<int>, size array<int>, marks array<bigint>"
SPAN = "doc long, lo int, hi int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    rest = width - have
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(rows: pa.RecordBatch, data: np.ndarray, edges: np.ndarray, width: int):
    """All windows of a slice: minimiser, hash of the whole, document id, first word."""
    words = find_words(data, edges)
    n = len(words.row) - width + 1
    if n <= 0:
        return None
    core = min(CORE, width)
    whole = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    first = np.searchsorted(words.row, np.arange(rows.num_rows))
    row = words.row[whole]
    low = _smallest(run_hashes(words.hash, core), width - core + 1)[whole]
    return low, run_hashes(words.hash, width)[whole], rows.column(0).to_numpy()[row], (whole - first[row]).astype(np.int32)


def _later(low: np.ndarray, mark: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which windows start later than an equal one."""
    later = np.zeros(len(mark), bool)
    order = np.argsort(mark)
    twin = mark[order][1:] == mark[order][:-1]
    many = order[np.concatenate([twin, [False]]) | np.concatenate([[False], twin])] if len(order) else order
    if len(many):
        many = many[np.lexsort((at[many], doc[many], low[many], mark[many]))]
        new = np.concatenate([[True], (mark[many][1:] != mark[many][:-1]) | (low[many][1:] != low[many][:-1])])
        first = many[new][np.cumsum(new) - 1]
        later[many] = (doc[many] != doc[first]) | (at[many] != at[first])
    return later


def _spans(doc: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """The words that windows cover, joined where windows follow each other: document, first word, end."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)])[: len(doc)]
    last = np.concatenate([new[1:], [True]])[: len(doc)]
    return [doc[new], at[new], at[last] + np.int32(width)]


def _pack(width: int, buckets: int, frequent: np.ndarray):
    """Send windows to their buckets; those that repeat an earlier one of the same slice are settled at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
        for rows, data, edges in text_slices(batches, 1, SLICE_BYTES):
            found = _windows(rows, data, edges, width)
            if found is None:
                continue
            later = _later(*found)
            doc, lo, hi = _spans(found[2][later], found[3][later], width)
            low, mark, who, at = (c[~later] for c in found)
            if not len(low):
                continue
            common = np.isin(low, frequent)
            new = np.concatenate([[True], (low[1:] != low[:-1]) | (who[1:] != who[:-1]) | (at[1:] != at[:-1] + 1)]) | common
            start = np.flatnonzero(new)
            size = np.diff(np.append(start, len(low)))
            target = (np.where(common[start], mark[start], mixed(low[start])) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(target, kind="stable")
            start, size, target = start[order], size[order], target[order]
            before = np.concatenate([[0], np.cumsum(size)])
            inside = np.repeat(start - before[:-1], size) + np.arange(before[-1])
            edge = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]]))
            per_run = np.append(edge, len(start)).astype(np.int32)
            columns = [low[start].view(np.int64), who[start], at[start], size.astype(np.int32)]
            packed = [pa.ListArray.from_arrays(per_run, pa.array(c, t)) for c, t in zip(columns, lists)]
            packed.append(pa.ListArray.from_arrays(before[per_run].astype(np.int32), pa.array(mark[inside].view(np.int64))))
            yield pa.RecordBatch.from_arrays([pa.array(target[edge]), *packed], ["bucket", "low", "doc", "at", "size", "marks"])
            if len(doc):  # settled spans pass through a bucket with size 0: the end of each stands in place of its minimiser
                one = lambda c, t: pa.array([c], pa.list_(t))
                settled = [one(hi.astype(np.int64), lists[0]), one(doc, lists[1]), one(lo, lists[2]), one(np.zeros(len(doc), np.int32), lists[3]), one([], lists[4])]
                yield pa.RecordBatch.from_arrays([pa.array([int(doc[0]) % buckets], pa.int32()), *settled], ["bucket", "low", "doc", "at", "size", "marks"])

    return run


def _sort_bucket(width: int):
    def run(bucket: pa.Table) -> pa.Table:
        low, doc, at, size, mark = (bucket.column(c).combine_chunks().flatten().to_numpy() for c in ("low", "doc", "at", "size", "marks"))
        done = size == 0
        settled = [doc[done], at[done], low[done].astype(np.int32)]
        each = np.repeat(np.arange(len(size)), size)
        place = at[each] + (np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32)
        later = _later(low[each], mark, doc[each], place)
        found = _spans(doc[each][later], place[later], width)
        return pa.table([np.concatenate(c) for c in zip(settled, found)], names=["doc", "lo", "hi"])

    return run


def _count_minimisers(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in text_slices(batches, 1, SLICE_BYTES):
            found = _windows(rows, data, edges, width)
            if found is not None:
                low, n = np.unique(found[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(low.view(np.int64)), pa.array(n)], ["low", "n"])

    return run


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Words covered by a window that also starts earlier: ``doc``, ``lo``, ``hi`` (word numbers; spans may overlap).

    Earlier means a smaller key, or the same key and an earlier start. Texts
    are compared as they are. Minimisers that a sample of the texts shows to
    be frequent have their windows spread one by one over all buckets; the
    sample decides about the balance only, never about the result.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull() & F.col("text").isNotNull())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    least = max(1.0, FREQUENT_SHARE * size / 6 / buckets)  # windows; a word takes about 6 bytes
    share = min(1.0, SEEN_IN_SAMPLE / least)
    sample = rows.where(F.pmod(F.xxhash64("doc", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
    counts = sample.mapInArrow(_count_minimisers(width), "low long, n long").groupBy("low").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least * share).orderBy(F.desc("n"), "low").limit(MAX_FREQUENT).select("low").toArrow()
    lows = frequent.column("low").to_numpy().view(np.uint64)
    return rows.mapInArrow(_pack(width, buckets, lows), PACKED).groupBy("bucket").applyInArrow(_sort_bucket(width), SPAN)


_SPACES = re.compile(rb"[\x20\x09-\x0d]")


def _parts(raw: bytes) -> Iterator[list[bytes]]:
    """The words of a text, at most a few million bytes at a time."""
    lo = 0
    while lo < len(raw):
        cut = _SPACES.search(raw, lo + SLICE_BYTES) if lo + SLICE_BYTES < len(raw) else None
        hi = cut.start() if cut else len(raw)
        yield raw[lo:hi].split()  # splits bytes at ASCII white space only
        lo = hi


def without_spans(text: str | None, lo: list[int], hi: list[int]) -> tuple[str, int, int]:
    """The words outside the spans, joined by one space; the number of words, and of those removed."""
    kept, before, removed = [], 0, 0
    spans = sorted(zip(lo, hi))
    for words in _parts((text or "").encode("utf-8", "surrogatepass")):
        stay, at = [], 0
        for a, b in spans:
            a, b = max(a - before, at), min(b - before, len(words))
            if a < b:
                stay += words[at:a]
                removed += b - a
                at = b
        kept.append(b" ".join(stay + words[at:]))
        before += len(words)
    return b" ".join(p for p in kept if p).decode("utf-8", "surrogatepass"), before, removed


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """One row per document: key, text without repeated passages, n_words, n_removed.

    Each word goes that lies in a run of ``width`` words which also starts
    earlier in the corpus. The remaining words are joined by one space; a null
    text becomes an empty one. Rows without a key keep all their words and
    count for no other row. Keys are expected to be unique: equal rows leave
    each other alone, and rows that share a key but not a text lose the words
    at the places found in any of them.
    """
    spans = repeated_spans(docs, key, text, width).groupBy("doc").agg(F.collect_list(F.struct("lo", "hi")).alias("_spans"))
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"), F.col(key).cast("long").alias("doc"))
    joined = rows.join(broadcast_if_small(durable(spans), BROADCAST_DOCS), "doc", "left")
    both = joined.select("_key", F.struct("text", "_spans").alias("_both"))

    def start():
        def run(values: list) -> list[pa.Array]:
            made = [without_spans(v["text"], [s["lo"] for s in v["_spans"] or []], [s["hi"] for s in v["_spans"] or []]) for v in values]
            return [pa.array([m[i] for m in made], t) for i, t in enumerate([pa.string(), pa.int64(), pa.int64()])]

        return run

    return add_columns(both, "_both", "_text string, n_words long, n_removed long", start).select(
        F.col("_key").alias(key), F.col("_text").alias(text), "n_words", "n_removed"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage of 20 words, and a digest of the others."""
    kept = drop_repeated_passages(load(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
