"""Pack documents into fixed-length training sequences by best fit, under conflicts.

No bin holds two documents of one duplicate cluster. The documents of a source
are dealt to twice as many slots as full bins need to hold them all, usually
two, and no bin holds two documents of one slot, so that every bin mixes sources.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcflow.llm.byte_pair import default_tokenizer, encoding, read_vocabulary
from cdcflow.llm.components import durable
from cdcflow.llm.hashed_words import find_words, mixed, run_hashes, text_slices
from cdcflow.plans.catalog import load

CAPACITY = 16_384
PIECES_PER_GROUP = 4096
SHINGLE_WORDS = 5
BANDS, HASHES_PER_BAND = 8, 4  # texts that share 80 % of their shingles agree in a band with 98.5 %, 30 % with 6 %
SLICE_BYTES = 3_000_000


def best_fit(lengths: Iterable[int], sources: Iterable[int], clusters: Iterable[int | Sequence[int]], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece: the fullest bin with room that holds neither its source nor its cluster.

    Pieces come longest first. Open bins are kept in order of the room left,
    each with a bitmap of its source slots and one of its clusters. The search
    starts at the first bin with enough room and goes on to its successors
    until it meets a compatible one; if none is, the piece opens a bin. A
    piece may belong to several clusters. A source or cluster below 0 conflicts
    with nothing.
    """
    open_bins: list[tuple[int, int]] = []  # (room, bin)
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = 1 << source if source >= 0 else 0, 0
        for one in cluster if isinstance(cluster, Sequence) else (cluster,):
            c |= 1 << one if one >= 0 else 0
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and (source_bits[open_bins[at][1]] & s or cluster_bits[open_bins[at][1]] & c):
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[number] |= s
        cluster_bits[number] |= c
        placed.append((number, capacity - room))
        if room > length:
            insort(open_bins, (room - length, number))
    return placed


def _numbered(values: pd.Series) -> pd.Series:
    """Small numbers for values that occur more than once; -1 for the others, which conflict with nothing."""
    repeated = values.where(values.duplicated(keep=False))
    return pd.Series(pd.factorize(repeated)[0], index=values.index)


def _slots(sources: pd.Series, lengths: pd.Series, capacity: int) -> pd.Series:
    """The slot of each piece: the n-th piece of a source goes to the n-th of its slots, in turn."""
    bins = max(1.0, lengths.sum() / capacity)
    turn, size = sources.groupby(sources).cumcount(), sources.groupby(sources).transform("size")
    return _numbered((sources.astype("string") + ":" + (turn % np.ceil(2 * size / bins)).astype("string")))


def pack(docs: DataFrame, key: str, length: str, source: str, cluster: str, capacity: int = CAPACITY, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Place every document: key, piece (from 0), start, length, bin (text), offset in the bin.

    A document longer than ``capacity`` is cut into pieces of that length, all
    of them placed; its last piece shares bins as other documents do. Length
    0 or null takes one piece of length 0. Rows are dealt at random into
    groups of about ``pieces_per_group`` pieces, each packed on its own, so a
    source or cluster with many rows is spread evenly and no task grows with
    the table. ``cluster`` is a value or an array of them; documents conflict
    if they share one. A null source or cluster conflicts with nothing.
    """
    many = isinstance(docs.schema[cluster].dataType, T.ArrayType)
    clusters = F.coalesce(F.transform(cluster, lambda value: F.xxhash64(value)), F.array().cast("array<bigint>")) if many else F.when(F.col(cluster).isNotNull(), F.array(F.xxhash64(cluster))).otherwise(F.array().cast("array<bigint>"))
    rows = docs.select(
        F.col(key).alias("_key"), F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long").alias("_length"), F.xxhash64(source).alias("_source"),
        clusters.alias("_clusters"), F.col(source).isNull().alias("_free"),
    )
    last = F.greatest(F.ceil(F.col("_length") / capacity) - 1, F.lit(0))
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn("start", F.col("piece") * capacity)
    pieces = pieces.withColumn("length", F.least(F.col("_length") - F.col("start"), F.lit(capacity)))
    n = rows.agg(F.sum(last + 1)).first()[0] or 0
    groups = max(1, round(n / pieces_per_group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("_key", "piece"), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "_key", "piece"], ascending=[False, True, True], ignore_index=True)
        sources = _slots(group["_source"].astype("Int64").where(~group["_free"]), group["length"], capacity)
        each = _numbered(group["_clusters"].explode())
        clusters = each.groupby(level=0).agg(tuple)
        placed = best_fit(group["length"].tolist(), sources.tolist(), clusters.tolist(), capacity)
        number = group["_group"].astype(str)
        return group[["_key", "piece", "start", "length"]].assign(bin=number + "-" + pd.Series([str(b) for b, _ in placed], dtype=object), offset=[o for _, o in placed])

    kind = docs.select(key).schema[0].dataType.simpleString()
    packed = dealt.groupBy("_group").applyInPandas(place, f"_key {kind}, piece long, start long, length long, bin string, offset long")
    return packed.withColumnRenamed("_key", key)


def _sketches(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per text and band, a hash of the smallest of its shingles in ``HASHES_PER_BAND`` random orders; 0 without words.

    A text of fewer than ``SHINGLE_WORDS`` words is filled up with its last word.
    """
    n = len(edges) - 1
    words = find_words(data, edges, lower=True)
    count = np.bincount(words.row, minlength=n)
    repeats = np.ones(len(words.row), np.int64)
    last = np.cumsum(count)[count > 0] - 1
    repeats[last] += np.maximum(0, SHINGLE_WORDS - count[count > 0])
    row, value = np.repeat(words.row, repeats), np.repeat(words.hash, repeats)
    out = np.zeros((n, BANDS), np.uint64)
    if len(row):
        inside = row[: len(row) - SHINGLE_WORDS + 1] == row[SHINGLE_WORDS - 1 :]
        shingles, row = run_hashes(value, SHINGLE_WORDS)[inside], row[: len(inside)][inside]
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        for i, odd in enumerate(np.random.default_rng(2).integers(1, 2**63, BANDS * HASHES_PER_BAND, dtype=np.uint64) | np.uint64(1)):
            band = i // HASHES_PER_BAND
            out[row[first], band] = mixed(out[row[first], band] + np.minimum.reduceat(shingles * odd, first)) + np.uint64(band)
    return out


def token_profiles(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], key: str, text: str, source: str, with_ids: bool) -> DataFrame:
    """key, source, n tokens, sketch and, if asked for, the token ids of every whole text; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode
        for rows, data, edges in text_slices(batches, 2, SLICE_BYTES):
            ids = [encode(t, allowed_special="all", disallowed_special=()) if t else [] for t in rows.column(2).to_pylist()]
            sketch = _sketches(data, edges)
            some = [None if not s[0] else s for s in sketch.view(np.int64).tolist()]
            made = [pa.array([len(i) for i in ids], pa.int64()), pa.array(some, pa.list_(pa.int64())), pa.array(ids if with_ids else [None] * len(ids), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *made], ["key", "source", "n", "sketch", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(source).cast("string"), text).mapInArrow(run, f"key {kind}, source string, n long, sketch array<bigint>, ids array<int>")


def pack_texts(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Pack whole texts by their tokens: key, piece, start, length, bin, offset.

    Texts whose sketches of word shingles agree in a band count as near
    duplicates and go to different bins.
    """
    rows = durable(token_profiles(docs, vocabulary, key, text, source, False))
    return pack(rows, "key", "n", "source", "sketch").withColumnRenamed("key", key)


def pack_sequences(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """As ``pack_texts``, with the token ``ids`` of each piece: a bin's pieces in order of offset are one training sequence."""
    rows = durable(token_profiles(docs, vocabulary, key, text, source, True).withColumn("row", F.monotonically_increasing_id()))
    places = pack(rows, "row", "n", "source", "sketch")
    last = F.greatest(F.ceil(F.col("n") / CAPACITY) - 1, F.lit(0))
    parts = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.slice("ids", (i * CAPACITY + 1).cast("int"), F.lit(CAPACITY)))
    pieces = rows.select("row", "key", F.posexplode(parts).alias("piece", "ids"))
    found = pieces.join(places, ["row", "piece"])
    return found.select(F.col("key").alias(key), F.col("piece").cast("long").alias("piece"), "start", "length", "bin", "offset", "ids")


def packing_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into bins of 16,384 tokens, near duplicates into different ones."""
    return pack_texts(load(spark, folder, "documents"), read_vocabulary(tokenizer or default_tokenizer()))
