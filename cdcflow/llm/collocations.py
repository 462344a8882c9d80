"""Find word pairs and longer phrases that stand together more often than chance, by sorting suffix pointers.

A suffix is a place in a text with the words that follow it, up to the longest
phrase. Suffixes are routed by their leading words, so that all occurrences of
a phrase meet in one bucket. There a three-way radix quicksort orders pointers
to them word by word; the size of each part with equal words is the count of a
phrase, and parts that are too small are left at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.llm.components import durable
from cdcflow.llm.hashed_words import find_words, mixed, run_hashes, text_slices, texts_at
from cdcflow.plans.catalog import load

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
SLICE_BYTES = 3_000_000
BUCKET_SUFFIXES = 1_000_000
TABLE_WORDS = 4_000_000
UNKNOWN = "und"
NO_WORD = -1  # behind the end of a suffix, and in place of words that are too rare


def _languages(rows: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages of a slice, each row's number among them, and a hash of each language."""
    codes = rows.column(0).dictionary_encode()
    names = codes.dictionary.to_pylist()
    raw = [n.encode() for n in names]
    hashes = [run_hashes(np.frombuffer(r, np.uint8).astype(np.uint64) + np.uint64(1), len(r))[0] if r else np.uint64(7) for r in raw]
    return names, codes.indices.to_numpy(), np.array(hashes, np.uint64)


def _keys(words, lang: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """62-bit keys that tell words of different languages apart."""
    return (mixed(words.hash ^ mixed(hashes[lang])) >> np.uint64(2)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, edges in text_slices(batches, 1, SLICE_BYTES):
        words = find_words(data, edges, SEPARATORS, lower=True)
        names, code, hashes = _languages(rows)
        lang = code[words.row]
        keys, first, n = np.unique(_keys(words, lang, hashes), return_index=True, return_counts=True)
        texts = texts_at(data, words.start[first], words.size[first])
        langs = pa.DictionaryArray.from_arrays(pa.array(lang[first].astype(np.int32)), pa.array(names, pa.string())).cast(pa.string())
        yield pa.RecordBatch.from_arrays([langs, pa.array(keys), texts, pa.array(n)], ["lang", "key", "word", "n"])


def _ascii_lower(column: str) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(rows: DataFrame) -> DataFrame:
    """lang, key, word, n of every word, from columns lang and text."""
    counts = rows.mapInArrow(_count_words, "lang string, key long, word string, n long")
    return counts.withColumn("word", _ascii_lower("word")).groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def _suffixes(codes: np.ndarray, piece: np.ndarray, longest: int) -> np.ndarray:
    """Per place the codes of its words, NO_WORD from the end of the piece or the first rare word on."""
    out = np.full((len(codes), longest), NO_WORD, np.int64)
    out[:, 0] = codes
    for d in range(1, longest):
        n = len(codes) - d
        on = (piece[d:] == piece[:n]) & (out[:n, d - 1] != NO_WORD)
        out[:n, d][on] = codes[d:][on]
    return out


def _by_depth(part: np.ndarray, size: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffix, depth) of all words: per part the first words of its suffixes, then the second ones, and so on."""
    row, depth = np.nonzero(np.arange(longest) < size[:, None])
    order = np.argsort(part[row] * np.int64(longest) + depth, kind="stable")
    return row[order], depth[order]


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: small numbers leave long runs of zeros, which compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _route(longest: int, buckets: int, limit: int, table: np.ndarray, counts: np.ndarray, complete: bool):
    """Send suffixes to the bucket of their leading words, equal ones of a slice together.

    Two leading words decide, and one more for as long as all words so far have
    more than ``limit`` occurrences, so that no bucket is full of one phrase.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.argsort(table)
        ordered = table[rank]
        for rows, data, edges in text_slices(batches, 1, SLICE_BYTES):
            words = find_words(data, edges, SEPARATORS, lower=True)
            _, code, hashes = _languages(rows)
            keys = _keys(words, code[words.row], hashes)
            at = np.searchsorted(ordered[:-1], keys)
            codes = np.where(ordered[at] == keys, rank[at], NO_WORD if complete else NO_WORD - 1 - keys)
            ends = np.concatenate([[0], np.cumsum(np.isin(data, list(BREAKS)))])
            piece = ends[words.start] + words.row  # both only grow, so the sum tells pieces apart
            found = _suffixes(codes, piece, longest)
            found = found[found[:, 1] != NO_WORD]
            if not len(found):
                continue
            size = (found != NO_WORD).sum(axis=1)
            leading = np.cumprod(counts[np.maximum(found, NO_WORD)] > limit, axis=1).sum(axis=1)
            marks = found.astype(np.uint64)
            for d in range(longest):
                marks[:, d] = mixed(marks[:, d] + (marks[:, d - 1] if d else np.uint64(0)) * np.uint64(3))
            _, first, n = np.unique(marks[:, -1], return_index=True, return_counts=True)
            size, leading = size[first], leading[first]
            target = (marks[first, np.minimum(np.maximum(leading + 1, 2), size) - 1] % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((found[first, 1], found[first, 0], target))  # equal words next to each other compress well
            first, n, target, size, leading = (c[order] for c in (first, n, target, size, leading))
            edge = np.append(np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])), len(first)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(edge, pa.array(c.astype(t))) for c, t in ((n, np.int32), (size, np.int8), (leading, np.int8))]
            flat = found[first][_by_depth(target, size, longest)].astype(np.int32 if complete else np.int64)
            ends = np.concatenate([[0], np.cumsum(size)])[edge]
            lists.append(pa.array([_planes(flat[lo:hi]) for lo, hi in zip(ends[:-1], ends[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(target[edge[:-1]]), *lists], ["bucket", "n", "size", "leading", "words"])

    return run


def equal_parts(suffixes: np.ndarray, weight: np.ndarray, leading: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Counts of all phrases at the head of suffixes: (pointer to one of them, number of words, count), as arrays.

    Multikey quicksort of pointers: each part is split by one word into those
    with a smaller, the same and a larger word at its depth; the middle part
    goes on with the next word, the others with the same one. All parts are
    split in one step, so steps follow the depth of the recursion. Parts that
    weigh less than ``least`` are abandoned, unless other buckets count the same
    phrase: that is so for phrases within the ``leading`` very frequent words.
    """
    longest = suffixes.shape[1]
    pointer, part = np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64)
    depth = np.zeros(1, np.int64)
    rng = np.random.default_rng(1)
    while len(pointer):
        start = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        size = np.diff(np.append(start, len(part)))
        here = depth[part]
        word = suffixes[pointer, here]
        pivot = word[start + (rng.random(len(start)) * size).astype(np.int64)]
        side = np.sign(word - np.repeat(pivot, size)) + 1
        key = 3 * part + side
        order = np.argsort(key, kind="stable")
        pointer, key, here, word = pointer[order], key[order], here[order], word[order]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(start, len(key)))
        total = np.add.reduceat(weight[pointer], start)
        same, at = key[start] % 3 == 1, here[start]
        partial = np.maximum.reduceat(leading[pointer], start) > at
        stay = ((total >= least) | partial) & ~(same & (word[start] == NO_WORD))
        counted = stay & same & (at >= 1)
        for d in np.unique(at[counted]):
            found = counted & (at == d)
            yield pointer[start[found]], int(d) + 1, total[found]
        depth = at + same
        stay &= depth < longest
        kept = np.repeat(stay, size)
        pointer, part = pointer[kept], np.repeat(np.cumsum(stay) - 1, size)[kept]
        depth = depth[stay]


def _sort_bucket(longest: int, least: int, table: np.ndarray, complete: bool):
    def run(bucket: pa.Table) -> pa.Table:
        n, size, leading = (bucket.column(c).combine_chunks().flatten().to_numpy() for c in ("n", "size", "leading"))
        words = np.concatenate([_from_planes(raw, np.int32 if complete else np.int64) for raw in bucket.column("words").to_pylist()])
        suffixes = np.full((len(n), longest), NO_WORD, np.int64)
        slices = np.repeat(np.arange(len(bucket)), bucket.column("n").combine_chunks().value_lengths().to_numpy())
        suffixes[_by_depth(slices, size, longest)] = words
        phrases, counts = [], []
        for pointer, length, total in equal_parts(suffixes, n.astype(np.int64), leading, least):
            codes = suffixes[pointer, :length]
            keys = np.where(codes >= 0, table[np.maximum(codes, 0)], NO_WORD - 1 - codes)
            phrases.append(pa.ListArray.from_arrays(np.arange(0, keys.size + 1, length, dtype=np.int32), pa.array(keys.ravel())))
            counts.append(total)
        return pa.table([pa.chunked_array(phrases, pa.list_(pa.int64())), pa.chunked_array([pa.array(np.concatenate(counts or [np.zeros(0, np.int64)]))])], names=["keys", "n"])

    return run


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): lang, phrase, words, f of all phrases of 1 to ``longest`` words with f >= ``least``, and lang, n.

    A phrase's words stand within one piece between punctuation marks; they
    are joined by a space. f counts all occurrences, overlaps included; n
    counts all words of the language.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    counts = durable(count_words(rows))
    totals = durable(counts.groupBy("lang").agg(F.sum("n").alias("n")))
    frequent = counts.where(F.col("n") >= least)
    number, size = frequent.count(), totals.agg(F.sum("n")).first()[0] or 0

    # The most frequent words travel as small numbers. Only if there are more than fit the table do others travel as hashes.
    known = frequent.select("key", "n")
    known = (known if number <= TABLE_WORDS else known.orderBy(F.desc("n"), "key").limit(TABLE_WORDS)).toArrow()
    order = np.argsort(-known.column("n").to_numpy(), kind="stable")
    table = np.append(known.column("key").to_numpy()[order], 2**63 - 1)  # ends with a key that no word has
    often = np.append(known.column("n").to_numpy()[order], 0)
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_SUFFIXES))
    limit = max(least, size // buckets)

    routed = rows.mapInArrow(_route(longest, buckets, limit, table, often, number <= TABLE_WORDS), "bucket int, n array<int>, size array<tinyint>, leading array<tinyint>, words binary")
    found = routed.groupBy("bucket").applyInArrow(_sort_bucket(longest, least, table, number <= TABLE_WORDS), "keys array<bigint>, n long")
    found = durable(found.groupBy("keys").agg(F.sum("n").alias("f")).where(F.col("f") >= least))
    spelled = found.select("keys", "f", F.posexplode("keys").alias("at", "key")).join(frequent.select("lang", "key", "word"), "key")
    spelled = spelled.groupBy("keys", "f").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    phrases = spelled.select("lang", F.array_join("w.word", " ").alias("phrase"), F.size("w").alias("words"), "f")
    single = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), F.col("n").alias("f"))
    return durable(phrases.union(single)), totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """Per language its ``top`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to ``longest`` words occurs a times. Its score is
    ``floor(1000 * a * n / (l * r))`` at the weakest cut into a first part with
    l occurrences and a rest with r; n counts the words of the language. A
    phrase is left out if a longer one holds all its occurrences. Equal scores
    are ordered by a, then by phrase. A-Z count as small letters. Null and empty
    texts hold no words, a null language counts as ``und``, and repeated rows
    count as often as they occur.
    """
    phrases, totals = count_phrases(docs, text, lang, longest, least)
    long = phrases.where("words > 1").withColumn("w", F.split("phrase", " "))
    inner = long.where("words > 2").select(
        "lang", "f", F.explode(F.array(F.array_join(F.slice("w", 1, F.col("words") - 1), " "), F.array_join(F.slice("w", 2, F.col("words") - 1), " "))).alias("phrase")
    )
    free = long.join(inner.distinct(), ["lang", "phrase", "f"], "left_anti")
    cuts = free.select("lang", "phrase", "f", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "f", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("head"), F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest")
    )
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang")
    score = F.expr("(1000 * cast(f as decimal(20, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase", "f", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = weakest.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return ranked.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language, from all documents."""
    return collocations(load(spark, folder, "documents"))
