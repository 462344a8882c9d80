"""Exact join of documents whose word n-grams overlap, with adaptive multi-match prefixes.

The shingles of every document are put in one global order, the rarest first
and those that most documents share last. If two sets are
similar enough, then for any m their first ``n - least overlap + m`` shingles
share at least m. The more partners a document's prefix is estimated to have,
the longer it gets, and correspondingly more of it must be shared before the
full sets are compared.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdcflow.llm.components import connected_components, durable
from cdcflow.llm.text_batches import add_columns
from cdcflow.plans.catalog import load

CHARS_AT_ONCE = 1_000_000
BROADCAST_IDS = 2_000_000
CHEAP_CANDIDATES = 16  # for each match that a prefix asks for
MATCH_STEPS = (1, 2, 4, 8)
MATCH_SHARE = 32  # the longest prefix asks for one match in so many shingles
SAMPLED_DOCUMENTS = 20_000
COMMON_SHINGLES = 500_000
COMMON_IN_SAMPLE = 2
PARTS_OF_FREQUENT = 64
BITMAP_WORDS = 8

_SPACES = re.compile(rb"[\x20\x09-\x0d]")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words, split at ASCII white space, with A-Z in lower case."""
    raw = text.encode("utf-8", "surrogatepass").translate(_LOWER)
    found, lo = [], 0
    while lo < len(raw):
        cut = _SPACES.search(raw, min(len(raw), lo + CHARS_AT_ONCE))
        hi = cut.start() if cut else len(raw)
        b = np.frombuffer(raw, np.uint8, hi - lo, lo)
        inside = np.concatenate([[False], (b != 32) & ((b < 9) | (b > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            offset = np.arange(sizes.sum()) - np.repeat(first, sizes)
            power = np.cumprod(np.full(sizes.max(), _STEP))
            found.append(_mixed(np.add.reduceat(_BYTE[b[np.repeat(starts, sizes) + offset]] * power[offset], first)))
        lo = hi + 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, one without words has none."""
    w = word_hashes(text or "")
    if not len(w):
        return w
    size = min(width, len(w))
    h = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        h = h * _STEP + w[i : len(w) - size + 1 + i]
    return np.unique(_mixed(h))


def _least(n, percent: int):
    """The least overlap of a set of size n with any similar set."""
    return (percent * n + 99) // 100


def _longest(n: int) -> int:
    """The matches that the longest prefix of a set of size n asks for."""
    return 1 + n // MATCH_SHARE


def _sampled(rows: DataFrame) -> DataFrame:
    """About ``SAMPLED_DOCUMENTS`` rows, chosen by a hash of their id."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))


def _set_hashes(width: int):
    return lambda rows: [pa.array([shingles(t, width).view(np.int64) for t in rows], pa.list_(pa.int64()))]


def common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Hashes of the shingles that several sampled texts share, the most frequent last; at most ``COMMON_SHINGLES``.

    They only decide which shingles come last in the global order. The join
    is exact with any order; with this one neither a phrase that very many
    texts hold nor the common part of a family of texts brings all of them
    together: two texts meet only if what each has of its own is short.
    """
    hashes = add_columns(_sampled(texts), "text", "s array<bigint>", lambda: _set_hashes(width)).select(F.explode("s").alias("shingle"))
    counts = hashes.groupBy("shingle").count().where(F.col("count") >= COMMON_IN_SAMPLE)
    found = counts.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    hashes = found["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    return hashes[np.lexsort((hashes, found["count"].to_numpy()))]


def _profiles(width: int, percent: int, common: np.ndarray):
    fields = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    place = np.argsort(common)
    known = common[place]

    def run(texts: list) -> list[pa.Array]:
        rows = []
        for text in texts:
            s = shingles(text, width)
            parity = np.packbits((np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1).astype(np.uint8))
            at = np.searchsorted(known, s)
            often = np.searchsorted(known, s, "right") > at
            head = np.concatenate([s[~often], common[np.sort(place[at[often]])]])[: len(s) - _least(len(s), percent) + _longest(len(s))] if len(s) else s
            both = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(_mixed(s + _STEP)) if len(s) else 0], np.uint64).view(np.int64)
            rows.append((len(s), both[0], both[1], head.view(np.int64), parity.view(np.int64)))
        return [pa.array(list(c), t) for c, t in zip(zip(*rows), fields)] if rows else [pa.array([], t) for t in fields]

    return run


def _apart() -> Column:
    """In how many bits the bitmaps of a and b differ."""
    return sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))


def _similar_size(percent: int) -> Column:
    return 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")


def _frequent(reps: DataFrame) -> DataFrame:
    """Shingles in the prefixes of more than one in a thousand sampled documents; at most 1000 times the longest prefix.

    Their rows are split over many tasks. The sample decides about the balance only.
    """
    counts = _sampled(reps).select(F.explode("head").alias("shingle")).groupBy("shingle").count()
    return counts.where(F.col("count") > SAMPLED_DOCUMENTS // 1000).select("shingle", F.lit(True).alias("often"))


def _close(percent: int) -> Column:
    """No sizes or bitmaps rule out that sets a and b are similar.

    A bitmap holds the parity of the shingles in each of 512 classes, so two
    bitmaps differ in at most as many bits as the sets have unshared shingles.
    """
    return _similar_size(percent) & (_apart() * (100 + percent) <= (F.col("a.n") + F.col("b.n")) * (100 - percent))


def _possible(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sizes and bitmaps do not rule out."""
    pairs = durable(pairs)
    few = pairs.count() <= BROADCAST_IDS // BITMAP_WORDS
    for side in ("a", "b"):
        known = reps.select(F.col("id").alias(side), F.struct("id", "n", "bits").alias("_" + side))
        pairs = known.join(F.broadcast(pairs) if few else pairs, side)
    return pairs.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where(_close(percent)).select("a.id", "b.id").toDF("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar. Only sets that occur in a pair are shuffled."""
    pairs = durable(pairs)
    left = sets.join(_if_small(pairs), F.col("id") == F.col("a")).select("a", "b", F.col("s").alias("sa"))
    right = sets.join(_if_small(pairs.select(F.col("b").alias("id"))), "id", "left_semi").select(F.col("id").alias("b"), F.col("s").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return left.join(right, "b").where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a table of ids after counting them; beyond the bound the join shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicate_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key that its links reach.

    Two documents link if ``100 * shared >= percent * all`` distinct
    shingles. Documents with equal sets are joined as one. All links between
    different components are found: first each document is compared with the one
    it shares most with among one random document per shingle, then among those
    that share most with all others, which settles most of a large group; then
    only documents of different components are joined.
    Texts without words link with nothing. Keys are expected to be unique
    whole numbers.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    fields = "n long, sum long, mix long, head array<bigint>, bits array<bigint>"
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, width))
    profiles = durable(add_columns(texts, "text", fields, lambda: _profiles(width, percent, common.value)).drop("text"))
    classes = durable(profiles.where("n > 0").groupBy("n", "sum", "mix").agg(F.min("id").alias("rep")))
    copies = profiles.select("id", "n", "sum", "mix").join(classes, ["n", "sum", "mix"]).where("id <> rep").select("id")
    reps = profiles.where("n > 0").join(_if_small(copies), "id", "left_anti")

    # Documents with too few shared shingles in their longest prefix have no partner.
    spare = F.col("n") - F.floor((percent * F.col("n") + 99) / 100)
    level = F.greatest(F.lit(1), F.col("at") - spare + 1).cast("int")  # the least match count whose prefix holds the shingle
    heads = reps.select("id", "n", F.posexplode("head").alias("at", "shingle")).select("shingle", "id", "at", level.alias("level"))
    heads = heads.join(F.broadcast(_frequent(reps)), "shingle", "left").withColumn("part", F.when(F.col("often"), 1 + F.pmod("id", F.lit(PARTS_OF_FREQUENT))).otherwise(0)).drop("often")
    heads = heads.withColumn("df", F.count("*").over(Window.partitionBy("shingle", "part")))
    shared = durable(heads.where("df > 1 or part > 0").drop("part"))
    partners = shared.groupBy("id").agg(F.count("*").alias("found"), F.sum("df").alias("met"), *[F.sum(F.when(F.col("level") <= m, F.col("df") - 1).otherwise(0)).alias(f"cost_{m}") for m in MATCH_STEPS])
    partners = reps.select("id", "n").join(partners, "id")
    longest = 1 + F.floor(F.col("n") / MATCH_SHARE)
    fewest = 1 + F.floor(F.floor(F.col("n") * percent / 100) / MATCH_SHARE)
    asked = longest
    for m in reversed(MATCH_STEPS):  # the shortest prefix whose candidates are few for the matches it asks for
        asked = F.when(F.col(f"cost_{m}") <= m * CHEAP_CANDIDATES, F.least(longest, F.lit(m))).otherwise(asked)
    able = durable(partners.where(F.col("found") >= fewest).select("id", "n", "met", asked.cast("int").alias("asked")))
    postings = durable(shared.drop("df").join(able, "id").where("level <= asked").drop("level"))

    sets = durable(add_columns(texts.join(_if_small(able.select("id")), "id", "left_semi"), "text", "s array<bigint>", lambda: _set_hashes(width)).select("id", "s"))

    # One document per shingle, first a random one, then the one that meets most others: in a group of variants that is the
    # one closest to their origin. Each document tries the one that it meets most often outside its own component.
    links, placed = None, postings.withColumn("component", F.col("id"))
    whole, apart = F.struct("id", "n", "component"), F.col("a.component") != F.col("b.component")
    for first in (F.xxhash64("id", "shingle"), F.struct("met", "id")):
        anchor = placed.groupBy("shingle").agg(F.max_by(whole, first).alias("b"))
        met = placed.select("shingle", whole.alias("a")).join(anchor, "shingle").where(apart & _similar_size(percent))
        met = met.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count("*").alias("times"))
        tried = met.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))
        found = _verified(_possible(tried, reps, percent), sets, percent)
        links = durable(found if links is None else links.union(found))
        settled = durable(connected_components(links))
        placed = postings.join(settled, "id", "left").withColumn("component", F.coalesce("component", "id"))

    # All pairs between different components that share enough of both prefixes. Only these need bitmaps. Of two similar sets
    # each of the first ``need`` common shingles leaves room behind it, in both sets, for the rest of the least overlap.
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("shingle")
    placed = placed.join(mixed, "shingle").join(reps.select("id", "bits"), "id")
    need = F.least("a.asked", "b.asked")
    meet = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & apart
    room = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) + need - 1
    enough = (100 + percent) * room >= percent * (F.col("a.n") + F.col("b.n"))
    pairs = placed.alias("a").join(placed.alias("b"), meet & enough & _close(percent))
    pairs = pairs.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count("*").alias("matches"), F.first(need).alias("need"))
    links = links.union(_verified(pairs.where("matches >= need").select("a", "b"), sets, percent))
    component = connected_components(links).withColumnRenamed("id", "rep")

    classes = classes.join(component, "rep", "left").select("n", "sum", "mix", F.coalesce("component", "rep").alias("component"))
    found = profiles.select("id", "n", "sum", "mix").join(classes, ["n", "sum", "mix"], "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def near_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_duplicate_texts(load(spark, folder, "documents"), width=4, percent=85)
