"""Toxicity scores from a factorization machine over hashed terms.

A term is a word or a word's first four letters. The machine learns a weight
and a short vector per term; the products of the vectors are the weights of
term pairs, so that two terms can count for more together than apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.text_batches import add_columns, fit_sample
from cdcflow.plans.catalog import load

PAIR_ROWS = 128

_EDGES = ".,;:!?\"'()[]{}<>*#%&$|-_"


def hashed_terms(text: str | None) -> set[int]:
    """Hashes (32 bits) of the text's distinct lower-case words and of their first four letters."""
    words = {w.strip(_EDGES) for w in set((text or "").lower().split())}
    words.discard("")
    starts = {"^" + w[:4] for w in words}
    crc = zlib.crc32
    return {crc(w.encode("utf-8", "replace")) for w in words | starts}


def _term_lists(texts: list) -> list[pa.Array]:
    return [pa.array([list(hashed_terms(t)) for t in texts], pa.list_(pa.int64()))]


def _telling_pairs(row: np.ndarray, at: np.ndarray, total: np.ndarray, toxic: np.ndarray, labels: np.ndarray, most: int) -> np.ndarray:
    """Per term, how far its pairs with other terms depart from what both terms say on their own (chi-square).

    Looks at all pairs of the ``most`` most frequent terms, ``PAIR_ROWS`` of them against all at a time.
    """
    often = np.sort(np.argsort(-total, kind="stable")[:most])
    place = np.full(len(total), -1)
    place[often] = np.arange(len(often))
    x = np.zeros((len(labels), len(often)), np.float32)
    used = place[at] >= 0
    x[row[used], place[at][used]] = 1
    rate, marked = toxic[often] / total[often], labels[:, None].astype(np.float32)
    out = np.zeros(len(total))
    for lo in range(0, len(often), PAIR_ROWS):
        some = x[:, lo : lo + PAIR_ROWS]
        both, both_toxic = some.T @ x, (some * marked).T @ x
        alone = np.clip(rate[lo : lo + PAIR_ROWS, None] + rate[None, :] - labels.mean(), 0.05, 0.95)
        chi = (both_toxic - both * alone) ** 2 / np.maximum(both * alone * (1 - alone), 1)
        np.fill_diagonal(chi[:, lo:], 0)
        out[often[lo : lo + PAIR_ROWS]] = chi.max(axis=1, initial=0)
    return out


def train(
    terms: list[Collection[int]], labels: np.ndarray, max_terms: int = 1500, factors: int = 4, steps: int = 300, pair_terms: int = 2000, max_paired: int = 500
) -> dict:
    """Fit the machine by full-batch gradient descent (Adam) on the logistic loss.

    Weights go to the ``max_terms`` terms whose presence differs most between
    the labels, and to up to ``max_paired`` terms that differ only together
    with another one (both by chi-square); such pairs are looked for among the
    ``pair_terms`` most frequent terms. Without rows of both labels, the model
    is their constant rate.
    """
    rate = float(labels.mean()) if len(labels) else 0.0
    if rate in (0.0, 1.0):
        return {"index": {}, "bias": 12.0 * (2 * rate - 1), "w": np.zeros(0), "v": np.zeros((0, factors))}
    flat = np.concatenate([np.fromiter(t, np.int64, len(t)) for t in terms])
    row = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    known, at = np.unique(flat, return_inverse=True)
    toxic = np.bincount(at, weights=labels[row], minlength=len(known))
    total = np.bincount(at, minlength=len(known))
    expected = total * rate
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - rate) * (1 - total / (len(labels) + 1)), 1e-9)
    chi[total < 3] = 0
    kept = np.sort(np.argsort(-chi, kind="stable")[:max_terms])
    kept = kept[chi[kept] > 6]
    paired = _telling_pairs(row, at, total, toxic, labels, pair_terms)
    paired[kept] = 0
    more = np.argsort(-paired, kind="stable")[:max_paired]
    kept = np.sort(np.concatenate([kept, more[paired[more] > 40]]))
    place = np.full(len(known), -1)
    place[kept] = np.arange(len(kept))
    x = np.zeros((len(terms), len(kept)), np.float32)
    used = place[at] >= 0
    x[row[used], place[at][used]] = 1
    rng = np.random.default_rng(7)
    params = [np.zeros(1, np.float32), np.zeros(len(kept), np.float32), rng.normal(0, 0.05, (len(kept), factors)).astype(np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    weight = (np.where(labels > 0, 0.5 / rate, 0.5 / (1 - rate)) / len(labels)).astype(np.float32)
    labels = labels.astype(np.float32)
    for step in range(1, steps + 1):
        b, w, v = params
        sums = x @ v
        score = b[0] + x @ w + 0.5 * ((sums**2).sum(1) - x @ (v**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) * weight
        pull = x.T @ error
        grads = [error.sum(keepdims=True), pull + 1e-4 * w, x.T @ (error[:, None] * sums) - pull[:, None] * v + 1e-4 * v]
        for i, g in enumerate(grads):
            m, s = moments[i]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            params[i] = params[i] - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return {"index": {int(h): i for i, h in enumerate(known[kept])}, "bias": float(params[0][0]), "w": params[1], "v": params[2]}


def _scorer(model: dict) -> Callable[[list], list[pa.Array]]:
    known, index = set(model["index"]), model["index"]

    def score(texts: list) -> list[pa.Array]:
        out = np.full(len(texts), model["bias"])
        for i, text in enumerate(texts):
            if at := [index[h] for h in hashed_terms(text) & known]:
                at.sort()
                v = model["v"][at]
                out[i] += model["w"][at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v**2).sum())
        return [pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))), pa.float64())]

    return score


def _train_marked(sample: pa.Table | None) -> dict:
    if sample is None:
        return train([], np.zeros(0))
    terms = sample["terms"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(terms).to_numpy(zero_copy_only=False), dtype=np.int64)
    return train(np.split(terms.flatten().to_numpy(), ends)[:-1], sample["_toxic"].to_numpy().astype(np.float64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", rows_per_label: int = 2000) -> dict:
    """Train on the documents that ``labels`` (``key``, ``toxic``) marks 0 or 1.

    About ``rows_per_label`` marks of each kind are chosen by a hash of
    ``key``. That bound makes them small enough to broadcast to the
    documents, and their hashed terms small enough for one task. A document
    marked more than once counts as toxic if any mark says so.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max("toxic").cast("int").alias("_toxic"))
    n = {r[0]: r[1] for r in marks.groupBy("_toxic").count().collect()}
    share = F.when(F.col("_toxic") == 1, min(1.0, rows_per_label / n.get(1, 1))).otherwise(min(1.0, rows_per_label / n.get(0, 1)))
    chosen = marks.where(F.pmod(F.xxhash64(F.col("_key").cast("string")), F.lit(1 << 40)) < share * (1 << 40))
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key").drop("_key")
    return fit_sample(add_columns(marked, "_text", "terms array<bigint>", lambda: _term_lists).select("_toxic", "terms"), _train_marked)


def score_toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) from each whole text; null and empty texts get the score of no terms."""
    return add_columns(docs, text, "toxicity double", lambda: _scorer(model))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in five, by a checksum of its id, is held out of training."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs.where(~held_out), load(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
