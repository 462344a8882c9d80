"""Language identification in two levels.

Linear support vector machines first tell language families apart, then
one-versus-one machines tell the related languages within the family apart.
Both levels see only how often each letter and letter sequence occurs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.text_batches import add_columns, fit_sample
from cdcflow.plans.catalog import load

UNKNOWN = "und"
BUCKETS = 2048
CHARS_AT_ONCE = 1_000_000

# Language codes by family; a code that is missing here forms its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "tk"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne"),
    "semitic": ("ar", "he", "mt", "am"),
}


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed letters, letter pairs and triples; None for a text without letters.

    Long texts are counted in pieces of ``CHARS_AT_ONCE``, cut between
    characters, so that memory stays bounded.
    """
    counts, letters = np.zeros(BUCKETS), False
    for lo in range(0, len(text or ""), CHARS_AT_ONCE):
        piece = text[lo : lo + CHARS_AT_ONCE]
        letters = letters or any(map(str.isalpha, piece))
        c = np.frombuffer(piece.lower().encode("utf-32-le", "replace"), np.uint32)
        c = np.where((c < 65) | ((c > 90) & (c < 97)) | ((c > 122) & (c < 170)), np.uint32(32), c)
        h = [c * np.uint32(0x9E3779B1)]
        h.append(h[0][:-1] * np.uint32(31) + h[0][1:])
        h.append(h[1][:-1] * np.uint32(31) + h[0][2:])
        blank = c == 32
        skip = [blank, blank[:-1] & blank[1:], blank[1:-1]]
        for hashes, none in zip(h, skip):
            counts += np.bincount(((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(21))[~none], minlength=BUCKETS)
    return np.sqrt(counts / counts.sum()) if letters and counts.sum() else None


def _profiles(texts: list) -> list[pa.Array]:
    return [pa.array([None if p is None else p.astype(np.float32) for p in map(letter_profile, texts)], pa.list_(pa.float32()))]


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss, accelerated gradient descent).

    ``y`` is 1 or -1; both sides weigh the same, however many rows they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * 2 + penalty)  # a row's squared length is at most 2
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def _one_versus_one(x: np.ndarray, names: np.ndarray) -> dict:
    found = sorted(set(names))
    pairs = {}
    for a, b in combinations(found, 2):
        rows = (names == a) | (names == b)
        pairs[a, b] = fit_svm(x[rows], np.where(names[rows] == a, 1.0, -1.0))
    return {"names": found, "pairs": pairs}


def _decide(machines: dict, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins the most comparisons by margin, and how surely it wins its closest one."""
    names, n = machines["names"], len(x)
    wins, least = np.zeros((n, len(names))), np.ones((n, len(names)))
    for (a, b), w in machines["pairs"].items():
        p = 1 / (1 + np.exp(-4 * np.clip(x @ w[:-1] + w[-1], -7, 7)))
        for name, q in ((a, p), (b, 1 - p)):
            k = names.index(name)
            wins[:, k] += q
            least[:, k] = np.minimum(least[:, k], q)
    best = wins.argmax(1)
    return best, least[np.arange(n), best]


def _train_profiles(sample: pa.Table | None) -> dict:
    if sample is None:
        return {"families": {"names": [], "pairs": {}}, "within": {}}
    x = sample["profile"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, BUCKETS)
    langs = np.array(sample["lang"].to_pylist(), object)
    families = np.array([family_of(v) for v in langs])
    return {"families": _one_versus_one(x, families), "within": {f: _one_versus_one(x[families == f], langs[families == f]) for f in sorted(set(families))}}


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 600) -> dict:
    """Train on rows with a language and a text that has letters.

    About ``rows_per_language`` rows of each language, chosen by a hash of
    ``key``, reach the trainer; that bounds the memory of its task.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, rows_per_language / n))]), F.col(lang)) if counts else F.lit(0.0)
    chosen = rows.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    got = add_columns(chosen.select(F.col(text).alias("text"), F.col(lang).alias("lang")), "text", "profile array<float>", lambda: _profiles)
    return fit_sample(got.where("profile is not null").select("lang", "profile"), _train_profiles)


def _predictor(model: dict) -> Callable[[list], list[pa.Array]]:
    families, within = model["families"], model["within"]

    def predict(texts: list) -> list[pa.Array]:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if families["names"]:
            found = [(i, p) for i, p in enumerate(map(letter_profile, texts)) if p is not None]
            if found:
                rows, x = np.array([i for i, _ in found]), np.stack([p for _, p in found])
                family, sure = _decide(families, x)
                for k, name in enumerate(families["names"]):
                    if (mine := family == k).any():
                        lang, surely = _decide(within[name], x[mine])
                        names[rows[mine]] = np.array(within[name]["names"], object)[lang]
                        scores[rows[mine]] = sure[mine] * surely
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return predict


def predict_languages(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) from each whole text.

    A text that is null or has no letter, or a model without languages, gives
    ``und`` and 0.
    """
    return add_columns(docs, text, "lang_pred string, lang_score double", lambda: _predictor(model))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; one in four, by a checksum of its id, is held out of training."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
