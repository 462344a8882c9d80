"""Byte-pair encoding of whole documents, exactly as the tokenizer file defines it.

Texts are cut where a rolling hash of the last characters says so. The cuts
depend on content alone, so a passage that many documents share is cut alike
in each, and its chunks are encoded once per task and then reused. A cut may
split a word, so the words at each cut are encoded again on their own, over a
window that widens until both of its ends fall where the tokenizer always
starts a new piece; there the pieces agree with those of the whole text.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.text_batches import add_columns
from cdcflow.plans.catalog import load

# The byte-level split into words, with possessive repeats, which match alike but faster.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
CHUNK_BITS = 10  # chunks of 2**10 characters on average
CACHE_CHARS = 16_000_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files spell printable bytes as themselves and the others as the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Merge ranks and special tokens of a byte-level BPE tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding(vocabulary: tuple[dict[bytes, int], dict[str, int]]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=vocabulary[0], special_tokens=vocabulary[1])


def word_starts(chars: np.ndarray) -> np.ndarray:
    """Positions of spaces after a visible character: the tokenizer starts a new piece there in any context."""
    before = chars[:-1]
    visible = ((before > 0x20) & (before < 0x7F)) | ((before > 0xA0) & (before < 0x1680)) | (before > 0x3000)
    return np.flatnonzero(visible & (chars[1:] == 0x20)) + 1


def cut_points(chars: np.ndarray, bits: int) -> np.ndarray:
    """Positions where the rolling hash of the last 16 characters has ``bits`` leading zeros."""
    h = chars * np.uint32(0x9E3779B1)
    for shift in (1, 2, 4, 8):
        h[shift:] = h[shift:] + h[:-shift] * np.uint32(pow(0x01000193, shift, 2**32))
    return np.flatnonzero(h[16:] * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits) == 0) + 16


def chunks(text: str, bits: int = CHUNK_BITS) -> list[tuple[int, int, bool]]:
    """Consecutive ranges of the text that can be encoded apart: (start, end, whether it is a chunk to reuse).

    The ranges between chunks hold the words at the cuts. Cuts whose windows
    meet are repaired together.
    """
    if len(text) < 2 << bits:
        return [(0, len(text), True)]
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = word_starts(chars)
    at = np.searchsorted(starts, cut_points(chars, bits), "right")
    left = np.where(at > 0, np.concatenate([[0], starts])[at], 0)
    right = np.concatenate([starts, [len(text)]])[at]
    ranges, last = [], 0
    for a, b in zip(left.tolist(), right.tolist()):
        if a > last:
            ranges.append((last, a, True))
            ranges.append((a, b, False))
        elif b > last:
            ranges.append((last, b, False))
        last = max(last, b)
    return ranges + [(last, len(text), True)] if last < len(text) else ranges


class Encoder:
    """Encodes texts to token ids, reusing the chunks that it has met before."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[str, int]], bits: int = CHUNK_BITS):
        self.encoding, self.bits = encoding(vocabulary), bits
        self.known: dict[str, np.ndarray] = {}
        self.chars = 0

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all", disallowed_special=()), np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        parts = []
        for a, b, reuse in chunks(text or "", self.bits):
            piece = text[a:b] if text else ""
            ids = self.known.get(piece) if reuse else None
            if ids is None:
                ids = self._encode(piece)
                if reuse and len(piece) < CACHE_CHARS // 4:
                    if self.chars > CACHE_CHARS:
                        self.known, self.chars = {}, 0
                    self.known[piece] = ids
                    self.chars += len(piece)
            parts.append(ids)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)




def encode(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], text: str = "text", bits: int = CHUNK_BITS) -> DataFrame:
    """Add ``ids``, the token ids of each whole text; a null text counts as empty and has none.

    Special tokens that occur in a text are encoded as such; none are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        encoder = Encoder(shared.value, bits)

        def run(texts: list) -> list[pa.Array]:
            found = [encoder(t) for t in texts]
            ends = np.cumsum([0] + [len(f) for f in found], dtype=np.int32)
            return [pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))]

        return run

    return add_columns(docs, text, "ids array<int>", start)


def decode(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that the token ids spell, special tokens included; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        ranks, special = shared.value
        spelled = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        return lambda rows: [pa.array([b"".join(map(spelled.__getitem__, r or ())).decode("utf-8", "replace") for r in rows], pa.string())]

    return add_columns(docs, ids, f"`{into}` string", start)


def round_trip_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded text."""
    vocabulary = read_vocabulary(tokenizer or default_tokenizer())
    docs = load(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(docs, vocabulary).select("doc_id", "ids")
    return decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
