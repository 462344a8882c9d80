"""Token counts of the sections of a document, from one encoding of the whole text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm.byte_pair import default_tokenizer, encoding, read_vocabulary
from cdcflow.llm.text_batches import add_columns
from cdcflow.plans.catalog import load

SECTIONS = r"[^\n]+\n*|\n+"  # each line with the line breaks that follow it
RULES = ("start", "end", "largest")


def section_of_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Interval join of consecutive tokens with consecutive sections, both given by their ends in bytes.

    A token inside one section belongs to it. One that crosses a boundary
    belongs to the section of its first byte (``start``), of its last byte
    (``end``), or to the one that holds most of its bytes (``largest``, the
    earlier one if equal).
    """
    starts = np.concatenate([[0], token_ends[:-1]]) if len(token_ends) else token_ends
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    if rule == "start":
        return first
    if rule == "end":
        return last
    owner = first.copy()
    for t in np.flatnonzero(first != last):
        inside = np.arange(first[t], last[t] + 1)
        ends = np.minimum(section_ends[inside], token_ends[t])
        owner[t] = inside[np.diff(np.concatenate([[starts[t]], ends])).argmax()]
    return owner


def count_section_tokens(
    docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], text: str = "text", sections: str = SECTIONS, rule: str = "largest"
) -> DataFrame:
    """Add ``sections``: start, end (code points, end exclusive) and tokens of each section, in order.

    ``sections`` is a pattern whose matches cover the text without gaps. The
    token counts of a document's sections add up to those of its whole text.
    A null or empty text has no sections.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.int32())])

    def start():
        ranks, special = shared.value
        encode, pattern = encoding(shared.value).encode, re.compile(sections)
        lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            lengths[i] = len(token)

        def run(texts: list) -> list[pa.Array]:
            rows, columns = [0], ([], [], [])
            for value in texts:
                if value:
                    ends = np.array([m.end() for m in pattern.finditer(value)])
                    starts = np.concatenate([[0], ends[:-1]])
                    in_bytes = ends
                    if not value.isascii():
                        raw = np.frombuffer(value.encode(), np.uint8)
                        in_bytes = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[ends]
                    token_ends = np.cumsum(lengths[encode(value, allowed_special="all", disallowed_special=())])
                    counts = np.bincount(section_of_tokens(token_ends, in_bytes, rule), minlength=len(ends))
                    for column, found in zip(columns, (starts, ends, counts)):
                        column.append(found)
                rows.append(rows[-1] + (len(ends) if value else 0))
            arrays = [pa.array(np.concatenate(c) if c else [], pa.int32()) for c in columns]
            return [pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(kind)))]

        return run

    return add_columns(docs, text, "sections array<struct<start: int, end: int, tokens: int>>", start)


def section_token_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a document without text has no rows."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    counted = count_section_tokens(docs, read_vocabulary(tokenizer or default_tokenizer())).select("doc_id", F.posexplode("sections").alias("section", "s"))
    return counted.select("doc_id", "section", "s.start", "s.end", F.col("s.tokens").cast("long").alias("n_tokens"))
