"""Index documents built from product changes, and their serialised forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.functions.documents import derive, java_text_length
from cdcflow.functions.text import analyze_text
from cdcflow.functions.time import iso_to_timestamp, micros_to_iso

# Fields of an index document, in the order they are written.
DOCUMENT_FIELDS = ["id", "is_deleted", "description", "value", "timestamp", "derived"]


def document_fields(
    description: Column, value: Column, timestamp_us: Column
) -> list[Column]:
    """``description``, ``value``, ``timestamp`` (ISO text) and ``derived`` of a live document."""
    return [
        description.alias("description"),
        value.cast("double").alias("value"),
        micros_to_iso(timestamp_us).alias("timestamp"),
        derive(value).alias("derived"),
    ]


def live_documents(state: DataFrame) -> DataFrame:
    """Documents of live rows (``id``, ``description``, ``value``, ``timestamp_us``).

    Derivation runs after the fold, once per id rather than once per change.
    """
    return state.select(
        "id",
        F.lit(False).alias("is_deleted"),
        *document_fields(F.col("description"), F.col("value"), F.col("timestamp_us")),
    )


def to_documents(changes: DataFrame) -> DataFrame:
    """One document per change: a delete is a stub with only its id and the flag.

    Output: ``seq``, the document fields. Fields that no document has (such
    as ``category``) never appear.
    """
    deleted = F.col("op") == F.lit("d")
    live = ~deleted
    return changes.select(
        F.col("lsn").alias("seq"),
        "id",
        deleted.alias("is_deleted"),
        *[
            F.when(live, c).alias(name)
            for c, name in zip(
                document_fields(F.col("description"), F.col("value"), F.col("timestamp_us")),
                ["description", "value", "timestamp", "derived"],
                strict=True,
            )
        ],
    )


def flag_deletes(changes: DataFrame) -> DataFrame:
    """Mark deletes; a delete keeps only its id, whatever its image held."""
    deleted = F.col("op") == F.lit("d")
    return changes.select(
        F.col("lsn").alias("seq"),
        "id",
        deleted.alias("is_deleted"),
        F.when(~deleted, F.col("description")).alias("description"),
        F.when(~deleted, F.col("value")).alias("value"),
        F.when(~deleted, F.col("timestamp_us")).alias("timestamp_us"),
    )


def documents_to_json(docs: DataFrame) -> DataFrame:
    """Serialise documents; live ones keep explicit nulls, deleted ones become
    ``{"id": ..., "is_deleted": true}``. Output: ``id``, ``is_deleted``, ``json``."""
    full = F.to_json(F.struct(*DOCUMENT_FIELDS), {"ignoreNullFields": "false"})
    stub = F.to_json(F.struct("id", "is_deleted"))
    return docs.select("id", "is_deleted", F.when(F.col("is_deleted"), stub).otherwise(full).alias("json"))


def source_size(docs: DataFrame) -> DataFrame:
    """Bytes of each stored document's JSON source, as the index records ``_size``."""
    return documents_to_json(docs).select("id", F.octet_length("json").alias("source_size"))


def document_size(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    """Per document, the summed JVM text length of its non-null field values.

    Doubles are spelled as the JVM does (``21.0``, ``1.0E7``), the flag as
    ``false``; lengths count UTF-16 code units. Returned instead of the
    document: ``id``, ``document_size``.
    """
    total = sum((java_text_length(F.col(f)) for f in fields), F.lit(0))
    return docs.select("id", total.cast("int").alias("document_size"))


def apply_mapping(docs: DataFrame) -> DataFrame:
    """Type stored documents by the index mapping.

    ``id`` keyword, ``description`` text with its tokens, ``value`` and
    ``derived`` doubles, ``timestamp`` a UTC instant (null when not in the
    ISO form), ``is_deleted`` boolean. Unmapped fields are dropped.
    """
    return docs.select(
        F.col("id").cast("string").alias("id"),
        F.col("description").cast("string").alias("description"),
        analyze_text(F.col("description")).alias("description_tokens"),
        F.col("value").cast("double").alias("value"),
        iso_to_timestamp(F.col("timestamp")).alias("timestamp"),
        F.col("derived").cast("double").alias("derived"),
        F.col("is_deleted").cast("boolean").alias("is_deleted"),
    )
