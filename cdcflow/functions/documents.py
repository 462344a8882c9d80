"""Scalar helpers for index documents: derived values and text lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derive(value: Column) -> Column:
    """The derived field: twice the value, in double arithmetic; null stays null."""
    return value.cast("double") * F.lit(2.0)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / F.lit(2)).cast("int")


def java_text_length(value: Column) -> Column:
    """Length of a value's text as the JVM spells it (``21.0``, ``1.0E7``, ``false``).

    Spark's cast of double and boolean to string uses the JVM spelling, and
    the other fields are already text. Null counts 0.
    """
    return F.coalesce(utf16_length(value.cast("string")), F.lit(0))
