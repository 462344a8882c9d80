"""Time rendering for index documents. All times are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The index's date text: ISO-8601 with milliseconds and a literal Z.
ISO_MILLIS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def truncate_micros_to_millis(micros: Column) -> Column:
    """Drop sub-millisecond digits, truncating toward zero.

    Spark's ``%`` keeps the sign of the dividend, so ``v - v % 1000`` moves
    ``-1500`` to ``-1000`` (toward zero), where flooring would give ``-2000``.
    The arithmetic stays in exact longs.
    """
    v = micros.cast("long")
    return v - v % F.lit(1000)


def micros_to_iso(micros: Column) -> Column:
    """Epoch microseconds to the index's ISO text, e.g. ``2023-11-14T22:13:20.123Z``.

    ``-1500`` gives ``1969-12-31T23:59:59.999Z``. Null stays null. Needs a
    UTC session time zone (see :func:`cdcflow.session.prepare`).
    """
    return F.date_format(F.timestamp_micros(truncate_micros_to_millis(micros)), ISO_MILLIS_PATTERN)


def timestamp_to_iso(ts: Column) -> Column:
    """A timestamp (UTC session) to the index's ISO text, truncated to milliseconds."""
    return micros_to_iso(F.unix_micros(ts.cast("timestamp")))


def ntz_to_micros(ts: Column) -> Column:
    """A zone-less timestamp read as UTC, in epoch microseconds."""
    # With a UTC session, casting timestamp_ntz to timestamp keeps the wall clock.
    return F.unix_micros(ts.cast("timestamp"))


def iso_to_timestamp(text: Column) -> Column:
    """Parse the index's ISO text as a UTC instant; null when null or not in that form."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(ISO_MILLIS_PATTERN)))
