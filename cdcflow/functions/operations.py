"""Change operation codes and their labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation code -> label, exactly as the sync reports them (case and spaces kept).
OPERATION_LABELS = {
    "c": "create",
    "u": "update",
    "d": "delete",
    "r": "read (applies to only snapshots)",
    "t": "truncate",
    "m": "message",
}

ROW_OPS = ("r", "c", "u", "d")
KNOWN_OPS = ("r", "c", "u", "d", "t", "m")


def operation_name(op: Column) -> Column:
    """The label of an operation code; null for an unknown or null code."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(OPERATION_LABELS.items())])
    return F.try_element_at(mapping, op)
