"""Column-to-column functions built only from Spark's own expressions."""

from cdcflow.functions.documents import derive, java_text_length, utf16_length
from cdcflow.functions.operations import OPERATION_LABELS, operation_name
from cdcflow.functions.time import (
    ISO_MILLIS_PATTERN,
    iso_to_timestamp,
    micros_to_iso,
    timestamp_to_iso,
)

__all__ = [
    "ISO_MILLIS_PATTERN",
    "OPERATION_LABELS",
    "derive",
    "iso_to_timestamp",
    "java_text_length",
    "micros_to_iso",
    "operation_name",
    "timestamp_to_iso",
    "utf16_length",
]
