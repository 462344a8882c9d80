"""Run a per-document function over Arrow batches, keeping every other column; fit a model to a sample."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cdcflow.llm.components import durable

ROWS_AT_ONCE = 500

Compute = Callable[[list], list[pa.Array]]


def add_columns(docs: DataFrame, column: str, fields: str, start: Callable[[], Compute]) -> DataFrame:
    """Append the columns that ``start()`` computes from the values of ``column``.

    ``start`` runs once per task, so it can unpack a model there; the function
    it returns gets up to ``ROWS_AT_ONCE`` values (None for null) and returns
    one Arrow array per field of ``fields`` (a DDL string). An input column
    with the name of a new one is replaced.
    """
    new = T.StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [f for f in docs.schema if f.name.lower() not in names]
    at = [f.name.lower() for f in docs.schema].index(column.lower())
    stay = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    out_names = [f.name for f in kept] + [f.name for f in new]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(lo, ROWS_AT_ONCE)
                made = compute(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(i) for i in stay] + made, names=out_names)

    return docs.mapInArrow(run, T.StructType(kept + list(new)))


def fit_sample(rows: DataFrame, fit: Callable[[pa.Table | None], Any]) -> Any:
    """The model that ``fit`` makes of a bounded sample (None without rows).

    One task trains it, so the driver never holds the sample, only the model.
    The sample is stored first: many tasks prepare it, and its order stays.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        model = fit(pa.Table.from_batches(held) if held else None)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    return pickle.loads(durable(rows).coalesce(1).mapInArrow(run, "model binary").collect()[0]["model"])
