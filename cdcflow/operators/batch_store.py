"""A keyed table that streams fill batch by batch, and that can be compacted while they run.

Every stream writes to folders of its own, ``writer=<stream>/batch=<number>``,
so two streams never replace each other's batches, nor does a stream that lost
its progress and starts over. Readers fold all stored rows by key; the fold
must give the same result whatever the order, grouping and repetition of rows.
Compaction writes the folded rows to a new folder and then adds a pointer that
names this folder and, per stream, the last batch that it covers. Readers take
the newest pointer and the batches behind it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

POINTER = "number bigint, folder string, covered map<string, bigint>"


def writer_of(batch: DataFrame) -> str:
    """The stream that a micro-batch belongs to: the id that its checkpoint keeps over restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


@dataclass(frozen=True)
class BatchStore:
    """``columns`` (DDL) are those of stored rows; ``fold`` gets them with the column ``batch`` and returns one row per key.

    Files are sorted by ``sort_by``, so that a filter on these columns reads only the row groups that can match.
    """

    spark: SparkSession
    path: str
    columns: str
    fold: Callable[[DataFrame], DataFrame]
    sort_by: tuple[str, ...] = ()

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.sort_by).sortWithinPartitions(*self.sort_by) if self.sort_by else rows

    def _read(self, folder: str, columns: str, kind: str = "parquet") -> DataFrame:
        try:
            return self.spark.read.schema(columns).format(kind).load(f"{self.path}/{folder}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], columns)

    def _pointer(self) -> Row | None:
        return self._read("pointers", POINTER, "json").orderBy(F.desc("number")).first()

    def _point(self, number: int, rows: DataFrame, covered: dict[str, int]) -> None:
        folder = f"compacted/{uuid.uuid4().hex}"
        self._sorted(rows).write.parquet(f"{self.path}/{folder}")
        pointer = self.spark.createDataFrame([(number, folder, covered)], POINTER).coalesce(1)
        pointer.write.mode("errorifexists").json(f"{self.path}/pointers/at={number}")

    def _rows(self, pointer: Row | None, until: dict[str, int] | None = None) -> DataFrame:
        """Compacted rows, as batch -1, and those of the batches behind the pointer, up to ``until`` per stream."""
        batch = F.col("batch")
        rows = self._read("batches", f"{self.columns}, writer string, batch bigint")
        for writer, last in (pointer["covered"] if pointer else {}).items():
            rows = rows.where((F.col("writer") != writer) | (batch > last))
        if until is not None:
            rows = rows.where(reduce(or_, [(F.col("writer") == w) & (batch <= last) for w, last in until.items()], F.lit(False)))
        rows = rows.drop("writer")
        return rows.unionByName(self._read(pointer["folder"], self.columns).withColumn("batch", F.lit(-1).cast("long"))) if pointer else rows

    def start_with(self, rows: DataFrame) -> None:
        """Begin with existing rows, unless the store has begun already."""
        if self._pointer() is None:
            self._point(0, rows, {})

    def replace_with(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table. Readers see either the old rows or the new ones."""
        pointer = self._pointer()
        self._point(pointer["number"] + 1 if pointer else 0, rows, {})

    def write(self, rows: DataFrame, writer: str, batch_id: int) -> None:
        """Store one batch. Writing it again replaces it."""
        self._sorted(rows).write.mode("overwrite").parquet(f"{self.path}/batches/writer={writer}/batch={int(batch_id)}")

    def table(self) -> DataFrame:
        """One row per key."""
        return self.fold(self._rows(self._pointer()))

    def compact(self, running: bool = True) -> DataFrame:
        """Fold what is stored into one folder and return it.

        While streams are ``running``, the last batch of each may be half
        written and is left for the next time.
        """
        pointer = self._pointer()
        last = self._read("batches", "writer string, batch bigint").groupBy("writer").agg(F.max("batch").alias("last")).collect()
        until = {r["writer"]: r["last"] - int(running) for r in last}
        self._point(pointer["number"] + 1 if pointer else 0, self.fold(self._rows(pointer, until)), until)
        return self._read(self._pointer()["folder"], self.columns)
