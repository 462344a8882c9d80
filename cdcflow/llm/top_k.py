"""Exact top-k search by inner product, with thresholds from distributed score histograms.

Every query is scored against every vector, in blocks. The first passes only
count scores per histogram bin; each narrows the bin that holds a query's k-th
best score by a factor of ``BINS``, until the bin is one score wide. The last
pass keeps the scores that reach that value and breaks ties by the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcflow.plans.catalog import load

BINS = 256
QUERIES_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 4096
QUERIES_AT_ONCE = 256


def usable(vector: str) -> F.Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``v`` (floor of ``scale`` times each component, as double) and ``dim`` of the usable vectors."""
    found = vectors.where(usable(vector)).select(F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("v"))
    return found.withColumn("dim", F.size("v"))


def _matrix(table: pa.Table, column: str, kind: type) -> np.ndarray:
    rows = table.column(column).combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(kind)


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).to_numpy()


def _scored(queries: pa.Table, vectors: pa.Table, kind: type):
    """(rows of the queries, their scores, with the query's own vector marked) for a few queries at a time."""
    q, v, ids = _matrix(queries, "v", kind), _matrix(vectors, "v", kind), _numbers(vectors, "id")
    for lo in range(0, len(q), QUERIES_AT_ONCE):
        part = slice(lo, lo + QUERIES_AT_ONCE)
        yield part, (q[part] @ v.T).astype(np.int64), _numbers(queries, "id")[part, None] == ids[None, :]


def _histogram(kind: type):
    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(vectors):
            for part, scores, own in _scored(queries, vectors, kind):
                low, span, need = (_numbers(queries, c)[part] for c in ("low", "span", "need"))
                bins = (scores - low[:, None]) // -(-span[:, None] // BINS)
                inside = (scores >= low[:, None]) & (scores - low[:, None] < span[:, None]) & ~own
                flat = (np.arange(len(low))[:, None] * BINS + bins)[inside]
                counts = np.bincount(flat, minlength=len(low) * BINS).reshape(-1, BINS)
                above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                # A bin with enough better scores in this block alone cannot hold the k-th best.
                row, b = np.nonzero((counts > 0) & (above < need[:, None]))
                for column, values in zip(out, (_numbers(queries, "id")[part][row], b, counts[row, b])):
                    column.append(values)
        return pa.table({n: pa.array(np.concatenate(c) if c else [], pa.int64()) for n, c in zip(("id", "bin", "n"), out)})

    return count


def _select(kind: type):
    def keep(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [[], [], []]
        if len(queries) and len(vectors):
            order = np.argsort(_numbers(vectors, "id"), kind="stable")
            vectors = vectors.take(order)
            ids = _numbers(vectors, "id")
            for part, scores, own in _scored(queries, vectors, kind):
                low, need = _numbers(queries, "low")[part, None], _numbers(queries, "need")[part, None]
                ties = (scores == low) & ~own
                row, at = np.nonzero((scores > low) & ~own | ties & (ties.cumsum(1) <= need))
                for column, values in zip(out, (_numbers(queries, "id")[part][row], ids[at], scores[row, at])):
                    column.append(values)
        return pa.table({n: pa.array(np.concatenate(c) if c else [], pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), out)})

    return keep


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query: query_id, rank (from 1), vec_id, score.

    Both inputs have ``id``, ``v`` (array of whole numbers) and ``dim``, as
    from ``integer_vectors``. Ties go to the smaller id, and a query is not
    compared with its own id or with vectors of another length. A query with
    fewer than ``k`` partners gets all of them, one without partners no row.
    """
    size = vectors.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    longest = queries.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    bound = math.ceil(math.sqrt((size[1] or 0.0) * (longest[1] or 0.0)) * (1 + 1e-9)) + 1
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    bound = min(bound, 2**62)
    blocks, slices = max(1, -(-longest[0] // QUERIES_PER_BLOCK)), max(1, -(-size[0] // VECTORS_PER_BLOCK))
    keys = ["dim", "block", "slice"]
    dealt = (
        vectors.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)
    )
    fresh = queries.select(*[F.col(c).alias(c) for c in ("id", "v", "dim")])  # so that both inputs may come from one table
    plain = fresh.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    span = 2 * bound + 1  # each query's k-th best score lies in [low, low + span)
    state = plain.withColumns({"low": F.lit(-bound).cast("long"), "span": F.lit(span).cast("long"), "need": F.lit(k).cast("long")})

    def spread(q: DataFrame):
        return q.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long")))).groupBy(*keys)

    while span > 1:
        width = -(-span // BINS)
        counts = spread(state).cogroup(dealt).applyInArrow(_histogram(kind), "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("id").orderBy(F.desc("bin"))
        above = counts.withColumn("above", F.sum("n").over(down) - F.col("n"))
        # The bin with the k-th score is the lowest one with fewer than ``need`` better scores.
        found = above.join(state.select("id", F.col("need").alias("_need")), "id").where("above < _need").groupBy("id").agg(F.min_by(F.struct("bin", "above"), "bin").alias("f"))
        state = state.join(found, "id").select(
            "id", "v", "dim", "block",
            (F.col("low") + F.col("f.bin") * width).alias("low"),
            F.lit(width).cast("long").alias("span"),
            (F.col("need") - F.col("f.above")).alias("need"),
        )
        span = width
    best = spread(state).cogroup(dealt).applyInArrow(_select(kind), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners, by whole-number inner product, of every vector whose id is divisible by 20."""
    vectors = integer_vectors(load(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    return top_k(vectors, vectors.where("id % 20 = 0"), 20)
