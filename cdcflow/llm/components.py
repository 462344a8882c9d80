"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.session import work_root

EDGES_PER_TASK = 250_000


def durable(df: DataFrame) -> DataFrame:
    """Cut the lineage with a checkpoint in the shared folder that the session names."""
    work_root(df.sparkSession)
    return df.checkpoint()


def lowest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of the edges (a, b), and the smallest id that each reaches over them."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if not (high > low).any():
            return ids, ids[root]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _contract(most: int):
    """Replace the edges of a task, ``most`` at a time, by one from each id to the smallest that it reaches over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars() -> pa.RecordBatch:
            ids, low = lowest_reached(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(low)], ["a", "b"])

        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= most:
                yield stars()
                held, size = [], 0
        if size:
            yield stars()

    return run


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Smallest reachable id (``component``) of every ``id`` that has an edge in ``edges`` (columns a, b).

    Each task first contracts its own edges to stars, at most
    ``edges_per_task`` at a time. While more edges than that are left, two
    steps alternate over all of them: every node hands its larger neighbours
    the smallest id that it knows, then its smaller ones. Each step is an
    aggregate and a join, so a node with very many edges is pre-aggregated and
    its join partition can be split; the number of rounds grows with the
    logarithm of the longest path. What fits one task is finished there. Edges
    with a null or to the node itself are left out.
    """

    def contracted(links: DataFrame, count: int) -> DataFrame:
        return links.coalesce(max(1, -(-count // edges_per_task))).mapInArrow(_contract(edges_per_task + 1), "a bigint, b bigint")

    links = durable(edges.where("a is not null and b is not null and a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")))
    count, before = links.count(), None
    if count > edges_per_task:
        links = durable(contracted(links, count).where("a <> b").distinct())
        count = links.count()
    while count > edges_per_task:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = durable(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = durable(small.select("a", "m").union(small.where("b <> m").select("b", "m")).toDF("a", "b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, count = state, state[0]
    return contracted(links, count).toDF("id", "component")
