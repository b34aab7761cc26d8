"""Exact search for the vectors with the highest inner products, by two trees.

Queries and data are indexed alike: pivots, picked from a bounded sample, split
all vectors into cells, and within a cell cover trees hold nearby vectors below
a common centre, each within its covering radius. A pair of nodes is left out
if the radii rule out that any of its products reaches the worst k-th score of
the queries below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrflow.llm.components import saved
from arrflow.session import table_path

#: Vectors from which the pivots are picked, and pivots, at most.
SAMPLE, PIVOTS = 4_096, 64

#: Vectors of a cell that one task holds, about; larger cells are split.
BLOCK = 16_384

LEAF = 256


class Node(NamedTuple):
    """Vectors (by their places) within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    below: list


def cover_tree(vectors: np.ndarray, members: np.ndarray) -> Node:
    """Each level covers the vectors with balls of half the radius, until few are
    left or halves no longer part them well."""
    centre = vectors[members].mean(axis=0)
    distance = np.sqrt(((vectors[members] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(distance.max()) * (1 + 1e-9), members, [])
    rest, most = members, max(2, len(members) // (LEAF // 4))
    if len(members) <= LEAF or not node.radius:
        return node
    parts = []
    while len(rest) and len(parts) <= most:
        apart = np.sqrt(((vectors[rest] - vectors[rest[0]]) ** 2).sum(axis=1))
        parts.append(rest[apart <= node.radius / 2])
        rest = rest[apart > node.radius / 2]
    if not len(rest):
        node.below.extend(cover_tree(vectors, part) for part in parts)
    return node


class Best:
    """The k best scores of each query so far; equal scores go to smaller ids."""

    def __init__(self, bounds: np.ndarray, k: int):
        self.k, self.worst = k, bounds.copy()
        self.scores = [np.empty(0, np.int64)] * len(bounds)
        self.ids = [np.empty(0, np.int64)] * len(bounds)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.worst[query] = max(self.worst[query], scores[order[-1]])


def search(queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray,
           vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """Both trees at once, the most promising pairs of nodes first."""
    best = Best(bounds, k)

    def reach(q: Node, v: Node) -> float:
        high = (q.centre @ v.centre + q.radius * np.linalg.norm(v.centre)
                + v.radius * np.linalg.norm(q.centre) + q.radius * v.radius)
        return high + 1e-6 * abs(high) + 1

    def visit(q: Node, v: Node) -> None:
        if reach(q, v) < best.worst[q.members].min():
            return
        if not q.below and not v.below:
            products = np.rint(queries[q.members] @ vectors[v.members].T).astype(np.int64)
            for i, row in zip(q.members, products):
                own = ids[v.members]
                good = np.flatnonzero((row >= best.worst[i]) & (own != query_ids[i]))
                if len(good) > k:
                    least = np.partition(row[good], len(good) - k)[len(good) - k]
                    good = good[row[good] >= least]
                if len(good):
                    best.add(i, row[good], own[good])
            return
        pairs = [(a, b) for a in q.below or [q] for b in v.below or [v]]
        for a, b in sorted(pairs, key=lambda pair: -reach(*pair)):
            visit(a, b)

    visit(cover_tree(queries, np.arange(len(queries))), cover_tree(vectors, np.arange(len(vectors))))
    return best


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def _pivots(rows: list[list[int]]) -> np.ndarray:
    """Vectors of a sample that lie far apart, each the farthest from the last."""
    sample = np.array(rows, float)
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not apart.max():
            break
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has ``vec_id`` (an integer) and ``vector`` (an array of
    integers); ``is_query`` marks the queries by these columns. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to
    the smaller ``vec_id``. A null id, a null or empty vector and one with a null
    take no part. If an id has several vectors, the smallest counts. Vectors of
    different lengths do not meet. Products are exact below 2**53.
    """
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & (F.size("vector") > 0)
              & ~F.exists("vector", lambda x: x.isNull()))
    own = saved(vectors.where(F.coalesce(usable, F.lit(False))).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector")), "vectors")
    sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("length", "vector").toPandas()
    pivots = {n: _pivots(part.vector.tolist()) for n, part in sample.groupby("length")}
    shared = spark.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            cell, radius = np.zeros(len(batch), np.int32), np.full(len(batch), np.inf)
            for n in np.unique(lengths):
                places = np.flatnonzero(lengths == n)
                if n in shared.value:
                    points, centres = _matrix(batch["vector"].take(pa.array(places))), shared.value[n]
                    apart = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * points @ centres.T
                    cell[places] = apart.argmin(axis=1)
                    radius[places] = np.sqrt(np.maximum(apart.min(axis=1), 0)) + 1e-3
            yield batch.append_column("cell", pa.array(cell)).append_column("radius", pa.array(radius))

    cells = saved(own.mapInArrow(assign, "vec_id long, vector array<long>, length int, cell int, radius double"), "cells")
    # One row for each pivot, so its size does not depend on the data; lengths
    # beyond the sample have a single cell.
    sizes = cells.groupBy("length", "cell").agg(F.count("*").alias("n"), F.max("radius").alias("reach"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    sizes = saved(sizes.select("length", "cell", "reach", blocks.alias("blocks")), "sizes")
    data = (cells.join(sizes, ["length", "cell"])
            .select("length", "cell", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "vector"))
    queries = cells.where(is_query)

    def match(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            names = asked["asked_vec_id"].to_numpy()
            best = search(_matrix(asked["asked_vector"]), names, asked["asked_bound"].to_numpy().astype(float),
                          _matrix(block["held_vector"]), block["held_vec_id"].to_numpy(), k)
            found = [(int(q), int(v), int(s)) for q, ids, scores in zip(names, best.ids, best.scores)
                     for v, s in zip(ids, scores)]
        return pa.table([pa.array(list(c), pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3,
                        names=["query_id", "vec_id", "score"])

    def ask(some: DataFrame) -> DataFrame:
        """Each query against every block of the cells that it names."""
        each = (some.join(sizes.drop("reach"), ["length", "cell"])
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("length", "cell", "block", "vec_id", "vector", "bound"))
        keys = ["length", "cell", "block"]
        # New names for the columns of either side, as both stem from one table.
        each, other = each.toDF(*(f"asked_{c}" for c in each.columns)), data.toDF(*(f"held_{c}" for c in data.columns))
        return (each.groupBy(*(f"asked_{c}" for c in keys))
                .cogroup(other.groupBy(*(f"held_{c}" for c in keys)))
                .applyInArrow(match, "query_id long, vec_id long, score long"))

    # A query's own cell gives its first k-th score, by which it passes over others.
    near = saved(ask(queries.withColumn("bound", F.lit(float("-inf")))), "near")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    bounds = (near.withColumn("rank", place).where(F.col("rank") == k)
              .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("bound")))
    reaches = spark.sparkContext.broadcast(
        {(r.length, r.cell): r.reach for r in sizes.where(F.col("length").isin(*pivots)).collect()} if pivots else {})

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, cell = [], []
            for i, (n, home, bound) in enumerate(zip(*(batch[c].to_pylist() for c in ("length", "cell", "bound")))):
                if n not in shared.value:
                    continue
                vector, centres = np.array(batch["vector"][i].as_py(), float), shared.value[n]
                reach = np.array([reaches.value.get((n, c), -np.inf) for c in range(len(centres))])
                high = centres @ vector + np.linalg.norm(vector) * reach
                good = np.flatnonzero(np.isfinite(reach) & (high + 1e-6 * np.abs(high) + 1 >= bound))
                cell += [int(c) for c in good if c != home]
                asked += [i] * (len(cell) - len(asked))
            yield batch.take(pa.array(asked, pa.int64())).set_column(
                batch.schema.get_field_index("cell"), "cell", pa.array(cell, pa.int32()))

    rest = (queries.drop("radius").join(bounds, "vec_id", "left").fillna(float("-inf"), ["bound"])
            .select("vec_id", "vector", "length", "cell", "bound")
            .mapInArrow(others, "vec_id long, vector array<long>, length int, cell int, bound double"))
    return (near.union(ask(rest)).withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by
    the inner product of components in steps of 1/256."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
