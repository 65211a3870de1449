"""Approximate nearest neighbours through a kd-tree of random projections.

Vectors are projected on a few directions drawn from the normal distribution. The squared
distance of two projections, over that of the vectors, then follows a chi-square distribution. So a search takes
vectors in the order of their projected distance, works out their true distance, and stops
where a vector as near as the last wanted one found would have come up already with a
given probability.

The upper levels of the tree are planes fitted on a bounded sample; they deal all vectors
into cells, and each cell is indexed whole by the task that holds it. A query is first searched in its own
cell. The distance found there tells which other cells can hold something nearer, and it
goes to those alone. Cells are held one at a time while their queries stream past.

Of equal vectors only those with the least keys can be among the nearest, so no more than are wanted are
indexed, and equal queries are searched once. A group of copies of any size stays cheap that way.

Edge cases: vectors that are NULL, empty, zero or hold NULL or non-finite entries take no part, as
query or candidate, nor do those of another length than most. A query is never its own neighbour,
but equal vectors under other keys are. With fewer candidates than wanted, all are
returned. Ties go to the smaller key. Keys must be unique. An empty table gives an empty result. Other columns
are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.llm.corpus import corpus_table
from linecap.llm.vectors import finite, matrix, of_usual_length
from linecap.operators.materialize import Stages

#: Directions that vectors are projected on; an even number.
DIRECTIONS = 8
#: Probability with which a nearer vector would have come up before a search stops.
SURE = 0.97
#: Vectors that a cell holds on average, levels of planes at most, and vectors that the planes are fitted on at most.
CELL_ROWS, LEVELS, SAMPLE = 4_096, 12, 32_768
#: Vectors in a leaf of a cell's tree.
LEAF_ROWS = 128


def chi_square_limit(sure: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees exceeds with probability ``1 - sure``."""

    def above(x: float) -> float:
        term = total = exp(-x / 2)
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return total

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - sure else (low, middle)
    return high


def directions(size: int) -> np.ndarray:
    """The projection, the same in every task."""
    return np.random.default_rng(size).standard_normal((size, DIRECTIONS))


class Planes:
    """A complete binary tree of planes that parts projections into ``2 ** levels`` cells."""

    def __init__(self, sample: np.ndarray, levels: int):
        inner = (1 << levels) - 1
        self.levels, self.axis, self.value = levels, np.zeros(inner, np.int64), np.zeros(inner)
        self.low = np.full((2 * inner + 1, sample.shape[1]), -inf)
        self.high = -self.low
        held = {0: sample}
        for node in range(inner):
            part = held.pop(node)
            axis = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            value = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axis[node], self.value[node] = axis, value
            beyond = part[:, axis] > value
            for child, inside in ((2 * node + 1, ~beyond), (2 * node + 2, beyond)):
                self.low[child], self.high[child] = self.low[node], self.high[node]
                held[child] = part[inside]
            self.high[2 * node + 1, axis] = min(value, self.high[node, axis])
            self.low[2 * node + 2, axis] = max(value, self.low[node, axis])
        self.low, self.high = self.low[inner:], self.high[inner:]

    def cell(self, shadows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(shadows), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (shadows[np.arange(len(shadows)), self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def within(self, shadow: np.ndarray, reach: float) -> np.ndarray:
        """Cells that hold projections at most so far (squared) from a given one."""
        return np.flatnonzero(_outside(self.low, self.high, shadow) <= reach)


def _outside(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distances of a point from boxes."""
    gap = np.maximum(np.maximum(low - at, at - high), 0)
    return np.einsum("ij,ij->i", gap, gap)


class Cell:
    """The kd-tree of a cell's vectors."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        shadows = vectors @ directions(vectors.shape[1])
        parts, todo = [], [np.arange(len(keys))]
        while todo:
            at = todo.pop()
            if len(at) <= LEAF_ROWS:
                parts.append(at)
                continue
            part, half = shadows[at], len(at) // 2
            order = np.argpartition(part[:, np.argmax(np.ptp(part, axis=0))], half)
            todo += [at[order[:half]], at[order[half:]]]
        order = np.concatenate(parts)
        self.keys, self.vectors, self.shadows = keys[order], vectors[order], shadows[order]
        self.ends = np.cumsum([len(p) for p in parts])
        starts = np.r_[0, self.ends[:-1]]
        self.low, self.high = np.minimum.reduceat(self.shadows, starts), np.maximum.reduceat(self.shadows, starts)

    def search(self, vector: np.ndarray, shadow: np.ndarray, wanted: int, limit: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Keys and distances of the nearest vectors found, none beyond ``reach``."""
        keys, distances = np.zeros(0, np.int64), np.zeros(0)
        outside = _outside(self.low, self.high, shadow)
        for leaf in np.argsort(outside):
            if outside[leaf] > limit * reach * reach:
                break
            part = slice(self.ends[leaf - 1] if leaf else 0, self.ends[leaf])
            apart = self.shadows[part] - shadow
            near = np.flatnonzero(np.einsum("ij,ij->i", apart, apart) <= limit * reach * reach)
            apart = self.vectors[part][near] - vector
            found = np.sqrt((apart * apart).sum(1))
            keys, distances = np.concatenate([keys, self.keys[part][near]]), np.concatenate([distances, found])
            best = np.lexsort((keys, distances))[:wanted]
            keys, distances = keys[best], distances[best]
            if len(keys) == wanted:
                reach = min(reach, distances[-1])
        inside = distances <= reach
        return keys[inside], distances[inside]


def fitted_planes(points: DataFrame, vector: str, size: int) -> Planes:
    """Planes for all ``points``, from a sample of them whose size is bounded."""
    n = points.count()
    levels = min(LEVELS, max(0, int(np.ceil(np.log2(max(n, 1) / CELL_ROWS)))))
    some = points.where(F.pmod(F.xxhash64("key"), F.lit(-(-n // SAMPLE) or 1)) == 0).select(vector).limit(2 * SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shadows = matrix(batch.column(0), size).astype(np.float64) @ directions(size)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in shadows.T], [f"s{i}" for i in range(DIRECTIONS)])

    sample = some.mapInArrow(run, ", ".join(f"s{i} double" for i in range(DIRECTIONS))).toArrow()
    return Planes(np.stack([c.to_numpy() for c in sample.columns], 1), levels)


def in_cells(rows: DataFrame, planes: Planes, size: int) -> DataFrame:
    """``key``, ``vector`` and ``reach`` of vectors, with the cells that they belong to, or
    that are in reach of them and not their own if ``reach`` is set."""
    limit = chi_square_limit(SURE, DIRECTIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shadows = matrix(batch.column("vector"), size).astype(np.float64) @ directions(size)
            own = planes.cell(shadows)
            cells = [[c] if r is None else [x for x in planes.within(s, limit * r * r).tolist() if x != c] for c, s, r in zip(own.tolist(), shadows, batch.column("reach").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "vector", "reach")), pa.array(cells, pa.list_(pa.int32()))], ["key", "vector", "reach", "cells"])

    found = rows.select("key", "vector", "reach").mapInArrow(run, f"key long, vector {rows.schema['vector'].dataType.simpleString()}, reach double, cells array<int>")
    return found.select("key", "vector", "reach", F.explode("cells").alias("cell"))


def searched(points: DataFrame, queries: DataFrame, size: int, wanted: int) -> DataFrame:
    """The nearest of ``points`` found for each of ``queries`` in each cell that they are in."""
    limit = chi_square_limit(SURE, DIRECTIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, tree = None, [], None
        for batch in batches:
            cell, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((cell[1:] != cell[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(cell)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                keys, vectors = part.column("key").to_numpy(), matrix(part.column("vector"), size).astype(np.float64)
                if cell[lo] != at:
                    at, held, tree = cell[lo], [], None
                if not asks[lo]:
                    held.append((keys, vectors))
                    continue
                if held:
                    tree, held = Cell(*map(np.concatenate, zip(*held))), []
                if tree is None:
                    continue
                rows = []
                for key, v, s, r in zip(keys.tolist(), vectors, vectors @ directions(size), part.column("reach").to_pylist()):
                    near, distances = tree.search(v, s, wanted, limit, inf if r is None else r)
                    rows.append((np.full(len(near), key), near, distances))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["query", "key", "distance"])

    both = points.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    return both.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(run, "query long, key long, distance double")


def nearest(rows: DataFrame, asked: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row where ``asked`` holds: ``query_id``, ``rank`` from 1, the other row's key and ``score``, the Euclidean distance."""
    stages = Stages(rows.sparkSession)
    real = rows.where(finite(vector) & F.exists(vector, lambda x: x != 0))
    real, size = of_usual_length(real.select(F.col(key).alias("key"), F.col(vector).alias("vector"), asked.alias("asked")), "vector")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("key"))
    points = stages.write(real.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("key", "vector", F.lit(None).cast("double").alias("reach")))
    planes = fitted_planes(points, "vector", size)
    cells = stages.write(in_cells(points, planes, size))
    asking = real.where("asked")
    queries = asking.groupBy("vector").agg(F.min("key").alias("key")).withColumn("reach", F.lit(None).cast("double"))
    queries = stages.write(queries)
    first = stages.write(searched(cells, in_cells(queries, planes, size), size, k + 1))
    found = first.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
    reach = F.when(F.col("n") > k, F.col("far")).otherwise(F.lit(inf))
    again = queries.drop("reach").join(found, queries["key"] == found["query"], "left").select("key", "vector", F.coalesce(reach, F.lit(inf)).alias("reach"))
    both = first.union(searched(cells, in_cells(again, planes, size), size, k + 1))
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "key"))
    best = both.withColumn("place", place).where(F.col("place") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "key"))).alias("near"))
    lists = stages.write(lists)
    stages.drop(points, cells, first)
    named = asking.select(F.col("key").alias("query_id"), "vector").join(queries.select("vector", F.col("key").alias("query")), "vector").select("query_id", "query")
    others = F.slice(F.filter("near", lambda x: x["key"] != F.col("query_id")), 1, k)
    each = named.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "x"))
    return each.select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.key").alias(key), F.col("x.distance").alias("score"))


def nearest_embeddings(spark: SparkSession, base: str, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest other embeddings of each whose id is divisible by ``every``."""
    return nearest(corpus_table(spark, base, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % every == 0, k)
