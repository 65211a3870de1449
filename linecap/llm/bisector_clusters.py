"""k-means clusters of embeddings, assigned by a tournament of bisectors.

Two centroids are parted by the plane half-way between them, so one linear test tells which
of the two a vector is nearer to. The planes of all pairs are worked out beforehand as whole
numbers. A vector meets the centroids in turn: the nearer one stays, and after one test
per centroid but the first the nearest is left. A vector on a plane stays with the smaller
number. Only the winner's distance is computed.

Vectors are whole numbers, so tests, sums and distances are exact and do not depend on how rows are
split over tasks. A task hands on one sum per cluster and entry, which bounds what a cluster
of any size sends. Only the centroids pass through the driver.

Edge cases: fewer vectors than clusters give as many clusters as vectors. Equal centroids leave
those with greater numbers empty; an empty cluster keeps its centroid. An empty table gives an empty
result. Entries must stay below 2**26 in size. Other columns pass through; ``cluster`` and
``distance`` replace columns of those names.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from linecap.llm.corpus import corpus_table, mapped_columns
from linecap.llm.vectors import finite, matrix
from linecap.operators.materialize import checkpointed


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(1)
        #: A vector x is nearer to b than to a if x . normals[a, b] > thresholds[a, b].
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid and the squared distance to it."""
        largest = int(np.abs(x).max(initial=0)) * int(np.abs(self.normals).max(initial=0)) * max(x.shape[1], 1)
        kind = np.float64 if max(largest, int(np.abs(self.thresholds).max(initial=0))) < 1 << 52 else np.int64
        rows, normals, thresholds = x.astype(kind), self.normals.astype(kind), self.thresholds.astype(kind)
        best = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            beaten = np.einsum("ij,ij->i", rows, normals[best, rival]) > thresholds[best, rival]
            best[beaten] = rival
        apart = x - self.centroids[best]
        return best, (apart * apart).sum(1)


def assign(points: DataFrame, centroids: np.ndarray, vector: str = "point") -> DataFrame:
    """``points`` with the nearest centroid's number as ``cluster`` and the squared ``distance``."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            best, distance = planes.nearest(matrix(batch.column(vector), size))
            yield mapped_columns(batch, {"cluster": pa.array(best, pa.int32()), "distance": pa.array(distance, pa.int64())})

    kept = [f for f in points.schema if f.name not in ("cluster", "distance")]
    return points.mapInArrow(run, StructType([*kept, StructField("cluster", IntegerType()), StructField("distance", LongType())]))


def moved(points: DataFrame, centroids: np.ndarray, vector: str = "point") -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, sums, counts = Bisectors(centroids), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = matrix(batch.column(0), size)
            best, _ = planes.nearest(x)
            order = np.argsort(best, kind="stable")
            found, first = np.unique(best[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(x[order], first, axis=0)
            counts += np.bincount(best, minlength=k)
        at = np.flatnonzero(np.repeat(counts, size))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(np.repeat(counts, size)[at])], ["at", "total", "n"])

    parts = points.select(vector).mapInArrow(run, "at long, total long, n long")
    found = parts.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    after = centroids.copy().ravel()
    after[found["at"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
    return after.reshape(k, size)


def fit(points: DataFrame, first: Column, k: int, rounds: int, vector: str = "point") -> np.ndarray:
    """Centroids after some rounds, from the ``k`` vectors that come first in the order of ``first``."""
    start = points.orderBy(first, vector).select(vector).limit(k).toArrow()[vector].to_pylist()
    centroids = np.array(start, np.int64) if start else np.zeros((0, 0), np.int64)
    for _ in range(rounds if start else 0):
        centroids = moved(points, centroids, vector)
    return centroids


def clustered_embeddings(spark: SparkSession, base: str, k: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """Every embedding's cluster, in steps of 1/256, with the clusters' inertia and a digest of their centroids."""
    rows = corpus_table(spark, base, "embeddings").select("vec_id", "embedding").where((F.size("embedding") == size) & finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    points = checkpointed(rows.select("vec_id", steps.alias("point")))
    centroids = fit(points, F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256), k, rounds)
    done = checkpointed(assign(points, centroids).select("vec_id", "cluster", "distance"))
    inertia = {r["cluster"]: r["inertia"] for r in done.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return done.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
