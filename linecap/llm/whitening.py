"""Whitening of embeddings by eigenvectors refined in mixed precision.

Spark sums the vectors, then the products of the centred vectors. The covariance is
small, so its eigenvectors are found in one place: first in single precision, then
corrected by the matrix-multiplication iteration of Ogita and Aishima in double precision,
which doubles the number of right digits each time. Eigenvalues too close for it are
solved again among themselves, in the space that their vectors span.

Rows are only ever summed up per task and read again to be projected, so memory
depends on the vectors' length alone.

Edge cases: vectors that are NULL, empty or hold NULL or non-finite entries take no part, nor do those
of another length than most. Repeated rows count as often as they occur. Directions
in which the vectors do not vary have no component, so equal vectors and an empty table give
no components. Other columns pass through; ``whitened`` replaces one of that name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from linecap.llm.corpus import corpus_table, mapped_columns
from linecap.llm.vectors import finite, matrix, of_usual_length
from linecap.operators.materialize import checkpointed

#: Corrections after which the vectors are as good as double precision gets.
CORRECTIONS = 8
#: Eigenvalues this close, with the matrix scaled to 1, are always solved among themselves: rounding
#: errors, divided by their distance, would spoil the correction.
CLOSE = 1e-7


def _clusters(values: np.ndarray, width: float) -> Iterator[np.ndarray]:
    """Positions of values that are linked by steps of at most ``width``."""
    order = np.argsort(values)
    for part in np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1):
        if len(part) > 1:
            yield part


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a matrix, falling, and its unit eigenvectors as columns."""
    a = np.asarray(symmetric, np.float64)
    scale = np.abs(a).max() or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    for _ in range(CORRECTIONS):
        lacking = np.eye(len(a)) - x.T @ x
        product = x.T @ a @ x
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(lacking))
        unsure = max(CLOSE, 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(lacking)))
        gap = values - values[:, None]
        apart = np.abs(gap) > unsure
        step = np.where(apart, (product + values * lacking) / np.where(apart, gap, 1), lacking / 2)
        x = x + x @ step
        for near in _clusters(values, unsure):
            basis = np.linalg.qr(x[:, near])[0]
            middle = values[near].mean()
            x[:, near] = basis @ np.linalg.eigh(basis.T @ (a @ basis - middle * basis))[1]
        if np.abs(step).max() < 1e-15:
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def vector_sums(rows: DataFrame, vector: str, size: int) -> tuple[int, np.ndarray]:
    """Number of rows and the sum of each entry, exact for whole numbers."""
    whole = isinstance(rows.schema[vector].dataType.elementType, IntegralType)
    kind = np.int64 if whole else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, kind)
        for batch in batches:
            n += len(batch)
            total += matrix(batch.column(0), size).sum(0, dtype=kind)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(np.full(size, n)), pa.array(total)], ["at", "n", "total"])

    parts = rows.select(vector).mapInArrow(run, f"at int, n long, total {'long' if whole else 'double'}")
    found = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").toArrow()
    return (found["n"][0].as_py() if len(found) else 0), found["total"].to_numpy() if len(found) else np.zeros(size, kind)


def covariance(rows: DataFrame, vector: str, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Mean products of the ``width`` columns that ``centred`` makes of the vectors."""
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = centred(matrix(batch.column(0), size))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["at", "total"])

    found = rows.select(vector).mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    whole = np.zeros((width, width))
    at = found["at"].to_numpy()
    whole[upper[0][at], upper[1][at]] = found["total"].to_numpy() / n
    return whole + np.triu(whole, 1).T


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors with ``sums`` per entry, and per component its
    unit vector (a column of ``components``), variance and share of the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean. The mean's whole part is taken off first, which is exact for whole numbers."""
        whole = self.sums // self.n
        return (x - whole).astype(np.float64) - (self.sums - whole * self.n) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def fit(rows: DataFrame, vector: str, size: int, components: int) -> Whitening:
    """The whitening of vectors of length ``size`` to at most so many components."""
    n, sums = vector_sums(rows, vector, size)
    if not n:
        return Whitening(0, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    start = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    spread = covariance(rows, vector, size, n, start.centred, size)
    values, vectors = eigenvectors(spread)
    kept = np.flatnonzero(values > size * np.finfo(float).eps * values[0])[:components] if values[0] > 0 else np.zeros(0, int)
    return Whitening(n, sums, vectors[:, kept], values[kept], values[kept] / np.trace(spread))


def whiten(rows: DataFrame, fitted: Whitening, vector: str) -> DataFrame:
    """``rows`` with the projections on all components as ``whitened``."""
    size, width = fitted.components.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = fitted.project(matrix(batch.column(vector), size)) if width else np.zeros((len(batch), 0))
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * width, pa.int32()), pa.array(done.ravel()))
            yield mapped_columns(batch, {"whitened": column})

    kept = [f for f in rows.schema if f.name != "whitened"]
    return rows.mapInArrow(run, StructType([*kept, StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(rows: DataFrame, fitted: Whitening, vector: str) -> float:
    """How far the covariance of the whitened vectors is from the identity at most."""
    size, width = fitted.components.shape
    if not width:
        return 0.0
    return float(np.abs(covariance(rows, vector, size, fitted.n, fitted.project, width) - np.eye(width)).max())


def whitened_embeddings(spark: SparkSession, base: str, components: int = 32) -> DataFrame:
    """Every embedding on its leading components, in steps of 1/64 so that sums are exact."""
    rows = corpus_table(spark, base, "embeddings").select("vec_id", "embedding").where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows, size = of_usual_length(checkpointed(rows.select("vec_id", steps.alias("steps"))), "steps")
    fitted = fit(rows, "steps", size, components)
    error = identity_error(rows, fitted, "steps")
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    # Beyond a hundred million rows the squares may leave the range of a long; they are NULL then.
    apart = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    each = whiten(rows.select("vec_id", "steps", deviation.alias("deviation")), fitted, "steps").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
