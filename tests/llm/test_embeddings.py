"""Operators on embeddings against plain computations over all rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecap.llm.bisector_clusters import Bisectors, assign, clustered_embeddings, fit
from linecap.llm.projected_neighbours import chi_square_limit, nearest, nearest_embeddings
from linecap.llm.whitening import eigenvectors, whitened_embeddings

ODD = [None, [], [1.0, None], [float("nan")] * 64, [float("inf")] + [0.0] * 63]


def _table(spark, vectors, folder):
    rows = [(i, v, 7) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture
def made(spark, scratch):
    """Made-up vectors in a few bundles, with copies and unusable ones."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 64))
    vectors = (centres[draw.integers(0, 12, 700)] + 0.4 * draw.normal(size=(700, 64))).astype(np.float32)
    vectors[300:330] = vectors[100]
    return _table(spark, [*ODD, *vectors.tolist(), [0.0] * 64], scratch), np.vstack([vectors, np.zeros((1, 64))]).astype(float), np.arange(len(ODD), len(ODD) + 701)


def test_eigenvectors_reach_double_precision_in_clusters():
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.normal(size=(40, 40)))[0]
    values = np.r_[9.0, 5 + 1e-9 * np.arange(5), np.full(4, 2.0), np.linspace(1, 0.1, 30)]
    matrix = basis * values @ basis.T
    found, x = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ x - x * found).max() < 1e-13


def test_whitening(spark, made):
    base, vectors, ids = made
    got = whitened_embeddings(spark, base).toPandas()
    steps = np.floor(64 * vectors) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = (steps - steps.mean(0)) @ basis[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    table = got.pivot(index="vec_id", columns="component", values="whitened").reindex(ids).to_numpy()
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-8
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {701}
    exact = ((701 * steps.astype(int) - steps.astype(int).sum(0)) ** 2).sum(1)
    assert (got.drop_duplicates("vec_id").set_index("vec_id")["deviation"].reindex(ids) == exact).all()


def test_whitening_without_spread(spark, scratch):
    assert whitened_embeddings(spark, _table(spark, [[1.0, 2.0]] * 3, f"{scratch}/same")).count() == 0
    assert whitened_embeddings(spark, _table(spark, ODD, f"{scratch}/none")).count() == 0


def test_clusters(spark, made):
    base, vectors, ids = made
    points = np.floor(256 * vectors).astype(int)
    order = sorted(range(len(ids)), key=lambda i: sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:40]]
    nearest_to = lambda c: ((points[:, None] - c[None]) ** 2).sum(2)
    for _ in range(5):
        best = nearest_to(centroids).argmin(1)
        centroids = np.array([points[best == j].sum(0) // max(1, (best == j).sum()) if (best == j).any() else c for j, c in enumerate(centroids)])
    distances = nearest_to(centroids)
    got = clustered_embeddings(spark, base).toPandas().set_index("vec_id").reindex(ids)
    assert (got["cluster"] == distances.argmin(1)).all() and (got["distance"] == distances.min(1)).all()
    assert set(got["inertia"]) == {distances.min(1).sum()}


def test_bisectors_give_ties_to_the_smaller_number(spark):
    best, distance = Bisectors(np.array([[0, 0], [4, 0], [0, 0], [2, 2]])).nearest(np.array([[2, 0], [4, 0], [0, 0], [1 << 25, 5]]))
    assert best.tolist() == [0, 1, 0, 1] and distance.tolist() == [4, 0, 0, ((1 << 25) - 4) ** 2 + 25]
    few = spark.createDataFrame([(1, [1, 1], 5), (2, [3, 3], 6)], "id long, point array<long>, cluster int")
    centroids = fit(few, F.col("id"), 5, 2)
    assert centroids.tolist() == [[1, 1], [3, 3]]
    assert [(r["id"], r["cluster"], r["distance"]) for r in assign(few, centroids).orderBy("id").collect()] == [(1, 0, 0), (2, 1, 0)]


def test_neighbours(spark, made):
    base, vectors, ids = made
    got = nearest_embeddings(spark, base).toPandas().sort_values(["query_id", "rank"])
    found = total = 0
    for query in range(100, 701, 100):
        near = got[got["query_id"] == query]
        distances = np.sqrt(((vectors[:-1] - vectors[query - len(ODD)]) ** 2).sum(1))
        others = np.flatnonzero(ids[:-1] != query)
        best = others[np.lexsort((ids[others], distances[others]))[:10]]
        found, total = found + len(set(near["vec_id"]) & set(ids[best])), total + 10
        assert near["rank"].tolist() == list(range(1, 11)) and near["score"].is_monotonic_increasing
        assert np.allclose(near["score"], distances[near["vec_id"] - len(ODD)])
    assert found >= 0.95 * total


def test_neighbours_of_copies_and_of_few(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(60, [0.0, 1.0])]
    near = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(3, 59), 4).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in near) == [(3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 4), (59, 1, 0), (59, 2, 1), (59, 3, 2), (59, 4, 3)]
    few = nearest(spark.createDataFrame(rows[58:], "vec_id long, embedding array<double>"), F.col("vec_id") == 60, 4).collect()
    assert [r["vec_id"] for r in sorted(few, key=lambda r: r["rank"])] == [58, 59]
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest(empty, F.col("vec_id") == 1, 4).count() == 0


def test_chi_square_limit():
    assert chi_square_limit(0.95, 8) == pytest.approx(15.5073, abs=1e-3)
    assert chi_square_limit(0.5, 2) == pytest.approx(2 * np.log(2))
