"""Clustering and whitening of embeddings against plain NumPy versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import clustering, whitening

ODD = "vec_id long, embedding array<float>, cluster string, whitened string"


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Invented vectors: copies, repeated ids, ties, and unusable ones."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64).round(2).tolist(), "a", "b") for i in range(300)]
    rows += [rows[3]] * 150 + [(7, rows[9][1], None, None), (1000, rows[3][1], None, None)]
    rows += [(1001, None, "", ""), (1002, [None] * 64, "", ""), (1003, [float("nan")] * 64, "", ""), (1004, [float("inf")] + [0.0] * 63, "", "")]
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, ODD).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def usable(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    return [(i, np.array(v, np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]


def plain_clusters(rows):
    points = [(hashlib.sha256(f"1:{i}".encode()).hexdigest(), tuple(np.floor(64 * v).astype(int)), i) for i, v in rows]
    centroids = [np.array(p) for _, p, _ in sorted(points)[:16]]
    x = np.array([p for _, p, _ in points])
    for last in (False, False, False, True):
        squares = np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
        near = squares.argmin(1)
        if not last:
            centroids = [x[near == k].sum(0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centroids)]
    distance = squares.min(1)
    return sorted((i, int(k), int(d), int(distance[near == k].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for (_, _, i), k, d in zip(points, near, distance))


def test_clusters_equal_a_plain_version(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        got = clustering.cluster_embeddings(spark, folder)
        assert sorted(map(tuple, got.collect())) == plain_clusters(usable(spark, folder))


def test_odd_vectors_have_no_cluster(spark):
    df = spark.createDataFrame([([1, 2], "x"), (None, "y"), ([1], None), ([1, None], "z"), ([9, 9], "x"), ([5, 6], "tie")], "`a.b` array<long>, nearest string")
    got, centroids = clustering.cluster(df, "a.b", [[0, 1], [10, 11], [-90, -90]], rounds=0)
    assert [r.nearest and tuple(r.nearest) for r in got.collect()] == [(2, 0), None, None, None, (5, 1), (50, 0)]
    assert centroids == clustering.cluster(df.limit(0), "a.b", centroids)[1]
    assert clustering.cluster(df, "a.b", centroids, 1)[1] == [[3, 4], [9, 9], [-90, -90]]
    assert clustering.cluster(df, "a.b", [])[0].where("nearest is not null").isEmpty()


def test_whitened_rows_equal_a_plain_version(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        rows = usable(spark, folder)
        x = np.array([np.floor(64 * v).astype(np.int64) + 1_000_000 for _, v in rows])
        distinct = np.unique(x, axis=0)
        n, sums = len(distinct), distinct.sum(0)
        centred = (distinct * n - sums) / n
        values, vectors = np.linalg.eigh(centred.T @ centred / n)
        want = ((x * n - sums) / n) @ (vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
        got = whitening.whiten_embeddings(spark, folder).toPandas()
        assert len(got) == 16 * len(rows) and (got.n == n).all() and got.identity_error.max() < 1e-9
        explained = got.groupby("component").explained.first().to_numpy()
        assert np.allclose(explained, values[::-1][:16] / values.sum(), rtol=1e-9)
        # signs are free but the same for all rows
        mine = {key: part.sort_values("component").whitened.to_numpy() for key, part in got.drop_duplicates(["vec_id", "deviation", "component"]).groupby(["vec_id", "deviation"])}
        plain = {(i, d): w for (i, _), d, w in zip(rows, ((x * n - sums) ** 2).sum(1), want)}
        assert mine.keys() == plain.keys()
        both = np.array([[mine[key], plain[key]] for key in plain])
        sign = np.sign((both[:, 0] * both[:, 1]).sum(0))
        assert np.allclose(both[:, 0] * sign, both[:, 1], atol=1e-6)


def test_few_directions_and_clashing_names(spark):
    df = spark.createDataFrame([(1, [1, 2, 5], 7), (2, [3, 6, 5], 7), (2, [3, 6, 5], 7), (3, [2], 8)], "row long, deviation array<long>, x int")
    got, found = whitening.whiten(df.withColumnRenamed("deviation", "v"), "v", fill=5)
    assert found.n == 3 and len(found.explained) == 2 and found.identity_error < 1e-9
    assert got.columns == ["row", "v", "x", "deviation", "whitened"] and sorted(r.row for r in got.collect()) == [1, 2, 2, 3]
    one, found = whitening.whiten(spark.createDataFrame([([4, 4],)] * 3, "v array<long>"), "v")
    assert [(r.deviation, r.whitened) for r in one.collect()] == [(0, [])] * 3 and found.explained == []


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], ODD).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clustering.cluster_embeddings(spark, str(tmp_path)).count() == 0
    assert whitening.whiten_embeddings(spark, str(tmp_path)).count() == 0
