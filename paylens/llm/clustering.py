"""K-means over whole-number vectors, in Spark expressions only.

Vectors hold fixed-point integers, so distances, sums and centroids are exact
and do not depend on how rows are partitioned.  The centroids are literals of
the plan; each round is one aggregate with a sum per component, and only those
sums reach the driver.

Ties go to the smaller cluster number.  A centroid without rows stays where it
is.  Repeated rows count as often as they occur.  NULL vectors, vectors of
another length and those with NULL entries have no cluster (NULL).  An empty
table leaves the centroids as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import materialize

CLUSTERS = 16
ROUNDS = 3
SIZE = 64
SCALE = 64  # steps a unit of an embedding's components


def nearest(vector: Column, centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of ``distance`` (squared) and ``cluster`` of the nearest centroid."""
    def distance(centroid: Sequence[int]) -> Column:
        apart = F.zip_with(vector, F.lit(list(centroid)).cast("array<bigint>"), lambda a, b: (a - b) * (a - b))
        return F.aggregate(apart, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def update(vectors: DataFrame, vector: str, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids moved to the floor of the mean of their vectors."""
    sums = [F.sum(F.get(f"`{vector}`", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    near = vectors.where(usable(F.col(f"`{vector}`"), len(centroids[0]))).withColumn("_cluster", nearest(F.col(f"`{vector}`"), centroids)["cluster"])
    moved = {r[0]: [s // r[1] for s in r[2:]] for r in near.groupBy("_cluster").agg(F.count("*"), *sums).collect()}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def usable(vector: Column, size: int) -> Column:
    return F.coalesce((F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull()), F.lit(False))


def cluster(vectors: DataFrame, vector: str, centroids: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, list[list[int]]]:
    """Add struct column ``nearest`` (``distance``, ``cluster``) after ``rounds`` updates; also return the centroids.

    ``vectors`` is read once a round, so store it first if it is costly.  An
    older column called ``nearest`` is replaced.
    """
    for _ in range(rounds if centroids else 0):
        centroids = update(vectors, vector, centroids)
    value = F.col(f"`{vector}`")
    found = F.when(usable(value, len(centroids[0])), nearest(value, centroids)) if centroids else F.lit(None).cast("struct<distance:bigint,cluster:int>")
    return vectors.withColumn("nearest", found), centroids


def fixed_point(vector: Column, scale: int = SCALE) -> Column:
    """Components as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def finite(vector: Column) -> Column:
    """Whether a vector exists and has no NULL, NaN or infinite entry."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def cluster_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distance and centroid of each whole embedding, and the inertia of its cluster and of all.

    The first centroids are the vectors whose ids have the smallest hashes.
    """
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    kept = table.where(finite(F.col("embedding")) & (F.size("embedding") == SIZE))
    points = materialize(kept.select("vec_id", fixed_point(F.col("embedding")).alias("point")), "points")
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = [r.point for r in points.orderBy(drawn.asc_nulls_last(), "point").limit(CLUSTERS).collect()]
    found, centroids = cluster(points, "point", first)
    found = materialize(found.select("vec_id", "nearest.cluster", "nearest.distance"), "clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = F.lit([inertia.get(i, 0) for i in range(len(centroids))]).cast("array<bigint>")
    return found.select("vec_id", "cluster", "distance", F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        F.get(F.lit(digests).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
