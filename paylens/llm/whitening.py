"""Whitening of embeddings with distributed block matrices.

Centred rows are laid into blocks of a distributed matrix.  Its transpose times
itself is the scatter, which is as small as a vector is long and is decomposed
on the driver.  A second multiplication projects every row.

The covariance is that of the *distinct* vectors, so copies do not bend it;
every row is projected.  Vectors hold whole numbers: their sums are exact, and
rows are centred before anything is multiplied.

Directions without spread are left out, so there may be fewer components than
asked for; with one distinct vector there are none.  A vector shorter than the
longest one is filled up with ``fill``.  Rows with a NULL vector or NULL
entries must be dropped before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.clustering import finite, fixed_point
from paylens.session import materialize

COMPONENTS = 16
BLOCK = 1024  # rows and columns of a block
LEAST_SPREAD = 1e-12  # of the largest eigenvalue; less is rounding
OFFSET = 1_000_000  # keeps the fixed-point components positive


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with sums ``sums``; ``matrix`` has a column for each component."""

    n: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float | None


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` with a distinct number ``row`` each, low enough for the rows of a matrix."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    stored = materialize(rows.withColumns({"_part": F.spark_partition_id().cast("long"), "_place": place}), name)
    most = stored.agg(F.max("_place")).first()[0] or 0
    return stored.withColumn("row", F.col("_part") * (most + 1) + F.col("_place")).drop("_part", "_place")


def deviations(vector: Column, n: int, sums: list[int]) -> Column:
    """``n`` times the distance from the mean in each dimension, exact."""
    return F.zip_with(vector, F.lit(sums).cast("array<bigint>"), lambda x, s: x * n - s)


def blocks(rows: DataFrame, vector: str, n: int, sums: list[int]) -> BlockMatrix:
    centred = F.transform(deviations(F.col(vector), n, sums), lambda x: x / F.lit(float(n)))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")))
    return IndexedRowMatrix(indexed, numCols=len(sums)).toBlockMatrix(BLOCK, BLOCK)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix, summed over row blocks in parallel."""
    flipped = matrix.transpose()
    # all products belong to few blocks; this many tasks add them up
    splits = max(1, min(matrix.numRowBlocks, matrix.blocks.getNumPartitions()))
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def project(matrix: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    spark = SparkSession.getActiveSession()
    parts = [((i // BLOCK, 0), Matrices.dense(len(part), directions.shape[1], part.ravel(order="F")))
             for i in range(0, len(directions), BLOCK) for part in [directions[i:i + BLOCK]]]
    return matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(parts, 1), BLOCK, BLOCK, *directions.shape))


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of the distinct vectors (arrays of long, equally long)."""
    distinct = numbered(vectors.select(F.col(f"`{vector}`").alias("x")).distinct(), "distinct-vectors")
    n = distinct.count()
    sums = [r[1] for r in distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]
    nothing = Whitening(n, sums, np.empty((len(sums), 0)), [], None)
    if not sums:
        return nothing
    matrix = blocks(distinct, "x", n, sums).cache()
    covariance = scatter(matrix) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    used = int((values[:components] > max(values[0], 0) * LEAST_SPREAD).sum())
    whitening = directions[:, :used] / np.sqrt(values[:used])
    error = np.abs(scatter(project(matrix, whitening)) / n - np.eye(used)).max() if used else None
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    if not used:
        return nothing
    return Whitening(n, sums, whitening, (values[:used] / np.trace(covariance)).tolist(), float(error))


def whiten(vectors: DataFrame, vector: str, components: int = COMPONENTS, fill: int = 0) -> tuple[DataFrame, Whitening]:
    """Add ``whitened`` (array of double, one entry per component) and ``deviation``; also return what was fitted.

    ``deviation`` is the sum of squares of ``n x - sum`` over all dimensions,
    exact; NULL if it does not fit a long.  Older columns of these names are replaced.
    """
    longest = vectors.agg(F.max(F.size(f"`{vector}`"))).first()[0] or 0
    value = F.col(f"`{vector}`")
    filled = F.concat(value, F.array_repeat(F.lit(fill).cast("long"), F.lit(longest) - F.size(value)))
    given = numbered(vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("given"), filled.alias("x")), "vectors")
    found = fit(given, "x", components)
    square = F.aggregate(deviations(F.col("x"), found.n, found.sums), F.lit(0).cast("decimal(38,0)"),
                         lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"))
    kept = [F.col(f"given.`{c}`") for c in vectors.columns if c not in ("whitened", "deviation")]
    rows = given.select("row", "given", square.try_cast("long").alias("deviation"))
    if not found.explained:
        return rows.select(*kept, "deviation", F.array().cast("array<double>").alias("whitened")), found
    projected = project(blocks(given, "x", found.n, found.sums), found.matrix).toIndexedRowMatrix()
    values = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    values = values.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return rows.join(values, "row").select(*kept, "deviation", "whitened"), found


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of every finite embedding, one row each."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    steps = F.transform(fixed_point(F.col("embedding")), lambda x: x + OFFSET)
    rows, found = whiten(table.where(finite(F.col("embedding"))).select("vec_id", steps.alias("x")), "x", fill=OFFSET)
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(F.lit(found.explained).cast("array<double>"), F.col("place")).alias("explained"),
                       F.lit(found.identity_error).cast("double").alias("identity_error"))
