"""Whitening of embeddings with Spark's distributed block matrices.

Distinct centred vectors become the rows of a block matrix. Its transpose times itself is the
scatter matrix, which has one row for each dimension and is small enough to decompose on one
machine. A second product projects all rows on the leading components.

Vectors are first rounded down to a grid of whole numbers, so that sums over any number of
them are exact and equal vectors can be told.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemflow.llm.tables import written

STEPS = 64
SHIFT = 1_000_000
BLOCK_ENTRIES = 1 << 17
BLOCKS_A_TASK = 64
SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers floor(64 * entry) + 1,000,000 of usable vectors.

    Vectors that are null, empty or hold a null, infinite, NaN or huge entry (beyond 2^50)
    are left out, and so are those of another length than most (the longest of equally many).
    """
    entries = F.col("embedding")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**50))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), entries).filter(F.coalesce(usable & (F.size(entries) > 0), F.lit(False)))
    most = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return rows.filter(F.size("embedding") == (most[0] if most else 0)).select("vec_id", x.alias("x"))


def numbered(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` with a row number ``at``, written. Numbers have small gaps between tasks."""
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), job)
    task, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    longest = rows.agg(F.max(place)).first()[0] or 0
    return rows.withColumn("at", task * (longest + 1) + place)


def centred_matrix(rows: DataFrame, sums: list[int], n: int) -> BlockMatrix:
    """The rows' ``x`` less the mean, as blocks of whole rows."""
    centred = F.zip_with("x", F.lit(sums), lambda x, s: (x * n - s) / F.lit(float(n)))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector(centred).alias("row")), "row")
    return IndexedRowMatrix(vectors, 0, len(sums)).toBlockMatrix(max(1, BLOCK_ENTRIES // len(sums)), len(sums))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. The long middle side is cut, as one task would
    otherwise hold all rows."""
    columns = matrix.transpose()
    parts = int(-(-matrix.numRows() // (matrix.rowsPerBlock * BLOCKS_A_TASK)))
    product = columns._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def components_of(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvectors divided by the root of their eigenvalue, and each one's share
    of the variance. Directions without variance can't be whitened and are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = np.flatnonzero(values[:most] > max(values[0], 0) * len(values) * np.finfo(float).eps)
    return vectors[:, real] / np.sqrt(values[real]), values[real] / np.trace(covariance)


def block_of(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix as a single block."""
    height, width = matrix.shape
    block = ((0, 0), DenseMatrix(height, width, matrix.ravel(order="F")))
    return BlockMatrix(spark.sparkContext.parallelize([block], 1), height, width)


def squared_distance(sums: list[int], n: int) -> Column:
    """The squared distance of ``x`` from the mean, times n^2."""
    exact = "decimal(38,0)"
    apart = F.zip_with("x", F.lit(sums), lambda x, s: (x * n - s).cast("decimal(19,0)"))
    return F.aggregate(apart, F.lit(0).cast(exact), lambda total, d: (total + d * d).cast(exact))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on their leading components, scaled to a variance of 1.

    Reads ``vec_id`` and ``embedding``; see ``on_grid`` for what is left out. Mean and
    covariance count each distinct vector once, so that copies have no weight. Returns a row
    for each vector left and each of up to ``components`` components, numbered from 1 by
    falling variance:

    * ``n``, the number of distinct vectors;
    * ``deviation``, the squared distance from the mean, times n^2 (null if it exceeds 64 bits);
    * ``whitened``, the vector's coordinate; ``explained``, the component's share of the variance;
    * ``identity_error``, how far the covariance of the whitened vectors is from the identity.

    Equal and missing ids stay as they are. Without two distinct vectors there is no component,
    and the result is empty.
    """
    spark = vectors.sparkSession
    rows = numbered(on_grid(vectors), "grid-vectors")
    fit = numbered(rows.select("x").distinct(), "distinct-vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("col")).orderBy("pos").collect()
    n = sums[0][2] if sums else 0
    if n < 2:
        return spark.createDataFrame([], SCHEMA)
    sums = [s for _, s, _ in sums]

    distinct = centred_matrix(fit, sums, n)
    directions, explained = components_of(scatter(distinct) / n, components)
    directions = block_of(spark, directions)
    error = float(np.abs(scatter(distinct.multiply(directions)) / n - np.eye(len(explained))).max())

    whitened = centred_matrix(rows, sums, n).multiply(directions).toIndexedRowMatrix()
    whitened = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model)
    whitened = whitened.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
    found = rows.select("at", "vec_id", squared_distance(sums, n).alias("deviation")).join(whitened, "at")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
    return found.select(
        "vec_id",
        (F.col("nth") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        F.get(F.lit(explained.tolist()), "nth").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
