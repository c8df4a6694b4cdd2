"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemflow.config import run_folder

#: While a step is written, the shuffle files of the steps before it are freed at once instead
#: of lasting until the session ends, and texts go to Python in batches of a few megabytes.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def landed(frame: DataFrame, job: str) -> str:
    """Write a frame to a fresh folder that all executors share; the folder's path."""
    spark = frame.sparkSession
    folder = run_folder(spark, job)
    before = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        frame.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return folder


def written(frame: DataFrame, job: str) -> DataFrame:
    """``landed``, and read back: a lost executor then costs no earlier step."""
    return frame.sparkSession.read.schema(frame.schema).parquet(landed(frame, job))


def packed(frame: DataFrame) -> Column:
    """All columns of a row as one, so that they can't clash with columns made beside it."""
    return F.struct(*(F.col(f"`{c}`") for c in frame.columns))
