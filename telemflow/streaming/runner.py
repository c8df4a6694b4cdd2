"""Running streaming queries and collecting what they emitted."""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemflow.sinks.files import full_uri

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
DRAIN = {"availableNow": True}

LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
#: Renames files inside the JVM. Spark's default starts processes for each on a local disk.
PLAIN_RENAMES = "FileSystemBasedCheckpointFileManager"


def start(writer, trigger: dict | None):
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def finish(query: StreamingQuery, drain: bool = True) -> None:
    """Wait until the query has consumed all input available now, then stop it.

    A query with an ``availableNow`` trigger stops by itself; any other is stopped once it
    has caught up with its sources. Failures surface as exceptions.
    """
    if drain:
        query.processAllAvailable()
    query.stop()
    err = query.exception()
    if err is not None:
        raise err


@contextmanager
def short_micro_batches(spark: SparkSession, folders: list[str], max_files: int) -> Iterator[None]:
    """Session settings for file streams that run meanwhile, with up to ``max_files`` small files
    in a micro-batch.

    Such micro-batches take less time than what Spark does around them: a job that looks up their
    files, and log files that it renames. If all ``folders`` of a stream are on local disks, both
    are made cheap. Other stores keep the session's settings, as look-ups take long there and
    renames may need more care.
    """
    wanted = {}
    if all(full_uri(spark, folder).startswith("file:") for folder in folders):
        package = "streaming.checkpointing" if spark.version >= "4.1" else "streaming"
        wanted = {
            LISTING_THRESHOLD: str(max(max_files, int(spark.conf.get(LISTING_THRESHOLD)))),
            CHECKPOINT_FILES: f"org.apache.spark.sql.execution.{package}.{PLAIN_RENAMES}",
        }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def save_each_batch(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping every micro-batch's rows under
    ``out/batch_id=<id>``. A replayed micro-batch overwrites its own folder only."""

    def _save(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _save


def latest_per_key(spark: SparkSession, out: str, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Final values of an update-mode query saved by :func:`save_each_batch`: per key, the
    row of the latest micro-batch that emitted it (null keys compared as equal)."""
    changes = spark.read.parquet(out)
    latest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def last_complete_table(spark: SparkSession, out: str, cols: list[str]) -> DataFrame:
    """The table emitted by the last micro-batch of a complete-mode query."""
    changes = spark.read.parquet(out)
    last = changes.agg(F.max("batch_id").alias("_last"))
    return changes.join(last, F.col("batch_id") == F.col("_last")).select(*cols)
