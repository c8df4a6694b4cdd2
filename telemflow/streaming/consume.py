"""Consuming a log in batches with committed positions of one's own choosing.

Positions are kept in a folder apart from any checkpoint, one small file for each commit. A task
writes a batch's commit right after the caller's function has returned, so a run that breaks
off keeps what it has committed. Batches of a partition run in parallel; a later run resumes
behind the last batch before which none is missing.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemflow.operators.sequencing import count_batches, sequence_messages
from telemflow.sinks.files import arrow_filesystem, made_folder
from telemflow.sources.files import find_files

NEVER, END_OF_BATCH, END_OF_OPERATOR = "never", "end_of_batch", "end_of_operator"
CADENCES = (NEVER, END_OF_BATCH, END_OF_OPERATOR)
HANDLED = "topic string, partition int, batch_id bigint, first_offset bigint, last_offset bigint, error string"


class Consumer:
    """Hands each batch of ``n`` consecutive messages of a partition to ``fn(*args, batch)``.

    ``cadence`` says when positions are committed: ``never``, after each batch, or once when a
    run has handled everything up to the log's end. A batch whose function raises isn't
    committed and is handled again by the next run, with all that follow it.
    """

    def __init__(self, root: str, fn: Callable[..., object], cadence: str = END_OF_BATCH, n: int = 100, args: tuple = ()):
        if cadence not in CADENCES:
            raise ValueError(f"cadence must be one of {', '.join(CADENCES)}")
        self.root, self.fn, self.cadence, self.n, self.args = root.rstrip("/"), fn, cadence, n, args

    def _commits(self, spark: SparkSession) -> DataFrame:
        folder = made_folder(spark, f"{self.root}/positions")
        files = find_files(spark, folder)
        part = F.split("path", "/")
        name = lambda back: F.element_at(part, -back)
        numbers = F.split(name(1), "-")
        return files.select(
            name(4).cast("bigint").alias("run"),
            F.url_decode(name(3)).alias("topic"),
            name(2).cast("int").alias("partition"),
            numbers[0].cast("bigint").alias("batch_id"),
            numbers[1].cast("bigint").alias("offset"),
        )

    def positions(self, spark: SparkSession) -> DataFrame:
        """The last committed ``offset`` of each partition that has one, as of this call."""
        nth = F.row_number().over(Window.partitionBy("run", "topic", "partition").orderBy("batch_id")) - 1
        unbroken = self._commits(spark).withColumn("nth", nth).where("nth = batch_id")
        found = unbroken.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
        # One row for each log partition. Spark takes two listings of a folder for the same
        # table and would answer a later plan with files from then.
        return spark.createDataFrame(found.collect(), "topic string, partition int, offset bigint")

    def run(self, messages: DataFrame) -> DataFrame:
        """Handle what lies behind the committed positions. ``messages`` has each message once.

        Returns a row for each batch handled, with the ``error`` of those that failed.
        """
        spark = messages.sparkSession
        last_run = self._commits(spark).agg(F.max("run")).first()[0] or 0
        folder = made_folder(spark, f"{self.root}/positions/{last_run + 1:08d}")
        fn, args, each = self.fn, self.args, self.cadence == END_OF_BATCH

        def commit(topic: str, partition: int, batch_id: int, offset: int) -> None:
            filesystem, base = arrow_filesystem(folder)
            filesystem.create_dir(f"{base}/{quote(topic, safe='')}/{partition}", recursive=True)
            with filesystem.open_output_stream(f"{base}/{quote(topic, safe='')}/{partition}/{batch_id:012d}-{offset}") as out:
                out.write(b"committed")  # Spark doesn't list empty files

        def handle(batch: pd.DataFrame) -> pd.DataFrame:
            batch = batch.sort_values("offset").reset_index(drop=True)
            topic, partition, batch_id = (batch[c].iloc[0] for c in ("topic", "partition", "batch_id"))
            first, last, error = int(batch["offset"].iloc[0]), int(batch["offset"].iloc[-1]), None
            try:
                fn(*args, batch.drop(columns=["seq", "group_size", "batch_id", "is_complete"]))
            except Exception as failure:  # the batch stays uncommitted, others go on
                error = f"{type(failure).__name__}: {failure}"
            if each and error is None:
                commit(topic, partition, batch_id, last)
            return pd.DataFrame({"topic": [topic], "partition": [partition], "batch_id": [batch_id], "first_offset": [first], "last_offset": [last], "error": [error]})

        committed = self.positions(spark).withColumnRenamed("offset", "_committed")
        rest = messages.join(committed, ["topic", "partition"], "left").where("_committed is null or offset > _committed")
        batches = count_batches(sequence_messages(rest.drop("_committed")), self.n)
        out = f"{self.root}/handled/run={last_run + 1}-{self.cadence}"
        batches.groupBy("topic", "partition", "batch_id").applyInPandas(handle, HANDLED).write.mode("overwrite").parquet(out)
        handled = spark.read.schema(HANDLED).parquet(out)
        if self.cadence == END_OF_OPERATOR and handled.where("error is not null").first() is None:
            for row in handled.groupBy("topic", "partition").agg(F.max("last_offset").alias("last")).collect():
                commit(row["topic"], row["partition"], 0, row["last"])
        return handled
