"""Message logs in the broker envelope schema, read as tables or streams.

A log lives either on a Kafka cluster or as landed envelope Parquet files in a folder
(one or more files per topic; a file may carry several topics). Both give the same
columns, so every operator works on either.

Landed logs can hold re-landed copies of a message (equal in every column). Batch reads
drop them with one shuffle on the message id; stream reads remember the ids that they
have seen (see ``telemflow.streaming.stateful.distinct_stream_messages``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemflow.schemas import ENVELOPE, MESSAGE_ID

# Offsets a Kafka stream, and files a landed-folder stream, take per micro-batch unless
# told otherwise. Stateful steps see a log partition's share of one micro-batch at a
# time, so these bound their groups, also when a stream starts on a large backlog.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 1_000_000
DEFAULT_MAX_FILES_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class MessageLog:
    """Where a message log is read from.

    Either ``bootstrap_servers`` (Kafka) or ``path`` (a folder of envelope Parquet) is set.
    ``starting_offsets`` and ``ending_offsets`` are written as for Kafka: ``earliest``,
    ``latest``, or JSON such as ``{"orders": {"0": 23, "1": -2}}`` (-2 earliest, -1 latest; the
    end is exclusive). In a landed log, partitions that the JSON leaves out are read whole.
    ``file_glob`` narrows the files of a folder; ``max_files_per_trigger`` and
    ``max_offsets_per_trigger`` bound a micro-batch (by default
    ``DEFAULT_MAX_FILES_PER_TRIGGER`` files or ``DEFAULT_MAX_OFFSETS_PER_TRIGGER`` offsets).
    """

    path: str | None = None
    file_glob: str | None = None
    bootstrap_servers: str | None = None
    starting_offsets: str = "earliest"
    ending_offsets: str = "latest"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    kafka_options: tuple[tuple[str, str], ...] = ()

    def with_(self, **changes) -> "MessageLog":
        return replace(self, **changes)


def either_path(data_dir: str, table: str) -> str:
    """A path to a table that streams accept whether it is a file or a folder of files.

    File streams take single files by pattern only; this one matches just the table."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def landed_log(folder: str, file_glob: str | None = None, **kw) -> MessageLog:
    """A log landed as envelope Parquet files under ``folder``."""
    return MessageLog(path=folder, file_glob=file_glob, **kw)


def table_log(data_dir: str, table: str, **kw) -> MessageLog:
    """A log stored as the Parquet table ``<data_dir>/<table>.parquet``, a file or a folder."""
    return MessageLog(path=either_path(data_dir, table), **kw)


def _kafka_reader(reader, log: MessageLog, topics: Iterable[str] | None, pattern: str | None, streaming: bool = False):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", log.bootstrap_servers)
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    else:
        reader = reader.option("subscribe", ",".join(topics or []))
    reader = reader.option("startingOffsets", log.starting_offsets)
    if streaming:
        limit = log.max_offsets_per_trigger or DEFAULT_MAX_OFFSETS_PER_TRIGGER
        reader = reader.option("maxOffsetsPerTrigger", str(limit))
    for k, v in log.kafka_options:
        reader = reader.option(k, v)
    return reader


def _select_topics(df: DataFrame, topics: Iterable[str] | None, pattern: str | None) -> DataFrame:
    if pattern:
        return df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    if topics is not None:
        topics = list(topics)
        return df.where(F.col("topic").isin(topics))
    return df


def _positions(offsets: str) -> list[tuple[str, int, int]]:
    return [(t, int(p), int(o)) for t, ps in json.loads(offsets).items() for p, o in ps.items()]


def _in_partition(topic: str, partition: int) -> Column:
    return F.col("topic").eqNullSafe(topic) & F.col("partition").eqNullSafe(partition)


def _between_positions(df: DataFrame, log: MessageLog, batch: bool) -> DataFrame:
    """The rows of a landed log from its start positions and, in a batch, before its end ones."""
    if log.starting_offsets == "latest" or batch and log.ending_offsets == "earliest":
        raise ValueError("a landed log starts at 'earliest' or given offsets and ends at 'latest' or given offsets")
    if log.starting_offsets != "earliest":
        for topic, partition, offset in _positions(log.starting_offsets):
            if offset == -1:
                raise ValueError("a landed log can't start at its latest offset")
            df = df.where(~_in_partition(topic, partition) | (F.col("offset") >= offset))
    if batch and log.ending_offsets != "latest":
        for topic, partition, offset in _positions(log.ending_offsets):
            if offset == -2:
                raise ValueError("a landed log can't end at its earliest offset")
            if offset != -1:
                df = df.where(~_in_partition(topic, partition) | (F.col("offset") < offset))
    return df


def read_log(
    spark: SparkSession,
    log: MessageLog,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """The messages of ``topics`` (all when None) as a batch table, copies included."""
    if log.bootstrap_servers:
        reader = _kafka_reader(spark.read, log, topics, pattern).option("endingOffsets", log.ending_offsets)
        return reader.load()
    reader = spark.read.schema(ENVELOPE)
    if log.file_glob:
        reader = reader.option("pathGlobFilter", log.file_glob)
    df = reader.parquet(log.path)
    return _between_positions(_select_topics(df, topics, pattern), log, batch=True)


def stream_log(
    spark: SparkSession,
    log: MessageLog,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """The messages of ``topics`` as a stream, copies included."""
    if log.bootstrap_servers:
        return _kafka_reader(spark.readStream, log, topics, pattern, streaming=True).load()
    reader = spark.readStream.schema(ENVELOPE)
    if log.file_glob:
        reader = reader.option("pathGlobFilter", log.file_glob)
    reader = reader.option("maxFilesPerTrigger", str(log.max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER))
    df = reader.parquet(log.path)
    return _between_positions(_select_topics(df, topics, pattern), log, batch=False)


def distinct_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each message once: re-landed copies are dropped.

    A log promises that rows naming the same message are copies, equal in every column,
    so the rows are made distinct over the message id and the wanted ``columns`` (all
    when None). That is one hash aggregate with copies removed on the map side before
    the shuffle, and columns nobody uses are never read.
    """
    if columns is not None:
        wanted = MESSAGE_ID + [c for c in columns if c not in MESSAGE_ID]
        df = df.select(*wanted)
    return df.distinct()


def messages(
    spark: SparkSession,
    log: MessageLog,
    topics: Iterable[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Batch read of ``topics`` with each message once, keeping ``columns`` (all when None)."""
    return distinct_messages(read_log(spark, log, topics), columns)


def value_text(col: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text; invalid sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
