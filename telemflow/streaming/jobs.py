"""Streaming jobs: running order totals, word counts, archives, relays and awaits.

Each job reads a message log or folder as a stream, applies the same operators as the
batch jobs, and writes through a sink with a checkpoint, so a restart continues after
the last committed micro-batch without losing or repeating input. ``trigger`` is a
``DataStreamWriter.trigger`` keyword dict; the default processing-time triggers match the
intervals the jobs are meant to run at.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemflow.operators import messages as msg_ops
from telemflow.operators import orders as order_ops
from telemflow.operators import text as text_ops
from telemflow.functions.avro import from_avro, from_framed_avro
from telemflow.operators.telemetry import time_key
from telemflow.schemas import (
    AMBIENT_NAMES,
    AMBIENT_VALUE_ID,
    DRIVE_CYCLE_FIELDS,
    DRIVE_CYCLE_KEY_ID,
    DRIVE_CYCLE_NAMES,
    DRIVE_CYCLE_VALUE_ID,
    ENVELOPE,
)
from telemflow.sinks.files import made_folder
from telemflow.sinks.topics import TopicSink, publish_stream
from telemflow.sources.topics import MessageLog, stream_log
from telemflow.streaming.runner import DEFAULT_TRIGGER, save_each_batch, start
from telemflow.streaming.stateful import stream_messages

# Timestamps in text archives keep their microseconds and zone offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


ARCHIVED, QUARANTINED = "archived", "quarantined"


def decoded_orders(stream: DataFrame, fmt: str, order_schema: str | None = None) -> DataFrame:
    """Order messages decoded from ``fmt`` ('json', 'csv' or 'avro')."""
    if fmt == "json":
        return order_ops.decode_json_orders(stream)
    if fmt == "csv":
        return order_ops.decode_csv_orders(stream)
    if fmt == "avro":
        if order_schema is None:
            raise ValueError("Avro orders need the order schema")
        return order_ops.decode_avro_orders(stream, order_schema)
    raise ValueError(f"unknown order format {fmt!r}")


def order_totals_stream(
    spark: SparkSession,
    log: MessageLog,
    topic: str,
    fmt: str,
    out: str,
    checkpoint: str,
    order_schema: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running total order amount per country and city, in update mode.

    Each trigger emits the groups whose totals changed; they are saved per micro-batch
    under ``out`` (see :func:`telemflow.streaming.runner.latest_per_key`).
    """
    msgs = stream_messages(spark, log, [topic], ["value", "timestamp"])
    totals = order_ops.order_totals(decoded_orders(msgs, fmt, order_schema))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(save_each_batch(out))
    )
    return start(writer, trigger if trigger is not None else DEFAULT_TRIGGER).start()


def word_count_stream(
    lines: DataFrame, out: str, checkpoint: str, mode: str = "update", trigger: dict | None = None
) -> StreamingQuery:
    """Running word counts over a stream of ``line`` rows, in update or complete mode."""
    counts = text_ops.word_count(lines)
    writer = counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        save_each_batch(out)
    )
    return start(writer, trigger).start()


def document_lines_stream(spark: SparkSession, folder: str, file_glob: str = "*", max_files: int | None = None) -> DataFrame:
    """Lines of the ``text`` column of Parquet document files arriving in ``folder``."""
    reader = spark.readStream.schema("doc_id bigint, text string").option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return text_ops.text_lines(reader.parquet(folder))


def landing_folder_lines(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """Text files arriving in ``folder`` as a stream of lines (``value``), at most
    ``max_files`` new files per micro-batch.

    Each file is read whole and split at every ``\\n`` (a preceding ``\\r`` removed), so
    every line, an empty last one included, is one record whatever the line endings.
    """
    files = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", str(max_files))
        .text(folder, wholetext=True)
    )
    lines = F.explode(F.split(F.col("value"), "\n", -1)).alias("raw")
    return files.select(lines).select(F.regexp_replace("raw", r"\r\z", "").alias("value"))


def archive_stream(
    df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, by: list[str] | None = None
) -> StreamingQuery:
    """Append a stream to files at ``out`` with its checkpoint elsewhere, in one folder for
    each value of the columns ``by`` if given.

    The file sink commits each micro-batch in ``out/_spark_metadata``; readers of ``out``
    see whole micro-batches only, and a replayed micro-batch is not written twice.
    """
    if checkpoint.rstrip("/").startswith(out.rstrip("/") + "/") or checkpoint.rstrip("/") == out.rstrip("/"):
        raise ValueError("the checkpoint must lie outside the archive folder")
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if by:
        writer = writer.partitionBy(*by)
    if fmt in ("json", "csv"):
        writer = writer.option("timestampFormat", TEXT_TIMESTAMP_FORMAT)
    return start(writer, trigger if trigger is not None else DEFAULT_TRIGGER).start(out)


def raw_value_archive(spark: SparkSession, log: MessageLog, topic: str) -> DataFrame:
    """Order messages as ``value`` text and broker timestamp, message id kept."""
    msgs = stream_messages(spark, log, [topic], ["value", "timestamp"])
    return msgs.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"), "timestamp")


def sorted_out(msgs: DataFrame, record: Column, names: list[str], raw: list[str], more: dict[str, Column] | None = None) -> DataFrame:
    """Every message once, as a row of the archive or of the quarantine (``outcome``).

    ``record`` is the decoded value, null where it doesn't decode. Archived rows have its fields
    ``names`` and the columns ``more``; quarantined ones keep the bytes of the ``raw`` columns.
    """
    more = more or {}
    rows = msgs.select("topic", "partition", "offset", record.alias("d"), *(c.alias(n) for n, c in more.items()), *raw, "timestamp")
    decoded = F.col("d").isNotNull()
    return rows.select(
        F.when(decoded, ARCHIVED).otherwise(QUARANTINED).alias("outcome"),
        *("topic", "partition", "offset"),
        *(F.when(decoded, F.col(n)).alias(n) for n in more),
        *(F.col(f"d.{n}").alias(n) for n in names),
        *(F.when(~decoded, F.col(c)).alias(c) for c in raw),
        "timestamp",
    )


def telemetry_outcomes(spark: SparkSession, log: MessageLog, schemas: dict[int, str]) -> DataFrame:
    """Drive-cycle messages for :func:`archive_stream`, decoded or for the quarantine."""
    msgs = stream_messages(spark, log, ["drive-cycle"], ["key", "value", "timestamp"])
    record = from_framed_avro(F.col("value"), {DRIVE_CYCLE_VALUE_ID: schemas[DRIVE_CYCLE_VALUE_ID]}, DRIVE_CYCLE_FIELDS)
    return sorted_out(msgs, record, DRIVE_CYCLE_NAMES, ["key", "value"], {"Time": time_key(schemas, ids=[DRIVE_CYCLE_KEY_ID])})


def ambient_outcomes(spark: SparkSession, log: MessageLog, schemas: dict[int, str]) -> DataFrame:
    """Ambient-trace messages for :func:`archive_stream`, decoded or for the quarantine."""
    msgs = stream_messages(spark, log, ["ambient-trace"], ["value", "timestamp"])
    return sorted_out(msgs, from_avro(F.col("value"), schemas[AMBIENT_VALUE_ID]), AMBIENT_NAMES, ["value"])


def relay_stream(
    spark: SparkSession,
    log: MessageLog,
    source_topic: str,
    target_topic: str,
    sink: TopicSink,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forward the payloads of ``source_topic`` unchanged and without a key to ``target_topic``."""
    msgs = stream_messages(spark, log, [source_topic], ["value"])
    out = msgs.select(F.lit(None).cast("binary").alias("key"), "value", "offset")
    return publish_stream(out.select("key", "value"), sink, target_topic, checkpoint, trigger) if sink.bootstrap_servers else (
        start(
            out.select("offset", "key", "value", F.lit(target_topic).alias("topic"))
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", checkpoint),
            trigger,
        ).start(f"{sink.path.rstrip('/')}/{target_topic}")
    )


def await_message(
    spark: SparkSession,
    log: MessageLog,
    topic: str,
    predicate,
    out: str,
    checkpoint: str,
    timeout_s: float = 60.0,
    poll_s: float = 0.2,
) -> bool:
    """Watch ``topic`` as a stream until a message meets ``predicate``. Returns True on a hit,
    False when the timeout passes first; the query is stopped either way.

    Micro-batches follow each other without pause, and each leaves its first hit in ``out``.
    After a hit the stream goes on to the present end of the log, as a later micro-batch may
    hold an earlier message; :func:`first_hit` picks the first of all.
    """
    found = {"hit": False}

    def _check(df: DataFrame, batch_id: int) -> None:
        first = df.where(F.coalesce(predicate, F.lit(False))).orderBy(*msg_ops.LOG_TIME_ORDER).limit(1)
        first.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if spark.read.schema(ENVELOPE).parquet(f"{out}/batch_id={batch_id}").limit(1).count():
            found["hit"] = True

    stream = stream_log(spark, log, [topic])
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_check)
        .trigger(processingTime="0 seconds")
        .start()
    )
    deadline = time.monotonic() + timeout_s
    try:
        while not found["hit"] and time.monotonic() < deadline and query.isActive:
            query.awaitTermination(poll_s)
        if found["hit"]:
            query.processAllAvailable()
    finally:
        query.stop()
    return found["hit"]


def first_hit(spark: SparkSession, out: str, predicate) -> DataFrame:
    """The first message that :func:`await_message` has found, or no row."""
    return msg_ops.first_match(spark.read.schema(ENVELOPE).parquet(made_folder(spark, out)), predicate)
