"""Ready-to-run streaming jobs over a folder of landed tables.

Each function streams a landed log (or table) from a fresh run folder's checkpoint with
an ``availableNow`` trigger (process what has landed, then stop), and returns what the
job wrote, read back. The job functions they call default to the processing-time
triggers of a long-running service (5 s for totals and archives, 2 s for the complete
word count). The jobs themselves run unchanged against Kafka and keep running when given
a ``MessageLog`` with ``bootstrap_servers``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemflow.config import run_folder
from telemflow.functions.avro import from_framed_avro
from telemflow.operators import messages as msg_ops
from telemflow.operators.orders import ORDER_KEYS
from telemflow.schemas import AMBIENT_NAMES, DRIVE_CYCLE_FIELDS, DRIVE_CYCLE_NAMES, DRIVE_CYCLE_VALUE_ID, ORDER_VALUE_ID
from telemflow.sinks import files as file_sinks
from telemflow.sinks.topics import TopicSink
from telemflow.sources.files import scan_parquet_dataset
from telemflow.sources.registry import load_registry
from telemflow.sources.topics import MessageLog, either_path, table_log
from telemflow.streaming import ingest, jobs
from telemflow.streaming.batches import BatchFunction, held_tails
from telemflow.streaming.late import HourlyTotals
from telemflow.streaming.runner import DRAIN, finish, last_complete_table, latest_per_key
from telemflow.streaming.stateful import stream_messages

SHOP = "shop_feed"
TELEMETRY = "telemetry_feed"
DEVICES = "device_payloads"
TOTAL_COLS = ["total_order_amount"]
MARKER = "cache-snapshot-ready"


def run_order_totals(
    spark: SparkSession, log: MessageLog, topic: str, fmt: str, root: str, order_schema: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Run the order-totals stream over ``log`` from the checkpoint under ``root`` until it
    has caught up, and return the final totals."""
    q = jobs.order_totals_stream(
        spark, log, topic, fmt, f"{root}/updates", f"{root}/checkpoint", order_schema=order_schema, trigger=trigger
    )
    finish(q)
    return latest_per_key(spark, f"{root}/updates", ORDER_KEYS, TOTAL_COLS)


def order_totals_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_order_totals(
        spark, table_log(data_dir, SHOP), "orders-json", "json", run_folder(spark, "order_totals_json"), trigger=DRAIN
    )


def order_totals_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_order_totals(
        spark, table_log(data_dir, SHOP), "orders-csv", "csv", run_folder(spark, "order_totals_csv"), trigger=DRAIN
    )


def order_totals_avro_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = load_registry(spark, data_dir)
    return run_order_totals(
        spark, table_log(data_dir, SHOP), "orders-avro", "avro", run_folder(spark, "order_totals_avro"),
        order_schema=schemas[ORDER_VALUE_ID], trigger=DRAIN,
    )


def raw_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every JSON order message's value text and timestamp as JSON lines."""
    root = run_folder(spark, "raw_message_archive")
    rows = jobs.raw_value_archive(spark, table_log(data_dir, SHOP), "orders-json")
    finish(jobs.archive_stream(rows, f"{root}/archive", f"{root}/checkpoint", fmt="json", trigger=DRAIN))
    return (
        spark.read.schema("topic string, partition int, offset bigint, value string, timestamp timestamp")
        .option("timestampFormat", jobs.TEXT_TIMESTAMP_FORMAT)
        .json(f"{root}/archive")
    )


def run_archive(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Append decoded messages and, beside them, those that don't decode, in one pass over the
    log; returns the archive."""
    finish(jobs.archive_stream(rows, f"{root}/archive", f"{root}/checkpoint", trigger=DRAIN, by=["outcome"]))
    return spark.read.schema(rows.schema).parquet(f"{root}/archive").where(F.col("outcome") == jobs.ARCHIVED)


def telemetry_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive decodable drive-cycle telemetry as Parquet and quarantine the rest."""
    rows = jobs.telemetry_outcomes(spark, table_log(data_dir, TELEMETRY), load_registry(spark, data_dir))
    archive = run_archive(spark, rows, run_folder(spark, "telemetry_archive"))
    return archive.select("topic", "partition", "offset", "Time", *DRIVE_CYCLE_NAMES, "timestamp")


def ambient_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive bare Avro ambient records as Parquet and quarantine the rest."""
    rows = jobs.ambient_outcomes(spark, table_log(data_dir, TELEMETRY), load_registry(spark, data_dir))
    archive = run_archive(spark, rows, run_folder(spark, "ambient_archive"))
    return archive.select("topic", "partition", "offset", *AMBIENT_NAMES, "timestamp")


def _word_counts(spark: SparkSession, data_dir: str, mode: str, trigger: dict) -> DataFrame:
    root = run_folder(spark, f"word_count_{mode}")
    lines = jobs.document_lines_stream(spark, either_path(data_dir, "documents"))
    q = jobs.word_count_stream(lines, f"{root}/emitted", f"{root}/checkpoint", mode=mode, trigger=trigger)
    finish(q)
    if mode == "complete":
        return last_complete_table(spark, f"{root}/emitted", ["word", "count"])
    return latest_per_key(spark, f"{root}/emitted", ["word"], ["count"])


def stream_word_count_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return _word_counts(spark, data_dir, "update", DRAIN)


def stream_word_count_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return _word_counts(spark, data_dir, "complete", {"processingTime": "2 seconds"})


def device_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay 'edge/vehicle-trace' payloads unchanged to 'vehicle-trace-raw'."""
    root = run_folder(spark, "device_relay")
    sink = TopicSink(path=f"{root}/topics")
    q = jobs.relay_stream(
        spark, table_log(data_dir, DEVICES), "edge/vehicle-trace", "vehicle-trace-raw", sink, f"{root}/checkpoint",
        trigger=DRAIN,
    )
    finish(q)
    return spark.read.parquet(f"{root}/topics/vehicle-trace-raw").select("offset", "key", "value", "topic")


def device_bridge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge device drive-cycle JSON to framed Avro keyed by arrival number; return the
    messages published to the telemetry topic."""
    root = run_folder(spark, "device_bridge")
    schemas = load_registry(spark, data_dir)
    q = ingest.bridge_stream(
        spark, table_log(data_dir, DEVICES), "edge/drive-cycle", schemas,
        TopicSink(path=f"{root}/topics"), f"{root}/checkpoint", trigger=DRAIN,
    )
    finish(q)
    published = spark.read.schema("offset bigint, seq bigint, key binary, value binary, topic string").parquet(f"{root}/topics")
    return published.where(published.topic == "drive-cycle").select("offset", "seq", "key", "value")


def await_marker_stream(spark: SparkSession, data_dir: str, timeout_s: float = 120.0) -> DataFrame:
    """Watch the control topic until the snapshot marker arrives; return it or nothing."""
    root = run_folder(spark, "await_marker")
    marker = msg_ops.is_json_string_equal(MARKER)
    jobs.await_message(
        spark, table_log(data_dir, SHOP), "ingest-control", marker, f"{root}/hits", f"{root}/checkpoint", timeout_s=timeout_s
    )
    return jobs.first_hit(spark, f"{root}/hits", marker)


def telemetry_rollover_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage drive-cycle telemetry in batches of ten and publish each generation of five
    batches once; return one row per published generation."""
    root = run_folder(spark, "telemetry_rollover")
    schemas = load_registry(spark, data_dir)
    cfg = ingest.Rollover(staging=f"{root}/cache", lake=f"{root}/lake", published_log=f"{root}/published")
    for q in ingest.rollover_streams(
        spark, table_log(data_dir, TELEMETRY), "drive-cycle", schemas, cfg, f"{root}/checkpoints", trigger=DRAIN
    ):
        finish(q)
    return ingest.published_generations(spark, cfg).select(
        "topic", "partition", "generation", "row_count", "first_offset", "last_offset"
    )


def telemetry_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device JSON to framed Avro, then batches of ten, then generations of fifty published
    once; returns the rows of all published generations."""
    root = run_folder(spark, "telemetry_ingestion")
    schemas = load_registry(spark, data_dir)
    q1 = ingest.bridge_stream(
        spark, table_log(data_dir, DEVICES), "edge/drive-cycle", schemas,
        TopicSink(path=f"{root}/topics"), f"{root}/checkpoints/bridge", trigger=DRAIN,
    )
    finish(q1)
    cfg = ingest.Rollover(
        staging=f"{root}/cache", lake=f"{root}/lake", published_log=f"{root}/published", group=("topic",)
    )
    for q in ingest.ingestion_streams(
        spark, f"{root}/topics", schemas, cfg, f"{root}/checkpoints/ingest", trigger=DRAIN
    ):
        finish(q)
    columns = ", ".join(f"{name} {kind}" for name, kind in [("Time", "float"), *DRIVE_CYCLE_FIELDS])
    lake = file_sinks.made_folder(spark, f"{root}/lake/main/data_ingestion")
    return scan_parquet_dataset(spark, lake, T.StructType.fromDDL(f"generation bigint, batch_id bigint, {columns}"))


def scheduled_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: drain new drive-cycle telemetry to the Parquet cache, send the
    marker message, publish a snapshot of the whole cache and return it."""
    root = run_folder(spark, "scheduled_ingest")
    return ingest_run(spark, table_log(data_dir, TELEMETRY), load_registry(spark, data_dir), root, "snapshot")


def ingest_run(spark: SparkSession, log: MessageLog, schemas: dict[int, str], root: str, name: str) -> DataFrame:
    """The scheduled run against fixed folders under ``root``: rerunning it drains only
    new messages and republishes the whole cache."""
    q = ingest.drain_to_cache(spark, log, "drive-cycle", schemas, f"{root}/cache", f"{root}/checkpoint")
    q.awaitTermination()
    ingest.send_marker(spark, TopicSink(path=f"{root}/topics"), "ingest-control", MARKER)
    cache = spark.read.parquet(f"{root}/cache")
    target = file_sinks.publish_dataset(cache, f"{root}/lake", "main", name)
    return spark.read.parquet(target).select("topic", "partition", "offset", *DRIVE_CYCLE_NAMES)


def order_totals_from_log(spark: SparkSession, log: MessageLog, root: str, trigger: dict | None = DRAIN) -> DataFrame:
    """The JSON order-totals stream over any log, resumable from ``root``'s checkpoint."""
    return run_order_totals(spark, log, "orders-json", "json", root, trigger=trigger)


def staged_and_held(spark: SparkSession, data_dir: str, n: int, m: int) -> tuple[DataFrame, DataFrame]:
    """Stage the drive-cycle topic in files of ``n`` messages. Returns what was staged, read
    back, and the tails that wait in the checkpoint: message ids, ``seq`` and ``batch_id``."""
    root = run_folder(spark, "telemetry_count_batches")
    cfg = ingest.Rollover(staging=f"{root}/cache", lake=f"{root}/lake", published_log=f"{root}/published", n=n, m=m)
    msgs = stream_messages(spark, table_log(data_dir, TELEMETRY), ["drive-cycle"], ["key", "value", "timestamp"])
    finish(ingest.stage_batches_stream(msgs, cfg, f"{root}/checkpoint", trigger=DRAIN))
    columns = ["topic", "partition", "offset", "seq", "batch_id"]
    keys = T.StructType.fromDDL("topic string, partition int, batch_id bigint")
    file_sinks.made_folder(spark, cfg.staging)
    staged = scan_parquet_dataset(spark, cfg.staging, T.StructType.fromDDL("offset bigint, seq bigint"), keys)
    return staged.select(*columns), held_tails(spark, f"{root}/checkpoint", msgs.schema).select(*columns)


def telemetry_count_batches(spark: SparkSession, data_dir: str, n: int = 10, m: int = 5) -> DataFrame:
    """Cut each drive-cycle partition into batches of ``n``, as the ingestion service does, and
    return every message with its batch. The tail of a partition is flagged incomplete."""
    staged, held = staged_and_held(spark, data_dir, n, m)
    return staged.withColumn("is_complete", F.lit(True)).unionByName(held.withColumn("is_complete", F.lit(False)))


def count_batches_stream(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """One row for each staged file of ``n`` drive-cycle messages and for each tail that is
    still held, with the offsets of its messages."""
    staged, held = staged_and_held(spark, data_dir, n, m=5)
    rows = staged.withColumn("is_staged", F.lit(True)).unionByName(held.withColumn("is_staged", F.lit(False)))
    offsets = F.sort_array(F.collect_list("offset")).alias("offsets")
    return rows.groupBy("topic", "partition", "batch_id", "is_staged").agg(offsets).select("topic", "partition", "batch_id", "offsets", "is_staged")


def mean_of_field(field: str, batch: pd.DataFrame) -> pd.DataFrame:
    """How many records a batch holds, and the mean of one of their fields."""
    return pd.DataFrame({"record_count": [len(batch)], "mean_value": [batch[field].astype("float64").mean(skipna=False)]})


def apply_to_stream_batches(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The mean speed of each ``n`` consecutive drive-cycle records, by a function that gets
    whole batches from a stream; the last batch of a partition may be shorter."""
    fields = {DRIVE_CYCLE_VALUE_ID: load_registry(spark, data_dir)[DRIVE_CYCLE_VALUE_ID]}
    value = from_framed_avro(F.col("value"), fields, [("BaseSpeed", "float")])
    msgs = stream_messages(spark, table_log(data_dir, TELEMETRY), ["drive-cycle"], ["value"])
    records = msgs.select("topic", "partition", "offset", value.alias("d")).where("d is not null")
    records = records.select("topic", "partition", "offset", F.col("d.BaseSpeed").alias("BaseSpeed"))
    means = BatchFunction(mean_of_field, "record_count bigint, mean_value double", run_folder(spark, "speed_means"), n, ("BaseSpeed",))
    finish(means.start(records, DRAIN))
    means.finish(spark, records.schema)
    return means.results(spark)


def order_totals_late_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals for each hour, country and city, with what came too late kept apart."""
    totals = HourlyTotals(run_folder(spark, "hourly_totals"))
    finish(totals.start(spark, table_log(data_dir, SHOP), "orders-json", DRAIN))
    return totals.totals(spark)
