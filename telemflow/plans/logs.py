"""Ready-to-run reports on landed message logs: drive cycles, replay positions and orders.

Each takes a session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemflow.config import run_folder
from telemflow.functions.avro import from_framed_avro
from telemflow.operators import log_scan
from telemflow.operators import orders as order_ops
from telemflow.operators.sequencing import DEFAULT_BUCKET_WIDTH, count_batches, sequence_messages
from telemflow.plans.files import messages_from_generator
from telemflow.schemas import DRIVE_CYCLE_VALUE_ID, ORDER_VALUE_ID
from telemflow.sinks.topics import TopicSink, publish
from telemflow.sources.registry import load_registry
from telemflow.sources.tables import read_table
from telemflow.sources.topics import messages, read_log, table_log
from telemflow.streaming.consume import CADENCES, Consumer

ORDER_FORMATS = {"orders-json": "json", "orders-csv": "csv", "orders-avro": "avro"}
LOGS = ("telemetry_feed", "device_payloads", "shop_feed")


def drive_cycle_summary(spark: SparkSession, data_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Time, distance and mean speed of every single drive cycle, and whether it has ended."""
    schemas = load_registry(spark, data_dir)
    fields = [(name, "float") for name in ("BaseTime", "Distance", "BaseSpeed")]
    value = from_framed_avro(F.col("value"), {DRIVE_CYCLE_VALUE_ID: schemas[DRIVE_CYCLE_VALUE_ID]}, fields)
    log = read_log(spark, table_log(data_dir, "telemetry_feed"), ["drive-cycle"])
    samples = log.select("topic", "partition", "offset", value.alias("d")).where("d is not null")
    samples = samples.select("topic", "partition", "offset", *(F.col(f"d.{name}").alias(name) for name, _ in fields))
    return log_scan.drive_cycles(samples, bucket_width=bucket_width).drop("topic")


def replay_positions(spark: SparkSession, data_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """From where to where to read each partition of all logs to replay one UTC day, and how
    many messages that replay gives."""
    found = []
    for table in LOGS:
        log = messages(spark, table_log(data_dir, table), columns=["timestamp"])
        ranges = log_scan.replay_positions(log, bucket_width=bucket_width)
        replayed = log_scan.replay(log.drop("timestamp"), ranges, bucket_width=bucket_width)
        counts = replayed.groupBy("topic", "partition", "day", "start_offset", "end_offset").agg(F.count(F.lit(1)).alias("message_count"))
        found.append(counts.select(F.lit(table).alias("log"), *counts.columns))
    return reduce(DataFrame.unionByName, found)


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each order of all order topics, as its newest message states it."""
    log = messages(spark, table_log(data_dir, "shop_feed"), list(ORDER_FORMATS), ["value", "timestamp"])
    orders = order_ops.clean_orders(log, load_registry(spark, data_dir)[ORDER_VALUE_ID], ORDER_FORMATS)
    return order_ops.latest_orders(orders)


def break_off(batch: pd.DataFrame) -> None:
    """A batch function that fails at messages marked with ``breaks``."""
    if batch["breaks"].any():
        raise RuntimeError("breaks off after the batch was handled")


def commit_cadence(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Which drive-cycle messages are handled twice when a run breaks off half-way, for each
    choice of when positions are committed: what a choice costs after a failure."""
    log = messages(spark, table_log(data_dir, "telemetry_feed"), ["drive-cycle"], [])
    half = F.ceil(F.ceil(F.col("group_size") / n) / 2)
    first_half = count_batches(sequence_messages(log), n).where(F.col("batch_id") < half)
    first_half = first_half.select("topic", "partition", "offset", (F.col("batch_id") == half - 1).alias("breaks"))
    found = []
    for cadence in CADENCES:
        consumer = Consumer(run_folder(spark, f"commit-{cadence}"), break_off, cadence, n)
        consumer.run(first_half)
        committed = consumer.positions(spark).select("partition", F.col("offset").alias("committed_offset"))
        resumed = consumer.run(log.withColumn("breaks", F.lit(False))).groupBy("partition").agg(F.min("first_offset").alias("resumed"))
        final = consumer.positions(spark).select("partition", F.col("offset").alias("final_offset"))
        again = F.when(F.col("offset") >= F.col("resumed"), F.col("offset"))
        repeated = first_half.join(resumed, "partition", "left").groupBy("partition").agg(
            F.count(again).alias("repeated_count"), F.min(again).alias("repeated_first"), F.max(again).alias("repeated_last")
        )
        rows = repeated.join(committed, "partition", "left").join(final, "partition", "left")
        found.append(rows.select(F.lit(cadence).alias("cadence"), "partition", "committed_offset", "final_offset", "repeated_count", "repeated_first", "repeated_last"))
    return reduce(DataFrame.unionByName, found)


def ride_events(
    vendor: int, picked_up: datetime, dropped_off: datetime, start_zone: int, end_zone: int
) -> Iterator[tuple[str, str]]:
    """A pick-up and a drop-off message, keyed by vendor, with times in UTC."""
    for event, zone, at in (("pickup", start_zone, picked_up), ("dropoff", end_zone, dropped_off)):
        at = None if at is None else at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        yield json.dumps(vendor), json.dumps({"event": event, "zone": zone, "time": at}, separators=(",", ":"))


def produce_from_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pick-up and the drop-off of every taxi ride; return what was published."""
    rides = read_table(spark, data_dir, "taxi_trips")
    rides = rides.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
    sink = TopicSink(path=run_folder(spark, "ride-events"))
    publish(messages_from_generator(rides, ride_events), sink, "taxi-events")
    sent = spark.read.parquet(f"{sink.path}/taxi-events")
    return sent.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
