"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables (``<name>.parquet``) and
returns a DataFrame. Jobs that write (staging, archives, published datasets) write under
a fresh run folder in the cluster's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemflow.config import run_folder
from telemflow.functions.json_records import as_written, json_object, untyped
from telemflow.operators import messages as msg_ops
from telemflow.operators import orders as order_ops
from telemflow.operators import sequencing as seq_ops
from telemflow.operators import text as text_ops
from telemflow.schemas import (
    AMBIENT_NAMES,
    DRIVE_CYCLE_FIELDS,
    DRIVE_CYCLE_KEY_ID,
    DRIVE_CYCLE_NAMES,
    DRIVE_CYCLE_VALUE_ID,
    ORDER_VALUE_ID,
    TAXI_RIDE_FIELDS,
    TAXI_RIDE_KEY_ID,
    TAXI_RIDE_VALUE_ID,
    VEHICLE_TRACE_FIELDS,
    VEHICLE_TRACE_KEY_ID,
    VEHICLE_TRACE_VALUE_ID,
)
from telemflow.sinks import files as file_sinks
from telemflow.sources.registry import load_registry
from telemflow.sources.tables import read_table
from telemflow.sources.topics import MessageLog, messages, read_log, table_log

SHOP = "shop_feed"
TELEMETRY = "telemetry_feed"
DEVICES = "device_payloads"
N_BATCH = 10
M_GENERATION = 5
ORDER_COLS = ["value", "timestamp"]

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
    + [T.StructField(n, T.IntegerType() if t == "int" else T.FloatType()) for n, t in DRIVE_CYCLE_FIELDS]
)


def _log(data_dir: str, table: str) -> MessageLog:
    return table_log(data_dir, table)


def messages_of(spark: SparkSession, data_dir: str, table: str, topics: list[str] | None = None) -> DataFrame:
    """The messages of ``topics`` in a landed log table, each once."""
    return messages(spark, _log(data_dir, table), topics)


# ---------------------------------------------------------------------------
# Shop orders


def decode_json_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.decode_json_orders(messages(spark, _log(data_dir, SHOP), ["orders-json"], ORDER_COLS))


def decode_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.decode_csv_orders(messages(spark, _log(data_dir, SHOP), ["orders-csv"], ORDER_COLS))


def decode_avro_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = load_registry(spark, data_dir)
    return order_ops.decode_avro_orders(messages(spark, _log(data_dir, SHOP), ["orders-avro"], ORDER_COLS), schemas[ORDER_VALUE_ID])


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.decode_transactions(messages(spark, _log(data_dir, SHOP), ["transactions"], ORDER_COLS))


def order_totals_all_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per country and city over JSON, CSV and Avro orders, each decoded by its
    own topic's format and combined before one aggregation."""
    schemas = load_registry(spark, data_dir)
    msgs = messages(spark, _log(data_dir, SHOP), ["orders-json", "orders-csv", "orders-avro"], ORDER_COLS)
    cols = order_ops.ORDER_KEYS + ["order_amount"]
    parts = [
        order_ops.decode_json_orders(msgs.where(F.col("topic") == "orders-json")).select(*cols),
        order_ops.decode_csv_orders(msgs.where(F.col("topic") == "orders-csv"))
        .select(*cols)
        .withColumn("order_amount", F.col("order_amount").cast("string")),
        order_ops.decode_avro_orders(msgs.where(F.col("topic") == "orders-avro"), schemas[ORDER_VALUE_ID])
        .select(*cols)
        .withColumn("order_amount", F.col("order_amount").cast("string")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return order_ops.order_totals(union)


def order_totals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the JSON order-totals stream."""
    return order_ops.order_totals(order_ops.decode_json_orders(messages(spark, _log(data_dir, SHOP), ["orders-json"], ORDER_COLS)))


def encode_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    avro = decode_avro_orders(spark, data_dir)
    return order_ops.encode_orders_json(avro)


def encode_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    avro = decode_avro_orders(spark, data_dir)
    return order_ops.encode_orders_csv(avro)


def encode_orders_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = load_registry(spark, data_dir)
    typed = order_ops.typed_json_orders(messages(spark, _log(data_dir, SHOP), ["orders-json"], ORDER_COLS))
    return order_ops.encode_orders_avro(typed, schemas[ORDER_VALUE_ID])


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = decode_json_orders(spark, data_dir)
    loc = F.concat(F.col("order_city_name"), F.lit(","), F.col("order_country_name"))
    city, country = order_ops.split_location(loc)
    return orders.select("partition", "offset", loc.alias("location"), city.alias("city"), country.alias("country"))


# ---------------------------------------------------------------------------
# Generic messages


def describe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_ops.describe_messages(messages(spark, _log(data_dir, SHOP), None, ["key", "value"]))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return msg_ops.format_event_time(messages(spark, _log(data_dir, SHOP), None, ["timestamp"]), tz)


def payload_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg_ops.payload_as_text(messages(spark, _log(data_dir, DEVICES), None, ["value", "timestamp"]))


def match_control_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = messages(spark, _log(data_dir, SHOP), ["ingest-control"], ["key", "value"])
    return msg_ops.match_messages(msgs, msg_ops.multiple_of(5))


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_log(spark, _log(data_dir, SHOP), ["ingest-control"])
    return msg_ops.first_match(msgs, msg_ops.multiple_of(5))


def message_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of the shop feed as readable lines, for a person to look at."""
    return describe_messages(spark, data_dir).orderBy("topic", "partition", "offset").limit(rows)


def topic_replay(
    spark: SparkSession, data_dir: str, starting_offsets: str = "earliest", ending_offsets: str = "latest"
) -> DataFrame:
    """The two vehicle topics between two positions, each message once, in the envelope."""
    log = _log(data_dir, TELEMETRY).with_(starting_offsets=starting_offsets, ending_offsets=ending_offsets)
    return messages(spark, log, ["drive-cycle", "vehicle-trace"])


# ---------------------------------------------------------------------------
# Telemetry


def telemetry_sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = read_log(spark, _log(data_dir, TELEMETRY), ["drive-cycle", "vehicle-trace"]).select("topic", "partition", "offset")
    seqd = seq_ops.sequence_messages(msgs)
    return seqd.select("topic", "partition", "offset", "seq", F.col("seq").cast("float").alias("time_key"))


def _drive_cycle_batches(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    msgs = read_log(spark, _log(data_dir, TELEMETRY), ["drive-cycle"]).select(*cols)
    return seq_ops.count_batches(seq_ops.sequence_messages(msgs), N_BATCH)


def telemetry_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _drive_cycle_batches(spark, data_dir, ["topic", "partition", "offset"])
    return b.select("topic", "partition", "offset", "seq", "batch_id", "is_complete")


def cache_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _drive_cycle_batches(spark, data_dir, ["topic", "partition", "offset"]).where("is_complete")
    g = seq_ops.cache_generations(b, M_GENERATION)
    return g.select("topic", "partition", "offset", "batch_id", "generation", "path")


def bounded_consume(
    spark: SparkSession, data_dir: str, max_messages: int | None = 1000, starting_offsets: str = "earliest"
) -> DataFrame:
    """Up to ``max_messages`` telemetry messages from each partition's start position, in
    (offset, topic, partition) order, each once."""
    log = _log(data_dir, TELEMETRY).with_(starting_offsets=starting_offsets)
    msgs = read_log(spark, log).select("topic", "partition", "offset", "key", "value", "timestamp")
    return seq_ops.take_in_order(msgs, ["offset", "topic", "partition"], max_messages, ["topic", "partition", "offset"])


# ---------------------------------------------------------------------------
# Device payloads


QUARANTINE_TOPIC = "quarantine"


def _device_json(spark: SparkSession, data_dir: str, ddl: str) -> DataFrame:
    msgs = messages(spark, _log(data_dir, DEVICES), ["edge/drive-cycle"], ["value"])
    return msgs.select("offset", json_object(F.col("value").cast("string"), ddl).alias("j"))


def project_vehicle_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drive-cycle payloads mapped by position onto the vehicle-trace record."""
    mapping = [("Time", "BaseTime"), ("Latitude", "Latitude"), ("Longitude", "Longitude"), ("Distance", "Distance"), ("Elevation", "Elevation")]
    j = _device_json(spark, data_dir, untyped([src for _, src in mapping]))
    return j.select("offset", *[as_written(F.col(f"j.{src}"), "double").cast("float").alias(dst) for dst, src in mapping])


def project_ambient_trace(spark: SparkSession, data_dir: str, mapping: dict[str, int] | None = None) -> DataFrame:
    """Drive-cycle payloads mapped onto the all-text ambient record: each named ambient
    field takes the drive-cycle field at its 0-based position; the others stay null."""
    mapping = {"Time": 7, "Road_Grad": 2} if mapping is None else mapping
    unknown = [k for k in mapping if k not in AMBIENT_NAMES]
    if unknown:
        raise ValueError(f"unknown ambient fields {unknown}")
    sources = {k: DRIVE_CYCLE_NAMES[i] for k, i in mapping.items()}
    ddl = ", ".join(f"{s} string" for s in sorted(set(sources.values())))
    j = _device_json(spark, data_dir, ddl)
    return j.select(
        "offset",
        *[
            (F.col(f"j.{sources[n]}") if n in sources else F.lit(None).cast("string")).alias(n)
            for n in AMBIENT_NAMES
        ],
    )


# ---------------------------------------------------------------------------
# Taxi rides


def project_taxi_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "taxi_trips")
    return trips.select(
        F.col("VendorID").alias("vendorId"),
        "passenger_count",
        F.col("trip_distance").cast("float").alias("trip_distance"),
        "payment_type",
        F.col("total_amount").cast("float").alias("total_amount"),
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "taxi_trips")
    return trips.select("total_amount", F.round("total_amount", 2).alias("rounded"))


def row_slice(spark: SparkSession, data_dir: str, first: int = 2, last: int = 500) -> DataFrame:
    """Rides at 0-based positions ``first`` to ``last`` of the ride order (pickup time,
    then every other column, nulls first). A distributed top-(last + 1), then positions."""
    trips = read_table(spark, data_dir, "taxi_trips")
    order = ["tpep_pickup_datetime"] + [c for c in trips.columns if c != "tpep_pickup_datetime"]
    top = trips.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(last + 1)
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ranked = top.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint"))
    return ranked.where(F.col("pos") >= first).select("pos", "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount")


# ---------------------------------------------------------------------------
# Text


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = text_ops.text_lines(_documents(spark, data_dir), keep=["doc_id"])
    toks = text_ops.tokens(lines, keep=["doc_id", "line_no"])
    return toks.select(F.col("doc_id").cast("bigint").alias("doc_id"), "line_no", "pos", "token")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every token of the document texts and save ``word: count`` lines."""
    counts = text_ops.word_count(text_ops.text_lines(_documents(spark, data_dir)))
    root = run_folder(spark, "batch_word_count")
    file_sinks.write_lines(text_ops.count_lines(counts), f"{root}/counts")
    back = spark.read.option("lineSep", "\n").text(f"{root}/counts")
    # Read the saved lines back: the word is everything before the last ': '.
    line = r"(?s)^(.*): (\d+)\z"
    return back.select(
        F.regexp_extract("value", line, 1).alias("word"),
        F.regexp_extract("value", line, 2).cast("bigint").alias("count"),
    )


# ---------------------------------------------------------------------------
# Objects and images


# ---------------------------------------------------------------------------
# User functions on batches


def speed_summary(label: str, batch, unit: str = "km/h"):
    """An example batch function: one summary row per batch of decoded drive cycles."""
    import pandas as pd

    speeds = batch["BaseSpeed"].dropna()
    return pd.DataFrame(
        {
            "label": [label],
            "topic": [batch["topic"].iloc[0]],
            "partition": [int(batch["partition"].iloc[0])],
            "batch_id": [int(batch["batch_id"].iloc[0])],
            "messages": [len(batch)],
            "decoded": [int(batch["BaseSpeed"].notna().sum())],
            "first_offset": [int(batch["offset"].min())],
            "last_offset": [int(batch["offset"].max())],
            "mean_speed": [float(speeds.mean()) if len(speeds) else None],
            "unit": [unit],
        }
    )


SPEED_SUMMARY_SCHEMA = (
    "label string, topic string, partition int, batch_id bigint, messages bigint, decoded bigint, "
    "first_offset bigint, last_offset bigint, mean_speed double, unit string"
)


# ---------------------------------------------------------------------------
# Operational summaries

DEVICE_RECORDS = {
    "edge/drive-cycle": DRIVE_CYCLE_FIELDS,
    "edge/vehicle-trace": VEHICLE_TRACE_FIELDS,
    "edge/taxi-rides": TAXI_RIDE_FIELDS,
}
