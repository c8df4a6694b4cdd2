"""Order totals by hour that tell orders in time from late ones, whatever the micro-batches.

A watermark moves between micro-batches, so which order is late would depend on how the log
was cut. Here an hour closes at a place in the log: where its partition first holds a timestamp
``LATEST`` hours on. Orders behind that offset are late. Only the latest timestamp of each
partition has to be known from earlier micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemflow.operators.orders import ORDER_KEYS, decode_json_orders, usable_amount
from telemflow.sinks.files import made_folder
from telemflow.sources.topics import MessageLog
from telemflow.streaming.runner import DEFAULT_TRIGGER, start
from telemflow.streaming.stateful import stream_messages

LATEST = 2  # hours after its start at which an hour closes: its own length and a bound of one hour
PARTITION = ["topic", "partition"]
ORDERS = "topic string, partition int, offset bigint, hour bigint, order_country_name string, order_city_name string, amount decimal(38,2)"
MARKS = "topic string, partition int, last_hour bigint, last_offset bigint, micro_batch bigint"
SUMS = "hour bigint, order_country_name string, order_city_name string, in_time decimal(38,2), late decimal(38,2), micro_batch bigint"


def with_lateness(orders: DataFrame, marks: DataFrame, latest: int = LATEST) -> DataFrame:
    """Add ``is_late`` to orders of one micro-batch (``hour`` counts from 1970).

    ``marks`` holds the ``last_hour`` of earlier messages. Within the batch, a table with one row
    for each partition and hour says at which offset the hour closes.
    """
    later = Window.partitionBy(*PARTITION).orderBy("hour").rangeBetween(latest, Window.unboundedFollowing)
    hours = orders.groupBy(*PARTITION, "hour").agg(F.min("offset").alias("_first"))
    hours = hours.withColumn("_closes", F.min("_first").over(later)).join(marks.select(*PARTITION, "last_hour"), PARTITION, "left")
    closed = F.coalesce(F.col("last_hour") >= F.col("hour") + latest, F.lit(False))
    hours = hours.select(*PARTITION, "hour", "_closes", closed.alias("_closed"))
    late = F.col("_closed") | F.coalesce(F.col("offset") > F.col("_closes"), F.lit(False))
    return orders.join(hours, [*PARTITION, "hour"]).withColumn("is_late", late).drop("_closes", "_closed")


class HourlyTotals:
    """Hourly order totals of a JSON order topic, kept under ``root``.

    A micro-batch leaves its orders, its sums and the latest timestamp and offset of each
    partition. One that is repeated after a failure replaces its own files. Messages of a
    partition must arrive in offset order from one micro-batch to the next, as a broker
    delivers them; otherwise the stream fails.
    """

    def __init__(self, root: str, latest: int = LATEST):
        self.root, self.latest = root, latest

    def _table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(made_folder(spark, f"{self.root}/{name}"))

    def _add(self, batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        save = lambda rows, name: rows.write.mode("overwrite").parquet(f"{self.root}/{name}/micro_batch={number}")
        save(batch, "orders")
        orders = spark.read.schema(ORDERS).parquet(f"{self.root}/orders/micro_batch={number}")
        before = self._table(spark, "marks", MARKS).where(F.col("micro_batch") < number)
        before = before.where(F.col("micro_batch") == (before.agg(F.max("micro_batch")).first()[0] or 0)).drop("micro_batch")
        disorder = orders.join(before, PARTITION).where(F.col("offset") <= F.col("last_offset")).first()
        if disorder is not None:
            raise ValueError(f"offset {disorder.offset} of {disorder.topic} {disorder.partition} arrived after {disorder.last_offset}")
        own = orders.groupBy(*PARTITION).agg(F.max("hour").alias("last_hour"), F.max("offset").alias("last_offset"))
        marks = own.unionByName(before).groupBy(*PARTITION).agg(F.max("last_hour").alias("last_hour"), F.max("last_offset").alias("last_offset"))
        sums = with_lateness(orders, before, self.latest).groupBy("hour", *ORDER_KEYS).agg(
            F.sum(F.when(~F.col("is_late"), F.col("amount"))).cast("decimal(38,2)").alias("in_time"),
            F.sum(F.when(F.col("is_late"), F.col("amount"))).cast("decimal(38,2)").alias("late"),
        )
        save(sums, "sums")
        save(marks, "marks")

    def start(self, spark: SparkSession, log: MessageLog, topic: str, trigger: dict | None = None) -> StreamingQuery:
        messages = stream_messages(spark, log, [topic], ["value", "timestamp"])
        hour = F.floor(F.unix_micros("timestamp") / 3_600_000_000).alias("hour")
        orders = decode_json_orders(messages).select("topic", "partition", "offset", hour, *ORDER_KEYS, usable_amount().alias("amount"))
        writer = orders.writeStream.option("checkpointLocation", f"{self.root}/checkpoint").foreachBatch(self._add)
        return start(writer, trigger if trigger is not None else DEFAULT_TRIGGER).start()

    def totals(self, spark: SparkSession) -> DataFrame:
        """``total_order_amount`` of orders in time and ``late_order_amount`` for each hour
        (``window_start``), country and city seen so far; null where there is no amount."""
        sums = self._table(spark, "sums", SUMS).groupBy("hour", *ORDER_KEYS)
        sums = sums.agg(F.sum("in_time").cast("double").alias("total_order_amount"), F.sum("late").cast("double").alias("late_order_amount"))
        return sums.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), *ORDER_KEYS, "total_order_amount", "late_order_amount")
