"""Scans along a log partition: running maxima, replay ranges and drive cycles.

These results depend on the messages before each message, but a partition can hold a large
share of all rows and never goes through one task. Offsets are cut into buckets. Each bucket is
scanned by itself, a table with one or two rows for each bucket carries the state across, and
its rows return to their buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemflow.operators.sequencing import DEFAULT_BUCKET_WIDTH

PARTITION = ["topic", "partition"]


def bucket_of(offset: str, width: int) -> Column:
    return F.coalesce(F.expr(f"`{offset}` div {int(width)}"), F.lit(-1).cast("bigint"))


def with_running_maximum(
    msgs: DataFrame, value: str, group: list[str] = PARTITION, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Add ``running_max``: the largest ``value`` up to and including each message's offset."""
    keys = [*group, "_bucket"]
    rows = msgs.withColumn("_bucket", bucket_of("offset", bucket_width))
    within = Window.partitionBy(*keys).orderBy("offset")
    rows = rows.withColumn("_max", F.max(value).over(within))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*keys).agg(F.max(value).alias("_top")).select(*keys, F.max("_top").over(earlier).alias("_before"))
    return rows.join(before, keys).withColumn("running_max", F.greatest("_max", "_before")).drop("_bucket", "_max", "_before")


def utc_day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def replay_positions(msgs: DataFrame, group: list[str] = PARTITION, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """For each partition and UTC ``day`` the offsets to replay: ``start_offset``, ``end_offset``.

    A day starts at the first offset whose timestamp is not before its midnight, as in a
    broker's lookup by time, and ends where the next day starts. So late messages stay where
    the log holds them, every message lies in one range, and the day of a message is that of
    the latest timestamp up to it. Days without messages have no row.
    """
    days = with_running_maximum(msgs, "timestamp", group, bucket_width).withColumn("day", utc_day(F.col("running_max")))
    return days.groupBy(*group, "day").agg(F.min("offset").alias("start_offset"), F.max("offset").alias("end_offset"))


def replay(msgs: DataFrame, ranges: DataFrame, group: list[str] = PARTITION, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The messages that lie in ``ranges`` (``group``, ``start_offset``, ``end_offset``, both
    included, and any further columns), each with its range's columns.

    Ranges are looked up by offset bucket, so a message meets only those near it.
    """
    first, last = bucket_of("start_offset", bucket_width), bucket_of("end_offset", bucket_width)
    spread = ranges.withColumn("_bucket", F.explode(F.sequence(first, last)))
    found = msgs.withColumn("_bucket", bucket_of("offset", bucket_width)).join(spread, [*group, "_bucket"])
    return found.where(F.col("offset").between(F.col("start_offset"), F.col("end_offset"))).drop("_bucket")


def is_lower(value: Column, than: Column) -> Column:
    """Whether a number is lower than another; NaN is neither lower nor higher than any."""
    return F.coalesce((value < than) & ~F.isnan(than), F.lit(False))


def drive_cycles(samples: DataFrame, group: list[str] = PARTITION, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Single drive cycles of decoded samples (``BaseTime``, ``Distance``, ``BaseSpeed``).

    A cycle starts where ``BaseTime`` falls. Samples that share an offset are copies and count
    once. Gives ``first_offset``, ``last_offset``, ``sample_count``, ``duration``, ``distance``,
    ``mean_speed`` and ``is_complete``, which is false for the last cycle of a partition.

    Each bucket is cut into segments. All but its first and last segment are whole cycles; these
    two may go on in other buckets and are joined in a pass over the edges of buckets.
    """
    keys = [*group, "_bucket"]
    numbers = [F.col(c).cast("double").alias(c) for c in ("BaseTime", "Distance", "BaseSpeed")]
    rows = samples.select(*group, "offset", *numbers, bucket_of("offset", bucket_width).alias("_bucket"))
    within = Window.partitionBy(*keys).orderBy("offset")
    rows = rows.withColumn("_earlier", F.lag("offset").over(within)).where("_earlier is null or _earlier <> offset")
    falls = is_lower(F.col("BaseTime"), F.lag("BaseTime").over(within))
    rows = rows.withColumn("_falls", falls.cast("bigint")).withColumn("_segment", F.sum("_falls").over(within))

    at = lambda pick, name: pick(name, "offset").alias(f"{pick.__name__}_{name}")
    segments = rows.groupBy(*keys, "_segment").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("sample_count"),
        F.sum("BaseSpeed").alias("speeds"),
        *(at(pick, name) for name in ("BaseTime", "Distance") for pick in (F.min_by, F.max_by)),
    )
    last = F.max("_segment").over(Window.partitionBy(*keys))
    segments = segments.withColumn("_inner", (F.col("_segment") > 0) & (F.col("_segment") < last))

    along = Window.partitionBy(*group).orderBy("_bucket", "_segment")
    starts = (F.col("_segment") > 0) | is_lower(F.col("min_by_BaseTime"), F.lag("max_by_BaseTime").over(along))
    edges = segments.where(~F.col("_inner")).withColumn("_starts", starts.cast("bigint"))
    edges = edges.withColumn("_cycle", F.sum("_starts").over(along))
    joined = edges.groupBy(*group, "_cycle").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("sample_count").alias("sample_count"),
        F.sum("speeds").alias("speeds"),
        *(F.min_by(f"min_by_{c}", "first_offset").alias(f"min_by_{c}") for c in ("BaseTime", "Distance")),
        *(F.max_by(f"max_by_{c}", "first_offset").alias(f"max_by_{c}") for c in ("BaseTime", "Distance")),
    )
    joined = joined.withColumn("is_complete", F.col("_cycle") < F.max("_cycle").over(Window.partitionBy(*group)))
    cycles = reduce(
        DataFrame.unionByName,
        [joined.drop("_cycle"), segments.where("_inner").drop("_bucket", "_segment", "_inner").withColumn("is_complete", F.lit(True))],
    )
    return cycles.select(
        *group,
        "first_offset",
        "last_offset",
        "sample_count",
        (F.col("max_by_BaseTime") - F.col("min_by_BaseTime")).alias("duration"),
        (F.col("max_by_Distance") - F.col("min_by_Distance")).alias("distance"),
        (F.col("speeds") / F.col("sample_count")).alias("mean_speed"),
        "is_complete",
    )
