"""Arrival numbering, count batches, cache generations and log-order limits.

Messages are numbered by their rank in offset order within each (topic, partition).
A Kafka partition can hold a large share of all rows, so the rank is never computed by
one window over a whole partition. Instead offsets are cut into fixed-width buckets:

1. one shuffle on (topic, partition, bucket) puts every copy of a message, and every
   message of a bucket, in one task; a window there ranks distinct offsets and drops
   re-landed copies (a bucket holds at most ``bucket_width`` distinct messages);
2. the per-bucket counts, a table with one row per bucket, get running totals per
   partition;
3. the running totals join back on the same keys, which reuses the first shuffle.

So the work per task is bounded by the bucket width, whatever the skew between
partitions, and the big data moves once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def sequence_messages(
    msgs: DataFrame,
    group: list[str] | None = None,
    order: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Each message once, with ``seq`` (0-based rank of ``order`` within ``group``) and
    ``group_size`` (distinct messages in the group).

    ``order`` must be an integer column that names a message within its group, such as
    the offset; copies sharing a value are the same message and keep one row.
    """
    group = group or ["topic", "partition"]
    keys = group + ["_bucket"]
    # Exact integer division, declared non-null so both uses of the ranked rows plan
    # identically and share one shuffle.
    bucket = F.coalesce(F.expr(f"`{order}` div {int(bucket_width)}"), F.lit(-1).cast("bigint"))
    b = msgs.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = (
        b.withColumn("_prev", F.lag(order).over(w))
        .withColumn("_r", F.dense_rank().over(w))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(order)))
        .drop("_prev")
    )
    per_bucket = ranked.groupBy(*keys).agg(F.max("_r").alias("_n"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    bases = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_base"),
        F.sum("_n").over(whole).alias("group_size"),
    )
    return (
        ranked.join(bases, keys)
        .withColumn("seq", (F.col("_base") + F.col("_r") - 1).cast("bigint"))
        .drop("_bucket", "_r", "_base")
    )


def count_batches(seqd: DataFrame, n: int = 10) -> DataFrame:
    """``batch_id = seq div n`` and ``is_complete`` (its batch holds ``n`` messages)."""
    batch = F.expr(f"seq div {int(n)}")
    return seqd.withColumn("batch_id", batch).withColumn(
        "is_complete", (F.col("batch_id") + 1) * F.lit(n) <= F.col("group_size")
    )


def cache_generations(batched: DataFrame, m: int = 5) -> DataFrame:
    """``generation = batch_id div m + 1`` and the staging ``path`` of each batch file."""
    gen = F.expr(f"batch_id div {int(m)} + 1")
    return batched.withColumn("generation", gen).withColumn(
        "path",
        F.format_string(
            "%s/%d/cache-%d/result-%d.parquet", F.col("topic"), F.col("partition"), F.col("generation"), F.col("batch_id")
        ),
    )


def take_in_order(msgs: DataFrame, order: list[str], limit: int | None, id_cols: list[str]) -> DataFrame:
    """The first ``limit`` distinct messages in ``order`` (all when ``limit`` is None).

    Copies are equal in every column, so the first ``limit`` distinct messages lie among
    the first ``limit + c`` rows, where ``c`` counts copies among them. The top rows are
    taken with a distributed top-k (no full shuffle), and the window widens only while
    copies keep it short of ``limit`` distinct messages.
    """
    if limit is None:
        return msgs.dropDuplicates(id_cols)
    want = int(limit)
    take = want
    while True:
        top = msgs.orderBy(*order).limit(take)
        rows, found = top.agg(F.count(F.lit(1)), F.count_distinct(*id_cols)).first()
        if found >= want or rows < take:  # enough distinct messages, or the log is exhausted
            break
        take += want - found
    return top.dropDuplicates(id_cols).orderBy(*order).limit(want)
