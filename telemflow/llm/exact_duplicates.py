"""Exact duplicates by a stateful stream over document fingerprints.

Fingerprints (a digest of the text without white space, the text's length, the document's
id and where its row is found) land as small files in the shared folder and run through a
stream. Its keyed state lies on disk (RocksDB) and never expires. For each digest it holds
the number of rows and the row to keep, so a later run over further files continues where
the last one stopped. A digest is trusted only once the full texts behind it have been
compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from telemflow.config import run_folder
from telemflow.llm.tables import landed, packed, written
from telemflow.sinks.files import land_once, made_folder
from telemflow.streaming.runner import DRAIN, finish, latest_per_key, save_each_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE = "spark.sql.streaming.stateStore"
#: State on disk. An executor has many small stores, so each one gets small buffers and
#: reserves no disk space ahead.
SETTINGS = {
    f"{STATE}.providerClass": ROCKSDB,
    f"{STATE}.rocksdb.writeBufferSizeMB": "4",
    f"{STATE}.rocksdb.blockCacheSizeMB": "4",
    f"{STATE}.rocksdb.allowFAllocate": "false",
}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda column, c: F.replace(column, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key`` (finds the row again), ``digest`` and ``n_chars`` of each row."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.sha2(without_white_space(F.col("text")), 256).alias("digest"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
    )


def keepers(spark: SparkSession, folder: str, schema: T.StructType, state: str, files_per_batch: int) -> DataFrame:
    """Run the fingerprint files in ``folder`` that the state hasn't seen yet through the
    stream. Returns ``digest``, ``group_size`` and ``keeper`` (the row to keep)."""
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    totals = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("keeper"))
    )
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        writer = totals.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
        finish(writer.foreachBatch(save_each_batch(f"{state}/found")).trigger(**DRAIN).start())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return latest_per_key(spark, f"{state}/found", ["digest"], ["group_size", "keeper"])


def marked(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each fingerprint with what is known of its group."""
    kept = (F.col("row") == F.col("keeper.row")).alias("kept")
    return rows.join(groups, "digest").select("doc_id", "row_key", F.col("keeper.doc_id").alias("keep_id"), "group_size", kept, "digest")


def mark_copies(docs: DataFrame, files_per_batch: int = 10_000) -> DataFrame:
    """Say for each document which row of its group of equal texts stays.

    Texts are equal when they agree without spaces, tabs and line ends; null counts as empty.
    The longest original text stays (in characters), then the smallest id; a null id comes
    last, and of rows equal in all this any one. Reads ``doc_id`` and ``text``. Returns one
    row for each input row: ``doc_id``, ``row_key``, ``keep_id``, ``group_size``, ``kept``,
    ``digest``. Raises an error if different texts share a digest.
    """
    spark = docs.sparkSession
    prints = fingerprints(docs).withColumn("row", F.monotonically_increasing_id())
    folder = landed(prints, "document-fingerprints")
    rows = spark.read.schema(prints.schema).parquet(folder)
    if rows.isEmpty():
        return rows.selectExpr("doc_id", "row_key", "doc_id keep_id", "bigint(n_chars) group_size", "true kept", "digest")
    texts = docs.select(F.sha2(without_white_space(F.col("text")), 256).alias("digest"), without_white_space(F.col("text")).alias("text"))
    clashes = written(texts.distinct().groupBy("digest").count().filter("count > 1"), "digest-clashes")
    if not clashes.isEmpty():
        raise ValueError("different texts share a digest")
    groups = keepers(spark, folder, prints.schema, run_folder(spark, "duplicate-state"), files_per_batch)
    return marked(rows, groups)


def mark_new_copies(docs: DataFrame, state: str, name: str, files_per_batch: int = 10_000) -> DataFrame:
    """``mark_copies`` for documents that arrive in batches: groups span this and all earlier ones.

    ``state`` is the folder that all batches share and ``name`` names this one. A call that is
    repeated, after a failure or not, counts its documents once. Returns the rows of this batch;
    ``keep_id`` can be an earlier document. A longer text takes the place of a shorter one of an
    earlier batch, whose result is then out of date.

    The folder holds one full text for each digest, and each text that meets a known digest is
    compared with it. Raises an error if different texts share a digest.
    """
    spark = docs.sparkSession
    text = without_white_space(F.col("text"))
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text")).distinct()
    stored = spark.read.schema(texts.schema).option("recursiveFileLookup", "true").parquet(made_folder(spark, f"{state}/texts"))
    known = stored.withColumnRenamed("text", "known")
    if not (texts.groupBy("digest").count().filter("count > 1").isEmpty() and texts.join(known, "digest").filter("text <> known").isEmpty()):
        raise ValueError("different texts share a digest")
    land_once(texts.join(stored.select("digest"), "digest", "left_anti"), f"{state}/texts/{name}")

    row = F.struct(F.lit(name).alias("batch"), F.monotonically_increasing_id().alias("n"))
    prints = fingerprints(docs).withColumn("row", row)
    folder = f"{state}/fingerprints"
    land_once(prints, f"{folder}/batch={name}")
    rows = spark.read.schema(prints.schema).parquet(f"{folder}/batch={name}")
    groups = keepers(spark, folder, T.StructType([*prints.schema, T.StructField("batch", T.StringType())]), state, files_per_batch)
    return marked(rows, groups)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that ``mark_copies`` keeps, with all their columns."""
    kept = mark_copies(docs).filter("kept").select("row_key").distinct()
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), packed(docs).alias("document"))
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0)))  # equal rows share a key
    return rows.join(kept, "row_key").withColumn("nth", nth).filter("nth = 1").select("document.*")
