"""Batching, staging and publishing over logs that end before, at or after a full batch."""

import json

import pytest
from pyspark.sql import functions as F
from telemflow.plans import streams as S
from telemflow.sinks.files import publish_dataset
from telemflow.sources.topics import landed_log, read_log

IDS = ["topic", "partition", "offset"]


def offsets(df):
    return sorted(r.offset for r in df.select("offset").collect())


@pytest.fixture(params=[0, 5, 35, 60])
def short(request, spark, odd, tmp_path):
    """A folder of tables whose telemetry log holds the first messages of one partition."""
    feed = spark.read.parquet(f"{odd}/telemetry_feed.parquet").where("topic = 'drive-cycle' AND partition = 0")
    feed.dropDuplicates(IDS).orderBy("offset").limit(request.param).write.parquet(f"{tmp_path}/telemetry_feed.parquet")
    devices = spark.read.parquet(f"{odd}/device_payloads.parquet").where("topic = 'edge/drive-cycle'")
    devices.orderBy("offset").limit(request.param // 10).write.parquet(f"{tmp_path}/device_payloads.parquet")
    spark.read.parquet(f"{odd}/schema_registry.parquet").write.parquet(f"{tmp_path}/schema_registry.parquet")
    return str(tmp_path), request.param


def test_streams_hold_what_fills_no_batch(spark, short):
    folder, n = short
    rows = S.telemetry_count_batches(spark, folder).orderBy("seq").collect()
    assert [(r.seq, r.batch_id, r.is_complete) for r in rows] == [(i, i // 10, i < n // 10 * 10) for i in range(n)]
    assert [r.row_count for r in S.telemetry_rollover_publish(spark, folder).collect()] == [50] * (n // 50)
    assert S.telemetry_ingestion(spark, folder).count() == 0


def published(spark, folder):
    return sorted(r.id for r in spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/main/data_ingestion/d").collect())


def test_a_dataset_holds_what_was_published_last(spark, tmp_path):
    several = spark.range(6).withColumn("fill", F.expr("repeat(uuid(), 50)"))
    for rows, files in ((spark.range(3), 1), (spark.range(3), 1), (several, 3), (several, 3), (spark.range(5), 1), (spark.range(0), 1)):
        spark.conf.set("spark.sql.files.maxRecordsPerFile", 2 if files > 1 else 0)
        try:
            target = publish_dataset(rows, str(tmp_path), "main", "d")
        finally:
            spark.conf.unset("spark.sql.files.maxRecordsPerFile")
        assert target == f"{tmp_path}/main/data_ingestion/d"
        assert len(list((tmp_path / "main/data_ingestion/d").glob("*.parquet"))) >= files
        assert published(spark, tmp_path) == list(range(rows.count()))
    assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/main/data_ingestion/_replaced/*/d").collect()) == sorted([*range(3), *range(6), *range(6)])


def test_a_failed_publication_changes_nothing(spark, tmp_path):
    publish_dataset(spark.range(3), str(tmp_path), "main", "d")
    fails = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_dataset(fails, str(tmp_path), "main", "d")
    assert published(spark, tmp_path) == [0, 1, 2]


def test_a_landed_log_is_read_between_positions(spark, tmp_path):
    rows = [(b"v", "t", p, o) for p in (0, 1) for o in range(10)]
    spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").write.parquet(f"{tmp_path}/log")
    log = landed_log(f"{tmp_path}/log").with_(
        starting_offsets=json.dumps({"t": {"0": 4, "1": -2}}), ending_offsets=json.dumps({"t": {"0": 6, "1": -1}})
    )
    got = sorted((r.partition, r.offset) for r in read_log(spark, log).collect())
    assert got == [(0, 4), (0, 5)] + [(1, o) for o in range(10)]
    with pytest.raises(ValueError):
        read_log(spark, log.with_(starting_offsets="latest"))
