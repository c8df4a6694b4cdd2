"""Kafka reader options, the squares job and messages from a user generator."""

from pyspark.sql import functions as F
from telemflow.sources.topics import MessageLog, _kafka_reader


class Recorder:
    """Stands in for a DataStreamReader and records what the job asks of it."""

    def __init__(self):
        self.options = {}
        self.fmt = None

    def format(self, fmt):
        self.fmt = fmt
        return self

    def option(self, k, v):
        self.options[k] = v
        return self


def test_kafka_reader_options():
    log = MessageLog(bootstrap_servers="broker:9092", starting_offsets="latest", max_offsets_per_trigger=5000,
                     kafka_options=(("kafka.security.protocol", "SSL"),))
    r = _kafka_reader(Recorder(), log, ["orders-json", "orders-csv"], None, streaming=True)
    assert r.fmt == "kafka"
    assert r.options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "orders-json,orders-csv",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5000",
        "kafka.security.protocol": "SSL",
    }
    batch = _kafka_reader(Recorder(), log, None, "edge/.*")
    assert batch.options["subscribePattern"] == "edge/.*" and "maxOffsetsPerTrigger" not in batch.options
    default = _kafka_reader(Recorder(), MessageLog(bootstrap_servers="b:1"), ["t"], None, streaming=True)
    assert default.options["maxOffsetsPerTrigger"] == "1000000"


def test_task_writers_map_hadoop_uris():
    from telemflow.sinks.files import arrow_filesystem

    fs, path = arrow_filesystem("/tmp/x/y")
    assert fs.type_name == "local" and path == "/tmp/x/y"
    fs, path = arrow_filesystem("file:///tmp/z")
    assert path == "/tmp/z"


def test_group_files_round_trip_awkward_keys(spark, tmp_path):
    from telemflow.sinks.files import run_for_effect, write_group_files

    # made-up keys for the test: a slash, an equals sign, a space and a null
    df = spark.createDataFrame(
        [("edge/drive-cycle", 1, 10), ("a=b c", 2, 20), (None, 3, 30), ("edge/drive-cycle", 4, 10)],
        "topic string, x int, batch bigint",
    )
    run_for_effect(write_group_files(df, str(tmp_path / "g"), ["topic", "batch"]))
    back = spark.read.parquet(str(tmp_path / "g"))

    def order(t):
        return (t[0] is None, t[0] or "", t[1])  # nulls sort last

    got = sorted(((r.topic, r.x, r.batch) for r in back.collect()), key=order)
    want = [("edge/drive-cycle", 1, 10), ("a=b c", 2, 20), (None, 3, 30), ("edge/drive-cycle", 4, 10)]
    assert got == sorted(want, key=order)
