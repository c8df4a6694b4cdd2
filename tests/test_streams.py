"""Streams equal their batch form across restarts, and count batches hold their tail."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemflow.plans import queries as Q
from telemflow.plans import streams as S
from telemflow.schemas import DRIVE_CYCLE_FIELDS, ENVELOPE, avro_record_json
from telemflow.sources.tables import read_table
from telemflow.sources.topics import landed_log, messages
from telemflow.streaming import jobs
from telemflow.streaming.runner import DRAIN, finish, latest_per_key
from telemflow.streaming.stateful import _in_order, complete_batches, distinct_stream_messages

ARROW_ENVELOPE = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]
)


def land(folder, name, rows, mtime):
    """Write envelope rows as one Parquet file with a chosen modification time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_ENVELOPE), path)
    os.utime(path, (mtime, mtime))


def pandas_rows(df):
    return [r.asDict() for r in df.collect()]


def test_order_totals_stream_equals_batch_across_restart(spark, sf01, tmp_path):
    shop = read_table(spark, sf01, "shop_feed").where(F.col("topic") == "orders-json").orderBy("partition", "offset")
    rows = pandas_rows(shop)
    landing = str(tmp_path / "landing")
    cuts = [0, len(rows) // 4, len(rows) // 2, 3 * len(rows) // 4, len(rows)]
    log = landed_log(landing, max_files_per_trigger=1)
    root = str(tmp_path / "job")
    for i in range(2):
        land(landing, f"part-{i}.parquet", rows[cuts[i]:cuts[i + 1]], 1_000_000 + i)
    first = S.order_totals_from_log(spark, log, root, trigger=DRAIN).collect()
    for i in range(2, 4):
        land(landing, f"part-{i}.parquet", rows[cuts[i]:cuts[i + 1]], 1_000_000 + i)
    # A re-landed copy of an already counted file must change nothing.
    land(landing, "part-9.parquet", rows[cuts[0]:cuts[1]], 1_000_009)
    final = S.order_totals_from_log(spark, log, root, trigger=DRAIN)
    batches = spark.read.parquet(f"{root}/updates").select("batch_id").distinct().count()
    assert batches >= 3 and len(first) > 0
    expected = Q.order_totals_json(spark, sf01)
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _telemetry_rows(n, gaps=True):
    # made-up framed drive-cycle messages for the test: offsets with jumps, one partition
    from telemflow.functions.avro import encode_batch, parse_record

    record = parse_record(avro_record_json("DriveCycle", DRIVE_CYCLE_FIELDS))
    values = [{k: (i if t == "int" else float(i)) for k, t in DRIVE_CYCLE_FIELDS} for i in range(n)]
    typ = pa.struct([(k, pa.int32() if t == "int" else pa.float32()) for k, t in DRIVE_CYCLE_FIELDS])
    encoded = encode_batch(pa.array(values, type=typ), record, b"\x00\x00\x00\x00\x02").to_pylist()
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return [
        dict(key=None, value=encoded[i], topic="drive-cycle", partition=0, offset=i + (3 * (i // 7) if gaps else 0),
             timestamp=base + dt.timedelta(seconds=i), timestampType=0)
        for i in range(n)
    ]


def test_count_batches_hold_the_tail_across_restarts(spark, tmp_path):
    rows = _telemetry_rows(127)
    landing = str(tmp_path / "landing")
    schema = ENVELOPE.simpleString()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", 1).parquet(landing)
        batches = complete_batches(distinct_stream_messages(stream.select("topic", "partition", "offset", "value")), ["topic", "partition"], 10)
        q = batches.writeStream.format("parquet").option("checkpointLocation", ck).trigger(availableNow=True).start(out)
        q.awaitTermination()

    land(landing, "a.parquet", rows[:45], 1_000_001)
    run()
    land(landing, "b.parquet", rows[45:83], 1_000_002)
    land(landing, "c.parquet", rows[40:50], 1_000_003)  # copies of messages already seen
    run()
    land(landing, "d.parquet", rows[83:], 1_000_004)
    run()
    got = spark.read.parquet(out)
    assert got.count() == 120
    assert sorted(r.batch_id for r in got.select("batch_id").distinct().collect()) == list(range(12))
    assert got.groupBy("batch_id").count().where("count != 10").count() == 0
    assert [r.seq for r in got.orderBy("offset").collect()] == list(range(120))
    assert schema  # envelope schema used for the landing files


def test_word_count_update_stream_equals_batch(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text").limit(0).unionByName(
        read_table(spark, sf01, "documents").select("doc_id", "text"))
    folder = str(tmp_path / "docs")
    docs.repartition(3).write.parquet(folder)
    lines = jobs.document_lines_stream(spark, folder, "*.parquet", max_files=1)
    q = jobs.word_count_stream(lines, str(tmp_path / "out"), str(tmp_path / "ck"), mode="update", trigger=DRAIN)
    finish(q)
    streamed = latest_per_key(spark, str(tmp_path / "out"), ["word"], ["count"])
    assert spark.read.parquet(str(tmp_path / "out")).select("batch_id").distinct().count() == 3
    batch = Q.batch_word_count(spark, sf01)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_sequence_numbers_match_a_plain_ranking(spark, odd):
    from telemflow.operators.sequencing import sequence_messages

    raw = messages(spark, landed_log(odd, "telemetry_feed.parquet")).select("topic", "partition", "offset")
    seqd = sequence_messages(raw, bucket_width=64)
    from pyspark.sql import Window

    w = Window.partitionBy("topic", "partition").orderBy("offset")
    plain = raw.select("topic", "partition", "offset", (F.row_number().over(w) - 1).alias("seq"))
    assert seqd.select("topic", "partition", "offset", "seq").exceptAll(plain).count() == 0
    assert seqd.count() == plain.count()


def test_streamed_count_batches_match_the_reference_sql(spark, sf01):
    from compare import diff, duck
    from telemflow.plans.oracle import reference_sql

    got = S.telemetry_count_batches(spark, sf01)
    assert diff(got, duck(sf01), reference_sql()["telemetry_count_batches"]) is None


def _lines_folder(tmp_path, batches):
    folder = tmp_path / "docs"
    folder.mkdir()
    for i, text in enumerate(batches):
        path = folder / f"{i}.parquet"
        pq.write_table(pa.table({"doc_id": [i], "text": [text]}), str(path))
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def test_update_mode_emits_only_changed_words(spark, tmp_path):
    folder = _lines_folder(tmp_path, ["a b a", "b c"])
    lines = jobs.document_lines_stream(spark, folder, "*.parquet", max_files=1)
    out = str(tmp_path / "out")
    finish(jobs.word_count_stream(lines, out, str(tmp_path / "ck"), mode="update", trigger=DRAIN))
    emitted = spark.read.parquet(out)
    per_batch = {}
    for r in emitted.collect():
        per_batch.setdefault(r.batch_id, set()).add((r.word, r["count"]))
    assert [per_batch[b] for b in sorted(per_batch)] == [{("a", 2), ("b", 1)}, {("b", 2), ("c", 1)}]


def test_complete_mode_emits_the_whole_table(spark, tmp_path):
    from telemflow.streaming.runner import last_complete_table

    folder = _lines_folder(tmp_path, ["a b a", "b c"])
    lines = jobs.document_lines_stream(spark, folder, "*.parquet", max_files=1)
    out = str(tmp_path / "out")
    finish(jobs.word_count_stream(lines, out, str(tmp_path / "ck"), mode="complete", trigger=DRAIN))
    final = {(r.word, r["count"]) for r in last_complete_table(spark, out, ["word", "count"]).collect()}
    assert final == {("a", 2), ("b", 2), ("c", 1)}
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2


def shop_messages(spark, amounts: dict[int, float]):
    """Made-up JSON orders of one city, by offset."""
    rows = [(None, f'{{"order_amount": {amount}, "order_country_name": "X", "order_city_name": "Y"}}'.encode(), "orders-json", 0, offset) for offset, amount in amounts.items()]
    named = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    return named.selectExpr("*", "timestamp'2026-03-02 00:00:00' timestamp", "0 timestampType")


def test_late_messages_count(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for offsets in (range(10, 20), range(10), range(5, 15)):  # the last file holds copies only
        shop_messages(spark, dict.fromkeys(offsets, 1.0)).coalesce(1).write.mode("append").parquet(landing)
        totals = S.order_totals_from_log(spark, landed_log(landing), str(tmp_path / "run"))
    assert [x.total_order_amount for x in totals.collect()] == [20.0]


def test_tables_stored_as_folders(spark, odd, tmp_path):
    folder = str(tmp_path / "data")
    for name in ("shop_feed", "documents"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (S.order_totals_json_stream, S.stream_word_count_update, Q.decode_json_orders):
        rows = [sorted(map(str, job(spark, place).collect())) for place in (odd, folder)]
        assert rows[0] and rows[0] == rows[1]


def test_numbering_fails_on_a_late_message():
    frame = pd.DataFrame({"offset": [3, 5]})
    with pytest.raises(ValueError, match="arrived after"):
        _in_order(frame, "offset", 3)
