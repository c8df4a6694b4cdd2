"""Streams cut into micro-batches and restarted, compared with plain scans of the log."""

import os
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemflow.plans import streams
from telemflow.sources.topics import landed_log
from telemflow.streaming.late import HourlyTotals
from telemflow.streaming.runner import DRAIN, finish
from test_log_scan import drive_cycle
from test_orders_and_events import plain_json


def in_log_order(folder, table, topic):
    """Each message of a topic once, by partition and offset."""
    rows = {(r["partition"], r["offset"]): r for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist() if r["topic"] == topic}
    return [rows[key] for key in sorted(rows)]


def landed_in_parts(folder, rows, schema, parts):
    """A landing folder that gets each partition's messages in order; a call lands a part."""
    os.makedirs(folder)

    def land(part):
        own = [r for i, r in enumerate(sorted(rows, key=lambda r: r["offset"])) if i * parts // len(rows) == part]
        path = f"{folder}/{part}.parquet"
        pq.write_table(pa.Table.from_pylist(own, schema=schema), path)
        os.utime(path, (1_000_000 + part, 1_000_000 + part))

    return land, landed_log(folder, max_files_per_trigger=1)


def plain_hours(rows):
    """Sums in time and late, message by message."""
    latest, sums = {}, defaultdict(lambda: [None, None])
    for r in rows:
        order = plain_json(r["value"]) or {}
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        late = latest.get(r["partition"], hour) >= hour + timedelta(hours=2)
        latest[r["partition"]] = max(latest.get(r["partition"], hour), r["timestamp"].replace(tzinfo=None))
        pair = sums[hour, order.get("order_country_name"), order.get("order_city_name")]
        if order.get("order_amount") is not None:
            pair[late] = (pair[late] or 0) + Decimal(repr(order["order_amount"])).quantize(Decimal("0.01"))
    return {key: tuple(None if x is None else float(x) for x in pair) for key, pair in sums.items()}


def as_hours(found):
    return {(r.window_start, r.order_country_name, r.order_city_name): (r.total_order_amount, r.late_order_amount) for r in found}


def test_hourly_totals_equal_a_plain_scan(spark, odd):
    expected = plain_hours(in_log_order(odd, "shop_feed", "orders-json"))
    assert as_hours(streams.order_totals_late_window(spark, odd).collect()) == expected


def test_late_orders_are_the_same_after_cuts_and_restarts(spark, odd, tmp_path):
    """Every ninth order is made some hours late for the test."""
    rows = in_log_order(odd, "shop_feed", "orders-json")
    rows = [r | {"timestamp": r["timestamp"] - timedelta(hours=i % 5 if i % 9 == 0 else 0)} for i, r in enumerate(rows)]
    expected = plain_hours(rows)
    assert sum(late is not None for _, late in expected.values()) > 20
    land, log = landed_in_parts(f"{tmp_path}/log", rows, pq.read_schema(f"{odd}/shop_feed.parquet"), 5)
    totals = HourlyTotals(f"{tmp_path}/totals")
    for parts in ([0, 1], [2], [3, 4]):
        for part in parts:
            land(part)
        finish(totals.start(spark, log, "orders-json", DRAIN))
    assert as_hours(totals.totals(spark).collect()) == expected


def test_hourly_totals_refuse_a_log_out_of_order(spark, odd, tmp_path):
    rows = in_log_order(odd, "shop_feed", "orders-json")
    land, log = landed_in_parts(f"{tmp_path}/log", rows, pq.read_schema(f"{odd}/shop_feed.parquet"), 2)
    totals = HourlyTotals(f"{tmp_path}/totals")
    land(1)
    finish(totals.start(spark, log, "orders-json", DRAIN))
    land(0)
    with pytest.raises(Exception, match="arrived after"):
        finish(totals.start(spark, log, "orders-json", DRAIN))


def test_count_batches_equal_a_plain_scan(spark, odd):
    partitions = defaultdict(list)
    for r in in_log_order(odd, "telemetry_feed", "drive-cycle"):
        partitions[r["partition"]].append(r["offset"])
    expected = {(p, i // 10): (o[i : i + 10], len(o) >= i + 10) for p, o in partitions.items() for i in range(0, len(o), 10)}
    found = streams.count_batches_stream(spark, odd).collect()
    assert {(r.partition, r.batch_id): (r.offsets, r.is_staged) for r in found} == expected
    assert len(found) == len(expected) and not all(r.is_staged for r in found)


def test_batch_means_equal_a_plain_scan(spark, odd):
    partitions = defaultdict(list)
    for r in in_log_order(odd, "telemetry_feed", "drive-cycle"):
        if r["value"][:5] == b"\0\0\0\0\2" and (record := drive_cycle(r["value"][5:])):
            partitions[r["partition"]].append((r["offset"], record[2]))
    expected = {}
    for partition, records in partitions.items():
        for i in range(0, len(records), 100):
            batch = records[i : i + 100]
            expected[partition, i // 100] = (batch[0][0], batch[-1][0], len(batch), pytest.approx(sum(s for _, s in batch) / len(batch), nan_ok=True))
    found = streams.apply_to_stream_batches(spark, odd).collect()
    assert {(r.partition, r.batch_id): (r.first_offset, r.last_offset, r.record_count, r.mean_value) for r in found} == expected
    assert len(found) == len(expected)


def test_empty_logs(spark, odd, tmp_path):
    for table in ("telemetry_feed", "shop_feed", "schema_registry"):
        rows = spark.read.parquet(f"{odd}/{table}.parquet")
        rows.where(F.lit(table == "schema_registry")).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (streams.count_batches_stream, streams.apply_to_stream_batches, streams.order_totals_late_window):
        assert job(spark, str(tmp_path)).collect() == []
