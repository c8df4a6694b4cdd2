"""Values of jobs that need no SQL to state: recounted in plain Python from the tables."""

import json
import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from telemflow.operators.messages import is_json_string_equal
from telemflow.plans import queries, streams
from telemflow.sources.topics import landed_log
from telemflow.streaming import jobs
from test_batches_and_hours import in_log_order
from test_log_scan import drive_cycle

AMBIENT = ["Time", "T_Amb", "Phi_Amb", "Road_Grad", "Veh_Spd", "Wind_Spd_Proj", "Solar_Rad", "DistanceChargeStation", "PowerConnector"]


def text_union(value):
    """Nine fields of a bare record, each text or null; None if the bytes are anything else."""
    at, out = 0, []
    try:
        for _ in AMBIENT:
            branch, at = value[at], at + 1
            if branch == 2:
                out.append(None)
                continue
            size, shift = 0, 0
            while True:
                size, at, shift = size | (value[at] & 0x7F) << shift, at + 1, shift + 7
                if not value[at - 1] & 0x80:
                    break
            size >>= 1
            if branch or at + size > len(value):
                return None
            out.append(value[at : at + size].decode())
            at += size
    except IndexError:
        return None
    return tuple(out) if at == len(value) else None


def test_ambient_archive(spark, odd):
    rows = {(r["partition"], r["offset"]): text_union(r["value"]) for r in in_log_order(odd, "telemetry_feed", "ambient-trace")}
    found = streams.ambient_archive_stream(spark, odd).collect()
    assert {(r.partition, r.offset): tuple(r[c] for c in AMBIENT) for r in found} == {k: v for k, v in rows.items() if v is not None}
    assert len(found) == sum(v is not None for v in rows.values()) > 0


def test_scheduled_run_publishes_the_whole_cache(spark, odd):
    expected = {}
    for r in in_log_order(odd, "telemetry_feed", "drive-cycle"):
        if r["value"][:5] == b"\0\0\0\0\2" and (record := drive_cycle(r["value"][5:])):
            expected[r["partition"], r["offset"]] = tuple(map(repr, record))
    found = streams.scheduled_ingest_run(spark, odd).collect()
    assert {(r.partition, r.offset): tuple(map(repr, (r.BaseTime, r.Distance, r.BaseSpeed))) for r in found} == expected
    assert len(found) == len(expected)


def test_the_first_marker_may_come_in_a_later_micro_batch(spark, odd, tmp_path):
    """Markers made up for the test: the one in the second file has the earliest timestamp."""
    [template] = in_log_order(odd, "shop_feed", "ingest-control")[:1]
    schema, marker = pq.read_schema(f"{odd}/shop_feed.parquet"), "ready now"
    os.makedirs(f"{tmp_path}/log")
    for i, (hours, text) in enumerate([(5, marker), (3, marker), (1, "other"), (4, marker)]):
        row = template | {"offset": i, "value": json.dumps(text).encode(), "timestamp": template["timestamp"] + timedelta(hours=hours)}
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{tmp_path}/log/{i}.parquet")
        os.utime(f"{tmp_path}/log/{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    log = landed_log(f"{tmp_path}/log", max_files_per_trigger=1)
    for text, expected in ((marker, [1]), ("never", [])):
        out, wanted = f"{tmp_path}/{text}", is_json_string_equal(text)
        hit = jobs.await_message(spark, log, "ingest-control", wanted, out, f"{out}-checkpoint", timeout_s=60 if expected else 8)
        assert hit == bool(expected)
        assert [r.offset for r in jobs.first_hit(spark, out, wanted).collect()] == expected
