import math
import struct
from collections import defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from telemflow.operators import log_scan
from telemflow.plans import logs

WIDTHS = [1, 7, 1 << 20]


def rows_of(folder, table, *columns):
    return [tuple(r.values()) for r in pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()]


def plain_cycles(samples):
    """Cycles of {partition: {offset: (time, distance, speed)}}, sample by sample."""
    out = set()
    for partition, by_offset in samples.items():
        cycles = []
        for offset in sorted(by_offset):
            if not cycles or by_offset[offset][0] < by_offset[cycles[-1][-1]][0]:
                cycles.append([])
            cycles[-1].append(offset)
        for cycle in cycles:
            first, last = by_offset[cycle[0]], by_offset[cycle[-1]]
            mean = sum(by_offset[o][2] for o in cycle) / len(cycle)
            numbers = (last[0] - first[0], last[1] - first[1], mean)
            out.add((partition, cycle[0], cycle[-1], len(cycle), *(None if math.isnan(x) else round(x, 6) for x in numbers), cycle is not cycles[-1]))
    return out


def as_set(found):
    rounded = lambda x: None if math.isnan(x) else round(x, 6)
    return {(r.partition, r.first_offset, r.last_offset, r.sample_count, *map(rounded, (r.duration, r.distance, r.mean_speed)), r.is_complete) for r in found}


@pytest.mark.parametrize("width", WIDTHS)
def test_drive_cycles_equal_a_plain_scan(spark, odd, width):
    samples = defaultdict(dict)
    for topic, partition, offset, value in rows_of(odd, "telemetry_feed", "topic", "partition", "offset", "value"):
        # A framed drive-cycle record: 10 floats, then integers as varints between floats.
        if topic != "drive-cycle" or value[:5] != b"\0\0\0\0\2" or (record := drive_cycle(value[5:])) is None:
            continue
        samples[partition][offset] = record
    found = logs.drive_cycle_summary(spark, odd, width).collect()
    assert len(found) > 10 and as_set(found) == plain_cycles(samples)


def drive_cycle(body):
    """(BaseTime, Distance, BaseSpeed) of a record that ends with its bytes."""
    at, out = 0, []
    for kind in "ffffffffffiffffiffifi":
        if kind == "f":
            if at + 4 > len(body):
                return None
            out.append(struct.unpack_from("<f", body, at)[0])
            at += 4
        else:
            while at < len(body) and body[at] & 0x80:
                at += 1
            if at >= len(body):
                return None
            at += 1
            out.append(0)
    return (out[7], out[2], out[6]) if at == len(body) else None


@pytest.mark.parametrize("width", WIDTHS)
def test_cycles_across_buckets_and_nan(spark, width):
    """Times made up for the test; NaN neither starts a cycle nor is followed by one."""
    times = [5.0, 6.0, 6.0, 1.0, 2.0, float("nan"), 0.0, 9.0, 3.0, 2.0, 1.0, 4.0, 5.0]
    rows = [(0, 3 * i, t, float(i), 1.0) for i, t in enumerate(times)] + [(1, 5, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows + rows[:9], "partition int, offset bigint, BaseTime double, Distance double, BaseSpeed double")
    samples = defaultdict(dict)
    for partition, offset, *values in rows:
        samples[partition][offset] = values
    assert as_set(log_scan.drive_cycles(table, ["partition"], width).collect()) == plain_cycles(samples)


@pytest.mark.parametrize("width", WIDTHS)
def test_replay_positions_equal_a_lookup_by_time(spark, odd, width):
    expected = set()
    for table in logs.LOGS:
        partitions = defaultdict(dict)
        for topic, partition, offset, time in rows_of(odd, table, "topic", "partition", "offset", "timestamp"):
            partitions[topic, partition][offset] = (time if time.tzinfo else time.replace(tzinfo=timezone.utc)).date()
        for (topic, partition), days in partitions.items():
            starts = {day: min(o for o, d in days.items() if d >= day) for day in set(days.values())}
            for day, start in starts.items():
                end = min((s for d, s in starts.items() if d > day), default=math.inf)
                if held := [o for o in days if start <= o < end]:
                    expected.add((table, topic, partition, day, min(held), max(held), len(held)))
    found = [(r.log, r.topic, r.partition, r.day, r.start_offset, r.end_offset, r.message_count) for r in logs.replay_positions(spark, odd, width).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
