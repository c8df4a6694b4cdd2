import json
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from telemflow.operators.orders import clean_orders, latest_orders
from telemflow.plans import logs
from telemflow.schemas import ORDER_FIELDS, ORDER_NAMES

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def whole(x):
    return int(x) if isinstance(x, str) and re.fullmatch("[+-]?[0-9]+", x) and -(2**31) <= int(x) < 2**31 else None


def amount(x):
    return float(x) if isinstance(x, str) and NUMBER.fullmatch(x) else None


def plain_json(value):
    try:
        found = json.loads(value.decode(), parse_constant=lambda x: None)
    except ValueError:
        return None
    if not isinstance(found, dict):
        return None
    order = {n: v if isinstance(v, str) else None for n, v in ((n, found.get(n)) for n in ORDER_NAMES)}
    number, paid = found.get("order_id"), found.get("order_amount")
    order["order_id"] = whole(str(number) if type(number) is int else number)
    order["order_amount"] = float(paid) if type(paid) in (int, float) else amount(paid)
    return order


def plain_csv(value):
    parts = [x or None for x in value.decode().split(",")] + [None] * 8
    order = dict(zip(ORDER_NAMES, parts, strict=False))
    return order | {"order_id": whole(order["order_id"]), "order_amount": amount(order["order_amount"])}


def plain_avro(value):
    at, order = 0, {}

    def varint():
        nonlocal at
        shift = out = 0
        while True:
            out |= (value[at] & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if not value[at - 1] & 0x80:
                return (out >> 1) ^ -(out & 1)

    for name, kind in ORDER_FIELDS:
        order[name] = None
        if varint() == 0:
            if kind == "int":
                order[name] = varint()
                continue
            size = 8 if kind == "double" else varint()
            order[name] = struct.unpack("<d", value[at : at + 8])[0] if kind == "double" else value[at : at + size].decode()
            at += size
    return order


def test_latest_orders_equal_a_plain_scan(spark, odd):
    readers = {"orders-json": plain_json, "orders-csv": plain_csv, "orders-avro": plain_avro}
    seen = defaultdict(dict)
    for row in pq.read_table(f"{odd}/shop_feed.parquet").to_pylist():
        order = readers[row["topic"]](row["value"]) if row["topic"] in readers else None
        if order and order["order_id"] is not None:
            seen[order["order_id"]][row["timestamp"], row["topic"], row["partition"], row["offset"]] = order
    expected = {}
    for order_id, sent in seen.items():
        time, topic, *_ = newest = max(sent)
        expected[order_id] = (*(sent[newest][n] for n in ORDER_NAMES), topic, time.replace(tzinfo=None), len(sent))
    found = logs.latest_orders(spark, odd).collect()
    assert {r.order_id: tuple(r) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_fields_never_mix_and_text_may_hold_numbers(spark):
    """Orders made up for the test."""
    values = [
        ("orders-json", 0, '{"order_id": "7", "order_amount": "137.10", "order_city_name": 5}'),
        ("orders-csv", 1, "7,,card,x,,,,,surplus"),
        ("orders-json", 1, '{"order_id": 359.0, "order_city_name": "A"}'),
        ("orders-csv", 2, "8,a"),
        ("orders-json", 2, '{"order_id": 8, "order_amount": NaN} x'),
    ]
    rows = [(t, 0, i, at, v.encode()) for i, (t, at, v) in enumerate(values)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset bigint, at int, value binary")
    log = log.withColumn("timestamp", F.timestamp_seconds("at"))
    orders = clean_orders(log, "", {"orders-json": "json", "orders-csv": "csv"})
    found = {r.order_id: r for r in latest_orders(orders).collect()}
    assert set(found) == {7, 8}
    assert (found[7].order_card_type, found[7].order_amount, found[7].message_count) == ("card", None, 2)
    assert (found[8].order_product_name, found[8].topic) == ("a", "orders-csv")
    assert orders.where("offset = 0").first().order_amount == 137.1


def test_ride_events(spark, odd):
    expected = Counter()
    for r in pq.read_table(f"{odd}/taxi_trips.parquet").to_pylist():
        for event, zone, at in (("pickup", "PU", "pickup"), ("dropoff", "DO", "dropoff")):
            time = r[f"tpep_{at}_datetime"].strftime("%Y-%m-%d %H:%M:%S")
            expected["taxi-events", str(r["VendorID"]), f'{{"event":"{event}","zone":{r[f"{zone}LocationID"]},"time":"{time}"}}'] += 1
    assert Counter(tuple(r) for r in logs.produce_from_function(spark, odd).collect()) == expected
