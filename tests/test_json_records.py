"""Strict JSON reading. All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from telemflow.operators.orders import decode_json_orders, decode_transactions, typed_json_orders
from telemflow.plans import queries

ORDER = '{"order_id": "5", "order_city_name": "A"}'
NO_OBJECTS = ["{'order_id': '5'}", ORDER + " trailing", ORDER + ORDER, ORDER + "," + ORDER, ORDER + "]", ORDER + "}", f"[{ORDER}]", "﻿" + ORDER, "null", "5", '"x"', "", "{", None]


def log(spark, values, topic="t"):
    rows = [(None if v is None else v.encode(), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.lit(0).cast("timestamp"))


def test_only_whole_objects_are_orders(spark):
    found = decode_json_orders(log(spark, [ORDER, f" {ORDER}\r\n", *NO_OBJECTS])).orderBy("offset").collect()
    assert [(r.order_id, r.order_city_name) for r in found] == [("5", "A")] * 2 + [(None, None)] * len(NO_OBJECTS)


def test_types_come_from_the_top_level(spark):
    cases = {
        '{"x": {"order_id": "5"}, "order_id": 5, "order_amount": 7}': (5, 7.0, None),
        '{"order_id": "5", "order_amount": "7", "order_city_name": 3}': (None, None, None),
        '{"order_id": 359.0, "order_amount": 1.5, "order_city_name": "3"}': (None, 1.5, "3"),
        '{"order_id": 3000000000, "order_amount": 1e2, "order_city_name": null}': (None, 100.0, None),
        '{"order_id": true, "order_amount": [1], "order_city_name": {"a": 1}}': (None, None, None),
        '{"order_id": 5} trailing': (None, None, None),
    }
    found = typed_json_orders(log(spark, cases)).orderBy("offset").collect()
    assert [(r.order_id, r.order_amount, r.order_city_name) for r in found] == list(cases.values())


def test_amounts_of_transactions_are_numbers(spark):
    amounts = {'"NaN"': None, '"5"': None, "5": 5.0, "-1.25": -1.25, "null": None, "true": None}
    values = [f'{{"transaction_id": "a", "transaction_amount": {a}}}' for a in amounts]
    found = decode_transactions(log(spark, [*values, values[2] + " x"])).orderBy("offset").collect()
    assert [r.transaction_amount for r in found] == [*amounts.values(), None]
    assert [r.transaction_id for r in found] == ["a"] * len(amounts) + [None]


@pytest.fixture(scope="module")
def devices(spark, tmp_path_factory):
    """A landed log of device payloads, made up for the test."""
    values = ['{"BaseTime": "NaN", "Latitude": 1, "Distance": 50}', '{"BaseTime": 2.5, "Latitude": "1", "Distance": 50.0}', '{"BaseTime": 1} x', "{'BaseTime': 1}"]
    folder = str(tmp_path_factory.mktemp("devices"))
    rows = log(spark, values, "edge/drive-cycle").selectExpr("cast(null as binary) key", "value", "topic", "partition", "offset", "timestamp", "0 timestampType")
    rows.write.parquet(f"{folder}/device_payloads.parquet")
    return folder


def test_vehicle_traces_take_numbers_only(spark, devices):
    found = queries.project_vehicle_trace(spark, devices).orderBy("offset").collect()
    assert [(r.Time, r.Latitude, r.Distance) for r in found] == [(None, 1.0, 50.0), (2.5, None, 50.0), (None, None, None), (None, None, None)]


def test_ambient_traces_keep_text(spark, devices):
    found = queries.project_ambient_trace(spark, devices).orderBy("offset").collect()
    assert [(r.Time, r.Road_Grad, r.T_Amb) for r in found] == [("NaN", "50", None), ("2.5", "50.0", None), (None, None, None), (None, None, None)]
