"""Values just outside of what a format allows. All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from telemflow.operators.messages import is_json_integer
from telemflow.operators.orders import decode_csv_orders, order_totals, typed_json_orders
from telemflow.operators.text import text_lines


def payloads(spark, values):
    rows = [(v.encode(), "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint").withColumn("timestamp", F.lit(None).cast("timestamp"))


def test_typed_orders_keep_fields_of_their_type_only(spark):
    values = ['{"order_id": 1, "order_product_name": 5, "order_amount": "NaN", "order_city_name": "A"}']
    row = typed_json_orders(payloads(spark, values)).first()
    assert (row.order_id, row.order_product_name, row.order_amount, row.order_city_name) == (1, None, None, "A")


@pytest.mark.parametrize(("text", "amount"), [("2.5", 2.5), ("-1e2", -100.0), ("2.5d", None), ("x", None), ("", None)])
def test_csv_amounts(spark, text, amount):
    assert decode_csv_orders(payloads(spark, [f"1,p,c,{text},d,e,f,g"])).first().order_amount == amount


def test_large_amounts_count(spark):
    rows = spark.createDataFrame([(2e16, "a", "b"), (1.0, "a", "b")], "order_amount double, order_country_name string, order_city_name string")
    assert order_totals(rows).first().total_order_amount == 2e16 + 1


def test_one_carriage_return_ends_a_line(spark):
    docs = spark.createDataFrame([("a\r\r\nb\r \nc\r",)], "text string")
    assert [x.line for x in text_lines(docs).orderBy("line_no").collect()] == ["a\r", "b\r ", "c"]


def test_white_space_around_a_json_integer(spark):
    found = payloads(spark, ["\t10\r\n", "1 0"]).select(is_json_integer().alias("x")).collect()
    assert [x.x for x in found] == [True, False]
