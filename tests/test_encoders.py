"""Encoders over the real order feed: decoding what they write gives the values back."""

from pyspark.sql import functions as F

from telemflow.functions.avro import from_avro
from telemflow.plans import queries as Q
from telemflow.schemas import ORDER_DDL, ORDER_FIELDS, ORDER_NAMES, ORDER_VALUE_ID
from telemflow.sources.registry import load_registry


def _values(df, struct_col=None):
    cols = [F.col(f"{struct_col}.{n}") if struct_col else F.col(n) for n in ORDER_NAMES]
    return df.select("partition", "offset", *[c.alias(n) for c, n in zip(cols, ORDER_NAMES)])


def test_json_encoding_decodes_back(spark, odd):
    decoded = Q.decode_avro_orders(spark, odd)
    encoded = Q.encode_orders_json(spark, odd)
    back = _values(encoded.select("partition", "offset", F.from_json("json", ORDER_DDL).alias("o")), "o")
    assert back.exceptAll(_values(decoded)).count() == 0 and back.count() == decoded.count()
    # Null fields are written, never dropped.
    assert encoded.where(~F.col("json").contains('"order_datetime":')).count() == 0


def test_csv_encoding_decodes_back(spark, odd):
    decoded = Q.decode_avro_orders(spark, odd)
    encoded = Q.encode_orders_csv(spark, odd)
    options = {"quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}
    parsed = encoded.select("partition", "offset", F.from_csv("line", ORDER_DDL, options).alias("o"))
    # An empty text and a null are told apart only by the written form ("" versus nothing).
    back = _values(parsed, "o")
    blank_as_null = [
        F.when(F.col(n) == "", None).otherwise(F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in ORDER_FIELDS
    ]
    want = _values(decoded).select("partition", "offset", *blank_as_null)
    assert back.exceptAll(want).count() == 0 and back.count() == want.count()


def test_avro_encoding_decodes_back(spark, odd):
    schemas = load_registry(spark, odd)
    encoded = Q.encode_orders_avro(spark, odd)
    back = _values(encoded.select("partition", "offset", from_avro("avro", schemas[ORDER_VALUE_ID], "FAILFAST").alias("o")), "o")
    from telemflow.operators.orders import typed_json_orders
    from telemflow.sources.topics import messages, table_log

    typed = typed_json_orders(messages(spark, table_log(odd, "shop_feed"), ["orders-json"], ["value", "timestamp"]))
    assert back.exceptAll(_values(typed)).count() == 0 and back.count() == typed.count()
