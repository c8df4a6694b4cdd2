"""Shop-order messages: decode JSON, CSV and Avro values, encode them back, and total them.

All decode and aggregate steps are built-in column expressions (no Python on executors)
except the Avro codec, which runs as an Arrow UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemflow.functions.avro import from_avro, to_avro
from telemflow.functions.json_records import as_written, json_object, untyped
from telemflow.schemas import ORDER_DDL, ORDER_FIELDS, ORDER_NAMES, ORDER_TEXT_DDL
from telemflow.sources.topics import value_text

ORDER_KEYS = ["order_country_name", "order_city_name"]

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# CSV lines carry no quoting: a quote character never opens a quoted field.
CSV_LINE_OPTIONS = {"sep": ",", "quote": "\u0000", "escape": "\u0000", "mode": "PERMISSIVE"}

# Written CSV quotes fields that need it, doubles inner quotes and keeps spaces.
CSV_WRITE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _envelope_cols() -> list[Column]:
    return [F.col("topic"), F.col("partition"), F.col("offset")]


def decode_json_orders(msgs: DataFrame) -> DataFrame:
    """JSON order values to the eight order fields as text, beside the broker timestamp.

    Numbers keep Spark's JSON text form (``1.50`` reads as ``"1.5"``); a value that is not
    a JSON object keeps its row with all fields null.
    """
    parsed = json_object(value_text(), ORDER_TEXT_DDL)
    return msgs.select(*_envelope_cols(), parsed.alias("o"), "timestamp").select(
        "topic", "partition", "offset", *[F.col(f"o.{n}").alias(n) for n in ORDER_NAMES], "timestamp"
    )


def decode_csv_orders(msgs: DataFrame) -> DataFrame:
    """Unquoted CSV order lines to typed columns beside the broker timestamp.

    Empty or ill-typed fields are null, missing trailing fields are null and fields past
    the eighth are dropped. An amount is a decimal number; forms that only programming
    languages know, such as ``2.5d``, don't fit.
    """
    parsed = F.from_csv(value_text(), ORDER_TEXT_DDL, CSV_LINE_OPTIONS)
    typed = F.from_csv(value_text(), ORDER_DDL, CSV_LINE_OPTIONS)
    is_number = F.coalesce(F.trim(parsed["order_amount"]).rlike(DECIMAL_NUMBER), F.lit(False))
    parsed = typed.withField("order_amount", F.when(is_number, typed["order_amount"]))
    return msgs.select(*_envelope_cols(), parsed.alias("o"), "timestamp").select(
        "topic", "partition", "offset", *[F.col(f"o.{n}").alias(n) for n in ORDER_NAMES], "timestamp"
    )


def decode_avro_orders(msgs: DataFrame, order_schema: str, mode: str = "FAILFAST") -> DataFrame:
    """Bare Avro order records to typed columns beside the broker timestamp.

    In FAILFAST mode a value that does not decode to exactly its bytes fails the job.
    """
    decoded = from_avro(F.col("value"), order_schema, mode=mode)
    return msgs.select(*_envelope_cols(), decoded.alias("o"), "timestamp").select(
        "topic", "partition", "offset", *[F.col(f"o.{n}").alias(n) for n in ORDER_NAMES], "timestamp"
    )


def clean_order(order: Column, text_as_numbers: bool = True) -> Column:
    """A typed order from a struct of text or untyped JSON fields; what doesn't fit is null.

    Ids are 32-bit integers written as such, amounts decimal numbers. Both may be text.
    """
    fields = []
    for name, kind in ORDER_FIELDS:
        text = as_written(order[name], "string") if text_as_numbers else order[name]
        if kind == "string":
            fields.append(text.alias(name))
            continue
        number = F.when(text.rlike(WHOLE_NUMBER if kind == "int" else DECIMAL_NUMBER), text.try_cast(kind))
        if text_as_numbers:
            number = F.coalesce(number, as_written(order[name], kind))
        fields.append(F.when(~F.isnan(number), number).alias(name) if kind == "double" else number.alias(name))
    return F.struct(*fields)


def clean_orders(msgs: DataFrame, order_schema: str, formats: dict[str, str]) -> DataFrame:
    """Orders of several topics in one typed table: the message id, ``timestamp`` and the
    eight fields. ``formats`` gives each topic's format: json, csv or avro."""
    readers = {
        "json": lambda value: clean_order(json_object(value_text(value), untyped(ORDER_NAMES))),
        "csv": lambda value: clean_order(F.from_csv(value_text(value), ORDER_TEXT_DDL, CSV_LINE_OPTIONS), text_as_numbers=False),
        "avro": lambda value: from_avro(value, order_schema),
    }
    parts = []
    for topic, kind in formats.items():
        orders = msgs.where(F.col("topic") == topic).select(*_envelope_cols(), "timestamp", readers[kind](F.col("value")).alias("o"))
        parts.append(orders.select("topic", "partition", "offset", "timestamp", *[F.col(f"o.{n}").alias(n) for n in ORDER_NAMES]))
    return reduce(DataFrame.unionByName, parts)


def latest_orders(orders: DataFrame) -> DataFrame:
    """The newest message of each ``order_id`` with all its fields, and ``message_count``.

    Newest is the latest timestamp, then topic, partition and offset. Orders without an id
    are set aside. One struct is compared for each message, so that fields never mix and
    each task sends one row for each order.
    """
    age = F.struct("timestamp", "topic", "partition", "offset")
    fields = [n for n in ORDER_NAMES if n != "order_id"]
    newest = F.max_by(F.struct(*fields, "topic", "timestamp"), age).alias("o")
    found = orders.where("order_id is not null").groupBy("order_id").agg(newest, F.count(F.lit(1)).alias("message_count"))
    return found.select("order_id", "o.*", "message_count")


def usable_amount(col: str = "order_amount", scale: int = 2) -> Column:
    """The amount as an exact decimal; text that is not a number gives null."""
    return F.col(col).try_cast(f"decimal(38,{scale})")


def order_totals(orders: DataFrame, amount_scale: int = 2) -> DataFrame:
    """Total order amount per country and city.

    Null names form their own group; amounts that are not numbers are skipped; a group
    without a usable amount has a null total. Amounts are summed as exact decimals, then
    given as double. Partial sums are combined on the map side, so a hot city costs one
    row per task in the shuffle.
    """
    return orders.groupBy(*ORDER_KEYS).agg(
        F.sum(usable_amount("order_amount", amount_scale)).cast("double").alias("total_order_amount")
    )


def order_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(n) for n in ORDER_NAMES])


def encode_orders_json(orders: DataFrame) -> DataFrame:
    """Each order as one JSON object in schema order; null fields are written as null."""
    return orders.select(
        "partition", "offset", F.to_json(order_struct(orders), {"ignoreNullFields": "false"}).alias("json")
    )


def encode_orders_csv(orders: DataFrame) -> DataFrame:
    """Each order as one CSV line in schema order: nulls empty, text quoted where needed."""
    return orders.select("partition", "offset", F.to_csv(order_struct(orders), CSV_WRITE_OPTIONS).alias("line"))


def typed_json_orders(msgs: DataFrame) -> DataFrame:
    """JSON order values read with their schema types; a field of another type is null: a
    number is no text, and text such as "NaN" is no number."""
    fields = [as_written(F.col(f"o.{name}"), kind).alias(name) for name, kind in ORDER_FIELDS]
    parsed = json_object(value_text(), untyped(ORDER_NAMES))
    return msgs.select(*_envelope_cols(), parsed.alias("o"), "timestamp").select(
        "topic", "partition", "offset", *fields, "timestamp"
    )


def encode_orders_avro(orders: DataFrame, order_schema: str) -> DataFrame:
    """Each order as one bare Avro record of ``order_schema``."""
    return orders.select("partition", "offset", to_avro(order_struct(orders), order_schema).alias("avro"))


def decode_transactions(msgs: DataFrame) -> DataFrame:
    """Card-transaction JSON to typed columns; the event time is read in UTC from
    ``yyyy-MM-dd HH-mm-ss`` text and is null in any other layout."""
    parsed = json_object(value_text(), "transaction_id string, transaction_card_type string, "
                         "transaction_amount variant, transaction_datetime string")
    event_time = F.try_to_timestamp(
        F.concat(F.col("t.transaction_datetime"), F.lit(" +0000")), F.lit("yyyy-MM-dd HH-mm-ss Z")
    )
    return msgs.select(*_envelope_cols(), parsed.alias("t"), "timestamp").select(
        "topic",
        "partition",
        "offset",
        F.col("t.transaction_id").alias("transaction_id"),
        F.col("t.transaction_card_type").alias("transaction_card_type"),
        as_written(F.col("t.transaction_amount"), "double").alias("transaction_amount"),
        event_time.alias("event_time"),
        "timestamp",
    )


def split_location(loc: Column) -> tuple[Column, Column]:
    """``city,country`` text to (city, country): city before the first comma, country
    between the first and second comma (null without a comma)."""
    parts = F.split(loc, ",", -1)
    return F.get(parts, 0), F.get(parts, 1)
