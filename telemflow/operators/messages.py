"""Generic message operators: payload text, readable descriptions, predicates and time text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemflow.sources.topics import value_text

# Order of a log in time: broker timestamp, then the message id.
LOG_TIME_ORDER = ["timestamp", "topic", "partition", "offset"]

JSON_INTEGER = r"^-?(0|[1-9][0-9]*)$"


def safe_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value_text(col))


def payload_as_text(msgs: DataFrame) -> DataFrame:
    """The payload as UTF-8 text (null when its bytes are not UTF-8) and a validity flag."""
    raw = value_text("value")
    return msgs.select(
        "topic",
        "offset",
        F.try_validate_utf8(raw).alias("value_text"),
        F.is_valid_utf8(raw).alias("is_utf8"),
        "timestamp",
    )


def describe_messages(msgs: DataFrame) -> DataFrame:
    """One readable line per message: topic, partition, offset, key and value."""
    line = F.format_string(
        "topic: %s, partition: %d, offset: %d, key: %s, value: %s",
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.coalesce(safe_text("key"), F.lit("null")),
        F.coalesce(safe_text("value"), F.lit("null")),
    )
    return msgs.select("topic", "partition", "offset", line.alias("line"))


def json_scalar_text(col: str | Column = "value") -> Column:
    """A JSON value as plain text: a JSON string without its quotes, other JSON as written."""
    return F.get_json_object(value_text(col), "$")


def is_json_integer(col: str | Column = "value") -> Column:
    return F.trim(value_text(col), F.lit(" \t\r\n")).rlike(JSON_INTEGER)


def multiple_of(n: int, col: str | Column = "value") -> Column:
    """Predicate: the JSON value is an integer divisible by ``n`` (0 included)."""
    as_int = F.trim(value_text(col), F.lit(" \t\r\n")).try_cast("decimal(38,0)")
    return is_json_integer(col) & (F.pmod(as_int, F.lit(n)) == 0)


def is_json_string_equal(text: str, col: str | Column = "value") -> Column:
    """Predicate: the value is the JSON string ``text``."""
    return F.trim(value_text(col), F.lit(" \t\r\n")).startswith('"') & (json_scalar_text(col) == F.lit(text))


def match_messages(msgs: DataFrame, predicate: Column, prefix: str = " Got the following message: ") -> DataFrame:
    """Messages whose value meets ``predicate``, with a result text for each."""
    value = json_scalar_text("value")
    return msgs.where(F.coalesce(predicate, F.lit(False))).select(
        "partition",
        "offset",
        safe_text("key").alias("key"),
        value.alias("value"),
        F.concat(F.lit(prefix), value).alias("result"),
    )


def first_match(msgs: DataFrame, predicate: Column) -> DataFrame:
    """The first message in log time order meeting ``predicate``, or no row.

    A distributed top-1: each task keeps its own first match, then one row per task meets.
    """
    hits = msgs.where(F.coalesce(predicate, F.lit(False)))
    return hits.orderBy(*LOG_TIME_ORDER).limit(1).select(
        "partition", "offset", safe_text("key").alias("key"), json_scalar_text("value").alias("value")
    )


def utc_text(ts: Column, pattern: str, session_tz: str) -> Column:
    """A timestamp as UTC wall-clock text, whatever the session time zone."""
    if session_tz.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC"):
        return F.date_format(ts, pattern)
    return F.date_format(F.to_utc_timestamp(ts, session_tz), pattern)


def format_event_time(msgs: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Broker timestamps as the two producer layouts; fractions of a second are dropped."""
    ts = F.col("timestamp")
    return msgs.select(
        "topic",
        "partition",
        "offset",
        utc_text(ts, "yyyy-MM-dd HH:mm:ss", session_tz).alias("order_style"),
        utc_text(ts, "yyyy-MM-dd HH-mm-ss", session_tz).alias("transaction_style"),
    )


def preview(df: DataFrame, rows: int = 10, truncate: bool = False):
    """Show a table or stream for a person to read.

    A table prints its schema and first ``rows`` rows. A stream starts a console query that
    prints each micro-batch; the running query is returned for the caller to stop.
    """
    df.printSchema()
    if df.isStreaming:
        return (
            df.writeStream.format("console")
            .option("truncate", str(truncate).lower())
            .option("numRows", str(rows))
            .outputMode("append")
            .start()
        )
    df.show(rows, truncate=truncate)
    return None
