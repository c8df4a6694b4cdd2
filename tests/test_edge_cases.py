"""Edge cases of the decoders, encoders, text and naming operators on small built rows."""

import datetime as dt
import struct
import zlib

from pyspark.sql import functions as F
from telemflow.operators import messages as msg_ops
from telemflow.operators import orders as order_ops
from telemflow.operators import text as text_ops
from telemflow.schemas import ENVELOPE, ORDER_FIELDS, ORDER_NAMES

TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def envelope(spark, values, topic="t", keys=None):
    keys = keys or [None] * len(values)
    rows = [
        (k.encode() if isinstance(k, str) else k, v.encode() if isinstance(v, str) else v, topic, 0, i, TS, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def test_tokens_keep_empty_tokens_and_places(spark):
    docs = spark.createDataFrame([(1, "a  b \r\n\nc")], "doc_id bigint, text string")
    lines = text_ops.text_lines(docs, keep=["doc_id"])
    toks = text_ops.tokens(lines, keep=["doc_id", "line_no"]).orderBy("line_no", "pos").collect()
    assert [(r.line_no, r.pos, r.token) for r in toks] == [
        (0, 0, "a"), (0, 1, ""), (0, 2, "b"), (0, 3, ""), (1, 0, ""), (2, 0, "c"),
    ]


def test_word_count_sums_to_token_count(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "b c"), (2, "b c")], "doc_id bigint, text string")
    counts = {r.word: r["count"] for r in text_ops.word_count(text_ops.text_lines(docs)).collect()}
    assert counts == {"a": 2, "b": 3, "c": 2}


def test_json_orders_not_an_object_keeps_row_with_nulls(spark):
    # made-up order payloads for the test, one deliberately not JSON
    msgs = envelope(spark, ["oops", '{"order_id": 1, "order_amount": 1.50, "order_city_name": "R\\u00f6m"}',
                            '{"order_amount": 12345678.90}'])
    rows = order_ops.decode_json_orders(msgs).orderBy("offset").collect()
    assert all(rows[0][n] is None for n in ORDER_NAMES)
    assert rows[1].order_id == "1" and rows[1].order_amount == "1.5" and rows[1].order_city_name == "Röm"
    assert rows[2].order_amount == "1.23456789E7"


def test_csv_orders_ill_typed_missing_and_extra_fields(spark):
    # made-up CSV lines for the test, deliberately malformed
    msgs = envelope(spark, ["x,b", "1,TV,Visa,2.5,d,IT,Rome,w,extra", '7,"q,Visa,,d'])
    rows = order_ops.decode_csv_orders(msgs).orderBy("offset").collect()
    assert (rows[0].order_id, rows[0].order_product_name, rows[0].order_amount) == (None, "b", None)
    assert rows[1].order_ecommerce_website_name == "w"
    assert (rows[2].order_product_name, rows[2].order_card_type, rows[2].order_amount) == ('"q', "Visa", None)


def test_order_totals_skip_unusable_amounts_and_keep_null_groups(spark):
    # made-up orders for the test
    df = spark.createDataFrame(
        [("A", "x", "1.5"), ("A", "x", "x"), ("A", "x", "137.10"), (None, None, None), (None, "y", "2")],
        "order_country_name string, order_city_name string, order_amount string",
    )
    got = {(r[0], r[1]): r[2] for r in order_ops.order_totals(df).collect()}
    assert got == {("A", "x"): 138.6, (None, None): None, (None, "y"): 2.0}


def test_encode_csv_quotes_only_where_needed(spark):
    df = spark.createDataFrame(
        [(1, "x,y", None, 1.5, "", 'say "hi"', " pad ", None)],
        ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS),
    ).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    line = order_ops.encode_orders_csv(df).first().line
    assert line == '1,"x,y",,1.5,"","say ""hi""", pad ,'


def test_encode_json_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, "Visa", 2.5, None, "IT", "Rome", None)], ", ".join(f"{n} {t}" for n, t in ORDER_FIELDS)
    ).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    text = order_ops.encode_orders_json(df).first().json
    assert text.startswith('{"order_id":1,"order_product_name":null,"order_card_type":"Visa","order_amount":2.5')


def test_match_and_first_match_on_counter_messages(spark):
    keys = [str(i) for i in range(20)]
    values = [str(i + 1) for i in range(20)]
    msgs = envelope(spark, values, keys=keys)
    first = msg_ops.first_match(msgs, msg_ops.multiple_of(5)).collect()
    assert [(r.key, r.value) for r in first] == [("4", "5")]
    hits = msg_ops.match_messages(msgs, msg_ops.multiple_of(5)).orderBy("offset").collect()
    assert [r.value for r in hits] == ["5", "10", "15", "20"]
    assert hits[0].result == " Got the following message: 5"


def test_non_integers_never_match(spark):
    msgs = envelope(spark, ['"5"', "5.0", "abc", "-10", " 0 "])
    got = [r.value for r in msg_ops.match_messages(msgs, msg_ops.multiple_of(5)).orderBy("offset").collect()]
    assert got == ["-10", "0"]


def test_payload_as_text_flags_invalid_utf8_and_keeps_bom(spark):
    # made-up payloads for the test: deliberately invalid UTF-8, and a byte-order mark
    msgs = envelope(spark, [b"\xff\xfe", "\ufeff{}".encode()])
    rows = msg_ops.payload_as_text(msgs).orderBy("offset").collect()
    assert (rows[0].value_text, rows[0].is_utf8) == (None, False)
    assert (rows[1].value_text, rows[1].is_utf8) == ("\ufeff{}", True)


def test_split_location(spark):
    df = spark.createDataFrame([("Rome,Italy",), ("a,b,c",), ("solo",), (None,)], "loc string")
    city, country = order_ops.split_location(F.col("loc"))
    got = [tuple(r) for r in df.select(city, country).collect()]
    assert got == [("Rome", "Italy"), ("a", "b"), ("solo", None), (None, None)]


def test_format_event_time_drops_fractions(spark):
    msgs = envelope(spark, ["x"]).withColumn("timestamp", F.lit(dt.datetime(2026, 3, 2, 12, 0, 59, 999999)))
    row = msg_ops.format_event_time(msgs, "UTC").first()
    assert (row.order_style, row.transaction_style) == ("2026-03-02 12:00:59", "2026-03-02 12-00-59")


def _png(width, height, pixels, color_type=2):
    raw = b"".join(b"\x00" + bytes(sum(pixels[y * width:(y + 1) * width], ())) for y in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_frame_helpers_read_and_write_registry_frames(spark):
    from telemflow.functions.framing import frame_body, frame_schema_id, has_frame, with_frame

    framed = bytes.fromhex("000000000702020000c03f04cdcc1441")
    df = spark.createDataFrame([(framed,), (b"\x01\x00\x00\x00\x07x",), (b"\x00\x00",), (None,)], "v binary")
    rows = df.select(has_frame("v").alias("f"), frame_schema_id("v").alias("id"), frame_body("v").alias("b")).collect()
    assert [(r.f, r.id) for r in rows] == [(True, 7), (False, None), (False, None), (None, None)]
    assert bytes(rows[0].b).hex() == "02020000c03f04cdcc1441"
    again = df.limit(1).select(with_frame(7, frame_body("v")).alias("w")).first().w
    assert bytes(again) == framed


def test_preview_prints_schema_and_rows(spark, capsys):
    from telemflow.operators.messages import preview

    assert preview(spark.createDataFrame([(1, "a")], "id int, name string")) is None
    out = capsys.readouterr().out
    assert "root" in out and "name" in out
