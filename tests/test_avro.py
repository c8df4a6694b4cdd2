"""The Avro codec against known bytes, and decode(encode(x)) == x."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemflow.functions.avro import decode_batch, encode_batch, parse_record
from telemflow.schemas import ORDER_FIELDS, TAXI_RIDE_FIELDS, VEHICLE_TRACE_FIELDS, avro_record_json

TAXI = parse_record(avro_record_json("TaxiRide", TAXI_RIDE_FIELDS))
TRACE = parse_record(avro_record_json("VehicleTrace", VEHICLE_TRACE_FIELDS))
KEY = parse_record(avro_record_json("TimeKey", [("Time", "float")], nullable=True))
ORDER = parse_record(avro_record_json("Order", ORDER_FIELDS, nullable=True))
ARROW = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(), "string": pa.string()}


def encode(record, rows, prefix=b""):
    typ = pa.struct([(f.name, ARROW[f.kind]) for f in record.fields])
    return encode_batch(pa.array(rows, type=typ), record, prefix)


ORDER_ROW = dict(
    order_id=300, order_product_name="TV", order_card_type="Visa", order_amount=10.5, order_datetime=None,
    order_country_name="Italy", order_city_name="Rome", order_ecommerce_website_name=None,
)
GOLDEN = [
    (TAXI, dict(vendorId=1, passenger_count=1, trip_distance=1.5, payment_type=2, total_amount=9.3), "02020000c03f04cdcc1441"),
    (TRACE, dict(Time=1.0, Latitude=47.0, Longitude=15.5, Distance=12.25, Elevation=350.0),
     "0000803f00003c4200007841000044410000af43"),
    (KEY, dict(Time=1.0), "000000803f"),
    (KEY, dict(Time=None), "02"),
    (ORDER, ORDER_ROW, "00d8040004545600085669736100000000000000254002000a4974616c790008526f6d6502"),
]


@pytest.mark.parametrize("record,row,hexbytes", GOLDEN)
def test_golden_encode(record, row, hexbytes):
    assert encode(record, [row])[0].as_py().hex() == hexbytes


@pytest.mark.parametrize("record,row,hexbytes", GOLDEN)
def test_golden_decode(record, row, hexbytes):
    struct, ok = decode_batch(pa.array([bytes.fromhex(hexbytes)]), record)
    assert ok.tolist() == [True]
    got = struct.to_pylist()[0]
    for k, v in row.items():
        if isinstance(v, float):
            assert got[k] == pytest.approx(float(np.float32(v)) if record is not ORDER else v)
        else:
            assert got[k] == v


def test_framed_prefix():
    out = encode(TAXI, [dict(vendorId=1, passenger_count=1, trip_distance=1.5, payment_type=2, total_amount=9.3)],
                 b"\x00\x00\x00\x00\x07")
    assert out[0].as_py().hex() == "000000000702020000c03f04cdcc1441"


def test_decode_rejects_leftover_short_and_bad_branch():
    # deliberately corrupted records, made up for the test
    good = bytes.fromhex(GOLDEN[4][2])
    values = pa.array([good, good + b"\x00", good[:-1], b"", None, bytes.fromhex("04")], pa.binary())
    struct, ok = decode_batch(values, ORDER)
    assert ok.tolist() == [True, False, False, False, False, False]
    assert struct.to_pylist()[1:] == [None] * 5


def test_decode_rejects_out_of_range_int():
    # zigzag varint of 2**31 does not fit an Avro int
    too_big = bytes([0x80, 0x80, 0x80, 0x80, 0x10])
    struct, ok = decode_batch(pa.array([too_big]), parse_record(avro_record_json("I", [("x", "int")])))
    assert not ok[0]


def test_decode_rejects_invalid_utf8_string():
    raw = bytes([0x00, 0x02, 0xFF])  # branch 0, length 1, byte 0xff
    record = parse_record(avro_record_json("S", [("s", "string")], nullable=True))
    struct, ok = decode_batch(pa.array([raw]), record)
    assert not ok[0]


def test_unsupported_schema_is_rejected():
    with pytest.raises(ValueError):
        parse_record('{"type": "record", "name": "R", "fields": [{"name": "a", "type": {"type": "array", "items": "int"}}]}')


order_rows = st.fixed_dictionaries(
    {
        "order_id": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        "order_product_name": st.one_of(st.none(), st.text(max_size=40)),
        "order_card_type": st.one_of(st.none(), st.text(max_size=5)),
        "order_amount": st.one_of(st.none(), st.floats(allow_nan=False)),
        "order_datetime": st.one_of(st.none(), st.text(max_size=3)),
        "order_country_name": st.one_of(st.none(), st.text(max_size=10)),
        "order_city_name": st.one_of(st.none(), st.text(max_size=10)),
        "order_ecommerce_website_name": st.one_of(st.none(), st.text(max_size=10)),
    }
)


@settings(max_examples=60, deadline=None)
@given(st.lists(order_rows, max_size=30), st.integers(0, 5))
def test_round_trip_orders(rows, start):
    encoded = encode(ORDER, rows)
    struct, ok = decode_batch(encoded.slice(min(start, len(rows))), ORDER)
    assert ok.all()
    assert struct.to_pylist() == rows[min(start, len(rows)):]
