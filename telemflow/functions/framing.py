"""Registry frames on message keys and values, as column expressions.

A framed message is byte 0x00, the writer schema id as 4 big-endian bytes, then the Avro
body. A bare record may also start with 0x00, so the first byte alone cannot tell bare
from framed: callers say which topics are framed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_frame(col: Column | str) -> Column:
    """At least 5 bytes, the first of them 0x00 (null for a null value)."""
    c = _c(col)
    return (F.octet_length(c) >= 5) & (F.substring(c, 1, 1) == F.lit(b"\x00"))


def frame_schema_id(col: Column | str) -> Column:
    """The schema id of a framed value, as a signed 32-bit int; null without a frame."""
    c = _c(col)
    unsigned = F.conv(F.hex(F.substring(c, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(has_frame(c), signed.cast("int"))


def frame_body(col: Column | str) -> Column:
    """The bytes after the 5-byte frame."""
    return F.substring(_c(col), 6, 2**31 - 1)


def with_frame(schema_id: int, body: Column) -> Column:
    """Prefix ``body`` with the frame of ``schema_id``."""
    return F.concat(F.lit(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True)), body)
