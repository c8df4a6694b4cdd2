"""Avro binary encoding of flat records, as column functions.

Spark's own ``from_avro``/``to_avro`` live in the optional ``spark-avro`` package, which
does not check that a record uses exactly its bytes and is not always installed. These
column functions run as Arrow UDFs instead: each Arrow batch is decoded or encoded with
numpy on the executors, all rows of a field at once, so no Python code runs per row.

Supported schemas are flat records whose fields are ``int``, ``long``, ``float``,
``double``, ``string``, ``boolean`` or a two-branch union of one of these with ``null``
(either order). Any other schema is rejected before a job starts.

Decoding follows the Avro specification: ints and longs are zigzag varints, floats and
doubles little-endian IEEE 754, strings a varint length then UTF-8 bytes, a union a varint
branch index then the branch value. A record decodes only if it uses exactly its bytes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PRIMITIVES = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str  # one of _PRIMITIVES
    null_branch: int | None  # branch index of "null" in a union; None when required


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    @property
    def spark_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, _PRIMITIVES[f.kind], True) for f in self.fields])


def parse_record(schema_json: str) -> AvroRecord:
    """Read a flat Avro record schema; raise ValueError for anything else."""
    doc = json.loads(schema_json) if isinstance(schema_json, str) else schema_json
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("only Avro records are supported")
    fields = []
    for f in doc.get("fields", []):
        typ = f["type"]
        if isinstance(typ, str):
            if typ not in _PRIMITIVES:
                raise ValueError(f"unsupported Avro type {typ!r} in field {f['name']!r}")
            fields.append(AvroField(f["name"], typ, None))
        elif isinstance(typ, list) and len(typ) == 2 and "null" in typ:
            other = typ[1 - typ.index("null")]
            if not isinstance(other, str) or other not in _PRIMITIVES:
                raise ValueError(f"unsupported union {typ!r} in field {f['name']!r}")
            fields.append(AvroField(f["name"], other, typ.index("null")))
        else:
            raise ValueError(f"unsupported Avro type {typ!r} in field {f['name']!r}")
    return AvroRecord(doc.get("name", "record"), tuple(fields))


# ---------------------------------------------------------------------------
# Decoding: one pass per field over all rows of an Arrow batch.


class _Cursor:
    """Read positions of every row of a binary array, advanced field by field."""

    def __init__(self, values: pa.Array):
        if pa.types.is_large_binary(values.type):
            off_type = np.int64
        else:
            values = values.cast(pa.binary())
            off_type = np.int32
        n = len(values)
        bufs = values.buffers()
        offsets = np.frombuffer(bufs[1], dtype=off_type)[values.offset : values.offset + n + 1].astype(np.int64)
        data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
        # Padding lets reads run past the last row; such reads fail the end check.
        self.data = np.concatenate([data, np.zeros(16, np.uint8)])
        self.pos = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        self.n = n

    def byte(self, at: np.ndarray) -> np.ndarray:
        return self.data[np.minimum(at, len(self.data) - 1)]

    def varint(self, active: np.ndarray, max_bytes: int) -> np.ndarray:
        """Zigzag varints at the cursor of ``active`` rows (0 elsewhere); advances them."""
        acc = np.zeros(self.n, dtype=np.uint64)
        cont = active.copy()
        used = np.zeros(self.n, dtype=np.int64)
        for k in range(max_bytes):
            if not cont.any():
                break
            b = self.byte(self.pos + k).astype(np.uint64)
            acc = np.where(cont, acc | ((b & np.uint64(0x7F)) << np.uint64(7 * k)), acc)
            used += cont
            cont = cont & ((b & np.uint64(0x80)) != 0)
        self.ok &= ~cont  # longer than allowed
        self.pos += used
        value = (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)
        return np.where(active, value, 0)

    def fixed(self, active: np.ndarray, width: int, dtype: str) -> np.ndarray:
        idx = self.pos[:, None] + np.arange(width)
        raw = self.byte(idx).astype(np.uint8)
        out = np.ascontiguousarray(raw).view(dtype).reshape(self.n)
        self.pos += np.where(active, width, 0)
        return out

    def check(self) -> None:
        self.ok &= self.pos <= self.end


def _bitmap(valid: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(valid.astype(np.uint8), bitorder="little"))


def _strings(cur: _Cursor, starts: np.ndarray, lengths: np.ndarray, valid: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Gather string slices into an Arrow string array; rows with bad UTF-8 become invalid."""
    lens = np.where(valid, lengths, 0)
    offsets = np.zeros(cur.n + 1, dtype=np.int64)
    np.cumsum(lens, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(starts - offsets[:-1], lens) + np.arange(total)
        chars = cur.data[idx]
    else:
        chars = np.zeros(0, np.uint8)
    arr = pa.Array.from_buffers(
        pa.large_string(), cur.n, [_bitmap(valid), pa.py_buffer(offsets), pa.py_buffer(chars)]
    )
    good_utf8 = np.ones(cur.n, dtype=bool)
    try:
        arr.validate(full=True)
    except pa.ArrowInvalid:
        # Rare: find the offending rows one by one.
        for i in np.flatnonzero(valid):
            try:
                bytes(chars[offsets[i] : offsets[i + 1]]).decode("utf-8")
            except UnicodeDecodeError:
                good_utf8[i] = False
        valid = valid & good_utf8
        arr = pa.Array.from_buffers(
            pa.large_string(), cur.n, [_bitmap(valid), pa.py_buffer(offsets), pa.py_buffer(chars)]
        )
    return arr.cast(pa.string()), good_utf8


_NUMPY_KIND = {"int": np.int32, "long": np.int64, "float": np.float32, "double": np.float64, "boolean": np.bool_}
_ARROW_KIND = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(), "boolean": pa.bool_()}


def decode_batch(values: pa.Array, record: AvroRecord, skip: int | np.ndarray = 0) -> tuple[pa.StructArray, np.ndarray]:
    """Decode every row of ``values`` (after ``skip`` bytes) as one ``record``.

    Returns the decoded struct array (null where a row does not decode to exactly its
    bytes) and the boolean array of rows that decoded.
    """
    cur = _Cursor(values)
    cur.pos += skip
    cur.check()
    columns: list[tuple[AvroField, str, object]] = []
    for f in record.fields:
        present = cur.ok.copy()
        if f.null_branch is not None:
            branch = cur.varint(cur.ok, 10)
            cur.ok &= (branch == 0) | (branch == 1)
            present = cur.ok & (branch != f.null_branch)
        if f.kind in ("int", "long"):
            v = cur.varint(present, 5 if f.kind == "int" else 10)
            if f.kind == "int":
                cur.ok &= ~present | ((v >= -(2**31)) & (v < 2**31))
            columns.append((f, "num", (v, present)))
        elif f.kind == "float":
            columns.append((f, "num", (cur.fixed(present, 4, "<f4"), present)))
        elif f.kind == "double":
            columns.append((f, "num", (cur.fixed(present, 8, "<f8"), present)))
        elif f.kind == "boolean":
            b = cur.fixed(present, 1, "u1")
            cur.ok &= ~present | (b <= 1)
            columns.append((f, "num", (b.astype(bool), present)))
        else:  # string
            length = cur.varint(present, 10)
            cur.ok &= length >= 0
            length = np.where(present & (length >= 0), length, 0)
            starts = cur.pos.copy()
            cur.pos += length
            columns.append((f, "str", (starts, length, present)))
        cur.check()
    ok = cur.ok & (cur.pos == cur.end)
    arrays = []
    for f, how, payload in columns:
        if how == "str":
            starts, length, present = payload
            arr, good = _strings(cur, starts, length, present & ok)
            if not good.all():
                ok = ok & good
            arrays.append(arr)
        else:
            v, present = payload
            arrays.append(pa.array(v.astype(_NUMPY_KIND[f.kind]), type=_ARROW_KIND[f.kind], mask=~(present & ok)))
    struct = pa.StructArray.from_arrays(arrays, names=[f.name for f in record.fields], mask=pa.array(~ok))
    return struct, ok


# ---------------------------------------------------------------------------
# Encoding: per-row sizes first, then each field scattered into one buffer.


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << 1) ^ (v >> 63)).astype(np.uint64)


def _varint_len(u: np.ndarray) -> np.ndarray:
    n = np.ones(len(u), dtype=np.int64)
    x = u >> np.uint64(7)
    while x.any():
        n += x != 0
        x = x >> np.uint64(7)
    return n


def _put_varint(out: np.ndarray, at: np.ndarray, u: np.ndarray, active: np.ndarray) -> None:
    x = u.copy()
    k = 0
    cont = active.copy()
    while cont.any():
        nxt = x >> np.uint64(7)
        more = nxt != 0
        byte = (x & np.uint64(0x7F)) | np.where(more, np.uint64(0x80), np.uint64(0))
        out[(at + k)[cont]] = byte[cont].astype(np.uint8)
        x = nxt
        cont = cont & more
        k += 1


def encode_batch(rows: pa.StructArray, record: AvroRecord, prefix: bytes = b"") -> pa.Array:
    """Encode each row of ``rows`` as one ``record``, after a fixed ``prefix``.

    A row whose required field is null, or that is itself null, gives a null value.
    """
    n = len(rows)
    row_ok = ~np.asarray(rows.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    sizes = np.full(n, len(prefix), dtype=np.int64)
    plan = []
    children = dict(zip([f.name for f in rows.type], rows.flatten()))
    for f in record.fields:
        col = children[f.name]
        present = ~np.asarray(col.is_null().to_numpy(zero_copy_only=False), dtype=bool)
        if f.null_branch is None:
            row_ok &= present
        else:
            sizes += 1  # branch index 0 or 1 is one byte
        if f.kind in ("int", "long"):
            u = _zigzag(np.asarray(col.fill_null(0).to_numpy(zero_copy_only=False)))
            size = _varint_len(u)
            plan.append((f, present, u, None))
        elif f.kind in ("float", "double"):
            dt = "<f4" if f.kind == "float" else "<f8"
            v = np.asarray(col.fill_null(0).to_numpy(zero_copy_only=False)).astype(dt)
            size = np.full(n, 4 if f.kind == "float" else 8)
            plan.append((f, present, v, None))
        elif f.kind == "boolean":
            v = np.asarray(col.fill_null(False).to_numpy(zero_copy_only=False)).astype(np.uint8)
            size = np.ones(n, dtype=np.int64)
            plan.append((f, present, v, None))
        else:
            s = col.cast(pa.large_string())
            bufs = s.buffers()
            offs = np.frombuffer(bufs[1], dtype=np.int64)[s.offset : s.offset + n + 1]
            chars = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
            lens = np.where(present, offs[1:] - offs[:-1], 0)
            u = _zigzag(lens)
            size = _varint_len(u) + lens
            plan.append((f, present, u, (offs[:-1], lens, chars)))
        sizes += np.where(present, size, 0)
    sizes = np.where(row_ok, sizes, 0)
    out_offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=out_offsets[1:])
    out = np.zeros(int(out_offsets[-1]), dtype=np.uint8)
    pos = out_offsets[:-1].copy()
    if prefix:
        p = np.frombuffer(prefix, dtype=np.uint8)
        idx = (pos[row_ok][:, None] + np.arange(len(p))).ravel()
        out[idx] = np.tile(p, int(row_ok.sum()))
        pos += np.where(row_ok, len(p), 0)
    for f, present, v, extra in plan:
        act = present & row_ok
        if f.null_branch is not None:
            branch = np.where(present, 0 if f.null_branch == 1 else 1, f.null_branch)
            out[pos[row_ok]] = (branch[row_ok] * 2).astype(np.uint8)  # zigzag of 0 or 1
            pos += row_ok
        if f.kind in ("int", "long"):
            _put_varint(out, pos, v, act)
            pos += np.where(act, _varint_len(v), 0)
        elif f.kind in ("float", "double", "boolean"):
            width = v.dtype.itemsize
            raw = np.ascontiguousarray(v).view(np.uint8).reshape(n, width)
            idx = pos[act][:, None] + np.arange(width)
            out[idx.ravel()] = raw[act].ravel()
            pos += np.where(act, width, 0)
        else:
            starts, lens, chars = extra
            _put_varint(out, pos, v, act)
            pos += np.where(act, _varint_len(v), 0)
            ln = np.where(act, lens, 0)
            total = int(ln.sum())
            if total:
                src = np.repeat(starts - np.concatenate([[0], np.cumsum(ln)[:-1]]), ln) + np.arange(total)
                dst = np.repeat(pos - np.concatenate([[0], np.cumsum(ln)[:-1]]), ln) + np.arange(total)
                out[dst] = chars[src]
            pos += ln
    return pa.Array.from_buffers(
        pa.large_binary(), n, [_bitmap(row_ok), pa.py_buffer(out_offsets), pa.py_buffer(out)]
    ).cast(pa.binary())


# ---------------------------------------------------------------------------
# Column functions.


def _once(fn, return_type):
    """An Arrow UDF that the optimizer evaluates once per row: marked non-deterministic so
    a filter on its result is not pushed below it, which would run the codec twice."""
    return F.arrow_udf(fn, return_type).asNondeterministic()


def _frame_prefix(schema_id: int | None) -> bytes:
    return b"" if schema_id is None else b"\x00" + int(schema_id).to_bytes(4, "big")


def from_avro(data: Column | str, schema_json: str, mode: str = "PERMISSIVE", skip: int = 0) -> Column:
    """Decode each binary value (after ``skip`` bytes) as one Avro record.

    Returns a struct column. In PERMISSIVE mode a value that does not decode to exactly its
    bytes gives null; in FAILFAST mode it fails the job.
    """
    record = parse_record(schema_json)
    failfast = mode.upper() == "FAILFAST"
    col = F.col(data) if isinstance(data, str) else data

    def _decode(values: pa.Array) -> pa.Array:
        struct, ok = decode_batch(values, record, skip)
        if failfast:
            bad = ~ok & ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
            if bad.any():
                raise ValueError(f"{int(bad.sum())} malformed Avro records of schema {record.name}")
        return struct

    return _once(_decode, record.spark_type)(col)


def avro_fits(data: Column | str, schema_json: str, skip: int = 0) -> Column:
    """True when the value (after ``skip`` bytes) decodes to exactly its bytes; null for null."""
    record = parse_record(schema_json)
    col = F.col(data) if isinstance(data, str) else data

    def _fits(values: pa.Array) -> pa.Array:
        _, ok = decode_batch(values, record, skip)
        return pa.array(ok, mask=np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool))

    return _once(_fits, T.BooleanType())(col)


def to_avro(data: Column, schema_json: str, schema_id: int | None = None) -> Column:
    """Encode a struct column as Avro records; with ``schema_id``, add the registry frame
    (byte 0, then the id as 4 big-endian bytes). A row missing a required field gives null."""
    record = parse_record(schema_json)
    prefix = _frame_prefix(schema_id)

    def _encode(rows: pa.Array) -> pa.Array:
        return encode_batch(rows, record, prefix)

    return _once(_encode, T.BinaryType())(data)


def _frame_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Schema ids of registry-framed values and whether each value carries a frame."""
    cur = _Cursor(values)
    framed = cur.ok & (cur.end - cur.pos >= 5) & (cur.byte(cur.pos) == 0)
    raw = cur.byte(cur.pos[:, None] + np.arange(1, 5)).astype(np.uint8)
    ids = np.ascontiguousarray(raw).view(">i4").reshape(cur.n).astype(np.int64)
    return np.where(framed, ids, -1), framed


def from_framed_avro(data: Column | str, schemas: dict[int, str], fields: list[tuple[str, str]]) -> Column:
    """Decode registry-framed values, each by the writer schema its frame names.

    A frame is byte 0, the schema id as 4 big-endian bytes, then one Avro record of that
    schema. Returns ``struct<schema_id int, <fields>>``, where ``fields`` are picked by name
    from whichever schema decoded the row (null when that schema lacks them). The struct
    is null when the value has no frame, names an id outside ``schemas``, or does not decode
    to exactly its bytes. Each row is decoded once, by its own schema.
    """
    records = {int(i): parse_record(s) for i, s in schemas.items()}
    out_type = T.StructType(
        [T.StructField("schema_id", T.IntegerType())]
        + [T.StructField(n, _PRIMITIVES[t]) for n, t in fields]
    )
    arrow_types = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(),
                   "string": pa.string(), "boolean": pa.bool_()}
    names = ["schema_id"] + [n for n, _ in fields]
    col = F.col(data) if isinstance(data, str) else data

    def _decode(values: pa.Array) -> pa.Array:
        n = len(values)
        ids, framed = _frame_ids(values)
        parts: list[pa.Table] = []
        order: list[np.ndarray] = []
        done = np.zeros(n, dtype=bool)
        for sid, record in records.items():
            idx = np.flatnonzero(ids == sid)
            if not len(idx):
                continue
            struct, ok = decode_batch(values.take(pa.array(idx)), record, 5)
            by_name = dict(zip([f.name for f in record.fields], struct.flatten()))
            cols = [pa.array(np.full(len(idx), sid, dtype=np.int32), mask=~ok)]
            for name, typ in fields:
                arr = by_name.get(name)
                cols.append(arr.cast(arrow_types[typ]) if arr is not None else pa.nulls(len(idx), arrow_types[typ]))
            parts.append(pa.Table.from_arrays(cols, names=names))
            order.append(idx)
            done[idx] = True
        rest = np.flatnonzero(~done)
        if len(rest):
            parts.append(pa.Table.from_arrays(
                [pa.nulls(len(rest), pa.int32())] + [pa.nulls(len(rest), arrow_types[t]) for _, t in fields],
                names=names))
            order.append(rest)
        table = pa.concat_tables(parts) if parts else pa.Table.from_arrays(
            [pa.nulls(0, pa.int32())] + [pa.nulls(0, arrow_types[t]) for _, t in fields], names=names)
        perm = np.argsort(np.concatenate(order)) if order else np.zeros(0, np.int64)
        table = table.take(pa.array(perm))
        ok_rows = ~np.asarray(table.column("schema_id").is_null().to_numpy(zero_copy_only=False), dtype=bool)
        return pa.StructArray.from_arrays(
            [c.combine_chunks() for c in table.columns], names=names, mask=pa.array(~ok_rows))

    return _once(_decode, out_type)(col)
