"""Stateful stream operators: distinct messages and count batches that survive restarts.

Spark rejects ``row_number`` on streams, so the counters of batches live in the state store of
``applyInPandasWithState``, keyed by log partition. Each micro-batch of a partition is
sorted by offset. The work of one call is bounded by the micro-batch size
(``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``), not by the log.

Numbers follow the offsets, so messages of a partition must arrive in offset order across
micro-batches, as a broker delivers them. A message that comes after a later one was
numbered fails the query; it is never dropped. Copies must be removed before.
"""

from __future__ import annotations

import io
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemflow.schemas import MESSAGE_ID


def _concat(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [p for p in pdfs if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def distinct_stream_messages(stream: DataFrame) -> DataFrame:
    """Each message of a stream once: re-landed copies and replays are dropped.

    The state holds the id of every message seen, spread over all tasks by offset, so a
    message is told from a copy however late it arrives and a busy partition has no task of
    its own. It grows with the log; keep it on disk (RocksDB, as ``build_session`` does).
    """
    return stream.dropDuplicates(MESSAGE_ID)


def _in_order(pdf: pd.DataFrame, order: str, last: int | None) -> pd.DataFrame:
    pdf = pdf.sort_values(order, kind="stable")
    if last is not None and len(pdf) and pdf[order].iloc[0] <= last:
        raise ValueError(f"{order} {pdf[order].iloc[0]} arrived after {last} had been numbered")
    return pdf


def stream_messages(spark, log, topics: list[str], columns: list[str] | None = None) -> DataFrame:
    """The messages of ``topics`` as a stream, each once, keeping ``columns`` (all when None).

    A broker delivers every offset once per checkpointed query, so a Kafka stream is used as
    it is, entirely inside the JVM. A landed folder can hold re-landed copies; those are
    dropped by :func:`distinct_stream_messages` after the columns are narrowed.
    """
    from telemflow.sources.topics import stream_log

    stream = stream_log(spark, log, topics)
    if columns is not None:
        ids = ["topic", "partition", "offset"]
        stream = stream.select(*ids, *[c for c in columns if c not in ids])
    if log.bootstrap_servers:
        return stream
    return distinct_stream_messages(stream)


def _to_ipc(pdf: pd.DataFrame, schema: pa.Schema) -> bytes:
    sink = io.BytesIO()
    table = pa.Table.from_pandas(pdf, schema=schema, preserve_index=False)
    with pa.ipc.new_stream(sink, schema) as w:
        w.write_table(table)
    return sink.getvalue()


def _from_ipc(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(io.BytesIO(data)).read_all().to_pandas()


def complete_batches(stream: DataFrame, group: list[str], n: int, order: str = "offset") -> DataFrame:
    """Cut each ``group`` into consecutive batches of ``n`` messages in ``order``.

    Adds ``seq`` and ``batch_id = seq div n`` and emits a batch only once all ``n`` of its
    messages have arrived. The short tail waits in checkpointed state (fewer than ``n``
    rows per group), so a restart neither loses nor repeats it.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = T.StructType(
        stream.schema.fields + [T.StructField("seq", T.LongType()), T.StructField("batch_id", T.LongType())]
    )
    state_schema = "next_seq long, last_order long, held binary"
    arrow_out = to_arrow_schema(out_schema)
    cols = stream.columns

    def _cut(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = _concat(pdfs)
        if state.exists:
            nxt, last, held = state.get
        else:
            nxt, last, held = 0, None, None
        if len(pdf):
            pdf = _in_order(pdf, order, last)
        if not len(pdf):
            return
        pdf = pdf[cols].copy()
        pdf["seq"] = np.arange(nxt, nxt + len(pdf), dtype=np.int64)
        pdf["batch_id"] = pdf["seq"] // n
        nxt = int(nxt + len(pdf))
        last = int(pdf[order].max())
        if held is not None:
            pdf = pd.concat([_from_ipc(held), pdf], ignore_index=True)
        done = pdf["batch_id"] < nxt // n
        tail = pdf[~done]
        state.update((nxt, last, _to_ipc(tail, arrow_out) if len(tail) else None))
        if done.any():
            yield pdf[done]

    return stream.groupBy(*group).applyInPandasWithState(
        _cut, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
