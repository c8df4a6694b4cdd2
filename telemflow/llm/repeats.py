"""Find windows (strings of a fixed length) that occur more than once in a corpus.

A ``Scheme`` says what a window is and gives each one a *name*: a 64-bit number that
depends on the window's content alone and that neighbouring windows mostly share. Equal
windows have equal names, so only windows whose name occurs twice can repeat. That makes
the search cheap in three steps:

1. names are counted over all documents; most are unique and end here;
2. documents that hold shared names are read again, and only the runs of windows under
   these names are sent on, dealt out by name;
3. windows are compared within their name, and what repeats returns to its document.

A task sends a name or a run at most twice for each block of texts. Further copies in the
block are known to repeat without being sent, so a passage held by a large part of the
corpus doesn't gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemflow.llm.blocks import Block, signed, text_blocks
from telemflow.llm.tables import written

ROWS_AT_ONCE = 30_000
LOW_BITS = (1 << 31) - 1  # enough of a name to find it among those of one document


class Runs:
    """Runs of consecutive windows under one name: ``rows`` of the block, ``starts`` (position
    of the first window in its text) and ``counts``."""

    def __init__(self, names: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray):
        self.names, self.rows, self.starts, self.counts = names, rows, starts, counts


class Scheme(Protocol):
    width: int
    earlier_only: bool  # a window repeats only if a document with a smaller id holds it

    def runs(self, block: Block) -> tuple[Runs, object]:
        """All windows of the block as runs, and what ``content`` needs."""

    def content(self, runs: Runs, state: object, at: int) -> bytes:
        """What identifies the windows of run ``at``."""

    def windows(self, contents: list[bytes], counts: np.ndarray) -> np.ndarray:
        """A hash of each window of the runs, in order."""


def runs_of(names: np.ndarray, valid: np.ndarray, firsts: np.ndarray, longest: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions into runs of valid neighbours with one name: first positions and lengths.

    ``firsts`` are positions where a run must begin. Long runs are cut, as periodic text can
    keep one name for a whole document.
    """
    change = np.ones(len(names), dtype=bool)
    change[1:] = (names[1:] != names[:-1]) | (valid[1:] != valid[:-1])
    change[firsts[firsts < len(names)]] = True
    at = np.flatnonzero(change)
    length = np.diff(np.append(at, len(names)))
    keep = valid[at] if len(at) else np.zeros(0, dtype=bool)
    at, length = at[keep], length[keep]
    if len(at) and length.max() > longest:
        parts = -(-length // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(at + length, parts)
        at = np.repeat(at, parts) + nth * longest
        length = np.minimum(ends - at, longest)
    return at, length


def with_row_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that tells rows with one id but other texts apart."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"), F.xxhash64("doc_id", "text").alias("row_key"))


def _to_count(runs: Runs, once_a_row: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which runs' names to count, and whether the name is known to be shared already (from
    its third time in the block on). ``once_a_row`` leaves out repeats within a text."""
    order = np.argsort(runs.names, kind="stable")
    if once_a_row and len(order):
        names, rows = runs.names[order], runs.rows[order]
        order = order[np.append(True, (names[1:] != names[:-1]) | (rows[1:] != rows[:-1]))]
    names, at = runs.names[order], np.arange(len(order))
    new = np.append(True, names[1:] != names[:-1])[: len(names)]
    return order, at - np.maximum.accumulate(np.where(new, at, 0)) > 1


def repeated_spans(docs: DataFrame, scheme: Scheme, job: str) -> DataFrame:
    """Spans covered by repeated windows: ``doc_id``, ``row_key``, ``spans`` (start, end in
    units of the scheme, not merged). ``docs`` comes from ``with_row_key``."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for block in text_blocks(batch.column("text")):
                runs, _ = scheme.runs(block)
                at, known = _to_count(runs, scheme.earlier_only)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(runs.names[at])), pa.array(keys[block.first + runs.rows[at]]), pa.array(known)],
                    names=["name", "row_key", "known"],
                )

    of_name = Window.partitionBy("name", F.when(F.col("known"), F.col("row_key")))
    shared = (
        docs.select("row_key", "text")
        .mapInArrow(names, "name bigint, row_key bigint, known boolean")
        .withColumn("times", F.count(F.lit(1)).over(of_name))
        .filter(F.col("known") | (F.col("times") > 1))
        .groupBy("row_key")
        .agg(F.collect_set(F.col("name").bitwiseAND(LOW_BITS).cast("int")).alias("names"))
    )
    shared = written(shared, f"{job}-names")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, lists = batch.column("row_key").to_numpy(), batch.column("doc_id").to_pylist(), batch.column("names")
            for block in text_blocks(batch.column("text")):
                runs, state = scheme.runs(block)
                yield _sent(scheme, runs, state, block, keys, ids, lists)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "name", ROWS_AT_ONCE):
            yield _compared(scheme, table)

    sent = (
        docs.join(shared, "row_key")
        .select("row_key", "doc_id", "text", "names")
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .mapInArrow(contents, "name bigint, row_key bigint, doc_id bigint, start int, count int, content binary")
    )
    spans = (
        sent.repartition(F.coalesce("name", "row_key"))
        .sortWithinPartitions("name")
        .mapInArrow(repeats, "row_key bigint, doc_id bigint, start int, end int")
        .groupBy("row_key", "doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return written(spans, f"{job}-spans")


def _sent(scheme: Scheme, runs: Runs, state: object, block: Block, keys: np.ndarray, ids: list, lists: pa.Array) -> pa.RecordBatch:
    """The runs under shared names. A run without a name is known to repeat as a whole."""
    part = lists.slice(block.first, len(block))
    row = np.repeat(np.arange(len(block)), np.diff(part.offsets.to_numpy()))
    wanted = part.flatten().to_numpy() | row << 32
    at = np.flatnonzero(np.isin(signed(runs.names) & LOW_BITS | runs.rows << 32, wanted))
    seen: dict[bytes, list] = {}
    names, contents = [], []
    for i, row, name in zip(at.tolist(), runs.rows[at].tolist(), signed(runs.names)[at].tolist(), strict=True):
        content = scheme.content(runs, state, i)
        before = seen.setdefault(content, [0, ids[block.first + row]])
        before[0] += 1
        known = ids[block.first + row] != before[1] if scheme.earlier_only else before[0] > 2
        names.append(None if known else name)
        contents.append(None if known else content)
    rows = block.first + runs.rows[at]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(names, pa.int64()),
            pa.array(keys[rows]),
            pa.array([ids[x] for x in rows.tolist()], pa.int64()),
            pa.array(runs.starts[at].astype(np.int32)),
            pa.array(runs.counts[at].astype(np.int32)),
            pa.array(contents, pa.binary()),
        ],
        names=["name", "row_key", "doc_id", "start", "count", "content"],
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Rows sorted by a key, in tables of about ``least`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_pandas().to_numpy()
        last = keys[-1]
        other = np.flatnonzero(keys != last) if last == last else np.zeros(0, int)
        cut = int(other[-1]) + 1 if len(other) else 0
        if last != last:  # rows without a key belong to no group
            cut = len(keys)
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        rows = len(table) - cut
    if rows:
        yield pa.Table.from_batches(held)


def _compared(scheme: Scheme, table: pa.Table) -> pa.RecordBatch:
    known = table.column("name").is_null().to_numpy()
    row_key, start, count = (table.column(x).to_numpy() for x in ("row_key", "start", "count"))
    ids = table.column("doc_id").combine_chunks()
    all_rows = [np.flatnonzero(known)]
    firsts, ends = [start[known]], [start[known] + count[known]]
    open_rows = np.flatnonzero(~known)
    if len(open_rows):
        part = table.take(pa.array(open_rows))
        name, counts = part.column("name").to_numpy(), count[open_rows].astype(np.int64)
        window = scheme.windows(part.column("content").to_pylist(), counts)
        run = np.repeat(np.arange(len(open_rows)), counts)
        order = np.lexsort((window, name[run]))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (window[order][1:] != window[order][:-1]) | (name[run][order][1:] != name[run][order][:-1])
        group = np.cumsum(new) - 1
        hit = np.empty(len(order), dtype=bool)
        if scheme.earlier_only:
            doc = ids.take(pa.array(open_rows)).fill_null(np.iinfo(np.int64).min).to_numpy()[run][order]
            hit[order] = doc > np.minimum.reduceat(doc, np.flatnonzero(new))[group]
        else:
            hit[order] = np.bincount(group)[group] > 1
        place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        edge = np.ones(len(run) + 1, dtype=bool)
        edge[1:-1] = (hit[1:] != hit[:-1]) | (place[1:] == 0)
        at = np.flatnonzero(edge)
        first, last = at[:-1][hit[at[:-1]]], at[1:][hit[at[:-1]]] - 1
        rows = open_rows[run[first]]
        all_rows.append(rows)
        firsts.append(start[rows] + place[first])
        ends.append(start[rows] + place[last] + 1)
    rows = np.concatenate(all_rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(row_key[rows]),
            ids.take(pa.array(rows)),
            pa.array(np.concatenate(firsts).astype(np.int32)),
            pa.array((np.concatenate(ends) + scheme.width - 1).astype(np.int32)),
        ],
        names=["row_key", "doc_id", "start", "end"],
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with its repeated spans (null where nothing repeats)."""
    found = spans.select(F.col("row_key").alias("found_key"), F.col("doc_id").alias("found_id"), "spans")
    return docs.join(found, (F.col("row_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select("doc_id", "text", "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Spans as disjoint stretches in order; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((x["start"], x["end"]) for x in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
