"""Remove long word sequences that occur elsewhere in the corpus, by recompression.

Rounds replace runs of one symbol, then pairs of neighbouring symbols, by new symbols. A
symbol's name is a hash of what it replaces, so all tasks name equal runs and pairs alike
and no table of names has to be shared. Which pairs are joined depends on the two symbols
alone. Equal word sequences therefore get equal symbols, except near their ends, where a
symbol depends on words outside the sequence. Each symbol carries the stretch of words that
it depends on; where this lies within a window, the window can be found by the symbol.

Every window is named by the highest-level symbol that it determines (the smallest name
among these). Spark then finds the names that several windows share and compares the
windows under them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemflow.llm.blocks import Block, Words, mix, pair, window_names
from telemflow.llm.repeats import Runs, merged, repeated_spans, runs_of, with_row_key, with_spans

ROUNDS = 3
FAR = np.int64(1) << 40
PLACE = np.uint64((1 << 28) - 1)


class Symbols:
    """Symbols in text order. ``low`` and ``high`` bound the words each one depends on;
    ``row`` is its text."""

    def __init__(self, names: np.ndarray, low: np.ndarray, high: np.ndarray, row: np.ndarray):
        self.names, self.low, self.high, self.row = names, low, high, row

    def joined(self, starts: np.ndarray, names: np.ndarray) -> Symbols:
        """Join symbols into those that begin at ``starts``. Each result depends on its
        neighbours too, as they could have joined it; the end of a text lies in no window."""
        ends = np.append(starts[1:], len(self.names))
        edge = np.ones(len(self.names) + 1, dtype=bool)
        edge[1:-1] = self.row[1:] != self.row[:-1]
        low = np.where(edge[starts], -FAR, self.low[np.maximum(starts - 1, 0)])
        high = np.where(edge[ends], FAR, self.high[np.minimum(ends, len(self.names) - 1)])
        return Symbols(names, low, high, self.row[starts])

    def without_runs(self) -> Symbols:
        new = np.ones(len(self.names), dtype=bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.row[1:] != self.row[:-1])
        starts = np.flatnonzero(new)
        times = np.diff(np.append(starts, len(new)))
        names = self.names[starts]
        return self.joined(starts, np.where(times > 1, pair(names, times.astype(np.uint64)), names))

    def paired(self, salt: int) -> Symbols:
        """Join each symbol of the left class with a right-class one that follows it."""
        right = (mix(self.names ^ np.uint64(salt * 2 + 1)) & np.uint64(1)).astype(bool)
        second = np.zeros(len(self.names), dtype=bool)
        second[1:] = ~right[:-1] & right[1:] & (self.row[1:] == self.row[:-1])
        starts = np.flatnonzero(~second)
        has = np.append(second[1:], False)[starts]
        names = self.names[starts]
        return self.joined(starts, np.where(has, pair(names, self.names[np.minimum(starts + 1, len(self.names) - 1)]), names))


def _least_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest value of each range (none empty), from tables for lengths that double."""
    out = values[first]
    length, span = end - first, 1
    while len(length) and span <= length.max():
        here = (length >= span) & (length < 2 * span)
        out[here] = np.minimum(values[first[here]], values[end[here] - span])
        values = np.minimum(values[:-span], values[span:]) if len(values) > span else values
        span *= 2
    return out


class WordWindows:
    """Windows of ``width`` words."""

    earlier_only = False

    def __init__(self, width: int):
        self.width = width

    def runs(self, block: Block) -> tuple[Runs, np.ndarray]:
        words = Words(block)
        windows = window_names(words.names, self.width)
        at = np.arange(len(windows))
        valid = words.rows[: len(windows)] == words.rows[self.width - 1 :]
        names, chosen = windows.copy(), at - len(at)  # a window that determines no symbol is named by itself
        level = Symbols(words.names, at_all := np.arange(len(words)), at_all + 1, words.rows)
        if len(windows):
            for number in range(ROUNDS):
                level = level.without_runs().paired(number)
                ranked = mix(level.names)
                placed = (ranked & ~PLACE) | np.arange(len(ranked), dtype=np.uint64)  # of equal ones, the first
                low, high = np.maximum.accumulate(level.low), np.minimum.accumulate(level.high[::-1])[::-1]
                first, end = np.searchsorted(low, at, "left"), np.searchsorted(high, at + self.width, "right")
                some = first < end
                place = (_least_between(placed, first[some], end[some]) & PLACE).astype(np.int64)
                names[some], chosen[some] = ranked[place], place + number * int(FAR)
        # A run ends where another symbol is chosen, so no window occurs twice in it.
        starts, counts = runs_of(chosen, valid, words.first[:-1])
        rows = words.rows[starts]
        return Runs(names[starts], rows, starts - words.first[rows], counts), (windows, starts)

    def content(self, runs: Runs, state: tuple, at: int) -> bytes:
        windows, starts = state
        return windows[starts[at] : starts[at] + runs.counts[at]].tobytes()

    def windows(self, contents: list[bytes], counts: np.ndarray) -> np.ndarray:
        return np.frombuffer(b"".join(contents), np.uint64)


def remove_repeated_words(docs: DataFrame, width: int = 35) -> DataFrame:
    """Cut every sequence of ``width`` words that also starts anywhere else in the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are what spaces, tabs and
    line ends separate, unchanged; a null text has none. Sequences lie within one document
    and are judged on the input. Rows that repeat as a whole count against each other, also
    with one id. Returns one row for each input row: ``doc_id``, ``kept`` (the words left,
    joined by a space), ``n_words``, ``n_removed``.
    """
    keyed = with_row_key(docs)
    spans = repeated_spans(keyed, WordWindows(width), "repeated-words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                for start, end in reversed(merged(found.as_py())):
                    del words[start:end]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=["doc_id", "kept", "n_words", "n_removed"])

    return with_spans(keyed, spans).mapInArrow(cut, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
