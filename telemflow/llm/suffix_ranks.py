"""Remove long byte strings that an earlier document already holds, by distributed prefix doubling.

Suffixes are ranked by ever longer prefixes, and a position leaves as soon as its rank is
unique. Ranking every byte position would shuffle many times the corpus, so the first round
ranks one position for each window: the 16-byte string with the smallest hash in it. Spark
counts these ranks over the corpus and drops the unique ones. The positions that are left
are sorted by rank, and within a rank the pair (rank at p, rank at p + h) names the string
of length 2h, for h = 8, 16 and 32, until the length passes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemflow.llm.blocks import Block, mix, pair, text_blocks, window_minimum
from telemflow.llm.repeats import Runs, merged, repeated_spans, runs_of, with_row_key, with_spans

SEED_BYTES = 16


def _eights(data: np.ndarray) -> np.ndarray:
    """At each position, its 8 bytes as a number."""
    data = np.ascontiguousarray(data)
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,)).copy() if len(data) > 7 else np.zeros(0, np.uint64)


class ByteWindows:
    """Windows of ``width`` bytes (at least 16)."""

    earlier_only = True

    def __init__(self, width: int):
        if width < SEED_BYTES:
            raise ValueError(f"a window has at least {SEED_BYTES} bytes")
        self.width = width

    def runs(self, block: Block) -> tuple[Runs, np.ndarray]:
        eights = _eights(block.data)
        seeds = mix(pair(eights[:-8], eights[8:])) if len(eights) > 8 else np.zeros(0, np.uint64)
        names = window_minimum(seeds, self.width - SEED_BYTES + 1)
        valid = np.ones(len(names), dtype=bool)
        for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            valid[max(start, end - self.width + 1) : end] = False
        at, counts = runs_of(names, valid, block.bounds[:-1])
        rows = np.searchsorted(block.bounds, at, "right") - 1
        return Runs(names[at], rows, at - block.bounds[rows], counts), (block.data, at)

    def content(self, runs: Runs, state: tuple, at: int) -> bytes:
        data, starts = state
        return data[starts[at] : starts[at] + runs.counts[at] + self.width - 1].tobytes()

    def windows(self, contents: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The rank of each window's string: pairs of ranks at offsets that double."""
        ranks, span = _eights(np.frombuffer(b"".join(contents), np.uint8)), 8
        while span * 2 <= self.width:
            ranks, span = pair(ranks[:-span], ranks[span:]), span * 2
        if span < self.width:
            ranks = pair(ranks[: len(ranks) - (self.width - span)], ranks[self.width - span :])
        begins = np.cumsum(counts + self.width - 1) - (counts + self.width - 1)
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return ranks[np.repeat(begins, counts) + place]


def remove_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut every ``width``-byte string that also starts in a document with a smaller id.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are taken as UTF-8 bytes,
    null as empty. Strings never cross documents and are judged on the input. A null id counts
    as smaller than any other, and rows that share an id never count against each other.
    Returns one row for each input row: ``doc_id``, ``kept`` (binary, as a cut can fall within
    a character), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches).
    """
    keyed = with_row_key(docs)
    spans = repeated_spans(keyed, ByteWindows(width), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("spans")
            for block in text_blocks(batch.column("text")):
                kept, counts = [], []
                for i, (start, end) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True)):
                    data, gone, at, parts = block.data[start:end].tobytes(), merged(found[block.first + i].as_py()), 0, []
                    for a, b in gone:
                        parts.append(data[at:a])
                        at = b
                    parts.append(data[at:])
                    kept.append(b"".join(parts))
                    counts.append((len(data), len(data) - len(kept[-1]), len(gone)))
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in zip(*counts, strict=True))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_spans(keyed, spans).mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
