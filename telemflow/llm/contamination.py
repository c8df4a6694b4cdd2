"""Find benchmark text in documents by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. The words of a window are
ordered by rarity in the whole corpus. A document can hold the window only if it holds its
rarest word, so this one-word prefix is what documents are joined on. Where the word stands
in the window then says where the window would begin and end; what passes the ends of the
text is out, and the rest is compared word by word.

The index of the windows goes to every task. Its size is bounded: a larger benchmark is
split into several indexes, and all documents are compared with each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemflow.llm.blocks import Words, signed, text_blocks
from telemflow.llm.repeats import merged, with_row_key
from telemflow.llm.tables import packed, written

INDEX_BYTES = 8 << 20
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
HITS = "array<struct<start:int,end:int>>"


class Index:
    """Windows by their rarest word: ``words`` (a row for each window, zero beyond its
    length), ``lengths``, ``items`` (position in ``names``, -1 without an id), ``prefix`` (sorted)
    and ``place`` (where the prefix word stands in the window)."""

    def __init__(self, items: list[tuple], width: int):
        self.names = sorted({str(x[0]) for x in items if x[0] is not None and x[1]})
        number = {name: i for i, name in enumerate(self.names)}
        items = [(-1 if i is None else number[str(i)], t) for i, t in items if t]
        windows, lengths, owners = [], [], []
        for block in text_blocks(pa.array([t for _, t in items], pa.string())):
            words = Words(block, SEPARATORS, lower=True)
            for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                for at in range(a, max(b - width, a) + 1) if b > a else ():
                    part = words.names[at : min(at + width, b)]
                    windows.append(np.pad(part, (0, width - len(part))))
                    lengths.append(len(part))
                    owners.append(items[block.first + row][0])
        self.words = np.array(windows, np.uint64).reshape(-1, width)
        self.lengths, self.items = np.array(lengths, np.int64), np.array(owners, np.int64)
        self.vocabulary = np.unique(self.words[np.arange(width) < self.lengths[:, None]])

    def order(self, times: dict[int, int]) -> None:
        """Choose each window's prefix, given how often the corpus has each word."""
        counts = np.array([times.get(x, 0) for x in signed(self.vocabulary).tolist()], np.int64)
        beyond = np.arange(self.words.shape[1]) >= self.lengths[:, None]
        at = np.minimum(np.searchsorted(self.vocabulary, self.words), max(0, len(self.vocabulary) - 1))
        rarity = np.where(beyond, np.iinfo(np.int64).max, counts[at] if len(counts) else 0)
        place = rarity.argmin(axis=1) if len(rarity) else np.zeros(0, np.int64)
        prefix = self.words[np.arange(len(place)), place]
        by = np.argsort(prefix, kind="stable")
        self.words, self.lengths, self.items, self.place, self.prefix = self.words[by], self.lengths[by], self.items[by], place[by], prefix[by]

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows found in a block, and which windows these are."""
        keys, bounds = np.unique(self.prefix, return_index=True)
        if not len(keys) or not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(keys, words.names), len(keys) - 1)
        at = np.flatnonzero(keys[slot] == words.names)
        bounds = np.append(bounds, len(self.prefix))
        slot = slot[at]
        times = bounds[slot + 1] - bounds[slot]
        window = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - bounds[slot], times)
        at = np.repeat(at, times)
        row, start = words.rows[at], at - self.place[window]
        fits = (start >= words.first[row]) & (start + self.lengths[window] <= words.first[row + 1])
        start, window = start[fits], window[fits]
        for i in range(self.words.shape[1]):
            same = (i >= self.lengths[window]) | (words.names[np.minimum(start + i, len(words) - 1)] == self.words[window, i])
            start, window = start[same], window[same]
        return start, window


def indexes(docs: DataFrame, benchmark: DataFrame, width: int, most: int) -> Iterator[Index]:
    """The benchmark in indexes of about ``most`` bytes of text each, ordered by rarity."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = -(-total // most) or 1
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        index = Index([tuple(x) for x in own.toLocalIterator()], width)
        index.order(_times(docs, index.vocabulary))
        yield index


def _times(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How often all documents together have each word of a bounded vocabulary."""
    if not len(vocabulary):
        return {}
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        times = np.zeros(len(own), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                names = Words(block, SEPARATORS, lower=True).names
                slot = np.minimum(np.searchsorted(own, names), len(own) - 1)
                times += np.bincount(slot[own[slot] == names], minlength=len(own))
        at = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(signed(own[at])), pa.array(times[at])], names=["word", "times"])

    totals = docs.select("text").mapInArrow(count, "word bigint, times bigint").groupBy("word").agg(F.sum("times"))
    return dict(map(tuple, totals.collect()))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Say which words of each document lie in a window of a benchmark item.

    A window is ``width`` consecutive words of an item; an item with fewer words is one
    window. Words are ASCII letters and digits, with A-Z in lower case, and all characters
    beyond ASCII. Reads ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the
    benchmark; items without words match nothing, and a null text has no words.
    Returns one row for each document: ``doc_id``, ``n_words``, ``hits`` (stretches of word
    positions, merged), ``n_hit`` and ``item_ids`` (as sorted strings). Items without an id count
    in ``hits`` and ``n_hit`` only.
    """
    keyed = with_row_key(docs)
    found = [_found(keyed, index) for index in indexes(docs, benchmark, width, index_bytes)]
    if len(found) > 1:
        parts = written(reduce(DataFrame.unionByName, found), "benchmark-hits")
        rows = parts.groupBy("row_key", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_set("item_ids")).alias("item_ids"), (F.count(F.lit(1)) / len(found)).cast("int").alias("rows")
        )
        found = [rows.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))]  # equal rows share a key

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [merged(x.as_py()) for x in batch.column("hits")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(x) for x in ("doc_id", "n_words")),
                    pa.array([[{"start": a, "end": b} for a, b in x] for x in hits], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sum(b - a for a, b in x) for x in hits], pa.int64()),
                    pa.array([sorted(set(x.as_py())) for x in batch.column("item_ids")], pa.list_(pa.string())),
                ],
                names=["doc_id", "n_words", "hits", "n_hit", "item_ids"],
            )

    return found[0].select("doc_id", "n_words", "hits", "item_ids").mapInArrow(sums, f"doc_id bigint, n_words bigint, hits {HITS}, n_hit bigint, item_ids array<string>")


def _found(keyed: DataFrame, index: Index) -> DataFrame:
    shared = keyed.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            n_words, hits, items = [], [[] for _ in range(len(batch))], [set() for _ in range(len(batch))]
            for block in text_blocks(batch.column("text")):
                words = Words(block, SEPARATORS, lower=True)
                n_words += np.diff(words.first).tolist()
                starts, windows = own.occurrences(words)
                rows = words.rows[starts]
                for row, start, length, item in zip(rows.tolist(), (starts - words.first[rows]).tolist(), own.lengths[windows].tolist(), own.items[windows].tolist(), strict=True):
                    hits[block.first + row].append({"start": start, "end": start + length})
                    if item >= 0:
                        items[block.first + row].add(own.names[item])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(x) for x in ("row_key", "doc_id")),
                    pa.array(n_words, pa.int64()),
                    pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ],
                names=["row_key", "doc_id", "n_words", "hits", "item_ids"],
            )

    return keyed.mapInArrow(search, f"row_key bigint, doc_id bigint, n_words bigint, hits {HITS}, item_ids array<string>")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    schema, rest = docs.schema, docs
    for number, index in enumerate(indexes(docs, benchmark, width, index_bytes)):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                for block in text_blocks(batch.column("document").field("text")):
                    words = Words(block, SEPARATORS, lower=True)
                    keep[block.first + words.rows[shared.value.occurrences(words)[0]]] = False
                yield batch.select(["document"]).filter(pa.array(keep))

        rest = rest if number == 0 else written(rest, "decontaminated")
        rows = rest.select(packed(rest).alias("document"))
        rest = rows.mapInArrow(clean, f"document {schema.simpleString()}").select("document.*")
    return rest
