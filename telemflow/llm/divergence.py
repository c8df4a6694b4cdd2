"""How far the sources of a corpus differ in the words they use, language by language.

The term counts of a group (one source in one language) form a segment tree over term ids:
its leaves are counts, and an inner node stands for its two halves. Trees are hash-consed:
equal subtrees of any groups are one node, so the long stretches of terms that a source never
uses, or uses equally often, cost one node each. Two groups are compared by walking both trees
down at once. A pair of nodes met in many places is priced once and its price multiplied.

Terms are dealt out by hash, so a task holds one segment of the term ids for all sources of a
language, and its results are sums that Spark adds up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemflow.llm.tables import written

LEAVES = 1 << 20  # counts that a task holds at once: terms of a segment times sources
MOST_TERMS = 4096
HELD_COUNTS = 300_000
PIECE = 4 << 20
#: ASCII letters in lower case, bytes of other characters as they are, all else a space.
LETTERS = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalpha() else 0x20 for c in range(256))
SHARES = 1_000_000_000


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of some megabytes."""
    text, start = text.translate(LETTERS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``n`` occurrences in ``docs`` documents for each language, source and term, added up
    as far as memory allows."""
    names = ["lang", "source", "term", "n", "docs"]

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in groups.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            same = lambda value, size=len(terms): pa.repeat(pa.scalar(value, pa.string()), size)
            numbers = [pa.array(counts.values(), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays([same(lang), same(source), terms, *numbers], names=names)

    groups: dict[tuple, tuple[Counter, Counter]] = {}
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            counts, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for terms in terms_of(text.as_py()):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(counts) for counts, _ in groups.values()) > HELD_COUNTS:
            yield from rows()
            groups.clear()
    yield from rows()


def share(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / whole), exact by long division in steps of a thousand."""
    quotient, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digit
    return quotient + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Trees over the rows of ``counts`` (-1 marks leaves without a term) with shared nodes.

    Returns the count of each leaf node, the left and right children of the nodes of each
    level above, and the root of each row.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    below = len(leaves)
    while nodes.shape[1] > 1:
        pairs, found = np.unique(nodes[:, ::2] * below + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // below, pairs % below))
        nodes, below = found.reshape(len(nodes), -1), len(pairs)
    return leaves, levels, nodes[:, 0]


def tree_distances(leaves: np.ndarray, levels: list, roots: np.ndarray, wholes: np.ndarray, first: int) -> np.ndarray:
    """The summed prices between row ``first`` and each later row, by one walk down the trees."""
    other = np.arange(first + 1, len(roots))
    a, b, times = np.full(len(other), roots[first]), roots[other], np.ones(len(other), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        left, right = levels[depth]
        size = len(levels[depth - 1][0]) if depth else len(leaves)
        key = np.concatenate([(other * size + left[a]) * size + left[b], (other * size + right[a]) * size + right[b]])
        order = np.argsort(key, kind="stable")
        key, times = key[order], np.concatenate([times, times])[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        times = np.add.reduceat(times, new)
        rest, b = np.divmod(key[new], size)
        other, a = np.divmod(rest, size)
    real = leaves[a] >= 0
    other, a, b, times = other[real], a[real], b[real], times[real]
    sums = np.zeros(len(roots), np.int64)
    np.add.at(sums, other, times * price(share(leaves[a], wholes[first]), share(leaves[b], wholes[other])))
    return sums[first + 1 :]


def compare_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Reads ``lang``, ``source`` and ``text``; null counts as empty. Terms are runs of letters,
    with A-Z in lower case; each language keeps those in at least ``min_docs`` of its
    documents. A term's share in a group is smoothed and counted in billionths, and two shares
    p and q are (p-q)^2 / (p+q) apart. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank`` (from 1, largest value first, then by item):

    * part ``pair``: every other source of the language with the summed distance over all kept
      terms, 0 if there are none;
    * part ``term``: the ``top_terms`` terms that the source uses most above its language.

    Sources without any kept term are compared too. Repeated rows count as often as they
    occur. An empty table gives an empty result.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    counted = docs.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = written(by_term.filter(F.col("docs") >= min_docs).select("lang", "term", "counts.source", "counts.n"), "kept-terms")

    pairs = terms.select("lang", F.explode(F.arrays_zip("source", "n")).alias("c")).select("lang", "c.source", "c.n")
    sums = pairs.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").fillna(0, ["total"])
    groups = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    width = F.greatest(F.lit(1), F.least(F.lit(MOST_TERMS), F.floor(F.lit(LEAVES) / F.size("groups"))))
    langs = groups.join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left").fillna(0, ["kept"])
    langs = written(langs.withColumn("segments", F.greatest(F.lit(1), F.ceil(F.col("kept") / width)).cast("int")), "source-totals")

    segment = F.pmod(F.xxhash64("term"), F.col("segments")).cast("int").alias("segment")
    leaves = terms.join(langs.select("lang", "segments"), "lang").select("lang", segment, "term", "source", "n")
    trees = langs.select("lang", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"), "groups.source", "groups.total", "kept")

    def compare(leaves: pa.Table, trees: pa.Table) -> pa.Table:
        lang, kept = trees["lang"][0].as_py(), trees["kept"][0].as_py()
        sources, totals = trees["source"].combine_chunks().flatten(), trees["total"].combine_chunks().flatten().to_numpy()
        leaves = leaves.sort_by("term").combine_chunks()
        terms, size = leaves["term"].combine_chunks(), len(leaves)
        held = pc.list_value_length(leaves["source"].combine_chunks()).to_numpy()
        group = pc.index_in(leaves["source"].combine_chunks().flatten(), sources).to_numpy()
        n, term = leaves["n"].combine_chunks().flatten().to_numpy(), np.repeat(np.arange(size), held)
        whole, names = totals + 2 * kept, sources.to_pylist()
        columns: list[list] = [[], [], [], []]

        def add(*values: list) -> None:
            for column, more in zip(columns, values, strict=True):
                column.extend(more)

        if size:
            in_lang = np.zeros(size, np.int64)
            np.add.at(in_lang, term, n)
            place = np.empty(size, np.int64)
            place[np.argsort(-in_lang, kind="stable")] = np.arange(size)  # rare terms side by side share nodes
            counts = np.full((len(names), 1 << (size - 1).bit_length()), -1)
            counts[:, :size] = 0
            counts[group, place[term]] = n
            nodes = shared_trees(counts)
            distances = [tree_distances(*nodes, whole, first) for first in range(len(names) - 1)]
            p, q = share(n, whole[group]), share(in_lang, totals.sum() + 2 * kept)[term]
            above = np.flatnonzero(p > q)
            value = price(p, q)
            above = above[np.lexsort((term[above], -value[above], group[above]))]
            nth = np.arange(len(above)) - np.searchsorted(group[above], group[above])
            above = above[nth < top_terms]
            add([names[g] for g in group[above]], ["term"] * len(above), terms.take(pa.array(term[above])).to_pylist(), value[above].tolist())
        else:
            distances = [np.zeros(len(names) - 1 - first, np.int64) for first in range(len(names) - 1)]
        for first, values in enumerate(distances):
            one, others, part = [names[first]] * len(values), names[first + 1 :], ["pair"] * len(values)
            add(one, part, others, values.tolist())
            add(others, part, one, values.tolist())
        found = [pa.array(c, pa.int64() if i == 3 else pa.string()) for i, c in enumerate(columns)]
        return pa.Table.from_arrays([pa.repeat(pa.scalar(lang), len(found[0])), *found], names=["lang", "source", "part", "item", "value"])

    both = leaves.groupBy("lang", "segment").cogroup(trees.groupBy("lang", "segment"))
    found = both.applyInArrow(compare, "lang string, source string, part string, item string, value bigint")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
