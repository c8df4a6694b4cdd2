"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects texts in which a measure, such as the share of symbols, reaches a cutoff. How
many good documents a cutoff may cost is limited: on the labelled documents of each stratum
(here each language) an exact binomial test asks whether the true rate of false rejections is
below the limit. Cutoffs are tested from the mildest on, and the first failure ends a rule, so
that trying many cutoffs needs no correction. The allowed chance of error is divided by the
number of rules and strata, so all guarantees hold together. Where too few documents are
labelled to guarantee anything, nothing is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemflow.llm.blocks import WHITE, Block, Words, mix, text_blocks, window_names
from telemflow.llm.tables import written

PIECE = 1 << 20
WINDOW = 5
LINE_END = np.zeros(256, dtype=bool)
LINE_END[0x0A] = True
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: What each rule looks at, as a whole number from 0 to 2000; higher is worse.
RULES = {
    "symbols": "1000 * n_symbols div word_chars",
    "equal lines": "1000 * n_dup_lines div n_lines",
    "repeated words": "1000 * n_repeat_words div n_words",
    "long words": "10 * word_chars div n_words",
    "short words": "2000 - 10 * word_chars div n_words",
}


def pieces(block: Block, separators: np.ndarray) -> Iterator[Block]:
    """The block itself, or parts of a very long text, cut at separators."""
    if len(block) > 1 or len(block.data) <= 2 * PIECE:
        yield block
        return
    start = 0
    while start < len(block.data):
        end = start + PIECE
        while end < len(block.data) and not (found := separators[block.data[end : end + PIECE]]).any():
            end += PIECE
        end = end + int(found.argmax()) if end < len(block.data) else len(block.data)
        part = block.data[start:end]
        yield Block(block.first, part, np.array([0, len(part)]))
        start = end


def repeats_in_rows(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur more than once in their row, and which have occurred in it before."""
    keys = mix(names + mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order], before[order] = same[:-1] | same[1:], same[:-1]
    return again, before


def measure(block: Block) -> list[np.ndarray]:
    """``COUNTS`` for each text of a block."""
    size, bounds = len(block), block.bounds.tolist()
    in_rows = lambda marks: np.array([np.count_nonzero(marks[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], np.int64)
    word_chars = in_rows(~WHITE[block.data] & (block.data & 0xC0 != 0x80))

    parts = [(w.names, w.rows) for w in (Words(piece) for piece in pieces(block, WHITE))]
    names, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
    windows = window_names(names, WINDOW)
    whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    at = whole[repeats_in_rows(windows[whole], rows[whole])[0]]
    covered = np.zeros(len(names), dtype=bool)
    for place in range(WINDOW):
        covered[at + place] = True

    lines, line_rows = [], []
    for piece in pieces(block, LINE_END):
        found = Words(piece, LINE_END)
        written_in = np.logical_or.reduceat(~WHITE[piece.data], found.starts) if len(found) else np.zeros(0, dtype=bool)
        lines.append(found.names[written_in])
        line_rows.append(found.rows[written_in])
    line_rows = np.concatenate(line_rows)
    earlier = repeats_in_rows(np.concatenate(lines), line_rows)[1]
    count = lambda of: np.bincount(of, minlength=size)
    return [count(rows), word_chars, in_rows(SYMBOL[block.data]), count(line_rows), count(line_rows[earlier]), count(rows[covered])]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and counts over the whole text of each document.

    Words are what spaces, tabs and line ends separate. ``word_chars`` are the characters in
    words, ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` such lines that equal an earlier one, and ``n_repeat_words`` words in
    five-word sequences that the text holds more than once.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(block) for block in text_blocks(batch.column("text"))]
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *columns], names=["doc_id", "lang", *COUNTS])

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), lang, F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(measured, "doc_id bigint, lang string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def chance_of_at_most(k: int, n: int, rate: float) -> float:
    """The chance of ``k`` hits or fewer in ``n`` trials, for ``k`` below the mean (else 1)."""
    if k >= n * rate:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - rate) / ((n - k + 1) * rate)
        k -= 1
    return total


def best_cutoff(values: np.ndarray, good: np.ndarray, bad: np.ndarray, rate: float, error: float) -> int | None:
    """Of the certified cutoffs, the one that separates bad from good best, if any does.

    ``good`` and ``bad`` count labelled documents at each of the ``values``.
    """
    order = np.argsort(-values)
    values, good, bad = values[order], np.cumsum(good[order]), np.cumsum(bad[order])
    best, gain = None, 0.0
    for value, lost, caught in zip(values.tolist(), good.tolist(), bad.tolist(), strict=True):
        if chance_of_at_most(lost, int(good[-1]), rate) > error:
            break
        if caught / max(bad[-1], 1) - lost / good[-1] > gain:
            best, gain = value, caught / max(bad[-1], 1) - lost / good[-1]
    return best


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float, error: float) -> DataFrame:
    """``lang``, ``rule`` and ``cutoff`` of each rule that can be guaranteed and is of use."""
    labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    labels = labels.filter("quality = most").select("doc_id", F.col("quality") > 0)
    values = F.array(*(F.struct(F.lit(name).alias("rule"), value_of(name).alias("value")) for name in RULES))
    seen = measured.filter("n_words > 0").select("doc_id", "lang", F.inline(values)).join(labels.toDF("doc_id", "good"), "doc_id")
    seen = seen.groupBy("lang", "rule", "value").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    seen = written(seen, "labelled-values")
    tests = len(RULES) * max(1, seen.select("lang").distinct().count())

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        best = best_cutoff(*(group[c].to_numpy() for c in ("value", "good", "bad")), false_rejections / len(RULES), error / tests)
        return group[["lang", "rule"]].head(0 if best is None else 1).assign(cutoff=best)

    return seen.groupBy("lang", "rule").applyInPandas(choose, "lang string, rule string, cutoff bigint")


def value_of(rule: str):
    return F.greatest(F.lit(0), F.least(F.lit(2000), F.expr(RULES[rule])))


def judge_quality(docs: DataFrame, labels: DataFrame, false_rejections: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measure every document and say whether to keep it.

    Reads ``doc_id``, ``lang`` and ``text`` of ``docs``, and ``doc_id`` and ``quality`` (above 0:
    good) of ``labels``. Adds to the counts of ``measure_texts``:

    * ``base_failed``: fewer than 10 words, or over 20 percent of them in repeated sequences;
    * ``rejected_by``: the names of certified rules that reject the text;
    * ``kept``: neither of these.

    With probability 1 - ``error``, all rules together reject at most a share of
    ``false_rejections`` of the good documents of any language. Null texts have no words, and
    a null language is one of its own. Documents with contradictory or null labels aren't used to choose cutoffs.
    Each row is judged by itself, repeated ids included; an empty table gives an empty result.
    """
    measured = written(measure_texts(docs), "text-measures")
    cutoffs = certified_cutoffs(measured, labels, false_rejections, error)
    by_lang = cutoffs.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    found = measured.join(written(by_lang, "quality-cutoffs"), "lang", "left")
    broken = [F.when(value_of(name) >= F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name in RULES]
    broken = F.when(F.col("n_words") > 0, F.array_compact(F.array(*broken))).otherwise(F.array().cast("array<string>"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = found.select("doc_id", "lang", *COUNTS, failed.alias("base_failed"), broken.alias("rejected_by"))
    return found.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
