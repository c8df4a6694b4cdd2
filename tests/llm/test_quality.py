import math
import random
import re
from collections import Counter

import pytest

from telemflow.llm import quality
from telemflow.llm.blocks import text_blocks
from telemflow.llm.quality import COUNTS, best_cutoff, chance_of_at_most, judge_quality, measure_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_counts(spark, texts):
    texts = [*texts, (1, "a b\n\na b\n a b\r\na b"), (2, "a|b <c> €€ #é\n" * 3), (3, "one two three four five one two three four five")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in texts], "doc_id bigint, text string, lang string, n_words int").repartition(3)
    found = Counter((r.doc_id, *(r[c] for c in COUNTS)) for r in measure_texts(docs).collect())
    assert found == Counter((i, *plain_counts(t)) for i, t in texts)


def test_long_texts_are_measured_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(quality, "PIECE", 50)
    rng = random.Random(1)
    text = "".join(rng.choice(["aé ", "b|", "c\n", "dd dd dd dd dd dd\n", "x" * 70]) for _ in range(400))
    found = [quality.measure(block) for block in text_blocks(pa.array([text]))]
    assert tuple(int(c[0]) for c in found[0]) == plain_counts(text)


def test_binomial_chance_is_exact():
    exact = lambda k, n, p: sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for k, n, p in [(0, 10, 0.2), (3, 100, 0.1), (19, 400, 0.05), (0, 1, 0.5)]:
        assert chance_of_at_most(k, n, p) == pytest.approx(exact(k, n, p), rel=1e-9)


def test_cutoffs_rarely_break_their_promise():
    """Good documents have a true rate just above the limit at value 5; few draws certify it."""
    import numpy as np

    rng, values = np.random.default_rng(2), np.arange(10)
    chances = np.array([0.2] * 4 + [0.18, 0.0042, *[0.0042] * 4])
    chances /= chances.sum()
    broken = 0
    for _ in range(400):
        good = rng.multinomial(3000, chances)
        cutoff = best_cutoff(values, good, np.where(values == 5, 1000, 0), chances[5:].sum() - 1e-9, 0.05)
        broken += cutoff is not None and cutoff <= 5
    assert broken <= 400 * 0.05 + 3 * math.sqrt(400 * 0.05 * 0.95)


def test_rejects_bad_texts_and_spares_good_ones(spark):
    """Invented labels: bad texts hold many symbols. Too few French texts are labelled."""
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(40))
    rows = [(i, "fr" if i % 50 == 0 else "en", prose() if i % 5 else prose().replace(" ", " %% "), int(i % 5 > 0)) for i in range(6000)]
    rows += [(-1, None, None, 1), (-2, "en", "", None), (None, "en", prose(), 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, quality int")
    found = judge_quality(table.select("doc_id", "lang", "text"), table.select("doc_id", "quality")).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    english = [i for i in range(6000) if i % 50]
    assert sum(kept[i] for i in english if i % 5 == 0) == 0
    assert sum(not kept[i] for i in english if i % 5) <= 0.02 * 4800
    assert all(kept[i] for i in range(0, 6000, 50))
    assert (kept[-1], kept[-2], kept[None]) == (False, False, True)


def test_no_documents_and_no_labels(spark, no_documents, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = documents.withColumnRenamed("name", "lang")
    assert judge_quality(no_documents.withColumnRenamed("name", "lang"), labels).collect() == []
    assert all(r.kept != r.base_failed for r in judge_quality(docs, labels).collect())
