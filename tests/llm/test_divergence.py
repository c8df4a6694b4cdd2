import random
import re
from collections import Counter, defaultdict

import pytest

from telemflow.llm import divergence
from telemflow.llm.divergence import compare_sources, terms_of

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(text or "")]


def plain_comparison(rows, min_docs, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        counts[lang or "", source or ""].update(plain_terms(text))
        documents[lang or ""].update(set(plain_terms(text)))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(counter, kept=kept):
            whole = sum(counter[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 2) // whole for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        overall = shares(sum(groups.values(), Counter()))
        for source, counter in groups.items():
            own = shares(counter)
            pairs = [(-sum(apart(own[t], other[t]) for t in kept), name.encode()) for name, other in ((n, shares(c)) for n, c in groups.items() if n != source)]
            terms = [(-apart(own[t], overall[t]), t.encode()) for t in kept if counter[t] and own[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented documents of some sources in three languages, one of them without kept terms."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdEéß") for _ in range(rng.randint(1, 4))) for _ in range(90)]
    found = [(None, None, None), (None, "a", "only once"), ("en", "empty", None), ("en", "empty", "1 2 3"), ("en", None, "É é İ I i \U0001f600x'y")]
    for _ in range(150):
        words = [vocabulary[min(int(rng.expovariate(0.05)), 89)] for _ in range(rng.randint(0, 60))]
        found.append((rng.choice(["en", "fr"]), f"s{rng.randint(0, 6)}", rng.choice([" ", "-", "\n", "1"]).join(words)))
    return found


@pytest.mark.parametrize(("min_docs", "leaves"), [(3, 1 << 20), (10, 64), (1, 1)])
def test_equals_plain_comparison(spark, rows, monkeypatch, min_docs, leaves):
    monkeypatch.setattr(divergence, "LEAVES", leaves)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, rank int, part string").repartition(4)
    found = [tuple(r) for r in compare_sources(docs, min_docs, 5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_comparison(rows, min_docs, 5)


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "Äpfel und-Birnen 12 x" * 50
    monkeypatch.setattr(divergence, "PIECE", 7)
    assert [t.decode() for some in terms_of(text.encode()) for t in some] == plain_terms(text)


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts, whole = np.array([0, 7, 123_456_789_012, 4_000_000_000_000_000]), 4_200_000_000_000_007
    assert divergence.share(counts, np.int64(whole)).tolist() == [1 + 10**9 * (c + 2) // whole for c in counts.tolist()]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert compare_sources(docs).collect() == []
