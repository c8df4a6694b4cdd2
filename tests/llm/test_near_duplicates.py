import random
import re
from collections import Counter

import numpy as np
import pytest

from telemflow.llm import near_duplicates
from telemflow.llm.near_duplicates import link_near_duplicates, linked_groups, without_near_duplicates


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, percent, size):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        lowest[g] = min((x for x in (doc_id, lowest.get(g)) if x is not None), default=None)
    return Counter((doc_id, len(s), lowest[g] if s else doc_id) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize(("percent", "size", "limit"), [(85, 4, 20_000), (80, 5, 20_000), (60, 2, 20_000), (70, 3, 6)])
def test_groups_equal_those_of_all_pairs(documents, texts, percent, size, limit):
    found = link_near_duplicates(documents, percent, size, limit).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id) for x in found) == plain_groups(texts, percent, size)


@pytest.mark.parametrize(("percent", "changes"), [(80, 12), (85, 25), (60, 60), (95, 3)])
def test_groups_of_many_close_sets(percent, changes):
    """Sets around a few bases, many of them just about linked."""
    rng = np.random.default_rng(percent)
    bases = [rng.integers(0, 5000, 110) for _ in range(3)]
    sets = []
    for i in range(240):
        changed = bases[i % 3].copy()
        changed[rng.integers(0, len(changed), rng.integers(0, changes))] = rng.integers(0, 5000)
        sets.append(np.unique(np.append(changed, rng.integers(0, 5000, rng.integers(0, changes)))).astype(np.uint64))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= percent * (len(a) + len(b) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert linked_groups(sets, percent).tolist() == group


def test_a_common_passage_makes_no_region(spark, monkeypatch):
    """Invented texts that quote one passage but share nothing else, and two real pairs."""
    rng, regions = random.Random(6), []
    text = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage = text(40)
    rows = [(i, f"{text(60)} {passage} {text(30)}") for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(2)]
    found = near_duplicates.first_regions
    monkeypatch.setattr(near_duplicates, "first_regions", lambda *args: regions.append((args[1], found(*args))) or regions[-1][1])
    links = link_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {x.doc_id: x.component_id for x in links} == {i: i % 1000 for i, _ in rows}
    [(common, region)] = regions
    assert len(common) == 36
    assert region.count() < 40


def test_one_document_of_each_group_stays(documents, texts):
    found = without_near_duplicates(documents)
    assert found.columns == documents.columns
    groups = plain_groups(texts, 80, 5)
    stay = Counter(x.doc_id for x in found.collect() if shingles(x.text, 5))
    assert set(stay) == {group for _, n, group in groups if n}


def test_unrelated_texts_stay_without_ids_and_with_equal_ids(spark):
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(None, text(i)) for i in range(6)] + [(7, text(i)) for i in range(10, 14)]
    copies = [(None, text(0)), (None, text(1) + " more"), (7, text(10)), (8, text(11) + " more")]
    empty = [(None, None), (None, None), (None, ""), (7, " ")]
    found = without_near_duplicates(spark.createDataFrame([*rows, *copies, *empty], "doc_id bigint, text string")).collect()
    kept = Counter((x.doc_id, (x.text or "").removesuffix(" more")) for x in found if (x.text or "").strip())
    assert kept == Counter(rows)
    assert len(found) == len(rows) + len(empty)


def test_no_documents(no_documents):
    assert link_near_duplicates(no_documents).collect() == []
