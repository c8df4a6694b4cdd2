import re
from collections import Counter

import pytest

from telemflow.llm.contamination import find_benchmark_text, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(texts):
    parts = [(str(i), " ".join((t or "").split(" ")[5:40]).upper()) for i, t in texts[10:40]]
    return [*parts, ("short", "abc-DE"), ("short", "é"), ("null", None), (None, "a b"), ("none", "--"), parts[3], ("again", parts[4][1])]


@pytest.fixture(scope="module")
def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


def plain_hits(texts, items, width):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - width + 1)) if found else ():
            windows.setdefault(tuple(found[i : i + width]), set()).add(item)
    out = Counter()
    for doc_id, text in texts:
        own, hit, ids = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i : i + size])):
                    ids |= found - {None}
                    hit.update(range(i, i + size))
        out[doc_id, len(own), tuple(sorted(hit)), tuple(sorted(ids))] += 1
    return out


@pytest.mark.parametrize(("width", "index_bytes"), [(10, 1 << 20), (3, 1 << 20), (10, 1500)])
def test_words_in_benchmark_windows(documents, texts, benchmark, items, width, index_bytes):
    rows = find_benchmark_text(documents, benchmark, width, index_bytes).collect()
    found = Counter((x.doc_id, x.n_words, tuple(i for h in x.hits for i in range(h.start, h.end)), tuple(x.item_ids)) for x in rows)
    assert found == plain_hits(texts, items, width)
    assert all(x.n_hit == sum(h.end - h.start for h in x.hits) for x in rows)


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_clean_documents_stay(documents, texts, benchmark, items, index_bytes):
    found = without_benchmark_text(documents, benchmark, index_bytes=index_bytes)
    assert found.columns == documents.columns
    clean = Counter()
    for (doc_id, _, hit, _), times in plain_hits(texts, items, 10).items():
        clean[doc_id] += 0 if hit else times
    assert Counter(x.doc_id for x in found.collect()) == +clean


def test_items_without_id_count_as_hits(spark):
    docs = spark.createDataFrame([(1, "x one two three y"), (2, "clean")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "One two three")], "item_id string, text string")
    rows = {x.doc_id: x for x in find_benchmark_text(docs, items).collect()}
    assert [(rows[i].n_hit, rows[i].item_ids) for i in (1, 2)] == [(3, []), (0, [])]
    assert [x.doc_id for x in without_benchmark_text(docs, items).collect()] == [2]


def test_empty_tables(documents, no_documents, benchmark):
    assert find_benchmark_text(no_documents, benchmark).collect() == []
    nothing = benchmark.filter("false")
    assert find_benchmark_text(documents, nothing).filter("n_hit > 0").count() == 0
    assert without_benchmark_text(documents, nothing).count() == documents.count()
