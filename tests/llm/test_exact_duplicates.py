import hashlib
import re
from collections import defaultdict

import pytest

from telemflow.llm import exact_duplicates
from telemflow.llm.exact_duplicates import mark_copies, mark_new_copies, without_copies


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.fixture(scope="module")
def groups(texts):
    found = defaultdict(list)
    for doc_id, text in texts:
        found[plain(text)].append((-len(text or ""), doc_id is None, doc_id))
    return found


def test_longest_text_of_each_group_stays(documents, texts, groups):
    rows = mark_copies(documents, files_per_batch=2).collect()
    assert len(rows) == len(texts)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for row in rows:
        group = by_digest[row.digest]
        assert (row.keep_id, row.group_size) == (min(group)[2], len(group))
    assert sum(x.kept for x in rows) == len(groups)


def test_other_columns_stay(documents, groups):
    found = without_copies(documents)
    assert found.columns == documents.columns
    assert sorted(plain(x.text) for x in found.collect()) == sorted(groups)


def test_digest_of_two_texts_is_an_error(documents, monkeypatch):
    monkeypatch.setattr(exact_duplicates.F, "sha2", lambda text, bits: exact_duplicates.F.substring(exact_duplicates.F.md5(text), 1, 1))
    with pytest.raises(ValueError, match="share a digest"):
        mark_copies(documents)


def test_later_documents_join_earlier_groups(spark, tmp_path):
    batches = {
        "none": [],
        "first": [(1, "a b"), (2, "ab"), (3, "c"), (None, None)],
        "second": [(4, "a  b"), (5, "c"), (6, "d"), (7, " ")],
        "third": [(8, "a b"), (0, "c")],
    }
    seen = []
    for name, docs in batches.items():
        seen += docs
        frame = spark.createDataFrame(docs, "doc_id bigint, text string")
        for _ in range(2):  # a repeated call changes nothing
            rows = mark_new_copies(frame, str(tmp_path), name).collect()
            assert len(rows) == len(docs)
            for row, (doc_id, text) in zip(sorted(rows, key=lambda x: str(x.doc_id)), sorted(docs, key=lambda x: str(x[0])), strict=True):
                group = [(-len(t or ""), d is None, d) for d, t in seen if plain(t) == plain(text)]
                assert (row.doc_id, row.keep_id, row.group_size, row.kept) == (doc_id, min(group)[2], len(group), min(group)[2] == doc_id)


def test_later_text_with_a_known_digest_is_compared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates.F, "sha2", lambda text, bits: exact_duplicates.F.lit("same"))
    one = lambda text: spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert mark_new_copies(one("a"), str(tmp_path), "first").count() == 1
    with pytest.raises(ValueError, match="share a digest"):
        mark_new_copies(one("b"), str(tmp_path), "second")


def test_no_documents(no_documents):
    assert mark_copies(no_documents).collect() == []
    assert without_copies(no_documents).collect() == []
