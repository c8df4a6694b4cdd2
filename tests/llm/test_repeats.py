from collections import Counter

import pytest

from telemflow.llm.recompression import remove_repeated_words
from telemflow.llm.suffix_ranks import remove_repeated_strings
from tests.llm import brute


def expected(texts, answers):
    return Counter((doc_id, *answer) for (doc_id, _), answer in zip(texts, answers, strict=True))


@pytest.mark.parametrize("width", [35, 9])
def test_words_of_repeated_sequences_go(documents, texts, width):
    found = remove_repeated_words(documents, width).collect()
    assert Counter(tuple(x) for x in found) == expected(texts, brute.repeated_words(texts, width))


@pytest.mark.parametrize("width", [50, 16, 64])
def test_strings_of_earlier_documents_go(documents, texts, width):
    found = remove_repeated_strings(documents, width).collect()
    assert Counter((x.doc_id, bytes(x.kept), x.n_bytes, x.n_removed, x.n_spans) for x in found) == expected(texts, brute.repeated_strings(texts, width))


def test_no_documents(no_documents):
    assert remove_repeated_words(no_documents).collect() == []
    assert remove_repeated_strings(no_documents).collect() == []
