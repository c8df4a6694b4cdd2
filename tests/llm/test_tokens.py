import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from telemflow.llm.tokens import Codec, chunk_ends, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_texts():
    """Invented strings of spaces, signs, letters and digits of many scripts."""
    rng = random.Random(3)
    signs = ["a", "B", "é", "ß", "1", "٣", "½", "'s", "'", "!", "_", "...", "\x1c", "\x85", "\xa0", "​", "　", "語", "🙂", "é", "\x00", "<|endoftext|>", "<|endof"]
    spaces = [" ", "  ", "\n", "\r\n", "\t", "   "]
    return ["".join(rng.choice(spaces if rng.random() < 0.3 else signs) for _ in range(rng.randint(0, 1500))) for _ in range(150)]


def test_equal_to_the_library(path, texts, odd_texts):
    codec, library = Codec(path), Tokenizer.from_file(path)
    given = ["" if t is None else t for _, t in texts] + odd_texts
    for _ in range(2):  # the second time from what it holds
        for text, ids in zip(given, codec.encode(given), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
            assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


def test_decoding_cut_characters(path):
    codec, library = Codec(path), Tokenizer.from_file(path)
    ids = codec.encode(["🙂語é"])[0]
    for a in range(len(ids)):
        for b in range(a, len(ids) + 1):
            assert codec.decode(ids[a:b]) == library.decode(ids[a:b].tolist(), skip_special_tokens=False)


def test_equal_passages_get_equal_chunks():
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdef ") for _ in range(5000))
    chunks = lambda text: {text[a:b] for a, b in zip([0, *chunk_ends(text)], chunk_ends(text), strict=False)}
    assert len(chunks("x" * 77 + passage) & chunks("other " + passage)) >= 5


def test_columns(documents, texts, path):
    found = encode_texts(documents, path)
    assert found.columns == [*documents.columns, "token_ids", "decoded"]
    assert Counter((x.doc_id, x.decoded) for x in found.collect()) == Counter((i, t or "") for i, t in texts)
    assert encode_texts(found, path).columns == found.columns


def test_no_documents(no_documents, path):
    assert encode_texts(no_documents, path).collect() == []
