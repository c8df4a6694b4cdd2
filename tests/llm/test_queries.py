"""What each job returns for the tables with odd rows: counts, spans and digests recounted in
plain Python."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from telemflow.llm import personal_data, queries, secrets
from tests.llm import brute
from tests.llm.test_contamination import plain_hits
from tests.llm.test_divergence import plain_comparison
from tests.llm.test_exact_duplicates import plain
from tests.llm.test_near_duplicates import plain_groups, shingles
from tests.llm.test_quality import plain_counts
from tests.llm.test_whitening import plain_whitening


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def table(folder, name, *columns):
    return [tuple(r[c] for c in columns) for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]


@pytest.fixture(scope="module")
def docs(odd):
    return table(odd, "documents", "doc_id", "text")


def counted(frame):
    return Counter(tuple(r) for r in frame.collect())


def test_tokens(spark, odd, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    expected = Counter()
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False))] += 1
    assert counted(queries.document_tokens(spark, odd)) == expected


def test_repeated_words_and_strings(spark, odd, docs):
    words = [(i, n, gone, sha(kept)) for (i, _), (kept, n, gone) in zip(docs, brute.repeated_words(docs, 35), strict=True)]
    assert counted(queries.repeated_words(spark, odd)) == Counter(words)
    strings = [(i, n, gone, spans, sha(kept)) for (i, _), (kept, n, gone, spans) in zip(docs, brute.repeated_strings(docs, 50), strict=True)]
    assert counted(queries.repeated_strings(spark, odd)) == Counter(strings)


@pytest.mark.parametrize(("job", "find", "kinds"), [
    (queries.document_personal_data, personal_data.find_spans, ("email", "ip", "card", "phone")),
    (queries.document_secrets, secrets.find_spans, ("assign", "access", "hex")),
])
def test_spans(spark, odd, docs, job, find, kinds):
    expected = Counter()
    for doc_id, text in docs:
        spans, joined = find(text or ""), lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        base = [s for s in spans if s[0] in kinds]
        expected[doc_id, *(sum(s[0] == k for s in spans) for k in kinds), sha(joined(base)), joined(spans)] += 1
    assert counted(job(spark, odd)) == expected


def test_contamination(spark, odd, docs):
    expected = Counter()
    for (doc_id, n, hit, items), times in plain_hits(docs, [(str(i), t) for i, t in table(odd, "benchmark", "item_id", "text")], 10).items():
        expected[doc_id, n, len(hit), len(items), sha(",".join(items)), bool(hit)] += times
    assert counted(queries.contaminated_documents(spark, odd)) == expected


def test_copies(spark, odd, docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[plain(text)].append((-len(text or ""), doc_id))
    expected = Counter((i, min(g)[1], len(g), i == min(g)[1], sha(key)) for key, g in groups.items() for _, i in g)
    assert counted(queries.exact_copies(spark, odd)) == expected
    assert counted(queries.near_copies(spark, odd)) == plain_groups(docs, 85, 4)


def test_languages(spark, odd, docs):
    found = {r.doc_id: r for r in queries.document_languages(spark, odd).collect()}
    assert set(found) == {i for i, _ in docs}
    assert all((found[i].lang_pred == "und") == (re.search(r"[^\W\d_]", t or "") is None) and 0 <= found[i].score <= 1 for i, t in docs)


def test_quality(spark, odd, docs):
    found = {r.doc_id: r for r in queries.document_quality(spark, odd).collect()}
    assert len(found) == len(docs)
    for doc_id, text in docs:
        words, chars, symbols, _, lines, repeated = plain_counts(text)
        failed = words < 10 or 100 * repeated > 20 * words
        assert tuple(found[doc_id])[:7] == (doc_id, words, chars, symbols, lines, repeated, failed)
        assert not (failed and found[doc_id].kept)


def test_whitening(spark, odd):
    expected = plain_whitening(table(odd, "embeddings", "vec_id", "embedding"), 64, 16)
    found = queries.whitened_embeddings(spark, odd).collect()
    assert Counter((r.vec_id, r.component, r.n, r.deviation) for r in found) == Counter({k: len(v) for k, v in expected.items()})
    for r in found:
        whitened, explained = expected[r.vec_id, r.component, r.n, r.deviation][0]
        assert math.isclose(abs(r.whitened), abs(whitened), abs_tol=1e-7) and math.isclose(r.explained, explained, rel_tol=1e-9)


def test_source_differences(spark, odd):
    expected = plain_comparison(table(odd, "documents", "lang", "source", "text"), 10, 10)
    assert counted(queries.source_differences(spark, odd)) == Counter(expected)


def test_pipeline_keeps_what_no_stage_has_cause_to_drop(spark, odd, docs):
    table_of = spark.read.parquet(f"{odd}/documents.parquet")
    known = {r.doc_id for r in corpus_pipeline.known_language(spark, table_of, odd).collect()}
    lost = [text for i, text in docs if i not in known and len((text or "").split()) >= 20]
    assert len(lost) <= 0.01 * len(docs)
    rows = [(i, t) for i, t in docs if i in known]
    equal = defaultdict(list)
    for i, text in rows:
        equal[plain(text)].append((-len(text or ""), i))
    kept = {min(group)[1] for group in equal.values()}
    rows = [(i, t) for i, t in rows if i in kept]
    kept = {lowest for _, n, lowest in plain_groups(rows, 80, 5) if n} | {i for i, t in rows if not shingles(t, 5)}
    hits = plain_hits([(i, t) for i, t in rows if i in kept], table(odd, "benchmark", "item_id", "text"), 10)
    expected = {i for i, _, hit, _ in hits if not hit}
    found = corpus_pipeline.run(spark, odd).collect()
    assert {r.doc_id for r in found} == expected and len(found) == len(expected)
    library = Tokenizer.from_file(corpus_pipeline.tokenizer_path())
    texts = dict(docs)
    assert all(r.token_ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found[:50])
