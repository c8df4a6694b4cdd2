"""From raw documents to training tokens, in stages that each read what the last one kept.

Documents in no known language go, then exact copies, then near copies, then documents that
hold benchmark text. The rest is encoded. ``run`` writes each stage's result to the shared
folder, so that a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemflow.llm.contamination import without_benchmark_text
from telemflow.llm.exact_duplicates import without_copies
from telemflow.llm.language import identify_languages, learn_languages
from telemflow.llm.near_duplicates import without_near_duplicates
from telemflow.llm.queries import tokenizer_path
from telemflow.llm.tables import written
from telemflow.llm.tokens import encode_texts
from telemflow.sources.tables import read_table

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language the network knows, with a score of 0.5 or more."""
    found = identify_languages(docs, learn_languages(docs))
    return found.filter(f"lang_pred <> 'und' AND score >= {LEAST_SCORE}").select(docs.columns)


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that agrees but for white space."""
    return without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return without_near_duplicates(docs, percent=80, size=5)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, tokenizer_path()).drop("text", "decoded")


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("benchmark text", no_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``.

    Null and empty texts go with the first stage, as they are in no language. Of repeated rows
    one stays. An empty table gives an empty result.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
