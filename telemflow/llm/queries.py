"""Jobs over a folder of tables: each reads whole tables and returns all its results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemflow.llm import personal_data, secrets
from telemflow.llm.chat import rotate_perspectives
from telemflow.llm.contamination import find_benchmark_text
from telemflow.llm.divergence import compare_sources
from telemflow.llm.exact_duplicates import mark_copies
from telemflow.llm.language import held_out, identify_languages, learn_languages
from telemflow.llm.near_duplicates import link_near_duplicates
from telemflow.llm.quality import judge_quality
from telemflow.llm.recompression import remove_repeated_words
from telemflow.llm.suffix_ranks import remove_repeated_strings
from telemflow.llm.tokens import encode_texts
from telemflow.llm.whitening import whiten
from telemflow.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda x: x["kind"].isin(*kinds))


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    return [F.size(_of(spans, kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a network trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of the token ids and of the text they give back."""
    found = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path(), packed_ids=True)
    n_tokens = (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens")
    return found.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 35-word sequences that occur elsewhere."""
    found = remove_repeated_words(read_table(spark, data_dir, "documents"), width=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, kinds = F.col("personal_data"), ("email", "ip", "card", "phone")
    return found.select("doc_id", *_counts(spans, kinds), F.sha2(_listed(_of(spans, *kinds)), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans, kinds = F.col("secrets"), ("assign", "access", "hex")
    return found.select("doc_id", *_counts(spans, kinds), F.sha2(_listed(_of(spans, *kinds)), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in 10-word windows of benchmark items."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), width=10)
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"), width=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree by 85 percent or more."""
    found = link_near_duplicates(read_table(spark, data_dir, "documents"), percent=85, size=4)
    return found.select("doc_id", "n_shingles", "component_id")


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text for each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which row of its group of equal texts stays."""
    found = mark_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether the certified rules keep it."""
    found = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 16 leading components, with a variance of 1."""
    return whiten(read_table(spark, data_dir, "embeddings"), components=16)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms mark them."""
    return compare_sources(read_table(spark, data_dir, "documents"), min_docs=10, top_terms=10)
