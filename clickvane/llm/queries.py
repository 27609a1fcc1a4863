"""Named queries: each applies one operator of this package to a whole table of a folder.

The operators return their real results (texts, spans, files); the queries reduce these to one
comparable row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickvane.llm import (
    bpe, exact_duplicates, language_id, ngram_jaccard, quality, ranked_search, repeated_passages, sequence_packing,
    source_mixing, token_files, toxicity, vector_join,
)
from clickvane.tables import load


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: five-word shingles, similarity 0.75 or more."""
    return ngram_jaccard.near_duplicates(load(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each of ``documents`` without passages of 35 words that occur again."""
    out = repeated_passages.remove_repeated_passages(load(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of ``documents`` have the same text, and which of them stays."""
    return exact_duplicates.exact_duplicates(load(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of 0.95 or more."""
    return vector_join.near_vectors(load(spark, tables_dir, "embeddings"))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token-id files, end id 2 after each, and read them back.
    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(load(spark, tables_dir, "documents"), path, end_id=2)
    return token_files.read_documents(files)


WORDS = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each of ``documents`` goes into a mix of 150% of all words, by source weights."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "source", F.expr(WORDS).alias("size"))
    plan = source_mixing.plan_mix(docs, "size", SOURCE_WEIGHTS, share=1.5)
    return plan.select("doc_id", F.col("size").cast("bigint").alias("size"), "source_size", "target",
                       (F.col("size") * F.size("shards")).cast("bigint").alias("taken"), "source", "shards")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the words of ``documents``, one end mark after each, go in training sequences."""
    return sequence_packing.pack_documents(load(spark, tables_dir, "documents"), f"{WORDS} + 1")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each of ``documents``, learnt from ``labels``."""
    return toxicity.toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each of ``documents``, learnt from the ``lang`` of two thirds of them."""
    return language_id.identify_language(load(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each of ``documents``, learnt from ``labels``."""
    return quality.quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Check sums of the token ids of ``documents`` and of the text decoded from them.
    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(load(spark, tables_dir, "documents"), path)
    return bpe.decode_texts(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best by its terms."""
    return ranked_search.ranked_search(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
