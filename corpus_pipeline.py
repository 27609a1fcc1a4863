"""From raw documents to packed training sequences, as stages that each apply one operator.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before kept,
and returns a DataFrame. All but the last return the columns of ``docs``. ``run`` writes each
result as Parquet to the shared folder and reads it again for the next stage, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvane.llm.exact_duplicates import exact_duplicates
from clickvane.llm.ngram_jaccard import near_duplicates
from clickvane.llm.queries import SOURCE_WEIGHTS, WORDS
from clickvane.llm.sequence_packing import pack_documents
from clickvane.llm.source_mixing import mix_documents
from clickvane.llm.toxicity import toxicity
from clickvane.session import stored
from clickvane.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that the toxicity models reject."""
    scores = toxicity(docs, load(spark, tables_dir, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    copies = exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """150% of all words by source weights; a document is a row for each time it is taken."""
    return mix_documents(docs, WORDS, SOURCE_WEIGHTS, share=1.5)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document, cut up where too long, in training sequences."""
    return pack_documents(docs, f"{WORDS} + 1")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact de-duplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` of ``tables_dir``."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
