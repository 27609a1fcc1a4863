"""Queries that run user functions on rows, partitions and keyed values."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickvane import tables
from clickvane.operators import udx
from clickvane.session import run_dir
from clickvane.sinks.collector import PartitionFileCollector

def java_split(text: str | None, delimiter: str = ",") -> list[str] | None:
    """Python form of the Java-style split: trailing empty fields removed."""
    if text is None:
        return None
    if text == "":
        return [""]
    stripped = re.sub(re.escape(delimiter) + "+$", "", text)
    return stripped.split(delimiter) if stripped else []


def name_and_age(line: str | None) -> tuple:
    """The demo row function: second and fourth comma-separated fields of a person line."""
    fields = java_split(line) or []
    return (fields[1] if len(fields) > 1 else None, fields[3] if len(fields) > 3 else None)


def colon_tokens(line: str | None) -> list[tuple]:
    """The demo flat-map function: tokens holding ':' with their position in the line."""
    return [(i, t) for i, t in enumerate(java_split(line) or []) if ":" in t]


NAME_AGE = T.StructType([T.StructField("name", T.StringType()), T.StructField("age", T.StringType())])
POS_TOKEN = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType())])


def map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person line through the name-and-age row function."""
    lines = tables.load(spark, tables_dir, "person_lines")
    return udx.map_rows(lines, name_and_age, NAME_AGE, ["value"], keep=("file_name", "line_no"))


def flat_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token line through the colon-token flat-map function."""
    lines = tables.load(spark, tables_dir, "token_lines")
    return udx.flat_map_rows(lines, colon_tokens, POS_TOKEN, ["value"], keep=("file_name", "line_no"))


def map_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines through a partition function that copies its input."""
    lines = tables.load(spark, tables_dir, "archive_lines")
    return udx.map_partitions(lines, udx.copy_batches, lines.schema)


PAIR = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def token_counts_per_partition(batches):
    """A partition function emitting pairs: each token with its count in the partition."""
    counts: dict[str, int] = {}
    for batch in batches:
        for line in batch.column("value").to_pylist():
            for token in java_split(line) or []:
                counts[token] = counts.get(token, 0) + 1
    yield pa.RecordBatch.from_pydict({"key": list(counts), "value": list(counts.values())},
                                     schema=pa.schema([("key", pa.string()), ("value", pa.int64())]))


def map_partitions_to_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token lines through a partition function that emits (token, count) pairs."""
    lines = tables.load(spark, tables_dir, "token_lines").select("value")
    return udx.map_partitions(lines, token_counts_per_partition, PAIR)


def _sorted_nulls_first(values: list) -> list:
    return sorted(values, key=lambda v: (v is not None, v if v is not None else ""))


def _appended(values: list, value) -> list:
    values.append(value)  # in place: copying the list each time costs a hot key quadratic time
    return values


def _extended(values: list, more: list) -> list:
    values.extend(more)
    return values


def combine_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value lists per key built with create/add/merge functions, sorted, with their length."""
    pairs = tables.load(spark, tables_dir, "attribute_pairs")
    combined = udx.combine_by_key(
        pairs, "attr_key", "attr_value",
        create=lambda v: [v], add=_appended, merge=_extended,
        finish=_sorted_nulls_first, result_type=T.ArrayType(T.StringType()))
    return combined.select("attr_key", F.col("_result").alias("attr_values"),
                           F.size("_result").cast("bigint").alias("n_values"))


def foreach_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token line handed to a per-row callback that records it in a shared folder;
    returns what the collector holds afterwards."""
    lines = tables.load(spark, tables_dir, "token_lines")
    folder = f"{run_dir(spark, 'foreach-sink')}/collected"
    columns = ["file_name", "line_no", "value"]
    udx.foreach_partition(lines.select(*columns), PartitionFileCollector(folder, columns))
    return spark.read.parquet(folder)
