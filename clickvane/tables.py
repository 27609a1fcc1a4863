"""Loading the input tables of the clickstream job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tracking_messages", "archive_lines", "person_lines", "occupation_lines", "token_lines",
    "attribute_pairs", "join_left", "join_right", "doc_store",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read lazily so that filters and column pruning reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
