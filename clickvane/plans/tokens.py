"""Queries over comma-separated token lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvane import tables
from clickvane.functions.text import split_fields as split_expr
from clickvane.operators import keyed, partitions
from clickvane.session import run_dir

LINE_KEY = ("file_name", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "token_lines")


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line split on commas, Java-style."""
    return _lines(spark, tables_dir).select(*LINE_KEY, split_expr("value").alias("fields"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its position in the line."""
    return keyed.tokens(_lines(spark, tables_dir), keep=LINE_KEY)


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token occurrence as a (token, 1) pair."""
    return keyed.key_by_one(keyed.tokens(_lines(spark, tables_dir)))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each exact token over all lines."""
    return keyed.count_tokens(keyed.tokens(_lines(spark, tables_dir)))


def explode_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k:v`` tokens as key/value rows, repeated keys kept."""
    toks = keyed.tokens(_lines(spark, tables_dir), keep=LINE_KEY)
    return keyed.split_pairs(toks, keep=(*LINE_KEY, "pos"))


def concat_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's lines, in line order, joined with a comma after every line."""
    return partitions.concat_groups(_lines(spark, tables_dir), "file_name", "line_no", "value")


def token_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all token lines; each file's lines, joined, are written beside them."""
    work = run_dir(spark, "token-word-count")
    concat_partitions(spark, tables_dir).write.mode("overwrite").json(f"{work}/joined_lines")
    counts_path = f"{work}/word_counts"
    word_count(spark, tables_dir).write.mode("overwrite").parquet(counts_path)
    return spark.read.parquet(counts_path)


# Reference SQL (DuckDB) over token_lines. The split removes trailing empty fields: an empty
# line gives [''] and a line of only commas gives [].
SPLIT_SQL = """CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END"""
TOKENS_SQL = f"""SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, f[i] AS token
FROM (SELECT file_name, line_no, {SPLIT_SQL} AS f FROM token_lines) s,
  LATERAL (SELECT unnest(generate_series(1, len(f))) AS i) g"""
SPLIT_FIELDS_SQL = f"SELECT file_name, line_no, {SPLIT_SQL} AS fields FROM token_lines"
TOKENIZE_SQL = TOKENS_SQL
KEY_BY_SQL = f"SELECT token AS key, 1 AS value FROM ({TOKENS_SQL})"
WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token"
PAIR_PARTS_SQL = """CASE WHEN token = '' THEN [''] WHEN regexp_replace(token, ':+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(token, ':+$', ''), ':') END"""
EXPLODE_PAIRS_SQL = f"""SELECT file_name, line_no, pos, p[1] AS key, p[2] AS value
FROM (SELECT *, {PAIR_PARTS_SQL} AS p FROM ({TOKENS_SQL})) WHERE len(p) >= 2"""
FLAT_MAP_ROWS_SQL = f"SELECT file_name, line_no, pos, token FROM ({TOKENS_SQL}) WHERE token LIKE '%:%'"
CONCAT_PARTITIONS_SQL = """SELECT file_name, string_agg(value || ',', '' ORDER BY line_no) AS joined
FROM token_lines GROUP BY file_name"""
FOREACH_SINK_SQL = "SELECT file_name, line_no, value FROM token_lines"
