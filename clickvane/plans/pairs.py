"""Queries over keyed pairs: value maps, keyed folds, joins and cogroups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickvane import tables
from clickvane.functions.text import null_as_text
from clickvane.operators import keyed


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "attribute_pairs")


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load(spark, tables_dir, "join_left"), tables.load(spark, tables_dir, "join_right")


def append_underscore(value):
    """The demo value function: the value's text followed by '_', null printed as 'null'."""
    return F.concat(null_as_text(value), F.lit("_"))


def map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair with '_' appended to its value."""
    return keyed.map_values(_pairs(spark, tables_dir), append_underscore, "attr_key", "attr_value")


def collect_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of each key in one sorted list."""
    return keyed.collect_sorted(_pairs(spark, tables_dir), "attr_key", "attr_value", "attr_values")


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of each word's weights."""
    left, _ = _sides(spark, tables_dir)
    return keyed.sum_by_key(left, "word", "weight")


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matching (left, right) pair of word rows."""
    left, right = _sides(spark, tables_dir)
    return keyed.null_safe_join(left, right, "word", "inner", "weight", "weight",
                                "left_weight", "right_weight")


def join_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs with their two weights added as a 64-bit integer."""
    joined = inner_join(spark, tables_dir)
    total = F.col("left_weight").cast("bigint") + F.col("right_weight").cast("bigint")
    return joined.select("word", total.alias("total"))


def left_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching pairs plus unmatched left rows with a null right weight."""
    left, right = _sides(spark, tables_dir)
    return keyed.null_safe_join(left, right, "word", "left", "weight", "weight",
                                "left_weight", "right_weight")


def cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of either side, the sorted weight lists of both sides."""
    left, right = _sides(spark, tables_dir)
    return keyed.cogroup_lists(left, right, "word", "weight", "left_weights", "right_weights")


# Reference SQL (DuckDB) over attribute_pairs, join_left and join_right. Keys match when equal
# or both null (IS NOT DISTINCT FROM).
MAP_VALUES_SQL = "SELECT attr_key, coalesce(attr_value, 'null') || '_' AS attr_value FROM attribute_pairs"
COLLECT_BY_KEY_SQL = """SELECT attr_key, list(attr_value ORDER BY attr_value ASC NULLS FIRST) AS attr_values
FROM attribute_pairs GROUP BY attr_key"""
COMBINE_BY_KEY_SQL = """SELECT attr_key, list(attr_value ORDER BY attr_value ASC NULLS FIRST) AS attr_values,
  count(*) AS n_values FROM attribute_pairs GROUP BY attr_key"""
REDUCE_BY_KEY_SQL = "SELECT word, CAST(sum(weight) AS BIGINT) AS total FROM join_left GROUP BY word"
INNER_JOIN_SQL = """SELECT l.word, l.weight AS left_weight, r.weight AS right_weight
FROM join_left l JOIN join_right r ON l.word IS NOT DISTINCT FROM r.word"""
JOIN_COMBINE_SQL = """SELECT l.word, CAST(l.weight AS BIGINT) + CAST(r.weight AS BIGINT) AS total
FROM join_left l JOIN join_right r ON l.word IS NOT DISTINCT FROM r.word"""
LEFT_OUTER_JOIN_SQL = """SELECT l.word, l.weight AS left_weight, r.weight AS right_weight
FROM join_left l LEFT JOIN join_right r ON l.word IS NOT DISTINCT FROM r.word"""
COGROUP_SQL = """WITH w AS (SELECT word FROM join_left UNION SELECT word FROM join_right),
l AS (SELECT word, list(weight ORDER BY weight ASC NULLS FIRST) AS ws FROM join_left GROUP BY word),
r AS (SELECT word, list(weight ORDER BY weight ASC NULLS FIRST) AS ws FROM join_right GROUP BY word)
SELECT w.word, coalesce(l.ws, []::INTEGER[]) AS left_weights, coalesce(r.ws, []::INTEGER[]) AS right_weights
FROM w LEFT JOIN l ON w.word IS NOT DISTINCT FROM l.word LEFT JOIN r ON w.word IS NOT DISTINCT FROM r.word"""
