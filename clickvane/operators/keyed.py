"""Operators on keyed pairs and token lines: tokenising, keyed folds, joins and cogroups.

Lists per key are built from pre-aggregated ``(key, value, count)`` rows: duplicates collapse
map-side before the shuffle, so a hot key costs one row per distinct value per task rather
than one per occurrence. Joins match null keys to each other, as keyed pairs do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickvane.functions.text import split_fields


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per comma-separated token with its 0-based position ``pos``."""
    return lines.select(*keep, F.posexplode(split_fields(value)).alias("pos", "token")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "token")


def key_by_one(toks: DataFrame, token: str = "token") -> DataFrame:
    """Each token as a ``(key, 1)`` pair."""
    return toks.select(F.col(token).alias("key"), F.lit(1).alias("value"))


def count_tokens(toks: DataFrame, token: str = "token") -> DataFrame:
    """Occurrences of each exact token, with map-side partial counts."""
    return toks.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def split_pairs(toks: DataFrame, token: str = "token", keep: tuple[str, ...] = ()) -> DataFrame:
    """``k:v`` tokens as ``(key, value)``; further parts are ignored, and tokens with fewer
    than two parts (after removing trailing empty parts) give no row."""
    parts = split_fields(token, ":")
    staged = toks.select(*keep, parts.alias("_p"))
    return staged.where(F.size("_p") >= 2).select(
        *keep, F.col("_p")[0].alias("key"), F.col("_p")[1].alias("value"))


def map_values(pairs: DataFrame, fn, key: str = "key", value: str = "value") -> DataFrame:
    """Replace each value by ``fn(value_column)`` and keep its key."""
    return pairs.select(F.col(key), fn(F.col(value)).alias(value))


def sum_by_key(pairs: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of each key's non-null values as a 64-bit integer; null when all are null."""
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def _value_counts(pairs: DataFrame, keys: list[str], value: str) -> DataFrame:
    return pairs.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def _expand(counted: Column, value_type: str) -> Column:
    """An array of ``(value, n)`` structs, sorted, expanded into a flat list with repeats."""
    return F.flatten(F.transform(
        F.sort_array(counted),
        lambda x: F.array_repeat(x["v"].cast(value_type), x["n"].cast("int"))))


def collect_sorted(pairs: DataFrame, key: str, value: str, out: str,
                   value_type: str = "string") -> DataFrame:
    """Every value of each key in one list, duplicates and nulls kept, sorted ascending with
    nulls first. Null keys form one group."""
    counted = _value_counts(pairs, [key], value)
    folded = counted.groupBy(key).agg(
        F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))).alias("_vc"))
    return folded.select(key, _expand(F.col("_vc"), value_type).alias(out))


def null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str,
                   left_value: str, right_value: str, left_as: str, right_as: str) -> DataFrame:
    """Join two pair tables on ``key`` where null keys match each other.

    Planned as an equi-join, so it shuffles by key or broadcasts a small side; adaptive
    execution splits a skewed key's partition across tasks.
    """
    a = left.select(F.col(key).alias("_lk"), F.col(left_value).alias(left_as))
    b = right.select(F.col(key).alias("_rk"), F.col(right_value).alias(right_as))
    joined = a.join(b, a["_lk"].eqNullSafe(b["_rk"]), how)
    return joined.select(F.col("_lk").alias(key), left_as, right_as)


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, value: str,
                  left_out: str, right_out: str, value_type: str = "int") -> DataFrame:
    """For each key of either side, the sorted value lists of both sides (empty when absent).

    The sides are tagged and unioned, pre-aggregated per (key, side, value), and grouped once.
    """
    tagged = (left.select(key, value, F.lit(0).alias("_side"))
              .unionByName(right.select(key, value, F.lit(1).alias("_side"))))
    counted = _value_counts(tagged, [key, "_side"], value)
    item = F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))
    folded = counted.groupBy(key).agg(
        F.collect_list(F.when(F.col("_side") == 0, item)).alias("_l"),
        F.collect_list(F.when(F.col("_side") == 1, item)).alias("_r"))
    return folded.select(key, _expand(F.col("_l"), value_type).alias(left_out),
                         _expand(F.col("_r"), value_type).alias(right_out))
