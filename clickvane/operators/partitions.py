"""Partition-level operators: redistribution, profiles and per-group concatenation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def redistribute(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Exactly ``n`` partitions: round-robin without keys, hashed by the keys otherwise.

    Adaptive execution keeps an explicit partition count.
    """
    return df.repartition(n, *keys) if keys else df.repartition(n)


def tag_partition(df: DataFrame) -> DataFrame:
    """Add the 0-based index of the partition each row is in, as ``partition``."""
    return df.select(F.spark_partition_id().alias("partition"), *df.columns)


def partition_profile(df: DataFrame) -> DataFrame:
    """One row per non-empty partition: its index and row count."""
    return (df.select(F.spark_partition_id().alias("partition"))
            .groupBy("partition").agg(F.count(F.lit(1)).alias("n_rows")))


def concat_groups(df: DataFrame, group: str, order: str, value: str,
                  terminator: str = ",", chunk_rows: int = 4096) -> DataFrame:
    """Concatenate each group's values in ``order``, each followed by ``terminator``.

    Done in two levels so that no single task sorts a whole hot group: rows are first
    concatenated per (group, chunk of ``chunk_rows`` consecutive order values), in parallel,
    then each group joins its chunk strings in chunk order. The final row per group is the
    result itself; only chunk strings reach it.
    """
    chunk = F.floor(F.col(order) / chunk_rows).alias("_chunk")
    item = F.struct(F.col(order).alias("o"), F.concat(F.col(value), F.lit(terminator)).alias("v"))
    parts = (df.select(F.col(group), chunk, item.alias("_item"))
             .groupBy(group, "_chunk")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list("_item")),
                                           lambda x: x["v"]), "").alias("_part")))
    whole = (parts.groupBy(group)
             .agg(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts")))
    return whole.select(group, F.array_join(F.transform("_parts", lambda x: x["_part"]), "")
                        .alias("joined"))
