"""User code on rows, partitions and keyed values.

Built-in column expressions are the fast path; these operators run user Python where
expressions cannot state the logic. Rows travel to Python in Arrow batches, never one by one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.udtf import UserDefinedTableFunction

from clickvane.session import ship_package

HELD_VALUES = 200_000  # values whose combiners a task holds at once


def map_rows(df: DataFrame, fn: Callable, schema: T.StructType, inputs: list[str],
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn(*input_values) -> tuple`` to every row; one output record per row.

    Runs as an Arrow-batched Python UDF returning a struct, expanded into ``schema``'s fields.
    """
    ship_package(df.sparkSession)
    udf = F.udf(fn, schema, useArrow=True)
    return df.select(*keep, udf(*[F.col(c) for c in inputs]).alias("_r")).select(
        *keep, *[F.col("_r")[f.name].alias(f.name) for f in schema.fields])


def flat_map_rows(df: DataFrame, fn: Callable, schema: T.StructType, inputs: list[str],
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn(*input_values) -> iterable of tuples`` to every row; zero or more rows each."""
    ship_package(df.sparkSession)
    made = table_function(fn, schema)(*[F.col(c).outer() for c in inputs])
    return df.alias("_row").lateralJoin(made.alias("_made")).select(
        *[F.col(f"_row.{c}") for c in keep], *[F.col(f"_made.{f.name}") for f in schema.fields])


def table_function(fn: Callable, schema: T.StructType) -> UserDefinedTableFunction:
    """``fn(*values) -> iterable of tuples`` as a table function for lateral joins.

    If ``fn`` is a generator, its rows leave one by one, however many an input row gives. After
    ``spark.udtf.register(name, ...)`` SQL can use it: ``SELECT ... FROM t, LATERAL name(t.x)``.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    return F.udtf(Rows, returnType=schema)


def map_partitions(df: DataFrame, fn: Callable[[Iterator], Iterable], schema,
                   arrow: bool = True) -> DataFrame:
    """Apply ``fn`` once per partition to the iterator of its Arrow record batches (or pandas
    frames when ``arrow`` is False); ``fn`` yields batches of ``schema``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema) if arrow else df.mapInPandas(fn, schema)


def copy_batches(batches: Iterator) -> Iterator:
    """A partition function that returns its input unchanged."""
    yield from batches


def combine_by_key(df: DataFrame, key: str, value: str,
                   create: Callable, add: Callable, merge: Callable,
                   finish: Callable, result_type: T.DataType, fan_in: int = 32,
                   held: int = HELD_VALUES) -> DataFrame:
    """Aggregate each key's values with user ``create``, ``add`` and ``merge`` functions.

    Three phases, none of which holds a hot key's raw rows in one task:

    1. per partition, values are folded into one combiner per key (map-side combine); after every
       ``held`` values the combiners are handed on, so memory does not grow with the partition;
    2. partial combiners are merged per (key, bucket of source partitions), ``fan_in`` buckets;
    3. the few combiners left per key are merged, and ``finish`` maps the result to a value
       of ``result_type``.

    Combiners cross the shuffle pickled. Null keys form one group.
    """
    ship_package(df.sparkSession)
    key_type = to_arrow_type(df.schema[key].dataType)
    partial_schema = T.StructType([
        T.StructField("_key", df.schema[key].dataType),
        T.StructField("_bucket", T.IntegerType()),
        T.StructField("_comb", T.BinaryType()),
    ])

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        bucket = TaskContext.get().partitionId() % fan_in
        combiners: dict = {}

        def handed_on() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(combiners), key_type), pa.array([bucket] * len(combiners), pa.int32()),
                                   pa.array([pickle.dumps(c) for c in combiners.values()], pa.binary())],
                                  ["_key", "_bucket", "_comb"])
            combiners.clear()
            return out

        folded = 0
        for batch in batches:  # Arrow keeps integers with nulls as integers
            for k, v in zip(batch[key].to_pylist(), batch[value].to_pylist()):
                combiners[k] = add(combiners[k], v) if k in combiners else create(v)
                folded += 1
                if folded % held == 0:
                    yield handed_on()
        if combiners:
            yield handed_on()

    def merge_group(frame: pd.DataFrame) -> pd.DataFrame:
        combs = [pickle.loads(b) for b in frame["_comb"]]
        total = combs[0]
        for c in combs[1:]:
            total = merge(total, c)
        return pd.DataFrame([(frame["_key"].iloc[0], 0, pickle.dumps(total))],
                            columns=["_key", "_bucket", "_comb"])

    partial = df.select(key, value).mapInArrow(fold_partition, partial_schema)
    merged = partial.groupBy("_key", "_bucket").applyInPandas(merge_group, partial_schema)
    final = merged.groupBy("_key").applyInPandas(merge_group, partial_schema)
    decode = F.udf(lambda b: finish(pickle.loads(b)), result_type, useArrow=True)
    return final.select(F.col("_key").alias(key), decode("_comb").alias("_result"))


def foreach_partition(df: DataFrame, callback: Callable[[Iterator], None]) -> None:
    """Run ``callback`` on the executors once per partition, for its side effects."""
    ship_package(df.sparkSession)
    df.foreachPartition(callback)
