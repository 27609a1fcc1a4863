"""A table that holds the current row of each key, brought up to date with one batch after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clickvane.ledger import Ledger

TABLE = "table"


def update_rows(new: DataFrame, key: str, root: str) -> DataFrame:
    """Bring the table under ``root`` up to date with ``new``, and return it.

    A key's row comes from ``new`` if it is there, otherwise from the table. ``status`` says ``new`` for
    keys that the table lacked, ``changed`` where any value differs, otherwise ``unchanged``. Keys in ``new``
    must be unique; rows with a null key are left out. The result is a new folder that counts once the ledger
    names it, so an interrupted run changes nothing, and readers may go on with the old one.
    """
    new = new.where(F.col(key).isNotNull())
    values = F.struct(*[c for c in new.columns if c != key])
    ledger = Ledger(new.sparkSession, f"{root}/ledger")
    while True:
        version, state = ledger.read()
        old = _read(new.sparkSession, state, new.schema)
        both = old.select(key, values.alias("old")).join(new.select(key, values.alias("new")), key, "full")
        status = (F.when(F.col("old").isNull(), "new")
                  .when(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")), "changed").otherwise("unchanged"))
        merged = both.select(key, F.coalesce("new", "old").alias("now"), status.alias("status")).select(key, "now.*", "status")
        folder = f"{root}/rows-{uuid.uuid4().hex}"
        merged.write.parquet(folder)
        if ledger.change(version, {TABLE: folder}):
            return new.sparkSession.read.schema(merged.schema).parquet(folder)


def _read(spark: SparkSession, state: dict, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(state[TABLE]) if TABLE in state else spark.createDataFrame([], schema)
