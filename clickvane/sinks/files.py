"""File exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvane.session import list_data_files


def single_file_text(df: DataFrame, out: str) -> None:
    """Write a one-column text DataFrame as exactly one part file, replacing ``out``.

    ``repartition(1)`` keeps the upstream work parallel and funnels only the final rows into
    the one writer task; ``coalesce(1)`` would run the whole plan in a single task.
    """
    df.repartition(1).write.mode("overwrite").text(out)


def single_file_json(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write rendered JSON lines into one part file and return the lines read back."""
    single_file_text(lines, out)
    files = list_data_files(spark, out)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {out}, found {len(files)}")
    return spark.read.text(out, lineSep="\n").withColumnRenamed("value", lines.columns[0])
