"""Plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path_or_glob: str) -> DataFrame:
    """Lines of every file matching a path or glob, on any Hadoop file system, as ``value``.

    Lines end at a line feed, which is removed; nothing else changes, and empty lines are kept. A glob whose root
    does not exist raises.
    """
    return spark.read.text(path_or_glob, lineSep="\n")
