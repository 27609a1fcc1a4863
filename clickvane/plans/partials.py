"""All-time totals kept up to date from stored counts per archive roll.

A run lists the archive's files and counts only the rolls whose files are new or changed since the
last run. Their counts replace the stored ones, those of removed rolls go, and the totals are the
sum of the stored counts: a few rows per roll, however many views it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickvane.operators import statistics
from clickvane.session import hadoop_fs, path_exists
from clickvane.sources import archive, documents

# A roll without countable views is one row with a null genreId, so that it is not counted again.
STATE = "roll_label string, mark bigint, genreId string, genre string, cnt bigint"


def _roll(path: str) -> Column:
    """The roll of a file; files without a label in their path form one roll together."""
    return F.coalesce(archive.roll_label_of_path(path), F.lit(""))


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """The stored versions of the counts, oldest first, unfinished ones included."""
    if not path_exists(spark, folder):
        return []
    fs, path = hadoop_fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def update_partials(spark: SparkSession, archive_root: str, folder: str) -> DataFrame:
    """Bring the counts in ``folder`` up to date with the archive; returns them (``STATE``).

    Every run writes a new version next to the older ones, which readers may still use. A run that
    fails leaves the last complete version in force.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(archive_root)
             .select("path", _roll("path").alias("roll_label"),
                     F.xxhash64("path", "length", "modificationTime").alias("mark")))  # contents stay unread
    # Listed once: a file that changes while it is counted must look changed to the next run.
    files = files.checkpoint()
    rolls = files.groupBy("roll_label").agg(F.bit_xor("mark").alias("mark"))

    versions = _versions(spark, folder)
    complete = [v for v in versions if path_exists(spark, f"{folder}/{v}/_SUCCESS")]
    if complete:
        stored = spark.read.schema(STATE).parquet(f"{folder}/{complete[-1]}")
        changed = rolls.join(stored, ["roll_label", "mark"], "left_anti")
        paths = [r["path"] for r in files.join(changed, "roll_label", "left_semi").select("path").collect()]
    else:
        stored, changed, paths = spark.createDataFrame([], STATE), rolls, [archive_root]
    state = stored.join(rolls, ["roll_label", "mark"], "left_semi").select(*stored.columns)
    if paths:
        lines = archive.read_archive_files(spark, paths).select(_roll("file_path").alias("roll_label"), "value")
        counts = statistics.drop_missing_keys(statistics.genre_counts(
            archive.archive_scan(lines, keep=("roll_label",)), by=("roll_label",)))
        state = state.unionByName(changed.join(counts, "roll_label", "left").select(
            "roll_label", "mark", *statistics.GROUP, F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))
    number = int(versions[-1].removeprefix("version-")) + 1 if versions else 0
    target = f"{folder}/version-{number:09d}"
    state.write.parquet(target)
    return spark.read.schema(STATE).parquet(target)


def refresh_totals(spark: SparkSession, archive_root: str, folder: str, store: str) -> DataFrame:
    """Update the stored counts, publish the totals document, and return the totals."""
    state = statistics.drop_missing_keys(update_partials(spark, archive_root, folder))
    totals = state.groupBy(*statistics.GROUP).agg(F.sum("cnt").alias("cnt"))
    documents.upsert(statistics.totals_document(totals), store)
    return totals
