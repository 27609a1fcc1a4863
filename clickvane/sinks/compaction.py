"""Compaction of the live archive: one file per closed roll, beside the batches' small files.

A ledger names the compacted file of each roll and the batches that it holds. Readers take that
file and whatever batches came later, so every line is there once before, during and after a
compaction. The small files stay for older readers until the archive's retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickvane.functions.time import ROLL_PERIOD_SECONDS
from clickvane.ledger import Ledger
from clickvane.session import hadoop_fs
from clickvane.sources import archive


def _ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger(spark, f"{root.rstrip('/')}/_compacted/ledger")


def _batches(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The batches archived under each roll label."""
    fs, pattern = hadoop_fs(spark, f"{root.rstrip('/')}/roll=*/batch=*")
    out: dict[str, list[str]] = {}
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        out.setdefault(path.getParent().getName().removeprefix("roll="), []).append(path.getName())
    return out


def _paths(root: str, label: str, batches: list[str], known: dict) -> list[str]:
    """What holds a roll's lines: its compacted file, and the batches that came after it."""
    late = sorted(set(batches) - set(known.get("batches", [])))
    return ([known["file"]] if known else []) + [f"{root.rstrip('/')}/roll={label}/{b}" for b in late]


def compact_archive(spark: SparkSession, root: str, now: dt.datetime | None = None,
                    roll_seconds: int = ROLL_PERIOD_SECONDS) -> int:
    """Write every closed roll under ``root`` that has new batches as one file; returns how many.

    A roll is closed once ``now`` (UTC, the clock by default) is ``roll_seconds`` past its label. Late
    batches of a roll compacted before are taken in by the next run. A run that is interrupted, or overtaken
    by another, leaves files that no reader sees.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    closed = (now - dt.timedelta(seconds=roll_seconds)).strftime("%Y%m%d%H%M%S")
    while True:
        version, known = _ledger(spark, root).read()
        rolls = {label: batches for label, batches in _batches(spark, root).items()
                 if label <= closed and set(batches) - set(known.get(label, {}).get("batches", []))}
        if not rolls:
            return 0
        paths = [p for label, batches in rolls.items() for p in _paths(root, label, batches, known.get(label, {}))]
        lines = archive.read_archive_files(spark, paths)
        target = f"{root.rstrip('/')}/_compacted/files-{uuid.uuid4().hex}"
        (lines.select("value", archive.roll_label_of_path("file_path").alias("roll")).repartition("roll")
         .write.partitionBy("roll").text(target))
        done = {label: {"file": f"{target}/roll={label}", "batches": sorted(batches)} for label, batches in rolls.items()}
        if _ledger(spark, root).change(version, done):
            return len(done)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``file_path, value`` of every line of a live archive, compacted or not."""
    _, known = _ledger(spark, root).read()
    paths = [p for label, batches in _batches(spark, root).items() for p in _paths(root, label, batches, known.get(label, {}))]
    # Rolls whose small files are gone are in their compacted file alone.
    paths += [roll["file"] for roll in known.values() if roll["file"] not in set(paths)]
    return archive.read_archive_files(spark, paths or root)
