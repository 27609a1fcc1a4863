"""The rolling JSON-lines archive of flat product-view events.

Each event is one line of compact JSON (keys sorted, nulls omitted) under a ``roll=<label>``
folder, the label being the event's clock floored to the roll period in UTC. Writes are Spark
jobs committed as a whole, so a batch's lines are either all visible or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickvane.functions.json import render_json
from clickvane.functions.time import ROLL_PERIOD_SECONDS, roll_label
from clickvane.schemas import FLAT_EVENT_COLUMNS


def archive_rows(events: DataFrame, roll_seconds: int = ROLL_PERIOD_SECONDS) -> DataFrame:
    """``roll, value`` rows: the roll label of each event's clock and its JSON line."""
    label = roll_label(F.timestamp_millis("serverTimestamp"), roll_seconds)
    rows = events.select(label.alias("roll"), render_json(FLAT_EVENT_COLUMNS).alias("value"))
    # Few tasks write into each roll, more only where a roll is large: adaptive execution splits it.
    return events.sparkSession.sql("SELECT /*+ REBALANCE(roll) */ * FROM {rows}", rows=rows)


def write_batch(events: DataFrame, root: str, batch: str,
                roll_seconds: int = ROLL_PERIOD_SECONDS) -> None:
    """Append one micro-batch under ``root/roll=<label>/batch=<batch>/``.

    Dynamic partition overwrite replaces exactly this batch's folders, so a replayed batch
    rewrites its own output instead of adding a second copy.
    """
    rows = archive_rows(events, roll_seconds).select("value", "roll", F.lit(batch).alias("batch"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("roll", "batch").text(root))


def write_run(events: DataFrame, folder: str, roll_seconds: int = ROLL_PERIOD_SECONDS) -> None:
    """Write a whole batch run under ``folder/roll=<label>/``, replacing the folder's
    previous content, so rerunning the same input replaces its own output."""
    rows = archive_rows(events, roll_seconds).select("value", "roll")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("roll").text(folder))


def compact_rolls(lines: DataFrame, out: str, roll: str = "roll_label",
                  order: tuple[str, ...] = ("file_path", "line_no")) -> None:
    """Rewrite each roll's lines as one file under ``out/roll_label=<label>/``.

    Lines are kept exactly, blank and malformed ones included. Each roll is hashed to one
    task, which writes its single file; dynamic partition overwrite swaps in a roll's new file
    only when the job commits, and rewriting the same rolls leaves the output unchanged.
    The original small files are left to the archive's retention policy.
    """
    (lines.repartition(roll).sortWithinPartitions(roll, *order)
     .select("value", roll)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(roll).text(out))
