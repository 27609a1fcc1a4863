"""Live view counts per event-time window, with state that is bounded by a delay.

Spark keeps two kinds of state: the log positions seen, so that each view counts once, and the open
windows' counts. Both go once the newest record time is ``delay`` past them. Every trigger publishes the
counts that changed, so a late record corrects its own window and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.query import StreamingQuery

from clickvane.operators import events, statistics
from clickvane.streaming.jobs import BATCH_SECONDS

PUBLISHED = "window_start timestamp, genreId string, genre string, cnt bigint, batch bigint"


def changing_counts(source: DataFrame, delay: str, seconds: int = BATCH_SECONDS) -> DataFrame:
    """A stream of ``window_start, genreId, genre, cnt`` from a stream of messages, for update mode."""
    decoded = events.decode_messages(source.withWatermark("record_ts", delay))
    views = events.view_events(decoded, 0, columns=statistics.GROUP, carry=("record_ts",))
    views = statistics.drop_missing_keys(views).dropDuplicates([*events.EVENT_KEY, "record_ts"])
    counts = views.groupBy(F.window("record_ts", f"{seconds} seconds").alias("w"), *statistics.GROUP).agg(F.count("*").alias("cnt"))
    return counts.select(F.col("w.start").alias("window_start"), *statistics.GROUP, "cnt")


def start_window_counts(source: DataFrame, counts_root: str, checkpoint: str, delay: str,
                        seconds: int = BATCH_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Publish counts per window and genre under ``counts_root`` while the stream runs.

    A record counts for sure if its time is at most ``delay`` behind the newest one read before. A batch
    that runs again after a stop replaces what it had published. A new ``checkpoint`` starts counting
    afresh and needs a ``counts_root`` of its own.
    """
    def publish(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(counts_root))

    return (changing_counts(source, delay, seconds).writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{seconds} seconds"})).start())


def published_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The last count published for each window and genre."""
    return (spark.read.schema(PUBLISHED).parquet(counts_root).groupBy("window_start", *statistics.GROUP)
            .agg(F.max_by("cnt", "batch").alias("cnt")))
