"""The live jobs: archive product views, count them per batch, publish the increment.

Each micro-batch runs inside ``foreachBatch``:

1. records whose log position an earlier batch took are left out, whatever was delivered again
   after a restart; copies within the batch collapse after projection, on the small view rows;
2. rejects and product views are written under folders named by the batch, with dynamic partition
   overwrite, so a replayed batch rewrites its own output;
3. counts per 10-second record-time window and genre are written by hour, and the newest window
   that has ended is published as the ``meta`` document, counted over all batches so far. Late
   records correct their own window; they never bring an older window back.

The clock column is added in the streaming plan, where ``current_timestamp`` is the batch's
recorded time: a replayed batch gets the same clock and so the same roll folder.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickvane.functions.time import floor_time, roll_label, wall_clock_ms
from clickvane.operators import events, statistics
from clickvane.session import hadoop_fs, path_exists, run_dir
from clickvane.sinks import archive as archive_sink
from clickvane.sources import documents, messages

CLOCK = "_clock"
BATCH_SECONDS = 10
# Log positions are kept in folders of this many offsets; a batch reads only those it touches.
POSITION_BLOCK = 1_000_000
TAKEN = "lo bigint, hi bigint, kafka_partition int, block bigint, batch string"
COUNTS = "window_start timestamp, genreId string, genre string, cnt bigint, hour string, batch string"


@dataclass
class LiveOutputs:
    """Where a live job writes. ``store`` may be None to skip publishing."""
    archive: str
    rejects: str
    checkpoint: str
    counts: str | None = None
    store: str | None = None

    @property
    def positions(self) -> str:
        """Where the log positions taken so far are kept: beside the archive that holds them."""
        return f"{self.archive.rstrip('/')}-positions"


def checkpoint_tag(checkpoint: str) -> str:
    """A short stable name for a checkpoint, used in batch folder names so that a query
    started on a new checkpoint (whose batch ids restart at 0) cannot overwrite older output."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def write_rejects(decoded: DataFrame, root: str, batch: str) -> None:
    rejects = events.message_rejects(decoded).distinct().select(
        "kafka_partition", "kafka_offset", "reason", "value_text", F.lit(batch).alias("batch"))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(root))


def _block() -> Column:
    return F.floor(F.col("kafka_offset") / POSITION_BLOCK).cast("bigint")


def take_new(batch_df: DataFrame, root: str, batch: str) -> DataFrame:
    """The records whose positions no other batch has taken."""
    spark = batch_df.sparkSession
    touched = batch_df.select("kafka_partition", _block().alias("block")).distinct().collect()
    folders = [f"{root}/kafka_partition={p}/block={b}" for p, b in touched]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return batch_df
    taken = spark.read.schema(TAKEN).option("basePath", root).parquet(*folders).where(F.col("batch") != batch)
    same = ((batch_df["kafka_partition"] == taken["kafka_partition"]) & (_block() == taken["block"])
            & F.col("kafka_offset").between(taken["lo"], taken["hi"]))
    return batch_df.join(taken, same, "left_anti")


def record_taken(batch_df: DataFrame, root: str, batch: str) -> None:
    """Record the positions of a batch as ranges, one for each gap between its offsets."""
    positions = batch_df.select("kafka_partition", _block().alias("block"), "kafka_offset").distinct()
    place = F.row_number().over(Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset"))
    ranges = (positions.withColumn("run", F.col("kafka_offset") - place).groupBy("kafka_partition", "block", "run")
              .agg(F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")))
    (ranges.select("lo", "hi", "kafka_partition", "block", F.lit(batch).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kafka_partition", "block", "batch").parquet(root))


def publish_newest(spark: SparkSession, counts_root: str, store: str, clock: int, seconds: int) -> None:
    """Publish the newest window that ended by ``clock`` (epoch milliseconds), if there is any."""
    fs, root = hadoop_fs(spark, counts_root)
    hours = sorted((s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True)
    for hour in hours:  # the first one, unless its windows are still open
        counts = spark.read.schema(COUNTS).option("basePath", counts_root).parquet(f"{counts_root}/{hour}")
        ended = counts.where(F.unix_millis("window_start") + seconds * 1000 <= clock)
        newest = ended.agg(F.max(F.unix_micros("window_start"))).first()[0]
        if newest is not None:
            current = (ended.where(F.unix_micros("window_start") == newest).groupBy(*statistics.GROUP)
                       .agg(F.sum("cnt").alias("cnt")))
            documents.upsert(statistics.increment_document(current), store)
            return


def process_batch(batch_df: DataFrame, batch: str, out: LiveOutputs,
                  seconds: int = BATCH_SECONDS, count: bool = True) -> None:
    """Archive, count and publish one micro-batch of raw messages (with a clock column).

    Positions are recorded last: a batch that dies before is done again in full. Only if it dies between
    writing the archive and recording them, and the job then starts on a new checkpoint, does the archive
    hold its views twice; none is ever lost.
    """
    new = take_new(batch_df, out.positions, batch)
    taken = new.select(*messages.RECORD_KEY, CLOCK).persist()
    decoded = events.decode_messages(new, carry=("record_ts", CLOCK))
    # Kept are the few columns of views and rejects, spread by the shuffle that removes copies. Decoded
    # messages are many times their stored size, and a large file's would all be in one task.
    found = events.distinct_views(events.views_and_rejects(decoded, F.col(CLOCK), carry=("record_ts", CLOCK))).persist()
    try:
        write_rejects(found, out.rejects, batch)
        views = found.where("reason IS NULL").drop("reason", "value_text")
        archive_sink.write_batch(views, out.archive, batch)
        if count:
            _count(taken, views, batch, out, seconds)
        record_taken(taken, out.positions, batch)
    finally:
        found.unpersist()
        taken.unpersist()


def _count(taken: DataFrame, views: DataFrame, batch: str, out: LiveOutputs, seconds: int) -> None:
    """Write a batch's counts per window, and publish the newest window that has ended."""
    spark = taken.sparkSession
    windowed = views.select(floor_time("record_ts", seconds).alias("window_start"),
                            *statistics.GROUP)
    counts = statistics.drop_missing_keys(
        statistics.genre_counts(windowed, by=("window_start",)))
    hour = F.left(roll_label("window_start", 3600), F.lit(10))
    rows = counts.select("window_start", "genreId", "genre", "cnt", hour.alias("hour"), F.lit(batch).alias("batch"))
    # Few tasks write into each hour.
    (spark.sql("SELECT /*+ REBALANCE(hour) */ * FROM {rows}", rows=rows)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch").parquet(out.counts))
    clock = taken.agg(F.max(CLOCK)).first()[0]
    if out.store and clock is not None:
        publish_newest(spark, out.counts, out.store, clock, seconds)


def start_live_job(source: DataFrame, out: LiveOutputs, trigger: dict | None = None,
                   seconds: int = BATCH_SECONDS, count: bool = True, clock: Column | None = None):
    """Start the live job on a streaming message source; returns the ``StreamingQuery``.

    ``clock`` replaces the processing time (epoch milliseconds) that events are stamped with, as
    when stored messages are replayed.
    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a 10-second
    processing-time trigger, the batch interval of the live counts.
    """
    tag = checkpoint_tag(out.checkpoint)
    stamped = source.select("*", (wall_clock_ms() if clock is None else clock).alias(CLOCK))

    def run(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, f"{tag}-{batch_id:08d}", out, seconds, count)

    writer = (stamped.writeStream.foreachBatch(run)
              .option("checkpointLocation", out.checkpoint)
              .trigger(**(trigger or {"processingTime": f"{seconds} seconds"})))
    return writer.start()


def window_totals(spark: SparkSession, counts_root: str) -> DataFrame:
    """Counts per window and pair over all micro-batches; a window split across batches by
    late records is summed back together."""
    counts = spark.read.schema(COUNTS).parquet(counts_root)
    return (counts.groupBy("window_start", "genreId", "genre")
            .agg(F.sum("cnt").cast("bigint").alias("cnt")))


def start_record_stream(source: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Land raw records, copies within a batch collapsed, under ``batch=<id>`` folders."""
    tag = checkpoint_tag(checkpoint)

    def run(batch_df: DataFrame, batch_id: int) -> None:
        (messages.distinct_records(batch_df).select("*", F.lit(f"{tag}-{batch_id:08d}").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(out_root))

    writer = (source.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"})))
    return writer.start()


def start_refresh_loop(spark: SparkSession, refresh, period: str = "10 minutes"):
    """Call ``refresh()`` at start and then once per ``period``.

    A ``rate`` stream with a processing-time trigger provides the cadence; ``refresh`` should
    catch its own failures so that one bad run does not stop the later ones.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.foreachBatch(lambda _df, _id: refresh())
            .option("checkpointLocation", run_dir(spark, "refresh-loop"))
            .trigger(processingTime=period).start())
