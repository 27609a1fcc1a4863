"""Queries over the tracking message log: decoding, flattening, per-event fields, batch and
window counts, and the increment document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickvane import tables
from clickvane.functions import text, time, url
from clickvane.operators import events, statistics
from clickvane.plans.archive import seeded_store
from clickvane.session import run_dir
from clickvane.sources import documents, messages

# Length of one replayed micro-batch, and of the tumbling windows.
BATCH_SECONDS = 10


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "tracking_messages")


def _decoded(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    raw = _messages(spark, tables_dir)
    if distinct:
        raw = messages.distinct_records(raw)
    return events.decode_messages(raw)



def _per_event(spark: SparkSession, tables_dir: str, **columns: Column) -> DataFrame:
    """Columns computed from each flattened event, one row per distinct event position.

    De-duplication happens after the projection, so only the few output columns shuffle.
    """
    envelopes = _decoded(spark, tables_dir).where(F.col("reason").isNull())
    flat = events.flatten_events(envelopes)
    out = flat.select(*events.EVENT_KEY, *[c.alias(n) for n, c in columns.items()])
    return out.distinct()


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable tracking envelopes, one per log position."""
    return events.decode_envelopes(_decoded(spark, tables_dir, distinct=True))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not envelopes, one per log position, with the reason.

    Copies are identical, so they are removed after classification, on the few reject rows.
    """
    return events.message_rejects(_decoded(spark, tables_dir)).distinct()


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes of every record as text, never failing on bad bytes."""
    return _messages(spark, tables_dir).select(
        "kafka_partition", "kafka_offset",
        text.decode_text("msg_key").alias("key_text"), text.decode_text("value").alias("value_text"))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event element of each envelope, with the envelope's context."""
    envelopes = events.decode_envelopes(_decoded(spark, tables_dir, distinct=True))
    return events.flatten_events(envelopes)


def project_events(spark: SparkSession, tables_dir: str, clock: int | None = None) -> DataFrame:
    """The 16-column flat event of every event; the clock is one value per run."""
    flat = events.flatten_events(_decoded(spark, tables_dir).where(F.col("reason").isNull()))
    return events.project_events(flat, clock).distinct()


def product_views(spark: SparkSession, tables_dir: str, clock: int | None = None) -> DataFrame:
    """Flat events flagged exactly '1', one per event position."""
    views = events.view_events(_decoded(spark, tables_dir), clock)
    return events.distinct_views(views)


def map_lookup(spark: SparkSession, tables_dir: str, key: str = "core:productView") -> DataFrame:
    """One case-sensitive key looked up in each event's properties."""
    return _per_event(spark, tables_dir, value=events.lookup("properties", key))


def ingest_time(spark: SparkSession, tables_dir: str, clock: int | None = None) -> DataFrame:
    """Each product view stamped with the batch clock in epoch milliseconds."""
    views = events.view_events(_decoded(spark, tables_dir), clock, columns=("serverTimestamp",))
    return events.distinct_views(views)


def parse_event_time(spark: SparkSession, tables_dir: str,
                     pattern: str = time.EVENT_TIME_PATTERN) -> DataFrame:
    """Each event's timestamp text as epoch milliseconds, 0 when it does not parse."""
    return _per_event(spark, tables_dir,
                      event_ms=time.parse_event_time(F.col("timestamp"), pattern))


def referer_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of each event's referer URL, '' when there is none."""
    return _per_event(spark, tables_dir,
                      host=url.referer_host(events.lookup("context", "referer")))


def referer_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First path segment of each event's referer URL, '' when absent."""
    return _per_event(spark, tables_dir,
                      section=url.referer_section(events.lookup("context", "referer")))


def roll_label(spark: SparkSession, tables_dir: str,
               seconds: int = time.ROLL_PERIOD_SECONDS) -> DataFrame:
    """Each distinct record time with its archive roll label."""
    ts = _messages(spark, tables_dir).select("record_ts").distinct()
    return ts.select("record_ts", time.roll_label("record_ts", seconds).alias("label"))


def windowed_views(decoded: DataFrame, seconds: int = BATCH_SECONDS,
                   columns: tuple[str, ...] = ("genreId", "genre")) -> DataFrame:
    """Distinct product views tagged with the start of their record-time window."""
    views = events.view_events(decoded, clock=0, columns=columns, carry=("record_ts",))
    views = events.distinct_views(views)
    return views.select(time.floor_time("record_ts", seconds).alias("window_start"), *columns)


def tumbling_counts(spark: SparkSession, tables_dir: str,
                    seconds: int = BATCH_SECONDS) -> DataFrame:
    """Product views per record-time window and exact genre pair; late records count in the
    window of their own time."""
    views = windowed_views(_decoded(spark, tables_dir), seconds)
    counts = statistics.genre_counts(views, by=("window_start",))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))
    return counts.select("window_start", end.alias("window_end"), "genreId", "genre", "cnt")


def first_batch_start(spark: SparkSession, tables_dir: str,
                      seconds: int = BATCH_SECONDS):
    """Start of the earliest record-time batch, the default batch of the one-batch queries."""
    row = _messages(spark, tables_dir).agg(
        time.floor_time(F.min("record_ts"), seconds).alias("s")).first()
    return None if row is None else row["s"]


def batch_counts(decoded: DataFrame, batch_start, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Product views per exact genre pair among records of one batch."""
    if batch_start is None:
        return decoded.where(F.lit(False)).select(
            F.lit(None).cast("string").alias("genreId"), F.lit(None).cast("string").alias("genre"),
            F.lit(0).cast("bigint").alias("cnt"))
    start = F.lit(batch_start).cast("timestamp")
    end = start + F.make_dt_interval(secs=F.lit(seconds))
    batch = decoded.where((F.col("record_ts") >= start) & (F.col("record_ts") < end))
    views = events.distinct_views(events.view_events(batch, 0, columns=statistics.GROUP))
    return statistics.genre_counts(views)


def increment_counts(spark: SparkSession, tables_dir: str, batch_start=None) -> DataFrame:
    """One batch's product views per genre pair; defaults to the earliest batch."""
    start = batch_start if batch_start is not None else first_batch_start(spark, tables_dir)
    return batch_counts(_decoded(spark, tables_dir), start)


def increment_document(spark: SparkSession, tables_dir: str, batch_start=None) -> DataFrame:
    """The ``meta`` document of one batch; no row when nothing is left to publish."""
    return statistics.increment_document(increment_counts(spark, tables_dir, batch_start))


def all_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over every distinct product view, taken as one batch."""
    views = events.view_events(_decoded(spark, tables_dir), 0, columns=statistics.GROUP)
    return statistics.genre_counts(events.distinct_views(views))


def publish_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store copy after upserting the ``meta`` document of all views as one batch."""
    work = run_dir(spark, "publish-increment")
    store = seeded_store(spark, tables_dir, work)
    counts_path = f"{work}/counts"
    all_view_counts(spark, tables_dir).write.parquet(counts_path)
    documents.upsert(statistics.increment_document(spark.read.parquet(counts_path)), store)
    return documents.read_store(spark, store)


def skip_empty_batches(spark: SparkSession, tables_dir: str,
                       seconds: int = BATCH_SECONDS) -> DataFrame:
    """The visible ``meta`` document after each batch, when empty batches publish nothing.

    Batches are the record-time windows holding at least one record. The latest publishing
    batch at or before each batch (its start and document together) is found per day with a
    window function, and carried over day boundaries from a small per-day table, so no single
    task sees every batch and the documents are computed once.
    """
    decoded = _decoded(spark, tables_dir)
    batches = (_messages(spark, tables_dir)
               .select(time.floor_time("record_ts", seconds).alias("window_start")).distinct())
    views = windowed_views(decoded, seconds)
    counts = statistics.genre_counts(views, by=("window_start",))
    docs = statistics.increment_body(statistics.increment_entries(counts, by=("window_start",)),
                                     by=("window_start",))
    # The per-window documents feed two branches below; a reliable checkpoint in the shared
    # folder computes them (and the decode under them) once.
    docs = docs.checkpoint()
    published = F.struct(F.col("window_start").alias("since"), F.col("body").alias("body"))
    marked = (batches.join(docs, "window_start", "left")
              .select("window_start", F.date_trunc("day", "window_start").alias("_day"),
                      F.when(F.col("body").isNotNull(), published).alias("_pub")))
    in_day = Window.partitionBy("_day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.select("*", F.last("_pub", ignorenulls=True).over(in_day).alias("_in_day"))
    per_day = marked.groupBy("_day").agg(F.max("_pub").alias("_day_last"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select("_day", F.last("_day_last", ignorenulls=True).over(before).alias("_carry"))
    visible = marked.join(carry, "_day").select(
        "window_start", F.coalesce("_in_day", "_carry").alias("_visible"))
    return visible.where(F.col("_visible").isNotNull()).select(
        "window_start", F.col("_visible.since").alias("visible_from"), F.col("_visible.body").alias("body"))


# Reference SQL (DuckDB): roll labels of record times, floored to 5 minutes in UTC.
ROLL_LABEL_SQL = """SELECT DISTINCT record_ts,
  strftime(time_bucket(INTERVAL 5 MINUTE, record_ts AT TIME ZONE 'UTC'), '%Y%m%d%H%M%S') AS label
FROM tracking_messages"""


def message_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and UTC day of their record time, one count per log
    position, for watching the feed's quality."""
    decoded = (_decoded(spark, tables_dir).where(F.col("reason").isNotNull())
               .select("kafka_partition", "kafka_offset", "record_ts", "reason").distinct())
    day = F.left(time.utc_text("record_ts"), F.lit(10)).alias("day")
    return decoded.groupBy(day, "reason").agg(F.count(F.lit(1)).alias("n_messages"))
