"""Queries that publish into, or read from, the document store."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickvane import tables
from clickvane.operators import events, statistics
from clickvane.plans.archive import publish_totals_job, seeded_store, total_counts
from clickvane.session import run_dir
from clickvane.sources import documents
from clickvane.sources.shared_documents import SharedDocuments, add_to_totals

log = logging.getLogger(__name__)


def publish_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store copy after upserting the totals document of the whole archive."""
    work = run_dir(spark, "publish-totals")
    store = seeded_store(spark, tables_dir, work)
    publish_totals_job(spark, tables.load(spark, tables_dir, "archive_lines"), store, work)
    return documents.read_store(spark, store)


def totals_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals document of the whole archive, as ``doc_key, body``."""
    return statistics.totals_document(total_counts(spark, tables_dir))


def publish_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store copy after replacing ``meta`` with the top genre counter."""
    work = run_dir(spark, "publish-counter")
    store = seeded_store(spark, tables_dir, work)
    counter = statistics.top_counter(total_counts(spark, tables_dir))
    documents.upsert(statistics.counter_document(counter), store)
    return documents.read_store(spark, store)


def document_read(spark: SparkSession, tables_dir: str, doc_key: str = "meta") -> DataFrame:
    """The entries of the current ``meta`` document."""
    return documents.document_entries(tables.load(spark, tables_dir, "doc_store"), doc_key)


def refresh_once(spark: SparkSession, lines: DataFrame, store: str, work: str) -> bool:
    """One refresh of the totals document. A failure is logged and leaves the previous
    document in place, since the document is written only after the counts are complete."""
    try:
        publish_totals_job(spark, lines, store, work)
        return True
    except Exception:
        log.exception("totals refresh failed; the previous document stays published")
        return False


def refresh_totals(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """The store after ``runs`` refreshes over an unchanged archive (identical each time)."""
    work = run_dir(spark, "refresh-totals")
    store = seeded_store(spark, tables_dir, work)
    lines = tables.load(spark, tables_dir, "archive_lines")
    done = [refresh_once(spark, lines, store, work) for _ in range(runs)]
    if not done[-1]:
        raise RuntimeError("the last refresh of the totals failed; see the log")
    return documents.read_store(spark, store)


def concurrent_publish(spark: SparkSession, tables_dir: str, writers: int = 8) -> DataFrame:
    """The store after several writers at once have added their views to one totals document.

    A writer has the log partitions that leave its number when divided by ``writers``, and publishes
    its counts day by day. Only counts per genre leave Spark.
    """
    work = run_dir(spark, "concurrent-publish")
    store = SharedDocuments(spark, f"{work}/documents")
    for row in tables.load(spark, tables_dir, "doc_store").toLocalIterator():
        store.put(row["doc_key"], row["body"], 0)
    store.update(statistics.TOTALS_KEY, lambda _: add_to_totals(None, []))

    decoded = events.decode_messages(tables.load(spark, tables_dir, "tracking_messages"))
    views = events.distinct_views(events.view_events(decoded, 0, columns=statistics.GROUP, carry=("record_ts",)))
    views = views.select(F.pmod("kafka_partition", F.lit(writers)).alias("writer"), F.to_date("record_ts").alias("day"), *statistics.GROUP)
    counts = statistics.drop_missing_keys(statistics.genre_counts(views, by=("writer", "day")))
    counts.write.partitionBy("writer", "day").parquet(f"{work}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{work}/counts")

    def publish(writer: int) -> None:
        batches: dict = {}
        for row in counts.where(F.col("writer") == writer).collect():
            batches.setdefault(row["day"], []).append((row["genreId"], row["genre"], row["cnt"]))
        for batch in batches.values():
            store.update(statistics.TOTALS_KEY, lambda body: add_to_totals(body, batch))

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(publish, range(writers)))
    return store.table().select("doc_key", "body")
