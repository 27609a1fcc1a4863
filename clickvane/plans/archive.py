"""Queries over the event archive: scans, rejects, totals, rolls and partition profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvane import tables
from clickvane.functions.json import render_json as render_json_expr
from clickvane.operators import partitions, statistics
from clickvane.schemas import FLAT_EVENT_COLUMNS
from clickvane.session import run_dir
from clickvane.sources import archive, documents

LINE_KEY = ("file_path", "line_no")

# The grouping query run on a registered view of archive events.
GENRE_COUNT_SQL = "select genreId, genre, count(*) cnt from {view} group by genre, genreId"

# Name under which archive events are registered for SQL.
EVENTS_VIEW = "archive_events"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "archive_lines")


def totals_from_lines(lines: DataFrame) -> DataFrame:
    """All-time product views per genre pair over archive lines, missing ids removed."""
    events = archive.archive_scan(lines.select("value")).select(*statistics.GROUP)
    return statistics.drop_missing_keys(statistics.genre_counts(events))


def total_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: archived product views per exact (genreId, genre), without missing ids."""
    return totals_from_lines(_lines(spark, tables_dir))


def publish_totals_job(spark: SparkSession, lines: DataFrame, store: str, work: str) -> DataFrame:
    """Count the archive, publish the totals document, and return the counts.

    The counts are written once to ``work`` and both the document and the returned rows read
    that table, so the archive is scanned once.
    """
    counts_path = f"{work}/genre_totals"
    totals_from_lines(lines).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    documents.upsert(statistics.totals_document(counts), store)
    return counts


def full_genre_totals_job(spark: SparkSession, archive_root: str, store: str,
                          work: str) -> DataFrame:
    """The rerunnable totals job over archive files under ``archive_root``.

    A missing root raises before anything is published; an empty root publishes empty totals.
    """
    lines = archive.read_archive_files(spark, archive_root)
    return publish_totals_job(spark, lines, store, work)


def seeded_store(spark: SparkSession, tables_dir: str, work: str) -> str:
    """A document store in ``work`` holding a copy of the ``doc_store`` table."""
    store = f"{work}/store"
    documents.upsert(tables.load(spark, tables_dir, "doc_store"), store)
    return store


def full_genre_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over the whole archive, published as the totals document of a store copy."""
    work = run_dir(spark, "full-genre-totals")
    store = seeded_store(spark, tables_dir, work)
    return publish_totals_job(spark, _lines(spark, tables_dir), store, work)


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat event rows of the archive lines that parse."""
    return archive.archive_scan(_lines(spark, tables_dir).select("value"))


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that the scan drops."""
    return archive.archive_rejects(_lines(spark, tables_dir))


def parse_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive line with ``ok`` and its parsed fields (null when not ok)."""
    return archive.parse_lines(_lines(spark, tables_dir)).drop("value")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines that are neither null nor empty."""
    return archive.drop_blank_lines(_lines(spark, tables_dir))


def drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines whose parse succeeded, with their position."""
    return archive.archive_scan(_lines(spark, tables_dir), keep=LINE_KEY)


def sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register archive events as a view, replacing an earlier one, and group them in SQL."""
    archive_scan(spark, tables_dir).createOrReplaceTempView(EVENTS_VIEW)
    return spark.sql(GENRE_COUNT_SQL.format(view=EVENTS_VIEW))


def drop_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL grouping result without genre ids that are null or 'null'."""
    return statistics.drop_missing_keys(sql_view(spark, tables_dir))


def render_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archive event re-rendered as compact JSON, keys sorted, nulls omitted."""
    events = archive.archive_scan(_lines(spark, tables_dir), keep=LINE_KEY)
    return events.select(*LINE_KEY, render_json_expr(FLAT_EVENT_COLUMNS).alias("json"))


def archive_directory_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All archive files as one table of flat events with their file path."""
    return archive.archive_scan(_lines(spark, tables_dir), keep=("file_path",))


def genre_counts_by_roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-roll partial counts; summed over rolls they give the all-time totals."""
    lines = _lines(spark, tables_dir).select(
        archive.roll_label_of_path("file_path").alias("roll_label"), "value")
    events = archive.archive_scan(lines, keep=("roll_label",))
    counts = statistics.genre_counts(events, by=("roll_label",))
    return statistics.drop_missing_keys(counts)


def genre_rename_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre ids seen under several names, with the name the increment document keeps."""
    return statistics.rename_report(total_counts(spark, tables_dir))


def repartition(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Archive lines spread over exactly ``n`` partitions, tagged with their index."""
    return partitions.tag_partition(partitions.redistribute(_lines(spark, tables_dir), n))


def partition_profile(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Rows per non-empty partition after hashing archive lines by file into ``n`` parts."""
    spread = partitions.redistribute(_lines(spark, tables_dir), n, "file_path")
    return partitions.partition_profile(spread)


# Reference SQL (DuckDB) over the archive_lines table, stating the scan rules independently of
# Spark's JSON reader: a line is kept when it (or its prefix up to the last '}') is valid JSON
# and an object, and its serverTimestamp is absent, a JSON integer or integer text.
ARCHIVE_PARSE_SQL = r"""
WITH src AS (
  SELECT file_path, line_no, value,
    CASE WHEN json_valid(value) THEN value
         WHEN json_valid(regexp_replace(value, '\}[^}]*$', '}'))
           THEN regexp_replace(value, '\}[^}]*$', '}') END AS j
  FROM archive_lines),
typed AS (
  SELECT *, json_type(j, '$.serverTimestamp') AS ts_type FROM src),
flagged AS (
  SELECT *, coalesce(j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND (ts_type IS NULL OR ts_type IN ('BIGINT', 'UBIGINT')
         OR (ts_type = 'VARCHAR'
             AND TRY_CAST(json_extract_string(j, '$.serverTimestamp') AS BIGINT) IS NOT NULL)), false) AS ok
  FROM typed)
SELECT file_path, line_no, value, ok,
  CASE WHEN ok THEN json_extract_string(j, '$.userAgent') END AS userAgent,
  CASE WHEN ok THEN json_extract_string(j, '$.ipaddress') END AS ipaddress,
  CASE WHEN ok THEN coalesce(TRY_CAST(json_extract_string(j, '$.serverTimestamp') AS BIGINT), 0) END AS serverTimestamp,
  CASE WHEN ok THEN json_extract_string(j, '$.pageName') END AS pageName,
  CASE WHEN ok THEN json_extract_string(j, '$.userId') END AS userId,
  CASE WHEN ok THEN json_extract_string(j, '$.visitorId') END AS visitorId,
  CASE WHEN ok THEN json_extract_string(j, '$.siteSections') END AS siteSections,
  CASE WHEN ok THEN json_extract_string(j, '$.coreProductView') END AS coreProductView,
  CASE WHEN ok THEN json_extract_string(j, '$.category') END AS category,
  CASE WHEN ok THEN json_extract_string(j, '$.subCategory') END AS subCategory,
  CASE WHEN ok THEN json_extract_string(j, '$.genre') END AS genre,
  CASE WHEN ok THEN json_extract_string(j, '$.genreId') END AS genreId,
  CASE WHEN ok THEN json_extract_string(j, '$.products') END AS products,
  CASE WHEN ok THEN json_extract_string(j, '$.host') END AS host,
  CASE WHEN ok THEN json_extract_string(j, '$.genreIdDetail') END AS genreIdDetail,
  CASE WHEN ok THEN json_extract_string(j, '$.referer') END AS referer
FROM flagged
"""

EVENT_COLUMNS_SQL = ", ".join(FLAT_EVENT_COLUMNS)

PARSE_JSON_SQL = f"SELECT * EXCLUDE (value) FROM ({ARCHIVE_PARSE_SQL})"
ARCHIVE_SCAN_SQL = f"SELECT {EVENT_COLUMNS_SQL} FROM ({ARCHIVE_PARSE_SQL}) WHERE ok"
ARCHIVE_REJECTS_SQL = f"SELECT file_path, line_no, value FROM ({ARCHIVE_PARSE_SQL}) WHERE NOT ok"
DROP_MALFORMED_SQL = f"SELECT file_path, line_no, {EVENT_COLUMNS_SQL} FROM ({ARCHIVE_PARSE_SQL}) WHERE ok"
ARCHIVE_DIRECTORY_UNION_SQL = f"SELECT file_path, {EVENT_COLUMNS_SQL} FROM ({ARCHIVE_PARSE_SQL}) WHERE ok"
DROP_BLANK_LINES_SQL = "SELECT file_path, line_no, value FROM archive_lines WHERE value IS NOT NULL AND value <> ''"
SQL_VIEW_SQL = f"""SELECT genreId, genre, count(*) AS cnt FROM ({ARCHIVE_PARSE_SQL}) WHERE ok
GROUP BY genreId, genre"""
TOTAL_COUNTS_SQL = f"""SELECT genreId, genre, count(*) AS cnt FROM ({ARCHIVE_PARSE_SQL})
WHERE ok AND genreId IS NOT NULL AND genreId <> 'null' GROUP BY genreId, genre"""
GENRE_COUNTS_BY_ROLL_SQL = f"""SELECT regexp_extract(file_path, 'trackevent_([0-9]{{14}})', 1) AS roll_label,
  genreId, genre, count(*) AS cnt FROM ({ARCHIVE_PARSE_SQL})
WHERE ok AND genreId IS NOT NULL AND genreId <> 'null' GROUP BY ALL"""
GENRE_RENAME_REPORT_SQL = f"""WITH t AS ({TOTAL_COUNTS_SQL}),
ranked AS (SELECT *, count(*) OVER (PARTITION BY genreId) AS names,
  row_number() OVER (PARTITION BY genreId ORDER BY cnt DESC, genre DESC NULLS LAST) AS rk FROM t)
SELECT genreId, genre, cnt, rk = 1 AS chosen FROM ranked WHERE names >= 2"""
ARCHIVE_COMPACTION_SQL = """SELECT regexp_extract(file_path, 'trackevent_([0-9]{14})', 1) AS roll_label, value
FROM archive_lines"""
MAP_PARTITIONS_SQL = "SELECT file_path, line_no, value FROM archive_lines"
