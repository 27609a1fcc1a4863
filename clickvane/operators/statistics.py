"""Genre view counts and the documents built from them.

Counting is a grouped ``count`` with map-side partial aggregation: each task pre-aggregates
its rows, so only one row per genre and task crosses the shuffle, however hot a genre is. The
documents fold the small count table (one row per genre) into a single JSON body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

GROUP = ["genreId", "genre"]

# Document keys and field names of the published documents.
INCREMENT_KEY = "meta"
TOTALS_KEY = "REAL_TOTAL_COUNT"


def genre_counts(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Events per exact ``(genreId, genre)`` pair, plus any extra grouping columns in front.

    Null is one group; strings are compared exactly.
    """
    return events.groupBy(*by, *GROUP).agg(F.count(F.lit(1)).alias("cnt"))


def valid_genre_id(c: str | Column = "genreId") -> Column:
    """A genre id is missing when null or exactly the text 'null'; '' and 'NULL' are ids."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "null")


def drop_missing_keys(counts: DataFrame) -> DataFrame:
    """Remove count groups whose genre id is missing."""
    return counts.where(valid_genre_id())


def preferred_name(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """For each genre id, the one pair a keyed document keeps: the highest count, then the
    greatest name, a null name losing to any text."""
    best = F.max(F.struct(F.col("cnt"), F.col("genre"))).alias("_best")
    return (counts.groupBy(*by, "genreId").agg(best)
            .select(*by, "genreId", F.col("_best.genre").alias("genre"),
                    F.col("_best.cnt").alias("cnt")))


def increment_entries(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The entries of the increment document, one row per kept genre id."""
    return preferred_name(drop_missing_keys(counts), by)


def increment_body(entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Fold entries into ``{genreId: {"eventName": genre, "count": "<cnt>"}}`` bodies.

    One row per group of ``by`` that has at least one entry; with no ``by``, one row or none.
    A null name is written as JSON null.
    """
    entry = F.struct(F.col("genreId").alias("key"),
                     F.struct(F.col("genre").alias("eventName"),
                              F.col("cnt").cast("string").alias("count")).alias("value"))
    folded = entries.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return folded.where(F.size("_entries") > 0).select(
        *by, F.to_json(F.map_from_entries("_entries"), {"ignoreNullFields": "false"}).alias("body"))


def increment_document(counts: DataFrame) -> DataFrame:
    """The ``meta`` document of one batch's counts: one ``doc_key, body`` row, or none."""
    return increment_body(increment_entries(counts)).select(
        F.lit(INCREMENT_KEY).alias("doc_key"), "body")


def totals_document(counts: DataFrame) -> DataFrame:
    """The ``REAL_TOTAL_COUNT`` document: always exactly one row.

    Elements are sorted by eventId then eventName, by code point with nulls first; both names
    of an id with two names stay; an empty input gives an empty ``totalEvents`` array.
    """
    element = F.struct(F.col("genreId").alias("eventId"), F.col("genre").alias("eventName"),
                       F.col("cnt").cast("string").alias("visitCount"))
    folded = counts.agg(F.sort_array(F.collect_list(element)).alias("totalEvents"))
    return folded.select(
        F.lit(TOTALS_KEY).alias("doc_key"),
        F.to_json(F.struct("totalEvents"), {"ignoreNullFields": "false"}).alias("body"))


def counter_document(counter: DataFrame) -> DataFrame:
    """A flat counter ``{"eventId", "eventName", "count"}`` as the ``meta`` document.

    ``counter`` holds at most one count row; no row gives no document.
    """
    body = F.to_json(F.struct(F.col("genreId").alias("eventId"), F.col("genre").alias("eventName"),
                              F.col("cnt").cast("string").alias("count")),
                     {"ignoreNullFields": "false"})
    return counter.select(F.lit(INCREMENT_KEY).alias("doc_key"), body.alias("body"))


def top_counter(counts: DataFrame) -> DataFrame:
    """The count row with the highest count; ties go to the smallest id, then smallest name."""
    return counts.orderBy(F.col("cnt").desc(), F.col("genreId").asc_nulls_first(),
                          F.col("genre").asc_nulls_first()).limit(1)


def rename_report(counts: DataFrame) -> DataFrame:
    """Pairs of genre ids seen under two or more names, with the name a keyed document keeps.

    A null name counts as a name. ``chosen`` marks the highest count, then the greatest name.
    """
    per_id = counts.groupBy("genreId").agg(
        F.count(F.lit(1)).alias("_names"),
        F.max(F.struct(F.col("cnt"), F.col("genre"))).alias("_best"))
    multi = per_id.where(F.col("_names") >= 2)
    joined = counts.join(multi, "genreId")
    chosen = (F.col("cnt") == F.col("_best.cnt")) & F.col("genre").eqNullSafe(F.col("_best.genre"))
    return joined.select("genreId", "genre", "cnt", chosen.alias("chosen"))
