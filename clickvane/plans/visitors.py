"""Queries about the people behind page and product views: sessions, audiences, shared genres,
suggestions, the way to the checkout, and who is the same person."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from clickvane import tables
from clickvane.functions.time import utc_day
from clickvane.operators import events
from clickvane.operators.components import connected_components
from clickvane.operators.statistics import valid_genre_id
from clickvane.plans.archive import ARCHIVE_PARSE_SQL
from clickvane.session import ship_package, stored
from clickvane.sources import archive

SESSION_GAP_SECONDS = 1800
MATRIX_CELLS = 1 << 22  # 32 MB
FUNNEL = ("product", "cart", "checkout")


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived views whose visitor is known."""
    lines = tables.load(spark, tables_dir, "archive_lines").select("value")
    events = archive.archive_scan(lines).select("visitorId", "genreId", "serverTimestamp")
    return events.where("visitorId IS NOT NULL")


def _slot(ms: str, length: int) -> Column:
    """A number for the stretch of at most ``length`` milliseconds that a time lies in."""
    return F.expr(f"{ms} div {length} - if({ms} < 0, 1, 0)")


def sessions(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of ``visitorId, serverTimestamp, genreId`` views: a view more than ``gap_seconds``
    after the visitor's last one starts a new session.

    Views in one stretch of the gap's length always share a session. They are summed up per stretch
    first, before the shuffle, so that a very busy visitor is at most 48 rows a day to put in order.
    """
    gap = gap_seconds * 1000
    stretches = views.groupBy("visitorId", _slot("serverTimestamp", gap).alias("slot")).agg(
        F.min("serverTimestamp").alias("start_ms"), F.max("serverTimestamp").alias("end_ms"),
        F.count("*").alias("views"), F.collect_set(F.when(valid_genre_id(), F.col("genreId"))).alias("genres"))
    in_order = Window.partitionBy("visitorId").orderBy("slot")
    # The first stretch has none before it; a difference too great for the type is a gap as well.
    pause = F.try_subtract("start_ms", F.lag("end_ms").over(in_order))
    stretches = stretches.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
    numbered = stretches.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("visitorId", "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("views").alias("views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("genres")))).cast("bigint").alias("genres")).drop("session")


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each visit lasted and how much was viewed in it; views without a time are left out."""
    return sessions(_views(spark, tables_dir).where("serverTimestamp <> 0"))


def genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of each genre per UTC day, and how many of them had never viewed it before. Views
    without a time, or with one that is no date, are left out."""
    views = _views(spark, tables_dir).where(valid_genre_id())
    seen = views.select("genreId", "visitorId", utc_day("serverTimestamp").alias("view_day")).where("view_day IS NOT NULL").distinct()
    first = F.min("view_day").over(Window.partitionBy("genreId", "visitorId"))  # a row for each day
    return seen.withColumn("first_day", first).groupBy("view_day", "genreId").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("view_day") == F.col("first_day")).alias("new_visitors"))


def genre_coviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of genres with common visitors, their number, and their share of either's visitors.

    Visitors with the same set of genres are counted together before any pair is made, so the pairs
    grow with the different sets and not with the visitors.
    """
    return coviews(_viewed_genres(spark, tables_dir))


def _viewed_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _views(spark, tables_dir).where(valid_genre_id()).select("visitorId", "genreId").distinct()


def coviews(views: DataFrame) -> DataFrame:
    """The pairs of ``genre_coviews`` from distinct ``visitorId, genreId`` rows."""
    sets = (views.groupBy("visitorId").agg(F.sort_array(F.collect_list("genreId")).alias("genres"))
            .groupBy("genres").agg(F.count("*").alias("n")))
    each = sets.select("n", "genres", F.posexplode("genres").alias("at", "genre_a"))
    later = F.expr("slice(genres, at + 2, size(genres))")
    pairs = (each.select("n", "genre_a", F.explode(later).alias("genre_b"))
             .groupBy("genre_a", "genre_b").agg(F.sum("n").alias("visitors")))
    totals = views.groupBy("genreId").agg(F.count("*").alias("total"))
    of_a = totals.select(F.col("genreId").alias("genre_a"), F.col("total").alias("total_a"))
    of_b = totals.select(F.col("genreId").alias("genre_b"), F.col("total").alias("total_b"))
    either = F.col("total_a") + F.col("total_b") - F.col("visitors")
    return pairs.join(of_a, "genre_a").join(of_b, "genre_b").select(
        "genre_a", "genre_b", "visitors", (F.col("visitors") / either).alias("similarity"))


def suggestions(views: DataFrame, k: int = 3) -> DataFrame:
    """``visitorId, rank, genreId, score``: the ``k`` genres most similar to what a visitor has viewed
    (distinct ``visitorId, genreId`` rows), without those viewed already.

    A genre's score is the sum of its similarities to the viewed ones. Scores that are equal to nine
    decimals are ordered by genre. Visitors with the same genres are scored once.
    """
    pairs = stored(coviews(views), "coviews")
    visitors = stored(views.groupBy("visitorId").agg(F.sort_array(F.collect_list("genreId")).alias("genres")), "genre-sets")
    # A number of partitions, as there is much more to compute for these few rows than their size tells.
    parts = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = best_similar(visitors.select("genres").repartition(parts, "genres").distinct(), pairs, k)
    return visitors.join(chosen, "genres").select("visitorId", "rank", "genreId", "score")


def best_similar(sets: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``genres, rank, genreId, score``: the ``k`` best genres for each of the distinct sets ``genres``.

    Nearly every genre is similar to some genre of a set, so a row for each would be many times the input.
    Instead each task adds up rows of the similarity matrix and keeps a set's best. A larger matrix is taken
    in blocks of columns of at most ``MATRIX_CELLS``, one after the other.
    """
    spark = sets.sparkSession
    ship_package(spark)
    similar = pairs.selectExpr("genre_a AS genre", "genre_b AS genreId", "similarity").unionByName(
        pairs.selectExpr("genre_b AS genre", "genre_a AS genreId", "similarity"))
    genres = similar.select("genreId").distinct().sort("genreId").toArrow()["genreId"].combine_chunks()
    width = max(1, MATRIX_CELLS // max(1, len(genres)))
    schema = "genres array<string>, genreId string, score double"
    found = spark.createDataFrame([], schema)
    for first in range(0, len(genres), width):
        names = genres[first:first + width]
        block = similar.where(F.col("genreId").between(names[0].as_py(), names[-1].as_py())).toArrow()
        matrix = np.zeros((len(genres), len(names)))
        matrix[pc.index_in(block["genre"], genres).to_numpy(), pc.index_in(block["genreId"], names).to_numpy()] = block["similarity"]
        best = sets.mapInArrow(_best_columns(matrix, genres, first, k), schema)
        found = found.unionByName(stored(best, "suggested"))
    order = Window.partitionBy("genres").orderBy(F.round("score", 9).desc(), "genreId")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_columns(matrix: np.ndarray, genres: pa.Array, first: int, k: int):
    """For batches of ``genres`` sets: the columns of ``matrix``, which begin at genre ``first``, with the ``k``
    highest sums above 0 over a set's rows."""
    def best(viewed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = matrix[viewed].sum(axis=0)
        own = viewed - first
        scores[own[(own >= 0) & (own < len(scores))]] = 0
        rounded = np.round(scores, 9)
        least = np.partition(rounded, -k)[-k] if k < len(rounded) else 0
        at = np.flatnonzero((rounded >= least) & (scores > 0))
        at = at[np.argsort(-rounded[at], kind="stable")][:k]
        return at + first, scores[at]

    def run(batches):
        for batch in batches:
            sets = batch["genres"]
            rows, codes = pc.list_parent_indices(sets).to_numpy(), pc.index_in(pc.list_flatten(sets), genres)
            known = codes.is_valid().to_numpy(zero_copy_only=False)
            rows, codes = rows[known], codes.drop_null().to_numpy()
            ends = np.searchsorted(rows, np.arange(len(sets) + 1))
            found = [best(codes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            if found:
                of = np.repeat(np.arange(len(sets)), [len(at) for at, _ in found])
                yield pa.record_batch([sets.take(pa.array(of)), genres.take(pa.array(np.concatenate([at for at, _ in found]))),
                                       pa.array(np.concatenate([s for _, s in found]))], ["genres", "genreId", "score"])

    return run


def visitor_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three genres for each visitor that fit what they have viewed but are new to them."""
    return suggestions(_viewed_genres(spark, tables_dir))


def funnel(pages: DataFrame, steps: tuple[str, str, str] = FUNNEL) -> DataFrame:
    """``siteSections, viewed, carted, checked_out``: how many visitors of a section's product pages
    went on to a cart page, and from there to a checkout page, of any section.

    ``pages`` has ``visitorId, siteSections, pageName`` and ``at``, any value that orders a visitor's
    pages. The kind of a page is its name up to the first colon. Null visitors are left out, and a null
    section is one section. Repeated rows change nothing.

    Only three times of a visitor matter beside the first product page of each section: the last cart
    page, the last checkout page, and the last cart page before that. So no visitor's pages are ever sorted.
    """
    product, cart, checkout = steps
    pages = pages.withColumn("kind", F.substring_index("pageName", ":", 1)).where(
        F.col("visitorId").isNotNull() & F.col("kind").isin(*steps))
    pages = stored(pages.select("visitorId", "siteSections", "kind", "at"), "funnel-pages")
    first = pages.where(F.col("kind") == product).groupBy("visitorId", "siteSections").agg(F.min("at").alias("seen"))
    left = pages.where(F.col("kind") == checkout).groupBy("visitorId").agg(F.max("at").alias("left"))
    carts = pages.where(F.col("kind") == cart).join(left, "visitorId", "left").groupBy("visitorId").agg(
        F.max("at").alias("cart"), F.max(F.when(F.col("at") < F.col("left"), F.col("at"))).alias("bought"))
    return first.join(carts, "visitorId", "left").groupBy("siteSections").agg(
        F.count("*").alias("viewed"), F.count_if(F.col("seen") < F.col("cart")).alias("carted"),
        F.count_if(F.col("seen") < F.col("bought")).alias("checked_out"))


def checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors get from each section's product pages to the cart and the checkout."""
    decoded = events.decode_messages(tables.load(spark, tables_dir, "tracking_messages"))
    flat = events.flatten_events(decoded.where("reason IS NULL"), carry=("record_ts",))
    return funnel(flat.select(
        events.lookup("context", "visitorId").alias("visitorId"),
        *[events.lookup("properties", name).alias(name) for name in ("siteSections", "pageName")],
        F.struct("record_ts", *events.EVENT_KEY).alias("at")))


def identities(visits: DataFrame) -> DataFrame:
    """``visitorId, person_id, visitors, logins`` from rows of ``visitorId`` and ``login`` (null for none).

    Visitors who share a login are one person, and so are those linked by a chain of shared logins.
    ``person_id`` is the person's smallest visitorId; ``visitors`` and ``logins`` count what the person
    has. Null visitors are left out. A login links its visitors to the first of them, so one that very many
    use makes as many links, not pairs.
    """
    visits = stored(visits.where("visitorId IS NOT NULL").select("visitorId", "login").distinct(), "visits")
    logins = visits.where("login IS NOT NULL").groupBy("login").agg(F.min("visitorId").alias("first"))
    people = connected_components(visits.join(logins, "login").select(F.col("visitorId").alias("a"), F.col("first").alias("b")))

    def person(rows: DataFrame, visitor: str) -> DataFrame:
        return rows.join(people, F.col(visitor) == F.col("node"), "left").withColumn("person_id", F.coalesce("component", visitor))

    visitors = person(visits.select("visitorId").distinct(), "visitorId").select("visitorId", "person_id")
    had = person(logins, "first").groupBy("person_id").agg(F.count("*").alias("logins"))
    sizes = visitors.groupBy("person_id").agg(F.count("*").alias("visitors")).join(had, "person_id", "left")
    return visitors.join(sizes, "person_id").select(
        "visitorId", "person_id", "visitors", F.coalesce("logins", F.lit(0)).alias("logins"))


# Reference SQL (DuckDB), written row by row instead of with partial sums.
_VIEWS_SQL = f"""SELECT visitorId, genreId, serverTimestamp AS ms FROM ({ARCHIVE_PARSE_SQL})
WHERE ok AND visitorId IS NOT NULL"""
VISITOR_SESSIONS_SQL = f"""WITH v AS (SELECT * FROM ({_VIEWS_SQL}) WHERE ms <> 0),
marked AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY visitorId ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM v),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY visitorId ORDER BY ms) AS session FROM marked)
SELECT visitorId, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS views,
  count(DISTINCT CASE WHEN genreId <> 'null' THEN genreId END) AS genres
FROM numbered GROUP BY visitorId, session"""
GENRE_AUDIENCE_SQL = f"""WITH v AS (SELECT DISTINCT genreId, visitorId, CAST(make_timestamp(ms * 1000) AS DATE) AS view_day
  FROM ({_VIEWS_SQL}) WHERE ms <> 0 AND genreId <> 'null'),
f AS (SELECT genreId, visitorId, min(view_day) AS first_day FROM v GROUP BY ALL)
SELECT view_day, genreId, count(*) AS visitors, count(*) FILTER (view_day = first_day) AS new_visitors
FROM v JOIN f USING (genreId, visitorId) GROUP BY view_day, genreId"""
GENRE_COVIEWS_SQL = f"""WITH v AS (SELECT DISTINCT genreId, visitorId FROM ({_VIEWS_SQL}) WHERE genreId <> 'null'),
t AS (SELECT genreId, count(*) AS total FROM v GROUP BY genreId),
p AS (SELECT a.genreId AS genre_a, b.genreId AS genre_b, count(*) AS visitors
  FROM v a JOIN v b ON a.visitorId = b.visitorId AND a.genreId < b.genreId GROUP BY ALL)
SELECT genre_a, genre_b, visitors, visitors / (ta.total + tb.total - visitors) AS similarity
FROM p JOIN t ta ON ta.genreId = genre_a JOIN t tb ON tb.genreId = genre_b"""
VISITOR_SUGGESTIONS_SQL = f"""WITH v AS (SELECT DISTINCT genreId, visitorId FROM ({_VIEWS_SQL}) WHERE genreId <> 'null'),
c AS ({GENRE_COVIEWS_SQL}),
s AS (SELECT genre_a AS genre, genre_b AS other, similarity FROM c UNION ALL SELECT genre_b, genre_a, similarity FROM c),
scored AS (SELECT visitorId, other, sum(similarity) AS score FROM v JOIN s ON s.genre = v.genreId
  WHERE NOT EXISTS (FROM v known WHERE known.visitorId = v.visitorId AND known.genreId = other) GROUP BY ALL)
SELECT visitorId, row_number() OVER (PARTITION BY visitorId ORDER BY round(score, 9) DESC, other) AS rank, other AS genreId, score
FROM scored QUALIFY rank <= 3"""
