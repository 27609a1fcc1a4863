"""Laws that tie the queries together, checked on the small scale."""

from pyspark.sql import functions as F
from clickvane.plans import archive, tracking
from conftest import data_dir


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_rejects_and_scan_cover_every_line(spark):
    d = data_dir("sf0.001")
    lines = spark.read.parquet(f"{d}/archive_lines.parquet").count()
    assert archive.archive_rejects(spark, d).count() + archive.archive_scan(spark, d).count() == lines
    assert archive.archive_scan(spark, d).select("genre").count() == archive.archive_scan(spark, d).count()


def test_roll_counts_sum_to_totals(spark):
    d = data_dir("sf0.001")
    by_roll = archive.genre_counts_by_roll(spark, d).groupBy("genreId", "genre").agg(
        F.sum("cnt").cast("bigint").alias("cnt"))
    assert _as_set(by_roll) == _as_set(archive.total_counts(spark, d))


def test_decoded_and_rejected_cover_distinct_records(spark):
    d = data_dir("odd")
    distinct = spark.read.parquet(f"{d}/tracking_messages.parquet").select(
        "kafka_partition", "kafka_offset").distinct().count()
    assert tracking.decode_envelopes(spark, d).count() + tracking.message_rejects(spark, d).count() == distinct


def test_windows_sum_to_all_views(spark):
    d = data_dir("sf0.001")
    summed = tracking.tumbling_counts(spark, d).groupBy("genreId", "genre").agg(
        F.sum("cnt").cast("bigint").alias("cnt"))
    assert _as_set(summed) == _as_set(tracking.all_view_counts(spark, d))


def test_reject_summary_counts_every_reject(spark):
    d = data_dir("odd")
    summary = tracking.message_reject_summary(spark, d)
    total = summary.agg(F.sum("n_messages")).first()[0]
    assert total == tracking.message_rejects(spark, d).count()
    assert {r["reason"] for r in summary.collect()} <= {"null_value", "not_json", "no_events"}


def test_skip_empty_batches_against_brute_force(spark):
    import json

    d = data_dir("sf0.001")
    stamps = [r[0] for r in spark.read.parquet(f"{d}/tracking_messages.parquet").select(
        (F.floor(F.unix_micros("record_ts") / 10_000_000)).alias("w")).distinct().collect()]
    docs: dict[int, dict] = {}
    for r in tracking.tumbling_counts(spark, d).select(
            (F.unix_micros("window_start") / 10_000_000).cast("long").alias("w"), "genreId", "genre", "cnt").collect():
        if r["genreId"] is None or r["genreId"] == "null":
            continue
        best = docs.setdefault(r["w"], {}).get(r["genreId"])
        cand = (r["cnt"], r["genre"] is not None, r["genre"] or "")
        if best is None or cand > best:
            docs[r["w"]][r["genreId"]] = cand
    expected = {}
    last = None
    for w in sorted(stamps):
        if w in docs:
            last = (w, {k: {"eventName": (v[2] if v[1] else None), "count": str(v[0])} for k, v in docs[w].items()})
        if last is not None:
            expected[w] = last
    got = {}
    for r in tracking.skip_empty_batches(spark, d).select(
            (F.unix_micros("window_start") / 10_000_000).cast("long").alias("w"),
            (F.unix_micros("visible_from") / 10_000_000).cast("long").alias("v"), "body").collect():
        got[r["w"]] = (r["v"], json.loads(r["body"]))
    assert got == expected
