"""The standalone totals job, its refresh loop, and the batching law of the counts."""

import json
import time

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from clickvane import cli
from clickvane.operators import statistics
from clickvane.plans import archive as plans, partials
from clickvane.sources import archive, documents
from clickvane.streaming import jobs
from conftest import data_dir


def test_totals_command_publishes_once(spark, scratch):
    root = f"{scratch}/archive"
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/archive_lines.parquet")
    lines.select("value").write.text(f"{root}/roll=20261102000000")
    cli.main(["totals", "--archive", root, "--store", f"{scratch}/store", "--once"])
    body = documents.read_store(spark, f"{scratch}/store").first()["body"]
    expected = plans.total_counts(spark, data_dir("sf0.001"))
    got = {(e["eventId"], e["eventName"]): int(e["visitCount"]) for e in json.loads(body)["totalEvents"]}
    assert got == {(r["genreId"], r["genre"]): r["cnt"] for r in expected.collect()}


def test_refresh_loop_survives_a_failed_run(spark):
    calls = []

    def refresh():
        calls.append(time.time())
        if len(calls) == 1:
            try:
                raise RuntimeError("made-up failure of the first run")
            except RuntimeError:
                return

    query = jobs.start_refresh_loop(spark, refresh, period="1 second")
    try:
        deadline = time.time() + 60
        while len(calls) < 3 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(calls) >= 3


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=2, max_value=6), st.integers(min_value=0, max_value=1000))
def test_batch_counts_sum_to_totals_for_any_batching(spark, batches, seed):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/archive_lines.parquet").select(
        "value", (F.abs(F.hash("file_path", "line_no", F.lit(seed))) % batches).alias("batch"))
    events = archive.archive_scan(lines, keep=("batch",))
    per_batch = statistics.drop_missing_keys(statistics.genre_counts(events, by=("batch",)))
    summed = per_batch.groupBy("genreId", "genre").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    total = plans.total_counts(spark, data_dir("sf0.001"))
    assert {tuple(r) for r in summed.collect()} == {tuple(r) for r in total.collect()}


def test_partial_counts_follow_a_changing_archive(spark, scratch):
    """Rolls are added, rewritten and emptied; only those that changed are read again."""
    root, stored = f"{scratch}/archive", f"{scratch}/partials"

    def write(roll, *genres):  # made-up views
        lines = spark.createDataFrame([(json.dumps({"genreId": g, "genre": "x"}),) for g in genres], "value string")
        lines.coalesce(1).write.mode("overwrite").text(f"{root}/roll={roll}")

    def check():
        totals = partials.refresh_totals(spark, root, stored, f"{scratch}/store")
        expected = plans.totals_from_lines(archive.read_archive_files(spark, root))
        assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.collect()))

    write("20261102000000", "a", "b", "null")
    write("20261102000500", "null")
    check()
    check()  # nothing changed
    write("20261102001000", "b", "")
    write("20261102000000", "a", "a", "a")
    check()
    write("20261102001000")
    check()
    body = documents.read_store(spark, f"{scratch}/store").first()["body"]
    assert json.loads(body) == {"totalEvents": [{"eventId": "a", "eventName": "x", "visitCount": "3"}]}
