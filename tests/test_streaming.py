"""The live job on a small golden stream, fed one batch per restart."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickvane.plans.archive import full_genre_totals_job
from clickvane.schemas import MESSAGE
from clickvane.sources import archive, documents, messages
from clickvane.streaming import jobs

# Made-up tracking messages, one list per batch.
GOLDEN = [
    ['{"account":"a1","context":{"userId":"u1","referer":"https://shop.example.com/rock/1"},"events":['
     '{"name":"pv","properties":{"core:productView":"1","genreId":"g1","genre":"Rock"}},'
     '{"properties":{"core:productView":"1","genreId":"g1","genre":"Rock"}},'
     '{"properties":{"core:productView":"0","genreId":"g2","genre":"Jazz"}}]}',
     '{"events":[{"properties":{"core:productView":1,"genreId":"g2"}},'
     '{"properties":{"core:productView":"1","genreId":"","genre":"Blank"}}]}'],
    ['{"events":[]}', '{"events":[{"properties":{"core:productView":"true","genreId":"g1","genre":"Rock"}}]}'],
    ['{"events":[{"properties":{"core:productView":"1","genreId":"null","genre":"X"}},'
     '{"properties":{"core:productView":"1"}}]}'],
    ['{"events":[{"properties":{"core:productView":"1","genreId":"g1","genre":"Rock"}},'
     '{"properties":{"core:productView":"1","genreId":"g1","genre":"Rockabilly"}}]}', "not json"],
]
ARCHIVED = [4, 0, 2, 2]
META_AFTER = [
    {"": {"eventName": "Blank", "count": "1"}, "g1": {"eventName": "Rock", "count": "2"},
     "g2": {"eventName": None, "count": "1"}},
    None, None,
    {"g1": {"eventName": "Rockabilly", "count": "1"}},
]
TOTALS = {"totalEvents": [
    {"eventId": "", "eventName": "Blank", "visitCount": "1"},
    {"eventId": "g1", "eventName": "Rock", "visitCount": "3"},
    {"eventId": "g1", "eventName": "Rockabilly", "visitCount": "1"},
    {"eventId": "g2", "eventName": None, "visitCount": "1"}]}

SCHEMA = ("kafka_partition int, kafka_offset long, topic string, msg_key binary, value binary, "
          "record_ts timestamp")
T0 = dt.datetime(2026, 11, 2, 10, 0, 0)


def _write_batch(spark, folder, n, offset):
    ts = T0 + dt.timedelta(seconds=10 * n + 1)
    data = [(0, offset + i, "web_tracking", None, bytearray(v.encode()), ts) for i, v in enumerate(GOLDEN[n])]
    # A redelivered copy of the batch's first record must count once.
    data.append(data[0])
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return offset + len(GOLDEN[n])


def test_golden_stream_with_restarts(spark, scratch):
    source_dir = f"{scratch}/source"
    out = jobs.LiveOutputs(archive=f"{scratch}/archive", rejects=f"{scratch}/rejects",
                           checkpoint=f"{scratch}/checkpoint", counts=f"{scratch}/counts",
                           store=f"{scratch}/store")
    documents.upsert(spark.createDataFrame([("other", '{"keep":1}')], "doc_key string, body string"), out.store)
    offset = 0
    archived_total = 0
    previous_meta = None
    for n in range(len(GOLDEN)):
        offset = _write_batch(spark, source_dir, n, offset)
        query = jobs.start_live_job(messages.file_stream(spark, source_dir), out,
                                    trigger={"availableNow": True})
        query.awaitTermination()
        archived = archive.archive_scan(archive.read_archive_files(spark, out.archive)).count()
        assert archived - archived_total == ARCHIVED[n]
        archived_total = archived
        store = dict((r["doc_key"], r["body"]) for r in documents.read_store(spark, out.store).collect())
        meta = json.loads(store["meta"]) if "meta" in store else None
        expected = META_AFTER[n] if META_AFTER[n] is not None else previous_meta
        assert meta == expected
        assert store["other"] == '{"keep":1}'
        previous_meta = meta
    rejects = spark.read.parquet(out.rejects).select("reason").collect()
    assert [r["reason"] for r in rejects] == ["not_json"]
    totals_store = f"{scratch}/totals_store"
    counts = full_genre_totals_job(spark, out.archive, totals_store, f"{scratch}/work")
    assert counts.count() == 4
    body = documents.read_store(spark, totals_store).where("doc_key = 'REAL_TOTAL_COUNT'").first()["body"]
    assert json.loads(body) == TOTALS


def test_replayed_batch_overwrites_its_own_archive(spark, scratch):
    from clickvane.sinks import archive as sink
    views = spark.createDataFrame([("g1", "Rock", "1", 1_793_578_000_000)],
                                  "genreId string, genre string, coreProductView string, serverTimestamp long")
    for c in ["userAgent", "ipaddress", "pageName", "userId", "visitorId", "siteSections", "category",
              "subCategory", "products", "host", "genreIdDetail", "referer"]:
        views = views.withColumn(c, F.lit(None).cast("string"))
    sink.write_batch(views, f"{scratch}/a", "tag-00000001")
    sink.write_batch(views, f"{scratch}/a", "tag-00000001")
    sink.write_batch(views, f"{scratch}/a", "tag-00000002")
    assert archive.read_archive_files(spark, f"{scratch}/a").count() == 2


def test_totals_job_fails_on_missing_root(spark, scratch):
    with pytest.raises(Exception):
        full_genre_totals_job(spark, f"{scratch}/does-not-exist", f"{scratch}/store", f"{scratch}/w")


def _feed(spark, folder, rows):
    """Made-up product views, one per ``(offset, seconds after T0, genre id or None)``."""
    def body(genre):
        return json.dumps({"events": [{"properties": {"core:productView": "1", "genreId": genre}}] if genre else []})
    data = [(0, o, "web_tracking", None, bytearray(body(g).encode()), T0 + dt.timedelta(seconds=s)) for o, s, g in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_windows_quiet_batches_and_late_copies(spark, scratch):
    out = jobs.LiveOutputs(archive=f"{scratch}/archive", rejects=f"{scratch}/rejects", counts=f"{scratch}/counts",
                           checkpoint=f"{scratch}/checkpoint", store=f"{scratch}/store")
    documents.upsert(spark.createDataFrame([("other", "{}")], "doc_key string, body string"), out.store)
    batches = [
        ([(0, 1, None)], None),                                  # a first batch without views
        ([(1, 21, "a"), (2, 22, "a")], {"a": "2"}),
        ([(3, 23, "a"), (1, 21, "a")], {"a": "3"}),              # the rest of the window, and a copy
        ([(4, 2, "b")], {"a": "3"}),                             # late records only
    ]
    for rows, expected in batches:
        _feed(spark, f"{scratch}/source", rows)
        jobs.start_live_job(messages.file_stream(spark, f"{scratch}/source"), out, {"availableNow": True}).awaitTermination()
        found = documents.read_store(spark, out.store).where("doc_key = 'meta'").collect()
        counts = {k: v["count"] for k, v in json.loads(found[0]["body"]).items()} if found else None
        assert counts == expected
    assert archive.read_archive_files(spark, out.archive).count() == 4


def test_a_batch_that_dies_is_done_again_on_a_new_checkpoint(spark, scratch, monkeypatch):
    def outputs(checkpoint):
        return jobs.LiveOutputs(archive=f"{scratch}/archive", rejects=f"{scratch}/rejects", counts=f"{scratch}/counts",
                                checkpoint=f"{scratch}/{checkpoint}")

    def run(checkpoint):
        jobs.start_live_job(messages.file_stream(spark, f"{scratch}/source"), outputs(checkpoint), {"availableNow": True}).awaitTermination()
        return archive.read_archive_files(spark, f"{scratch}/archive").count()

    _feed(spark, f"{scratch}/source", [(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (7, 4, "b")])
    assert run("first") == 4
    ranges = spark.read.parquet(f"{scratch}/archive-positions").select("lo", "hi").collect()
    assert sorted(map(tuple, ranges)) == [(1, 3), (7, 7)]
    _feed(spark, f"{scratch}/source", [(5, 5, "c"), (7, 4, "b"), (8, 6, "c")])
    with monkeypatch.context() as dying:
        dying.setattr(jobs, "write_rejects", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            run("first")
    assert run("second") == 6  # reads everything again, and adds only what was not taken


def test_a_batch_keeps_views_and_rejects_but_no_whole_messages(spark, scratch, monkeypatch):
    kept = []

    def look(found, *_):
        kept.extend(json.loads(line) for line in found.toJSON().collect())

    monkeypatch.setattr(jobs, "write_rejects", look)
    # Made-up messages: one with a view and much else, and one that is no envelope.
    rest = '"x":"' + "much else " * 50 + '"'
    values = ['{"context":{' + rest + '},"events":[{"properties":{"core:productView":"1",' + rest + '}}]}', "not json"]
    rows = [(0, i, "t", None, v.encode(), dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    batch = spark.createDataFrame(rows, MESSAGE).withColumn(jobs.CLOCK, F.lit(1).cast("bigint"))
    jobs.process_batch(batch, "b", jobs.LiveOutputs(archive=f"{scratch}/archive", rejects=f"{scratch}/rejects",
                                                    checkpoint=f"{scratch}/checkpoint"), count=False)
    assert {r["kafka_offset"]: r.get("value_text") for r in kept} == {0: None, 1: "not json"}
    assert not any("much else" in json.dumps(r) for r in kept)
    assert archive.read_archive_files(spark, f"{scratch}/archive").count() == 1
