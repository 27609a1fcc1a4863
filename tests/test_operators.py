"""Operators on small hand-built rows, including the awkward ones."""

import json

import pytest
from pyspark.sql import functions as F

from clickvane.functions import text, time, url
from clickvane.operators import events, keyed, partitions, statistics, tables
from clickvane.sources import archive, delimited, documents
from clickvane.sinks.files import single_file_json


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_split_fields_java_style(spark):
    df = spark.createDataFrame([(v,) for v in ["a,b,,", "", ",,", ",a", "a,,b", " a , b"]], "value string")
    got = [r[0] for r in df.select(text.split_fields("value")).collect()]
    assert got == [["a", "b"], [""], [], ["", "a"], ["a", "", "b"], [" a ", " b"]]


def test_explode_pairs_keeps_repeats_and_ignores_extra_parts(spark):
    df = spark.createDataFrame([("a:1,a:2,b:3:x,c,d:,:e",)], "value string")
    got = rows(keyed.split_pairs(keyed.tokens(df)))
    assert got == [("a", "1"), ("a", "2"), ("b", "3"), ("", "e")]


def test_word_count_counts_exact_tokens(spark):
    df = spark.createDataFrame([("a,b,c",), ("a,b,d",), ("A, a",), ("",), (",,",)], "value string")
    got = dict(rows(keyed.count_tokens(keyed.tokens(df))))
    assert got == {"a": 2, "b": 2, "c": 1, "d": 1, "A": 1, " a": 1, "": 1}


def test_collect_sorted_keeps_duplicates_and_nulls(spark):
    data = [("name", "ada"), ("age", "28"), ("team", "red"), ("name", "bo"), ("age", "32"),
            ("team", "red"), (None, "x"), ("team", None), ("team ", "z")]
    df = spark.createDataFrame(data, "key string, value string")
    got = dict(rows(keyed.collect_sorted(df, "key", "value", "values")))
    assert got == {"name": ["ada", "bo"], "age": ["28", "32"], "team": [None, "red", "red"],
                   None: ["x"], "team ": ["z"]}


@pytest.fixture()
def sides(spark):
    left = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), (None, 2)], "word string, weight int")
    right = spark.createDataFrame([("a", 1), ("b", 1), ("d", 1), (None, 5), ("a", None)], "word string, weight int")
    return left, right


def test_joins_match_null_keys(spark, sides):
    left, right = sides
    inner = sorted(rows(keyed.null_safe_join(left, right, "word", "inner", "weight", "weight", "l", "r")),
                   key=repr)
    assert inner == sorted([("a", 1, 1), ("a", 1, None), ("b", 1, 1), (None, 2, 5)], key=repr)
    outer = rows(keyed.null_safe_join(left, right, "word", "left", "weight", "weight", "l", "r"))
    assert ("c", 1, None) in outer and len(outer) == 5


def test_cogroup_gives_empty_lists_for_missing_sides(spark, sides):
    left, right = sides
    got = {r[0]: (r[1], r[2]) for r in rows(keyed.cogroup_lists(left, right, "word", "weight", "l", "r"))}
    assert got == {"a": ([1], [None, 1]), "b": ([1], [1]), "c": ([1], []), "d": ([], [1]), None: ([2], [5])}


def test_concat_groups_in_order_across_chunks(spark):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(["x", "y", "", "z", "w"], start=1)]
                               + [("g", 1, "only")], "file string, n long, value string")
    got = dict(rows(partitions.concat_groups(df, "file", "n", "value", chunk_rows=2)))
    assert got == {"f": "x,y,,z,w,", "g": "only,"}


def test_union_many_handles_hundreds_of_tables(spark):
    parts = [spark.createDataFrame([(i, f"v{i}")], "n int, value string") for i in range(300)]
    assert tables.union_many(parts).count() == 300


def test_repartition_and_profile(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("k"))
    spread = partitions.redistribute(df, 8)
    assert spread.rdd.getNumPartitions() == 8
    profile = rows(partitions.partition_profile(partitions.redistribute(df, 16, "k")))
    assert sum(n for _, n in profile) == 1000 and all(0 <= p < 16 for p, _ in profile)


def test_archive_scan_bad_lines(spark):
    lines = ["", "   ", "\t", "null", "42", "[]", '{"genreId":"a"', "plain text", "{}",
             '{"genreId":7,"x":1}', '{"genreId":"a","serverTimestamp":"12"}',
             '{"genreId":"a","serverTimestamp":"x"}', '{"genreId":"b"} trailing',
             '{"genreId":"c","serverTimestamp":1.5}', '{"genre":{"n":1},"serverTimestamp":5}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    parsed = {r["line_no"]: r for r in archive.parse_lines(df).collect()}
    kept = {i for i, r in parsed.items() if r["ok"]}
    assert kept == {8, 9, 10, 12, 14}
    assert parsed[8]["serverTimestamp"] == 0 and parsed[8]["genreId"] is None
    assert parsed[9]["genreId"] == "7"
    assert parsed[10]["serverTimestamp"] == 12
    assert parsed[14]["genre"] == '{"n":1}'
    assert archive.archive_rejects(df).count() + archive.archive_scan(df).count() == len(lines)
    assert archive.archive_scan(df).select("genreId").count() == len(kept)


def test_drop_blank_lines_does_not_trim(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("x",)], "value string")
    assert sorted(r[0] for r in archive.drop_blank_lines(df).collect()) == ["  ", "x"]


def _messages(spark, values):
    data = [(0, i, "web_tracking", None, None if v is None else bytearray(v), None)
            for i, v in enumerate(values)]
    schema = ("kafka_partition int, kafka_offset long, topic string, msg_key binary, value binary, "
              "record_ts timestamp")
    return spark.createDataFrame(data, schema)


def test_decode_classifies_rejects(spark):
    # Made-up messages covering each reject reason and the decodable edge cases.
    values = [None, b"", b"{bad json", b"[1]", b'{"trackingEvents":{"events":[]}}', b'{"events":null}',
              b'{"events":"x"}', b'{"events":[]}', b'{"events":[null,{"name":"x"}]}',
              b'{"context":{"k":"v","k":"w"},"events":[{"properties":{"a":1,"b":{"c":2},"a":"z"}}]}',
              b'{"events":[]}] junk', b'{"events":[]},{"events":[]}', b' {"events":[]}\n']
    decoded = events.decode_messages(_messages(spark, values))
    reasons = {r["kafka_offset"]: r["reason"] for r in decoded.collect()}
    assert reasons == {0: "null_value", 1: "not_json", 2: "not_json", 3: "not_json", 4: "no_events",
                       5: "no_events", 6: "no_events", 7: None, 8: None, 9: None,
                       10: "not_json", 11: "not_json", 12: None}
    env = {r["kafka_offset"]: r for r in events.decode_envelopes(decoded).collect()}
    assert env[9]["context"] == {"k": "v"}
    assert env[9]["events"][0]["properties"] == {"a": "1", "b": '{"c":2}'}
    flat = events.flatten_events(events.decode_envelopes(decoded))
    assert flat.where("kafka_offset = 8").count() == 2
    assert events.product_views(events.project_events(flat, 0)).where("kafka_offset = 8").count() == 0


def test_decode_text_replaces_invalid_bytes(spark):
    df = _messages(spark, [b"ab\xffc\xe2\x82", b"\xc3\xa9", b""])
    got = [r[0] for r in df.select(text.decode_text("value")).orderBy("kafka_offset").collect()]
    assert got == ["ab�c�", "é", ""]


def test_product_view_flag_is_exact(spark):
    flags = ['"1"', "1", '"true"', '"0"', '" 1"', "null"]
    values = [('{"events":[{"properties":{"core:productView":%s,"genreId":"g"}}]}' % f).encode()
              for f in flags] + [b'{"events":[{"properties":{"genreId":"g"}}]}']
    views = events.view_events(events.decode_messages(_messages(spark, values)), 0)
    assert sorted(r["kafka_offset"] for r in views.collect()) == [0, 1]


def test_persons_lenient_and_strict(spark):
    lines = ["1,ada,f,28", "2,bo,m, 32", "3,cy,f", "4,di,f,old", "5,ed,m,40,extra", ",x,y,1,", "", "6,fe,f,30,,"]
    df = spark.createDataFrame([("p.txt", v) for v in lines], "file_name string, value string")
    got = rows(delimited.persons(df).select("id", "age"))
    assert got == [("1", 28), ("2", 32), ("5", 40), ("", 1), ("6", 30)]
    with pytest.raises(Exception):
        delimited.persons(df, strict=True).collect()
    occ = spark.createDataFrame([("1,nurse ",), ("2",), ("",), ("3,a,b",)], "value string")
    assert rows(delimited.occupations(occ)) == [("1", "nurse "), ("3", "a")]


def test_inner_lookup_excludes_null_ids(spark):
    people = spark.createDataFrame([("1", "a"), ("2", "b"), (None, "c")], "id string, name string")
    jobs = spark.createDataFrame([("1", "x"), (None, "y")], "id string, occupationName string")
    assert rows(people.join(jobs, "id", "inner")) == [("1", "a", "x")]


def test_time_and_url_functions(spark):
    df = spark.createDataFrame([("2026-11-02 10:07:31",)], "t string").select(F.col("t").cast("timestamp").alias("ts"))
    assert df.select(time.roll_label("ts")).first()[0] == "20261102100500"
    stamps = ["2026-11-02T00:08:12.043Z", "2026-11-02 00:33:12", "1793584102342", "junk", None]
    sdf = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [r[0] for r in sdf.select(time.parse_event_time("s")).collect()]
    assert got == [1793578092043, 0, 0, 0, 0]
    refs = ["https://shop.example.com:8443/a/1", "http://m.example.net/music/12?x=1", "http://h.org/x",
            "not a url", None, "https://user@Host.Example.com/Sec/"]
    udf = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [tuple(r) for r in udf.select(url.referer_host("r"), url.referer_section("r")).collect()]
    assert got == [("shop.example.com", "a"), ("m.example.net", "music"), ("h.org", ""), ("", ""),
                   ("", ""), ("Host.Example.com", "Sec")]


def test_increment_document_tie_break_and_empty(spark):
    counts = spark.createDataFrame(
        [("g1", "Rock", 1), ("g1", "Rockabilly", 1), ("g2", None, 3), ("g2", "B", 2), ("null", "x", 9),
         (None, "y", 9), ("", "Blank", 1)], "genreId string, genre string, cnt long")
    body = json.loads(statistics.increment_document(counts).first()["body"])
    assert body == {"g1": {"eventName": "Rockabilly", "count": "1"},
                    "g2": {"eventName": None, "count": "3"}, "": {"eventName": "Blank", "count": "1"}}
    assert statistics.increment_document(counts.where("genreId = 'null'")).count() == 0


def test_totals_document_order_and_empty(spark):
    counts = spark.createDataFrame([("g2", None, 1), ("g1", "Rockabilly", 1), ("g1", "Rock", 3), ("", "Blank", 1)],
                                   "genreId string, genre string, cnt long")
    body = json.loads(statistics.totals_document(counts).first()["body"])
    assert [(e["eventId"], e["eventName"], e["visitCount"]) for e in body["totalEvents"]] == [
        ("", "Blank", "1"), ("g1", "Rock", "3"), ("g1", "Rockabilly", "1"), ("g2", None, "1")]
    empty = statistics.totals_document(counts.where("false")).collect()
    assert len(empty) == 1 and json.loads(empty[0]["body"]) == {"totalEvents": []}


def test_document_store_upsert_is_idempotent(spark, scratch):
    store = f"{scratch}/store"
    docs = spark.createDataFrame([("meta", '{"a":1}'), ("session::1", "{}"), ("broken", "{")],
                                 "doc_key string, body string")
    documents.upsert(docs, store)
    new = spark.createDataFrame([("meta", '{"b":2}')], "doc_key string, body string")
    documents.upsert(new, store)
    documents.upsert(new, store)
    documents.upsert(new.where("false"), store)
    got = dict(rows(documents.read_store(spark, store)))
    assert got == {"meta": '{"b":2}', "session::1": "{}", "broken": "{"}


def test_single_file_export(spark, scratch):
    df = spark.range(100).repartition(7).select(F.to_json(F.struct("id")).alias("json"))
    back = single_file_json(spark, df, f"{scratch}/out")
    assert back.count() == 100
