"""The live archive's compaction, the typed event table, and live window counts."""

import datetime as dt
import json
from collections import Counter

import pytest
from clickvane.operators.statistics import drop_missing_keys
from clickvane.sinks import compaction
from clickvane.sources import archive, messages
from clickvane.streaming import windows

NOON = dt.datetime(2026, 11, 2, 12, 0, 0)


def _put(spark, root, roll, batch, *lines):
    """Archive made-up lines as one batch of the live job, in two small files."""
    spark.createDataFrame([(x,) for x in lines], "value string").repartition(2).write.text(f"{root}/roll={roll}/batch={batch}")


def _same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _feed(spark, folder, *views):
    """Made-up product views, one per ``(offset, seconds after noon, genre id)``."""
    body = lambda g: json.dumps({"events": [{"properties": {"core:productView": "1", "genreId": g, "genre": "x"}}]})
    rows = [(0, o, "web_tracking", None, bytearray(body(g).encode()), NOON + dt.timedelta(seconds=s)) for o, s, g in views]
    spark.createDataFrame(rows, messages.MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_late_views_correct_their_window_until_the_delay_is_over(spark, scratch):
    batches = [  # views, and the counts published after them
        ([(1, 1, "a"), (2, 2, "a"), (3, 31, "b"), (3, 31, "b")], {(0, "a"): 2, (30, "b"): 1}),
        ([(4, 3, "a"), (1, 1, "a"), (5, 32, "null")], {(0, "a"): 3, (30, "b"): 1}),         # late, and a copy
        ([(6, 200, "c")], {(0, "a"): 3, (30, "b"): 1, (200, "c"): 1}),
        ([(7, 4, "a"), (8, 150, "c")], {(0, "a"): 3, (30, "b"): 1, (200, "c"): 1, (150, "c"): 1}),  # one too late
    ]
    for views, expected in batches:  # the job stops after each batch
        _feed(spark, f"{scratch}/source", *views)
        query = windows.start_window_counts(messages.file_stream(spark, f"{scratch}/source"), f"{scratch}/counts",
                                            f"{scratch}/checkpoint", "60 seconds", trigger={"availableNow": True})
        query.awaitTermination()
        counts = {((r["window_start"] - NOON).total_seconds(), r["genreId"]): r["cnt"]
                  for r in windows.published_counts(spark, f"{scratch}/counts").collect()}
        assert counts == expected
    kept = [sum(op["numRowsTotal"] for op in json.loads(p.json)["stateOperators"]) for p in query.recentProgress]
    assert kept[-1] <= 4  # what the delay still covers
