"""Message decoding and product-view counting against a plain-Python reading of the table."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickvane.plans import tracking
from conftest import data_dir


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _decode(raw):
    """(reason, envelope) of one message, read with Python's json module."""
    if raw is None:
        return "null_value", None
    text = raw.decode("utf-8", "replace").lstrip()
    try:
        env, _ = json.JSONDecoder(object_pairs_hook=_first_wins).raw_decode(text)
    except ValueError:
        return "not_json", None
    if not isinstance(env, dict):
        return "not_json", None
    if not isinstance(env.get("events"), list):
        return "no_events", None
    return None, env


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_view_counts_and_rejects_match_python(spark, folder):
    d = data_dir(folder)
    table = pq.read_table(f"{d}/tracking_messages.parquet").to_pylist()
    records = {}
    for r in table:
        records.setdefault((r["kafka_partition"], r["kafka_offset"]), r["value"])
    views = Counter()
    rejects = Counter()
    for raw in records.values():
        reason, env = _decode(raw)
        if reason:
            rejects[reason] += 1
            continue
        for ev in env["events"]:
            props = ev.get("properties") if isinstance(ev, dict) else None
            if not isinstance(props, dict) or _text(props.get("core:productView")) != "1":
                continue
            views[(_text(props.get("genreId")), _text(props.get("genre")))] += 1
    got = Counter({(r["genreId"], r["genre"]): r["cnt"] for r in tracking.all_view_counts(spark, d).collect()})
    assert got == views
    got_rejects = Counter(r["reason"] for r in tracking.message_rejects(spark, d).collect())
    assert got_rejects == rejects
