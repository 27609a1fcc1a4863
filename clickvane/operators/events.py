"""From raw tracking messages to flat product-view events.

decode -> flatten -> project -> filter. Each step is a projection, a filter or an ``explode``,
so the whole chain runs as one narrow stage; only de-duplication by log position shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from clickvane.functions.json import first_wins
from clickvane.functions.text import decode_text
from clickvane.functions.time import wall_clock_ms
from clickvane.schemas import (
    CONTEXT_FIELDS, ENVELOPE, FLAT_EVENT_COLUMNS, PROPERTY_FIELDS, STRING_MAP,
)

POSITION = ["kafka_partition", "kafka_offset"]
EVENT_KEY = POSITION + ["event_index"]
PRODUCT_VIEW_FLAG = "1"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_messages(messages: DataFrame, carry: tuple[str, ...] = ("record_ts",)) -> DataFrame:
    """Decode every message and classify it.

    Adds ``value_text`` (UTF-8 with invalid bytes replaced), the envelope fields ``account``,
    ``context`` (empty when absent) and ``events``, and ``reason``: null for a decoded
    envelope, else ``null_value``, ``not_json`` (empty, invalid, or not an object) or
    ``no_events`` (an object whose ``events`` is missing, null or not an array).
    """
    text = decode_text("value")
    staged = messages.select(*POSITION, *carry, "value", text.alias("value_text"))
    # A parser stops at the end of the first value. In a list with a second element that no text can
    # foresee, a text that is more or less than one object shows.
    mark = F.xxhash64("value_text").cast("string")
    listed = F.concat(F.lit("["), "value_text", F.lit(',{"account":"'), mark, F.lit('"}]'))
    parsed = F.struct(F.from_json(listed, T.ArrayType(ENVELOPE), STRICT).alias("list"), mark.alias("mark"))
    # A one-element explode pins the parse: later filters reuse it instead of re-parsing.
    staged = staged.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    both = F.col("_parsed.list")
    env = F.get(both, F.lit(0))
    one_object = (F.size(both) == 2) & env.isNotNull() & (F.get(both, F.lit(1))["account"] == F.col("_parsed.mark"))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(~F.coalesce(one_object, F.lit(False)), "not_json")
              .when(env["events"].isNull(), "no_events"))
    return staged.select(
        *POSITION, *carry, "value_text",
        env["account"].alias("account"),
        F.coalesce(env["context"], F.create_map().cast(STRING_MAP)).alias("context"),
        env["events"].alias("events"),
        reason.alias("reason"),
    )


def decode_envelopes(decoded: DataFrame) -> DataFrame:
    """Decoded envelopes; repeated keys in maps keep their first value."""
    return decoded.where(F.col("reason").isNull()).select(
        *POSITION, "account",
        first_wins("context").alias("context"),
        F.transform("events", lambda e: F.when(e.isNotNull(), F.struct(
            e["name"].alias("name"),
            first_wins(e["properties"]).alias("properties"),
            e["timestamp"].alias("timestamp")))).alias("events"),
    )


def message_rejects(decoded: DataFrame) -> DataFrame:
    """Messages that are not envelopes, with the reason and the decoded text."""
    return decoded.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value_text")


def flatten_events(envelopes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``events`` (null elements included) with its 0-based index,
    carrying the envelope's context. An empty list gives no row."""
    return (envelopes
            .select(*POSITION, *carry, "context",
                    F.posexplode("events").alias("event_index", "_ev"))
            .select(*POSITION, *carry, F.col("event_index").cast("int").alias("event_index"),
                    F.col("_ev.name").alias("name"), F.col("_ev.timestamp").alias("timestamp"),
                    F.col("_ev.properties").alias("properties"), "context"))


def lookup(m: str | Column, key: str) -> Column:
    """Case-sensitive map lookup; null when the key is absent or the map is null."""
    m = F.col(m) if isinstance(m, str) else m
    return m.getItem(key)


def project_events(flat: DataFrame, clock: Column | int | None = None,
                   keep: tuple[str, ...] = tuple(EVENT_KEY)) -> DataFrame:
    """The 16-column flat event of each flattened row.

    Context and property values are copied unchanged; ``host`` and ``genreIdDetail`` are
    always ''; ``serverTimestamp`` is the job clock in epoch milliseconds (one value per run or
    micro-batch), not a field of the event.
    """
    stamp = _clock(clock)
    values = {}
    for col, key in CONTEXT_FIELDS.items():
        values[col] = lookup("context", key)
    for col, key in PROPERTY_FIELDS.items():
        values[col] = lookup("properties", key)
    values["serverTimestamp"] = stamp
    values["host"] = F.lit("")
    values["genreIdDetail"] = F.lit("")
    return flat.select(*keep, *[values[c].alias(c) for c in FLAT_EVENT_COLUMNS])


def product_views(events: DataFrame) -> DataFrame:
    """Flat events whose flag is exactly the text '1' (null, 'true', ' 1' and '0' fail)."""
    return events.where(F.col("coreProductView") == PRODUCT_VIEW_FLAG)


def _clock(clock: Column | int | None) -> Column:
    if clock is None:
        return wall_clock_ms()
    if isinstance(clock, Column):
        return clock.cast("bigint")
    return F.lit(int(clock)).cast("bigint")


def view_events(decoded: DataFrame, clock: Column | int | None = None,
                columns: tuple[str, ...] | None = None,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Product-view events straight from decoded messages, in one narrow pass.

    Context values are looked up once per message, before the events are exploded, and the
    flag is tested before the remaining properties are projected. ``columns`` limits the
    output to the flat-event columns a query needs.
    """
    wanted = list(columns) if columns is not None else list(FLAT_EVENT_COLUMNS)
    ctx = [c for c in wanted if c in CONTEXT_FIELDS]
    envelopes = decoded.where(F.col("reason").isNull())
    staged = envelopes.select(
        *POSITION, *carry,
        *[lookup("context", CONTEXT_FIELDS[c]).alias(c) for c in ctx],
        F.posexplode("events").alias("event_index", "_ev"))
    props = F.col("_ev.properties")
    staged = staged.where(lookup(props, PROPERTY_FIELDS["coreProductView"]) == PRODUCT_VIEW_FLAG)
    out = []
    for c in wanted:
        if c in ctx:
            out.append(F.col(c))
        elif c in PROPERTY_FIELDS:
            out.append(lookup(props, PROPERTY_FIELDS[c]).alias(c))
        elif c == "serverTimestamp":
            out.append(_clock(clock).alias(c))
        else:
            out.append(F.lit("").alias(c))
    return staged.select(*POSITION, *carry,
                         F.col("event_index").cast("int").alias("event_index"), *out)


def views_and_rejects(decoded: DataFrame, clock: Column | int | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``view_events`` and of ``message_rejects`` in one pass, without the messages' other
    content. Only rejects have a ``reason`` and a ``value_text``."""
    rejected = F.col("reason").isNotNull()
    # A reject passes as one flagged event without any other field.
    flag = F.create_map(F.lit(PROPERTY_FIELDS["coreProductView"]), F.lit(PRODUCT_VIEW_FLAG))
    events = decoded.schema["events"].dataType
    stand_in = F.array(F.struct(*[(flag if f.name == "properties" else F.lit(None)).cast(f.dataType).alias(f.name)
                                  for f in events.elementType.fields]))
    marked = decoded.withColumns({
        "events": F.when(rejected, stand_in.cast(events)).otherwise(F.col("events")),
        "reject_reason": F.col("reason"), "reject_text": F.when(rejected, F.col("value_text")),
        "reason": F.lit(None).cast("string")})
    rows = view_events(marked, clock, carry=(*carry, "reject_reason", "reject_text"))
    return rows.withColumnsRenamed({"reject_reason": "reason", "reject_text": "value_text"})


def distinct_views(views: DataFrame) -> DataFrame:
    """One row per event of each log position.

    Copies of a redelivered record are identical rows, and so are their projected events, so a
    plain ``distinct`` over the few projected columns removes them: it plans as a hash
    aggregation on keys only (no sort), shuffles far fewer bytes than de-duplicating whole
    records, and its key is near-unique, so no task receives a hot group.
    """
    return views.distinct()
