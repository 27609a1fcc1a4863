"""Clock and calendar expressions. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Layout of archive roll labels and their period.
ROLL_LABEL_FORMAT = "yyyyMMddHHmmss"
ROLL_PERIOD_SECONDS = 300

# Default layout of event timestamps: ISO-8601 with milliseconds and a literal Z, read as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_ms() -> Column:
    """Processing time in epoch milliseconds: fixed per query, and per micro-batch in a stream,
    where a replayed batch gets its recorded value again."""
    return F.unix_millis(F.current_timestamp())


def floor_time(ts: str | Column, seconds: int) -> Column:
    """A timestamp floored to a multiple of ``seconds`` since the UTC epoch."""
    period = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / period) * period)


def floor_ms(ms: str | Column, seconds: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``seconds``, as a timestamp."""
    period = seconds * 1000
    return F.timestamp_millis(F.floor(_col(ms) / period) * period)


def utc_text(ts: str | Column) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss`` in UTC. Its seconds are added to a time without a zone, so
    the session's zone and its clock changes do not matter."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(_col(ts)))).cast("string")


def roll_label(ts: str | Column, seconds: int = ROLL_PERIOD_SECONDS) -> Column:
    """The archive roll label of a time: floored to the roll period, as 14 UTC digits."""
    return F.regexp_replace(utc_text(floor_time(ts, seconds)), "[^0-9]", "")


def utc_day(ms: str) -> Column:
    """The UTC day of a column of epoch milliseconds; null for 0 (unknown) and beyond the years 1 to 9999."""
    day = F.expr(f"`{ms}` div 86400000 - if(`{ms}` % 86400000 < 0, 1, 0)")
    known = (F.col(ms) != 0) & day.between(-719_162, 2_932_896)
    return F.date_from_unix_date(F.when(known, day).cast("int"))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """The instant of text read as UTC wall time with ``pattern``; null when it does not
    match the pattern completely. The zone is parsed along, so that it never is the session's."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(f"{pattern}X"))


def parse_event_time(text: str | Column, pattern: str = EVENT_TIME_PATTERN) -> Column:
    """Epoch milliseconds of timestamp text read as UTC wall time; 0 when it does not match
    the pattern completely (null, other layouts, digits only, junk)."""
    return F.coalesce(F.unix_millis(parse_utc(text, pattern)), F.lit(0).cast("bigint"))
