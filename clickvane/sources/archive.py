"""Reading the JSON-lines event archive.

An archive line is kept when it parses as one JSON object whose ``serverTimestamp`` is absent
or an integer (a JSON integer or the text of one). Everything else is a reject. Every field is
parsed as text, so that which lines are kept never depends on which columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickvane.schemas import ARCHIVE_LINE_TEXT, CORRUPT, FLAT_EVENT_COLUMNS

PARSED = "_event"


def _parse(value: Column) -> Column:
    return F.from_json(value, ARCHIVE_LINE_TEXT, {
        "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _staged(lines: DataFrame, value: str) -> DataFrame:
    """Lines with the parsed struct ``_event`` and the ``ok`` flag.

    The parse runs once per line: the struct is pinned by a one-element ``explode`` so that
    later filters on it do not re-evaluate the JSON parser.
    """
    parsed = lines.select("*", F.explode(F.array(_parse(F.col(value)))).alias(PARSED))
    ev = F.col(PARSED)
    ts_text = ev["serverTimestamp"]
    # Parsing reads an absent and a null field alike; only the keys tell them apart.
    absent = ts_text.isNull() & ~F.coalesce(F.array_contains(F.json_object_keys(value), "serverTimestamp"), F.lit(False))
    ok = ev.isNotNull() & ev[CORRUPT].isNull() & (absent | ts_text.try_cast("bigint").isNotNull())
    return parsed.select("*", ok.alias("ok"))


def _event_fields() -> list:
    ev = F.col(PARSED)
    out = []
    for c in FLAT_EVENT_COLUMNS:
        if c == "serverTimestamp":
            out.append(F.coalesce(ev[c].try_cast("bigint"), F.lit(0).cast("bigint")).alias(c))
        else:
            out.append(ev[c].alias(c))
    return out


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ok`` and the 16 flat-event columns to every line; fields are null when not ok."""
    staged = _staged(lines, value)
    fields = [F.when(F.col("ok"), f) for f in _event_fields()]
    named = [f.alias(c) for f, c in zip(fields, FLAT_EVENT_COLUMNS)]
    return staged.select(*lines.columns, "ok", *named)


def archive_scan(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat event rows of the lines that parse; blank and malformed lines are dropped."""
    return _staged(lines, value).where("ok").select(*keep, *_event_fields())


def archive_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that ``archive_scan`` drops, as they were read."""
    return parse_lines(lines, value).where(~F.col("ok")).select(*lines.columns)


def drop_blank_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Remove null and empty lines; white space is not trimmed, so blank-looking lines stay."""
    return lines.where(F.col(value).isNotNull() & (F.col(value) != ""))


def read_archive_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every line of every file under ``root``, a folder or a list of files, whatever its suffix or
    folder depth.

    Returns ``file_path, value``. A missing root raises, so that a mistyped path cannot look
    like an empty archive; an existing empty root gives no rows.
    """
    return (spark.read.option("recursiveFileLookup", "true").text(root, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file_path"), "value"))


def roll_label_of_path(path: str | Column) -> Column:
    """The 14-digit roll label in an archive file name after ``trackevent_``, or in a
    ``roll=<label>`` folder of a Spark-written archive."""
    p = F.col(path) if isinstance(path, str) else path
    from_name = F.regexp_extract(p, r"trackevent_([0-9]{14})", 1)
    from_folder = F.regexp_extract(p, r"roll=([0-9]{14})", 1)
    return F.when(from_name != "", from_name).when(from_folder != "", from_folder)
