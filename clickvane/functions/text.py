"""Text and byte expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, delimiter: str = ",") -> Column:
    """Split text on a single-character delimiter the way Java's ``String.split`` does.

    No quoting; trailing empty fields are removed. An empty string gives ``['']`` and a string
    made only of delimiters gives ``[]``. Fields are not trimmed. Null stays null.
    """
    text = _col(c)
    escaped = "\\" + delimiter
    stripped = F.regexp_replace(text, f"{escaped}+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def field(fields: str | Column, index: int) -> Column:
    """The field at a 0-based position, or null when the array is shorter (lenient access)."""
    return F.get(_col(fields), index)


def strict_field(fields: str | Column, index: int) -> Column:
    """The field at a 0-based position; a short array raises under ANSI mode (strict access)."""
    return F.element_at(_col(fields), index + 1)


def decode_text(c: str | Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD, never failing."""
    return F.make_valid_utf8(_col(c).cast("string"))


def null_as_text(c: str | Column) -> Column:
    """A value as text, with null printed as the four letters ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def int_from_text(c: str | Column) -> Column:
    """An integer from text after trimming surrounding spaces; null when not an integer."""
    return F.trim(_col(c)).try_cast("int")
