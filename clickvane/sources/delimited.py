"""Comma-separated text turned into typed rows by field position.

Splitting is Java-style (no quoting, trailing empty fields removed). Lenient mode drops short
lines and bad ages; strict mode stops the job at the first such line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickvane.functions.text import field, int_from_text, split_fields


def _checked(column, bad, message: str, value: str, strict: bool):
    """In strict mode the check sits inside an output column, so that column pruning cannot
    drop it: a bad line stops the job when the column is computed."""
    if not strict:
        return column
    return F.when(bad, F.raise_error(F.concat(F.lit(message), F.col(value)))).otherwise(column)


def persons(lines: DataFrame, value: str = "value", source: str | None = "file_name",
            strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, name, sex, age`` lines as ``[source,] id, name, sex, age int, date bigint``.

    Text fields are kept exactly as written; age is trimmed and must be an integer; ``date`` is
    never set in the input and is always 0. ``keep`` names other columns of ``lines`` to put in front.
    """
    f = split_fields(value)
    staged = lines.select("*", f.alias("_f"))
    age = int_from_text(field("_f", 3))
    bad = (F.size("_f") < 4) | age.isNull()
    if not strict:
        staged = staged.where(~bad)
    age = _checked(age, bad, "bad person line: ", value, strict)
    cols = [F.col(source).alias("source")] if source else []
    return staged.select(
        *keep,
        *cols,
        field("_f", 0).alias("id"),
        field("_f", 1).alias("name"),
        field("_f", 2).alias("sex"),
        age.alias("age"),
        F.lit(0).cast("bigint").alias("date"),
    )


def occupations(lines: DataFrame, value: str = "value", strict: bool = False) -> DataFrame:
    """``id, occupationName`` lines as typed rows; extra fields are ignored, nothing trimmed."""
    staged = lines.select("*", split_fields(value).alias("_f"))
    short = F.size("_f") < 2
    if not strict:
        staged = staged.where(~short)
    name = _checked(field("_f", 1), short, "short occupation line: ", value, strict)
    return staged.select(field("_f", 0).alias("id"), name.alias("occupationName"))
