"""JSON rendering and map clean-up expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def render_json(columns: Iterable[str], keep_nulls: bool = False) -> Column:
    """A compact JSON object of the named columns, keys in ascending code-point order.

    Null fields are omitted unless ``keep_nulls`` is set.
    """
    ordered = sorted(columns)
    return F.to_json(F.struct(*[F.col(c) for c in ordered]),
                     {"ignoreNullFields": "false" if keep_nulls else "true"})


def first_wins(m: str | Column) -> Column:
    """A map with repeated keys reduced to the first value of each key.

    JSON decoding keeps every entry of an object with a repeated key, and a lookup finds the
    first; this makes the whole map agree with the lookup. Maps without repeats pass through.
    """
    m = F.col(m) if isinstance(m, str) else m
    keys = F.array_distinct(F.map_keys(m))
    rebuilt = F.map_from_arrays(keys, F.transform(keys, lambda k: F.try_element_at(m, k)))
    return F.when(F.size(F.map_keys(m)) == F.size(keys), m).otherwise(rebuilt)
