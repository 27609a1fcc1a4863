"""Referer URL expressions, for any scheme and domain."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# scheme://user@host:port/path; the host may hold any character that does not end it.
_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def referer_host(c: str | Column) -> Column:
    """The host of an absolute URL, case kept, without user, port or path; '' otherwise."""
    host = F.regexp_extract(_col(c), _ABSOLUTE + r"(\[[^\]/?#]*\]|[^/?#:@]*)", 1)
    return F.coalesce(host, F.lit(""))


def referer_section(c: str | Column) -> Column:
    """The first path segment of an absolute URL (between the first and second '/'), whatever its
    query and fragment hold; '' for a path without a second '/', a null referer or other text."""
    section = F.regexp_extract(_col(c), _ABSOLUTE + r"[^/?#]*/([^/?#]*)/", 1)
    return F.coalesce(section, F.lit(""))
