"""Predicates and helpers for post URLs. URLs are compared as posted, without normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEB_SCHEME = "(?i)^https?://"


def is_web_url(url: Column) -> Column:
    """Return whether the URL starts with ``http://`` or ``https://``, ignoring case. Never null."""
    return F.coalesce(url.rlike(_WEB_SCHEME), F.lit(False))


def url_host(url: Column) -> Column:
    """Extract the lowercased host of an HTTP(S) URL, or an empty string for any other URL."""
    return F.lower(F.regexp_extract(url, _WEB_SCHEME + "([^/:?#]*)", 1))


def is_blocked(url: Column, blocklist: Column | Sequence[str]) -> Column:
    """Return whether the URL contains any blocklist entry as a case-sensitive substring. Never null."""
    if not isinstance(blocklist, Column):
        blocklist = F.lit(list(blocklist)).cast("array<string>")
    return F.coalesce(
        F.exists(blocklist, lambda entry: url.contains(entry)), F.lit(False)
    )


def is_self_post(is_self: Column) -> Column:
    """Return whether a post is flagged as a text post. A null flag is treated as a link post."""
    return is_self.eqNullSafe(True)
