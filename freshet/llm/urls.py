"""Parts of URLs as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, functions as F


def _part(url: str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://" + pattern, 1), F.lit(""))


def host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty for null or no ``://``."""
    return F.translate(_part(url, r"([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)


def path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or no ``://``."""
    return _part(url, r"[^/?#]*([^?#]*)")


def sort_key(url: str) -> Column:
    """Reversed host labels, then the rest of the URL without its fragment, so that a site's pages sort together.

    Text without a host is its own key; null has the empty key.
    """
    labels = F.array_join(F.reverse(F.split(host(url), r"\.")), ",")
    rest = _part(url, r"[^/?#]*([^#]*)")
    return F.when(host(url) == "", F.coalesce(F.col(url), F.lit(""))).otherwise(F.concat(labels, F.lit(")"), rest))
