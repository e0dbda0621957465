"""Surrogate keys: one hashed column standing for a natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of a natural key.

    A single column hashes as ``md5(text)`` and stays null when the value is
    null.  Several columns hash an encoding that records each part's length
    and marks nulls, so no two distinct tuples share an encoding: the text
    ``'a|b'`` cannot collide with the pair ``('a', 'b')``, and a null part
    differs from an empty string.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0].cast("string"))
    encoded = []
    for p in parts:
        text = p.cast("string")
        encoded.append(
            F.when(text.isNull(), F.lit("N;")).otherwise(
                F.concat(F.lit("S"), F.length(F.encode(text, "UTF-8")).cast("string"), F.lit(":"), text, F.lit(";"))
            )
        )
    return F.md5(F.concat(*encoded))
