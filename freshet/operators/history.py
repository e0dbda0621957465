"""Change sets between table states, and past states rebuilt from a change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.operators.select import latest_per_key


def changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Rows inserted, updated or deleted between two states of a table.

    One row per key found only in ``after`` ('insert'), only in ``before``
    ('delete'), or in both with any other column differing, nulls equal to
    each other ('update').  Other columns carry the after row, or the before
    row for a delete.  Applying the result to ``before`` yields ``after``.
    """
    cols = [c for c in after.columns if c not in key]
    b = before.select(*key, *[F.col(c).alias(f"_b_{c}") for c in cols], F.lit(True).alias("_b"))
    a = after.select(*key, *cols, F.lit(True).alias("_a"))
    j = a.join(b, key, "full_outer")
    same: Column = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    kind = (
        F.when(F.col("_b").isNull(), F.lit("insert"))
        .when(F.col("_a").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    out = j.select(kind.alias("change_type"), *key, *[
        F.when(F.col("_a").isNull(), F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in cols
    ])
    return out.where(F.col("change_type").isNotNull()).select("change_type", *after.columns)


def state_as_of(feed: DataFrame, key: list[str], time_col: str, instant: Column,
                order: list[str]) -> DataFrame:
    """The table as it stood at ``instant``: per key, the latest version then.

    ``order`` ranks versions (usually the time column, then tie-breakers).
    Keys whose first version comes after the instant are absent.
    """
    present = feed
    for k in key:
        present = present.where(F.col(k).isNotNull())
    return latest_per_key(present.where(F.col(time_col) <= instant), key, order)


def restamped(fresh: DataFrame, old: DataFrame, key: list[str], stamp: str) -> DataFrame:
    """Recomputed rows, of which those equal to an old row in every other column keep its ``stamp``.

    ``key`` names a row on both sides.  A stamp then tells when a row last
    changed, not when it was last computed.
    """
    others = [c for c in fresh.columns if c not in key and c != stamp]
    known = old.select(*key, F.struct(*[F.col(c) for c in others]).alias("_old"), F.col(stamp).alias("_stamp"))
    same = F.col("_old").isNotNull() & F.struct(*[F.col(c) for c in others]).eqNullSafe(F.col("_old"))
    return fresh.join(known, key, "left").withColumn(stamp, F.when(same, F.col("_stamp")).otherwise(F.col(stamp))).select(*fresh.columns)
