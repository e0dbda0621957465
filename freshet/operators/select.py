"""Choosing the rows a run reprocesses.

Each selector is a plain filter, so Catalyst pushes it into the Parquet scan
(and prunes partitions when it touches a partition column).  Marks are read
from the target once per run and applied as literals, so a plan never
changes meaning while the target it was derived from is being rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def high_water_mark(df: DataFrame, col: str) -> str | None:
    """Largest value of ``col`` as exact text (None on an empty table), fetched once.

    Kept as text in the session zone so it round-trips to the same instant
    whatever the zone of the Python process.
    """
    return df.agg(F.max(col).cast("string").alias("m")).first()["m"]


def after_high_water(src: DataFrame, col: str, mark, *, buffer_minutes: int = 0,
                     default: str | None = None) -> DataFrame:
    """Rows with ``col`` strictly after the mark, moved back ``buffer_minutes``.

    With no mark (empty target), ``default`` is used when given; otherwise
    there is no lower bound.  Rows whose ``col`` is null never qualify.
    """
    if mark is None and default is not None:
        mark = default
    if mark is None:
        return src.where(F.col(col).isNotNull())
    bound = F.lit(mark).cast("timestamp")
    if buffer_minutes:
        bound = F.timestamp_add("MINUTE", F.lit(-buffer_minutes), bound)
    return src.where(F.col(col) > bound)


def trailing_days(src: DataFrame, col: str, days: int, as_of: dt.datetime) -> DataFrame:
    """Rows whose date ``col`` is on or after ``as_of``'s date minus ``days``."""
    first = (as_of.date() - dt.timedelta(days=days)).isoformat()
    return src.where(F.col(col) >= F.lit(first).cast("date"))


def arrived_before(src: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """The source as it stood at ``as_of``: rows that had landed by then."""
    return src.where(F.col(col) < ts_literal(as_of))


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls least), then by the rest.

    Built as ``max(struct(...))`` so Spark combines rows map-side before the
    shuffle; a key holding a large share of rows is reduced in every task
    instead of being gathered into one.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    best = df.groupBy(*key).agg(F.max(packed).alias("_w"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)


def earliest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the least by ``order`` (nulls least), then by the rest."""
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    best = df.groupBy(*key).agg(F.min(packed).alias("_w"))
    return best.select(*[F.col(k) for k in key], *[F.col(f"_w.{c}").alias(c) for c in order + rest]).select(*df.columns)
