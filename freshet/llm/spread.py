"""Joins that stay even when one key holds a large share of the rows, and tables that cut lineage."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from freshet.session import scratch_path

SPREAD = 32


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared working folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_one(many: DataFrame, one: DataFrame, key: str, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join ``many`` with ``one``, which has one row per key, dealing each key to ``spread`` tasks.

    Rows of ``one`` are repeated ``spread`` times, so it should be narrow.
    The part a row goes to follows from the row itself, so a task that is run
    again deals alike.
    """
    part = F.pmod(F.xxhash64(*[c for c in many.columns if c != key]), F.lit(spread)).cast("int")
    copies = one.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return many.withColumn("_part", part).join(copies, [key, "_part"], how).drop("_part")


def with_group(rows: DataFrame, key: str, *aggregates: Column, having: str | None = None,
               then: Callable[[DataFrame], DataFrame] | None = None, deal_by: Column | None = None) -> DataFrame:
    """Each row with the ``aggregates`` over all rows of its key, dealing a key's rows to up to ``SPREAD`` tasks.

    A key's aggregates are repeated only for the tasks that hold rows of it,
    so keys with few rows cost few copies.  Rows without a key get nulls.
    With ``having``, only rows of keys whose aggregates meet it stay.  ``then``
    may add columns to the groups, which have one row per key.  With
    ``deal_by`` a key's rows are dealt by that column, and shuffled once before
    they are grouped; the join reads the same shuffle again, so costly rows are
    computed only once.  Rows with a null are then left out.
    """
    dealt = [c for c in rows.columns if c != key] if deal_by is None else [deal_by]
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*dealt), F.lit(SPREAD)).cast("int"))
    if deal_by is not None:
        # The join asks for these filters anyway; stated here, both readers of the shuffle have the same plan.
        parts = parts.where(reduce(and_, [F.col(c).isNotNull() for c in parts.columns])).repartition(key, "_part")
    groups = parts.groupBy(key).agg(*aggregates, F.expr("bit_or(shiftleft(1L, _part))").alias("_held"))
    if having:
        groups = groups.where(having)
    if then:
        groups = then(groups)
    held = F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda part: F.getbit("_held", part) == 1)
    return parts.join(groups.withColumn("_part", F.explode(held)).drop("_held"), [key, "_part"], "inner" if having else "left").drop("_part")
