"""Maintained tables fed from landed streams.

Each function returns the ``apply`` step for ``landing.stream_into``:

* ``unique_events`` - the event log with each event id once, from its
  earliest arrival, whatever the batch split or replays;
* ``funnel_by_touched_dates`` / ``sales_by_touched_dates`` - daily summaries
  recomputed for every date the new rows touch, from all landed rows;
* ``latest_customers`` - the customer dimension merged so an older version
  arriving later never replaces a newer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.select import earliest_per_key
from freshet.operators.strategies import append_rows, insert_overwrite, merge
from freshet.plans.activity import funnel
from freshet.plans.customers import VERSION_ORDER, customer_versions
from freshet.plans.sales import daily_summary
from freshet.sources.inputs import EVENT_COLUMNS
from freshet.sources.table import Target

Apply = Callable[[DataFrame, DataFrame], None]


def ingest_date(df: DataFrame) -> DataFrame:
    """Adds the UTC arrival date used to partition the event landing."""
    return df.withColumn("ingest_date", F.to_date("ingested_at"))


def unique_events(spark: SparkSession, t: Target) -> Apply:
    def apply(new: DataFrame, _all: DataFrame) -> None:
        rows = earliest_per_key(new.select(*EVENT_COLUMNS, "ingested_at"), ["event_id"], ["ingested_at"])
        append_rows(spark, rows, t, unique_key=["event_id"], deduplicated=True)
    return apply


def _touched(new: DataFrame, all_rows: DataFrame, col: str) -> DataFrame:
    """All rows with a date that ``new`` has; typed values, which Spark pushes to the scan."""
    dates = [r[0] for r in new.select(col).distinct().collect()]
    same = F.col(col).isin([d for d in dates if d is not None])
    return all_rows.where(same | F.col(col).isNull() if None in dates else same)


def funnel_by_touched_dates(spark: SparkSession, t: Target) -> Apply:
    def apply(new: DataFrame, all_rows: DataFrame) -> None:
        insert_overwrite(spark, funnel(_touched(new, all_rows, "event_date")), t)
    return apply


def sales_by_touched_dates(spark: SparkSession, t: Target) -> Apply:
    def apply(new: DataFrame, all_rows: DataFrame) -> None:
        rows = _touched(new, all_rows, "sale_date")
        summary = daily_summary(rows, None).withColumn("calculated_at", F.current_timestamp())
        insert_overwrite(spark, summary, t)
    return apply


def latest_customers(spark: SparkSession, t: Target) -> Apply:
    def apply(new: DataFrame, _all: DataFrame) -> None:
        rows = customer_versions(new).where(F.col("customer_id").isNotNull())
        merge(spark, rows, t, ["customer_id"], order_by=VERSION_ORDER, only_newer=VERSION_ORDER)
    return apply
