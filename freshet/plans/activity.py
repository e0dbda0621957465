"""Rollups of the event stream: user activity, the daily funnel, hourly counts.

All of them group on a date or hour, so late rows are absorbed by
recomputing a trailing range of groups and replacing them:

* user activity per (date, user, event name), replaced by partition
  overwrite or by delete+insert keyed on the date;
* the daily funnel, replaced by delete+insert on the date (and an
  approximate-distinct variant over the whole log for dashboards);
* hourly counts per event name, maintained as hourly microbatches with a
  three-hour lookback.

Aggregations combine rows map-side before the shuffle, so a user or product
holding a large share of events does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.values import money_sum
from freshet.operators.microbatch import Batching, run_microbatch
from freshet.operators.select import arrived_before, trailing_days
from freshet.operators.strategies import delete_insert, full_refresh, insert_overwrite
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import load
from freshet.sources.table import Target

FUNNEL_STEPS = {"num_purchases": "purchase", "num_views": "view", "num_cart_adds": "add_to_cart"}


def user_activity(src: DataFrame, as_of: dt.datetime, *more: Column) -> DataFrame:
    """Per (event_date, user_id, event_name): counts, amount, time span, and ``more`` measures."""
    return src.groupBy("event_date", "user_id", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        money_sum("amount").alias("total_amount"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        *more,
    ).withColumn("processed_at", stamp(as_of))


def funnel(src: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Per event_date: distinct events and users, step counts, value, last event.

    Step names match exactly (case and spaces count).  ``approximate`` uses
    HyperLogLog distinct counts (about 1% standard error), which need no
    shuffle of distinct values.  Exact distinct counts are taken one at a time
    and put together by date: in one aggregation, Spark would copy every event
    for each of them before the shuffle.
    """
    by_date = src.groupBy("event_date")
    ids = {"num_events": "event_id", "num_users": "user_id"}
    measures = [
        *[F.count_if(F.col("event_name") == F.lit(step)).alias(name) for name, step in FUNNEL_STEPS.items()],
        money_sum("amount").alias("total_transaction_value"),
        F.max("event_timestamp").alias("last_event_time"),
    ]
    if approximate:
        return by_date.agg(*[F.approx_count_distinct(c, 0.01).cast("bigint").alias(name) for name, c in ids.items()], *measures)
    parts = by_date.agg(*measures)
    columns = [*ids, *parts.columns[1:]]
    for name, c in ids.items():
        parts = parts.unionByName(by_date.agg(F.count_distinct(c).cast("bigint").alias(name)), allowMissingColumns=True)
    return parts.groupBy("event_date").agg(*[F.max(c).alias(c) for c in columns])


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Per (event_hour, event_name): rows and summed amount."""
    return rows.groupBy("event_hour", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"), money_sum("amount").alias("total_amount")
    )


HOURLY = Batching(event_time="event_timestamp", window_column="event_hour", unit="hour",
                  begin=dt.datetime(2026, 1, 1), lookback=3)


# --------------------------------------------------------------------------
# runs


def activity_run(spark: SparkSession, source: DataFrame, t: Target, as_of: dt.datetime, *,
                 full: bool = False, replace_by_key: bool = False, days: int = 1) -> None:
    """One run of the user-activity rollup over the trailing ``days`` dates."""
    if full or not tbl.ready(spark, t):
        full_refresh(spark, user_activity(source, as_of), t)
        return
    inc = user_activity(trailing_days(source, "event_date", days, as_of), as_of)
    if replace_by_key:
        delete_insert(spark, inc, t, ["event_date"])
    else:
        insert_overwrite(spark, inc, t)


def funnel_run(spark: SparkSession, source: DataFrame, t: Target, as_of: dt.datetime, *,
               full: bool = False, days: int = 2) -> None:
    """One run of the daily funnel: recompute trailing dates, delete+insert them."""
    if full or not tbl.ready(spark, t):
        full_refresh(spark, funnel(source), t)
        return
    delete_insert(spark, funnel(trailing_days(source, "event_date", days, as_of)), t, ["event_date"])


# --------------------------------------------------------------------------
# jobs over the raw tables in ``folder``


def _activity(spark: SparkSession, folder: str, name: str, replace_by_key: bool) -> DataFrame:
    t = prepare(spark, name, "event_date", ("user_id", "event_name"))
    src = load(spark, folder, "app_events")
    activity_run(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    activity_run(spark, src, t, SECOND_RUN, replace_by_key=replace_by_key)
    return tbl.read(spark, t)


def user_activity_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Daily user activity kept by overwriting the trailing day's partitions."""
    return _activity(spark, folder, "user_activity_overwrite", False)


def user_activity_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Daily user activity kept by delete+insert keyed on event_date."""
    return _activity(spark, folder, "user_activity_replace", True)


def event_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel with the last two days recomputed by delete+insert."""
    t = prepare(spark, "event_funnel_daily", "event_date")
    src = load(spark, folder, "app_events")
    funnel_run(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    funnel_run(spark, src, t, SECOND_RUN)
    return tbl.read(spark, t)


def event_funnel_daily_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel over the whole log with approximate distinct counts."""
    prepare(spark, "event_funnel_daily_approx")
    return funnel(load(spark, folder, "app_events"), approximate=True)


def event_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts per event name, as hourly windows with a 3-hour lookback."""
    t = prepare(spark, "event_counts_hourly", "event_hour")
    src = load(spark, folder, "app_events")
    run_microbatch(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, HOURLY, transform=hourly_counts,
                   model_name="event_counts_hourly", as_of=FIRST_RUN, full_refresh=True)
    run_microbatch(spark, src, t, HOURLY, transform=hourly_counts, model_name="event_counts_hourly",
                   as_of=SECOND_RUN)
    return tbl.read(spark, t).select("event_hour", "event_name", "event_count", "total_amount")


def user_activity_redefined(spark: SparkSession, folder: str) -> DataFrame:
    """Daily user activity that trades its amount for a product count in the second run; the whole table follows."""
    t = prepare(spark, "user_activity_redefined", "event_date", ("user_id", "event_name"))
    src = load(spark, folder, "app_events")
    activity_run(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    recent = trailing_days(src, "event_date", 1, SECOND_RUN)
    inc = user_activity(recent, SECOND_RUN, F.count_distinct("product_id").alias("num_products"))
    kept = [c for c in inc.columns if c not in ("total_amount", "num_products")]
    insert_overwrite(spark, inc.select(*kept, "num_products"), t, on_schema_change="sync_all_columns")
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB).

_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_SECOND = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"


def _activity_sql(where: str, stamp_sql: str) -> str:
    return f"""SELECT event_date, user_id, event_name, count(*) AS event_count,
       sum(amount) AS total_amount, min(event_timestamp) AS first_event,
       max(event_timestamp) AS last_event, {stamp_sql} AS processed_at
FROM app_events WHERE {where} GROUP BY event_date, user_id, event_name"""


USER_ACTIVITY_SQL = f"""
WITH first_run AS ({_activity_sql(f"ingested_at < {_FIRST}", _FIRST)}),
second_run AS ({_activity_sql("event_date >= DATE '2026-03-31'", _SECOND)})
SELECT * FROM first_run
WHERE event_date IS NULL OR event_date NOT IN (SELECT event_date FROM second_run)
UNION ALL SELECT * FROM second_run
"""


def _funnel_sql(where: str) -> str:
    return f"""SELECT event_date, count(DISTINCT event_id) AS num_events, count(DISTINCT user_id) AS num_users,
       CAST(sum(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS num_purchases,
       CAST(sum(CASE WHEN event_name = 'view' THEN 1 ELSE 0 END) AS BIGINT) AS num_views,
       CAST(sum(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS num_cart_adds,
       sum(amount) AS total_transaction_value, max(event_timestamp) AS last_event_time
FROM app_events WHERE {where} GROUP BY event_date"""


DAILY_FUNNEL_SQL = f"""
WITH first_run AS ({_funnel_sql(f"ingested_at < {_FIRST}")}),
second_run AS ({_funnel_sql("event_date >= DATE '2026-03-30'")})
SELECT * FROM first_run
WHERE event_date IS NULL OR event_date NOT IN (SELECT event_date FROM second_run)
UNION ALL SELECT * FROM second_run
"""

FUNNEL_OVER_ALL_ROWS_SQL = _funnel_sql("TRUE")


def _hourly_sql(where: str) -> str:
    return f"""SELECT date_trunc('hour', event_timestamp) AS event_hour, event_name, count(*) AS event_count,
       sum(amount) AS total_amount
FROM app_events WHERE event_timestamp IS NOT NULL AND {where} GROUP BY 1, 2"""


HOURLY_COUNTS_SQL = f"""
WITH first_run AS ({_hourly_sql(
    f"ingested_at < {_FIRST} AND event_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00' "
    "AND event_timestamp < TIMESTAMPTZ '2026-03-30 01:00:00+00'")}),
second_run AS ({_hourly_sql(
    "event_timestamp >= TIMESTAMPTZ '2026-03-29 22:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-04-01 01:00:00+00'")})
SELECT * FROM first_run WHERE event_hour < TIMESTAMPTZ '2026-03-29 22:00:00+00'
UNION ALL SELECT * FROM second_run
"""

REDEFINED_ACTIVITY_SQL = f"""
SELECT a.* EXCLUDE (total_amount), p.num_products FROM ({USER_ACTIVITY_SQL}) a LEFT JOIN (
  SELECT event_date, user_id, event_name, count(DISTINCT product_id) AS num_products
  FROM app_events WHERE event_date >= DATE '2026-03-31' GROUP BY 1, 2, 3) p
ON p.event_date = a.event_date AND p.user_id IS NOT DISTINCT FROM a.user_id AND p.event_name IS NOT DISTINCT FROM a.event_name
"""
