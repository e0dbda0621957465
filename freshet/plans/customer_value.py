"""One row per customer with their country and all-time purchases, kept up to date from two change feeds.

Corrections move sale lines between customers and change totals.  A run merges
the new versions of lines into a table of current lines, and recomputes just the
customers that the old or new version of a changed line names, or whose
profile changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.values import money_sum, null_text
from freshet.operators.history import restamped
from freshet.operators.select import latest_per_key, ts_literal
from freshet.operators.strategies import apply_changes, merge
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import SALE_COLUMNS, load
from freshet.sources.table import Target

LINE_KEY = ["sale_id", "product_id"]
LINE_ORDER = ["updated_at", "quantity", "total_amount", "customer_id", "sale_date"]
PROFILE_ORDER = ["updated_at", "email", "country"]


def customer_values(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Current ``lines`` and customer ``profiles`` as one row per customer that has either."""
    bought = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("num_purchases"), F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"), money_sum("total_amount").alias("lifetime_value"))
    who = latest_per_key(profiles.select("customer_id", *PROFILE_ORDER), ["customer_id"], PROFILE_ORDER).select("customer_id", null_text("country"))
    return who.join(bought, "customer_id", "full_outer").select(
        "customer_id", "country", F.coalesce("num_purchases", F.lit(0)).alias("num_purchases"),
        "first_sale_date", "last_sale_date", "lifetime_value")


def value_run(spark: SparkSession, line_feed: DataFrame, profile_feed: DataFrame, lines: Target, t: Target,
              since: dt.datetime | None, until: dt.datetime) -> None:
    """Bring current ``lines`` and the customer table ``t`` from their state at ``since`` to that at ``until``."""
    known = profile_feed.where(F.col("customer_id").isNotNull() & (F.col("updated_at") < ts_literal(until)))
    new_lines = line_feed.select(*SALE_COLUMNS).where(F.col("updated_at") < ts_literal(until))
    changes_to = f"{t.root}_changes/{until:%Y%m%dT%H%M%S}"
    if since is None:
        merge(spark, new_lines, lines, LINE_KEY, order_by=LINE_ORDER)
        rows = customer_values(tbl.read(spark, lines), known).withColumn("calculated_at", stamp(until))
        apply_changes(spark, rows, rows.limit(0), t, ["customer_id"], changes_to=changes_to)
        return
    later = F.col("updated_at") >= ts_literal(since)
    new_lines = new_lines.where(later)
    ids = lambda df: df.where(F.col("customer_id").isNotNull()).select("customer_id")
    before = tbl.read(spark, lines).join(new_lines, LINE_KEY, "left_semi")
    touched = ids(before).unionByName(ids(new_lines)).unionByName(ids(known.where(later))).distinct()
    touched = tbl.materialize(spark, touched, f"{t.root}_touched/{until:%Y%m%dT%H%M%S}")
    merge(spark, new_lines, lines, LINE_KEY, order_by=LINE_ORDER)
    rows = customer_values(tbl.read(spark, lines).join(touched, "customer_id", "left_semi"), known.join(touched, "customer_id", "left_semi"))
    fresh = restamped(rows.withColumn("calculated_at", stamp(until)), tbl.read(spark, t), ["customer_id"], "calculated_at")
    apply_changes(spark, fresh, touched, t, ["customer_id"], changes_to=changes_to, label=until.isoformat())


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after a first and an incremental run."""
    lines = prepare(spark, "current_sale_lines", "sale_date")
    t = prepare(spark, "customer_lifetime_value", "country")
    feeds = load(spark, folder, "sales_line_feed"), load(spark, folder, "customer_feed")
    value_run(spark, *feeds, lines, t, None, FIRST_RUN)
    value_run(spark, *feeds, lines, t, FIRST_RUN, SECOND_RUN)
    return tbl.read(spark, t)


def _state_sql(until: str) -> str:
    latest = lambda table, key, order: (
        f"SELECT * FROM {table} WHERE updated_at < {until} QUALIFY row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in order)}) = 1")
    return f"""
SELECT coalesce(p.customer_id, l.customer_id) AS customer_id, nullif(p.country, 'NULL') AS country,
       coalesce(num_purchases, 0) AS num_purchases, first_sale_date, last_sale_date, lifetime_value
FROM (SELECT * FROM ({latest("customer_feed", "customer_id", PROFILE_ORDER)}) WHERE customer_id IS NOT NULL) p
FULL OUTER JOIN (
  SELECT customer_id, count(DISTINCT sale_id) AS num_purchases, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS lifetime_value
  FROM ({latest("sales_line_feed", "sale_id, product_id", LINE_ORDER)}) WHERE customer_id IS NOT NULL GROUP BY customer_id) l
ON l.customer_id = p.customer_id"""


_FIRST, _SECOND = "TIMESTAMPTZ '2026-03-30 00:00:00+00'", "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
#: The customer table stated over the raw tables (DuckDB).
CUSTOMER_VALUE_SQL = f"""
WITH b AS ({_state_sql(_FIRST)}), a AS ({_state_sql(_SECOND)})
SELECT a.*, CASE WHEN EXISTS (SELECT 1 FROM b WHERE b = a) THEN {_FIRST} ELSE {_SECOND} END AS calculated_at FROM a
"""
