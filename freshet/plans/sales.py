"""Sales summaries and sale lines kept current from ``sales_detail``.

Sale lines are corrected after the fact (``updated_at`` moves up to days
later), so summaries recompute a trailing range of sale dates on every run
and replace them:

* daily summary: dates in the last seven days, by delete+insert on the date
  (or by a date-range predicate that also clears dates that vanished);
* daily spend per customer: the last three days, by delete+insert on
  (date, customer), or by a null-safe merge on the same pair;
* the sale-line table itself: merged on (sale_id, product_id).

Money is summed as decimal and never recomputed from price and quantity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.functions.keys import surrogate_key
from freshet.functions.values import mean_over_present, money_sum
from freshet.operators.select import after_high_water, latest_per_key, trailing_days, ts_literal
from freshet.operators.strategies import delete_insert, full_refresh, merge, replace_where
from freshet.plans.common import FIRST_RUN, SECOND_RUN, day, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import SALE_COLUMNS, load
from freshet.sources.table import NO_HOOKS, RunHooks, Target

SUMMARY_DAYS = 7
CUSTOMER_DAYS = 3
# Corrected lines sharing a key are ranked by time, then quantity, then amount.
LINE_ORDER = ["updated_at", "quantity", "total_amount"]


def daily_summary(src: DataFrame, as_of: dt.datetime | None, *more: Column) -> DataFrame:
    """Per sale_date: distinct customers and sales, revenue figures, units, last update, and ``more`` measures."""
    out = src.groupBy("sale_date").agg(
        F.count_distinct("customer_id").alias("num_customers"),
        F.count_distinct("sale_id").alias("num_transactions"),
        money_sum("total_amount").alias("total_revenue"),
        mean_over_present("total_amount").alias("avg_transaction_value"),
        F.min("total_amount").alias("min_transaction"),
        F.max("total_amount").alias("max_transaction"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.max("updated_at").alias("last_updated"),
        *more,
    )
    return out.withColumn("calculated_at", stamp(as_of)) if as_of else out


def customer_daily(src: DataFrame) -> DataFrame:
    """Per (sale_date, customer_id): distinct purchases, spend, mean, units, last update."""
    return src.groupBy("sale_date", "customer_id").agg(
        F.count_distinct("sale_id").alias("num_purchases"),
        money_sum("total_amount").alias("daily_spend"),
        mean_over_present("total_amount").alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("units_purchased"),
        F.max("updated_at").alias("last_transaction_update"),
    )


def updated_before(src: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sale lines as they stood at ``as_of``: those last updated before it."""
    return src.where(F.col("updated_at") < ts_literal(as_of))


# --------------------------------------------------------------------------
# runs


def summary_run(spark: SparkSession, sales: DataFrame, t: Target, as_of: dt.datetime, *, full: bool = False,
                by_range: bool = False, by_merge: bool = False, days: int = SUMMARY_DAYS,
                hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> None:
    """One run of the daily summary over the sales visible at ``as_of``.

    Incremental runs recompute dates on or after ``as_of``'s date minus
    ``days``.  By default they delete+insert those dates; ``by_range``
    instead clears the whole date range up to ``as_of``'s date, so a date
    that lost all its lines disappears too; ``by_merge`` upserts the
    recomputed dates on ``sale_date``.
    """
    if full or not tbl.ready(spark, t):
        full_refresh(spark, daily_summary(sales, as_of), t)
        return
    first = as_of.date() - dt.timedelta(days=days)
    if by_range:
        in_range = F.col("sale_date").between(day(first), day(as_of))
        replace_where(spark, daily_summary(sales.where(in_range), as_of), t, in_range, hooks=hooks)
    elif by_merge:
        inc = daily_summary(trailing_days(sales, "sale_date", days, as_of), as_of)
        merge(spark, inc, t, ["sale_date"], hooks=hooks, publish_chunk=publish_chunk)
    else:
        inc = daily_summary(trailing_days(sales, "sale_date", days, as_of), as_of)
        delete_insert(spark, inc, t, ["sale_date"], hooks=hooks, publish_chunk=publish_chunk)


def customer_run(spark: SparkSession, sales: DataFrame, t: Target, as_of: dt.datetime, *, full: bool = False,
                 null_safe_merge: bool = False, days: int = CUSTOMER_DAYS) -> None:
    """One run of daily spend per customer: recompute trailing dates and apply.

    Delete+insert matches (date, customer) by ordinary equality, so a group
    with a null customer is never replaced; ``null_safe_merge`` matches null
    to null and replaces it.
    """
    if full or not tbl.ready(spark, t):
        full_refresh(spark, customer_daily(sales), t)
        return
    inc = customer_daily(trailing_days(sales, "sale_date", days, as_of))
    if null_safe_merge:
        merge(spark, inc, t, ["sale_date", "customer_id"], null_safe=True)
    else:
        delete_insert(spark, inc, t, ["sale_date", "customer_id"])


def line_run(spark: SparkSession, sales: DataFrame, t: Target, *, full: bool = False) -> None:
    """One run of the sale-line merge on (sale_id, product_id)."""
    if full or not tbl.ready(spark, t):
        full_refresh(spark, latest_per_key(sales.select(*SALE_COLUMNS), ["sale_id", "product_id"], LINE_ORDER), t)
        return
    mark = tbl.high_water_mark(spark, t, "updated_at")
    inc = after_high_water(sales.select(*SALE_COLUMNS), "updated_at", mark)
    merge(spark, inc, t, ["sale_id", "product_id"], order_by=LINE_ORDER)


def summary_target(spark: SparkSession, name: str) -> Target:
    return prepare(spark, name, "sale_date")


def _summary_two_runs(spark: SparkSession, folder: str, name: str, **kw) -> Target:
    t = summary_target(spark, name)
    sales = load(spark, folder, "sales_detail")
    summary_run(spark, updated_before(sales, FIRST_RUN), t, FIRST_RUN, full=True)
    summary_run(spark, sales, t, SECOND_RUN, **kw)
    return t


# --------------------------------------------------------------------------
# jobs over the raw tables in ``folder``


def sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary with the last seven days replaced by delete+insert."""
    return tbl.read(spark, _summary_two_runs(spark, folder, "sales_daily"))


def sales_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary whose incremental run merges the recomputed dates on sale_date."""
    return tbl.read(spark, _summary_two_runs(spark, folder, "sales_daily_merge", by_merge=True))


def sales_daily_replace_where(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary whose incremental run clears a whole date range first."""
    return tbl.read(spark, _summary_two_runs(spark, folder, "sales_daily_replace_where", by_range=True))


def _customer_two_runs(spark: SparkSession, folder: str, name: str, null_safe_merge: bool) -> DataFrame:
    t = prepare(spark, name, "sale_date", ("customer_id",))
    sales = load(spark, folder, "sales_detail")
    customer_run(spark, updated_before(sales, FIRST_RUN), t, FIRST_RUN, full=True)
    customer_run(spark, sales, t, SECOND_RUN, null_safe_merge=null_safe_merge)
    return tbl.read(spark, t)


def sales_daily_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend per customer; the last three days replaced by (date, customer)."""
    return _customer_two_runs(spark, folder, "sales_daily_by_customer", False)


def sales_customer_day_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend per customer kept by a null-safe merge on (date, customer)."""
    return _customer_two_runs(spark, folder, "sales_customer_day_merge", True)


def sales_daily_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dates where the kept daily summary differs from a fresh recompute."""
    stored = tbl.read(spark, _summary_two_runs(spark, folder, "sales_daily_drift_check"))
    fresh = daily_summary(load(spark, folder, "sales_detail"), None)
    return summary_drift(stored, fresh)


def summary_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Dates missing on one side or differing in any compared measure (nulls equal)."""
    compared = ["num_customers", "num_transactions", "total_revenue", "min_transaction", "max_transaction",
                "total_units_sold", "last_updated"]
    shown = ["total_revenue", "total_units_sold", "last_updated"]
    s = stored.select("sale_date", *compared, F.lit(True).alias("_s"))
    f = fresh.select(*[F.col(c).alias(f"_f_{c}") for c in ["sale_date", *compared]], F.lit(True).alias("_f"))
    j = s.join(f, s["sale_date"].eqNullSafe(f["_f_sale_date"]), "full_outer")
    differs = F.col("_s").isNull() | F.col("_f").isNull()
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_f_{c}"))
    return j.where(differs).select(
        F.coalesce("sale_date", "_f_sale_date").alias("sale_date"),
        *[x for c in shown for x in (F.col(c).alias(f"stored_{c}"), F.col(f"_f_{c}").alias(f"fresh_{c}"))],
    )


SCHEDULE_START = dt.datetime(2026, 3, 1)
SCHEDULE_END = dt.datetime(2026, 4, 1)


def sales_daily_scheduled(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary run every midnight from 2026-03-01 to 2026-04-01.

    Each run sees the sale lines updated before it; dates whose corrections
    arrived after their seven-day window end up stale.
    """
    t = summary_target(spark, "sales_daily_scheduled")
    sales = load(spark, folder, "sales_detail")
    run = SCHEDULE_START
    summary_run(spark, updated_before(sales, run), t, run, full=True)
    while run < SCHEDULE_END:
        run += dt.timedelta(days=1)
        summary_run(spark, updated_before(sales, run), t, run)
    return tbl.read(spark, t)


def sales_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines merged on (sale_id, product_id); corrected lines replace old ones."""
    t = prepare(spark, "sales_line_upsert", "sale_date", ("sale_id",))
    sales = load(spark, folder, "sales_detail")
    line_run(spark, updated_before(sales, FIRST_RUN), t, full=True)
    line_run(spark, sales, t)
    return tbl.read(spark, t)


def sales_customer_day_key(spark: SparkSession, folder: str) -> DataFrame:
    """A stable hashed key for every (sale_date, customer_id) pair, nulls included."""
    prepare(spark, "sales_customer_day_key")
    pairs = load(spark, folder, "sales_detail").select("sale_date", "customer_id").distinct()
    return pairs.withColumn("day_customer_sk", surrogate_key("sale_date", "customer_id"))


def sales_daily_new_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary that gains a product count in its second run; older dates hold null there."""
    t = summary_target(spark, "sales_daily_new_measure")
    sales = load(spark, folder, "sales_detail")
    summary_run(spark, updated_before(sales, FIRST_RUN), t, FIRST_RUN, full=True)
    recent = trailing_days(sales, "sale_date", SUMMARY_DAYS, SECOND_RUN)
    inc = daily_summary(recent, SECOND_RUN, F.count_distinct("product_id").alias("num_products"))
    delete_insert(spark, inc, t, ["sale_date"], on_schema_change="append_new_columns")
    return tbl.read(spark, t)


def sales_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that a merge inserted or changed, with the date each had before, for tables built on them."""
    t = prepare(spark, "sales_line_changes", "sale_date", ("sale_id",))
    lines = load(spark, folder, "sales_line_feed")
    line_run(spark, updated_before(lines, FIRST_RUN), t, full=True)
    before = tbl.materialize(spark, tbl.read(spark, t), t.root + "_after_first_run")
    line_run(spark, lines, t)
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in SALE_COLUMNS])
    same_line = F.col("sale_id").eqNullSafe(F.col("old_sale_id")) & F.col("product_id").eqNullSafe(F.col("old_product_id"))
    both = tbl.read(spark, t).join(old, same_line, "left")
    equal = F.lit(True)
    for c in SALE_COLUMNS:
        equal = equal & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    kind = F.when(F.col("old_updated_at").isNull(), "insert").otherwise("update")
    return both.where(~equal).select(kind.alias("change_type"), *SALE_COLUMNS, F.col("old_sale_date").alias("previous_sale_date"))


def country_periods(feed: DataFrame) -> DataFrame:
    """Each customer's country from one version (``since``) to the next (``until``)."""
    known = feed.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    versions = known.groupBy(F.col("customer_id").alias("holder"), F.col("updated_at").alias("since")).agg(F.max(F.struct("email", "country")).alias("v"))
    until = F.lead("since").over(Window.partitionBy("holder").orderBy("since"))
    return versions.select("holder", "since", until.alias("until"), F.nullif(F.col("v.country"), F.lit("NULL")).alias("country"))


def sales_market_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue by product category and by the customer's country at the time of sale."""
    prepare(spark, "sales_market_daily")
    sales = load(spark, folder, "sales_detail").select("sale_id", "customer_id", "sale_date", "product_id", "quantity", "total_amount", "created_at")
    held = (F.col("customer_id") == F.col("holder")) & (F.col("created_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until")))
    categories = load(spark, folder, "products").groupBy("product_id").agg(F.max("category").alias("category"))
    placed = sales.join(country_periods(load(spark, folder, "customer_feed")), held, "left").join(categories, "product_id", "left")
    return placed.groupBy("sale_date", "country", "category").agg(
        F.count_distinct("sale_id").alias("num_transactions"),
        money_sum("total_amount").alias("total_revenue"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB).

_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_SECOND = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"

_SUMMARY_MEASURES = """count(DISTINCT customer_id) AS num_customers, count(DISTINCT sale_id) AS num_transactions,
       sum(total_amount) AS total_revenue,
       CASE WHEN count(total_amount) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(total_amount) END
         AS avg_transaction_value,
       min(total_amount) AS min_transaction, max(total_amount) AS max_transaction,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, max(updated_at) AS last_updated"""


def _summary_sql(where: str, stamp_sql: str) -> str:
    return f"""SELECT sale_date, {_SUMMARY_MEASURES}, {stamp_sql} AS calculated_at
FROM sales_detail WHERE {where} GROUP BY sale_date"""


SALES_DAILY_SQL = f"""
WITH first_run AS ({_summary_sql(f"updated_at < {_FIRST}", _FIRST)}),
second_run AS ({_summary_sql("sale_date >= DATE '2026-03-25'", _SECOND)})
SELECT * FROM first_run WHERE sale_date IS NULL OR sale_date NOT IN (SELECT sale_date FROM second_run)
UNION ALL SELECT * FROM second_run
"""

SALES_REPLACE_RANGE_SQL = f"""
WITH first_run AS ({_summary_sql(f"updated_at < {_FIRST}", _FIRST)}),
second_run AS ({_summary_sql("sale_date BETWEEN DATE '2026-03-25' AND DATE '2026-04-01'", _SECOND)})
SELECT * FROM first_run WHERE sale_date IS NULL OR sale_date NOT BETWEEN DATE '2026-03-25' AND DATE '2026-04-01'
UNION ALL SELECT * FROM second_run
"""

SALES_DRIFT_SQL = f"""
WITH stored AS ({SALES_DAILY_SQL}),
fresh AS (SELECT sale_date, {_SUMMARY_MEASURES} FROM sales_detail GROUP BY sale_date)
SELECT coalesce(s.sale_date, f.sale_date) AS sale_date,
       s.total_revenue AS stored_total_revenue, f.total_revenue AS fresh_total_revenue,
       s.total_units_sold AS stored_total_units_sold, f.total_units_sold AS fresh_total_units_sold,
       s.last_updated AS stored_last_updated, f.last_updated AS fresh_last_updated
FROM (SELECT *, TRUE AS present FROM stored) s
FULL OUTER JOIN (SELECT *, TRUE AS present FROM fresh) f ON s.sale_date IS NOT DISTINCT FROM f.sale_date
WHERE s.present IS NULL OR f.present IS NULL
   OR s.num_customers IS DISTINCT FROM f.num_customers OR s.num_transactions IS DISTINCT FROM f.num_transactions
   OR s.total_revenue IS DISTINCT FROM f.total_revenue OR s.min_transaction IS DISTINCT FROM f.min_transaction
   OR s.max_transaction IS DISTINCT FROM f.max_transaction OR s.total_units_sold IS DISTINCT FROM f.total_units_sold
   OR s.last_updated IS DISTINCT FROM f.last_updated
"""

SALES_SCHEDULED_SQL = f"""
WITH cut AS (
  SELECT DISTINCT sale_date,
         CAST(least(CAST(sale_date AS TIMESTAMP) + INTERVAL 7 DAY, TIMESTAMP '2026-04-01 00:00:00') AS TIMESTAMPTZ) AS l
  FROM sales_detail WHERE sale_date >= DATE '2026-02-22')
SELECT d.sale_date, {_SUMMARY_MEASURES}, c.l AS calculated_at
FROM sales_detail d JOIN cut c ON d.sale_date = c.sale_date
WHERE d.updated_at < c.l GROUP BY d.sale_date, c.l
UNION ALL
{_summary_sql("updated_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' AND (sale_date IS NULL OR sale_date < DATE '2026-02-22')",
              "TIMESTAMPTZ '2026-03-01 00:00:00+00'")}
"""

_CUSTOMER_MEASURES = """count(DISTINCT sale_id) AS num_purchases, sum(total_amount) AS daily_spend,
       CASE WHEN count(total_amount) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(total_amount) END
         AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS units_purchased, max(updated_at) AS last_transaction_update"""


def _customer_sql(where: str) -> str:
    return f"""SELECT sale_date, customer_id, {_CUSTOMER_MEASURES}
FROM sales_detail WHERE {where} GROUP BY sale_date, customer_id"""


def _customer_final(match: str) -> str:
    return f"""
WITH first_run AS ({_customer_sql(f"updated_at < {_FIRST}")}),
second_run AS ({_customer_sql("sale_date >= DATE '2026-03-29'")})
SELECT * FROM first_run o
WHERE NOT EXISTS (SELECT 1 FROM second_run n WHERE {match})
UNION ALL SELECT * FROM second_run
"""


CUSTOMER_DAILY_SQL = _customer_final("n.sale_date = o.sale_date AND n.customer_id = o.customer_id")
CUSTOMER_DAILY_NULL_SAFE_SQL = _customer_final(
    "n.sale_date IS NOT DISTINCT FROM o.sale_date AND n.customer_id IS NOT DISTINCT FROM o.customer_id")

_LATEST_LINE = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id, product_id
    ORDER BY updated_at DESC, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
             customer_id DESC NULLS LAST, sale_date DESC NULLS LAST, unit_price DESC NULLS LAST,
             created_at DESC NULLS LAST) AS rn
  FROM lines WHERE {where}) WHERE rn = 1"""

SALE_LINE_UPSERT_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sales_detail),
first_run AS ({_LATEST_LINE.format(where=f"updated_at < {_FIRST}")}),
second_run AS ({_LATEST_LINE.format(where="updated_at > (SELECT max(updated_at) FROM first_run)")})
SELECT * FROM first_run o
WHERE NOT EXISTS (SELECT 1 FROM second_run n WHERE n.sale_id = o.sale_id AND n.product_id = o.product_id)
UNION ALL SELECT * FROM second_run
"""


def _encoded_part(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return f"CASE WHEN {col} IS NULL THEN 'N;' ELSE 'S' || strlen({text}) || ':' || {text} || ';' END"


DAY_CUSTOMER_KEY_SQL = f"""
SELECT sale_date, customer_id, md5({_encoded_part("sale_date")} || {_encoded_part("customer_id")}) AS day_customer_sk
FROM (SELECT DISTINCT sale_date, customer_id FROM sales_detail)
"""

NEW_MEASURE_SQL = f"""
SELECT s.*, p.num_products FROM ({SALES_DAILY_SQL}) s LEFT JOIN (
  SELECT sale_date, count(DISTINCT product_id) AS num_products FROM sales_detail
  WHERE sale_date >= DATE '2026-03-25' GROUP BY 1) p ON p.sale_date = s.sale_date
"""

_LINE_COLS = ", ".join(f"n.{c}" for c in SALE_COLUMNS)
SALE_LINE_CHANGES_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM sales_line_feed),
o AS ({_LATEST_LINE.format(where=f"updated_at < {_FIRST}")}),
n AS ({_LATEST_LINE.format(where="updated_at > (SELECT max(updated_at) FROM o)")})
SELECT CASE WHEN o.sale_id IS NULL THEN 'insert' ELSE 'update' END AS change_type, {_LINE_COLS}, o.sale_date AS previous_sale_date
FROM n LEFT JOIN o ON n.sale_id = o.sale_id AND n.product_id = o.product_id
"""

MARKET_DAILY_SQL = """
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY email DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT product_id, max(category) AS category FROM products GROUP BY 1)
SELECT s.sale_date, NULLIF(v.country, 'NULL') AS country, p.category, count(DISTINCT s.sale_id) AS num_transactions,
       sum(s.total_amount) AS total_revenue, CAST(sum(s.quantity) AS BIGINT) AS total_units_sold
FROM sales_detail s ASOF LEFT JOIN v ON s.customer_id = v.customer_id AND s.created_at >= v.updated_at
LEFT JOIN p ON p.product_id = s.product_id
GROUP BY 1, 2, 3
"""
