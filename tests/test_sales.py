"""Sales summaries, per-customer spend, sale-line merges and keys."""

import pytest
from pyspark.sql import functions as F

from freshet.functions.keys import surrogate_key
from freshet.plans import sales as sa
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (sa.sales_daily, sa.SALES_DAILY_SQL),
    (sa.sales_daily_merge, sa.SALES_DAILY_SQL),
    (sa.sales_daily_replace_where, sa.SALES_REPLACE_RANGE_SQL),
    (sa.sales_daily_by_customer, sa.CUSTOMER_DAILY_SQL),
    (sa.sales_customer_day_merge, sa.CUSTOMER_DAILY_NULL_SAFE_SQL),
    (sa.sales_daily_drift_check, sa.SALES_DRIFT_SQL),
    (sa.sales_line_upsert, sa.SALE_LINE_UPSERT_SQL),
    (sa.sales_daily_scheduled, sa.SALES_SCHEDULED_SQL),
    (sa.sales_customer_day_key, sa.DAY_CUSTOMER_KEY_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_day_customer_keys_are_stable_and_distinct(spark, small):
    keys = sa.sales_customer_day_key(spark, small)
    n = keys.count()
    assert keys.select("day_customer_sk").distinct().count() == n
    assert keys.where(~F.col("day_customer_sk").rlike("^[0-9a-f]{32}$")).count() == 0
    again = sa.sales_customer_day_key(spark, small)
    assert keys.exceptAll(again).count() == 0


def test_composite_key_separates_null_from_empty(spark):
    # Made-up pairs: a null part, an empty part, and text that spells a separator.
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("a|", "b"), ("a", "|b")], "x string, y string")
    keys = [r[0] for r in rows.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4


def test_replace_where_rejects_rows_outside_predicate(spark, small):
    t = sa.summary_target(spark, "outside")
    sales = sa.load(spark, small, "sales_detail")
    sa.summary_run(spark, sales, t, sa.FIRST_RUN, full=True)
    inside = F.col("sale_date") >= F.lit("2026-03-25").cast("date")
    with pytest.raises(ValueError):
        sa.replace_where(spark, sa.daily_summary(sales, sa.SECOND_RUN), t, inside)
