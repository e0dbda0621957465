"""Histories, change sets, repairs and changed definitions equal one SELECT over the raw tables."""

import pytest

from freshet.plans import activity, customer_history, customers, drills, event_log, microbatch_log, sales
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (customer_history.customer_history, customer_history.CUSTOMER_HISTORY_SQL),
    (customers.customer_upsert_null_safe, customers.NULL_SAFE_UPSERT_SQL),
    (event_log.event_log_recent, event_log.RECENT_EVENTS_SQL),
    (microbatch_log.event_log_hourly_reconcile, microbatch_log.HOURLY_RECONCILE_SQL),
    (drills.microbatch_hourly_window_failure, microbatch_log.HOURLY_RETRY_SQL),
    (microbatch_log.microbatch_repair_run, microbatch_log.REPAIRED_WINDOWS_SQL),
    (sales.sales_daily_new_measure, sales.NEW_MEASURE_SQL),
    (sales.sales_line_changes, sales.SALE_LINE_CHANGES_SQL),
    (sales.sales_market_daily, sales.MARKET_DAILY_SQL),
    (activity.user_activity_redefined, activity.REDEFINED_ACTIVITY_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)
