"""Activity rollups, the daily funnel and hourly counts against their stated results."""

import pytest

from freshet.plans import activity as act
from oracle import assert_matches, duck_rows


@pytest.mark.parametrize("job, sql", [
    (act.user_activity_overwrite, act.USER_ACTIVITY_SQL),
    (act.user_activity_replace, act.USER_ACTIVITY_SQL),
    (act.event_funnel_daily, act.DAILY_FUNNEL_SQL),
    (act.event_counts_hourly, act.HOURLY_COUNTS_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_overwrite_and_replace_agree(spark, small):
    a = act.user_activity_overwrite(spark, small).drop("processed_at")
    b = act.user_activity_replace(spark, small).drop("processed_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_funnel_within_five_percent(spark, small):
    got = {r["event_date"]: r for r in act.event_funnel_daily_approx(spark, small).collect()}
    cols, exact = duck_rows(small, act.FUNNEL_OVER_ALL_ROWS_SQL)
    assert len(got) == len(exact)
    for row in exact:
        e = dict(zip(cols, row))
        g = got[e["event_date"]]
        for c in ("num_events", "num_users"):
            assert abs(g[c] - e[c]) <= 0.05 * e[c]
        for c in ("num_purchases", "num_views", "num_cart_adds", "total_transaction_value"):
            assert g[c] == e[c]
