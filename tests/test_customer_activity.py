"""Sessions, active users, lifetime values and whole-table analyses against their SQL, and on made-up late events."""

import datetime as dt

import pytest

from freshet.plans import customer_value, market_analysis, quality, sessions
from freshet.plans.common import prepare
from freshet.sources import table as tbl
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (sessions.user_sessions, sessions.USER_SESSIONS_SQL),
    (customer_value.customer_lifetime_value, customer_value.CUSTOMER_VALUE_SQL),
    (market_analysis.customer_segments, market_analysis.CUSTOMER_SEGMENTS_SQL),
    (market_analysis.products_bought_together, market_analysis.PRODUCT_PAIRS_SQL),
    (quality.event_landing_health, quality.LANDING_HEALTH_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_late_events_join_visits_across_midnight(spark):
    t = prepare(spark, "visits", "session_date", ("user_id",))
    at = lambda minutes: dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(minutes=minutes)
    make = lambda rows: spark.createDataFrame(rows, "event_id string, user_id string, event_name string, event_timestamp timestamp")
    first = [("a", "u", "view", at(0)), ("b", "u", "view", at(50)), ("c", "u", "purchase", at(110)), ("d", "u", None, at(140)), ("e", "w", "view", at(0))]
    late = [("f", "u", "view", at(25)), ("g", "u", "view", at(79)), ("b", "u", "view", at(50)), ("h", "u", "view", None)]
    sessions.session_run(spark, make(first), make(first), t, dt.datetime(2026, 1, 2))
    sessions.session_run(spark, make(first + late), make(late), t, dt.datetime(2026, 1, 3))
    got = sorted((r.user_id, r.session_start, r.session_end, r.num_events, r.num_views, r.num_purchases, r.processed_at.day) for r in tbl.read(spark, t).collect())
    # A gap of exactly 30 minutes parts two visits.
    assert got == [("u", at(0), at(79), 4, 4, 0, 3), ("u", at(110), at(110), 1, 0, 1, 2), ("u", at(140), at(140), 1, 0, 0, 2), ("w", at(0), at(0), 1, 1, 0, 2)]


def test_ids_that_return_count_once_a_visit_and_events_are_moved_three_times(spark, capsys):
    at = lambda minutes: dt.datetime(2026, 1, 1, 9, 0) + dt.timedelta(minutes=minutes)
    rows = [("a", "u", "view", at(0)), ("b", "u", "view", at(20)), ("a", "u", "purchase", at(35)), ("a", "u", "view", at(61)), ("a", "u", "view", at(200)), ("c", "u", "view", at(201))]
    found = sessions.visits(spark.createDataFrame(rows, "event_id string, user_id string, event_name string, event_timestamp timestamp"))
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    got = sorted((r.session_start, r.session_end, r.num_events, r.num_views, r.num_purchases) for r in found.collect())
    assert got == [(at(0), at(61), 2, 2, 1), (at(200), at(201), 2, 2, 0)]
