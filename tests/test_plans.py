"""Physical plans: filters reach the scans, partitions are pruned, no Python runs per row."""

import contextlib
import io
import re

from freshet.operators.microbatch import _group_rows
from freshet.operators.select import trailing_days
from freshet.plans import activity, customers, microbatch_log, sales, seed_loads
from freshet.sources import seeds
from freshet.sources import table as tbl

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trailing_window_is_pushed_to_the_scan(spark, small):
    lines = sales.load(spark, small, "sales_detail")
    text = plan(trailing_days(lines, "sale_date", 7, sales.SECOND_RUN).select("sale_id", "total_amount"))
    assert "GreaterThanOrEqual(sale_date,2026-03-25)" in text
    assert "ReadSchema: struct<sale_id:string,sale_date:date,total_amount:decimal(10,2)>" in text


def test_window_filter_is_pushed_before_the_transform(spark, small):
    src = microbatch_log.load(spark, small, "app_events")
    b = microbatch_log.DAILY
    rows = _group_rows(src, b, [microbatch_log.FIRST_RUN], microbatch_log.windowed_rows(b, microbatch_log.FIRST_RUN))
    text = plan(rows)
    assert "GreaterThanOrEqual(event_timestamp" in text and "LessThan(event_timestamp" in text


def test_affected_partitions_are_pruned_and_keys_broadcast(spark, small):
    t = sales.summary_target(spark, "plan_prune")
    lines = sales.load(spark, small, "sales_detail")
    sales.summary_run(spark, lines, t, sales.FIRST_RUN, full=True)
    inc = tbl.materialize(spark, sales.daily_summary(trailing_days(lines, "sale_date", 7, sales.SECOND_RUN),
                                                     sales.SECOND_RUN), t.root + "-inc")
    affected = tbl.partition_values(inc, "sale_date")
    old = tbl.read(spark, t).where(tbl.in_partitions("sale_date", affected))
    text = plan(old.join(inc.select("sale_date").distinct(), ["sale_date"], "left_anti"))
    assert re.search(r"PartitionFilters: \[[^\]]*sale_date", text)
    assert "BroadcastHashJoin LeftAnti" in text


def test_increments_stay_in_the_jvm(spark, small):
    events = activity.load(spark, small, "app_events")
    frames = [
        activity.user_activity(events, activity.FIRST_RUN),
        activity.funnel(events),
        sales.daily_summary(sales.load(spark, small, "sales_detail"), sales.FIRST_RUN),
        customers.latest_versions(customers.customer_versions(customers.load(spark, small, "customer_feed"))),
        seeds.parse_seed(seed_loads.load(spark, small, "seed_lines"), seeds.SALES_DETAIL),
    ]
    for df in frames:
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_funnel_counts_ids_without_copying_events(spark):
    # Made-up events: a repeated id, a missing user and amount, and events without a date.
    events = spark.createDataFrame(
        [("a", "u", "view", "2026-03-01"), ("a", "u", "purchase", "2026-03-01"), ("b", None, "view", "2026-03-01"),
         ("c", "u", "view", None), ("d", "v", "add_to_cart", None)],
        "event_id string, user_id string, event_name string, day string",
    ).selectExpr("event_id", "user_id", "event_name", "timestamp'2026-03-01 10:00:00' AS event_timestamp",
                 "IF(event_id = 'a', 1.50BD, NULL) AS amount", "CAST(day AS date) AS event_date")
    funnel = activity.funnel(events)
    assert "Expand" not in plan(funnel)
    got = {str(r["event_date"]): tuple(r)[1:7] for r in funnel.collect()}
    assert got == {"2026-03-01": (2, 1, 1, 2, 0, 3), "None": (2, 2, 0, 1, 1, None)}
