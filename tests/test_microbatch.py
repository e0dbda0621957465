"""Microbatch event logs, run-log driven resumes and retries, and recovery drills."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators.microbatch import Batching, read_run_log, resume_windows_list
from freshet.plans import customers, drills, event_log, microbatch_log as mb, sales
from freshet.sources import table as tbl
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (mb.event_log_microbatch, mb.DAILY_WINDOWS_SQL),
    (mb.event_log_microbatch_lookback, mb.DAILY_LOOKBACK_WINDOWS_SQL),
    (mb.event_log_hourly, mb.HOURLY_WINDOWS_SQL),
    (mb.microbatch_range_rerun, mb.RANGE_RERUN_SQL),
    (mb.microbatch_reconcile, mb.RECONCILE_SQL),
    (mb.microbatch_resume_windows, mb.RESUME_WINDOWS_SQL),
    (mb.microbatch_retry_windows, mb.RETRY_WINDOWS_SQL),
    (drills.microbatch_window_failure, mb.DAILY_WINDOWS_SQL),
    (drills.event_log_append_restart, event_log.BUFFERED_APPEND_SQL),
    (drills.customer_upsert_restart, customers.CUSTOMER_UPSERT_SQL),
    (drills.sales_daily_restart, sales.SALES_DAILY_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_resume_window_rule():
    b = Batching("t", "w", "day", dt.datetime(2026, 1, 1), lookback=2)
    got = resume_windows_list(b, dt.datetime(2026, 3, 30), dt.datetime(2026, 4, 1, 5))
    assert got[0] == dt.datetime(2026, 3, 29) and got[-1] == dt.datetime(2026, 4, 1)
    assert resume_windows_list(b, None, dt.datetime(2026, 1, 2))[0] == dt.datetime(2026, 1, 1)
    # A lookback never reaches before the first window.
    assert resume_windows_list(b, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))[0] == dt.datetime(2026, 1, 1)


def test_failed_window_is_logged_and_writes_nothing(spark, small):
    b = mb.DAILY
    t = mb.prepare(spark, "fail_log", b.window_column)
    src = mb.load(spark, small, "app_events")
    first = mb.arrived_before(src, "ingested_at", mb.FIRST_RUN)
    bad = drills._failing_window(mb.windowed_rows(b, mb.FIRST_RUN), "batch_day", drills.FAILING_WINDOW)
    mb.batch_run(spark, first, t, b, mb.FIRST_RUN, model_name="m", full=True, transform=bad, keep_going=True)
    log = read_run_log(spark, t)
    errors = log.where("status = 'error'").select(F.col("window_start").cast("string")).collect()
    assert [r[0] for r in errors] == ["2026-03-15 00:00:00"]
    assert tbl.read(spark, t).where(F.to_date("batch_day") == F.lit("2026-03-15").cast("date")).count() == 0
    assert log.where("status = 'success'").count() == 88


def test_emptied_window_is_cleared(spark):
    # Made-up rows: one event moves out of its window between runs.
    b = Batching("ts", "batch_day", "day", dt.datetime(2026, 1, 1), lookback=2)
    t = mb.prepare(spark, "emptied", "batch_day")
    schema = "id string, ts timestamp"
    one = spark.createDataFrame([("a", dt.datetime(2026, 1, 2, 5))], schema)
    keep = lambda rows: rows.select("id", "ts", "batch_day")
    mb.run_microbatch(spark, one, t, b, transform=keep, model_name="m", as_of=dt.datetime(2026, 1, 3), full_refresh=True)
    moved = spark.createDataFrame([("a", dt.datetime(2026, 1, 3, 5))], schema)
    mb.run_microbatch(spark, moved, t, b, transform=keep, model_name="m", as_of=dt.datetime(2026, 1, 4))
    rows = tbl.read(spark, t).collect()
    assert len(rows) == 1 and rows[0]["ts"] == dt.datetime(2026, 1, 3, 5)


def _files(spark, t):
    from freshet.sources.files import Files, data_files
    fs = Files(spark, t.root)
    return {v: sorted(f.path for f in data_files(fs.list_files(p), p)) for v, p in tbl.partition_folders(spark, t).items()}


def test_range_rerun_leaves_other_windows_untouched(spark, small):
    b = mb.DAILY
    t = mb.prepare(spark, "rerun_files", b.window_column)
    src = mb.load(spark, small, "app_events")
    mb.batch_run(spark, src, t, b, mb.FIRST_RUN, model_name="m", full=True)
    before = _files(spark, t)
    windows = [mb.RERUN_FROM + dt.timedelta(days=i) for i in range(5)]
    mb.batch_run(spark, src, t, b, mb.RERUN_AS_OF, model_name="m", windows=windows)
    after = _files(spark, t)
    inside = {w.strftime("%Y-%m-%d %H:%M:%S") for w in windows}
    for v in before:
        if v in inside:
            assert after[v] != before[v]
        else:
            assert after.get(v) == before[v], v
