"""Landed rows reach their table whatever the clock does, and date filters reach the scan."""

import datetime as dt

from pyspark.sql import functions as F

from freshet.session import scratch_path
from freshet.sources.table import Target
from freshet.streaming import landing, tables


def test_rows_landed_after_the_clock_is_set_back_are_applied(spark, monkeypatch):
    work = scratch_path(spark, "clock")
    rows, seen = spark.range(3), []
    bronze, target = landing.Landing(f"{work}/bronze", f"{work}/checkpoint"), Target(f"{work}/table")
    run = lambda: landing.stream_into(spark, f"{work}/arrivals", rows.schema, bronze, target, lambda new, _all: seen.append(new.count()))
    rows.write.parquet(f"{work}/arrivals")
    with monkeypatch.context() as early:
        early.setattr(landing.F, "current_timestamp", lambda: F.to_timestamp(F.lit("2100-01-01 00:00:00")))
        run()
    spark.range(2).write.mode("append").parquet(f"{work}/arrivals")
    run()
    assert seen == [3, 2]


def test_touched_dates_are_filtered_in_the_scan(spark):
    path = scratch_path(spark, "dates")
    days = spark.createDataFrame([(dt.date(2026, 1, d),) for d in (1, 2, 3)] + [(None,)], "day date")
    days.write.parquet(path)
    stored = spark.read.parquet(path)
    touched = tables._touched(days.where("day < '2026-01-03'"), stored, "day")
    assert "PushedFilters: [In(day" in touched._jdf.queryExecution().executedPlan().toString()
    assert touched.count() == 2 and tables._touched(days, stored, "day").count() == 4
