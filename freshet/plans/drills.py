"""Recovery drills: runs that are stopped or fail on purpose, then repaired.

Each drill interrupts a real incremental run at a chosen point (through the
writer's ``RunHooks`` or a transform that raises for one window), reruns it
the way an operator would, and returns the final table.  A drill passes when
its table equals the uninterrupted run's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.select import arrived_before, ts_literal
from freshet.plans import customers, event_log, microbatch_log, sales
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare
from freshet.sources import table as tbl
from freshet.sources.inputs import load
from freshet.sources.table import RunHooks, Target


class SimulatedStop(RuntimeError):
    """Raised by a drill to stop a run at a chosen point."""


class StopAfterStaging(RunHooks):
    """Stops the first run that finishes staging, before its manifest exists."""

    def __init__(self):
        self.fired = False

    def after_staging(self, target: Target, run_id: str) -> None:
        if not self.fired:
            self.fired = True
            raise SimulatedStop(f"stopped after staging run {run_id}")


class StopMidPublish(RunHooks):
    """Stops the first run after its first published group, before the run is marked as published."""

    def __init__(self):
        self.fired = False

    def after_publish_chunk(self, target: Target, run_id: str, done: int, total: int) -> None:
        if not self.fired:
            self.fired = True
            raise SimulatedStop(f"stopped after publishing {done} of {total} groups of run {run_id}")


def _interrupted(run, hooks: RunHooks) -> None:
    """Run until the planned stop; a run that is never stopped proves nothing."""
    try:
        run(hooks)
    except SimulatedStop:
        return
    raise RuntimeError("the run ended without the planned stop")


def event_log_append_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Buffered append stopped after staging its rows, rerun and stopped while moving files, then rerun."""
    t = event_log.event_log_target(spark, "event_log_append_restart")
    src = load(spark, folder, "app_events")
    event_log.append_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    _interrupted(lambda h: event_log.append_events(spark, src, t, SECOND_RUN, hooks=h), StopAfterStaging())
    _interrupted(lambda h: event_log.append_events(spark, src, t, SECOND_RUN, hooks=h, publish_chunk=1), StopMidPublish())
    event_log.append_events(spark, src, t, SECOND_RUN)
    return tbl.read(spark, t)


def customer_upsert_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Customer merge stopped while publishing country partitions, then rerun."""
    t = customers.dimension_target(spark, "customer_upsert_restart")
    feed = load(spark, folder, "customer_feed")
    customers.upsert_run(spark, feed, t, FIRST_RUN, full=True)
    _interrupted(lambda h: customers.upsert_run(spark, feed, t, SECOND_RUN, hooks=h, publish_chunk=1),
                 StopMidPublish())
    customers.upsert_run(spark, feed, t, SECOND_RUN)
    return tbl.read(spark, t)


def sales_daily_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales summary stopped after staging, part-way through publishing, then rerun."""
    t = sales.summary_target(spark, "sales_daily_restart")
    lines = load(spark, folder, "sales_detail")
    sales.summary_run(spark, sales.updated_before(lines, FIRST_RUN), t, FIRST_RUN, full=True)
    _interrupted(lambda h: sales.summary_run(spark, lines, t, SECOND_RUN, hooks=h, publish_chunk=1),
                 StopMidPublish())
    sales.summary_run(spark, lines, t, SECOND_RUN)
    return tbl.read(spark, t)


def event_log_refresh_interrupted(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader finds after a full refresh was stopped, and after it was run again.

    The first attempt has written the new rows, but not yet made them the table.
    """
    t = event_log.event_log_target(spark, "event_log_refresh_interrupted")
    src = load(spark, folder, "app_events")
    event_log.append_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    _interrupted(lambda h: event_log.append_events(spark, src, t, SECOND_RUN, full=True, hooks=h), StopAfterStaging())
    stopped = tbl.read(spark, t)
    event_log.append_events(spark, src, t, SECOND_RUN, full=True)
    rerun = tbl.read(spark, t)
    return stopped.select(F.lit("stopped").alias("stage"), "*").unionByName(rerun.select(F.lit("rerun").alias("stage"), "*"))


def staging_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Three tables whose incremental runs were stopped while publishing, after a clean-up: their rows and leftover files."""
    events, feed, lines = (load(spark, folder, name) for name in ("app_events", "customer_feed", "sales_detail"))
    runs = {
        "event_log_append": (
            event_log.event_log_target(spark, "cleanup_event_log"),
            lambda t: event_log.append_events(spark, arrived_before(events, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True),
            lambda t, h: event_log.append_events(spark, events, t, SECOND_RUN, hooks=h, publish_chunk=1),
        ),
        "customer_upsert": (
            customers.dimension_target(spark, "cleanup_customers"),
            lambda t: customers.upsert_run(spark, feed, t, FIRST_RUN, full=True),
            lambda t, h: customers.upsert_run(spark, feed, t, SECOND_RUN, hooks=h, publish_chunk=1),
        ),
        "sales_daily": (
            sales.summary_target(spark, "cleanup_sales"),
            lambda t: sales.summary_run(spark, sales.updated_before(lines, FIRST_RUN), t, FIRST_RUN, full=True),
            lambda t, h: sales.summary_run(spark, lines, t, SECOND_RUN, hooks=h, publish_chunk=1),
        ),
    }
    report = []
    for name, (t, first, second) in runs.items():
        first(t)
        _interrupted(lambda h: second(t, h), StopMidPublish())
        left = tbl.clean_up(spark, t)
        report.append((name, tbl.read(spark, t).count(), len(left)))
    return spark.createDataFrame(report, "model_name string, row_count bigint, leftover_files bigint")


FAILING_WINDOW = dt.datetime(2026, 3, 15)


def _failing_window(transform, column: str, bad: dt.datetime):
    """A transform that raises inside Spark for rows of one window."""
    def failing(rows: DataFrame) -> DataFrame:
        out = transform(rows)
        boom = F.raise_error(F.lit(f"window {bad:%Y-%m-%d %H:%M} failed")).cast("string")
        return out.withColumn("event_id", F.when(F.col(column) == ts_literal(bad), boom)
                              .otherwise(F.col("event_id")))
    return failing


def microbatch_window_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Daily microbatch where one window fails in the first run and is retried alone."""
    name = "event_log_microbatch"
    b = microbatch_log.DAILY
    t = prepare(spark, "microbatch_window_failure", b.window_column)
    src = load(spark, folder, "app_events")
    first = arrived_before(src, "ingested_at", FIRST_RUN)
    bad = _failing_window(microbatch_log.windowed_rows(b, FIRST_RUN), b.window_column, FAILING_WINDOW)
    microbatch_log.batch_run(spark, first, t, b, FIRST_RUN, model_name=name, full=True, transform=bad,
                             keep_going=True)
    microbatch_log.batch_run(spark, first, t, b, FIRST_RUN, model_name=name, only_failed=True)
    microbatch_log.batch_run(spark, src, t, b, SECOND_RUN, model_name=name)
    return tbl.read(spark, t)

FAILING_HOUR = dt.datetime(2026, 3, 29, 18)
RETRY_RUN = dt.datetime(2026, 3, 31)


def microbatch_hourly_window_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly microbatch where one hour fails in the first run and is retried alone a day later."""
    name = "event_log_hourly"
    b = microbatch_log.HOURLY
    t = prepare(spark, "microbatch_hourly_window_failure", b.window_column)
    src = load(spark, folder, "app_events")
    bad = _failing_window(microbatch_log.windowed_rows(b, FIRST_RUN, with_run_text=False), b.window_column, FAILING_HOUR)
    microbatch_log.batch_run(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, b, FIRST_RUN, model_name=name,
                             full=True, transform=bad, keep_going=True)
    microbatch_log.batch_run(spark, arrived_before(src, "ingested_at", RETRY_RUN), t, b, RETRY_RUN, model_name=name,
                             only_failed=True)
    microbatch_log.batch_run(spark, src, t, b, SECOND_RUN, model_name=name)
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# Results of the drills that equal no other job's, stated over the raw tables (DuckDB).

REFRESH_INTERRUPTED_SQL = f"""
SELECT 'stopped' AS stage, event_id, user_id, event_name, event_timestamp, product_id, amount, event_date,
       TIMESTAMPTZ '2026-03-30 00:00:00+00' AS processed_at
FROM app_events WHERE ingested_at < TIMESTAMPTZ '2026-03-30 00:00:00+00'
UNION ALL SELECT 'rerun' AS stage, * FROM ({event_log.FULL_REFRESH_SQL})
"""

STAGING_CLEANUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model_name, (SELECT count(*) FROM ({sql})) AS row_count, 0 AS leftover_files"
    for name, sql in (("event_log_append", event_log.BUFFERED_APPEND_SQL), ("customer_upsert", customers.CUSTOMER_UPSERT_SQL),
                      ("sales_daily", sales.SALES_DAILY_SQL))
)
