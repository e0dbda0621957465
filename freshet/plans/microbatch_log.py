"""The event log loaded in event-time windows (daily or hourly microbatches).

Each window ``[start, start + size)`` holds the source rows whose
``event_timestamp`` falls inside it and is replaced whole when processed.
Runs resume after the last successful window, optionally redoing a lookback
of earlier windows to pick up late rows; explicit ranges can be rerun after
a source fix, and failed windows retried alone.  Run logs (this library's
own ``_batches`` or an external ``batch_log``) say what to do next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.microbatch import Batching, failed_windows, pending_windows, run_microbatch
from freshet.operators.select import arrived_before
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import EVENT_COLUMNS, load
from freshet.sources.table import Target

BEGIN = dt.datetime(2026, 1, 1)
DAILY = Batching("event_timestamp", "batch_day", "day", BEGIN, lookback=0)
DAILY_LOOKBACK = Batching("event_timestamp", "batch_day", "day", BEGIN, lookback=2)
HOURLY = Batching("event_timestamp", "batch_hour", "hour", BEGIN, lookback=3)
# Windows and lookbacks of the models recorded in an external run log.
LOGGED_MODELS = {
    "event_log_microbatch": Batching("event_timestamp", "batch_day", "day", BEGIN, lookback=1),
    "event_log_hourly": Batching("event_timestamp", "batch_hour", "hour", BEGIN, lookback=3),
}
RERUN_AS_OF = dt.datetime(2026, 4, 2)
RERUN_FROM = dt.datetime(2026, 3, 10)
RERUN_TO = dt.datetime(2026, 3, 15)


def run_text(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def windowed_rows(b: Batching, as_of: dt.datetime, *, with_run_text: bool = True, more: tuple[str, ...] = ()):
    """Transform: event columns, the window start, the run's audit columns, and ``more`` columns of the source."""
    def transform(rows: DataFrame) -> DataFrame:
        cols = [*EVENT_COLUMNS, b.window_column, stamp(as_of).alias("processed_at")]
        if with_run_text:
            cols.append(F.lit(run_text(as_of)).alias("run_started_at"))
        return rows.select(*cols, *more)
    return transform


def batch_run(spark: SparkSession, source: DataFrame, t: Target, b: Batching, as_of: dt.datetime, *,
              model_name: str, full: bool = False, windows: list[dt.datetime] | None = None,
              only_failed: bool = False, keep_going: bool = False, on_schema_change: str = "fail",
              transform=None) -> list[tuple]:
    """One microbatch run of the event log; returns its run-log rows."""
    transform = transform or windowed_rows(b, as_of, with_run_text=b.unit == "day")
    return run_microbatch(spark, source, t, b, transform=transform, model_name=model_name, as_of=as_of,
                          full_refresh=full, windows=windows, only_failed=only_failed,
                          keep_going=keep_going, on_schema_change=on_schema_change)


def _two_runs(spark: SparkSession, folder: str, name: str, b: Batching) -> Target:
    t = prepare(spark, name, b.window_column)
    src = load(spark, folder, "app_events")
    batch_run(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, b, FIRST_RUN, model_name=name, full=True)
    batch_run(spark, src, t, b, SECOND_RUN, model_name=name)
    return t


# --------------------------------------------------------------------------
# jobs over the raw tables in ``folder``


def daily_log(spark: SparkSession, folder: str, name: str) -> Target:
    """The daily-window log after its two runs."""
    return _two_runs(spark, folder, name, DAILY)


def event_log_microbatch(spark: SparkSession, folder: str) -> DataFrame:
    """Daily windows, resuming after the last processed window with no lookback."""
    return tbl.read(spark, daily_log(spark, folder, "event_log_microbatch"))


def event_log_microbatch_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Daily windows that also redo the two windows before the resume point."""
    return tbl.read(spark, _two_runs(spark, folder, "event_log_microbatch_lookback", DAILY_LOOKBACK))


def event_log_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows with a three-hour lookback."""
    return tbl.read(spark, _two_runs(spark, folder, "event_log_hourly", HOURLY))


def microbatch_range_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess daily windows 2026-03-10 to 2026-03-14 of the microbatch log."""
    t = _two_runs(spark, folder, "microbatch_range_rerun", DAILY)
    windows = [RERUN_FROM + dt.timedelta(days=i) for i in range((RERUN_TO - RERUN_FROM).days)]
    batch_run(spark, load(spark, folder, "app_events"), t, DAILY, RERUN_AS_OF,
              model_name="microbatch_range_rerun", windows=windows)
    return tbl.read(spark, t)


def microbatch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: source rows, rows in the microbatch log, and the rows missing."""
    t = _two_runs(spark, folder, "microbatch_reconcile", DAILY)
    return _reconciled(load(spark, folder, "app_events"), tbl.read(spark, t), F.to_date("event_timestamp").alias("event_day"), "event_day")


def event_log_hourly_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: source rows, rows in the hourly log, and the rows missing."""
    t = _two_runs(spark, folder, "event_log_hourly_reconcile", HOURLY)
    return _reconciled(load(spark, folder, "app_events"), tbl.read(spark, t), F.date_trunc("HOUR", "event_timestamp").alias("event_hour"), "event_hour")


def _reconciled(source: DataFrame, target: DataFrame, group: Column, name: str) -> DataFrame:
    """Row counts of both sides per ``group`` of event time; rows without an event time are ignored."""
    count = lambda df, side: df.where(F.col("event_timestamp").isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias(side))
    both = count(source, "source_rows").join(count(target, "target_rows"), name, "full_outer")
    return both.select(
        name,
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("missing_rows", F.col("source_rows") - F.col("target_rows"))


def microbatch_repair_run(spark: SparkSession, folder: str) -> DataFrame:
    """Daily log of an external run log's windows, with exactly the failed ones loaded by a later repair."""
    name = "event_log_microbatch"
    t = prepare(spark, "microbatch_repair_run", DAILY.window_column)
    log = load(spark, folder, "batch_log").where(F.col("model_name") == name) \
        .withColumn("window_start", F.date_trunc("DAY", "window_start"))
    days = lambda df: {dt.datetime.fromisoformat(r[0]) for r in df.select(F.col("window_start").cast("string")).distinct().collect()}
    failed = days(failed_windows(log))
    src = load(spark, folder, "app_events")
    run = lambda rows, as_of, windows, **kw: batch_run(
        spark, rows, t, DAILY, as_of, model_name=name, windows=sorted(windows),
        transform=windowed_rows(DAILY, as_of, with_run_text=False), **kw)
    run(arrived_before(src, "ingested_at", FIRST_RUN), FIRST_RUN, days(log) - failed, full=True)
    run(src, SECOND_RUN, failed)
    return tbl.read(spark, t)


def microbatch_resume_windows(spark: SparkSession, folder: str) -> DataFrame:
    """From the external run log: the windows each model's next run must process."""
    prepare(spark, "microbatch_resume_windows")
    return pending_windows(load(spark, folder, "batch_log"), LOGGED_MODELS, SECOND_RUN)


def microbatch_retry_windows(spark: SparkSession, folder: str) -> DataFrame:
    """From the external run log: windows whose latest attempt failed."""
    prepare(spark, "microbatch_retry_windows")
    return failed_windows(load(spark, folder, "batch_log"))


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB).

_COLS = "event_id, user_id, event_name, event_timestamp, product_id, amount, event_date"


def _ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _window_sql(unit: str, where: str, as_of: str, with_text: bool) -> str:
    extra = f", '{as_of}' AS run_started_at" if with_text else ""
    col = "batch_day" if unit == "day" else "batch_hour"
    return f"""SELECT {_COLS}, date_trunc('{unit}', event_timestamp) AS {col}, {_ts(as_of)} AS processed_at{extra}
FROM app_events WHERE event_timestamp IS NOT NULL AND {where}"""


def _two_run_sql(unit: str, first_end: str, second_start: str, second_end: str) -> str:
    text = unit == "day"
    col = "batch_day" if unit == "day" else "batch_hour"
    first = _window_sql(unit, f"ingested_at < {_ts('2026-03-30 00:00:00')} AND event_timestamp >= "
                              f"{_ts('2026-01-01 00:00:00')} AND event_timestamp < {_ts(first_end)}",
                        "2026-03-30 00:00:00", text)
    second = _window_sql(unit, f"event_timestamp >= {_ts(second_start)} AND event_timestamp < {_ts(second_end)}",
                         "2026-04-01 00:00:00", text)
    return f"""SELECT * FROM ({first}) WHERE {col} < {_ts(second_start)}
UNION ALL {second}"""


DAILY_WINDOWS_SQL = _two_run_sql("day", "2026-03-31 00:00:00", "2026-03-31 00:00:00", "2026-04-02 00:00:00")
DAILY_LOOKBACK_WINDOWS_SQL = _two_run_sql("day", "2026-03-31 00:00:00", "2026-03-29 00:00:00", "2026-04-02 00:00:00")
HOURLY_WINDOWS_SQL = _two_run_sql("hour", "2026-03-30 01:00:00", "2026-03-29 22:00:00", "2026-04-01 01:00:00")

RANGE_RERUN_SQL = f"""
SELECT * FROM ({DAILY_WINDOWS_SQL})
WHERE batch_day < {_ts('2026-03-10 00:00:00')} OR batch_day >= {_ts('2026-03-15 00:00:00')}
UNION ALL
{_window_sql("day", f"event_timestamp >= {_ts('2026-03-10 00:00:00')} AND event_timestamp < {_ts('2026-03-15 00:00:00')}",
             "2026-04-02 00:00:00", True)}
"""


def _reconcile_sql(unit: str, group: str, target: str) -> str:
    return f"""
WITH src AS (SELECT {group} AS event_{unit}, count(*) AS source_rows
             FROM app_events WHERE event_timestamp IS NOT NULL GROUP BY 1),
tgt AS (SELECT {group} AS event_{unit}, count(*) AS target_rows FROM ({target}) GROUP BY 1)
SELECT coalesce(s.event_{unit}, t.event_{unit}) AS event_{unit}, coalesce(source_rows, 0) AS source_rows,
       coalesce(target_rows, 0) AS target_rows, coalesce(source_rows, 0) - coalesce(target_rows, 0) AS missing_rows
FROM src s FULL OUTER JOIN tgt t ON s.event_{unit} = t.event_{unit}
"""


RECONCILE_SQL = _reconcile_sql("day", "CAST(event_timestamp AS DATE)", DAILY_WINDOWS_SQL)
HOURLY_RECONCILE_SQL = _reconcile_sql("hour", "date_trunc('hour', event_timestamp)", HOURLY_WINDOWS_SQL)

_FAILED_HOUR = _ts("2026-03-29 18:00:00")
HOURLY_RETRY_SQL = f"""
SELECT * FROM ({HOURLY_WINDOWS_SQL}) WHERE batch_hour <> {_FAILED_HOUR}
UNION ALL
{_window_sql("hour", f"date_trunc('hour', event_timestamp) = {_FAILED_HOUR} AND ingested_at < {_ts('2026-03-31 00:00:00')}",
             "2026-03-31 00:00:00", False)}
"""

REPAIRED_WINDOWS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT date_trunc('day', window_start) AS batch_day, status, row_number() OVER (
      PARTITION BY date_trunc('day', window_start) ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS rn
    FROM batch_log WHERE model_name = 'event_log_microbatch') WHERE rn = 1)
SELECT {_COLS}, batch_day, CASE WHEN status = 'error' THEN {_ts('2026-04-01 00:00:00')} ELSE {_ts('2026-03-30 00:00:00')} END AS processed_at
FROM app_events JOIN latest ON batch_day = date_trunc('day', event_timestamp)
WHERE status = 'error' OR ingested_at < {_ts('2026-03-30 00:00:00')}
"""

RESUME_WINDOWS_SQL = """
WITH conf(model_name, h, lookback) AS (VALUES ('event_log_microbatch', 24, 1), ('event_log_hourly', 1, 3)),
done AS (SELECT model_name, max(window_start) AS last_done FROM batch_log WHERE status = 'success' GROUP BY 1),
models AS (SELECT DISTINCT model_name FROM batch_log),
starts AS (
  SELECT c.model_name, c.h,
         CASE WHEN d.last_done IS NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00'
              ELSE greatest(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                            least(d.last_done + to_hours(c.h), TIMESTAMPTZ '2026-04-01 00:00:00+00')
                            - to_hours(c.h * c.lookback)) END AS s
  FROM conf c JOIN models m ON m.model_name = c.model_name LEFT JOIN done d ON d.model_name = c.model_name)
SELECT model_name, w AS window_start, w + to_hours(h) AS window_end
FROM (SELECT model_name, h, unnest(generate_series(s, TIMESTAMPTZ '2026-04-01 00:00:00+00', to_hours(h))) AS w
      FROM starts)
"""

RETRY_WINDOWS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM batch_log),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, window_start
                                               ORDER BY finished_at DESC, run_id DESC) AS rn FROM attempts)
  WHERE rn = 1),
counts AS (SELECT model_name, window_start, count(DISTINCT run_id) AS attempts FROM attempts GROUP BY 1, 2)
SELECT l.model_name, l.window_start, l.window_end, c.attempts, l.error_message AS last_error
FROM latest l JOIN counts c ON c.model_name = l.model_name AND c.window_start = l.window_start
WHERE l.status = 'error'
"""
