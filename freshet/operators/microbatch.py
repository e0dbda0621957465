"""Event-time microbatches: independent, replaceable time windows.

A microbatch table is partitioned by its window column, so processing a
window means replacing one partition.  Each run lists the windows it must
process (from ``begin``, or resuming after the last successful window minus a
lookback), filters the source on event time *before* the transform, and
writes all windows in **one** Spark job.  Only when that job fails does the
run split the windows in halves and retry each half, down to single windows,
so a bad window costs a few extra jobs and the others still complete.  Every
attempt at every window is logged to the table's ``_batches`` run log (the
same layout as an external batch log), which drives resuming and retries.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.schema import conform
from freshet.operators.select import latest_per_key, ts_literal
from freshet.operators.strategies import follow_schema
from freshet.sources import table as tbl
from freshet.sources.files import Files
from freshet.sources.table import NO_HOOKS, RunHooks, Target

RUN_LOG_SCHEMA = (
    "run_id bigint, model_name string, window_start timestamp, window_end timestamp, "
    "status string, started_at timestamp, finished_at timestamp, error_message string"
)


class WindowError(RuntimeError):
    """Some windows of a microbatch run failed; the others are complete."""


UNITS = {"day": dt.timedelta(days=1), "hour": dt.timedelta(hours=1)}


@dataclass(frozen=True)
class Batching:
    """How a model cuts event time into windows."""

    event_time: str
    window_column: str
    unit: str = "day"
    begin: dt.datetime = dt.datetime(2026, 1, 1)
    lookback: int = 1

    @property
    def size(self) -> dt.timedelta:
        return UNITS[self.unit]

    def floor(self, t: dt.datetime) -> dt.datetime:
        return t.replace(minute=0, second=0, microsecond=0) if self.unit == "hour" else \
            t.replace(hour=0, minute=0, second=0, microsecond=0)


def window_text(w: dt.datetime) -> str:
    """A window start as Spark spells it in partition folders (UTC session)."""
    return w.strftime("%Y-%m-%d %H:%M:%S")


def resume_windows_list(b: Batching, last_done: dt.datetime | None, as_of: dt.datetime) -> list[dt.datetime]:
    """Window starts from ``max(begin, min(last + size, floor(as_of)) - lookback)``
    through ``floor(as_of)``; from ``begin`` when nothing succeeded yet."""
    end = b.floor(as_of)
    if last_done is None:
        start = b.begin
    else:
        start = max(b.begin, min(last_done + b.size, end) - b.lookback * b.size)
    out = []
    w = start
    while w <= end:
        out.append(w)
        w += b.size
    return out


def _run_log_path(data: str) -> str:
    """The log lies with the data whose windows it records, so a full refresh starts a new one."""
    return f"{data}/_batches"


def read_run_log(spark: SparkSession, t: Target) -> DataFrame:
    path = _run_log_path(tbl.data_path(spark, t))
    if not Files(spark, t.root).exists(path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def _parse(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def last_success(log: DataFrame, model_name: str) -> dt.datetime | None:
    row = log.where((F.col("model_name") == model_name) & (F.col("status") == "success")) \
        .agg(F.max("window_start").cast("string").alias("m")).first()
    return _parse(row["m"])


def failed_windows(log: DataFrame) -> DataFrame:
    """Windows whose latest attempt failed, with attempt counts and last error.

    Rows sharing a ``run_id`` are copies of one attempt.  The latest attempt
    is the one that finished last, ties to the greater ``run_id``.
    """
    attempts = log.dropDuplicates(["run_id"])
    latest = latest_per_key(attempts, ["model_name", "window_start"], ["finished_at", "run_id"])
    counts = attempts.groupBy("model_name", "window_start").agg(F.count_distinct("run_id").alias("attempts"))
    return (
        latest.where(F.col("status") == "error")
        .join(counts, ["model_name", "window_start"])
        .select("model_name", "window_start", "window_end", "attempts", F.col("error_message").alias("last_error"))
    )


def pending_windows(log: DataFrame, settings: dict[str, Batching], as_of: dt.datetime) -> DataFrame:
    """Per model, the windows the next run must process (computed in Spark)."""
    spark = log.sparkSession
    conf = spark.createDataFrame(
        [(m, b.unit, b.lookback, window_text(b.begin), window_text(b.floor(as_of))) for m, b in settings.items()],
        "model_name string, unit string, lookback int, begin string, last_window string",
    )
    done = log.where(F.col("status") == "success").groupBy("model_name") \
        .agg(F.max("window_start").alias("last_done"))
    models = conf.join(done, "model_name", "left")
    step = F.when(F.col("unit") == "hour", F.expr("INTERVAL '1' HOUR")).otherwise(F.expr("INTERVAL '24' HOUR"))
    begin = F.col("begin").cast("timestamp")
    last = F.col("last_window").cast("timestamp")
    hours = F.when(F.col("unit") == "hour", F.lit(1)).otherwise(F.lit(24))
    nxt = F.timestamp_add("HOUR", hours, F.col("last_done"))
    resume = F.timestamp_add("HOUR", -hours * F.col("lookback"), F.least(nxt, last))
    start = F.when(F.col("last_done").isNull(), begin).otherwise(F.greatest(begin, resume))
    return (
        models.select("model_name", step.alias("step"), start.alias("s"), last.alias("e"), hours.alias("h"))
        .where(F.col("s") <= F.col("e"))
        .select("model_name", "h", F.explode(F.sequence("s", "e", F.col("step"))).alias("window_start"))
        .select("model_name", "window_start", F.timestamp_add("HOUR", F.col("h"), F.col("window_start")).alias("window_end"))
    )


def run_microbatch(spark: SparkSession, source: DataFrame, t: Target, b: Batching, *,
                   transform: Callable[[DataFrame], DataFrame], model_name: str, as_of: dt.datetime,
                   full_refresh: bool = False, windows: list[dt.datetime] | None = None,
                   only_failed: bool = False, keep_going: bool = False, on_schema_change: str = "fail",
                   hooks: RunHooks = NO_HOOKS) -> list[tuple]:
    """Process event-time windows of ``source`` into ``t``; returns the run-log rows.

    ``transform`` receives the rows of the windows being processed, already
    filtered on ``b.event_time`` and carrying ``b.window_column`` (the window
    start), and must keep that column.  Row-wise transforms and transforms
    grouping by the window are both safe to run over many windows at once.

    All windows are tried and logged.  ``WindowError`` is then raised if any
    failed, unless the caller asked to ``keep_going``.  ``on_schema_change``
    is the policy for a transform whose columns differ from the table's.

    A full refresh builds a new table beside the old one, which readers find
    until all windows have been tried.
    """
    tbl.recover(spark, t, hooks)
    fresh = full_refresh or not tbl.exists(spark, t)
    shape = transform(_windowed(source.limit(0), b)).schema
    log = spark.createDataFrame([], RUN_LOG_SCHEMA) if fresh else read_run_log(spark, t)
    if windows is None:
        if only_failed:
            rows = failed_windows(log.where(F.col("model_name") == model_name)) \
                .select(F.col("window_start").cast("string")).collect()
            windows = sorted(_parse(r[0]) for r in rows)
        else:
            windows = resume_windows_list(b, None if fresh else last_success(log, model_name), as_of)
    if not fresh:
        shape = follow_schema(spark, t, tbl.stored_schema(spark, t), shape, on_schema_change)
    change = lambda rows: conform(transform(rows), shape)
    # Hourly windows are many and small; without a set number of tasks a few would write all their files in turn.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = tasks if len(windows) > tasks else None
    new = tbl.start_version(spark, t, shape) if fresh else None

    def write(rows: DataFrame, group: list[dt.datetime]) -> None:
        if new:
            tbl.fill_version(rows, t, new, tasks)
        else:
            tbl.replace(spark, rows, t, [window_text(w) for w in group], hooks, tasks=tasks)

    results: list[tuple] = []
    _process(lambda group: write(_group_rows(source, b, group, change), group), b, windows, model_name, results)
    if results:
        log_rows(spark, results).coalesce(1).write.mode("append").parquet(_run_log_path(new or tbl.data_path(spark, t)))
    if new:
        tbl.switch_to(spark, t, new, shape, t.partition_by)
    failed = [r for r in results if r[4] == "error"]
    if failed and not keep_going:
        raise WindowError(f"{len(failed)} of {len(results)} windows failed, first {window_text(failed[0][2])}: {failed[0][7]}")
    return results


def log_rows(spark: SparkSession, results: list[tuple]) -> DataFrame:
    """Run-log rows from (run_id, model, start, end, status, started, finished, error)."""
    text = [tuple(window_text(v) if isinstance(v, dt.datetime) else v for v in r) for r in results]
    raw = spark.createDataFrame(
        text, "run_id bigint, model_name string, window_start string, window_end string, "
        "status string, started_at string, finished_at string, error_message string")
    return raw.select(*[
        F.col(c).cast("timestamp").alias(c) if c.endswith(("_start", "_end", "_at")) else F.col(c)
        for c in raw.columns
    ])


def _windowed(src: DataFrame, b: Batching) -> DataFrame:
    unit = "HOUR" if b.unit == "hour" else "DAY"
    return src.withColumn(b.window_column, F.date_trunc(unit, F.col(b.event_time)))


def _group_rows(source: DataFrame, b: Batching, group: list[dt.datetime],
                transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    time_column = F.col(b.event_time)
    inside = [(time_column >= ts_literal(start)) & (time_column < ts_literal(end)) for start, end in _spans(group, b.size)]
    return transform(_windowed(source.where(time_column.isNotNull() & reduce(or_, inside)), b))


def _spans(windows: list[dt.datetime], size: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
    """Windows as time ranges, neighbours joined; windows that aren't listed stay outside."""
    out: list[tuple[dt.datetime, dt.datetime]] = []
    for w in sorted(windows):
        if out and out[-1][1] == w:
            out[-1] = (out[-1][0], w + size)
        else:
            out.append((w, w + size))
    return out


def _process(load: Callable[[list[dt.datetime]], None], b: Batching, windows: list[dt.datetime], model_name: str,
             results: list[tuple]) -> None:
    """Load windows together, or in ever smaller groups if that fails, and record how each one ended."""
    if not windows:
        return
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        load(windows)
        status, error = "success", None
    except Exception as exc:  # a failing window must not stop the others
        if len(windows) > 1:
            half = len(windows) // 2
            _process(load, b, windows[:half], model_name, results)
            _process(load, b, windows[half:], model_name, results)
            return
        status, error = "error", str(exc).strip() or repr(exc)
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = time.time_ns() // 1000
    for i, w in enumerate(windows):
        results.append((base + i, model_name, w, w + b.size, status, started, finished, error))
