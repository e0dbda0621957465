"""The event log: raw clickstream events kept as an append-mostly table.

Variants differ in how a run picks and applies new rows:

* buffered append: rows newer than the log's latest event time minus a
  10-minute clock-skew buffer, appended as they are (repeats included);
* deduplicating append: the same selection, one row per event id, only ids
  the log does not hold yet;
* partition overwrite: the trailing day's ``event_date`` partitions replaced
  from the source;
* full refresh, maintained (compaction and statistics after each run) and
  clustered (unpartitioned, range-laid-out by date and user) forms.

Partitioned logs split on ``event_date`` and keep rows ordered by
``user_id, event_name`` inside each file.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import maintenance
from freshet.operators.select import after_high_water, arrived_before, earliest_per_key, trailing_days
from freshet.operators.strategies import append_rows, erase, full_refresh, insert_overwrite
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import EVENT_COLUMNS, load
from freshet.sources.table import NO_HOOKS, RunHooks, Target

_log = logging.getLogger(__name__)

BUFFER_MINUTES = 10
LOG_PARTITION = "event_date"
LOG_CLUSTER = ("user_id", "event_name")


def log_rows(src: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Event columns unchanged plus ``processed_at`` = the run's ``as_of``."""
    return src.select(*EVENT_COLUMNS, stamp(as_of).alias("processed_at"))


def append_events(spark: SparkSession, source: DataFrame, t: Target, as_of: dt.datetime, *,
                  full: bool = False, unique: bool = False, hooks: RunHooks = NO_HOOKS,
                  publish_chunk: int | None = None) -> None:
    """One run of the buffered event-log append.

    A full run loads the whole source.  An incremental run takes rows whose
    ``event_timestamp`` is after the log's maximum minus the buffer; rows
    with no event time can never qualify.  With ``unique`` each run keeps
    the earliest-ingested row per ``event_id`` and inserts only unseen ids.
    A rerun of a run that was stopped while publishing only finishes it: its
    rows have moved the mark, so selecting again would add the buffer twice.
    """
    rows = source
    label = as_of.isoformat()
    if not full and label in tbl.recover(spark, t):
        return
    if not full and tbl.exists(spark, t):
        mark = tbl.high_water_mark(spark, t, "event_timestamp")
        rows = after_high_water(source, "event_timestamp", mark, buffer_minutes=BUFFER_MINUTES)
    if unique:
        rows = earliest_per_key(rows.select(*EVENT_COLUMNS, "ingested_at"), ["event_id"], ["ingested_at"])
    inc = log_rows(rows, as_of)
    if full:
        full_refresh(spark, inc, t, hooks)
        return
    append_rows(spark, inc, t, unique_key=["event_id"] if unique else None, deduplicated=True, hooks=hooks,
                label=label, publish_chunk=publish_chunk)


def overwrite_events(spark: SparkSession, source: DataFrame, t: Target, as_of: dt.datetime, *,
                     full: bool = False, days: int = 1) -> None:
    """One run of the partition-overwrite event log: replace trailing dates."""
    if full or not tbl.ready(spark, t):
        full_refresh(spark, log_rows(source, as_of), t)
        return
    insert_overwrite(spark, log_rows(trailing_days(source, "event_date", days, as_of), as_of), t)


def maintain(spark: SparkSession, t: Target, as_of: dt.datetime, days: int = 7) -> None:
    """Compact the last ``days`` days' partitions toward 128 MB files and refresh statistics."""
    first = (as_of.date() - dt.timedelta(days=days)).isoformat()
    maintenance.compact(spark, t, lambda v: v != tbl.NULL_PARTITION and v >= first)
    maintenance.analyze(spark, t)


def _two_runs(spark: SparkSession, folder: str, t: Target, **kw) -> Target:
    src = load(spark, folder, "app_events")
    append_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True, **kw)
    append_events(spark, src, t, SECOND_RUN, **kw)
    return t


def event_log_target(spark: SparkSession, name: str) -> Target:
    return prepare(spark, name, LOG_PARTITION, LOG_CLUSTER)


# --------------------------------------------------------------------------
# jobs over the raw tables in ``folder``


def event_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Buffered append: first run, then an incremental run; the log afterwards."""
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_append"))
    return tbl.read(spark, t)


def event_log_append_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicating append: each event id once, from its earliest arrival."""
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_append_dedup"), unique=True)
    return tbl.read(spark, t)


def event_log_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild an existing log from the whole source, replacing its rows."""
    t = event_log_target(spark, "event_log_full_refresh")
    src = load(spark, folder, "app_events")
    append_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    append_events(spark, src, t, SECOND_RUN, full=True)
    return tbl.read(spark, t)


def event_log_append_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Source events the buffered append never loaded, with why.

    'null_time' when no source row of the id has an event time, else 'late'
    (it arrived after the run that could have taken it).
    """
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_append_missed"))
    src = load(spark, folder, "app_events")
    loaded = tbl.read(spark, t).select("event_id").distinct()
    # Collapse the source to one row per id first: both sides are then hash
    # partitioned on event_id and the anti-join needs no further shuffle.
    per_id = src.groupBy("event_id").agg(
        F.max("event_timestamp").alias("event_timestamp"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
    missed = per_id.join(loaded, "event_id", "left_anti")
    return missed.withColumn(
        "reason", F.when(F.col("event_timestamp").isNull(), F.lit("null_time")).otherwise(F.lit("late"))
    )


def event_log_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Log kept by replacing the trailing day's ``event_date`` partitions."""
    t = event_log_target(spark, "event_log_overwrite")
    src = load(spark, folder, "app_events")
    overwrite_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    overwrite_events(spark, src, t, SECOND_RUN)
    return tbl.read(spark, t)


def event_log_maintained(spark: SparkSession, folder: str) -> DataFrame:
    """Buffered append with compaction and statistics after every run."""
    t = event_log_target(spark, "event_log_maintained")
    src = load(spark, folder, "app_events")
    append_events(spark, arrived_before(src, "ingested_at", FIRST_RUN), t, FIRST_RUN, full=True)
    maintain(spark, t, FIRST_RUN)
    append_events(spark, src, t, SECOND_RUN)
    maintain(spark, t, SECOND_RUN)
    return tbl.read(spark, t)


def event_log_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Buffered append into an unpartitioned log range-laid-out by date and user."""
    t = prepare(spark, "event_log_clustered", None, ("event_date", "user_id"))
    return tbl.read(spark, _two_runs(spark, folder, t))


#: Parts in which the recent rows are written before compaction; each partition then has several small files.
SMALL_PARTS = 16


def event_log_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the recent partitions of a log after writing each of them in many small files."""
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_compact"))
    first = (SECOND_RUN.date() - dt.timedelta(days=7)).isoformat()
    recent = sorted(v for v in tbl.partition_folders(spark, t) if v != tbl.NULL_PARTITION and v >= first)
    rows = tbl.read(spark, t).where(tbl.in_partitions("event_date", recent))
    scattered = rows.repartition(SMALL_PARTS, F.xxhash64(*rows.columns))
    tbl.replace(spark, scattered, t, recent, laid_out=True, keeps_rows=True)
    maintenance.compact(spark, t, recent.__contains__)
    return tbl.read(spark, t)


def event_log_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column statistics of the buffered log after its incremental run."""
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_column_stats"))
    return maintenance.analyze(spark, t)


def event_log_recent(spark: SparkSession, folder: str) -> DataFrame:
    """The buffered log's trailing week, scanning (and logging) only the partitions of those dates."""
    t = _two_runs(spark, folder, event_log_target(spark, "event_log_recent"))
    first = (SECOND_RUN.date() - dt.timedelta(days=7)).isoformat()
    scanned = sorted(v for v in tbl.partition_folders(spark, t) if v != tbl.NULL_PARTITION and v >= first)
    _log.info("Reading event_date partitions %s", ", ".join(scanned))
    return trailing_days(tbl.read(spark, t), "event_date", 7, SECOND_RUN)


def erase_customers(spark: SparkSession, t: Target, deletes: DataFrame) -> list[str]:
    """Erase what deleted customers did up to their latest deletion, and what they did at no known time.

    Returns the partitions that had such rows.  What a customer did after
    coming back stays.
    """
    last = deletes.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("deleted_at").alias("deleted_at"))
    doomed = tbl.materialize(spark, last, f"{t.root}_erased")
    return erase(spark, t, doomed, lambda log, gone: (log["user_id"] == gone["customer_id"]) & (
        log["event_timestamp"].isNull() | (log["event_timestamp"] <= gone["deleted_at"])))


def event_log_erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log without the activity of deleted customers."""
    t = event_log_target(spark, "event_log_erase_customers")
    append_events(spark, load(spark, folder, "app_events"), t, SECOND_RUN, full=True)
    erase_customers(spark, t, load(spark, folder, "customer_deletes"))
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB
# dialect), used by the tests to check the incremental runs above.

_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_SECOND = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_COLS = "event_id, user_id, event_name, event_timestamp, product_id, amount, event_date"

BUFFERED_APPEND_SQL = f"""
WITH first_run AS (SELECT * FROM app_events WHERE ingested_at < {_FIRST}),
mark AS (SELECT max(event_timestamp) AS m FROM first_run)
SELECT {_COLS}, {_FIRST} AS processed_at FROM first_run
UNION ALL
SELECT {_COLS}, {_SECOND} AS processed_at
FROM app_events WHERE event_timestamp > (SELECT m FROM mark) - INTERVAL 10 MINUTE
"""

DEDUPLICATED_APPEND_SQL = f"""
WITH first_rows AS (SELECT * FROM app_events WHERE ingested_at < {_FIRST}),
first_run AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, user_id NULLS FIRST,
    event_name NULLS FIRST, event_timestamp NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST,
    event_date NULLS FIRST) AS rn FROM first_rows)
  WHERE rn = 1),
mark AS (SELECT max(event_timestamp) AS m FROM first_run),
second_rows AS (SELECT * FROM app_events WHERE event_timestamp > (SELECT m FROM mark) - INTERVAL 10 MINUTE),
second_run AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, user_id NULLS FIRST,
    event_name NULLS FIRST, event_timestamp NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST,
    event_date NULLS FIRST) AS rn FROM second_rows)
  WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM first_run))
SELECT {_COLS}, {_FIRST} AS processed_at FROM first_run
UNION ALL
SELECT {_COLS}, {_SECOND} AS processed_at FROM second_run
"""

FULL_REFRESH_SQL = f"SELECT {_COLS}, {_SECOND} AS processed_at FROM app_events"

MISSED_EVENTS_SQL = f"""
WITH log AS ({BUFFERED_APPEND_SQL})
SELECT event_id, max(event_timestamp) AS event_timestamp, min(ingested_at) AS first_ingested_at,
       CASE WHEN max(event_timestamp) IS NULL THEN 'null_time' ELSE 'late' END AS reason
FROM app_events WHERE event_id NOT IN (SELECT event_id FROM log)
GROUP BY event_id
"""

PARTITION_OVERWRITE_SQL = f"""
WITH first_run AS (SELECT * FROM app_events WHERE ingested_at < {_FIRST}),
second_run AS (SELECT * FROM app_events WHERE event_date >= DATE '2026-03-31')
SELECT {_COLS}, {_FIRST} AS processed_at FROM first_run
WHERE event_date IS NULL OR event_date NOT IN (SELECT event_date FROM second_run)
UNION ALL
SELECT {_COLS}, {_SECOND} AS processed_at FROM second_run
"""

RECENT_EVENTS_SQL = f"SELECT * FROM ({BUFFERED_APPEND_SQL}) WHERE event_date >= DATE '2026-03-25'"

ERASED_LOG_SQL = f"""
SELECT * FROM ({FULL_REFRESH_SQL}) e WHERE NOT EXISTS (
  SELECT 1 FROM customer_deletes d WHERE d.customer_id = e.user_id AND (e.event_timestamp IS NULL OR e.event_timestamp <= d.deleted_at))
"""
