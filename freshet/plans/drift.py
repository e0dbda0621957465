"""Schema drift on the event log: a later landing with a changed schema.

The drifted landing reorders columns, spells ``user_id`` as ``User_ID``,
delivers ``amount`` as double, drops ``event_date`` and adds
``session_id``, ``context`` and ``ingested_at``.  The three policies decide
what appending, merging or windowed loading of the landing does to the event
log, and the diff report shows the differences first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.schema import SchemaChangeError, conform, schema_diff_frame, widened
from freshet.operators.select import latest_per_key
from freshet.operators.strategies import append_rows, full_refresh, merge
from freshet.plans import microbatch_log
from freshet.plans.common import SECOND_RUN, prepare, stamp
from freshet.plans.event_log import event_log_target, log_rows
from freshet.sources import table as tbl
from freshet.sources.inputs import EVENT_COLUMNS, load

DRIFT_RUN = dt.datetime(2026, 4, 2)


def drifted_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the drifted landing plus ``processed_at`` of the drift run."""
    return load(spark, folder, "app_events_drift").withColumn("processed_at", stamp(DRIFT_RUN))


def _rebuilt_log(spark: SparkSession, folder: str, name: str):
    t = event_log_target(spark, name)
    full_refresh(spark, log_rows(load(spark, folder, "app_events"), SECOND_RUN), t)
    return t


def schema_diff_report(spark: SparkSession, folder: str) -> DataFrame:
    """Column-by-column differences between the event log and the drifted landing."""
    prepare(spark, "schema_diff_report")
    target = log_rows(load(spark, folder, "app_events"), SECOND_RUN).schema
    return schema_diff_frame(spark, target, drifted_increment(spark, folder).schema)


def schema_drift_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Appending under the fail policy is rejected; the log is returned unchanged."""
    t = _rebuilt_log(spark, folder, "schema_drift_fail")
    try:
        append_rows(spark, drifted_increment(spark, folder), t, on_schema_change="fail")
    except SchemaChangeError:
        pass
    else:
        raise AssertionError("a drifted increment was accepted under the fail policy")
    return tbl.read(spark, t)


def schema_drift_append_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append adding the landing's new columns, keeping existing columns and types."""
    t = _rebuilt_log(spark, folder, "schema_drift_append_columns")
    append_rows(spark, drifted_increment(spark, folder), t, on_schema_change="append_new_columns")
    return tbl.read(spark, t)


SYNCED_ORDER = ["event_id", "user_id", "event_name", "event_timestamp", "product_id", "amount", "processed_at",
                "session_id", "context", "ingested_at"]


def schema_drift_sync_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append making the log's columns and types equal to the landing's."""
    t = _rebuilt_log(spark, folder, "schema_drift_sync_columns")
    append_rows(spark, drifted_increment(spark, folder), t, on_schema_change="sync_all_columns")
    return tbl.read(spark, t).select(*SYNCED_ORDER)


def schema_drift_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landing into a log of one row per event id: known events are corrected, others added."""
    t = event_log_target(spark, "schema_drift_merge")
    order = ["ingested_at", "event_timestamp", "user_id", "event_name", "product_id", "amount"]
    one_each = lambda df: latest_per_key(df, ["event_id"], order).drop("ingested_at")
    known = load(spark, folder, "app_events").select(*EVENT_COLUMNS, "ingested_at")
    full_refresh(spark, one_each(known).withColumn("processed_at", stamp(SECOND_RUN)), t)
    drifted = load(spark, folder, "app_events_drift").withColumnRenamed("User_ID", "user_id")
    drifted = drifted.select("event_id", *order, "session_id", "context")
    merge(spark, one_each(drifted).withColumn("processed_at", stamp(DRIFT_RUN)), t, ["event_id"], on_schema_change="append_new_columns")
    return tbl.read(spark, t)


REDONE_WINDOWS = [dt.datetime(2026, 3, 25) + dt.timedelta(days=i) for i in range(9)]


def schema_drift_microbatch(spark: SparkSession, folder: str) -> DataFrame:
    """Redo the last windows of the daily log from both landings, once its new columns are allowed."""
    t = microbatch_log.daily_log(spark, folder, "schema_drift_microbatch")
    events = load(spark, folder, "app_events").select(*EVENT_COLUMNS)
    drifted = load(spark, folder, "app_events_drift").drop("ingested_at")
    both = widened(events.schema, drifted.schema)
    source = conform(events, both).unionByName(conform(drifted, both))

    transform = microbatch_log.windowed_rows(microbatch_log.DAILY, DRIFT_RUN, more=("session_id", "context"))
    run = lambda policy: microbatch_log.batch_run(spark, source, t, microbatch_log.DAILY, DRIFT_RUN, model_name="event_log_microbatch",
                                                  windows=REDONE_WINDOWS, transform=transform, on_schema_change=policy)
    try:
        run("fail")
    except SchemaChangeError:
        pass
    else:
        raise AssertionError("drifted rows were accepted under the fail policy")
    run("append_new_columns")
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB).

_SECOND = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_DRIFT = "TIMESTAMPTZ '2026-04-02 00:00:00+00'"

DRIFT_REJECTED_SQL = f"""SELECT event_id, user_id, event_name, event_timestamp, product_id, amount, event_date,
       {_SECOND} AS processed_at FROM app_events"""

DRIFT_APPENDED_COLUMNS_SQL = f"""
SELECT event_id, user_id, event_name, event_timestamp, product_id, amount, event_date, {_SECOND} AS processed_at,
       CAST(NULL AS VARCHAR) AS session_id, CAST(NULL AS VARCHAR) AS context, CAST(NULL AS TIMESTAMPTZ) AS ingested_at
FROM app_events
UNION ALL
SELECT event_id, User_ID, event_name, event_timestamp, product_id, CAST(amount AS DECIMAL(10,2)), CAST(NULL AS DATE),
       {_DRIFT}, session_id, context, ingested_at
FROM app_events_drift
"""

DRIFT_SYNCED_COLUMNS_SQL = f"""
SELECT event_id, user_id, event_name, event_timestamp, product_id, CAST(amount AS DOUBLE) AS amount,
       {_SECOND} AS processed_at, CAST(NULL AS VARCHAR) AS session_id, CAST(NULL AS VARCHAR) AS context,
       CAST(NULL AS TIMESTAMPTZ) AS ingested_at
FROM app_events
UNION ALL
SELECT event_id, User_ID, event_name, event_timestamp, product_id, amount, {_DRIFT}, session_id, context, ingested_at
FROM app_events_drift
"""

_TYPE_NAME = """CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
         WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END"""

SCHEMA_DIFF_SQL = f"""
WITH target AS (
  SELECT lower(column_name) AS k, column_name AS n, {_TYPE_NAME} AS ty
  FROM (DESCRIBE app_events) WHERE column_name <> 'ingested_at'
  UNION ALL SELECT 'processed_at', 'processed_at', 'timestamp'),
incoming AS (
  SELECT lower(column_name) AS k, column_name AS n, {_TYPE_NAME} AS ty FROM (DESCRIBE app_events_drift)
  UNION ALL SELECT 'processed_at', 'processed_at', 'timestamp'),
diff AS (
  SELECT coalesce(t.k, i.k) AS column_name,
         CASE WHEN t.k IS NULL THEN 'added' WHEN i.k IS NULL THEN 'dropped' WHEN t.ty <> i.ty THEN 'retyped'
              WHEN t.n <> i.n THEN 'case_changed' END AS change,
         t.ty AS target_type, i.ty AS increment_type
  FROM target t FULL OUTER JOIN incoming i ON t.k = i.k)
SELECT * FROM diff WHERE change IS NOT NULL
"""

def _one_each(table: str, last: str) -> str:
    order = ["ingested_at", "event_timestamp", "user_id", "event_name", "product_id", "amount", *last.split(", ")]
    ranked = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ranked}) = 1"


DRIFT_MERGED_SQL = f"""
WITH o AS ({_one_each("app_events", "event_date")}), n AS ({_one_each("app_events_drift", "session_id, context")})
SELECT event_id, user_id, event_name, event_timestamp, product_id, amount, event_date, {_SECOND} AS processed_at,
       CAST(NULL AS VARCHAR) AS session_id, CAST(NULL AS VARCHAR) AS context
FROM o WHERE event_id NOT IN (SELECT event_id FROM n)
UNION ALL
SELECT n.event_id, n.User_ID, n.event_name, n.event_timestamp, n.product_id, TRY_CAST(n.amount AS DECIMAL(10,2)), o.event_date,
       {_DRIFT}, n.session_id, n.context
FROM n LEFT JOIN o ON o.event_id = n.event_id
"""

DRIFT_WINDOWS_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS session_id, CAST(NULL AS VARCHAR) AS context
FROM ({microbatch_log.DAILY_WINDOWS_SQL}) WHERE batch_day < TIMESTAMPTZ '2026-03-25 00:00:00+00'
UNION ALL
SELECT event_id, user_id, event_name, event_timestamp, product_id, amount, event_date, date_trunc('day', event_timestamp) AS batch_day,
       {_DRIFT} AS processed_at, '2026-04-02 00:00:00' AS run_started_at, session_id, context
FROM (SELECT event_id, user_id, event_name, event_timestamp, product_id, amount, event_date, NULL AS session_id, NULL AS context FROM app_events
      UNION ALL SELECT event_id, User_ID, event_name, event_timestamp, product_id, TRY_CAST(amount AS DECIMAL(10,2)), NULL, session_id, context
      FROM app_events_drift)
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-25 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-04-03 00:00:00+00'
"""
