"""The customer dimension, kept current (type 1) from the customer change feed.

A run selects feed versions newer than the dimension's high-water mark on
``updated_at``, keeps the latest version per customer and merges it:
contact columns (or, in other forms, every column) of known customers are
replaced and new customers inserted.  The table is partitioned by
``country``, which is also an updatable column, so a customer who moves
country moves partition; only partitions holding merged customers are
rewritten.

Feed values are copied unchanged, except that the loader's literal ``NULL``
text in the name and contact columns means a missing value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.keys import surrogate_key
from freshet.functions.values import null_text
from freshet.operators.history import changes, state_as_of
from freshet.operators.select import after_high_water, latest_per_key, ts_literal
from freshet.operators.strategies import full_refresh, merge
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import CUSTOMER_COLUMNS, load
from freshet.sources.table import NO_HOOKS, RunHooks, Target

CONTACT_COLUMNS = ["customer_name", "email", "phone", "country", "updated_at"]
# Versions sharing a customer and a time are ranked by e-mail (null least).
VERSION_ORDER = ["updated_at", "email"]
EPOCH = "1970-01-01 00:00:00"


def customer_versions(feed: DataFrame) -> DataFrame:
    """Feed rows with ``NULL`` text read as null and unnamed rows dropped."""
    cleaned = feed.select(
        "customer_id", *[null_text(c) for c in ["customer_name", "email", "phone", "country"]],
        "signup_date", "updated_at",
    )
    return cleaned.where(F.col("customer_name").isNotNull())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Latest version per customer; rows without an id kept once each."""
    known = versions.where(F.col("customer_id").isNotNull())
    unknown = versions.where(F.col("customer_id").isNull()).distinct()
    return latest_per_key(known, ["customer_id"], VERSION_ORDER).unionByName(unknown)


def with_key(df: DataFrame) -> DataFrame:
    return df.select(surrogate_key("customer_id").alias("customer_sk"), *df.columns)


def upsert_run(spark: SparkSession, feed: DataFrame, t: Target, as_of: dt.datetime, *, full: bool = False,
               hashed: bool = False, exclude: bool = False, null_safe: bool = False, buffer_minutes: int = 0,
               hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> None:
    """One run of the customer merge.

    A full run takes versions updated before ``as_of``.  An incremental run
    takes versions of known ids updated after the dimension's latest
    ``updated_at`` (moved back ``buffer_minutes``; from 1970 when the
    dimension is empty, for the hashed form).  ``hashed`` merges on an MD5
    surrogate key and replaces every column; otherwise the contact columns
    are updated (as an update list, or as its complement with ``exclude``).
    With ``null_safe`` a missing id is a customer like any other.
    """
    versions = customer_versions(feed)
    if full or not tbl.ready(spark, t):
        rows = versions.where(F.col("updated_at") < ts_literal(as_of))
        rows = latest_per_key(rows, ["customer_id"], VERSION_ORDER) if null_safe else latest_versions(rows)
        rows = rows.withColumn("last_processed_at", stamp(as_of))
        full_refresh(spark, with_key(rows) if hashed else rows, t)
        return
    mark = tbl.high_water_mark(spark, t, "updated_at")
    known = versions if null_safe else versions.where(F.col("customer_id").isNotNull())
    picked = after_high_water(known, "updated_at", mark,
                              buffer_minutes=buffer_minutes, default=EPOCH if hashed else None)
    inc = picked.withColumn("last_processed_at", stamp(as_of))
    if hashed:
        merge(spark, with_key(inc), t, ["customer_sk"], order_by=VERSION_ORDER, hooks=hooks,
              publish_chunk=publish_chunk)
    elif exclude:
        merge(spark, inc, t, ["customer_id"], exclude_columns=["signup_date", "last_processed_at"],
              order_by=VERSION_ORDER, hooks=hooks, publish_chunk=publish_chunk)
    else:
        merge(spark, inc, t, ["customer_id"], update_columns=CONTACT_COLUMNS, order_by=VERSION_ORDER,
              null_safe=null_safe, hooks=hooks, publish_chunk=publish_chunk)


def dimension_target(spark: SparkSession, name: str, hashed: bool = False) -> Target:
    return prepare(spark, name, "country", ("customer_sk",) if hashed else ("customer_id",))


def _two_runs(spark: SparkSession, folder: str, name: str, **kw) -> Target:
    t = dimension_target(spark, name, kw.get("hashed", False))
    feed = load(spark, folder, "customer_feed")
    upsert_run(spark, feed, t, FIRST_RUN, full=True, **kw)
    upsert_run(spark, feed, t, SECOND_RUN, **kw)
    return t


# --------------------------------------------------------------------------
# jobs over the raw tables in ``folder``


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newer versions, updating contact columns; the dimension afterwards."""
    return tbl.read(spark, _two_runs(spark, folder, "customer_upsert"))


def customer_upsert_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge on an MD5 surrogate key, replacing every column of matched rows."""
    return tbl.read(spark, _two_runs(spark, folder, "customer_upsert_hashed", hashed=True))


def customer_upsert_exclude(spark: SparkSession, folder: str) -> DataFrame:
    """Merge updating every column except signup_date and last_processed_at."""
    return tbl.read(spark, _two_runs(spark, folder, "customer_upsert_exclude", exclude=True))


def customer_upsert_buffered(spark: SparkSession, folder: str) -> DataFrame:
    """Merge whose mark is moved back ten minutes for late-stamped versions."""
    return tbl.read(spark, _two_runs(spark, folder, "customer_upsert_buffered", buffer_minutes=10))


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and deleted customers between the merge's two runs."""
    t = dimension_target(spark, "customer_changes")
    feed = load(spark, folder, "customer_feed")
    upsert_run(spark, feed, t, FIRST_RUN, full=True)
    snapshot = tbl.materialize(spark, tbl.read(spark, t), t.root + "_after_first_run")
    upsert_run(spark, feed, t, SECOND_RUN)
    known = F.col("customer_id").isNotNull()
    return changes(snapshot.where(known), tbl.read(spark, t).where(known), ["customer_id"])


STATE_INSTANT = "2026-02-15 00:00:00"


def customer_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table as it stood at 2026-02-15 00:00 UTC, from the feed."""
    prepare(spark, "customer_state_as_of")
    feed = load(spark, folder, "customer_feed").select(*CUSTOMER_COLUMNS)
    return state_as_of(feed, ["customer_id"], "updated_at", ts_literal(STATE_INSTANT), VERSION_ORDER)


NULL_SAFE_FIRST_RUN = dt.datetime(2026, 1, 1)


def customer_upsert_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Merge in which missing ids match each other, so at most one customer has none."""
    t = dimension_target(spark, "customer_upsert_null_safe")
    feed = load(spark, folder, "customer_feed")
    upsert_run(spark, feed, t, NULL_SAFE_FIRST_RUN, full=True, null_safe=True)
    upsert_run(spark, feed, t, SECOND_RUN, null_safe=True)
    return tbl.read(spark, t)


# --------------------------------------------------------------------------
# The same results stated as single SELECTs over the raw tables (DuckDB).

_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_SECOND = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_CLEAN = """SELECT DISTINCT customer_id, NULLIF(customer_name, 'NULL') AS customer_name,
       NULLIF(email, 'NULL') AS email, NULLIF(phone, 'NULL') AS phone, NULLIF(country, 'NULL') AS country,
       signup_date, updated_at FROM customer_feed"""


def _latest(src: str, where: str = "customer_id IS NOT NULL") -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email DESC NULLS LAST, customer_name DESC NULLS LAST,
             phone DESC NULLS LAST, country DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM {src} WHERE {where}) WHERE rn = 1"""


def upsert_steps_sql(buffer: str, default_mark: str | None) -> str:
    mark = "(SELECT max(updated_at) FROM first_run)"
    if default_mark:
        mark = f"coalesce({mark}, {default_mark})"
    return f"""
WITH named AS (SELECT * FROM ({_CLEAN}) WHERE customer_name IS NOT NULL),
first_sel AS (SELECT * FROM named WHERE updated_at < {_FIRST}),
first_run AS (
  SELECT *, {_FIRST} AS last_processed_at FROM ({_latest("first_sel")})
  UNION ALL SELECT *, {_FIRST} FROM first_sel WHERE customer_id IS NULL),
second_sel AS (SELECT * FROM named WHERE customer_id IS NOT NULL AND updated_at > {mark}{buffer}),
second_run AS ({_latest("second_sel")})"""


CUSTOMER_UPSERT_FINAL = f"""
SELECT * FROM first_run WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM second_run)
UNION ALL
SELECT n.customer_id, n.customer_name, n.email, n.phone, n.country,
       CASE WHEN o.customer_id IS NULL THEN n.signup_date ELSE o.signup_date END AS signup_date,
       n.updated_at,
       CASE WHEN o.customer_id IS NULL THEN {_SECOND} ELSE o.last_processed_at END AS last_processed_at
FROM second_run n LEFT JOIN first_run o ON o.customer_id = n.customer_id
"""

CUSTOMER_UPSERT_SQL = upsert_steps_sql("", None) + CUSTOMER_UPSERT_FINAL

_COMPARED = ["customer_name", "email", "phone", "country", "signup_date", "updated_at", "last_processed_at"]
CUSTOMER_CHANGES_SQL = upsert_steps_sql("", None) + f""",
final AS ({CUSTOMER_UPSERT_FINAL}),
a AS (SELECT * FROM final WHERE customer_id IS NOT NULL),
b AS (SELECT * FROM first_run WHERE customer_id IS NOT NULL)
SELECT CASE WHEN b.customer_id IS NULL THEN 'insert' WHEN a.customer_id IS NULL THEN 'delete' ELSE 'update' END
         AS change_type,
       coalesce(a.customer_id, b.customer_id) AS customer_id,
       {", ".join(f"CASE WHEN a.customer_id IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _COMPARED)}
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL
   OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COMPARED)}
"""

BUFFERED_CUSTOMER_UPSERT_SQL = CUSTOMER_UPSERT_SQL.replace(
    "(SELECT max(updated_at) FROM first_run)", "(SELECT max(updated_at) FROM first_run) - INTERVAL 10 MINUTE")

HASHED_CUSTOMER_UPSERT_SQL = upsert_steps_sql("", "TIMESTAMPTZ '1970-01-01 00:00:00+00'") + f"""
SELECT md5(customer_id) AS customer_sk, * FROM first_run
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM second_run)
UNION ALL
SELECT md5(customer_id) AS customer_sk, *, {_SECOND} AS last_processed_at FROM second_run
"""

CUSTOMER_STATE_SQL = """
SELECT customer_id, customer_name, email, phone, country, signup_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email DESC NULLS LAST, customer_name DESC NULLS LAST,
             phone DESC NULLS LAST, country DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM customer_feed
  WHERE customer_id IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00') WHERE rn = 1
"""

_EARLY = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
NULL_SAFE_UPSERT_SQL = f"""
WITH named AS (SELECT * FROM ({_CLEAN}) WHERE customer_name IS NOT NULL),
first_run AS ({_latest("named", f"updated_at < {_EARLY}")}),
second_run AS ({_latest("named", "updated_at > (SELECT max(updated_at) FROM first_run)")})
SELECT *, {_EARLY} AS last_processed_at FROM first_run o
WHERE NOT EXISTS (SELECT 1 FROM second_run n WHERE n.customer_id IS NOT DISTINCT FROM o.customer_id)
UNION ALL
SELECT n.customer_id, n.customer_name, n.email, n.phone, n.country,
       CASE WHEN o.updated_at IS NULL THEN n.signup_date ELSE o.signup_date END, n.updated_at,
       CASE WHEN o.updated_at IS NULL THEN {_SECOND} ELSE {_EARLY} END
FROM second_run n LEFT JOIN first_run o ON o.customer_id IS NOT DISTINCT FROM n.customer_id
"""
