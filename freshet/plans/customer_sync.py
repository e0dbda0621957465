"""The customer dimension kept in step with its source, deletions included.

The source sends versions of customers and, separately, deletions.  A customer
is absent once deleted at or after their latest version; a later version
brings them back.  Each run takes what was stamped since the last one, merges
it into the dimension and publishes the change set, from which downstream
tables learn what to redo.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators.select import latest_per_key, ts_literal
from freshet.operators.strategies import apply_changes
from freshet.plans.common import FIRST_RUN, SECOND_RUN
from freshet.plans.customers import VERSION_ORDER, dimension_target
from freshet.sources.inputs import CUSTOMER_COLUMNS, load
from freshet.sources.table import NO_HOOKS, RunHooks, Target


def stamped(df: DataFrame, col: str, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Rows of known customers stamped from ``since`` (inclusive) to ``until``."""
    rows = df.where(F.col("customer_id").isNotNull() & (F.col(col) < ts_literal(until)))
    return rows if since is None else rows.where(F.col(col) >= ts_literal(since))


def sync_run(spark: SparkSession, feed: DataFrame, deletes: DataFrame, t: Target, since: dt.datetime | None,
             until: dt.datetime, *, hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> DataFrame:
    """Bring the dimension from its state at ``since`` to that at ``until``; returns the change set.

    Without ``since`` the dimension is built.  The table has no row stamped
    later than ``since``, so any newer version or deletion overrules it and the
    old feed isn't read again.
    """
    versions = latest_per_key(stamped(feed.select(*CUSTOMER_COLUMNS), "updated_at", since, until), ["customer_id"], VERSION_ORDER)
    deleted = stamped(deletes, "deleted_at", since, until).groupBy("customer_id").agg(F.max("deleted_at").alias("deleted_at"))
    alive = versions.join(deleted, "customer_id", "left").where("deleted_at is null or deleted_at < updated_at").select(*CUSTOMER_COLUMNS)
    return apply_changes(spark, alive, deleted, t, ["customer_id"], changes_to=f"{t.root}_changes/{until:%Y%m%dT%H%M%S}",
                         label=until.isoformat(), hooks=hooks, publish_chunk=publish_chunk)


def customer_sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change set of the dimension's second run."""
    t = dimension_target(spark, "customer_sync_changes")
    feed, deletes = load(spark, folder, "customer_feed"), load(spark, folder, "customer_deletes")
    sync_run(spark, feed, deletes, t, None, FIRST_RUN)
    return sync_run(spark, feed, deletes, t, FIRST_RUN, SECOND_RUN)


def _state_sql(until: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, email DESC NULLS LAST,
    customer_name DESC NULLS LAST, phone DESC NULLS LAST, country DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM customer_feed WHERE customer_id IS NOT NULL AND updated_at < TIMESTAMPTZ '{until}') v
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM customer_deletes d
  WHERE d.customer_id = v.customer_id AND d.deleted_at >= v.updated_at AND d.deleted_at < TIMESTAMPTZ '{until}')"""


_OTHER = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
#: The change set stated over the raw tables (DuckDB).
CUSTOMER_SYNC_SQL = f"""
WITH b AS ({_state_sql("2026-03-30 00:00:00+00")}), a AS ({_state_sql("2026-04-01 00:00:00+00")})
SELECT CASE WHEN b.customer_id IS NULL THEN 'insert' WHEN a.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(a.customer_id, b.customer_id) AS customer_id,
       {", ".join(f"CASE WHEN a.customer_id IS NULL THEN b.{c} ELSE a.{c} END AS {c}" for c in _OTHER)}
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _OTHER)}
"""
