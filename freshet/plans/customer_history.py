"""Every version of each customer with the period in which it held (type 2).

A version holds until the customer's next version or deletion.  Each run
closes the open periods that its new rows end and adds the new versions;
closed periods never change, so only months with opened or closed periods are
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.operators.select import latest_per_key, ts_literal
from freshet.operators.strategies import full_refresh, merge
from freshet.plans.common import FIRST_RUN, prepare
from freshet.sources import table as tbl
from freshet.sources.inputs import CUSTOMER_COLUMNS, load
from freshet.sources.table import Target

_VERSION = [*CUSTOMER_COLUMNS[:-1], "valid_from"]
_MONTH = "valid_month"


def versions(feed: DataFrame) -> DataFrame:
    """One row per customer and update time, as ``valid_from``; rows without an id are left out."""
    known = feed.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS)
    return latest_per_key(known, ["customer_id", "updated_at"], ["email"]).withColumnRenamed("updated_at", "valid_from")


def periods(held: DataFrame, deletes: DataFrame) -> DataFrame:
    """The end of each version in ``held``, and whether an update or a deletion closed it.

    An update and a deletion at the same instant count as an update.  A
    deletion at the very start of a version leaves it an empty period.
    """
    gone = deletes.where(F.col("customer_id").isNotNull()).select("customer_id", "deleted_at").distinct()
    marks = held.unionByName(gone, allowMissingColumns=True).withColumn("at", F.unix_micros(F.coalesce("valid_from", "deleted_at")))
    order = Window.partitionBy("customer_id").orderBy("at")
    updated = F.min("valid_from").over(order.rangeBetween(1, Window.unboundedFollowing))
    deleted = F.min("deleted_at").over(order.rangeBetween(0, Window.unboundedFollowing))
    ends = marks.withColumn("updated", updated).withColumn("deleted", deleted).where(F.col("valid_from").isNotNull())
    end = F.least("updated", "deleted")
    closed_by = F.when(F.col("updated") == end, "update").when(F.col("deleted") == end, "delete")
    return ends.select(*_VERSION, end.alias("valid_to"), closed_by.alias("closed_by"), F.trunc("valid_from", "month").alias(_MONTH))


def history_run(spark: SparkSession, feed: DataFrame, deletes: DataFrame, t: Target, *, full: bool = False) -> None:
    """Bring the history up to date with rows of both tables stamped after all rows of earlier runs."""
    new = versions(feed)
    if full or not tbl.ready(spark, t):
        full_refresh(spark, periods(new, deletes), t)
        return
    touched = new.select("customer_id").unionByName(deletes.select("customer_id")).distinct()
    still_open = tbl.read(spark, t).where(F.col("valid_to").isNull()).join(touched, "customer_id", "left_semi")
    merge(spark, periods(still_open.select(*_VERSION).unionByName(new), deletes), t, ["customer_id", "valid_from", _MONTH])


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer versions and their periods after a first and an incremental run."""
    t = prepare(spark, "customer_history", _MONTH, ("customer_id",))
    feed, deletes = load(spark, folder, "customer_feed"), load(spark, folder, "customer_deletes")
    cut = ts_literal(FIRST_RUN)
    history_run(spark, feed.where(F.col("updated_at") < cut), deletes.where(F.col("deleted_at") < cut), t, full=True)
    history_run(spark, feed.where(F.col("updated_at") >= cut), deletes.where(F.col("deleted_at") >= cut), t)
    return tbl.read(spark, t).drop(_MONTH)


#: The same history built at once (DuckDB).
CUSTOMER_HISTORY_SQL = """
WITH v AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS next_update FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
      ORDER BY email DESC NULLS LAST, customer_name DESC NULLS LAST, phone DESC NULLS LAST,
               country DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT v.customer_id, v.updated_at, min(deleted_at) AS next_delete
  FROM v JOIN customer_deletes x ON x.customer_id = v.customer_id AND x.deleted_at >= v.updated_at GROUP BY 1, 2)
SELECT v.customer_id, customer_name, email, phone, country, signup_date, v.updated_at AS valid_from,
       least(next_update, next_delete) AS valid_to,
       CASE WHEN next_update IS NULL AND next_delete IS NULL THEN NULL
            WHEN next_delete IS NULL OR next_update <= next_delete THEN 'update' ELSE 'delete' END AS closed_by
FROM v LEFT JOIN d ON d.customer_id = v.customer_id AND d.updated_at = v.updated_at
"""
