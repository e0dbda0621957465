"""Data checks on the raw event landing and on the maintained tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.plans.common import prepare
from freshet.sources.inputs import load


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values in more than one row: occurrences and distinct rows.

    Identical rows are first collapsed with a count (map-side), so the
    second grouping sees at most one row per distinct row.
    """
    copies = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("occurrences") > 1)


def missing_times(df: DataFrame) -> DataFrame:
    """Rows lacking an event time or date, with which one is missing."""
    ts, d = F.col("event_timestamp").isNull(), F.col("event_date").isNull()
    missing = F.when(ts & d, F.lit("both")).when(ts, F.lit("event_timestamp")).otherwise(F.lit("event_date"))
    return df.where(ts | d).withColumn("missing", missing)


def raw_unique_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids found in more than one raw event row."""
    prepare(spark, "raw_unique_report")
    return duplicate_keys(load(spark, folder, "app_events"), "event_id")


def raw_not_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event rows without an event time or event date."""
    prepare(spark, "raw_not_null_report")
    return missing_times(load(spark, folder, "app_events"))


EVENT_NAMES = ["view", "add_to_cart", "purchase", "review", "search", "remove_from_cart"]
LATE_MICROS = 10 * 60 * 1_000_000


def _unknown_rows(events: DataFrame, col: str, known: DataFrame, name: str) -> DataFrame:
    """Rows per arrival date whose ``col`` isn't among ``known``, counted per value before they are looked up."""
    per_value = events.where(F.col(col).isNotNull()).groupBy("arrival_date", col).agg(F.count(F.lit(1)).alias("n"))
    missing = per_value.join(known.toDF(col).distinct(), col, "left_anti")
    return missing.groupBy("arrival_date").agg(F.sum("n").alias(name))


def landing_health(events: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per arrival date: rows, new event ids, and rows that are late or hold a value that doesn't fit.

    A row with a null in a value that a count compares isn't in that count.
    """
    events = events.withColumn("arrival_date", F.to_date("ingested_at"))
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_timestamp")
    base = events.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay > LATE_MICROS).alias("late_rows"),
        F.count_if(F.col("event_date") != F.to_date("event_timestamp")).alias("date_mismatch_rows"),
        F.count_if(~F.col("event_name").isin(EVENT_NAMES)).alias("unexpected_name_rows"),
    )
    first = events.groupBy("event_id").agg(F.min("arrival_date").alias("arrival_date"))
    counts = [
        first.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("new_events")),
        _unknown_rows(events, "user_id", customers.select("customer_id"), "unknown_customer_rows"),
        _unknown_rows(events, "product_id", products.select("product_id"), "unknown_product_rows"),
    ]
    for count in counts:
        base = base.join(count, "arrival_date", "left")
    names = ["row_count", "new_events", "late_rows", "date_mismatch_rows", "unexpected_name_rows", "unknown_customer_rows", "unknown_product_rows"]
    return base.select("arrival_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in names])


def event_landing_health(spark: SparkSession, folder: str) -> DataFrame:
    """How sound the raw event landing is, per arrival day."""
    prepare(spark, "event_landing_health")
    return landing_health(*[load(spark, folder, name) for name in ("app_events", "customer_feed", "products")])


RAW_UNIQUE_SQL = """
SELECT event_id, count(*) AS occurrences, count(DISTINCT (event_id, user_id, event_name, event_timestamp,
       product_id, amount, event_date, ingested_at)) AS distinct_rows
FROM app_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

RAW_NOT_NULL_SQL = """
SELECT *, CASE WHEN event_timestamp IS NULL AND event_date IS NULL THEN 'both'
               WHEN event_timestamp IS NULL THEN 'event_timestamp' ELSE 'event_date' END AS missing
FROM app_events WHERE event_timestamp IS NULL OR event_date IS NULL
"""

LANDING_HEALTH_SQL = f"""
SELECT CAST(ingested_at AS DATE) AS arrival_date, count(*) AS row_count, any_value(coalesce(n, 0)) AS new_events,
       count(*) FILTER (WHERE ingested_at > event_timestamp + INTERVAL 10 MINUTE) AS late_rows,
       count(*) FILTER (WHERE event_date <> CAST(event_timestamp AS DATE)) AS date_mismatch_rows,
       count(*) FILTER (WHERE event_name NOT IN ({", ".join(f"'{n}'" for n in EVENT_NAMES)})) AS unexpected_name_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)) AS unknown_customer_rows,
       count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) AS unknown_product_rows
FROM app_events LEFT JOIN (
  SELECT day, count(*) AS n FROM (SELECT CAST(min(ingested_at) AS DATE) AS day FROM app_events GROUP BY event_id) GROUP BY day)
ON day = CAST(ingested_at AS DATE)
GROUP BY CAST(ingested_at AS DATE)
"""
