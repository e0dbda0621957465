"""Building every maintained table, and the declared tests over them."""

from pyspark.sql import functions as F

from freshet.plans import activity, customers, event_log, microbatch_log, run_all, sales
from freshet.plans.common import FIRST_RUN
from freshet.session import scratch_path
from freshet.sources import table as tbl
from oracle import assert_matches, duck_rows


def test_model_tests_report_twenty_tests(spark, small):
    report = run_all.model_tests(spark, small)
    assert_matches(report, small, run_all.MODEL_TESTS_SQL)
    rows = report.collect()
    assert len(rows) == 20
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    by = {(r["model_name"], r["column_name"], r["test_name"]): r["failures"] for r in rows}
    # The buffered append repeats rows, so its uniqueness test fails.
    assert by[("event_log_append", "event_id", "unique")] > 0
    assert by[("customer_upsert_hashed", "customer_sk", "unique")] == 0


def test_run_all_counts_match_each_job(spark, small):
    result = run_all.incremental_run_all(spark, small)
    assert_matches(result, small, run_all.ROW_COUNTS_SQL)
    counts = {r["model_name"]: (r["rows_run_1"], r["rows_run_2"]) for r in result.collect()}
    assert len(counts) == 12
    expected = {
        "event_log_append": event_log.BUFFERED_APPEND_SQL,
        "customer_upsert": customers.CUSTOMER_UPSERT_SQL,
        "sales_daily": sales.SALES_DAILY_SQL,
        "user_activity_replace": activity.USER_ACTIVITY_SQL,
        "event_log_microbatch": microbatch_log.DAILY_WINDOWS_SQL,
    }
    for name, sql in expected.items():
        assert counts[name][1] == len(duck_rows(small, sql)[1]), name
    assert all(v[0] is not None for v in counts.values())


def test_tables_in_one_order_share_its_shuffle(spark):
    # Made-up events: 40 days, 50 users, and a day in which one user has most events.
    n = F.col("id")
    events = spark.range(20_000).select(
        F.concat(F.lit("e"), n).alias("event_id"), F.when(n % 3 == 0, "u0").otherwise(F.concat(F.lit("u"), n % 50)).alias("user_id"),
        F.lit("view").alias("event_name"), F.timestamp_seconds(1_767_225_600 + n % 40 * 86_400).alias("event_timestamp"),
        F.lit("p").alias("product_id"), F.lit(1).cast("decimal(10,2)").alias("amount"), F.date_add(F.lit("2026-01-01").cast("date"), (n % 40).cast("int")).alias("event_date"))
    held = tbl.kept_in_order(events, *run_all.EVENT_ORDER)
    try:
        rows = event_log.log_rows(held, FIRST_RUN)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
        t = tbl.Target(scratch_path(spark, "log"), event_log.LOG_PARTITION, event_log.LOG_CLUSTER, in_order=True)
        tbl.full_refresh(spark, rows, t)
        assert tbl.read(spark, t).exceptAll(event_log.log_rows(events, FIRST_RUN)).isEmpty() and tbl.read(spark, t).count() == 20_000
        assert len(tbl.read(spark, t).inputFiles()) <= 40 + held.rdd.getNumPartitions()
        assert tbl.lies_together(held.withColumn("day", F.to_date("event_timestamp")), "day")
        assert not tbl.lies_together(events.repartition(16), "event_date")
    finally:
        held.unpersist()
