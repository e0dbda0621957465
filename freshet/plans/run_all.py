"""Build every maintained table with a first and an incremental run, then test them.

Each table is independent (own location, own source), so the builds run as
concurrent Spark jobs from a small thread pool, like a project runner with
several threads; one failing table is reported and does not stop the
others.  Most of them keep events by date and user, so the raw events are
brought into that order once for all.  The declared unique and not-null tests
run against each table right after its incremental run, while others are still
being built, and their report is written as a table.
"""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.checks import REPORT_SCHEMA, Check, run_checks
from freshet.operators.select import arrived_before
from freshet.plans import activity, customers, event_log, microbatch_log, sales
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare
from freshet.sources import table as tbl
from freshet.sources.inputs import load
from freshet.sources.table import Target

THREADS = 4
#: The order in which most event tables keep their rows.
EVENT_ORDER = (event_log.LOG_PARTITION, *event_log.LOG_CLUSTER)
#: Ordering the events takes longer than it saves if fewer tables share it.
SHARED_FROM = 5

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    name: str
    source: str
    partition_by: str | None
    cluster_by: tuple[str, ...]
    run: Callable[[SparkSession, DataFrame, Target, bool], None]
    in_order: bool = False  # keeps event rows as they come, in about EVENT_ORDER


def _maintained(spark, src, t, first):
    as_of = FIRST_RUN if first else SECOND_RUN
    event_log.append_events(spark, src, t, as_of, full=first)
    event_log.maintain(spark, t, as_of)


MODELS = [
    Model("event_log_append", "app_events", "event_date", event_log.LOG_CLUSTER,
          lambda s, src, t, first: event_log.append_events(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first),
          in_order=True),
    Model("customer_upsert", "customer_feed", "country", ("customer_id",),
          lambda s, src, t, first: customers.upsert_run(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first)),
    Model("customer_upsert_hashed", "customer_feed", "country", ("customer_sk",),
          lambda s, src, t, first: customers.upsert_run(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first,
                                                        hashed=True)),
    Model("sales_daily", "sales_detail", "sale_date", (),
          lambda s, src, t, first: sales.summary_run(
              s, sales.updated_before(src, FIRST_RUN) if first else src, t, FIRST_RUN if first else SECOND_RUN,
              full=first)),
    Model("sales_daily_by_customer", "sales_detail", "sale_date", ("customer_id",),
          lambda s, src, t, first: sales.customer_run(
              s, sales.updated_before(src, FIRST_RUN) if first else src, t, FIRST_RUN if first else SECOND_RUN,
              full=first)),
    Model("event_log_overwrite", "app_events", "event_date", event_log.LOG_CLUSTER,
          lambda s, src, t, first: event_log.overwrite_events(s, src, t, FIRST_RUN if first else SECOND_RUN,
                                                              full=first), in_order=True),
    Model("user_activity_overwrite", "app_events", "event_date", ("user_id", "event_name"),
          lambda s, src, t, first: activity.activity_run(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first)),
    Model("user_activity_replace", "app_events", "event_date", ("user_id", "event_name"),
          lambda s, src, t, first: activity.activity_run(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first,
                                                         replace_by_key=True)),
    Model("event_funnel_daily", "app_events", "event_date", (),
          lambda s, src, t, first: activity.funnel_run(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first)),
    Model("event_log_microbatch", "app_events", "batch_day", (),
          lambda s, src, t, first: microbatch_log.batch_run(s, src, t, microbatch_log.DAILY,
                                                            FIRST_RUN if first else SECOND_RUN,
                                                            model_name="event_log_microbatch", full=first),
          in_order=True),
    Model("event_log_maintained", "app_events", "event_date", event_log.LOG_CLUSTER, _maintained, in_order=True),
    Model("event_log_clustered", "app_events", None, ("event_date", "user_id"),
          lambda s, src, t, first: event_log.append_events(s, src, t, FIRST_RUN if first else SECOND_RUN, full=first),
          in_order=True),
]

# The declared tests of the maintained tables.
TESTS = {
    "event_log_append": [Check("event_id", "unique"), Check("event_id", "not_null"),
                         Check("event_timestamp", "not_null"), Check("event_date", "not_null")],
    "customer_upsert": [Check("customer_id", "unique"), Check("customer_id", "not_null"),
                        Check("updated_at", "not_null")],
    "customer_upsert_hashed": [Check("customer_sk", "unique"), Check("customer_sk", "not_null")],
    "sales_daily": [Check("sale_date", "unique"), Check("sale_date", "not_null"), Check("total_revenue", "not_null")],
    "event_log_overwrite": [Check("event_id", "unique"), Check("event_id", "not_null"),
                            Check("event_date", "not_null")],
    "event_funnel_daily": [Check("event_date", "unique"), Check("event_date", "not_null")],
    "event_log_microbatch": [Check("event_id", "unique"), Check("event_id", "not_null"),
                             Check("event_timestamp", "not_null")],
}


def _first_source(m: Model, src: DataFrame) -> DataFrame:
    return arrived_before(src, "ingested_at", FIRST_RUN) if m.source == "app_events" else src


def build(spark: SparkSession, folder: str, models: list[Model], root: str) -> dict[str, tuple]:
    """Run each model twice into ``root/<name>`` and test it; returns {name: (rows 1, rows 2, test report, error)}."""
    shared = sum(m.in_order for m in models) >= SHARED_FROM

    def source() -> DataFrame:
        raw = load(spark, folder, "app_events")
        return tbl.kept_in_order(raw, *EVENT_ORDER) if shared else raw

    def one(m: Model):
        t = Target(f"{root}/{m.name}", m.partition_by, m.cluster_by, shared and m.in_order)
        try:
            src = events.result() if m.source == "app_events" else load(spark, folder, m.source)
            m.run(spark, _first_source(m, src), t, True)
            n1 = tbl.read(spark, t).count()
            m.run(spark, src, t, False)
            n2 = tbl.read(spark, t).count()
        except Exception:  # one failing table must not stop the others
            LOG.exception("building %s failed", m.name)
            return m.name, (None, None, [], traceback.format_exc())
        return m.name, (n1, n2, run_checks(spark, m.name, tbl.read(spark, t), TESTS.get(m.name, [])).collect(), None)

    with ThreadPoolExecutor(THREADS) as pool:
        events = pool.submit(source)
        try:
            return dict(pool.map(one, models))
        finally:
            if shared and not events.exception():
                events.result().unpersist()


def write_report(spark: SparkSession, built: dict[str, tuple], path: str) -> None:
    """Write the test reports of all tables, a row per test, as one table."""
    rows = [row for _, _, report, _ in built.values() for row in report]
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def incremental_run_all(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every maintained table after its first and incremental runs."""
    root = prepare(spark, "incremental_run_all").root
    built = build(spark, folder, MODELS, root)
    write_report(spark, built, f"{root}/_tests")
    rows = [(name, n1, n2) for name, (n1, n2, _, _) in built.items()]
    return spark.createDataFrame(rows, "model_name string, rows_run_1 bigint, rows_run_2 bigint")


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The declared tests of the maintained tables after their incremental runs."""
    root = prepare(spark, "model_tests").root
    built = build(spark, folder, [m for m in MODELS if m.name in TESTS], root)
    failed = [reason for *_, reason in built.values() if reason]
    if failed:
        raise RuntimeError("tables to be tested could not be built:\n" + "\n".join(failed))
    write_report(spark, built, f"{root}/_tests")
    return spark.read.parquet(f"{root}/_tests")


# --------------------------------------------------------------------------
# The test report stated in SQL over the raw tables (DuckDB), from the
# statements of each tested table's final contents.

def _table_sql() -> dict[str, str]:
    return {
        "event_log_append": event_log.BUFFERED_APPEND_SQL,
        "customer_upsert": customers.CUSTOMER_UPSERT_SQL,
        "customer_upsert_hashed": customers.HASHED_CUSTOMER_UPSERT_SQL,
        "sales_daily": sales.SALES_DAILY_SQL,
        "event_log_overwrite": event_log.PARTITION_OVERWRITE_SQL,
        "event_funnel_daily": activity.DAILY_FUNNEL_SQL,
        "event_log_microbatch": microbatch_log.DAILY_WINDOWS_SQL,
    }


def _check_sql(model: str, check: Check, body: str) -> str:
    if check.test == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {check.column} FROM ({body}) WHERE {check.column} IS NOT NULL "
                    f"GROUP BY {check.column} HAVING count(*) > 1))")
    else:
        failures = f"(SELECT count(*) FROM ({body}) WHERE {check.column} IS NULL)"
    return (f"SELECT '{model}' AS model_name, '{check.column}' AS column_name, '{check.test}' AS test_name, "
            f"CAST({failures} AS BIGINT) AS failures")


MODEL_TESTS_SQL = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    _check_sql(model, check, _table_sql()[model]) for model, checks in TESTS.items() for check in checks
) + "\n)"

_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_ARRIVED = f"SELECT * FROM app_events WHERE ingested_at < {_FIRST}"


def _first_run_sql() -> dict[str, str]:
    sales_then = f"SELECT * FROM sales_detail WHERE updated_at < {_FIRST}"
    first_customers = customers.upsert_steps_sql("", None) + "\nSELECT * FROM first_run"
    return {
        "event_log_append": _ARRIVED,
        "customer_upsert": first_customers,
        "customer_upsert_hashed": first_customers,
        "sales_daily": f"SELECT DISTINCT sale_date FROM ({sales_then})",
        "sales_daily_by_customer": f"SELECT DISTINCT sale_date, customer_id FROM ({sales_then})",
        "event_log_overwrite": _ARRIVED,
        "user_activity_overwrite": f"SELECT DISTINCT event_date, user_id, event_name FROM ({_ARRIVED})",
        "user_activity_replace": f"SELECT DISTINCT event_date, user_id, event_name FROM ({_ARRIVED})",
        "event_funnel_daily": f"SELECT DISTINCT event_date FROM ({_ARRIVED})",
        "event_log_microbatch": (f"SELECT * FROM ({_ARRIVED}) WHERE event_timestamp >= TIMESTAMPTZ "
                                 "'2026-01-01 00:00:00+00' AND event_timestamp < TIMESTAMPTZ '2026-03-31 00:00:00+00'"),
        "event_log_maintained": _ARRIVED,
        "event_log_clustered": _ARRIVED,
    }


def _second_run_sql() -> dict[str, str]:
    return {
        **_table_sql(),
        "sales_daily_by_customer": sales.CUSTOMER_DAILY_SQL,
        "user_activity_overwrite": activity.USER_ACTIVITY_SQL,
        "user_activity_replace": activity.USER_ACTIVITY_SQL,
        "event_log_maintained": event_log.BUFFERED_APPEND_SQL,
        "event_log_clustered": event_log.BUFFERED_APPEND_SQL,
    }


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m.name}' AS model_name, (SELECT count(*) FROM ({_first_run_sql()[m.name]})) AS rows_run_1, "
    f"(SELECT count(*) FROM ({_second_run_sql()[m.name]})) AS rows_run_2"
    for m in MODELS
)
