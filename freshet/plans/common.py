"""Run settings shared by the maintained tables.

Every maintained table is built by a first (full refresh) run and kept
current by incremental runs.  Runs take an explicit ``as_of`` instant (UTC)
instead of reading the clock, so a rerun reproduces its result and audit
columns show which run wrote each row.  The source a run sees is the raw
table as it had landed by ``as_of`` (rows with an earlier arrival time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from freshet.operators.select import ts_literal
from freshet.session import configure, scratch_path
from freshet.sources.table import Target

# The demonstration schedule: a first run at the end of March, an incremental
# run two days later, as UTC instants.
FIRST_RUN = dt.datetime(2026, 3, 30)
SECOND_RUN = dt.datetime(2026, 4, 1)


def stamp(as_of: dt.datetime) -> Column:
    """The run's ``as_of`` as a timestamp column value."""
    return ts_literal(as_of)


def prepare(spark: SparkSession, name: str, partition_by: str | None = None,
            cluster_by: tuple[str, ...] = ()) -> Target:
    """Configure the session and give a job a new table location."""
    configure(spark)
    return Target(scratch_path(spark, name), partition_by, cluster_by)


def day(d: dt.datetime | dt.date) -> Column:
    return F.lit((d.date() if isinstance(d, dt.datetime) else d).isoformat()).cast("date")
