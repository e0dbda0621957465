"""Users' visits, cut from the clickstream at half an hour of inactivity.

Events are first gathered in half-hour bins per user.  Events of one bin are
always less than half an hour apart, so only the first and last of each bin
matter for where visits begin, and a user with very many events costs no more
than one with an event in every bin.

Late events may extend visits or join several into one.  A run therefore
recomputes the visits within reach of a new event from their raw events, and
leaves all others alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.operators.history import restamped
from freshet.operators.select import arrived_before, ts_literal
from freshet.operators.strategies import apply_changes
from freshet.plans.common import FIRST_RUN, SECOND_RUN, prepare, stamp
from freshet.sources import table as tbl
from freshet.sources.inputs import load
from freshet.sources.table import Target

GAP = 30 * 60 * 1_000_000  # microseconds
COUNTED = {"num_views": "view", "num_cart_adds": "add_to_cart", "num_purchases": "purchase"}
KEY = ["session_date", "user_id", "session_start"]


def _micros(col: str) -> Column:
    return F.unix_micros(col)


def _binned(events: DataFrame) -> DataFrame:
    at = _micros("event_timestamp")
    return events.where(F.col("event_timestamp").isNotNull() & F.col("user_id").isNotNull()).withColumn("bin", at - F.pmod(at, F.lit(GAP)))


def _bins(events: DataFrame) -> DataFrame:
    return _binned(events).groupBy("user_id", "bin").agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))


def visits(events: DataFrame) -> DataFrame:
    """One row per visit of the events' users; an event id counts once in a visit however often it arrived.

    Ids that occur in one bin only are counted there, and just the counts move
    on.  Ids found in several bins of a user may be in one visit several times,
    so they keep rows of their own until visits are known.
    """
    flags = [F.coalesce(F.col("event_name") == name, F.lit(False)).alias(c) for c, name in COUNTED.items()]
    seen = _binned(events).select("user_id", "event_id", "bin", "event_timestamp", *flags).repartition("user_id", "event_id")
    per_bin = seen.groupBy("user_id", "event_id", "bin").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), *[F.bool_or(c).alias(c) for c in COUNTED])
    again = F.count("*").over(Window.partitionBy("user_id", "event_id")) > 1
    counts = ["num_events", *COUNTED]
    bins = per_bin.withColumn("again", again).groupBy("user_id", "bin", "again", F.when(F.col("again"), F.col("event_id")).alias("id")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.count("event_id").alias("num_events"), *[F.count_if(F.col(c)).alias(c) for c in COUNTED])

    line = Window.partitionBy("user_id").orderBy("bin")
    one_bin = line.rangeBetween(Window.currentRow, Window.currentRow)
    bins = bins.withColumn("first", F.min("first").over(one_bin)).withColumn("last", F.max("last").over(one_bin))
    quiet = _micros("first") - F.lag(_micros("last")).over(line)
    starts = F.when(quiet.isNull() | (quiet >= GAP), F.col("first"))
    placed = bins.withColumn("start", starts).withColumn("session_start", F.last("start", ignorenulls=True).over(line))
    once = [F.when(F.col("again"), F.max(c)).otherwise(F.sum(c)).alias(c) for c in counts]
    per_id = placed.groupBy("user_id", "session_start", "again", "id").agg(F.max("last").alias("last"), *once)
    return per_id.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in counts]).withColumn("session_date", F.to_date("session_start"))


def _days(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Each row once for every date from ``first`` to ``last``, so that ranges can be joined on equal dates."""
    return df.withColumn("day", F.explode(F.sequence(F.to_date(first), F.to_date(last))))


def within_reach(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Stored sessions that some new event extends, joins or falls into."""
    near = _days(sessions, F.timestamp_micros(_micros("session_start") - GAP), F.timestamp_micros(_micros("session_end") + GAP))
    new = _days(_bins(events), F.col("first"), F.col("last"))
    touches = (near["user_id"] == new["user_id"]) & (near["day"] == new["day"]) & (
        _micros("last") > _micros("session_start") - GAP) & (_micros("first") < _micros("session_end") + GAP)
    return near.join(new, touches, "left_semi").drop("day").distinct()


def session_run(spark: SparkSession, events: DataFrame, new: DataFrame, t: Target, as_of: dt.datetime) -> None:
    """Bring the session table up to date with ``new`` events; ``events`` are all that arrived so far."""
    if not tbl.ready(spark, t):
        found = visits(new).withColumn("processed_at", stamp(as_of))
        apply_changes(spark, found, found.limit(0), t, KEY, changes_to=f"{t.root}_changes/{as_of:%Y%m%dT%H%M%S}")
        return
    touched = tbl.materialize(spark, within_reach(tbl.read(spark, t), new), f"{t.root}_touched/{as_of:%Y%m%dT%H%M%S}")
    known = _days(touched.select("user_id", "session_start", "session_end"), F.col("session_start"), F.col("session_end"))
    inside = (events["user_id"] == known["user_id"]) & (F.to_date(events["event_timestamp"]) == known["day"]) & events["event_timestamp"].between(
        known["session_start"], known["session_end"])
    redone = visits(events.join(known, inside, "left_semi").unionByName(new)).withColumn("processed_at", stamp(as_of))
    fresh = restamped(redone, touched, KEY, "processed_at")
    apply_changes(spark, fresh, touched, t, KEY, changes_to=f"{t.root}_changes/{as_of:%Y%m%dT%H%M%S}", label=as_of.isoformat())


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions after a first run and one that adds all later arrivals."""
    t = prepare(spark, "user_sessions", "session_date", ("user_id",))
    events = load(spark, folder, "app_events")
    first = arrived_before(events, "ingested_at", FIRST_RUN)
    session_run(spark, first, first, t, FIRST_RUN)
    session_run(spark, events, events.where(F.col("ingested_at") >= ts_literal(FIRST_RUN)), t, SECOND_RUN)
    return tbl.read(spark, t).select("user_id", "session_start", "session_end", "num_events", *COUNTED, "processed_at")


def _sessions_sql(where: str) -> str:
    return f"""
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(DISTINCT event_id) AS num_events,
       {", ".join(f"count(DISTINCT event_id) FILTER (WHERE event_name = '{name}') AS {c}" for c, name in COUNTED.items())}
FROM (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit FROM (
  SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) < INTERVAL 30 MINUTE
            THEN 0 ELSE 1 END AS opens
  FROM app_events WHERE event_timestamp IS NOT NULL AND {where}))
GROUP BY user_id, visit"""


_FIRST = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
#: The session table stated over the raw table (DuckDB).
USER_SESSIONS_SQL = f"""
WITH b AS ({_sessions_sql(f"ingested_at < {_FIRST}")}), a AS ({_sessions_sql("true")})
SELECT a.*, CASE WHEN b.user_id IS NULL THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE {_FIRST} END AS processed_at
FROM a LEFT JOIN b ON {" AND ".join(f"b.{c} = a.{c}" for c in ("user_id", "session_start", "session_end", "num_events", *COUNTED))}
"""
