"""Event-log tables: buffered, deduplicating and overwrite runs against their stated results."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from freshet.operators.schema import SchemaChangeError
from freshet.operators.strategies import append_rows
from freshet.plans import event_log as ev
from freshet.sources import table as tbl
from freshet.sources.files import Files, data_files
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (ev.event_log_append, ev.BUFFERED_APPEND_SQL),
    (ev.event_log_append_dedup, ev.DEDUPLICATED_APPEND_SQL),
    (ev.event_log_full_refresh, ev.FULL_REFRESH_SQL),
    (ev.event_log_append_missed, ev.MISSED_EVENTS_SQL),
    (ev.event_log_overwrite, ev.PARTITION_OVERWRITE_SQL),
    (ev.event_log_clustered, ev.BUFFERED_APPEND_SQL),
    (ev.event_log_maintained, ev.BUFFERED_APPEND_SQL),
    (ev.event_log_compact, ev.BUFFERED_APPEND_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_buffer_repeats_rows_but_dedup_does_not(spark, small):
    plain = ev.event_log_append(spark, small)
    dedup = ev.event_log_append_dedup(spark, small)
    assert plain.groupBy("event_id").count().where("count > 1").count() > 0
    assert dedup.groupBy("event_id").count().where("count > 1").count() == 0


def test_dedup_second_identical_run_is_noop(spark, small):
    t = ev.event_log_target(spark, "dedup_twice")
    src = ev.load(spark, small, "app_events")
    ev.append_events(spark, src, t, ev.FIRST_RUN, full=True, unique=True)
    ev.append_events(spark, src, t, ev.SECOND_RUN, unique=True)
    before = tbl.read(spark, t).count()
    ev.append_events(spark, src, t, ev.SECOND_RUN, unique=True)
    assert tbl.read(spark, t).count() == before


def test_overwrite_keeps_files_of_untouched_partitions(spark, small):
    t = ev.event_log_target(spark, "overwrite_files")
    src = ev.load(spark, small, "app_events")
    ev.overwrite_events(spark, ev.arrived_before(src, "ingested_at", ev.FIRST_RUN), t, ev.FIRST_RUN, full=True)
    fs = Files(spark, t.root)
    before = {v: sorted(f.path for f in data_files(fs.list_files(p), p)) for v, p in tbl.partition_folders(spark, t).items()}
    ev.overwrite_events(spark, src, t, ev.SECOND_RUN)
    after = {v: sorted(f.path for f in data_files(fs.list_files(p), p)) for v, p in tbl.partition_folders(spark, t).items()}
    for v in before:
        if v < "2026-03-31":
            assert before[v] == after[v], v
    rewritten = [v for v in after if "2026-03-31" <= v < "9"]
    assert rewritten and all(before.get(v) != after[v] for v in rewritten)


def test_overwrite_refuses_unpartitioned_target(spark, small):
    t = ev.prepare(spark, "unpartitioned", None)
    src = ev.load(spark, small, "app_events")
    ev.full_refresh(spark, ev.log_rows(src, ev.FIRST_RUN), t)
    with pytest.raises(ValueError):
        ev.insert_overwrite(spark, ev.log_rows(src, ev.SECOND_RUN), t)


def test_append_rejects_changed_schema(spark, small):
    t = ev.event_log_target(spark, "schema_fail")
    src = ev.load(spark, small, "app_events")
    ev.append_events(spark, src, t, ev.FIRST_RUN, full=True)
    with pytest.raises(SchemaChangeError, match="ingested_at"):
        extra = src.select(*ev.EVENT_COLUMNS, ev.stamp(ev.SECOND_RUN).alias("processed_at"), "ingested_at")
        append_rows(spark, extra, t)


def test_clustered_files_are_sorted_ranges(spark, small):
    """Every file is sorted by date and user, and files of one run cover ranges that don't overlap."""
    runs = {}
    for path in ev.event_log_clustered(spark, small).inputFiles():
        rows = pq.ParquetFile(unquote(urlparse(path).path)).read(["event_date", "user_id", "processed_at"]).to_pylist()
        keys = [tuple((r[c] is not None, str(r[c])) for c in ("event_date", "user_id")) for r in rows]
        assert keys == sorted(keys), path
        if rows:
            runs.setdefault(rows[0]["processed_at"], []).append((keys[0], keys[-1]))
    assert len(runs) == 2
    for ranges in runs.values():
        ranges.sort()
        assert all(before[1] <= after[0] for before, after in zip(ranges, ranges[1:]))


def test_compaction_reduces_files_and_keeps_rows(spark, small):
    t = ev.event_log_target(spark, "compact_check")
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "5")
    try:
        ev._two_runs(spark, small, t)
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
    rows_before = sorted(map(tuple, tbl.read(spark, t).collect()), key=str)
    counts_before = {v: len(f) for v, f in ev.maintenance.partition_files(spark, t).items()}
    plan = ev.maintenance.compact(spark, t, lambda v: v != tbl.NULL_PARTITION and v >= "2026-03-25")
    counts_after = {v: len(f) for v, f in ev.maintenance.partition_files(spark, t).items()}
    assert plan
    for v, n in counts_before.items():
        if v in plan:
            assert counts_after[v] < n
        else:
            assert counts_after[v] == n
    assert sorted(map(tuple, tbl.read(spark, t).collect()), key=str) == rows_before


def test_column_stats_shape(spark, small):
    stats = {r["column_name"]: r for r in ev.event_log_column_stats(spark, small).collect()}
    log = ev.event_log_append(spark, small)
    n = log.count()
    assert set(stats) == set(log.columns)
    for c, r in stats.items():
        assert r["row_count"] == n
        assert r["null_count"] == log.where(log[c].isNull()).count()
        exact = log.select(c).where(log[c].isNotNull()).distinct().count()
        assert abs(r["distinct_count"] - exact) <= 0.05 * exact + 1


def test_statistics_read_only_new_files(spark, small):
    t = ev.event_log_target(spark, "stats_growth")
    src = ev.load(spark, small, "app_events")
    stats = lambda: {r["column_name"]: r for r in ev.maintenance.analyze(spark, t).collect()}
    unread = lambda: ev.maintenance.unread_files(ev.maintenance.live_files(spark, t), ev.maintenance._known_files(spark, t))

    def check():
        got, log = stats(), tbl.read(spark, t)
        assert unread() == ([], [])
        for c in log.columns:
            exact = log.selectExpr("count(*) n", f"count_if({c} is null) nulls", f"count(distinct {c}) d", f"cast(min({c}) as string) lo", f"cast(max({c}) as string) hi").first()
            r = got[c]
            assert (r["row_count"], r["null_count"], r["min_value"], r["max_value"]) == (exact.n, exact.nulls, exact.lo, exact.hi), c
            assert abs(r["distinct_count"] - exact.d) <= 0.05 * exact.d + 1, c

    ev.append_events(spark, ev.arrived_before(src, "ingested_at", ev.FIRST_RUN), t, ev.FIRST_RUN, full=True)
    check()
    before = ev.maintenance.live_files(spark, t)
    ev.append_events(spark, src, t, ev.SECOND_RUN)
    after = ev.maintenance.live_files(spark, t)
    assert unread() == (sorted(set().union(*after.values()) - set().union(*before.values())), [])
    check()
    ev.overwrite_events(spark, src, t, ev.SECOND_RUN)
    files, rewritten = unread()
    assert rewritten and {f.split("=")[1].split("/")[0] for f in files} == set(rewritten)
    check()
    tbl.replace(spark, tbl.read(spark, t).limit(0), t, rewritten)  # partitions left without rows
    check()
    ev.append_events(spark, src.limit(0), t, ev.SECOND_RUN, full=True)
    check()


def test_tracked_mark_follows_appends(spark, small):
    from pyspark.sql import functions as F
    t = ev.event_log_target(spark, "marks")
    src = ev.load(spark, small, "app_events")
    ev.append_events(spark, ev.arrived_before(src, "ingested_at", ev.FIRST_RUN), t, ev.FIRST_RUN, full=True)
    assert tbl.describe(spark, t)["marks"] == {}
    ev.append_events(spark, src, t, ev.SECOND_RUN)
    ev.append_events(spark, src, t, ev.SECOND_RUN)
    actual = tbl.read(spark, t).agg(F.max("event_timestamp").cast("string")).first()[0]
    assert tbl.describe(spark, t)["marks"]["event_timestamp"] == actual
    ev.overwrite_events(spark, src, t, ev.SECOND_RUN)
    assert tbl.describe(spark, t)["marks"] == {}


def test_empty_target_has_no_lower_bound(spark, small):
    t = ev.event_log_target(spark, "empty_mark")
    src = ev.load(spark, small, "app_events")
    tbl.create_empty(spark, t, ev.log_rows(src, ev.FIRST_RUN).schema)
    assert tbl.high_water_mark(spark, t, "event_timestamp") is None
    ev.append_events(spark, src, t, ev.SECOND_RUN)
    assert tbl.read(spark, t).count() == src.where("event_timestamp IS NOT NULL").count()
