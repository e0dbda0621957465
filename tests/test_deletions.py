"""Merges that also delete, erasure, clean-up and refreshes, against models on small made-up rows."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshet.operators.strategies import append_rows, apply_changes, erase
from freshet.plans import customer_sync, drills, drift, event_log
from freshet.plans.drills import SimulatedStop, StopMidPublish
from freshet.session import scratch_path
from freshet.sources import table as tbl
from freshet.sources.files import Files, data_files
from freshet.sources.table import Target
from oracle import assert_matches

SCHEMA = "k int, p string, v int"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
keyed = st.dictionaries(st.integers(0, 6), st.tuples(st.sampled_from(["x", "y", "", None]), st.integers(0, 2)), max_size=6)


@pytest.mark.parametrize("job, sql", [
    (customer_sync.customer_sync_changes, customer_sync.CUSTOMER_SYNC_SQL),
    (event_log.event_log_erase_customers, event_log.ERASED_LOG_SQL),
    (drills.event_log_refresh_interrupted, drills.REFRESH_INTERRUPTED_SQL),
    (drills.staging_cleanup, drills.STAGING_CLEANUP_SQL),
    (drift.schema_drift_merge, drift.DRIFT_MERGED_SQL),
    (drift.schema_drift_microbatch, drift.DRIFT_WINDOWS_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def rows_of(table):
    return [(k, *rest) for k, rest in table.items()]


def files(spark, t):
    fs = Files(spark, t.root)
    return {v: sorted(f.path for f in data_files(fs.list_files(p), p)) for v, p in tbl.partition_folders(spark, t).items()}


@SETTINGS
@given(old=keyed, new=keyed, gone=st.sets(st.integers(0, 6)), part=st.sampled_from(["p", None]))
def test_changes_lead_from_the_old_table_to_the_new(spark, old, new, gone, part):
    t = Target(scratch_path(spark, "t"), part)
    tbl.full_refresh(spark, spark.createDataFrame(rows_of(old), SCHEMA), t)
    before = files(spark, t)
    removed = spark.createDataFrame([(k,) for k in [*gone, None]], "k int")
    delta = apply_changes(spark, spark.createDataFrame([*rows_of(new), (None, "x", 1)], SCHEMA), removed, t, ["k"],
                          changes_to=scratch_path(spark, "changes")).collect()
    want = {k: v for k, v in old.items() if k not in gone} | new
    assert Counter(map(tuple, tbl.read(spark, t).collect())) == Counter(rows_of(want))
    state = dict(old)
    for kind, k, *rest in map(tuple, delta):
        assert kind == ("delete" if k not in want else "update" if k in old else "insert")
        assert old.get(k) != want.get(k)
        state.pop(k, None)
        if kind != "delete":
            state[k] = tuple(rest)
    assert state == want
    if part:
        touched = {p for k in set(old) | set(want) if old.get(k) != want.get(k) for p, _ in filter(None, (old.get(k), want.get(k)))}
        spelled = {tbl.NULL_PARTITION if p is None else p or "_" for p in touched}
        assert all(files(spark, t)[v] == kept for v, kept in before.items() if v not in spelled)


def test_a_stopped_run_keeps_its_change_set(spark):
    t = Target(scratch_path(spark, "t"), "p")
    tbl.full_refresh(spark, spark.createDataFrame([(1, "x", 1), (2, "y", 1)], SCHEMA), t)
    place = scratch_path(spark, "changes")
    run = lambda **kw: apply_changes(spark, spark.createDataFrame([(1, "x", 5), (3, "y", 5)], SCHEMA), spark.createDataFrame([(2,)], "k int"), t,
                                     ["k"], changes_to=place, label="run", **kw)
    with pytest.raises(SimulatedStop):
        run(hooks=StopMidPublish(), publish_chunk=1)
    assert sorted(map(tuple, run().collect())) == [("delete", 2, "y", 1), ("insert", 3, "y", 5), ("update", 1, "x", 5)]
    assert sorted(map(tuple, tbl.read(spark, t).collect())) == [(1, "x", 5), (3, "y", 5)]


def test_no_file_holds_an_erased_row(spark):
    t = Target(scratch_path(spark, "t"), "p")
    made = spark.createDataFrame([(i, "xyz"[i % 3], i) for i in range(30)] + [(4, None, 99)], SCHEMA)
    tbl.full_refresh(spark, made, t)
    tbl.full_refresh(spark, made, t)  # leaves an older version for readers that began on it
    with pytest.raises(SimulatedStop):
        append_rows(spark, made.where("k = 1"), t, hooks=StopMidPublish(), publish_chunk=1)
    before = files(spark, t)
    doomed = spark.createDataFrame([(1,), (4,), (4,), (77,)], "gone int")
    match = lambda rows, d: rows["k"] == d["gone"]
    assert erase(spark, t, doomed, match) == [tbl.NULL_PARTITION, "y"]
    everything = [f.path for folder in (t.root, t.staging) for f in Files(spark, t.root).list_files(folder) if f.name.endswith(".parquet")]
    found = spark.read.schema("k int, v int").parquet(*everything)
    assert found.where(F.col("k").isin(1, 4)).count() == 0 and found.count() == 28
    after = files(spark, t)
    assert all(after[v] == before[v] for v in "xz")
    assert erase(spark, t, doomed, match) == [] and files(spark, t) == after


def test_values_that_do_not_fit_become_null(spark):
    t = Target(scratch_path(spark, "t"))
    tbl.full_refresh(spark, spark.createDataFrame([(1, 1)], "k int, v int").withColumn("v", F.col("v").cast("decimal(4,2)")), t)
    values = [float("nan"), float("inf"), 1e300, 99.995, 2.005, -2.345, None]
    append_rows(spark, spark.createDataFrame(list(enumerate(values, 10)), "k int, v double"), t, on_schema_change="append_new_columns")
    got = {r.k: r.v and float(r.v) for r in tbl.read(spark, t).collect()}
    assert got == {1: 1.0, 10: None, 11: None, 12: None, 13: None, 14: 2.01, 15: -2.35, 16: None}
