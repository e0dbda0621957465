"""Runs that stop at awkward points, failing windows, and schema policies, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freshet.operators import microbatch as mb
from freshet.operators.strategies import append_rows, delete_insert, insert_overwrite, merge, replace_where
from freshet.plans.drills import SimulatedStop, StopMidPublish
from freshet.session import scratch_path
from freshet.sources import seeds
from freshet.sources import table as tbl
from freshet.sources.table import Target

B = mb.Batching("at", "day", begin=dt.datetime(2026, 1, 1), lookback=0)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


class Stop(tbl.RunHooks):
    """Stops every run once its rows are written, before readers see them."""

    def after_staging(self, *_):
        raise SimulatedStop


@pytest.mark.parametrize("partition_by", [None, "v"])
def test_stopped_refresh_leaves_the_old_table_whole(spark, partition_by):
    t = Target(scratch_path(spark, "t"), partition_by)
    old, new = (spark.createDataFrame([(i, v) for i in range(6)], "k int, v string") for v in ("old", "new"))
    tbl.full_refresh(spark, old, t)
    with pytest.raises(SimulatedStop):
        tbl.full_refresh(spark, new, t, Stop())
    reader = tbl.read(spark, t)
    assert rows(reader) == [(i, "old") for i in range(6)]
    tbl.full_refresh(spark, new, t)
    assert rows(tbl.read(spark, t)) == [(i, "new") for i in range(6)]
    assert rows(reader) == [(i, "old") for i in range(6)]  # a reader that began before the switch can finish
    assert tbl.clean_up(spark, t) == [] and rows(tbl.read(spark, t)) == [(i, "new") for i in range(6)]


def test_stopped_merge_into_an_unpartitioned_table_changes_nothing(spark):
    t = Target(scratch_path(spark, "t"))
    tbl.full_refresh(spark, spark.createDataFrame([(i, "old") for i in range(6)], "k int, v string"), t)
    inc = spark.createDataFrame([(0, "new")], "k int, v string")
    with pytest.raises(SimulatedStop):
        merge(spark, inc, t, ["k"], hooks=Stop())
    assert rows(tbl.read(spark, t)) == [(i, "old") for i in range(6)]
    merge(spark, inc, t, ["k"])
    assert rows(tbl.read(spark, t)) == [(0, "new")] + [(i, "old") for i in range(1, 6)]


def test_stopped_overwrite_of_partitions_loses_none(spark):
    t = Target(scratch_path(spark, "t"), "p")
    tbl.full_refresh(spark, spark.createDataFrame([(i, i % 3) for i in range(6)], "k int, p int"), t)
    inc = spark.createDataFrame([(10, 0), (11, 1)], "k int, p int")
    with pytest.raises(SimulatedStop):
        insert_overwrite(spark, inc, t, hooks=StopMidPublish(), publish_chunk=1)
    assert {p for _, p in rows(tbl.read(spark, t))} == {0, 1, 2}
    assert tbl.ready(spark, t)
    assert rows(tbl.read(spark, t)) == [(2, 2), (5, 2), (10, 0), (11, 1)]


def test_a_refresh_leaves_older_stopped_runs_without_effect(spark):
    t = Target(scratch_path(spark, "t"), "p")
    tbl.full_refresh(spark, spark.createDataFrame([(0, 0)], "k int, p int"), t)
    with pytest.raises(SimulatedStop):
        append_rows(spark, spark.createDataFrame([(1, 1), (2, 2)], "k int, p int"), t, hooks=StopMidPublish(), publish_chunk=1)
    tbl.full_refresh(spark, spark.createDataFrame([(9, 9)], "k int, p int"), t)
    assert tbl.recover(spark, t) == [] and rows(tbl.read(spark, t)) == [(9, 9)]


def test_clean_up_leaves_folders_that_others_made(spark):
    t = Target(scratch_path(spark, "t"), "p")
    tbl.full_refresh(spark, spark.createDataFrame([(0, 0)], "k int, p int"), t)
    foreign = f"{t.staging}/another-process/data/part.parquet"
    tbl.Files(spark, t.root).write_text(foreign, "made up")
    assert [f for f in tbl.clean_up(spark, t) if f.endswith("part.parquet")]
    assert tbl.Files(spark, t.root).exists(foreign)


def test_empty_text_and_null_stay_apart_in_partitions(spark):
    values = ["", None, "_", "__", "a", "_a", "A b/c=é", " "]
    t = Target(scratch_path(spark, "t"), "country")
    made = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, country string")
    tbl.full_refresh(spark, made.where("k < 5"), t)
    append_rows(spark, made.where("k >= 5"), t)
    assert rows(tbl.read(spark, t)) == list(enumerate(values))
    merge(spark, spark.createDataFrame([(0, "_"), (1, "")], "k int, country string"), t, ["k"])
    assert rows(tbl.read(spark, t)) == [(0, "_"), (1, ""), *list(enumerate(values))[2:]]
    assert [r.k for r in tbl.read(spark, t).where("country = ''").collect()] == [1]


def test_append_stopped_between_file_moves_is_finished_once(spark):
    t = Target(scratch_path(spark, "t"), "p")
    old = spark.createDataFrame([(0, 0)], "k int, p int")
    tbl.full_refresh(spark, old, t)
    inc = spark.createDataFrame([(i, i) for i in range(1, 5)], "k int, p int")
    with pytest.raises(SimulatedStop):
        append_rows(spark, inc, t, hooks=StopMidPublish(), label="run", publish_chunk=1)
    assert 1 < tbl.read(spark, t).count() < 5
    assert tbl.recover(spark, t) == ["run"] and tbl.recover(spark, t) == []
    assert rows(tbl.read(spark, t)) == [(i, i) for i in range(5)]


def test_only_failed_windows_run_again_and_failures_raise(spark):
    t = Target(scratch_path(spark, "t"), "day")
    src = spark.createDataFrame([(i, dt.datetime(2026, 1, i, 5)) for i in range(1, 6)], "k int, at timestamp")
    keep = lambda df: df.select("k", "day")
    broken = lambda df: keep(df).withColumn("k", F.when(F.col("k").isin(2, 4), F.raise_error(F.lit("made-up fault")).cast("int")).otherwise(F.col("k")))
    run = lambda source, change, **kw: mb.run_microbatch(spark, source, t, B, transform=change, model_name="m", as_of=dt.datetime(2026, 1, 5), **kw)
    with pytest.raises(mb.WindowError, match="2 of 5 windows"):
        run(src, broken, full_refresh=True)
    between = tbl.partition_folders(spark, t)["2026-01-03 00:00:00"]
    names = lambda: [f.name for f in tbl.Files(spark, t.root).list(between)]
    before = names()
    run(src, keep, only_failed=True)
    assert names() == before
    assert [r[0] for r in rows(tbl.read(spark, t))] == [1, 2, 3, 4, 5]


def test_microbatch_follows_a_schema_change(spark):
    t = Target(scratch_path(spark, "t"), "day")
    src = spark.createDataFrame([(1, 7, dt.datetime(2026, 1, 1))], "k int, extra int, at timestamp")
    run = lambda cols, **kw: mb.run_microbatch(spark, src, t, B, transform=lambda df: df.select(*cols, "day"), model_name="m", as_of=dt.datetime(2026, 1, 1), **kw)
    run(["k"], full_refresh=True)
    with pytest.raises(ValueError):
        run(["k", "extra"], windows=[dt.datetime(2026, 1, 1)])
    run(["k", "extra"], windows=[dt.datetime(2026, 1, 1)], on_schema_change="append_new_columns")
    assert tbl.read(spark, t).select("k", "extra").first() == (1, 7)


STRATEGIES = {
    "append": lambda s, inc, t, p: append_rows(s, inc, t, unique_key=["k"], on_schema_change=p),
    "merge": lambda s, inc, t, p: merge(s, inc, t, ["k"], on_schema_change=p),
    "delete_insert": lambda s, inc, t, p: delete_insert(s, inc, t, ["k"], on_schema_change=p),
    "delete_insert_partitions": lambda s, inc, t, p: delete_insert(s, inc, t, ["p"], on_schema_change=p),
    "replace_where": lambda s, inc, t, p: replace_where(s, inc, t, F.col("k") == 2, on_schema_change=p),
    "insert_overwrite": lambda s, inc, t, p: insert_overwrite(s, inc, t, on_schema_change=p),
}


@pytest.mark.parametrize("name", STRATEGIES)
def test_each_strategy_applies_each_schema_policy(spark, name):
    old = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "k int, p int, v string")
    # One column is new, one is missing and one has another type.
    inc = spark.createDataFrame([(2, 2, 9)], "k long, p int, w int")
    for policy in ("append_new_columns", "sync_all_columns"):
        t = Target(scratch_path(spark, "t"), "p")
        tbl.full_refresh(spark, old, t)
        STRATEGIES[name](spark, inc, t, policy)
        found = {r["k"]: r.asDict() for r in tbl.read(spark, t).collect()}
        assert tbl.read(spark, t).count() == 2
        kept = name in ("append", "merge")
        new = None if name == "append" else 9
        if policy == "append_new_columns":
            assert found == {1: {"k": 1, "p": 1, "v": "a", "w": None}, 2: {"k": 2, "p": 2, "v": "b" if kept else None, "w": new}}
        else:
            assert found == {1: {"k": 1, "p": 1, "w": None}, 2: {"k": 2, "p": 2, "w": new}}
            assert dict(tbl.read(spark, t).dtypes)["k"] == "bigint"
    t = Target(scratch_path(spark, "t"), "p")
    tbl.full_refresh(spark, old, t)
    with pytest.raises(ValueError):
        STRATEGIES[name](spark, inc, t, "fail")


def test_merge_honours_update_columns_for_newer_rows(spark):
    t = Target(scratch_path(spark, "t"))
    tbl.full_refresh(spark, spark.createDataFrame([(1, 5, "a", "x"), (2, 5, "a", "x")], "k int, n int, v string, w string"), t)
    inc = spark.createDataFrame([(1, 6, "b", "y"), (2, 4, "b", "y"), (3, 1, "c", "z")], "k int, n int, v string, w string")
    merge(spark, inc, t, ["k"], update_columns=["n", "v"], only_newer=["n"])
    assert rows(tbl.read(spark, t)) == [(1, 6, "b", "x"), (2, 5, "a", "x"), (3, 1, "c", "z")]


def test_long_and_malformed_quoted_fields(spark):
    tail = ",c,1.00,1,true,2026-01-01 00:00:00"
    lines = ['P1,"' + 'long, ""text"" ' * 10_000 + '"' + tail, 'P2,"a"",b' + tail, 'P3,"a""b' + tail, 'P4,"a"b' + tail]
    df = spark.createDataFrame([("landing/x/products_1.csv", i + 2, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    good, bad = seeds.load_seed(df, seeds.PRODUCTS)
    assert [(r["product_id"], len(r["product_name"])) for r in good.collect()] == [("P1", len('long, "text" ') * 10_000)]
    assert bad.count() == 3
