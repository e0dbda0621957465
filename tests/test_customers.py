"""Customer dimension merges, change sets and past states."""

import pytest
from pyspark.sql import functions as F

from freshet.operators.strategies import DuplicateKeyError, merge
from freshet.plans import customers as cu
from freshet.sources import table as tbl
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (cu.customer_upsert, cu.CUSTOMER_UPSERT_SQL),
    (cu.customer_upsert_exclude, cu.CUSTOMER_UPSERT_SQL),
    (cu.customer_upsert_buffered, cu.BUFFERED_CUSTOMER_UPSERT_SQL),
    (cu.customer_upsert_hashed, cu.HASHED_CUSTOMER_UPSERT_SQL),
    (cu.customer_state_as_of, cu.CUSTOMER_STATE_SQL),
    (cu.customer_changes, cu.CUSTOMER_CHANGES_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_changes_replay_to_after_state(spark, small):
    ch = cu.customer_changes(spark, small)
    kinds = {r[0] for r in ch.select("change_type").distinct().collect()}
    assert kinds <= {"insert", "update", "delete"}
    after = cu.customer_upsert(spark, small).where(F.col("customer_id").isNotNull())
    # Rebuild "after" from the first-run state plus the change set.
    t = cu.dimension_target(spark, "replay")
    feed = cu.load(spark, small, "customer_feed")
    cu.upsert_run(spark, feed, t, cu.FIRST_RUN, full=True)
    before = tbl.read(spark, t).where(F.col("customer_id").isNotNull())
    kept = before.join(ch.select("customer_id"), "customer_id", "left_anti")
    rebuilt = kept.unionByName(ch.where("change_type != 'delete'").drop("change_type"))
    assert rebuilt.exceptAll(after).count() == 0 and after.exceptAll(rebuilt).count() == 0


def test_moved_customers_leave_old_partition(spark, small):
    df = cu.customer_upsert(spark, small)
    assert df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().where("count > 1").count() == 0


def test_exclude_and_update_lists_are_exclusive(spark, small):
    t = cu.dimension_target(spark, "both_lists")
    inc = spark.createDataFrame([("U1", "a")], "customer_id string, customer_name string")
    with pytest.raises(ValueError):
        merge(spark, inc, t, ["customer_id"], update_columns=["customer_name"], exclude_columns=["x"])


def test_repeated_keys_need_an_ordering(spark, small):
    t = cu.prepare(spark, "dups", "country")
    rows = spark.createDataFrame([("U1", "A", "X"), ("U2", "B", "Y")], "customer_id string, customer_name string, country string")
    merge(spark, rows, t, ["customer_id"])
    dup = spark.createDataFrame([("U1", "C", "X"), ("U1", "D", "Z")], "customer_id string, customer_name string, country string")
    with pytest.raises(DuplicateKeyError):
        merge(spark, dup, t, ["customer_id"])
    merge(spark, dup, t, ["customer_id"], order_by=["customer_name"])
    got = sorted(map(tuple, tbl.read(spark, t).collect()))
    assert got == [("U1", "D", "Z"), ("U2", "B", "Y")]
    assert "X" not in tbl.partition_values(tbl.read(spark, t), "country")


def test_null_keys_never_match_unless_null_safe(spark, small):
    t = cu.prepare(spark, "nullkeys", "country")
    schema = "customer_id string, customer_name string, country string"
    merge(spark, spark.createDataFrame([(None, "A", "X")], schema), t, ["customer_id"])
    merge(spark, spark.createDataFrame([(None, "B", "X")], schema), t, ["customer_id"])
    assert tbl.read(spark, t).count() == 2
    merge(spark, spark.createDataFrame([(None, "C", "X")], schema), t, ["customer_id"], null_safe=True,
          order_by=["customer_name"])
    assert sorted(r[0] for r in tbl.read(spark, t).select("customer_name").collect()) == ["C", "C"]


def test_update_to_null_overwrites(spark, small):
    t = cu.prepare(spark, "tonull", None)
    schema = "customer_id string, email string"
    merge(spark, spark.createDataFrame([("U1", "a@x")], schema), t, ["customer_id"])
    merge(spark, spark.createDataFrame([("U1", None)], schema), t, ["customer_id"])
    assert tbl.read(spark, t).collect()[0]["email"] is None


def test_merge_rewrites_only_affected_partitions(spark, small):
    from freshet.sources.files import Files, data_files
    t = cu.dimension_target(spark, "merge_files")
    feed = cu.load(spark, small, "customer_feed")
    cu.upsert_run(spark, feed, t, cu.FIRST_RUN, full=True)
    fs = Files(spark, t.root)
    listing = lambda: {v: sorted(f.path for f in data_files(fs.list_files(p), p))
                       for v, p in tbl.partition_folders(spark, t).items()}
    before = listing()
    mark = tbl.high_water_mark(spark, t, "updated_at")
    new = cu.customer_versions(feed).where(F.col("customer_id").isNotNull()) \
        .where(F.col("updated_at") > F.lit(mark).cast("timestamp"))
    moved_from = tbl.read(spark, t).join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    touched = set(tbl.partition_values(moved_from.select("country").unionByName(new.select("country")), "country"))
    cu.upsert_run(spark, feed, t, cu.SECOND_RUN)
    after = listing()
    for v, files in before.items():
        if v not in touched:
            assert after.get(v) == files, v


def test_hashed_merge_on_empty_dimension_starts_from_epoch(spark, small):
    t = cu.dimension_target(spark, "empty_hashed", hashed=True)
    feed = cu.load(spark, small, "customer_feed")
    first = cu.with_key(cu.latest_versions(cu.customer_versions(feed)).withColumn(
        "last_processed_at", cu.stamp(cu.FIRST_RUN)))
    tbl.create_empty(spark, t, first.schema)
    cu.upsert_run(spark, feed, t, cu.SECOND_RUN, hashed=True)
    want = cu.latest_versions(cu.customer_versions(feed)).where("customer_id IS NOT NULL").count()
    assert tbl.read(spark, t).count() == want
