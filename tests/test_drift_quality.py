"""Schema drift policies and raw data checks."""

import pytest

from freshet.operators.schema import SchemaChangeError, schema_diff
from freshet.operators.strategies import append_rows
from freshet.plans import drift, quality
from freshet.sources import table as tbl
from freshet.sources.files import Files, data_files
from oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (drift.schema_diff_report, drift.SCHEMA_DIFF_SQL),
    (drift.schema_drift_fail, drift.DRIFT_REJECTED_SQL),
    (drift.schema_drift_append_columns, drift.DRIFT_APPENDED_COLUMNS_SQL),
    (drift.schema_drift_sync_columns, drift.DRIFT_SYNCED_COLUMNS_SQL),
    (quality.raw_unique_report, quality.RAW_UNIQUE_SQL),
    (quality.raw_not_null_report, quality.RAW_NOT_NULL_SQL),
])
def test_matches_stated_result(spark, small, job, sql):
    assert_matches(job(spark, small), small, sql)


def test_diff_report(spark, small):
    got = {r["column_name"]: (r["change"], r["target_type"], r["increment_type"])
           for r in drift.schema_diff_report(spark, small).collect()}
    assert got == {
        "event_date": ("dropped", "date", None),
        "amount": ("retyped", "decimal(10,2)", "double"),
        "user_id": ("case_changed", "string", "string"),
        "session_id": ("added", None, "string"),
        "context": ("added", None, "string"),
        "ingested_at": ("added", None, "timestamp"),
    }


def test_fail_policy_names_columns_and_changes_no_file(spark, small):
    t = drift._rebuilt_log(spark, small, "fail_files")
    fs = Files(spark, t.root)
    before = sorted((f.path, f.size) for f in data_files(fs.list_files(t.root), t.root))
    with pytest.raises(SchemaChangeError) as err:
        append_rows(spark, drift.drifted_increment(spark, small), t)
    for col in ("amount", "event_date", "session_id", "context", "ingested_at"):
        assert col in str(err.value)
    assert sorted((f.path, f.size) for f in data_files(fs.list_files(t.root), t.root)) == before


def test_new_columns_survive_reread(spark, small):
    t = drift._rebuilt_log(spark, small, "reread")
    append_rows(spark, drift.drifted_increment(spark, small), t, on_schema_change="append_new_columns")
    t2 = tbl.Target(t.path)
    assert "session_id" in tbl.read(spark, t2).columns
    assert tbl.read(spark, t2).where("session_id IS NOT NULL").count() > 0


def test_sync_drops_column_after_reread(spark, small):
    t = drift._rebuilt_log(spark, small, "sync_reread")
    append_rows(spark, drift.drifted_increment(spark, small), t, on_schema_change="sync_all_columns")
    cols = [c.lower() for c in tbl.read(spark, tbl.Target(t.path)).columns]
    assert "event_date" not in cols and cols.count("user_id") == 1
    assert tbl.stored_partition(spark, t) is None


def test_case_only_difference_is_not_a_change(spark):
    from pyspark.sql.types import StringType, StructField, StructType
    a = StructType([StructField("User_ID", StringType())])
    b = StructType([StructField("user_id", StringType())])
    assert [c.change for c in schema_diff(a, b)] == ["case_changed"]
