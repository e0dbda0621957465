"""Write strategies against brute-force models, on generated small tables.

Rows are made up for the test: a string key that may be null or repeated,
a partition value among 'x', 'y', '007' and null, and an integer payload.
"""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshet.operators.strategies import append_rows, delete_insert, insert_overwrite, merge, replace_where
from freshet.plans.common import prepare
from freshet.sources import table as tbl

SCHEMA = "k string, p string, v int"
row = st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", "007", None]),
                st.integers(0, 9))
table_rows = st.lists(row, max_size=6)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _target(spark, name, rows):
    t = prepare(spark, name, "p")
    tbl.full_refresh(spark, spark.createDataFrame(rows, SCHEMA), t)
    return t


def _bag(spark, t):
    return Counter(tuple(r) for r in tbl.read(spark, t).collect())


def _unique_by_key(rows):
    """Latest per non-null key by (v, p), nulls least; null-key rows kept once each."""
    best = {}
    for r in rows:
        if r[0] is None:
            continue
        cur = best.get(r[0])
        rank = lambda x: ((x[2] is not None, x[2]), (x[1] is not None, x[1] or ""))
        if cur is None or rank(r) > rank(cur):
            best[r[0]] = r
    return list(best.values()) + list(dict.fromkeys(r for r in rows if r[0] is None))


@SETTINGS
@given(old=table_rows, new=table_rows)
def test_merge_matches_model_and_is_idempotent(spark, old, new):
    old = _unique_by_key(old)
    t = _target(spark, "prop_merge", old)
    inc = spark.createDataFrame(new, SCHEMA)
    merge(spark, inc, t, ["k"], order_by=["v", "p"])
    picked = _unique_by_key(new)
    hit = {r[0] for r in picked if r[0] is not None}
    want = Counter([r for r in old if r[0] is None or r[0] not in hit] + picked)
    assert _bag(spark, t) == want
    once = _bag(spark, t)
    merge(spark, inc.where(F.col("k").isNotNull()), t, ["k"], order_by=["v", "p"])
    assert _bag(spark, t) == once


@SETTINGS
@given(old=table_rows, new=table_rows)
def test_delete_insert_matches_model(spark, old, new):
    t = _target(spark, "prop_delete_insert", old)
    delete_insert(spark, spark.createDataFrame(new, SCHEMA), t, ["k"])
    keys = {r[0] for r in new if r[0] is not None}
    want = Counter([r for r in old if r[0] is None or r[0] not in keys] + new)
    assert _bag(spark, t) == want


@SETTINGS
@given(old=table_rows, new=table_rows)
def test_insert_overwrite_matches_model_and_is_idempotent(spark, old, new):
    t = _target(spark, "prop_overwrite", old)
    inc = spark.createDataFrame(new, SCHEMA)
    insert_overwrite(spark, inc, t)
    parts = {r[1] for r in new}
    want = Counter([r for r in old if r[1] not in parts] + new)
    assert _bag(spark, t) == want
    insert_overwrite(spark, inc, t)
    assert _bag(spark, t) == want


@SETTINGS
@given(old=table_rows, new=table_rows)
def test_replace_where_matches_model(spark, old, new):
    t = _target(spark, "prop_replace_where", old)
    inside = F.col("p").isin("x", "007")
    fresh = [r for r in new if r[1] in ("x", "007")]
    replace_where(spark, spark.createDataFrame(fresh, SCHEMA), t, inside)
    want = Counter([r for r in old if r[1] not in ("x", "007")] + fresh)
    assert _bag(spark, t) == want


keyed_rows = st.lists(row.filter(lambda r: r[0] is not None), max_size=6)


@SETTINGS
@given(old=keyed_rows, new=keyed_rows)
def test_unique_append_adds_only_unseen_keys(spark, old, new):
    old = _unique_by_key(old)
    t = _target(spark, "prop_unique_append", old)
    inc = spark.createDataFrame(new, SCHEMA)
    append_rows(spark, inc, t, unique_key=["k"], keep_first_by=["v"])
    got = _bag(spark, t)
    seen = {r[0] for r in old}
    added = got - Counter(old)
    assert {r[0] for r in added} == {r[0] for r in new} - seen
    assert all(c == 1 for r, c in added.items())
    append_rows(spark, inc, t, unique_key=["k"], keep_first_by=["v"])
    assert _bag(spark, t) == got


def test_partition_values_keep_their_text(spark):
    t = _target(spark, "leading_zero", [("a", "007", 1)])
    assert tbl.read(spark, t).collect()[0]["p"] == "007"


@SETTINGS
@given(old=table_rows, new=table_rows)
def test_delete_insert_on_partition_key_matches_model(spark, old, new):
    t = _target(spark, "prop_delete_insert_part", old)
    delete_insert(spark, spark.createDataFrame(new, SCHEMA), t, ["p"])
    keys = {r[1] for r in new if r[1] is not None}
    want = Counter([r for r in old if r[1] is None or r[1] not in keys] + new)
    assert _bag(spark, t) == want
