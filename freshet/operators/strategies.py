"""The five ways to apply an increment to a maintained table.

Every strategy creates the table with a full refresh when it does not exist
yet, checks the increment's schema against the table's, and otherwise
rewrites only what it must:

========================  ===============================================
``append_rows``           insert every row, or only unseen keys
``merge``                 type-1 upsert: replace matched rows, insert new
``delete_insert``         drop rows whose key is in the increment, insert
``replace_where``         drop rows matching a predicate, insert
``insert_overwrite``      replace the partitions present in the increment
========================  ===============================================

Two more keep tables in step with deletions: ``apply_changes`` merges new and
deleted rows and publishes what changed, and ``erase`` removes rows for good.

Matching never shuffles the whole table.  The increment is written once to
the staging area, so the planner knows its size: when its keys fit under
``spark.sql.autoBroadcastJoinThreshold`` they are broadcast and the table is
only scanned (semi/anti joins on the key, with partition pruning to the
affected partitions).  Larger increments fall back to sort-merge joins,
which adaptive execution re-plans at runtime and splits on skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshet.operators import schema as sch
from freshet.operators.history import changes
from freshet.operators.select import earliest_per_key, latest_per_key
from freshet.sources import table as tbl
from freshet.sources.files import Files
from freshet.sources.table import NO_HOOKS, RunHooks, Target

class DuplicateKeyError(ValueError):
    """An increment holds a key more than once and no ordering picks one row."""


def _key_condition(left: DataFrame, right: DataFrame, key: list[str], null_safe: bool) -> Column:
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in key]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _prepare(spark: SparkSession, inc: DataFrame, t: Target, on_schema_change: str) -> tuple[DataFrame, bool]:
    """Publish leftovers, then conform the increment.

    Returns the increment and whether the table already existed.
    """
    if on_schema_change not in sch.POLICIES:
        raise ValueError(f"unknown schema policy {on_schema_change!r}")
    tbl.recover(spark, t)
    if not tbl.exists(spark, t):
        return inc, False
    stored = tbl.stored_schema(spark, t)
    return sch.conform(inc, follow_schema(spark, t, stored, inc.schema, on_schema_change)), True


def follow_schema(spark: SparkSession, t: Target, stored: StructType, new: StructType, policy: str) -> StructType:
    """Bring an existing table in line with an increment's schema by ``policy``; returns the table's schema.

    New columns only change the table's metadata.  Dropped and retyped ones
    rewrite its rows, so that no old value can come back under a reused name.
    Old rows hold null in new columns.
    """
    if policy == "fail":
        sch.check_unchanged(stored, new)
        return stored
    part = tbl.stored_partition(spark, t)
    schema = sch.widened(stored, new) if policy == "append_new_columns" else sch.synced(stored, new)
    if any(c.change in ("dropped", "retyped") for c in sch.schema_diff(stored, schema)):
        kept = part if part and part.lower() in {f.name.lower() for f in schema.fields} else None
        tbl.rewrite(spark, sch.conform(tbl.read(spark, t), schema), t, kept)
    elif schema != stored:
        tbl.save_schema(spark, t, schema, part, tbl.describe(spark, t).get("marks"))
    return schema


def _all_present(key: list[str]) -> Column:
    out = F.col(key[0]).isNotNull()
    for k in key[1:]:
        out = out & F.col(k).isNotNull()
    return out


class _Increment:
    """An increment written once to the staging area and read back.

    The strategies read it several times (keys, partitions, content); writing
    it once keeps the selection from running repeatedly and survives the loss
    of executors.  The folder is removed when the run completes.
    """

    def __init__(self, spark: SparkSession, inc: DataFrame, t: Target):
        self._spark = spark
        self.path = tbl.new_run(spark, t)[1]
        self.df = tbl.materialize(spark, inc, self.path)

    def done(self) -> None:
        Files(self._spark, self.path).remove_own(self.path)


# --------------------------------------------------------------------------
# append


def append_rows(spark: SparkSession, inc: DataFrame, t: Target, *, unique_key: list[str] | None = None,
                keep_first_by: list[str] | None = None, deduplicated: bool = False,
                on_schema_change: str = "fail", hooks: RunHooks = NO_HOOKS, label: str | None = None,
                publish_chunk: int | None = None) -> None:
    """Append the increment as it is, or only rows with unseen keys.

    With ``unique_key`` the increment keeps one row per key (the least by
    ``keep_first_by``, unless the caller already ``deduplicated`` it) and
    drops keys the table already holds, so overlapping selections and source
    retries add nothing twice.
    """
    inc, existed = _prepare(spark, inc, t, on_schema_change)
    if unique_key and not deduplicated:
        inc = earliest_per_key(inc, unique_key, keep_first_by or [])
    if not existed:
        tbl.full_refresh(spark, inc, t)
        return
    if not unique_key:
        tbl.append(spark, inc, t, hooks, label=label, chunk=publish_chunk)
        return
    staged = _Increment(spark, inc, t)
    inc = staged.df
    keys = inc.select(*unique_key)
    old = tbl.read(spark, t).select(*unique_key)
    seen = old.join(keys, unique_key, "left_semi")
    tbl.append(spark, inc.join(seen, unique_key, "left_anti"), t, hooks, label=label, chunk=publish_chunk)
    staged.done()


# --------------------------------------------------------------------------
# merge


def merge(spark: SparkSession, inc: DataFrame, t: Target, key: list[str], *,
          update_columns: list[str] | None = None, exclude_columns: list[str] | None = None,
          order_by: list[str] | None = None, null_safe: bool = False,
          only_newer: list[str] | None = None, on_schema_change: str = "fail",
          hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> None:
    """Type-1 upsert on ``key``.

    Matched rows take ``update_columns`` from the increment (all columns when
    neither list is given, all but ``exclude_columns`` for the complement
    form); unmatched rows are inserted; nothing is deleted.  A null key never
    matches unless ``null_safe``.  Repeated keys in the increment raise unless
    ``order_by`` picks the latest row.  With ``only_newer`` a matched row is
    replaced only when the increment's row is greater by those columns, so
    late-arriving old versions never win.  A row whose partition column
    changes moves: its old partition is rewritten without it.  Matched rows
    keep their values in columns that the increment lacks.
    """
    if update_columns is not None and exclude_columns is not None:
        raise ValueError("give either update_columns or exclude_columns, not both")
    given = {c.lower() for c in inc.columns}
    inc, existed = _prepare(spark, inc, t, on_schema_change)
    if order_by and null_safe:
        inc = latest_per_key(inc, key, order_by)
    elif order_by:
        present = _all_present(key)
        inc = latest_per_key(inc.where(present), key, order_by).unionByName(inc.where(~present))
    else:
        dup = inc if null_safe else inc.where(_all_present(key))
        if dup.groupBy(*key).count().where("count > 1").limit(1).count():
            raise DuplicateKeyError(f"increment repeats a value of {key}; pass order_by to pick one")
    if not existed:
        tbl.full_refresh(spark, inc, t)
        return
    columns = inc.columns
    if exclude_columns is not None:
        skip = {c.lower() for c in exclude_columns}
        update_columns = [c for c in columns if c.lower() not in skip and c not in key]
    updates = {c for c in (columns if update_columns is None else update_columns) if c.lower() in given}

    staged = _Increment(spark, inc, t)
    inc = staged.df
    side = inc.select(*key).distinct()
    old = tbl.read(spark, t)
    part = tbl.stored_partition(spark, t)

    affected: list[str] = []
    if part:
        touched = inc.select(part)
        if part not in key:  # else a match lies in the partition of its increment row
            hit = old.join(side, _key_condition(old, side, key, null_safe), "left_semi")
            touched = touched.unionByName(hit.select(part))
        affected = tbl.partition_values(touched, part)
        old = old.where(tbl.in_partitions(part, affected))

    untouched = old.join(side, _key_condition(old, side, key, null_safe), "left_anti")
    matched = old.join(side, _key_condition(old, side, key, null_safe), "left_semi")
    prior = matched.select(*[F.col(c).alias(f"_o_{c}") for c in columns], F.lit(True).alias("_o_hit"))
    cond = None
    for k in key:
        c = inc[k].eqNullSafe(prior[f"_o_{k}"]) if null_safe else inc[k] == prior[f"_o_{k}"]
        cond = c if cond is None else cond & c
    joined = inc.join(prior, cond, "left")
    hit = F.col("_o_hit").isNotNull()
    take_new = F.lit(True)
    if only_newer:
        newer = F.struct(*[inc[c] for c in only_newer]) > F.struct(*[F.col(f"_o_{c}") for c in only_newer])
        take_new = newer
    merged = joined.select(*[
        F.when(~hit | (take_new if c in updates else F.lit(False)), inc[c]).otherwise(F.col(f"_o_{c}")).alias(c)
        for c in columns
    ])
    content = untouched.unionByName(merged)
    tbl.replace(spark, content, t, affected, hooks, publish_chunk)
    staged.done()


# --------------------------------------------------------------------------
# deletions


def apply_changes(spark: SparkSession, inc: DataFrame, gone: DataFrame, t: Target, key: list[str], *,
                  changes_to: str, label: str | None = None, on_schema_change: str = "fail",
                  hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> DataFrame:
    """Upsert the rows of ``inc``, delete the keys of ``gone``, and publish the change set.

    ``inc`` has one full row per key; a key in both is upserted.  Rows whose
    key has a null are left out.  The change set (see ``history.changes``)
    comes from the touched keys alone.  It is written to ``changes_to``, which
    should be new for each run, and returned.  Rows that come back unchanged are
    not in it, and only partitions that hold or receive changed rows are
    rewritten.

    A run that was stopped while publishing is finished by the next one.  If
    that has the same ``label``, it returns the change set of the stopped run.
    """
    if label is not None and label in tbl.recover(spark, t):
        return spark.read.parquet(changes_to)
    inc, existed = _prepare(spark, inc.where(_all_present(key)), t, on_schema_change)
    if not existed:
        tbl.full_refresh(spark, inc, t)
        rows = tbl.read(spark, t)
        return tbl.materialize(spark, rows.select(F.lit("insert").alias("change_type"), *rows.columns), changes_to)
    staged = _Increment(spark, inc, t)
    touched = staged.df.select(*key).unionByName(gone.select(*key).where(_all_present(key))).distinct()
    old = tbl.read(spark, t)
    delta = tbl.materialize(spark, changes(old.join(touched, key, "left_semi"), staged.df, key), changes_to)
    part = tbl.stored_partition(spark, t)
    affected: list[str] = []
    if part:
        left = old if part in key else old.join(delta.select(*key), key, "left_semi")
        left = delta.select(part) if part in key else left.select(part).unionByName(delta.select(part))
        affected = tbl.partition_values(left, part)
        old = old.where(tbl.in_partitions(part, affected))
    if affected or not (part or delta.isEmpty()):
        new = delta.where("change_type <> 'delete'").select(*inc.columns)
        content = old.join(delta.select(*key), key, "left_anti").unionByName(new)
        tbl.replace(spark, content, t, affected, hooks, publish_chunk, label=label)
    staged.done()
    return delta


def erase(spark: SparkSession, t: Target, doomed: DataFrame, match: Callable[[DataFrame, DataFrame], Column], *,
          hooks: RunHooks = NO_HOOKS) -> list[str]:
    """Remove every row that matches a row of ``doomed`` from all files of the table; returns the partitions rewritten.

    ``match(rows, doomed)`` is the join condition and should hold an equality.
    The files with such rows are found first, and only their partitions are
    rewritten; the others keep their files.  No copy of an erased row stays
    behind: staged runs are finished, and an older version of the table that was
    kept for its readers is emptied.  A second erasure changes nothing.
    """
    tbl.recover(spark, t, hooks)
    part = tbl.stored_partition(spark, t)
    rows = tbl.read(spark, t)
    hit = rows.join(doomed, match(rows, doomed), "left_semi")
    affected = tbl.partition_values(hit, part) if part else []
    if affected or not (part or hit.isEmpty()):
        old = rows.where(tbl.in_partitions(part, affected)) if part else rows
        tbl.replace(spark, old.join(doomed, match(old, doomed), "left_anti"), t, affected, hooks)
    tbl.drop_old_version(spark, t)
    return affected


# --------------------------------------------------------------------------
# delete + insert, replace where, insert overwrite


def delete_insert(spark: SparkSession, inc: DataFrame, t: Target, key: list[str], *,
                  on_schema_change: str = "fail", hooks: RunHooks = NO_HOOKS,
                  publish_chunk: int | None = None) -> None:
    """Delete rows whose ``key`` equals an increment key, then insert.

    Equality is ordinary: a null in any key part never matches, so such rows
    stay.  Keys need not be unique, so this also replaces whole groups.  Only
    partitions holding increment rows or matched rows are rewritten; when
    the key is the partition column those partitions are replaced whole by
    the increment without reading their old rows.
    """
    inc, existed = _prepare(spark, inc, t, on_schema_change)
    if not existed:
        tbl.full_refresh(spark, inc, t)
        return
    if list(key) == [tbl.stored_partition(spark, t)]:
        tbl.replace_by_partition_key(spark, inc, t, hooks, publish_chunk)
        return
    staged = _Increment(spark, inc, t)
    inc = staged.df
    side = inc.select(*key).where(_all_present(key)).distinct()
    old = tbl.read(spark, t)
    part = tbl.stored_partition(spark, t)
    affected: list[str] = []
    if part:
        touched = inc.select(part)
        if part not in key:
            touched = touched.unionByName(old.join(side, key, "left_semi").select(part))
        affected = tbl.partition_values(touched, part)
        old = old.where(tbl.in_partitions(part, affected))
    content = old.join(side, key, "left_anti").unionByName(inc)
    tbl.replace(spark, content, t, affected, hooks, publish_chunk)
    staged.done()


def replace_where(spark: SparkSession, inc: DataFrame, t: Target, predicate: Column, *,
                  on_schema_change: str = "fail", hooks: RunHooks = NO_HOOKS) -> None:
    """Delete every row matching ``predicate``, then insert the increment.

    Unlike ``delete_insert`` this also clears groups missing from the new
    result.  Increment rows outside the predicate are rejected.
    """
    inside = F.coalesce(predicate, F.lit(False))
    inc, existed = _prepare(spark, inc, t, on_schema_change)
    if not existed:
        tbl.full_refresh(spark, inc, t)
        return
    staged = _Increment(spark, inc, t)
    inc = staged.df
    if inc.where(~inside).limit(1).count():
        raise ValueError("increment has rows outside the replace predicate")
    old = tbl.read(spark, t)
    part = tbl.stored_partition(spark, t)
    affected: list[str] = []
    if part:
        affected = tbl.partition_values(old.where(inside).select(part).unionByName(inc.select(part)), part)
        old = old.where(tbl.in_partitions(part, affected))
    content = old.where(~inside).unionByName(inc)
    tbl.replace(spark, content, t, affected, hooks)
    staged.done()


def insert_overwrite(spark: SparkSession, inc: DataFrame, t: Target, *, on_schema_change: str = "fail",
                     hooks: RunHooks = NO_HOOKS, publish_chunk: int | None = None) -> None:
    """Replace exactly the partitions present in the increment."""
    if not t.partition_by:
        raise ValueError("insert_overwrite needs a partitioned target")
    inc, existed = _prepare(spark, inc, t, on_schema_change)
    if not existed:
        tbl.full_refresh(spark, inc, t)
        return
    if not tbl.stored_partition(spark, t):
        raise ValueError(f"refusing to overwrite partitions of unpartitioned table {t.root}")
    tbl.replace(spark, inc, t, [], hooks, publish_chunk)


def full_refresh(spark: SparkSession, df: DataFrame, t: Target, hooks: RunHooks = NO_HOOKS) -> None:
    """Create or replace the whole table, whatever it held before."""
    tbl.full_refresh(spark, df, t, hooks)
