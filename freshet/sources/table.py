"""Parquet tables kept up to date in place.

A ``Target`` is a folder with ``_table.json`` and the table's data in one of
two folders, ``a`` or ``b``.  The file names the data folder, the declared
schema (so reads never infer types and empty tables still have one) and the
partition column.  The data folder is plain Hive-style Parquet.

Parquet has no transactions, so writes are arranged to leave a readable table
wherever they stop:

* **A full refresh** writes the complete new table to the folder not in use,
  and then replaces ``_table.json`` in one step.  Readers find the whole old
  table or the whole new one, and those that began on the old one can finish.
  The old data stays until the next refresh writes there.
* **A write that replaces partitions** first stages their full new content
  beside the table (``<path>.staging/<run id>/data``) and then saves a
  manifest.  Only then are the staged partitions copied over the live ones
  with Spark's dynamic partition overwrite, and partitions left without rows
  cleared.
* **An append** is staged alike, and published by moving the staged files into
  place, which can be repeated without doubling rows.

A run stopped before its manifest exists leaves nothing visible.  One stopped
while publishing is finished by the next write to the table, which publishes
every leftover manifest first.  Readers may see a partially published run,
but never a partially written partition, and row-derived high-water marks
advance only as rows are published.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from freshet.sources.files import Files, data_files, relative

TABLE_FILE = "_table.json"
MANIFEST = "_manifest.json"
PUBLISHED = "_published.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Folders that hold the table's data in turn.
VERSIONS = ("a", "b")


@dataclass(frozen=True)
class Target:
    """Where a maintained table lives and how its files are laid out.

    ``partition_by`` names one column (every maintained table partitions on
    at most one); ``cluster_by`` orders rows inside each file so that Parquet
    statistics let readers skip row groups.  With ``in_order``, full refreshes
    bring their rows gathered by partition and cluster columns already (see
    ``kept_in_order``), so they are written without another shuffle.
    """

    path: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    in_order: bool = False

    @property
    def root(self) -> str:
        return self.path.rstrip("/")

    @property
    def staging(self) -> str:
        return self.root + ".staging"


class RunHooks:
    """Points in a write where callers may observe or interrupt it.

    The default does nothing.  Recovery drills override these to stop a run
    part-way and prove that the next run repairs the table.
    """

    def after_staging(self, target: Target, run_id: str) -> None:
        """Staged rows are written; the manifest is not yet saved."""

    def after_publish_chunk(self, target: Target, run_id: str, done: int, total: int) -> None:
        """``done`` of ``total`` partition groups of a run are published."""


NO_HOOKS = RunHooks()


# --------------------------------------------------------------------------
# metadata


def exists(spark: SparkSession, t: Target) -> bool:
    """True once the table has been created by a full refresh."""
    return Files(spark, t.root).exists(f"{t.root}/{TABLE_FILE}")


def describe(spark: SparkSession, t: Target) -> dict:
    return json.loads(Files(spark, t.root).read_text(f"{t.root}/{TABLE_FILE}"))


def stored_schema(spark: SparkSession, t: Target) -> StructType:
    return StructType.fromJson(describe(spark, t)["schema"])


def stored_partition(spark: SparkSession, t: Target) -> str | None:
    return describe(spark, t).get("partition_by")


def data_path(spark: SparkSession, t: Target) -> str:
    """The folder that holds the table's rows now."""
    return f"{t.root}/{describe(spark, t)['data']}"


def save_schema(spark: SparkSession, t: Target, schema: StructType, partition_by: str | None,
                marks: dict | None = None, version: dict | None = None) -> None:
    """Write the table's metadata; ``marks`` are tracked column maxima (see ``high_water_mark``).

    ``version`` names the data folder and the refresh that filled it; without
    it the table keeps its present one.
    """
    if version is None:
        version = {k: describe(spark, t)[k] for k in ("data", "refresh")}
    body = {"schema": schema.jsonValue(), "partition_by": partition_by, "marks": marks or {}, **version}
    Files(spark, t.root).write_text(f"{t.root}/{TABLE_FILE}", json.dumps(body))


def high_water_mark(spark: SparkSession, t: Target, col: str) -> str | None:
    """Largest value of ``col`` in the table, as exact text (None when empty).

    The first call scans the column and records the result in the table's
    metadata; appends then advance it from their own staged rows, so later
    runs read it without scanning the table.  Any write that can remove or
    change rows drops the recorded marks.
    """
    meta = describe(spark, t)
    marks = meta.get("marks", {})
    if col in marks:
        return marks[col]
    value = read(spark, t).agg(F.max(col).cast("string").alias("m")).first()["m"]
    save_schema(spark, t, StructType.fromJson(meta["schema"]), meta.get("partition_by"), {**marks, col: value})
    return value


def _advanced_marks(spark: SparkSession, marks: dict, staged: DataFrame) -> dict:
    """Tracked marks moved up to the maxima of newly appended rows."""
    if not marks:
        return {}
    aggs = [F.greatest(F.max(c), F.lit(v).cast(staged.schema[c].dataType)).cast("string").alias(c)
            if v is not None else F.max(c).cast("string").alias(c) for c, v in marks.items()]
    row = staged.agg(*aggs).first()
    return {c: row[c] for c in marks}


def read(spark: SparkSession, t: Target) -> DataFrame:
    """The table's rows with its declared column names, types and order."""
    meta = describe(spark, t)
    return read_parquet(spark, f"{t.root}/{meta['data']}", StructType.fromJson(meta["schema"]), meta.get("partition_by"))


def read_parquet(spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None,
                 files: list[str] | None = None) -> DataFrame:
    """Parquet rows in the given columns, with partition values as they were before writing.

    With ``files``, paths below ``path``, only those are read.
    """
    text = F.col(partition_by) if partition_by else None
    plain = F.when(text.rlike("^_+$"), F.expr(f"left(`{partition_by}`, length(`{partition_by}`) - 1)")).otherwise(text) if partition_by else None
    if files == []:
        return spark.createDataFrame([], schema)
    source = spark.read.schema(schema)
    found = source.parquet(path) if files is None else source.option("basePath", path).parquet(*[f"{path}/{f}" for f in files])
    return found.select(*[
        plain.alias(f.name) if f.name == partition_by and isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ])


# --------------------------------------------------------------------------
# layout


def laid_out(df: DataFrame, partition_by: str | None, cluster_by: tuple[str, ...], tasks: int | None = None) -> DataFrame:
    """Co-locate and order rows for writing.

    Partitioned tables are rebalanced on the partition column (adaptive
    execution splits a hot partition over several tasks instead of sending
    it to one) and sorted by partition then cluster columns, which also
    satisfies the writer's own ordering.  Writes of few rows to very many
    partitions can ask for a number of ``tasks``, which adaptive execution
    doesn't lower.  Unpartitioned clustered tables are range-partitioned so
    each file covers a contiguous key range.
    """
    if partition_by:
        spread = df.repartition(tasks, partition_by) if tasks else df.hint("rebalance", partition_by)
        return spread.sortWithinPartitions(partition_by, *cluster_by)
    if cluster_by:
        return df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    return df


def kept_in_order(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` in ranges of ``columns``, held on the executors' disks until it is unpersisted.

    Tables laid out by these columns can then all be filled from one shuffle.
    The rows are stored at once, so jobs that start together don't wait for
    each other's parts.
    """
    held = df.repartitionByRange(*columns).sortWithinPartitions(*columns).persist(StorageLevel.DISK_ONLY)
    held.count()
    return held


def lies_together(rows: DataFrame, column: str) -> bool:
    """Whether writing ``rows`` as they are dealt makes about as few files as gathering them by ``column`` first."""
    held = rows.select(F.spark_partition_id().alias("_task"), F.col(column).alias("_value")).distinct()
    found = held.agg(F.count(F.lit(1)).alias("files"), F.count_distinct("_task").alias("tasks"), F.count_distinct("_value").alias("values")).first()
    return found["files"] <= 2 * (found["tasks"] + found["values"])


def _write(df: DataFrame, partition_by: str | None, cluster_by: tuple[str, ...], mode: str, path: str,
           dynamic: bool = False, shuffle: bool = True, tasks: int | None = None) -> None:
    if partition_by and isinstance(df.schema[partition_by].dataType, StringType):
        df = df.withColumn(partition_by, _spelled(F.col(partition_by)))
    if shuffle:
        df = laid_out(df, partition_by, cluster_by, tasks)
    elif partition_by or cluster_by:
        df = df.sortWithinPartitions(*([partition_by] if partition_by else []), *cluster_by)
    w = df.write.format("parquet").mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w = w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    w.save(path)


def _spelled(text: Column) -> Column:
    """Partition text as folders spell it.

    Spark files an empty text with the nulls, so it is written as ``_``; text
    of nothing but ``_`` gets one more, and every value comes back as it was.
    """
    return F.when(text.rlike("^_*$"), F.concat(text, F.lit("_"))).otherwise(text)


def partition_text(col: str) -> Column:
    """A partition value as its folder name spells it."""
    return F.coalesce(_spelled(F.col(col).cast("string")), F.lit(NULL_PARTITION))


def in_partitions(col: str, values: list[str]) -> Column:
    """Rows whose partition value is one of ``values`` (folder spellings)."""
    if not values:
        return F.lit(False)
    return partition_text(col).isin(values)


def partition_values(df: DataFrame, col: str) -> list[str]:
    """Distinct partition values of ``df``; bounded by the partition count."""
    return sorted(r[0] for r in df.select(partition_text(col).alias("p")).distinct().collect())


# --------------------------------------------------------------------------
# runs


def new_run(spark: SparkSession, t: Target) -> tuple[str, str]:
    """The id and the new folder of a run beside the table."""
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    Files(spark, t.staging).claim(f"{t.staging}/{run_id}")
    return run_id, f"{t.staging}/{run_id}"


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back, cutting lineage.

    Used for increments that later steps read several times, so their
    selection runs once and survives the loss of executors.
    """
    df.write.mode("overwrite").parquet(path)
    return read_parquet(spark, path, df.schema)


def _leftovers(spark: SparkSession, t: Target) -> list[tuple[str, dict]]:
    """Staged runs that were to change the present data; a full refresh leaves older ones without effect."""
    fs = Files(spark, t.staging)
    found = []
    runs = [run for run in fs.list(t.staging) if run.is_dir]
    refresh = describe(spark, t)["refresh"] if runs and exists(spark, t) else None
    for run in sorted(runs, key=lambda f: f.name):
        run_dir = f"{t.staging}/{run.name}"
        if fs.exists(f"{run_dir}/{MANIFEST}") and not fs.exists(f"{run_dir}/{PUBLISHED}"):
            manifest = json.loads(fs.read_text(f"{run_dir}/{MANIFEST}"))
            if manifest["refresh"] == refresh:
                found.append((run_dir, manifest))
    return found


def recover(spark: SparkSession, t: Target, hooks: RunHooks = NO_HOOKS) -> list[str | None]:
    """Publish runs that were staged but not fully published; returns their labels."""
    runs = _leftovers(spark, t)
    for run_dir, manifest in runs:
        _publish(spark, t, run_dir, manifest, hooks)
    return [manifest.get("label") for _, manifest in runs]


def ready(spark: SparkSession, t: Target) -> bool:
    """Finish interrupted runs, then tell whether the table exists.

    Runs must ask this, not ``exists``, before they read any table state.
    """
    recover(spark, t)
    return exists(spark, t)


def _staged_partitions(fs: Files, data: str) -> list[str]:
    return sorted(unquote(d.name.split("=", 1)[1]) for d in fs.list(data) if d.is_dir and "=" in d.name)


def _stage(spark: SparkSession, t: Target, run_dir: str, run_id: str, content: DataFrame, kind: str,
           partition_by: str | None, affected: list[str], hooks: RunHooks,
           chunk: int | None = None, shuffle: bool = True, keeps_rows: bool = False,
           complete=None, label: str | None = None, tasks: int | None = None) -> dict:
    data = f"{run_dir}/data"
    _write(content, partition_by, t.cluster_by, "overwrite", data, shuffle=shuffle, tasks=tasks)
    fs = Files(spark, run_dir)
    if complete is not None:
        complete(data, _staged_partitions(fs, data) if partition_by else [])
    hooks.after_staging(t, run_id)
    staged = _staged_partitions(fs, data) if partition_by else []
    meta = describe(spark, t)
    marks = meta["marks"] if keeps_rows or kind == "append" else {}
    if kind == "append" and marks:
        marks = _advanced_marks(spark, marks, read_parquet(spark, data, content.schema, partition_by))
    manifest = {
        "run_id": run_id,
        "refresh": meta["refresh"],
        "label": label,
        "kind": kind,
        "schema": content.schema.jsonValue(),
        "partition_by": partition_by,
        "staged": sorted(staged),
        "emptied": sorted(set(affected) - set(staged)),
        "chunk": chunk,
        "marks": marks,
    }
    fs.write_text(f"{run_dir}/{MANIFEST}", json.dumps(manifest))
    return manifest


def _publish(spark: SparkSession, t: Target, run_dir: str, manifest: dict, hooks: RunHooks) -> None:
    fs = Files(spark, t.root)
    schema = StructType.fromJson(manifest["schema"])
    part = manifest["partition_by"]
    data, live = f"{run_dir}/data", data_path(spark, t)
    if manifest["kind"] == "append":
        moves = [(f.path, f"{live}/{relative(f.path, data)}") for f in data_files(fs.list_files(data), data)]
        for folder in {dst.rsplit("/", 1)[0] for _, dst in moves}:
            fs.mkdirs(folder)
        size = manifest.get("chunk") or max(1, len(moves))
        groups = [moves[i:i + size] for i in range(0, len(moves), size)]
        for i, group in enumerate(groups):
            fs.move_all(group)
            hooks.after_publish_chunk(t, manifest["run_id"], i + 1, len(groups))
    else:
        staged = read_parquet(spark, data, schema, part)
        values = manifest["staged"]
        size = manifest.get("chunk") or max(1, len(values))
        groups = [values[i:i + size] for i in range(0, len(values), size)] or [[]]
        for i, group in enumerate(groups):
            if group:
                rows = staged if len(groups) == 1 else staged.where(in_partitions(part, group))
                _write(rows, part, t.cluster_by, "overwrite", live, dynamic=True, shuffle=False)
            hooks.after_publish_chunk(t, manifest["run_id"], i + 1, len(groups))
        _clear_partitions(spark, live, part, schema, manifest["emptied"])
    save_schema(spark, t, schema, part, manifest.get("marks"))
    fs.write_text(f"{run_dir}/{PUBLISHED}", json.dumps({"published": True}))
    fs.remove_own(run_dir)


def _clear_partitions(spark: SparkSession, live: str, part: str, schema: StructType, values: list[str]) -> None:
    """Leave no rows in the given partitions of the data folder ``live``.

    Dynamic overwrite only replaces partitions that receive rows, so a
    partition whose last row moved away is overwritten here with an empty,
    schema-only file.
    """
    if not values:
        return
    wanted = set(values)
    data_schema = StructType([f for f in schema.fields if f.name != part])
    empty = spark.createDataFrame([], data_schema)
    for d in Files(spark, live).list(live):
        if d.is_dir and d.name.startswith(f"{part}=") and unquote(d.name.split("=", 1)[1]) in wanted:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{live}/{d.name}")


# --------------------------------------------------------------------------
# whole new versions


def _idle(spark: SparkSession, t: Target) -> str:
    """The data folder not in use."""
    return VERSIONS[1] if exists(spark, t) and describe(spark, t)["data"] == VERSIONS[0] else VERSIONS[0]


def start_version(spark: SparkSession, t: Target, schema: StructType) -> str:
    """An empty data folder for a new version of the table, which readers don't see before ``switch_to``."""
    path = f"{t.root}/{_idle(spark, t)}"
    fs = Files(spark, t.root)
    fs.claim(path)
    if fs.exists(path):
        _write(spark.createDataFrame([], schema), t.partition_by, (), "overwrite", path)
    fs.mkdirs(path)
    return path


def fill_version(rows: DataFrame, t: Target, path: str, tasks: int | None = None) -> None:
    """Write partitions of a version that isn't in use yet, replacing those it has."""
    shuffle = not (t.in_order and lies_together(rows, t.partition_by))
    _write(rows, t.partition_by, t.cluster_by, "overwrite", path, dynamic=True, shuffle=shuffle, tasks=tasks)


def switch_to(spark: SparkSession, t: Target, path: str, schema: StructType, partition_by: str | None) -> None:
    """Make a complete version the table that readers find."""
    version = {"data": path.rsplit("/", 1)[1], "refresh": uuid.uuid4().hex}
    save_schema(spark, t, schema, partition_by, version=version)


def full_refresh(spark: SparkSession, df: DataFrame, t: Target, hooks: RunHooks = NO_HOOKS) -> None:
    """Create or replace the whole table with ``df``, which may read the table."""
    rewrite(spark, df, t, t.partition_by, hooks, shuffle=not t.in_order)


def rewrite(spark: SparkSession, content: DataFrame, t: Target, partition_by: str | None,
            hooks: RunHooks = NO_HOOKS, shuffle: bool = True) -> None:
    """Replace the whole table and its partition column."""
    path = f"{t.root}/{_idle(spark, t)}"
    Files(spark, t.root).claim(path)
    _write(content, partition_by, t.cluster_by, "overwrite", path, shuffle=shuffle)
    hooks.after_staging(t, path)
    switch_to(spark, t, path, content.schema, partition_by)
    hooks.after_publish_chunk(t, path, 1, 1)


def create_empty(spark: SparkSession, t: Target, schema: StructType) -> None:
    """Create (or reset to) an empty table with ``schema``."""
    switch_to(spark, t, start_version(spark, t, schema), schema, t.partition_by)


def drop_old_version(spark: SparkSession, t: Target) -> None:
    """Leave no rows in the data folder not in use."""
    path = f"{t.root}/{_idle(spark, t)}"
    fs = Files(spark, t.root)
    if fs.exists(path) and not fs.remove_own(path):
        start_version(spark, t, stored_schema(spark, t))


# --------------------------------------------------------------------------
# writes


def append(spark: SparkSession, inc: DataFrame, t: Target, hooks: RunHooks = NO_HOOKS, *,
           label: str | None = None, chunk: int | None = None) -> None:
    """Add rows to an existing table through a staged, repeatable publish.

    ``recover`` returns the ``label`` of a run it had to finish, by which a
    rerun knows that its rows are in.  ``chunk`` files are moved at a time.
    """
    part = stored_partition(spark, t)
    run_id, run_dir = new_run(spark, t)
    manifest = _stage(spark, t, run_dir, run_id, inc, "append", part, [], hooks, chunk, label=label)
    _publish(spark, t, run_dir, manifest, hooks)


def replace(spark: SparkSession, content: DataFrame, t: Target, affected: list[str],
            hooks: RunHooks = NO_HOOKS, chunk: int | None = None, laid_out: bool = False,
            keeps_rows: bool = False, label: str | None = None, tasks: int | None = None) -> None:
    """Make ``content`` the full new contents of its own and the ``affected`` partitions.

    Affected partitions that get no rows are cleared; all other partitions
    keep their files.  An unpartitioned table is rewritten whole.
    ``keeps_rows`` declares that the same rows come back (compaction), so
    tracked marks stay valid.
    """
    part = stored_partition(spark, t)
    if not part:
        rewrite(spark, content, t, None, hooks)
        return
    run_id, run_dir = new_run(spark, t)
    manifest = _stage(spark, t, run_dir, run_id, content, "replace", part, affected, hooks, chunk,
                      shuffle=not laid_out, keeps_rows=keeps_rows, label=label, tasks=tasks)
    _publish(spark, t, run_dir, manifest, hooks)


def replace_by_partition_key(spark: SparkSession, inc: DataFrame, t: Target, hooks: RunHooks = NO_HOOKS,
                             chunk: int | None = None) -> None:
    """Delete+insert keyed on the partition column itself.

    Every old row of a partition that receives increment rows has a key in
    the increment, so those partitions are replaced whole by the increment,
    staged directly without reading the old rows.  The null partition is the
    exception: a null key never matches, so its old rows are staged again
    beside the new ones.
    """
    part = stored_partition(spark, t)
    run_id, run_dir = new_run(spark, t)

    def keep_null_keys(data: str, staged: list[str]) -> None:
        if NULL_PARTITION in staged:
            kept = read(spark, t).where(F.col(part).isNull())
            _write(kept, part, t.cluster_by, "append", data)

    manifest = _stage(spark, t, run_dir, run_id, inc, "replace", part, [], hooks, chunk, complete=keep_null_keys)
    _publish(spark, t, run_dir, manifest, hooks)


def partition_folders(spark: SparkSession, t: Target) -> dict[str, str]:
    """Live partition folders of the table, keyed by partition value text."""
    part, live = stored_partition(spark, t), data_path(spark, t)
    out = {}
    for d in Files(spark, live).list(live):
        if d.is_dir and part and d.name.startswith(f"{part}="):
            out[unquote(d.name.split("=", 1)[1])] = f"{live}/{d.name}"
    return out


# --------------------------------------------------------------------------
# leftovers


def stray_files(spark: SparkSession, t: Target) -> list[str]:
    """Files of the table's runs that belong neither to its present data nor to its metadata."""
    fs = Files(spark, t.root)
    return [f.path for folder in (t.staging, f"{t.root}/{_idle(spark, t)}") for f in fs.list_files(folder)]


def clean_up(spark: SparkSession, t: Target) -> list[str]:
    """Finish stopped runs, then remove what runs of this process left behind; returns the files that stay.

    Staged rows are removed only once they are published, or if their run
    stopped before it was complete.  Folders made by other processes may still
    be in use there, so they are left and their files returned, for an operator
    to judge.  A second clean-up changes nothing.
    """
    recover(spark, t)
    fs = Files(spark, t.root)
    for run in fs.list(t.staging):
        fs.remove_own(f"{t.staging}/{run.name}")
    fs.remove_own(f"{t.root}/{_idle(spark, t)}")
    return stray_files(spark, t)
