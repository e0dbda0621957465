"""File layout upkeep: compaction and column statistics.

Both work on a live maintained table without changing its rows.  File sizes
and names come from the store's listing (metadata only); compaction rewrites chosen
partitions through the same staged publish as every other write, so a stop
part-way loses or doubles nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from freshet.sources import table as tbl
from freshet.sources.files import Files, data_files, relative
from freshet.sources.table import NO_HOOKS, RunHooks, Target

MB = 1024 * 1024


def partition_files(spark: SparkSession, t: Target) -> dict[str, list]:
    """Data files of each live partition, keyed by partition value text."""
    fs = Files(spark, t.root)
    return {v: data_files(fs.list_files(p), p) for v, p in tbl.partition_folders(spark, t).items()}


def compact(spark: SparkSession, t: Target, choose: Callable[[str], bool], *, target_mb: int = 128,
            hooks: RunHooks = NO_HOOKS) -> dict[str, tuple[int, int]]:
    """Merge small files of the chosen partitions into files of about ``target_mb``.

    ``choose`` receives each partition's value as text.  Partitions already
    at or under their ideal file count are skipped.  Rows are spread over
    files by a hash of their content (deterministic, so a retried task
    writes the same rows) and sorted by the cluster columns.  Returns
    ``{partition: (files before, planned files)}`` for rewritten partitions.
    """
    part = tbl.stored_partition(spark, t)
    if not part:
        raise ValueError("compact works on partitioned tables")
    tbl.recover(spark, t, hooks)
    plan: dict[str, tuple[int, int]] = {}
    for value, files in partition_files(spark, t).items():
        if not choose(value) or len(files) <= 1:
            continue
        want = max(1, math.ceil(sum(f.size for f in files) / (target_mb * MB)))
        if want < len(files):
            plan[value] = (len(files), want)
    if not plan:
        return plan
    rows = tbl.read(spark, t).where(tbl.in_partitions(part, sorted(plan)))
    counts = F.create_map(*[x for v, (_, n) in plan.items() for x in (F.lit(v), F.lit(n))])
    spread = F.pmod(F.xxhash64(*rows.columns), counts[tbl.partition_text(part)])
    content = (
        rows.repartition(F.col(part), spread)
        .sortWithinPartitions(part, *t.cluster_by)
    )
    tbl.replace(spark, content, t, sorted(plan), hooks, laid_out=True, keeps_rows=True)
    return plan


#: 2**14 registers keep the standard error of a distinct count below 1 percent.
SKETCH_PRECISION = 14


def _summaries(rows: DataFrame, partition: Column) -> DataFrame:
    """One row per partition: its row count, and each column's nulls, distinct sketch, least and greatest value."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in rows.columns:
        col = F.col(f"`{c}`")
        plain = isinstance(rows.schema[c].dataType, (StringType, BinaryType))
        aggs += [
            F.count_if(col.isNull()).alias(f"nulls:{c}"),
            F.hll_sketch_agg(col if plain else col.cast("string"), SKETCH_PRECISION).alias(f"distinct:{c}"),
            F.min(col).alias(f"least:{c}"),
            F.max(col).alias(f"greatest:{c}"),
        ]
    return rows.groupBy(partition.alias("partition")).agg(*aggs)


def _merged(summaries: DataFrame, columns: list[str], *by: str) -> DataFrame:
    """Summaries of disjoint rows added up."""
    aggs = [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    for c in columns:
        aggs += [
            F.coalesce(F.sum(f"`nulls:{c}`"), F.lit(0)).alias(f"nulls:{c}"),
            F.hll_union_agg(f"`distinct:{c}`").alias(f"distinct:{c}"),
            F.min(f"`least:{c}`").alias(f"least:{c}"),
            F.max(f"`greatest:{c}`").alias(f"greatest:{c}"),
        ]
    return summaries.groupBy(*by).agg(*aggs)


def _report(summaries: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: row, null and distinct counts, least and greatest value as text."""
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"`nulls:{c}`").alias("null_count"),
                 F.hll_sketch_estimate(f"`distinct:{c}`").alias("distinct_count"),
                 F.col(f"`least:{c}`").cast("string").alias("min_value"), F.col(f"`greatest:{c}`").cast("string").alias("max_value"))
        for c in columns
    ])
    return _merged(summaries, columns).select(F.inline(per_column))


def statistics(spark: SparkSession, t: Target) -> Target:
    """The table of per-partition summaries.  It lies with the data it describes, so a full refresh starts without any."""
    return Target(f"{tbl.data_path(spark, t)}/_stats")


def _known_files(spark: SparkSession, t: Target) -> dict[str, set[str]]:
    """Files behind each partition's summary; none if the table's columns have changed since."""
    stats = statistics(spark, t)
    if not tbl.exists(spark, stats):
        return {}
    of = {f.name.split(":", 1)[1]: f.dataType for f in tbl.stored_schema(spark, stats) if f.name.startswith("least:")}
    if of != {f.name: f.dataType for f in tbl.stored_schema(spark, t)}:
        return {}
    return {r["partition"]: set(r["files"]) for r in tbl.read(spark, stats).select("partition", "files").collect()}


def unread_files(live: dict[str, set[str]], known: dict[str, set[str]]) -> tuple[list[str], list[str]]:
    """Files that the summaries lack, and the partitions to summarise anew because they lost files."""
    rewritten = sorted(p for p, files in known.items() if not files <= live.get(p, set()))
    old = {p: files for p, files in known.items() if p not in rewritten}
    return sorted(f for p, files in live.items() for f in files - old.get(p, set())), rewritten


def live_files(spark: SparkSession, t: Target) -> dict[str, set[str]]:
    """Data files of the table by partition value, as paths below its data folder; an unpartitioned table has one entry."""
    data = tbl.data_path(spark, t)
    found: dict[str, set[str]] = {}
    for f in data_files(Files(spark, data).list_files(data), data):
        path = relative(f.path, data)
        folder = path.rpartition("/")[0]
        found.setdefault(unquote(folder.split("=", 1)[1]) if folder else "", set()).add(path)
    return found


def analyze(spark: SparkSession, t: Target) -> DataFrame:
    """Bring the table's column statistics up to date and return them, one row per column.

    Every partition has a small summary that can be added to.  Only files
    written since the last call are read: after an append those of the
    increment, after a rewrite those of the rewritten partitions.  File names
    tell which they are, whatever kind of write made them.  Distinct counts
    are estimates; text compares by code point.
    """
    stats, part, schema = statistics(spark, t), tbl.stored_partition(spark, t), tbl.stored_schema(spark, t)
    live, known = live_files(spark, t), _known_files(spark, t)
    unread, rewritten = unread_files(live, known)
    if unread or rewritten or not tbl.exists(spark, stats):
        rows = tbl.read_parquet(spark, tbl.data_path(spark, t), schema, part, unread if known else None)
        summaries = _summaries(rows, tbl.partition_text(part) if part else F.lit(""))
        if known:
            before = tbl.read(spark, stats).where(~F.col("partition").isin(rewritten)).drop("files")
            summaries = _merged(before.unionByName(summaries), schema.names, "partition")
        files = spark.createDataFrame([(p, sorted(f)) for p, f in live.items()], "partition string, files array<string>")
        tbl.full_refresh(spark, files.join(summaries, "partition", "left").coalesce(1), stats)
    return _report(tbl.read(spark, stats), schema.names)
