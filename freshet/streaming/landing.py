"""Structured Streaming into maintained tables.

A stream of arriving files is first **landed**: a streaming query copies
every arriving row, unchanged plus derived columns and the micro-batch time
``_landed_at``, into a bronze Parquet table through Spark's file sink.  The
sink's commit log and the query checkpoint make landing exactly-once: a
restarted query resumes after the last committed batch, and a replayed
batch is recognised by the sink and written nothing twice.

A stream-fed table is then **applied** from the landed rows newer than the
table's progress mark, with an idempotent write (deduplicating append,
merge that only lets newer versions win, or recomputing every date the new
rows touch).  The mark is saved only after the write is published, so a
stop between the two repeats an idempotent write instead of losing rows.

Landing runs with ``trigger(availableNow=True)``: each call processes what
has arrived and stops, which suits scheduled runs; a long-running query
with a processing-time trigger lands the same way.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from freshet.sources.files import Files
from freshet.sources.table import Target

LANDED_AT = "_landed_at"
PROGRESS_FILE = "_progress.json"


@dataclass(frozen=True)
class Landing:
    """A bronze table fed by a streaming query, and that query's checkpoint."""

    path: str
    checkpoint: str
    partition_by: str | None = None


def _derived(spark: SparkSession, schema: StructType, derive: Callable[[DataFrame], DataFrame] | None) -> StructType:
    df = spark.createDataFrame([], schema)
    if derive:
        df = derive(df)
    return df.withColumn(LANDED_AT, F.lit(None).cast(TimestampType())).schema


def _arrivals(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    """Arriving files as a stream; each batch takes ``max_files``, or all there are."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_dir)


def _stamp(spark: SparkSession, landing: Landing, schema: StructType,
           derive: Callable[[DataFrame], DataFrame] | None) -> Column:
    """The micro-batch time, but later than all that has landed: a clock set back must not hide rows."""
    last = read_landed(spark, landing, schema, derive).agg(F.max(F.unix_micros(LANDED_AT))).first()[0]
    return F.current_timestamp() if last is None else F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(last + 1)))


def land(spark: SparkSession, source_dir: str, schema: StructType, landing: Landing, *,
         derive: Callable[[DataFrame], DataFrame] | None = None, max_files_per_trigger: int | None = None) -> int:
    """Land every file that has arrived in ``source_dir``; returns the batches run."""
    stream = _arrivals(spark, source_dir, schema, max_files_per_trigger)
    if derive:
        stream = derive(stream)
    stream = stream.withColumn(LANDED_AT, _stamp(spark, landing, schema, derive))
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", landing.checkpoint).trigger(availableNow=True))
    if landing.partition_by:
        writer = writer.partitionBy(landing.partition_by)
    query = writer.start(landing.path)
    query.awaitTermination()
    return len(query.recentProgress)


def read_landed(spark: SparkSession, landing: Landing, schema: StructType,
                derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """All committed landed rows (the sink's log lists only committed files)."""
    full = _derived(spark, schema, derive)
    if not Files(spark, landing.path).exists(landing.path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(landing.path).select(*full.fieldNames())


def applied_mark(spark: SparkSession, t: Target) -> str | None:
    fs = Files(spark, t.root)
    path = f"{t.root}/{PROGRESS_FILE}"
    return json.loads(fs.read_text(path))["landed_at"] if fs.exists(path) else None


def save_mark(spark: SparkSession, t: Target, mark: str) -> None:
    Files(spark, t.root).write_text(f"{t.root}/{PROGRESS_FILE}", json.dumps({"landed_at": mark}))


def apply_landed(spark: SparkSession, landed: DataFrame, t: Target,
                 apply: Callable[[DataFrame, DataFrame], None]) -> bool:
    """Apply the landed rows newer than ``t``'s progress mark; False when none.

    ``apply(new_rows, all_rows)`` receives the new rows and every landed row up
    to the same mark, both fixed by literal bounds for the whole run.
    """
    mark = applied_mark(spark, t)
    newer = landed if mark is None else landed.where(F.col(LANDED_AT) > F.lit(mark).cast("timestamp"))
    top = newer.agg(F.max(LANDED_AT).cast("string").alias("m")).first()["m"]
    if top is None:
        return False
    bound = F.col(LANDED_AT) <= F.lit(top).cast("timestamp")
    apply(newer.where(bound).drop(LANDED_AT), landed.where(bound).drop(LANDED_AT))
    save_mark(spark, t, top)
    return True


def stream_into(spark: SparkSession, source_dir: str, schema: StructType, landing: Landing, t: Target,
                apply: Callable[[DataFrame, DataFrame], None], *,
                derive: Callable[[DataFrame], DataFrame] | None = None, max_files_per_trigger: int | None = None) -> int:
    """Land what has arrived, then apply it to ``t``; returns the landing batches run."""
    batches = land(spark, source_dir, schema, landing, derive=derive, max_files_per_trigger=max_files_per_trigger)
    apply_landed(spark, read_landed(spark, landing, schema, derive), t, apply)
    return batches


def dedup_stream(spark: SparkSession, source_dir: str, schema: StructType, sink: Landing, *, key: list[str],
                 event_time: str, delay: str, max_files_per_trigger: int | None = None) -> int:
    """Stream rows into ``sink`` dropping repeats of ``key`` within ``delay`` of event time.

    State is kept only for keys inside the watermark, so it stays bounded;
    rows later than the watermark are discarded, and rows without an event
    time cannot be placed and are dropped.
    """
    stream = _arrivals(spark, source_dir, schema, max_files_per_trigger)
    deduped = (stream.where(F.col(event_time).isNotNull()).withWatermark(event_time, delay)
               .dropDuplicatesWithinWatermark(key))
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", sink.checkpoint).trigger(availableNow=True))
    if sink.partition_by:
        writer = writer.partitionBy(sink.partition_by)
    query = writer.start(sink.path)
    query.awaitTermination()
    return len(query.recentProgress)
