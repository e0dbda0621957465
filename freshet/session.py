"""Session settings the library relies on, and where it keeps working tables.

Event times are stored as UTC instants and every date or hour boundary is
taken in UTC, so jobs pin the session time zone.  Timestamps are written as
``TIMESTAMP_MICROS``: with Spark's default INT96 encoding the Parquet reader
cannot skip row groups on time filters.  Tables with
thousands of partition folders (hourly windows) are listed by a Spark job;
its task count is capped near the session's parallelism instead of one
task per folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> None:
    """Pin the session to UTC, Parquet timestamps with statistics, and a bounded listing job."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    listing = max(16, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(listing))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a private folder,
    registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for working tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one job's tables."""
    return f"{shared_root(spark)}/freshet/{name}-{uuid.uuid4().hex[:12]}"
