"""Exact copies of documents across deliveries, screened by static filters.

Documents arrive in deliveries.  The distinct texts that a delivery adds are
stored once, as an immutable snapshot: a table of digests in buckets, and a
binary fuse filter for each bucket.  The copies within a delivery are grouped
on their own.  Its distinct digests then pass through the filters of the
earlier snapshots.  Nearly all new texts stop there; only the others are looked
up in the exact buckets, where all 32 bytes of the digest must agree.

Texts themselves are read once, to digest them.  Every later step handles
rows of about 60 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.fuse_filters import build, may_hold
from freshet.llm.spread import SPREAD, keep
from freshet.sources.inputs import load

#: Digests in a bucket of a snapshot, about; also how many are screened at a time.
BUCKET_KEYS = 16384
_SPACES = " \t\n\x0b\x0c\r"
#: Which part of its group a row is dealt to.
_PART = f"cast(pmod(xxhash64(id), {SPREAD}) as int)"


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts added by one delivery: their groups, and one filter per bucket of them."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: id, the SHA-256 of its text without blanks, and the code points of the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(F.translate(whole, _SPACES, ""), 256))
    return docs.select(F.col(key).cast("long").alias("id"), digest.alias("digest"), F.length(whole).alias("chars"))


def copy_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: its number of rows, the best of them, and the parts that hold rows of it."""
    return rows.groupBy("digest").agg(
        F.count("*").alias("n"),
        F.min(F.struct((-F.col("chars")).alias("shortness"), "id")).alias("best"),
        F.expr(f"bit_or(shiftleft(1L, {_PART}))").alias("held"),
    )


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    code = F.xxhash64("digest")
    return groups.select(code.alias("code"), F.pmod(code, F.lit(buckets)).alias("bucket"))


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Store ``groups`` with their filters."""
    groups = keep(groups, "snapshot")
    buckets = groups.count() // BUCKET_KEYS + 1
    codes = _bucketed(groups, buckets).groupBy("bucket").agg(F.collect_set("code").alias("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, codes in zip(batch.column(0), batch.column(1)):
                codes = codes.values.to_numpy().view(np.uint64)
                seed, table = build(codes)
                yield pa.RecordBatch.from_pylist([{"bucket": bucket.as_py(), "keys": len(codes), "seed": seed, "filter": table}])

    filters = codes.mapInArrow(run, "bucket long, keys long, seed long, filter binary")
    return Snapshot(groups, keep(filters, "filters"), buckets)


def already_in(groups: DataFrame, snapshot: Snapshot, size: int) -> DataFrame:
    """Those of ``size`` ``groups`` whose text ``snapshot`` holds."""
    # Buckets met by many digests are screened in several parts.
    parts = size // (BUCKET_KEYS * snapshot.buckets) + 1
    codes = _bucketed(groups, snapshot.buckets).groupBy("bucket", F.pmod(F.hash("code"), F.lit(parts))).agg(F.collect_list("code").alias("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, keys, seed, table in zip(*batch.columns):
                codes = codes.values.to_numpy()
                passed = codes[may_hold(keys.as_py(), seed.as_py(), table.as_py(), codes.view(np.uint64))]
                yield pa.RecordBatch.from_arrays([pa.array(passed)], ["code"])

    passed = codes.join(snapshot.filters, "bucket").select("codes", "keys", "seed", "filter").mapInArrow(run, "code long")
    positives = keep(groups.withColumn("code", F.xxhash64("digest")).join(passed.distinct(), "code", "left_semi").drop("code"), "positives")
    return positives.join(snapshot.groups.select("digest"), "digest", "left_semi")


def exact_copies(deliveries: list[DataFrame], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of all ``deliveries``: key, keep_id, group_size, kept and text_sha256.

    Texts are copies if they are identical without their ASCII blanks; a null
    text counts as empty, and empty texts are copies of each other.  Of a
    group, the row with the most code points stays, and among those the one
    with the smallest key.  ``key`` must be an integer without repeats over all
    deliveries, which are taken in their order; other columns are not read.
    """
    rows, snapshots, again = [], [], []
    for delivery in deliveries:
        digests = keep(text_digests(delivery, key, text), "digests")
        groups = keep(copy_groups(digests), "copies")
        size = groups.count()
        for snapshot in snapshots:
            found = keep(already_in(groups, snapshot, size), "found")
            again.append(found)
            groups = groups.join(found.select("digest"), "digest", "left_anti")
        rows.append(digests)
        snapshots.append(take_snapshot(groups))

    total = _union([s.groups for s in snapshots])
    if again:
        more = _union(again).groupBy("digest").agg(F.sum("n").alias("n2"), F.min("best").alias("best2"), F.bit_or("held").alias("held2"))
        total = total.join(more, "digest", "left").select(
            "digest",
            (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"),
            F.least("best", "best2").alias("best"),
            F.col("held").bitwiseOR(F.coalesce("held2", F.lit(0).cast("long"))).alias("held"),
        )
    # A group's row is repeated only for the parts that hold rows of it, so one text may have any number of copies.
    parts = F.filter(F.sequence(F.lit(0), F.lit(SPREAD - 1)), lambda part: F.getbit("held", part) == 1)
    total = total.select("digest", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"), F.explode(parts).alias("part"))
    out = _union(rows).withColumn("part", F.expr(_PART)).join(total, ["digest", "part"])
    kind = deliveries[0].schema[key].dataType
    return out.select(
        F.col("id").cast(kind).alias(key),
        F.col("keep_id").cast(kind).alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def document_text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, taken as two deliveries of about half each."""
    docs = load(spark, folder, "documents")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return exact_copies([docs.where(first), docs.where(~first)])


#: The same result in one statement (DuckDB dialect).
TEXT_COPIES_SQL = """
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM digests
WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
