"""Near-duplicate documents by MinHash.

1. Each text becomes a set of hashed word shingles.  Texts with equal sets are
   collapsed to one representative.
2. Many universal hash functions give the set's minima; bands of minima are
   the keys by which similar sets meet.
3. Within a band key, every member is first paired with a few well-placed
   members instead of with all others.  The best placed one is the member that
   meets most others over all its bands: among edited copies that is the original.
4. Pairs whose signatures (a byte of every minimum) differ too much are
   dropped; the others are confirmed on the full shingle sets of both texts.
5. Confirmed links are joined into components.  In band keys whose members are
   still in several components, every two members of different components are
   compared on their full shingle sets.  So no link between texts that share a
   band key is missed, and only pairs that are joined already are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.components import components
from freshet.llm.spread import join_one, keep, with_group
from freshet.llm.tokens import ASCII_LOWER, mix, slabs
from freshet.sources.inputs import load

#: 24 bands of 4 minima: a pair at similarity 0.8 shares no band once in 300,000 times, at 0.85 once in 50 million.
BANDS, BAND_ROWS = 24, 4
#: A pair needs signatures that agree in the asked share of places less this one.  At similarity 0.8 a pair fails once
#: in 300 million times, at 0.85 less often.
SIGNATURE_SLACK = 0.25
#: Large band keys are compared in blocks of about so many texts; one of many shingles counts as several.
BLOCK, BLOCK_SHINGLES = 256, 4096

_rng = np.random.default_rng(7)
_MULTIPLY = _rng.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _rng.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
_JOIN = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed shingles of each text; a text of fewer words is one shingle."""
    for _, slab in slabs(texts, ASCII_LOWER):
        n = max(len(slab.words) - words + 1, 0)
        hashes = np.zeros(n, np.uint64)
        for k in range(words):
            hashes += slab.words[k : k + n] * _JOIN[k]
        hashes = mix(hashes)
        for a, b in zip(slab.bounds[:-1], slab.bounds[1:]):
            if b - a >= words:
                yield np.unique(hashes[a : b - words + 1])
            elif b > a:
                yield mix(np.array([np.sum(slab.words[a:b] * _JOIN[: b - a]) + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 2048):
        part = shingles[a : a + 2048, None] * _MULTIPLY + _ADD
        np.minimum(least, part.min(0), out=least)
    return least


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, BAND_ROWS) * _JOIN[:BAND_ROWS]
    return mix(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _JOIN[8]).view(np.int64)


def sketches(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per row: the size of its shingle set, a digest of the set, its signature and its band keys (null for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                minima = _minima(shingles) if len(shingles) else None
                signatures.append(None if minima is None else minima.astype(np.uint8).tobytes())
                bands.append(None if minima is None else _band_keys(minima))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "signature", "bands"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, n_shingles long, digest binary, signature binary, bands array<long>")


def alike(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures allow a similarity of ``percent`` percent."""
    signatures = sketched.select("id", "signature")
    both = pairs.join(signatures.withColumnsRenamed({"id": "a", "signature": "sa"}), "a").join(signatures.withColumnsRenamed({"id": "b", "signature": "sb"}), "b")
    least = int((percent / 100 - SIGNATURE_SLACK) * BANDS * BAND_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BANDS * BAND_ROWS) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(1) >= least))

    return both.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def _texts(docs: DataFrame, key: str, text: str, ids: DataFrame) -> DataFrame:
    """Rows (id, t) of ``docs`` for the ``ids``.

    The ids are stored first: Spark then knows how few they are, and picks
    their texts while it reads ``docs`` instead of moving all texts.
    """
    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t")).join(keep(ids.distinct(), "ids"), "id", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b), a stored table, whose full shingle sets have 100 * intersection >= percent * union."""
    texts = keep(_texts(docs, key, text, pairs.select(F.explode(F.array("a", "b")).alias("id"))), "paired-texts")
    both = pairs.join(texts.withColumnsRenamed({"id": "a", "t": "ta"}), "a").join(texts.withColumnsRenamed({"id": "b", "t": "tb"}), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column(1).to_numpy()
            fresh = np.r_[True, b[1:] != b[:-1]]  # rows arrive by b, whose set is then built once
            firsts = shingle_sets(batch.column(3).filter(pa.array(fresh)), words)
            linked = np.zeros(len(b), bool)
            for i, one in enumerate(shingle_sets(batch.column(2), words)):
                if fresh[i]:
                    other = next(firsts)
                same = len(np.intersect1d(one, other, assume_unique=True))
                linked[i] = 100 * same >= percent * (len(one) + len(other) - same)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return both.select("a", "b", "ta", "tb").mapInArrow(run, "a long, b long")


def _met(keys: DataFrame) -> DataFrame:
    """Members (id, size, band) of keys that several texts have, with the key's size and how many texts each member meets."""
    shared = with_group(keys, "band", F.count("*").alias("n")).where("n > 1")
    met = shared.groupBy("id").agg(F.first("size").alias("size"), F.sum("n").alias("met"), F.collect_list(F.struct("band", "n")).alias("bands"))
    return met.select("id", "size", "met", F.inline("bands"))


def _placed(members: DataFrame, placed_first: list) -> DataFrame:
    """Pairs of each member of a band key with the members that come first by some order."""
    placed = with_group(members, "band", F.array_distinct(F.array(*placed_first)).alias("firsts"))
    pairs = placed.select("id", F.explode("firsts").alias("other"))
    return pairs.where("id <> other").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def _blocks(members: DataFrame, joined: DataFrame) -> DataFrame:
    """Rows (band, i, j, id, component, block): members of band keys in several components, as blocks i and j to be compared.

    The members of a key's largest component are never compared with each
    other, so a few texts beside a large component cost one pass over it.
    """
    current = members.join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"), (1 + F.expr(f"size div {BLOCK_SHINGLES}")).alias("weight"))
    held = current.groupBy("band", "component").agg(F.sum("weight").alias("w"))
    keys = held.groupBy("band").agg(F.max_by("component", F.struct("w", "component")).alias("main"), F.sum("w").alias("all"), F.max("w").alias("most")).where("all > most")
    small = F.col("all") <= BLOCK
    keys = keys.select(
        "band", "main", F.when(small, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / BLOCK)).alias("others"),
        F.when(small, 0).otherwise(F.ceil(F.col("most") / BLOCK)).alias("mains"))
    in_main = (F.col("component") == F.col("main")) & (F.col("mains") > 0)
    block = F.when(in_main, F.col("others") + F.pmod(F.xxhash64("id"), "mains")).otherwise(F.pmod(F.xxhash64("id"), "others"))
    facing = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1))
    dealt = join_one(current, keep(keys, "split-keys"), "band").select("band", "id", "component", block.alias("block"), F.explode(facing).alias("other"))
    return dealt.select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "component", "block")


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets ``left`` has in common with each of ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(left), len(right)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(sets), column[b - 1] - start + 1), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has[left] @ has[right].T
    return counts


def _links_between(blocks: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Links (a, b) between members of different components in ``blocks``, a stored table; one for every two components of a block."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    def compare(rows: pa.Table) -> pa.Table:
        ids, component, block = (rows.column(c).to_numpy() for c in ("id", "component", "block"))
        i, j = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        same = _shared(sets, left, right)
        close = 100 * same >= percent * (sizes[left][:, None] + sizes[right] - same)
        a, b = np.nonzero(close & (component[left][:, None] != component[right]))
        a, b = left[a], right[b]
        _, first = np.unique(np.stack([component[a], component[b]]), axis=1, return_index=True)
        return pa.table({"a": ids[a[first]], "b": ids[b[first]]})

    sets = keep(_texts(docs, key, text, blocks.select("id")).mapInArrow(shingled, "id long, shingles binary"), "shingles")
    return blocks.join(sets, "id").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: key, n_shingles, component_id (the smallest key reachable over links) and kept.

    A link joins texts whose sets of ``words``-word shingles, A-Z lower-cased,
    have a similarity of at least ``percent`` percent.  One row of each
    component is kept.  Null, empty and blank texts have no shingles and link
    with nothing, so each is kept.  ``key`` must be an integer without
    repeats; other columns are not read.  Texts are read again to confirm
    pairs, so ``docs`` should be a stored table.
    """
    sketched = keep(sketches(docs, key, text, words), "sketches")
    sets = sketched.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    keys = keep(sets.select("id", "size", F.explode("bands").alias("band")), "bands")
    members = keep(_met(keys), "members")

    firsts = [F.max_by("id", F.struct("met", -F.col("id"))), F.min("id"), F.max("id")]
    pairs = keep(alike(_placed(members, firsts), sketched, percent), "alike")
    links = keep(confirmed(pairs, docs, key, text, words, percent), "confirmed")
    joined = components(links, "a", "b")

    # Up to three members of a band key have all met by now.
    blocks = keep(_blocks(members.where("n > 3"), joined), "blocks")
    if not blocks.isEmpty():
        more = keep(_links_between(blocks, docs, key, text, words, percent), "confirmed")
        if not more.isEmpty():
            joined = components(links.unionByName(more), "a", "b")

    # A set's links are those of its smallest id, and no component is larger than that.
    found = sketched.select("id", "n_shingles", "digest").join(joined.withColumnRenamed("node", "id"), "id", "left")
    found = found.withColumn("component", F.coalesce("component", "id"))
    out = with_group(found, "digest", F.min("component").alias("component_id"))
    out = out.withColumn("component_id", F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return out.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at 85 percent of three-word shingles."""
    return near_duplicates(load(spark, folder, "documents"), words=3, percent=85)
