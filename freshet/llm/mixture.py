"""Mixing sources to target weights, by a multivariate-hypergeometric splitting tree.

The documents of each source are laid end to end in random order and cut into
blocks of words.  A source's target fixes how many of its blocks the mix draws.
These quotas are then split down a binary tree over the output shards: at each
node, the left half receives a multivariate-hypergeometric share, as if it had
drawn its blocks blindly from all that the node holds.  A shard's quotas and
its places in each source's draw follow from the path to it alone, so every
shard is worked out in its own task and none overlap.

A draw visits each source's blocks in a random permutation and starts another
one when they are used up; the last block is cut so that the target is met to
the word.  Blocks are shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from freshet.llm.spread import keep
from freshet.llm.tokens import slabs
from freshet.sources.inputs import load

BLOCK_WORDS = 1024
#: Blocks of a shard, 16 million words.
SHARD_BLOCKS = 16_384
#: Documents whose running place in their source is summed up in one group.
GROUP_DOCS = 4096
#: Sizes of populations up to which numpy draws exactly; beyond, a normal draw is as close as rounding.
_EXACT = 10**9

WORDS = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Source:
    """A source's place in the mix: its words, its target, and the blocks drawn for it."""

    number: int
    name: str | None
    size: int
    target: float

    @property
    def blocks(self) -> int:
        return -(-self.size // BLOCK_WORDS)

    @property
    def draws(self) -> tuple[int, int]:
        """Number of blocks drawn, and the words taken of the last one."""
        if not self.size:
            return 0, 0
        rounds, rest = divmod(round(self.target), self.size)
        full, part = divmod(rest, BLOCK_WORDS)
        return rounds * self.blocks + full + (part > 0), part or BLOCK_WORDS


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` of all sizes by weight; none above ``most`` times its size, the excess going to the others."""
    out, free, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, share * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        above = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in above or free:
            out[i] = most * sizes[i] if above else unit * weights[i]
        if not above:
            break
        left -= sum(out[i] for i in above)
        free -= above
    return out


def permuted(places: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a random permutation of 0..n-1 puts ``places``: a Feistel network, repeated until inside the range."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)) if n > 1 else 1)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, wrong = places.astype(np.uint64), np.arange(len(places))
    while len(wrong):
        x = out[wrong]
        left, right = x >> half, x & mask
        for turn in range(4):
            code = (right + np.uint64((seed * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
            code = (code ^ code >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (code >> np.uint64(40) & mask)
        out[wrong] = left << half | right
        wrong = wrong[out[wrong] >= n]
    return out.astype(np.int64)


def _share(rng: np.random.Generator, held: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` things drawn blindly from ``held`` are of each kind."""
    if held.sum() < _EXACT:
        return rng.multivariate_hypergeometric(held, n, method="marginals")
    out, rest = np.zeros_like(held), int(held.sum())
    for i, have in enumerate(held.tolist()):
        others = rest - have
        mean = n * have / rest if rest else 0
        spread = (mean * (others / rest) * ((rest - n) / max(rest - 1, 1))) ** 0.5 if rest else 0
        out[i] = min(max(round(rng.normal(mean, spread)), n - others, 0), have, n)
        n, rest = n - int(out[i]), others
    return out


def shard_quotas(quotas: Sequence[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a shard's blocks begin in each source's draw, and how many it has of each."""
    begin, held, low, high = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = _share(rng, held, int(held.sum()) * (middle - low) // (high - low))
        if shard < middle:
            held, high = left, middle
        else:
            begin, held, low = begin + left, held - left, middle
    return begin, held


def _draws(spark: SparkSession, sources: list[Source], seed: int) -> DataFrame:
    """Rows (shard, place, number, block, words): the blocks of every shard in their shuffled order."""
    quotas = [s.draws[0] for s in sources]
    shards = max(1, -(-sum(quotas) // SHARD_BLOCKS))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(x) for frame in frames for x in frame["id"]):
            begin, held = shard_quotas(quotas, shards, shard, seed)
            parts = []
            for source, a, n in zip(sources, begin.tolist(), held.tolist()):
                if not n:
                    continue
                place = np.arange(a, a + n)
                turn, rank = place // source.blocks, place % source.blocks
                block = rank.copy()  # the last, shorter block ends each turn
                for t in np.unique(turn):
                    inner = (turn == t) & (rank < source.blocks - 1)
                    block[inner] = permuted(rank[inner], source.blocks - 1, (seed * 1000 + int(t)) * 65_537 + source.number)
                words = np.where(place == source.draws[0] - 1, source.draws[1], BLOCK_WORDS)
                parts.append(pd.DataFrame({"number": source.number, "block": block, "words": words}))
            if parts:
                drawn = pd.concat(parts)
                yield drawn.assign(shard=shard, place=np.random.default_rng([seed, shard]).permutation(len(drawn)))[["shard", "place", "number", "block", "words"]]

    return spark.range(0, shards, 1, min(shards, 10_000)).mapInPandas(run, "shard long, place long, number int, block long, words long")


@dataclass(frozen=True)
class Mix:
    """``sizes``: (id, number, size) of every row.  ``pieces``: (shard, place, id, first, words), runs of words in the mix."""

    sources: list[Source]
    sizes: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", source: str = "source",
                share: float = 1.5, most: float = 2.0, seed: int = 1) -> Mix:
    """Draw a mix of ``share`` times all words of ``docs`` in which sources weigh as given.

    Sources are ordered by code point, null last, and take ``weights`` in turn,
    starting over when they run out.  No source, and no row, is taken more
    than ``most`` (a whole number) times.  Null and blank texts have no words
    and are never drawn.  ``key`` must be an integer that names a row.  The
    per-source totals pass through the driver: a mix has as many sources as
    someone can state weights for.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(key).cast("long").alias("id"), F.col(source).alias("name"), F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sized = keep(sized, "sizes")
    totals = sorted(((r[0], r[1]) for r in sized.groupBy("name").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    goals = targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    sources = [Source(i, name, n, goal) for i, ((name, n), goal) in enumerate(zip(totals, goals))]
    table = spark.createDataFrame([(s.number, s.name) for s in sources], "number int, known string")
    sized = sized.join(F.broadcast(table), F.col("name").eqNullSafe(F.col("known"))).select("id", "number", "size")

    groups = 1 + sized.count() // GROUP_DOCS
    order = F.xxhash64(F.lit(seed), "id")
    placed = sized.where("size > 0").withColumn("order", order).withColumn("part", F.pmod("order", F.lit(groups)))
    before = placed.groupBy("number", "part").agg(F.sum("size").alias("n"))
    before = before.select("number", "part", (F.sum("n").over(Window.partitionBy("number").orderBy("part")) - F.col("n")).alias("before"))
    inner = F.sum("size").over(Window.partitionBy("number", "part").orderBy("order", "id")) - F.col("size")
    placed = placed.withColumn("inner", inner).join(before, ["number", "part"]).select("id", "number", "size", (F.col("before") + F.col("inner")).alias("begin"))

    span = F.lit(BLOCK_WORDS)
    blocks = F.sequence(F.floor(F.col("begin") / span), F.floor((F.col("begin") + F.col("size") - 1) / span))
    held = placed.withColumn("block", F.explode(blocks)).withColumn("from", F.greatest(F.col("begin"), F.col("block") * span))
    drawn = held.join(_draws(spark, sources, seed), ["number", "block"])
    until = F.least(F.col("begin") + F.col("size"), F.col("block") * span + F.col("words"))
    pieces = drawn.where(until > F.col("from")).select("shard", "place", "id", (F.col("from") - F.col("begin")).alias("first"), (until - F.col("from")).alias("words"))
    return Mix(sources, sized, pieces)


def mixed_texts(docs: DataFrame, mix: Mix, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: for each piece its row's columns with ``text`` cut to the piece, and its shard and place.

    A shard's rows lie together, in order.  Columns of ``docs`` named like an
    added column (``mix_shard``, ``mix_place``, ``mix_first_word``) are replaced.
    """
    added = ["mix_shard", "mix_place", "mix_first_word"]
    others = [c for c in docs.columns if c != text and c not in added]
    wanted = mix.pieces.groupBy("id").agg(F.collect_list(F.struct("shard", "place", "first", "words")).alias("pieces"))
    held = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    schema = held.select("t", "rest", *[F.lit(0).cast("long").alias(c) for c in added]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, slab in slabs(batch.column(0)):
                rows, texts, places = [], [], []
                for i in range(len(slab)):
                    at = slab.bounds[i]
                    for p in batch.column(1)[start + i].as_py():
                        a, b = slab.starts[at + p["first"]], slab.ends[at + p["first"] + p["words"] - 1]
                        texts.append(slab.data[a:b].tobytes().decode())
                        places.append((p["shard"], p["place"], p["first"]))
                        rows.append(start + i)
                columns = [pa.array([p[k] for p in places], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pc.take(batch.column(2), pa.array(rows, pa.int64())), *columns], ["t", "rest", *added])

    cut = held.join(wanted, "id").select("t", "pieces", "rest").mapInArrow(run, schema)
    out = cut.select(*[F.col("t").alias(c) if c == text else F.col(f"rest.`{c}`") for c in docs.columns if c not in added], *added)
    return out.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_place", "mix_first_word")


#: Weights of the corpus's sources, in turn.
CORPUS_WEIGHTS = (3, 1, 2)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the corpus mix takes, beside its source's size and target."""
    mix = mix_sources(load(spark, folder, "documents"), CORPUS_WEIGHTS)
    taken = mix.pieces.groupBy("id").agg(F.sum("words").alias("taken"))
    table = spark.createDataFrame([(s.number, s.size, float(s.target)) for s in mix.sources], "number int, source_size long, target double")
    out = mix.sizes.join(F.broadcast(table), "number").join(taken, "id", "left")
    return out.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
