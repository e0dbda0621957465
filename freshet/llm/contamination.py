"""Benchmark passages inside training documents, found by spaced seeds.

A spaced seed is a mask over a run of tokens: it hashes some positions and
ignores the others, so a passage still matches when ignored tokens were
replaced.  One mask is a plain run, for short items and short quotes.  Every
window of every document is hashed with each mask and joined with the windows
of the benchmark.  Each hit fixes how document and item line up; they are then
compared token by token along that line.  What counts is the best stretch of
it, so a quoted part of a long item is found as well as the whole.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from freshet.llm.spread import keep
from freshet.sources.inputs import load

#: Positions that each mask hashes.
SEEDS = ((0, 1, 3, 4, 7, 9, 10), (0, 2, 3, 5, 6, 8, 11), tuple(range(8)))
#: Benchmark windows are broadcast up to this number (about 40 MB); beyond it the join shuffles.
BROADCAST_WINDOWS = 500_000
#: A document holds an item, or a part of it, if some stretch of one alignment has so many more equal than other tokens ...
MIN_TOKENS = 8
#: ... or if so many tokens are equal and their share of the whole item reaches this.
MIN_SHARE = 0.5

_WORD_BREAKS = r"[^\p{L}\p{N}]+"


def _tokens(text: str) -> Column:
    return F.filter(F.split(F.lower(F.col(text)), _WORD_BREAKS), lambda w: w != "")


def _windows(tokens: DataFrame) -> DataFrame:
    """One row per window and mask: its hash (null if the mask reaches beyond the text), and the position of its first token."""
    last = F.size("tokens") - 1 - min(map(max, SEEDS))
    placed = tokens.where(last >= 0).withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    hashed = lambda k, seed: F.xxhash64(F.lit(k), *[F.get("tokens", F.col("at") + p) for p in seed])
    seeds = [F.when(F.col("at") + max(seed) < F.size("tokens"), hashed(k, seed)) for k, seed in enumerate(SEEDS)]
    return placed.select(*[c for c in tokens.columns if c != "tokens"], "at", F.explode(F.array(*seeds)).alias("seed"))


def _compared(start: Column) -> Column:
    """(n_equal, run, lead) of an alignment: its equal tokens, and the most by which they exceed the others in any stretch."""
    same = lambda i: (start + i >= 0) & F.coalesce(F.get("doc_tokens", start + i) == F.get("tokens", i), F.lit(False))

    def step(so_far: Column, i: Column) -> Column:
        equal = same(i).cast("int")
        run = F.greatest(so_far["run"] + 2 * equal - 1, F.lit(0))
        return F.struct((so_far["n_equal"] + equal).alias("n_equal"), run.alias("run"), F.greatest(so_far["lead"], run).alias("lead"))

    return F.aggregate(F.sequence(F.lit(0), F.size("tokens") - 1), F.struct(*[F.lit(0).alias(c) for c in ("n_equal", "run", "lead")]), step)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (key, item_key, start, n_equal, share): the best alignment of each item that a document holds or quotes.

    ``start`` is the document token at which the item begins (negative if its
    beginning is cut off), ``n_equal`` the number of equal tokens, ``share``
    their share of the item.  Tokens are runs of letters and digits, in lower
    case.  Null and empty texts hold nothing; items of fewer than
    ``MIN_TOKENS`` tokens are never found.  Repeated items each get their rows.
    """
    items = keep(benchmark.select(F.col(item_key).alias("item"), _tokens(item_text).alias("tokens")), "items")
    windows = _windows(items).select("seed", "item", F.col("at").alias("item_at"))
    if windows.count() <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("t"))
    hits = _windows(texts.select("doc", _tokens("t").alias("tokens"))).join(windows, "seed")
    lines = keep(hits.groupBy("doc", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts")), "hits")

    found = lines.join(texts, "doc").select("doc", "item", "starts", _tokens("t").alias("doc_tokens")).join(items, "item")
    lines = found.select("doc", "item", F.size("tokens").alias("n"), F.transform("starts", lambda s: F.struct(_compared(s).alias("c"), (-s).alias("before"))).alias("lines"))
    holds = lambda x: (x["c"]["lead"] >= MIN_TOKENS) | ((x["c"]["n_equal"] >= MIN_TOKENS) & (x["c"]["n_equal"] >= MIN_SHARE * F.col("n")))
    best = F.array_max(F.transform(F.filter("lines", holds), lambda x: F.struct(x["c"]["n_equal"].alias("n_equal"), x["before"].alias("before"))))
    scored = lines.select("doc", "item", "n", best.alias("best")).where("best is not null")
    share = F.col("best.n_equal") / F.col("n")
    return scored.select(
        F.col("doc").alias(key), F.col("item").alias(item_key), (-F.col("best.before")).alias("start"),
        F.col("best.n_equal").alias("n_equal"), share.alias("share"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return benchmark_overlaps(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
