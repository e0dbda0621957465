"""Stretches of text that repeat themselves, found in one pass over the words of each text.

Looping generators and broken crawls leave texts that say the same few words
again and again.  Such a run has a period: words that many places apart are
identical.

The search follows diagonals.  A word that equals the one ``lag`` places before
it extends the diagonal of that lag by one; a diagonal that a word doesn't
extend ends there, and is a run if it is long enough.  Two things keep the
diagonals sparse, even in a text of one word repeated:

- a word counts only together with the words before it, so words that merely
  occur often start no diagonal.  A run of period ``q`` matches at least ``2 q``
  words, so ``q`` words or more can be compared, and lags are taken in classes
  that double in size together with the number of compared words;
- of the earlier occurrences only the latest counts.  When at least as many
  words are compared as the lag is long, an occurrence in between would give
  the run a shorter period, so the latest one lies exactly one period back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from freshet.llm.tokens import SpanHasher, repeats, slabs

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Words compared for the shortest lags: the fewest that a run matches (24 words of period 8 match 16).
COMPARED = 16

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _lags(grams: np.ndarray) -> np.ndarray:
    """How far back each item's latest earlier occurrence lies; 0 if there is none."""
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    lags = np.zeros(len(grams), np.int64)
    lags[order[1:][same]] = np.diff(order)[same]
    return lags


def _matches(grams: np.ndarray, n_words: int) -> list[tuple[int, int, int]]:
    """(word, lag, words compared) wherever a word and those before it occurred that far back, by word.

    ``grams`` names the group of ``COMPARED`` words that starts at each word.
    """
    size, shortest, found = COMPARED, 1, []
    while True:
        lags = _lags(grams)
        if not lags.any():
            break
        at = np.flatnonzero((lags >= shortest) & (lags <= size))
        found += zip((at + size - 1).tolist(), lags[at].tolist(), [size] * len(at))
        if len(grams) <= size or MIN_PERIODS * (size + 1) > n_words:
            break
        names = np.unique(grams, return_inverse=True)[1]
        grams = names[:-size] * len(names) + names[size:]
        size, shortest = 2 * size, size + 1
    found.sort()
    return found


def find_runs(grams: np.ndarray, n_words: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text, by start and period."""
    active: dict[int, int] = {}  # words matched so far on the diagonal of each lag
    last, runs = -1, []

    def end(diagonals: dict[int, int]) -> None:
        for lag, matched in diagonals.items():
            length = matched + lag
            if length >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((last + 1 - length, length, lag))

    for word, matches in groupby(_matches(grams, n_words), itemgetter(0)):
        if word != last + 1:
            end(active)
            active = {}
        grown = {lag: active.pop(lag, size - 1) + 1 for _, lag, size in matches}
        end(active)
        active, last = grown, word
    end(active)
    return sorted(runs)


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = compress(words, kept.tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key, its ``runs`` and the text with each run cut down to its first period.

    A run is a stretch of at least 24 words and 3 periods in which words one
    period apart are identical, taken as long as it goes and with its shortest
    period.  ``runs`` lists (start, length, period) in words, numbered from 0.
    A word is dropped if any run holds it after that run's first period; the
    others are joined by single spaces.  Null and blank texts have no runs and
    become empty.  Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for first, slab in slabs(batch.column(1)):
                at = np.arange(max(len(slab.words) - COMPARED + 1, 0))
                owner = slab.word_owner()
                inside = owner[: len(at)] == owner[COMPARED - 1 :][: len(at)]
                grams = SpanHasher(slab.words)(at, at + COMPARED).view(np.int64)
                again = np.unique(owner[at[inside]][repeats(owner[at[inside]], grams[inside].view(np.uint64))[1]])
                runs: list[list] = [[] for _ in range(len(slab))]
                for i in again.tolist():
                    a, b = slab.bounds[i], slab.bounds[i + 1]
                    runs[i] = find_runs(grams[a : b - COMPARED + 1], int(b - a))
                rows = texts.slice(first, len(slab)).to_pylist()
                out = [_collapsed(row or b"", found) for row, found in zip(rows, runs)]
                named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(slab)), pa.array(named, pa.list_(RUN_TYPE)), pa.array(out, pa.binary()).cast(pa.string())],
                    ["id", "runs", "collapsed"],
                )

    found = docs.select(F.col(key).cast("long"), text).mapInArrow(
        run, "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.select(F.col("id").cast(docs.schema[key].dataType).alias(key), "runs", F.col("collapsed").alias(text))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods, the first one is reported, and of those
    the one with the shortest period.  A document without runs has nulls there.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
