"""Periodic runs against a search of every lag.  All texts are made up for the test."""

import hashlib
import random
from fractions import Fraction

from freshet.llm.periodic_runs import collapse_runs, run_report


def table(spark, texts):
    """Documents with extra columns named like those used inside."""
    return spark.createDataFrame([(i, t, i, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, id long, runs string, best string")


def runs_of(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - at + lag >= max(24, 3 * lag):
                found.setdefault((at - lag, end - at + lag), lag)
            at = end + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def looping(rng):
    """Words that repeat themselves in several places, sometimes within each other."""
    words = []
    while len(words) < rng.randrange(300):
        block = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 40))]
        words += (block * rng.randint(1, 8))[: rng.randint(1, 200)]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)) :]
    return words


def test_runs_equal_a_search_of_every_lag(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", "one", "la " * 23, "la " * 24, "a b\n" * 12, "a b " * 11 + "a c", "é\x85 ü\t" * 20, "x" * 70_000, "na " * 30_000]
    texts += [rng.choice([" ", "\n", "  "]).join(looping(rng)) for _ in range(300)]
    docs = table(spark, texts)
    collapsed = {r.doc_id: r for r in collapse_runs(docs).collect()}
    reports = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(collapsed) == len(reports) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else runs_of(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        short = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert ([tuple(r) for r in collapsed[i].runs], collapsed[i].text) == (runs, short)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        listed = "".join("%d,%d,%d\n" % r for r in runs)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (listed, short)]
        assert tuple(reports[i]) == (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests)
        some += len(runs) > 1
    assert some > 50


def test_no_documents(spark):
    assert run_report(table(spark, [])).count() == 0
