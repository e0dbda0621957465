"""Exact copies over several deliveries against a brute-force grouping.  All texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from freshet.llm.exact_copies import TEXT_COPIES_SQL, document_text_copies, exact_copies
from freshet.llm.fuse_filters import build, may_hold
from oracle import assert_matches

BLANKS = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


def table(spark, rows):
    """Documents with extra columns named like those used inside."""
    return spark.createDataFrame([(i, t, "x", i, 1) for i, t in rows], "doc_id int, text string, digest string, id long, n int")


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(BLANKS), []).append((-len(text or ""), i))
    return {
        i: (i, min(members)[1], len(members), i == min(members)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items() for _, i in members
    }


@pytest.mark.parametrize("n", [0, 1, 2, 7, 60, 3000, 40_000])
def test_filters_miss_no_key_and_pass_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for size in (n, 50_000))
    seed, filled = build(keys)
    assert may_hold(len(keys), seed, filled, keys).all()
    assert may_hold(len(keys), seed, filled, others).mean() < 0.01


def test_filters_refuse_repeated_keys():
    with pytest.raises(ValueError):
        build(np.array([5, 5], np.uint64))


def test_copies_over_three_deliveries(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "é ü", "é\x85ü", "éü", "a b", "ab ", "x" * 60_000, "x" * 59_999 + " x", "A b"]
    texts += ["very common"] * 400 + ["very  common"] * 3 + [f"text {rng.randrange(200)}" + " " * rng.randrange(3) for _ in range(500)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    cut = [rows[:300], rows[300:310], rows[310:]]
    got = exact_copies([table(spark, part) for part in cut]).collect()
    assert {r.doc_id: tuple(r) for r in got} == expected(rows) and len(got) == len(rows)


def test_empty_deliveries(spark):
    none = table(spark, [])
    assert exact_copies([none]).count() == 0
    rows = [(4, "a"), (2, "a"), (9, "b")]
    got = exact_copies([none, table(spark, rows), none, table(spark, [(1, " a")])]).collect()
    assert {r.doc_id: tuple(r) for r in got} == expected([*rows, (1, " a")])


def test_document_copies(spark, small):
    assert_matches(document_text_copies(spark, small), small, TEXT_COPIES_SQL)
