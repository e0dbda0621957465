"""Hard negatives against a full ranking of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshet.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor int, score double"


def table(spark, rows):
    """Rows with extra columns named like those used inside."""
    return spark.createDataFrame([(*r, "x", 7, 0.5) for r in rows], SCHEMA)


def ranked(rows, is_anchor):
    """The result by plain Python integers."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e4 for x in v)]
    out = []
    for i, v, label in usable:
        if is_anchor(i):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, w, other in usable if j != i)
            for s, j, _ in [r for r in scored if r[2] == label][:5]:
                hard = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
                out += [(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (33, 100, 65), (200, 129, 77), (64, 3, 64)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**20), 2**20, shape[:2]), rng.integers(-(2**20), 2**20, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def test_negatives_equal_a_full_ranking(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(rng.choice([40, 40, 39]))], rng.randrange(4)) for i in range(900)]
    rows = [(i, rows[5][1] if i % 3 == 0 else v, label) for i, v, label in rows]  # a vector that a third of all rows share
    odd = [None, [], [None] * 40, [math.nan] * 40, [math.inf] + [0.0] * 39, [1e30] * 40, [0.0] * 40, [-0.3] * 40]
    rows += [(1000 + i, v, i % 2) for i, v in enumerate(odd)] + [(1100, [0.1] * 40, None), (1101, [0.2] * 40, 99)]
    for name, size in (("CELL_ANCHORS", 20), ("CELL_ROWS", 300), ("TILE_ANCHORS", 8), ("TILE_ROWS", 64)):
        monkeypatch.setattr(hn, name, size)
    found = hn.hard_negatives(table(spark, rows), F.col("vec_id") % 13 == 0)
    expected = ranked(rows, lambda i: i % 13 == 0)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def test_tables_without_anchors_positives_or_rows(spark):
    every = F.lit(True)
    assert hn.hard_negatives(table(spark, []), every).count() == 0
    assert hn.hard_negatives(table(spark, [(1, [0.5], 1), (2, [0.4], 2)]), every).count() == 0
    assert hn.hard_negatives(table(spark, [(1, [0.5], 1), (2, [0.4], 1)]), F.lit(False)).count() == 0
