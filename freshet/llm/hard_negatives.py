"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Anchors and candidates are dealt to cells of bounded size, and every anchor
meets every candidate in exactly one cell.  There, tiles of anchors are
multiplied with tiles of candidates by Strassen's recursion on 64-bit
integers, so scores are exact and don't depend on the order of additions.

Each cell keeps small heaps: the best rows of an anchor's own label, and then,
for each of these positives, the best rows of other labels whose score lies in
the positive's window.  Heaps of different cells merge into those of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from freshet.llm.spread import keep
from freshet.sources.inputs import load

#: Vectors are rounded down to multiples of one part in so many.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of its positive.
WINDOW = (50, 95)
#: Rows per cell, at most about; a cell of 64-dimensional vectors takes some 30 MB.
CELL_ANCHORS, CELL_ROWS = 16384, 32768
#: Anchors and candidates multiplied at a time.
TILE_ANCHORS, TILE_ROWS = 256, 4096
#: Matrices with a side no longer than this are multiplied directly.
SMALL = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; sides that don't halve evenly are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return strassen(a, b)[:rows, :columns]
    m, k, n = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    diagonal = strassen(a11 + a22, b11 + b22)
    lower_left, upper_right = strassen(a21 + a22, b11), strassen(a11 + a12, b22)
    right, left = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    out = np.empty((rows, columns), np.int64)
    out[:m, :n] = diagonal + left - upper_right + strassen(a12 - a22, b21 + b22)
    out[:m, n:] = right + upper_right
    out[m:, :n] = lower_left + left
    out[m:, n:] = diagonal - lower_left + right + strassen(a21 - a11, b11 + b12)
    return out


def rounded_vectors(rows: DataFrame, anchors: Column, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, codes, anchor) of the rows that take part."""
    codes = F.transform(F.col(vector), lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    # Hundredfold scores fit 64 bits if components stay below this.
    limit = F.sqrt(F.lit(2.0**55) / F.greatest(F.size(vector), F.lit(1))) / SCALE
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))
    present = rows.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    return present.select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), codes.alias("codes"), F.coalesce(anchors, F.lit(False)).alias("anchor")
    )


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a cell as rows, the shorter ones padded with zeros."""
    codes = table.column("codes").combine_chunks()
    sizes = np.diff(codes.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = codes.flatten().to_numpy()
    return out


def _first(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest wanted scores of each row; of equal ones the first columns."""
    low = np.where(wanted, scores, np.iinfo(np.int64).min)
    if low.shape[1] > k:
        least = np.partition(low, -k, axis=1)[:, -k]
        wanted = wanted & (scores >= least[:, None])
    row, column = np.nonzero(wanted)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Scores of the cell's anchors (first anchor's number, scores, ids and labels of the candidates), tile by tile."""
    width = max(int(np.diff(t.column("codes").combine_chunks().offsets.to_numpy()).max(initial=1)) for t in (anchors, rows))
    rows = rows.sort_by("id")
    a, b = _matrix(anchors, width), _matrix(rows, width).T
    ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
    for i in range(0, len(a), TILE_ANCHORS):
        for j in range(0, b.shape[1], TILE_ROWS):
            part = slice(j, j + TILE_ROWS)
            yield i, strassen(a[i : i + TILE_ANCHORS], b[:, part]), ids[part], labels[part]


def _best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    own, label = (anchors.column(c).to_numpy() for c in ("id", "label"))
    found = []
    for i, scores, ids, labels in _tiles(anchors, rows):
        here = slice(i, i + len(scores))
        row, column = _first(scores, (label[here, None] == labels) & (own[here, None] != ids), POSITIVES)
        found.append((own[here][row], ids[column], scores[row, column]))
    anchor, positive, score = (np.concatenate(c) for c in zip(*found))
    return pa.table({"anchor": anchor, "positive": positive, "positive_score": score})


def _best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    own, label = (anchors.column(c).to_numpy() for c in ("id", "label"))
    positives = anchors.column("positives").combine_chunks()
    whose = np.repeat(np.arange(len(own)), np.diff(positives.offsets.to_numpy()))
    positive, reached = (positives.flatten().field(c).to_numpy() for c in ("positive", "positive_score"))
    found = []
    for i, scores, ids, labels in _tiles(anchors, rows):
        other = label[i : i + len(scores), None] != labels
        these = np.flatnonzero((whose >= i) & (whose < i + len(scores)))
        for place in range(POSITIVES):
            at = these[np.arange(len(these)) - np.searchsorted(whose[these], whose[these]) == place]
            line, bound = scores[whose[at] - i], reached[at, None]
            inside = (WINDOW[0] * bound <= 100 * line) & (100 * line <= WINDOW[1] * bound) & other[whose[at] - i]
            row, column = _first(line, inside, NEGATIVES)
            found.append((own[whose[at]][row], positive[at][row], reached[at][row], ids[column], line[row, column]))
    columns = (np.concatenate(c) for c in zip(*found))
    return pa.table(dict(zip(("anchor", "positive", "positive_score", "negative", "negative_score"), columns)))


def _in_cells(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], search, schema: str) -> DataFrame:
    """Run ``search`` once for each part of the anchors with each part of the rows."""
    n_anchors, n_rows = (size // most + 1 for size, most in zip(sizes, (CELL_ANCHORS, CELL_ROWS)))
    if n_rows < rows.sparkSession.sparkContext.defaultParallelism:  # small tables too are worth every core
        n_rows = min(rows.sparkSession.sparkContext.defaultParallelism, sizes[1] // TILE_ROWS + 1)
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    a = anchors.withColumn("cell_a", deal(n_anchors)).withColumn("cell_b", every(n_rows))
    b = rows.withColumn("cell_b", deal(n_rows)).withColumn("cell_a", every(n_anchors))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if len(left) and len(right) else empty

    empty = pa.table({name: pa.array([], pa.int64()) for name in (c.split()[0] for c in schema.split(", "))})
    return a.groupBy("cell_a", "cell_b").cogroup(b.groupBy("cell_a", "cell_b")).applyInArrow(run, schema)


def _merged(heaps: DataFrame, owner: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` best rows of each owner over all heaps, with their rank from 1."""
    order = Window.partitionBy(*owner).orderBy(F.desc(score), tie)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per anchor and positive up to three hard negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``anchors`` is a condition that picks the anchors among ``rows``.  A score
    is the inner product of two vectors whose components were multiplied by
    256 and rounded down.  An anchor's positives are the five other rows of
    its label that score highest.  The negatives of a positive are rows of other
    labels that score highest within 50 to 95 percent of the positive's score.
    Ties go to the smaller key.

    Rows without a label or vector, or with a component that is null, not
    finite or too large for 64-bit scores, take no part.  Shorter vectors count
    as padded with zeros.  Anchors without positives, and positives without
    negatives, give no rows.  ``key`` must be an integer without repeats.
    """
    vectors = keep(rounded_vectors(rows, anchors, key, vector, label), "vectors")
    chosen = vectors.where("anchor")
    sizes = chosen.count(), vectors.count()
    near = _in_cells(chosen, vectors, sizes, _best_positives, "anchor long, positive long, positive_score long")
    near = _merged(near, ["anchor"], "positive_score", "positive", POSITIVES)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    chosen = keep(chosen.join(near, "id"), "positives")
    hard = _in_cells(chosen, vectors, sizes, _best_negatives, "anchor long, positive long, positive_score long, negative long, negative_score long")
    hard = _merged(hard, ["anchor", "positive"], "negative_score", "negative", NEGATIVES)
    ids = {f"{name}_id": F.col(name).cast(rows.schema[key].dataType) for name in ("anchor", "positive", "negative")}
    return hard.select(*[ids[c].alias(c) if c in ids else c for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])
