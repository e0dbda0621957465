"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

``repetition_signals`` measures whole texts.  For each n-gram length it hashes
every window of words and sums the characters of words inside windows that
repeat an earlier one.  A text is rejected when such a share, or the share of
characters in repeated lines, is above its limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.tokens import Slab, SpanHasher, repeats, slabs
from freshet.sources.inputs import load

#: Largest share of a text's word characters inside repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
#: Texts with fewer words are rejected.
MIN_WORDS = 20
#: Largest percentage of words inside windows of ``REPEAT_WINDOW`` words that occur twice.
REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, repeat_share double, line_share double, kept boolean"


def covered(slab: Slab, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Words inside n-grams that occur twice in their text, and inside those that repeat an earlier one."""
    owner = slab.word_owner()
    first = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :]) if len(owner) >= n else np.zeros(0, int)
    found = repeats(owner[first], SpanHasher(slab.words)(first, first + n))
    out = []
    for flags in found:
        depth = np.zeros(len(owner) + 1, np.int64)
        depth[first[flags]] += 1
        depth[first[flags] + n] -= 1
        out.append(np.cumsum(depth[:-1]) > 0)
    return out[0], out[1]


def repeated_lines(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and the bytes in them."""
    breaks = np.flatnonzero(slab.data == 10)
    starts = np.sort(np.r_[slab.offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[breaks, slab.offsets[1:]])
    worded = np.searchsorted(slab.starts, ends) > np.searchsorted(slab.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(slab.offsets, starts, side="right") - 1
    earlier = repeats(owner, slab.span_hash(starts, ends))[1]
    counts = np.bincount(owner[earlier], minlength=len(slab))
    return counts, np.bincount(owner[earlier], (ends - starts)[earlier], minlength=len(slab))


def _measure(slab: Slab) -> list[np.ndarray]:
    lengths = slab.word_lengths()
    n_words, chars = np.diff(slab.bounds), slab.per_text(lengths)
    n_lines, line_bytes = repeated_lines(slab)
    n_repeat = slab.per_text(covered(slab, REPEAT_WINDOW)[0])
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > REPEAT_PERCENT * n_words)
    line_share = line_bytes / np.maximum(np.diff(slab.offsets), 1)
    worst, failed = np.zeros(len(slab)), line_share > LINE_LIMIT
    for n, limit in NGRAM_LIMITS.items():
        share = slab.per_text(lengths * covered(slab, n)[1]) / np.maximum(chars, 1)
        worst, failed = np.maximum(worst, share), failed | (share > limit)
    return [n_words, chars, slab.count(_SYMBOLS[slab.data]), n_lines, n_repeat, base_failed, worst, line_share, ~base_failed & ~failed]


def repetition_signals(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of repetition figures and a verdict per row of ``docs``.

    Null and empty texts have no words: their figures are 0 and they are not
    kept.  Only ``key`` and ``text`` are read, so other columns may have any
    name.  Repeated rows are judged alike, one result row each.
    """
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, {_COLUMNS}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, slab in slabs(batch.column(1)):
                rows = [pa.array(x if x.dtype != np.int32 else x.astype(np.int64)) for x in _measure(slab)]
                names = [key, *(c.split()[0] for c in _COLUMNS.split(", "))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(slab)), *rows], names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_signals(load(spark, folder, "documents"))
