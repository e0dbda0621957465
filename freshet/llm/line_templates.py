"""Removal of lines that recur across documents, by templates from a fixed-depth log-parsing tree.

A line is cut at sentence ends, because boilerplate is also pasted into running
text.  Each piece descends a tree of fixed depth: token count first, then its
leading tokens, then its remaining tokens with variable fields generalised:

- tokens with a digit are fields, so a number, date or id in a sentence doesn't
  tell two pieces apart;
- in long pieces any other token may be a field too.  Such a piece has two
  templates, one fixing its even positions and one its odd positions, so
  pieces that differ in fields of one kind of position meet in the other.

In rows of tables the figures are what matters.  A piece with few fixed tokens,
in all or beside its fields, is compared by its exact text.

Short pieces recur by chance inside running text.  They are compared by their
exact text, together with neighbouring pieces up to a least length, or as the
whole line if that is shorter.  Successive lines of figures count as one line,
and a few figures alone are never dropped.

Lines of several pieces are compared as a whole too.  A whole line that two
documents share was copied, but a single sentence inside running text may be
ordinary prose.  It must recur in many more documents, or stand beside a
passage that is dropped.

Passages that begin or end within sentences are found by runs of words: of the
runs that start in any stretch of a text, the one with the least hash is
compared, so two texts that share a long passage compare the same runs of it.

A template met in several documents is recurring.  Its pieces stay in the
first of these documents and are dropped from the others.  Near copies of that
first document can be spared, so that a later search still finds them whole.
They are known by a 64-bit signature, one bit for each of 64 minima over the
document's runs of five words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.spread import keep, with_group
from freshet.llm.tokens import Slab, SpanHasher, mix, running, slabs
from freshet.sources.inputs import load

#: Pieces with fewer tokens are compared together with their neighbours.
MIN_TOKENS = 5
#: From so many tokens on, half of them plus the leading ones are enough to know a template.
LONG_TOKENS = 16
LEADING = 2
#: A template fixes at least so many tokens, and its pieces have so many fixed tokens for each one with a digit.
MIN_FIXED, FIXED_PER_FIELD = 5, 2
#: Words in a compared run, and how many successive runs one is picked from: every shared passage of 50 words is found,
#: and at most 24 words at either end of it stay.
RUN_WORDS, RUN_CHOICE = 26, 25
#: Documents that must have a sentence before it is dropped from running text.
SENTENCE_DOCS = 20
#: Words in a run behind a signature, and how many bits may differ between near copies.  At a similarity of 0.8, a
#: tenth of the bits differ: of such pairs, 7 in 1,000 have more than this.
SIGNED_WORDS, COPY_BITS = 5, 12

_FIELD = np.uint64(0x5851F42D4C957F2D)
_LANES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def pieces(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each piece of the slab's texts, the word after its last, and whether it opens a line."""
    n = len(slab.words)
    line = np.zeros(n + 1, bool)
    line[slab.bounds] = True
    breaks = running(slab.data == 10)
    line[1:n] |= breaks[slab.starts[1:]] > breaks[slab.ends[:-1]] if n else False
    first = line.copy()
    first[1:n] |= _ENDS_SENTENCE[slab.data[slab.ends[:-1] - 1]] if n else False
    at = np.flatnonzero(first[:n])
    return at, np.r_[at[1:], n][: len(at)], line[at]


def _piece_templates(slab: Slab, fields: np.ndarray, starts: np.ndarray, ends: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first word, word after the last, template, inner) of pieces of at least the least length; ``fields`` flags words with a digit."""
    words = np.where(fields, _FIELD, slab.words)
    length = ends - starts
    leaf = length.astype(np.uint64)
    for k in range(LEADING):
        leaf = mix(leaf * np.uint64(31) + words[starts + k]) if len(starts) else leaf
    whole = SpanHasher(words)(starts, ends)
    position = np.arange(len(words))
    even, odd = (SpanHasher(np.where(position % 2 == k, words, np.uint64(0)))(starts, ends) for k in (0, 1))
    sums = [running(~fields & (position % 2 == k)) for k in (0, 1)]
    fixed_even, fixed_odd = (s[ends] - s[starts] for s in sums)
    swap = starts % 2 == 1
    even, odd = np.where(swap, odd, even), np.where(swap, even, odd)
    fixed_even, fixed_odd = np.where(swap, fixed_odd, fixed_even), np.where(swap, fixed_even, fixed_odd)
    long = length >= LONG_TOKENS
    fixed = fixed_even + fixed_odd
    worded = fixed >= FIXED_PER_FIELD * (length - fixed)
    one = worded & (np.where(long, fixed_even, fixed) >= MIN_FIXED)
    other = worded & long & (fixed_odd >= MIN_FIXED)
    exact = ~one & ~other
    keys = mix(leaf + np.where(long, even, whole))[one], mix(leaf - odd)[other], mix(SpanHasher(slab.words)(starts, ends) - leaf)[exact]
    starts, ends, inner = (np.r_[x[one], x[other], x[exact]] for x in (starts, ends, inner))
    return starts, ends, np.concatenate(keys), inner


def _short_runs(slab: Slab, fields: np.ndarray, starts: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word and word after the last of the least run of pieces from each short piece on, within its line.

    At the end of a line the run reaches back instead.  The third value tells
    which runs are only a part of their line.
    """
    short = np.flatnonzero(ends - starts < MIN_TOKENS)
    heads = np.flatnonzero(opens)
    fixed = running(~fields)
    figures = fixed[np.r_[starts[heads[1:]], len(fields)]] == fixed[starts[heads]]
    goes_on = np.r_[False, figures[1:] & figures[:-1]] & ~np.isin(starts[heads], slab.bounds)
    heads = heads[~goes_on]
    line = np.searchsorted(heads, short, side="right") - 1
    low, high = heads[line], np.r_[heads[1:], len(starts)][line] - 1
    last = np.minimum(np.searchsorted(ends, starts[short] + MIN_TOKENS), high)
    first = np.maximum(np.minimum(np.searchsorted(starts, ends[last] - MIN_TOKENS, side="right") - 1, short), low)
    begin, after = starts[first], ends[last]
    telling = (after - begin >= MIN_TOKENS) | (fixed[after] > fixed[begin])
    return begin[telling], after[telling], ((first > low) | (last < high))[telling]


def _picked_runs(slab: Slab, run_hash: SpanHasher) -> np.ndarray:
    """First words of the runs of words by which passages are compared."""
    n = len(slab.words) - RUN_WORDS + 1
    if n < RUN_CHOICE:
        return np.zeros(0, np.int64)
    at = np.arange(n)
    choices = np.lib.stride_tricks.sliding_window_view(run_hash(at, at + RUN_WORDS), RUN_CHOICE)
    owner = slab.word_owner()
    inside = np.flatnonzero(owner[: len(choices)] == owner[RUN_WORDS + RUN_CHOICE - 2 :])
    return np.unique(inside + choices[inside].argmin(1))


def _templates(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last, template) of all that is compared, by first word.

    Templates of pieces inside longer lines are odd numbers, all others even.
    """
    starts, ends, opens = pieces(slab)
    digits = running(_DIGIT[slab.data])
    fields = digits[slab.ends] > digits[slab.starts]
    exact = SpanHasher(slab.words)
    heads = np.flatnonzero(opens)
    size = np.diff(np.r_[heads, len(starts)])
    lines = heads[size > 1]
    inner = np.repeat(size > 1, size)
    begin = np.r_[starts, starts[lines]]
    after = np.r_[ends, ends[lines + size[size > 1] - 1]]
    inner = np.r_[inner, np.zeros(len(lines), bool)]
    enough = after - begin >= MIN_TOKENS
    found = [_piece_templates(slab, fields, begin[enough], after[enough], inner[enough])]
    if len(starts):
        first, after, part = _short_runs(slab, fields, starts, ends, opens)
        found.append((first, after, mix(exact(first, after) + (after - first).astype(np.uint64)), part))
    picked = _picked_runs(slab, exact)
    found.append((picked, picked + RUN_WORDS, mix(exact(picked, picked + RUN_WORDS) ^ _FIELD), np.zeros(len(picked), bool)))
    first, after, keys, inner = (np.concatenate(column) for column in zip(*found))
    keys = keys & ~np.uint64(1) | inner.astype(np.uint64)
    order = np.argsort(first, kind="stable")
    return first[order], after[order], keys[order].view(np.int64)


def _signatures(slab: Slab) -> np.ndarray:
    """A signature of each text, of which near copies share most bits."""
    out = np.zeros(len(slab), np.uint64)
    filled = np.flatnonzero(np.diff(slab.bounds))
    if len(filled):
        at = np.arange(len(slab.words))
        end = np.minimum(at + SIGNED_WORDS, slab.bounds[1:][slab.word_owner()])
        runs = SpanHasher(slab.words)(at, end)
        for k, lane in enumerate(_LANES):
            least = np.minimum.reduceat(runs * lane, slab.bounds[:-1][filled])
            out[filled] |= (mix(least) & np.uint64(1)) << np.uint64(k)
    return out.view(np.int64)


def _occurrences(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (template, id), each template once per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, slab in slabs(batch.column(1)):
                starts, _, keys = _templates(slab)
                owner = slab.word_owner()[starts]
                order = np.lexsort((keys, owner))
                fresh = np.ones(len(order), bool)
                fresh[1:] = (np.diff(keys[order]) != 0) | (np.diff(owner[order]) != 0)
                yield pa.RecordBatch.from_arrays([pa.array(keys[order][fresh]), pa.array(ids[first + owner[order][fresh]])], ["template", "id"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "template long, id long")


def _signed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (id, own): the signature of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, slab in slabs(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(slab)), pa.array(_signatures(slab))], ["id", "own"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, own long")


def without_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_docs: int = 2,
                            sentence_docs: int = SENTENCE_DOCS, spare_copies: bool = False) -> DataFrame:
    """``docs`` with the pieces and passages of recurring templates cut from ``text``; all rows and columns stay.

    A template is recurring once ``min_docs`` rows have it.  A sentence that is
    only a part of its line is cut if ``sentence_docs`` rows have it, or if it
    adjoins other cuts.  The row with the smallest ``key`` keeps its pieces.
    With ``spare_copies`` near copies of that row keep them too.  A
    repeat within one row is not a recurrence.  A text of nothing but recurring
    pieces becomes empty; null stays null.  ``key`` must be an integer that
    names a row.
    """
    signatures = keep(_signed(docs, key, text), "signatures") if spare_copies else None

    def with_keeper_signature(groups: DataFrame) -> DataFrame:
        return groups.join(signatures.toDF("keeper", "kept"), "keeper")

    # Neighbouring documents are dealt together, so that rows which follow each other in the shuffle compress well.
    recurring = with_group(
        _occurrences(docs, key, text), "template", F.min("id").alias("keeper"), F.count("*").alias("n"),
        having=f"n >= {min_docs:d}", then=with_keeper_signature if spare_copies else None, deal_by=F.shiftright("id", 6),
    ).where("id <> keeper")
    if spare_copies:
        recurring = recurring.join(signatures, "id").where(F.bit_count(F.col("own").bitwiseXOR(F.col("kept"))) > COPY_BITS)
    alone = F.when((F.col("template") % 2 == 0) | (F.col("n") >= sentence_docs), F.col("template"))
    cuts = recurring.groupBy("id").agg(F.collect_list("template").alias("cuts"), F.collect_list(alone).alias("alone")).where(F.size("alone") > 0)
    names = docs.columns
    held = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("t"), F.struct(*[F.col(f"`{c}`") for c in names if c != text]).alias("rest"))
    joined = held.join(cuts, "id", "left").select("t", "cuts", "alone", "rest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            cut_rows = np.flatnonzero(batch.column(1).is_valid().to_numpy(zero_copy_only=False))
            chosen = batch.column(0).take(pa.array(cut_rows))
            for first, slab in slabs(chosen):
                starts, ends, keys = _templates(slab)
                opens = np.zeros(len(slab.words) + 1, bool)
                opens[[*pieces(slab)[0], -1]] = True
                spans = np.searchsorted(starts, slab.bounds)
                for i in range(len(slab)):
                    row = int(cut_rows[first + i])
                    own = slice(spans[i], spans[i + 1])
                    recurs, alone = (np.isin(keys[own], batch.column(c)[row].values.to_numpy()) for c in (1, 2))
                    begin, after, alone = starts[own][recurs], ends[own][recurs], alone[recurs]
                    # Spans that overlap or adjoin are cut together, if one of them is cut by itself.
                    group = np.cumsum(np.r_[True, begin[1:] > np.maximum.accumulate(after)[:-1]])
                    chosen = np.isin(group, group[alone])
                    texts[row] = _cut(texts[row].encode(), slab, i, *_joined(begin[chosen], after[chosen], opens))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(3)], ["t", "rest"])

    out = joined.mapInArrow(run, joined.select("t", "rest").schema)
    return out.select(*[F.col("t").alias(c) if c == text else F.col(f"rest.`{c}`") for c in names])


def _joined(starts: np.ndarray, ends: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping spans of words as separate ones, divided where pieces begin so that line breaks between them stay."""
    low, high = int(starts.min()), int(ends.max())
    depth = np.zeros(high - low + 1, np.int64)
    np.add.at(depth, starts - low, 1)
    np.add.at(depth, ends - low, -1)
    held = np.r_[False, np.cumsum(depth) > 0]  # one place before the first word, and one after the last
    begins = held[1:] & (~held[:-1] | opens[low : high + 1])
    stops = held[:-1] & (~held[1:] | opens[low : high + 1])
    return low + np.flatnonzero(begins), low + np.flatnonzero(stops)


def _cut(text: bytes, slab: Slab, number: int, first_words: np.ndarray, after_words: np.ndarray) -> str:
    """The slab's text of that number without some spans of words and the blanks after each, line breaks excepted."""
    offset = int(slab.offsets[number])
    kept, at = [], 0
    for a, b in zip(slab.starts[first_words] - offset, slab.ends[after_words - 1] - offset):
        kept.append(text[at:a])
        at = b
        while at < len(text) and text[at] == 32:
            at += 1
    return b"".join([*kept, text[at:]]).decode()


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with recurring lines and passages removed, and how many characters that took."""
    docs = load(spark, folder, "documents").withColumn("chars_before", F.length("text"))
    out = without_recurring_lines(docs)
    return out.select("doc_id", "text", (F.col("chars_before") - F.length("text")).alias("chars_removed"))
