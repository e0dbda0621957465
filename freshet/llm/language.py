"""Language of text by a linear-chain conditional random field over its words.

Every word gets a score for each language from its affixes and inner
character n-grams and from a learned lexicon.  Learned transitions tie
neighbouring words together, and the forward-backward algorithm turns both
into the probability of each language at each word.  Text that switches
language is thus labelled word by word; a document's language is the one with
the largest share of its words.

The model is trained on a bounded sample of labelled rows.  Its sequences
join short runs of words from different rows, so that switches are learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.tokens import Slab, mix, slabs
from freshet.sources.inputs import load

UNKNOWN = "und"
#: About so many labelled rows of each language are used for training, none longer than ``SAMPLE_CHARS``.
SAMPLE_ROWS, SAMPLE_CHARS = 250, 20_000

_BITS = 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_TRIGRAM, _FOURGRAM = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Features:
    """Feature numbers of the words of a slab: byte n-grams with word edges, and the word itself."""

    def __init__(self, slab: Slab):
        letter = _LETTER[slab.data]
        padded = np.r_[np.zeros(2, np.uint8), np.where(letter, slab.data, 0), np.zeros(2, np.uint8)].astype(np.uint64)
        three = padded[1:-3] | padded[2:-2] << np.uint64(8) | padded[3:-1] << np.uint64(16)
        four = three | padded[4:] << np.uint64(24)
        at = np.flatnonzero(letter)
        shift = np.uint64(64 - _BITS)
        self.three = (three[at] * _TRIGRAM >> shift).astype(np.int64)
        self.four = (four[at] * _FOURGRAM >> shift).astype(np.int64)
        first = np.searchsorted(at, slab.starts)
        last = np.searchsorted(at, slab.ends)
        self.lettered = last > first
        self.first = first[self.lettered]
        self.lengths = (last - first)[self.lettered]
        self.lexicon = (slab.words[self.lettered] >> shift).astype(np.int64)


class Crf:
    """Weights by language and feature, and transition scores between languages."""

    def __init__(self, languages: list[str]):
        self.languages, n = languages, len(languages)
        self.three, self.four, self.lexicon = (np.zeros((n, 1 << _BITS), np.float32) for _ in range(3))
        self.moves = np.eye(n)

    def emissions(self, f: Features) -> np.ndarray:
        """Scores (word with a letter, language)."""
        out = np.zeros((len(f.first), len(self.languages)))
        for k in range(len(self.languages) if len(out) else 0):
            out[:, k] = np.add.reduceat(self.three[k][f.three] + self.four[k][f.four], f.first) + self.lexicon[k][f.lexicon]
        return out

    def marginals(self, scores: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Probability of each language at each word; ``opens`` flags words that begin a sequence.

        The words are laid out in rows.  The product of each row's step
        matrices carries the state over it, so all rows advance together.
        """
        n, k = scores.shape
        if not n:
            return scores
        width = int(np.ceil(np.sqrt(n)))
        height = -(-n // width)
        step = np.ones((height * width, k))
        step[:n] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
        start = np.ones(height * width, bool)
        start[:n] = opens
        step, start = step.reshape(height, width, k), start.reshape(height, width, 1)
        moves = np.exp(self.moves - self.moves.max())
        over = np.repeat(np.eye(k)[None], height, 0)
        for t in range(width):
            over = np.where(start[:, t, :, None], over.sum(2, keepdims=True), over @ moves) * step[:, t, None, :]
            over /= over.sum((1, 2), keepdims=True)
        ahead, behind = np.ones((height, k)) / k, np.ones((height, k)) / k
        for r in range(1, height):
            ahead[r] = ahead[r - 1] @ over[r - 1]
            ahead[r] /= ahead[r].sum()
            back = over[height - r] @ behind[height - r]
            behind[height - r - 1] = back / back.sum()
        forward = np.empty_like(step)
        state = ahead
        for t in range(width):
            state = np.where(start[:, t], state.sum(1, keepdims=True), state @ moves) * step[:, t]
            state = state / state.sum(1, keepdims=True)
            forward[:, t] = state
        state = behind
        for t in range(width - 1, -1, -1):
            forward[:, t] *= state
            state = step[:, t] * state
            state = np.where(start[:, t], state.sum(1, keepdims=True), state @ moves.T)
            state = state / state.sum(1, keepdims=True)
        out = forward.reshape(-1, k)[:n]
        return out / out.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, batch_words: int = 20_000, run_words: int = 12) -> Crf:
    """Fit a field to whole texts of one language each, by gradient ascent on its likelihood."""
    model = Crf(sorted(set(labels)))
    number = {language: k for k, language in enumerate(model.languages)}
    rng = np.random.default_rng(11)
    runs = []
    for text, label in zip(texts, labels):
        words = text.split()
        cuts = np.cumsum(rng.geometric(1 / run_words, len(words) // run_words + 1))
        runs += [(" ".join(w), len(w), number[label]) for w in np.split(np.array(words, object), cuts[cuts < len(words)]) if len(w)]
    squares = {name: np.full_like(getattr(model, name), 1e-2) for name in ("three", "four", "lexicon", "moves")}
    for _ in range(epochs):
        order, batch, size = rng.permutation(len(runs)), [], 0
        for i, at in enumerate(order):
            batch.append(runs[at])
            size += runs[at][1]
            if size >= batch_words or i == len(order) - 1:
                _ascend(model, squares, batch)
                batch, size = [], 0
    return model


def _ascend(model: Crf, squares: dict[str, np.ndarray], batch: list[tuple[str, int, int]]) -> None:
    slab = _slab(pa.array([" ".join(text for text, _, _ in batch)]))
    f, k = Features(slab), len(model.languages)
    truth = np.repeat([label for _, _, label in batch], [len(text.encode().split()) for text, _, _ in batch])[f.lettered]
    if not len(truth):
        return
    opens = np.zeros(len(truth), bool)
    opens[::200] = True
    p = model.marginals(model.emissions(f), opens)
    gap = np.eye(k)[truth] - p
    for name, at, by in (("three", f.three, np.repeat(gap, f.lengths, 0)), ("four", f.four, np.repeat(gap, f.lengths, 0)), ("lexicon", f.lexicon, gap)):
        slope = np.stack([np.bincount(at, by[:, j], 1 << _BITS) for j in range(k)]) / len(truth) * 100
        slope -= 1e-3 * getattr(model, name)
        _step(model, squares, name, slope)
    # Expected transitions use neighbouring marginals, which the strong word scores make nearly exact.
    inner = ~opens[1:]
    seen = np.eye(k)[truth[:-1]][inner].T @ np.eye(k)[truth[1:]][inner]
    local = np.exp(model.moves)
    joint = p[:-1][inner][:, :, None] * local * (p[1:] / np.maximum(p[:-1] @ local, 1e-30))[inner][:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    _step(model, squares, "moves", (seen - joint.sum(0)) / len(truth))


def _step(model: Crf, squares: dict[str, np.ndarray], name: str, slope: np.ndarray) -> None:
    squares[name] += slope**2
    setattr(model, name, (getattr(model, name) + 0.2 * slope / np.sqrt(squares[name])).astype(getattr(model, name).dtype))


def _slab(texts: pa.Array) -> Slab:
    return Slab(texts.cast(pa.large_string()))


def labelled_sample(docs: DataFrame, key: str, text: str, label: str) -> tuple[list[str], list[str]]:
    """About ``SAMPLE_ROWS`` rows of each label, the same ones in every run."""
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull() & (F.length(text) <= SAMPLE_CHARS))
    share = docs.where(F.col(label).isNotNull()).groupBy(label).agg((F.lit(SAMPLE_ROWS) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < F.col("share") * 1_000_000
    rows = labelled.join(F.broadcast(share), label).where(drawn).select(key, text, label).collect()
    rows.sort(key=lambda r: r[0])
    return [r[1] for r in rows], [r[2] for r in rows]


def identify(docs: DataFrame, model: Crf, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, lang_pred, score, shares) for every row of ``docs``.

    ``shares`` maps each language to its share of the words, ``score`` is the
    largest.  Text that is null or has no letter is ``und`` with score 0.
    Only ``key`` and ``text`` are read.  A model of no languages finds none.
    """
    if not model.languages:
        return docs.select(key, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.create_map().cast("map<string,double>").alias("shares"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key_type = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array([*field.languages, UNKNOWN], object)
        for batch in batches:
            # The blank keeps the last word of a text apart from the next text.
            texts = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(batch.column(1), "")), " ", "")
            known = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            for first, slab in slabs(texts):
                f = Features(slab)
                owner = slab.word_owner()[f.lettered]
                p = field.marginals(field.emissions(f), np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
                shares = np.stack([np.bincount(owner, p[:, k], len(slab)) for k in range(p.shape[1])], 1)
                shares = shares / np.maximum(np.bincount(owner, minlength=len(slab)), 1)[:, None]
                found = known[first : first + len(slab)]
                best = np.where(found, shares.argmax(1), len(names) - 1)
                score = np.where(found, np.minimum(shares.max(1), 1.0), 0.0)
                keys = pa.array(np.tile(names[:-1], len(slab)), pa.string())
                offsets = pa.array(np.arange(len(slab) + 1, dtype=np.int32) * (len(names) - 1))
                columns = [batch.column(0).slice(first, len(slab)), pa.array(names[best], pa.string()), pa.array(score), pa.MapArray.from_arrays(offsets, keys, pa.array(shares.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, [key, "lang_pred", "score", "shares"])

    return docs.select(key, text).mapInArrow(run, f"{key} {key_type}, lang_pred string, score double, shares map<string,double>")


def held_out(key: str = "doc_id"):
    """Rows that training must not see: a third of all keys."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1


def trained_on(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> Crf:
    """A model of the languages in ``label``, learned without the held-out rows."""
    return train(*labelled_sample(docs.where(~held_out(key)), key, text, label))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether training could have seen it."""
    docs = load(spark, folder, "documents")
    return identify(docs, trained_on(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
