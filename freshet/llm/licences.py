"""Licences of a tree of files: stated in their headers, or inherited from the nearest licence file above them.

Every line of every file is compared with licence statements by the cosine of
sparse TF-IDF vectors.  Inverse document frequencies come from the scanned
files themselves.  A file without a statement inherits from the nearest
directory above it that has a licence file, found by joining on paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from freshet.llm.spread import join_one, keep
from freshet.llm.tokens import Slab, running, slabs

#: Licence statements as they stand in file headers, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
#: Least cosine of a line and a statement.
MIN_COSINE = 0.75
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)(\.\w+)?$"

# Letters, digits and line breaks stay; A-Z becomes lower case and everything else a blank.
_BYTES = np.full(256, 32, np.uint8)
for _kept in (range(48, 58), range(97, 123), range(128, 256), (10,)):
    _BYTES[[*_kept]] = [*_kept]
_BYTES[65:91] = np.arange(97, 123)


def _slab(text: str) -> Slab:
    return Slab(pa.array([text]), _BYTES)


class _Statements:
    """The words of all statements, and each statement as a weighted vector over them."""

    def __init__(self, statements: Sequence[tuple[str, str]], counts: dict[int, int], n_files: int):
        self.names = [name for name, _ in statements]
        words = [_slab(text).words for _, text in statements]
        self.words = np.unique(np.concatenate(words))
        found = np.array([counts.get(i, 0) for i in range(len(self.words))] + [0])
        self.idf = np.log((1 + n_files) / (1 + found)) + 1  # the last is that of any other word
        self.weights = np.zeros((len(words), len(self.words) + 1))
        for row, held in enumerate(words):
            np.add.at(self.weights[row], np.searchsorted(self.words, held), 1)
        self.weights *= self.idf
        self.weights /= np.linalg.norm(self.weights, axis=1, keepdims=True)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's place in the vectors; words of no statement share the last one."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words))

    def best(self, slab: Slab) -> list[tuple[int, str, float]]:
        """(text number, licence, cosine) of the closest line of each text that has one close enough."""
        n = len(slab.words)
        breaks = running(slab.data == 10)[slab.starts] if n else np.zeros(0, int)
        owner = slab.word_owner()
        first = np.flatnonzero(np.r_[True, (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])]) if n else np.zeros(0, int)
        after = np.r_[first[1:], n][: len(first)]
        numbers = self.numbers(slab.words)
        weights = self.idf[numbers]
        if not n:
            return []
        # Repeated words only lengthen a line's vector, so no line's cosine is above this.
        length = np.sqrt(np.add.reduceat(weights**2, first))
        most = np.max([np.add.reduceat(w[numbers] * weights, first) for w in self.weights], axis=0) / length
        found: dict[int, tuple[float, str]] = {}
        for line in np.flatnonzero(most >= MIN_COSINE):
            words = slice(first[line], after[line])
            times = Counter(slab.words[words].tolist())
            norm = sum((n * self.idf[self.numbers(np.array([w], np.uint64))[0]]) ** 2 for w, n in times.items()) ** 0.5
            held = numbers[words][numbers[words] < len(self.words)]
            cosines = (self.weights[:, held] * self.idf[held]).sum(1) / norm
            top = int(cosines.argmax())
            if cosines[top] >= MIN_COSINE:
                text = int(owner[first[line]])
                found[text] = max(found.get(text, (0.0, "")), (float(cosines[top]), self.names[top]))
        return [(text, name, cosine) for text, (cosine, name) in found.items()]


def _word_counts(files: DataFrame, text: str, words: np.ndarray) -> dict[int, int]:
    """In how many files each of ``words`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, slab in slabs(batch.column(0), _BYTES):
                at = np.minimum(np.searchsorted(words, slab.words), len(words) - 1)
                known = words[at] == slab.words
                once = np.unique(slab.word_owner()[known] * len(words) + at[known])
                total += np.bincount(once % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    return {r[0]: r[1] for r in files.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect()}


def stated_licences(files: DataFrame, key: str, text: str, statements: Sequence[tuple[str, str]] = STATEMENTS) -> DataFrame:
    """Rows (key, licence, cosine) for every file with a line close to a licence statement."""
    words = _Statements(statements, {}, 0).words
    model = _Statements(statements, _word_counts(files, text, words), files.count())
    kind = files.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, slab in slabs(batch.column(1), _BYTES):
                found = model.best(slab)
                ids = batch.column(0).take(pa.array([first + f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([f[1] for f in found], pa.string()), pa.array([f[2] for f in found], pa.float64())], [key, "licence", "cosine"])

    return files.select(key, text).mapInArrow(run, f"{key} {kind}, licence string, cosine double")


def file_licences(files: DataFrame, key: str, path: str = "path", text: str = "text") -> DataFrame:
    """Rows (key, path, licence, cosine, inherited_from) for every row of ``files``.

    A licence file (LICENSE, COPYING and the like) speaks for its directory
    and all below it, unless one further down speaks otherwise; of several in
    one directory the closest match counts.  ``inherited_from`` is the
    directory a licence comes from, null for a file's own.  A null path
    inherits nothing; null and empty texts state nothing.  ``key`` names a row.
    """
    stated = keep(files.select(key, F.col(path).alias("path")).join(stated_licences(files, key, text), key, "left"), "licences")
    placed = stated.withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).withColumn("name", F.regexp_extract("path", r"[^/]*$", 0))
    speaking = placed.where(F.col("name").rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    speaking = speaking.groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("cosine", "licence")).alias("given"))

    # Ancestors are looked up once per directory, not per file.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = placed.where("path is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = join_one(folders, speaking, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given.licence"), F.length("above")).alias("from"))

    out = join_one(placed, nearest, "folder", "left")
    own = F.col("licence").isNotNull()
    return out.select(key, "path", F.coalesce("licence", "from.licence").alias("licence"), "cosine", F.when(~own, F.col("from.above")).alias("inherited_from"))
