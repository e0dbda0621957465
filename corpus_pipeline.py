"""Turns raw documents into a training mix, stage by stage.

Every stage takes the Spark session, the documents its predecessor kept and
the folder of the raw tables, and returns a DataFrame.  Between stages the
documents are written as Parquet and read again, so a later failure never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from freshet.llm.contamination import benchmark_overlaps
from freshet.llm.language import UNKNOWN, identify, trained_on
from freshet.llm.line_templates import without_recurring_lines
from freshet.llm.mixture import CORPUS_WEIGHTS, mix_sources, mixed_texts
from freshet.llm.near_duplicates import near_duplicates
from freshet.llm.spread import keep
from freshet.sources.inputs import load

#: A document is kept if one language has at least this share of its words.
MIN_LANGUAGE_SHARE = 0.3


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought in line with their text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the labelled languages."""
    found = identify(docs, trained_on(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return docs.join(found.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines and passages that other documents have too.

    Near copies of a document stay whole, so that the next stage can tell them
    from documents that merely share a passage.  Documents left without a word
    go.
    """
    return _measured(without_recurring_lines(docs, spare_copies=True)).where(F.col("text").rlike("[^\\x20\\x09-\\x0D]"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_overlaps(docs, load(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: runs of words in shards, sources in their target shares."""
    return _measured(mixed_texts(docs, mix_sources(docs, CORPUS_WEIGHTS)))


STAGES = [
    ("language", in_known_language),
    ("recurring lines", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents under ``folder`` through all stages."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
