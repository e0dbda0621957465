"""The whole pipeline on made-up documents with copies, shared notices and benchmark passages."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from freshet.session import scratch_path

RNG = random.Random(12)
SOUNDS = {"aa": ["ka", "lo", "mi", "tu", "re", "sa", "no", "pi"], "bb": ["schi", "grö", "fül", "ße", "wun", "der", "ach", "zel"]}


def speak(lang, n):
    return " ".join("".join(RNG.choices(SOUNDS[lang], k=RNG.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark):
    """The documents after each stage, and what was planted."""
    notice, item = speak("aa", 80), speak("aa", 60)
    rows, groups = [], []

    def add(text, lang="aa"):
        rows.append((len(rows), text, lang, "web", len(text or "")))
        return len(rows) - 1

    plain = [add(speak(lang, 150), lang) for lang in SOUNDS for _ in range(40)]
    for _ in range(20):
        words = speak("aa", 250).split()
        near = [*words[:99], "kalomi", *words[100:]]
        groups.append([add(" ".join(w)) for w in (words, words, near)])
    noticed = [add(f"{speak('aa', 120)}\n{notice}") for _ in range(10)]
    leaks = [add(f"{speak('aa', 50)} {item} {speak('aa', 50)}")]
    blank = [add(None), add(""), add(" \n"), add("12 34 !")]
    folder = scratch_path(spark, "made-up")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, folder), "stage")
        after[name] = docs
    return after, plain, groups, noticed, leaks, blank, notice


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_of_each_group_of_copies_stays(stages):
    after, plain, groups, noticed, leaks, blank, _ = stages
    assert ids(after["recurring lines"]) == ids(after["language"]) == {*plain, *sum(groups, []), *noticed, *leaks}
    assert ids(after["near duplicates"]) == {*plain, *[g[0] for g in groups], *noticed, *leaks}
    assert ids(after["benchmarks"]) == {*plain, *[g[0] for g in groups], *noticed}


def test_a_shared_notice_stays_in_one_document(stages):
    after, *_, notice = stages
    assert after["recurring lines"].where(F.col("text").contains(notice)).count() == 1


def test_the_mix_has_the_columns_and_words_of_its_documents(stages):
    after = stages[0]
    mixed = after["mix"]
    assert mixed.count() > 0 and mixed.where(F.length("text") != F.col("n_chars")).count() == 0


def test_copies_of_ordinary_members_of_a_large_group_go(spark):
    fresh = lambda n: [f"w{RNG.randrange(10**9)}" for _ in range(n)]
    form = fresh(400)
    copies = [fresh(1) + form[1:] for _ in range(40)]
    edited = [c[:300] + fresh(40) + c[340:] for c in copies[5:11]]  # 0.8 similar to its copy, less to all others
    apart = [form[:300] + fresh(43) + form[343:] for _ in range(1000)]  # 0.79 similar to the form, less to the others
    texts = [*copies[:20], form, *edited, *apart, *copies[20:]]
    docs = corpus_pipeline.keep(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), "large-group")
    assert ids(corpus_pipeline.one_of_each(spark, docs, "")) == {0, *range(27, 1027)}
