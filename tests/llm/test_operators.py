"""The corpus operators against brute-force versions, round trips and held-out texts.

All texts here are made up for the tests; many are odd on purpose.
"""

import base64
import hashlib
import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freshet.llm import contamination, language, licences, line_templates, mixture, near_duplicates, repetition, tool_calls, url_rules, urls, warc
from freshet.llm.components import components
from freshet.llm.spread import keep
from freshet.llm.tokens import Slab
from freshet.session import scratch_path

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(3000)]
ODD = [None, "", "  \n\t ", "word", "Two words", "é ü x\x85y", "a\x00b c", "0 1 2", "x" * 50_000, "\n\n\n"]


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def table(spark, texts):
    """Documents with extra columns named like those that operators use inside."""
    rows = [(i, text, i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, t string, `rest of it` string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_words_are_found_and_hashed_alike_wherever_they_stand():
    texts = [*ODD, "same words here", "here same", None, prose(500)]
    slab = Slab(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    assert np.diff(slab.bounds).tolist() == [len(words) for words in expected]
    seen = {}
    for word, code in zip([w for words in expected for w in words], slab.words.tolist()):
        assert seen.setdefault(word, code) == code
    assert len(set(seen.values())) == len(seen)


def test_repetition_signals(spark):
    phrase = prose(9)
    texts = [*ODD, prose(60), f"{phrase} {prose(20)} {phrase} {prose(30)}", "\n".join([prose(12)] * 4), "#a $b | <c>\nx y\n\nx y"]
    got = by_id(repetition.repetition_signals(table(spark, texts)))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = Counter(line for line in (text or "").split("\n") if line.encode().split())
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (sum(lines.values()) - len(lines), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[len(ODD)].kept and not got[len(ODD) + 2].kept


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD)
    for _ in range(12):
        base = prose(80).split()
        for _ in range(RNG.randint(1, 9)):
            copy = list(base)
            for _ in range(RNG.randint(0, 4)):
                copy[RNG.randrange(len(copy))] = RNG.choice(VOCABULARY)
            texts.append(" ".join(copy).upper() if RNG.random() < 0.3 else "  ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = by_id(near_duplicates.near_duplicates(table(spark, texts), words=3, percent=85))
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(texts))] == [(len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_closer_pairs_among_texts_of_one_form_are_linked(spark):
    fresh = lambda n: [f"w{RNG.randrange(10**9)}" for _ in range(n)]
    form, texts = fresh(400), []
    for i in range(1100):  # any two are 0.80 similar; of the first 60, each two neighbours are 0.87 similar
        shared = fresh(17) if i % 2 == 0 else shared
        texts.append([*form, *(shared if i < 60 else fresh(17)), *fresh(31)])
    sets = [{tuple(t[k : k + 3]) for k in range(len(t) - 2)} for t in texts]
    close = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    assert all(close(i, i + 1) for i in range(0, 60, 2)) and not any(close(i, i + 1) for i in range(59, 1099))
    docs = keep(table(spark, [" ".join(t) for t in texts]), "one-form")
    got = by_id(near_duplicates.near_duplicates(docs, words=3, percent=85))
    assert [got[i].component_id for i in range(1100)] == [i - i % 2 if i < 60 else i for i in range(1100)]


def test_texts_linked_only_to_an_ordinary_member_of_a_large_group_are_found(spark):
    fresh = lambda n: [f"w{RNG.randrange(10**9)}" for _ in range(n)]
    form = fresh(400)
    copies = [form[: 5 * i + 2] + fresh(1) + form[5 * i + 3 :] for i in range(40)]  # each is 0.98 similar to the form
    edited = [c[:300] + fresh(28) + c[328:] for c in copies[5:11]]  # 0.86 similar to its copy, less to all others
    apart = [form[:300] + fresh(31) + form[331:] for _ in range(1000)]  # 0.847 similar to the form, less to the others
    texts = [*copies[:20], form, *edited, *apart, *copies[20:]]
    sets = [{tuple(t[k : k + 3]) for k in range(len(t) - 2)} for t in texts]
    close = lambda a: sum(100 * len(a & b) >= 85 * len(a | b) for b in sets)
    assert [close(s) for s in sets[21:30]] == [2] * 6 + [1] * 3
    docs = keep(table(spark, [" ".join(t) for t in texts]), "large-group")
    got = by_id(near_duplicates.near_duplicates(docs, words=3, percent=85))
    assert [got[i].component_id for i in range(len(texts))] == [0] * 27 + list(range(27, 1027)) + [0] * 20


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (60, 50), (50, 60), (60, 50)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(60, 50)}


def test_recurring_lines_stay_in_one_document(spark):
    notice, passage = "Accept all cookies to read on.", ". ".join(prose(12).capitalize() for _ in range(5)) + "."
    own = [prose(15) for _ in range(5)]
    texts = [*ODD, f"{own[0]}\n{notice}", f"{notice}\n{own[1]}", f"{own[2]}. {passage} {own[3]}", f"{own[4]}. {passage}", "Page 1 of 20 was printed today.", "Page 3 of 99 was printed today."]
    got = by_id(line_templates.without_recurring_lines(table(spark, texts)))
    n = len(ODD)
    assert [got[i].text for i in range(n + 1)] == texts[: n + 1]
    assert got[n + 1].text == f"\n{own[1]}" and got[n + 2].text == texts[n + 2]
    assert got[n + 3].text.strip() == f"{own[4]}." and got[n + 4].text == texts[n + 4] and got[n + 5].text == ""
    assert all(got[i]["t"] == texts[i] for i in range(len(texts)))


def test_long_lines_that_differ_in_some_fields_are_one_template(spark):
    words = prose(20).split()
    changed = [*words[:7], "other", *words[8:]]
    got = by_id(line_templates.without_recurring_lines(table(spark, [" ".join(words), " ".join(changed), prose(20)])))
    assert [bool(got[i].text) for i in range(3)] == [True, False, True]


def test_short_lines_and_passages_that_break_off_recur_too(spark):
    short = "Go on. All here. Sign up. See more."
    passage = prose(90)
    own = [prose(15) for _ in range(6)]
    texts = [f"{own[0]}\nRights reserved.", f"Rights reserved.\n{own[1]}", f"{own[2]}. {short} {own[3]}", f"{own[4]}. {short} {own[5]}", f"Go on. {prose(9)}.", f"{prose(30)} {passage} {prose(30)}", f"{prose(20)} {passage} {prose(40)}"]
    got = by_id(line_templates.without_recurring_lines(table(spark, texts), sentence_docs=2))
    assert [got[i].text for i in (0, 2, 4, 5)] == [texts[i] for i in (0, 2, 4, 5)]
    assert got[1].text == f"\n{own[1]}" and got[3].text == f"{own[4]}. {own[5]}"
    left = got[6].text.split()
    assert left[:20] == texts[6].split()[:20] and left[-40:] == texts[6].split()[-40:] and len(left) <= 60 + 2 * 24


def test_common_sentences_stay_in_running_text(spark):
    said, sign = "He did not know what to say.", "Sign up for our letter today."
    texts = [f"{prose(20)}. {said} {prose(20)}." for _ in range(5)] + [f"{prose(20)}. {sign} {prose(20)}." for _ in range(line_templates.SENTENCE_DOCS)]
    got = by_id(line_templates.without_recurring_lines(table(spark, texts)))
    assert [got[i].text for i in range(6)] == texts[:6]
    assert [got[i].text for i in range(6, len(texts))] == [t.replace(f"{sign} ", "") for t in texts[6:]]


def test_near_copies_can_be_spared(spark):
    notice, first = prose(70), prose(300).split()
    copies = [" ".join([*first[:k], "changed", *first[k + 1 :]]) for k in (0, 90, 180)]
    texts = [f"{prose(200)}\n{notice}", *[f"{copy}\n{notice}" for copy in copies], copies[0], f"{' '.join(first[:60])} {prose(300)}"]
    got = by_id(line_templates.without_recurring_lines(table(spark, texts), spare_copies=True))
    # The notice goes from all but the first text, and a copied passage from an otherwise different one.
    assert [got[i].text for i in range(5)] == [texts[0], *[f"{copy}\n" for copy in copies], copies[0]]
    assert len(got[5].text.split()) < 300 + 24 + 24


def test_rows_of_different_figures_stay(spark):
    row = lambda k, n: " ".join(str(k * 100 + i) for i in range(n))
    labelled = lambda k: " ".join(f"name{'abcdefghij'[i]} {k * 50 + i}" for i in range(10))
    tables = [f"{row(k, 6)}\n{row(k + 5, 20)}\n{labelled(k)}\n7\n{k}\n8" for k in range(3)]
    texts = [*tables, f"{prose(9)}\n{row(0, 6)}", "7"]
    got = by_id(line_templates.without_recurring_lines(table(spark, texts)))
    assert [got[i].text for i in (0, 1, 2, 4)] == [*tables, "7"]
    assert got[3].text == texts[3].split("\n")[0] + "\n"


def test_language_of_held_out_and_mixed_text(spark):
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ße", "grö", "schi", "fü"]}
    speak = lambda name, n: " ".join("".join(RNG.choices(sounds[name], k=3)) for _ in range(n))
    model = language.train([speak(name, 60) for name in sounds for _ in range(20)], [name for name in sounds for _ in range(20)])
    texts = [speak("aa", 30), speak("bb", 30), speak("aa", 30) + " " + speak("bb", 10), *ODD]
    got = by_id(language.identify(table(spark, texts), model))
    assert [got[i].lang_pred for i in range(3)] == ["aa", "bb", "aa"]
    assert got[2].shares["bb"] == pytest.approx(0.25, abs=0.06)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or "")) and 0 <= r.score <= 1 for i, r in got.items())
    assert {r.lang_pred for r in language.identify(table(spark, texts), language.Crf([])).collect()} == {"und"}


def test_word_probabilities_equal_the_plain_recursion():
    rng = np.random.default_rng(3)
    model = language.Crf(["a", "b", "c"])
    model.moves = rng.normal(size=(3, 3))
    scores, opens = rng.normal(size=(23, 3)), np.isin(np.arange(23), [0, 5, 6])
    got = model.marginals(scores, opens)
    for low, high in ((0, 5), (5, 6), (6, 23)):
        e, m, n = np.exp(scores[low:high]), np.exp(model.moves), high - low
        forward, backward = [e[0]], [np.ones(3)]
        for t in range(1, n):
            forward.append(forward[-1] @ m * e[t])
            backward.insert(0, m @ (e[n - t] * backward[0]))
        p = np.array(forward) * np.array(backward)
        assert np.allclose(got[low:high], p / p.sum(1, keepdims=True))


def test_mix_meets_targets_without_overlap(spark):
    texts = [*ODD, *[prose(RNG.randint(1, 3000)) for _ in range(60)]]
    docs = table(spark, texts).withColumn("source", F.element_at(F.array(F.lit("b"), F.lit("a"), F.lit(None), F.lit("b")), (F.col("doc_id") % 4 + 1).cast("int")))
    mix = mixture.mix_sources(docs, (3, 1, 2))
    sizes = Counter()
    for i, text in enumerate(texts):
        sizes[["b", "a", None, "b"][i % 4]] += len((text or "").encode().split())
    assert [(s.name, s.size) for s in mix.sources] == [("a", sizes["a"]), ("b", sizes["b"]), (None, sizes[None])]
    pieces = mix.pieces.collect()
    taken = Counter()
    uses = Counter((p.id, p["first"] + k) for p in pieces for k in range(p.words))
    for p in pieces:
        taken[["b", "a", None, "b"][p.id % 4]] += p.words
    assert all(abs(taken[s.name] - s.target) <= 1 for s in mix.sources) and max(uses.values()) <= 2
    assert sorted(pieces) == sorted(mixture.mix_sources(docs, (3, 1, 2)).pieces.collect())
    cut = mixture.mixed_texts(docs, mix).collect()
    assert sum(len(r.text.encode().split()) for r in cut) == sum(taken.values())
    assert all(r.text in texts[r.doc_id] and r["rest of it"] == "x" for r in cut)


def test_targets_and_shards():
    assert mixture.targets([100, 100, 0, 1000], [1, 1, 1, 2], 1.5, 2) == [200, 200, 0, 1400]
    held = [mixture.shard_quotas([50, 7, 900], 5, k, 1) for k in range(5)]
    assert (sum(n for _, n in held) == [50, 7, 900]).all() and all((held[k][0] + held[k][1] == held[k + 1][0]).all() for k in range(4))
    assert sorted(mixture.permuted(np.arange(1000), 1000, 3)) == list(range(1000)) and mixture.permuted(np.arange(1), 1, 3) == [0]


def test_benchmark_items_are_found_despite_substitutions(spark):
    items = [prose(30), prose(15), prose(4), None, ""]
    changed = items[0].split()
    for k in (4, 13, 22):
        changed[k] = "other"
    texts = [*ODD, f"{prose(50)} {items[0]} {prose(50)}", f"{prose(9)}\n{' '.join(changed).upper()}!", items[1], prose(300), items[2]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.n_equal) for r in contamination.benchmark_overlaps(table(spark, texts), bench).collect()}
    n = len(ODD)
    assert got == {(n, 0): (50, 30), (n + 1, 0): (9, 27), (n + 2, 1): (0, 15)}


def test_quoted_parts_and_short_items_are_found(spark):
    items = [prose(300), prose(60), prose(9)]
    long, split = items[0].split(), items[1].split()
    texts = [f"{prose(40)} {' '.join(long[100:125])} {prose(40)}", " ".join([*split[:20], "new", *split[20:40], "new", "new", *split[40:]]), f"{prose(3)} {items[2]} {prose(3)}", items[2], prose(200), " ".join(long[:5])]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.benchmark_overlaps(table(spark, texts), bench).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 2)}


PAGES = [(1, "http://A.example.org/x?q=1#f", "same"), (2, "http://b.org", "same"), (3, None, None), (4, "no host", ""), (5, "http://b.org", "é" * 9000), (6, "http://b.org", "same"), (7, "http://c.org/a b\r\nc", "x\r\n\r\ny")]


def test_archived_pages_come_back_through_the_index(spark):
    pages, root = spark.createDataFrame(PAGES, "page_id long, url string, html string"), scratch_path(spark, "archive")
    captures = warc.write_archives(pages, f"{root}/warc", "2026-01-01T00:00:00Z")
    directory = warc.build_index(captures, f"{root}/index")
    get = lambda keys: {r.id: r for r in warc.read_records(warc.look_up(keys, directory)).collect()}
    got = get(pages.select(urls.sort_key("url").alias("url_key")))
    first = {"same": 6, "": 4}
    for page, _, html in PAGES:
        data, response = (html or "").encode(), first.get(html or "", page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), digest, None if response == page else response)
        assert r.record_type == ("response" if response == page else "revisit") and r.payload == (data if response == page else None)
    assert set(get(spark.createDataFrame([("org,b)",), ("org,nowhere)",), (None,)], "url_key string"))) == {2, 5, 6}


def test_url_rules(spark):
    addresses = ["http://x.example.org/es/1", "https://ORG/", "http://a.com/deals", "http://a.com/de/x", "http://a.com/fr/?u=http://b", "org/es", None, "http://notexample.org/en/1", "http://example.org/en/12#x"]
    addresses += [f"http://spam{i % 3}.net/pills/{i}" for i in range(60)] + [f"http://site{i}.net/news/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    labels = pages.where("url like '%.net%' and page_id % 2 = 0").select("page_id", F.col("url").contains("pills").alias("blocked"))
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(9)] == [
        ("example.org/es/", "block"), ("org/", "allow"), (None, "allow"), ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow"), (None, "allow"), ("org/", "allow"), ("example.org/en/1", "block")]
    assert (got[0].host, got[0].path, got[5].host, got[6].path) == ("x.example.org", "/es/1", "", "")
    assert all(got[i].verdict == ("block" if "pills" in addresses[i] else "allow") for i in range(9, len(addresses)))


def test_licences_are_read_or_inherited(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.py", "print"), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."), (4, "a/y.py", "x\nLicensed under CC BY-NC 4.0.\n"), (5, "z.py", prose(50)), (6, None, None), (7, "a/b/c/d.py", "")]
    got = {r.id: (r.licence, r.inherited_from) for r in licences.file_licences(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("CC-BY-NC-4.0", None), 5: (None, None), 6: (None, None), 7: ("Apache-2.0", "a/b")}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda *calls: json.dumps({"tool_calls": [dict(zip(("id", "name", "arguments", "after"), c)) for c in calls]})
    answer = lambda call_id, content: json.dumps({"tool_call_id": call_id, "content": content})
    rows = [
        (1, 3, "assistant", call(("a", "add", {"y": 2, "x": 1}), ("b", "add", {"x": "1", "z": 0}, "a"))), (1, 1, "assistant", call(("c", "add", {"x": 1.5}, "b"))),
        (1, 2, "tool", answer("a", {"q": [1], "p": None})), (1, 2, "tool", answer("a", {"q": [1], "p": None})), (2, 0, "assistant", call(("a", "none", [1], "lost"), ("r", "add", {"x": 1}, "s"), ("s", "add", [1], "r"))),
        (2, 1, "user", "{not json"), (2, 2, "assistant", None), (None, None, None, None), (2, 3, "tool", ""),
    ]
    tools = spark.createDataFrame([("add", {"x": "number", "y": "integer"}, ["x"])], "name string, types map<string,string>, required array<string>")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.linked_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): 1, (2, "r"): None, (2, "s"): None}
    assert got[1, "a"].record == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":{"p":null,"q":[1]}}' and got[1, "a"].answered and not got[1, "b"].answered
    assert got[1, "b"].errors == ["unknown: z", "wrong type: x"] and got[1, "c"].errors == []
    assert got[2, "a"].errors == ["unknown tool", "builds on a missing call"] and got[2, "s"].errors == ["arguments are not an object", "circular"]


def test_tool_calls_that_use_an_id_again_stay_apart(spark):
    # Made-up transcript: id "a" starts over in turn 4, and turn 6 was logged with two texts.
    call = lambda i, x, after=None: json.dumps({"tool_calls": [{"id": i, "name": "add", "arguments": {"x": x}, "after": after}]})
    answer = lambda i, content: json.dumps({"tool_call_id": i, "content": content})
    rows = [
        (1, 0, "assistant", call("a", 1)), (1, 0, "assistant", call("a", 1)), (1, 1, "tool", answer("a", "one")), (1, 2, "assistant", call("b", 2, "a")),
        (1, 4, "assistant", call("a", 3, "a")), (1, 5, "tool", answer("a", "two")), (1, 5, "tool", answer("a", "three")),
        (1, 6, "assistant", call("c", 4, "a")), (1, 6, "assistant", call("c", 5)),
    ]
    tools = spark.createDataFrame([("add", {"x": "number"}, ["x"])], "name string, types map<string,string>, required array<string>")
    calls = tool_calls.linked_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tools).collect()
    got = sorted((r.turn, json.loads(r.record)["arguments"]["x"], r.step, json.loads(r.record).get("result"), json.loads(r.record).get("results")) for r in calls)
    assert got == [(0, 1, 0, "one", None), (2, 2, 1, None, None), (4, 3, 1, None, ["three", "two"]), (6, 4, 2, None, None), (6, 5, 0, None, None)]
    assert all(r.errors == [] for r in calls)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, []).withColumn("source", F.lit("s"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    root = scratch_path(spark, "archive")
    results = [
        repetition.repetition_signals(docs), near_duplicates.near_duplicates(docs), line_templates.without_recurring_lines(docs),
        mixture.mixed_texts(docs, mixture.mix_sources(docs, (1,))), contamination.benchmark_overlaps(docs, spark.createDataFrame([], "item_id long, text string")),
        language.identify(docs, language.trained_on(docs, label="t")), url_rules.judge_urls(pages, pages.select("page_id", F.lit(True).alias("blocked"))),
        warc.read_records(warc.look_up(pages.select(urls.sort_key("url").alias("url_key")), warc.build_index(warc.write_archives(pages, f"{root}/warc", "2026-01-01T00:00:00Z"), f"{root}/index"))),
        licences.file_licences(docs.withColumn("path", F.col("t")), "doc_id"),
    ]
    assert [df.count() for df in results] == [0] * len(results)
