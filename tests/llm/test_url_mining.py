"""Mined URL rules against a search of all token combinations, and on deep paths."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from freshet.llm import url_rules


def brute_force(baskets, blocked):
    """The highest confidence of any frequent combination of tokens that each URL has, if it is enough for a rule."""
    seen, bad = Counter(), Counter()
    subsets = [[c for n in range(1, len(b) + 1) for c in combinations(b, n)] for b in baskets]
    for found, block in zip(subsets, blocked):
        if block is not None:
            seen.update(found)
            bad.update(found if block else [])
    least = url_rules.MIN_SUPPORT * sum(b is not None for b in blocked)
    rules = {c: bad[c] / seen[c] for c in bad if bad[c] >= least and bad[c] / seen[c] >= url_rules.MIN_CONFIDENCE}
    return [max((rules[c] for c in found if c in rules), default=None) for found in subsets]


def test_mined_rules_match_a_search_of_all_combinations(spark):
    rng = random.Random(3)
    urls = [f"http://s{rng.randrange(4)}.net/" + "/".join(rng.sample("abcde", rng.randint(0, 3))) for _ in range(300)]
    urls += ["http://s1.net/twin/pair/a"] * 5 + ["http://s2.net/b/twin/pair"] * 4
    blocked = [None if i % 5 == 0 else ("a" in u and "b" in u) or "twin" in u for i, u in enumerate(urls)]
    pages = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate(zip(urls, blocked))], "page_id long, url string, blocked boolean")
    baskets = [r[0] for r in pages.orderBy("page_id").select(url_rules.url_tokens()).collect()]
    got = {r.page_id: r for r in url_rules.judge_urls(pages.drop("blocked"), pages).collect()}
    for i, best in enumerate(brute_force(baskets, blocked)):
        assert (got[i].verdict, got[i].confidence) == ("allow" if best is None else "block", best), urls[i]


def test_deep_paths_are_mined_as_one_token(spark):
    deep = "/".join(f"level{chr(97 + i)}" for i in range(26)) + "/x/y/z/w"
    urls = [f"http://deep.net/{deep}/{i}" if i % 2 else f"http://flat{i}.net/news" for i in range(100)]
    urls.append("http://new.net/levelc")  # one of the tokens that were only seen together
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id < 80").select("page_id", F.col("url").contains("deep").alias("blocked"))
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labels).collect()}
    assert got == {i: "block" if "level" in u else "allow" for i, u in enumerate(urls)}
