"""URL filtering by hand-written rules and by association rules mined from labelled URLs.

Every URL is a set of tokens: labels of its host, segments of its path, names
of its query parameters.  FP-growth finds the token combinations that are
frequent among labelled URLs, and those that nearly always mean "block" become
rules.  A rule is filed under its rarest token, so a URL meets only the rules
filed under one of its own tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from freshet.llm.spread import keep
from freshet.llm.urls import host, path
from freshet.sources.inputs import load

#: Least share of labelled URLs that hold a combination, and of these, the share that is to be blocked.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.9

#: Rules of the crawl's editors: verdict, host and path. The longest that fits decides.
CRAWL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_BLOCK = "=block"


def fitting_rule(rules: Sequence[tuple[str, str, str]], url: str = "url") -> Column:
    """The longest rule that fits a URL, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    name, at = host(url), path(url)
    return F.coalesce(*[
        F.when(((name == h) | name.endswith("." + h)) & at.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, h, p in ordered
    ])


def url_tokens(url: str = "url") -> Column:
    """The distinct tokens of a URL, sorted; numbers count as one token."""
    segments = F.transform(F.split(path(url), "/"), lambda s: F.concat(F.lit("/"), F.regexp_replace(s, r"\d+", "0")))
    names = F.regexp_extract_all(F.coalesce(F.col(url), F.lit("")), F.lit(r"[?&]([^=&#]*)"), F.lit(1))
    tokens = F.concat(F.transform(F.split(host(url), r"\."), lambda s: F.concat(F.lit("."), s)), segments, F.transform(names, lambda s: F.concat(F.lit("?"), s)))
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: F.length(t) > 1)))


def _frequent_tokens(rows: DataFrame, tokens: str) -> DataFrame:
    """Rows (token, together, freq): frequent tokens, with those that occur in just the same rows as one entry.

    An entry is named by its first token.  There are at most as many entries as
    a URL has tokens on average, divided by the least support.
    """
    met = rows.select(F.explode(tokens).alias("token"), F.xxhash64(tokens).cast("decimal(20,0)").alias("basket"))
    counted = met.groupBy("token").agg(F.sum("basket").alias("baskets"), F.count("*").alias("freq")).where(F.col("freq") >= MIN_SUPPORT * rows.count())
    together = counted.groupBy("baskets", "freq").agg(F.array_sort(F.collect_list("token")).alias("together"))
    return keep(together.select(F.col("together")[0].alias("token"), "together", "freq"), "url-tokens")


def mine_rules(labelled: DataFrame, tokens: str, blocked: str) -> DataFrame:
    """Token combinations that call for a block: rows (head, wanted, confidence).

    ``blocked`` is a boolean column; rows where it is null teach nothing.  A
    rule is left out if part of its tokens is a rule with as much confidence.

    Tokens that always occur together, such as the segments of a deep path,
    are mined as one, since their combinations would all be the same rule.  Any
    of them will do: a URL fits if it has a token of each array in ``wanted``.
    ``head`` is a token of the rarest; a rule has one row for each.
    """
    rows = labelled.where(F.col(blocked).isNotNull())
    frequent = _frequent_tokens(rows, tokens)
    doubles = [r["token"] for r in frequent.select(F.explode(F.slice("together", 2, F.size("together"))).alias("token")).collect()]
    items = F.filter(tokens, lambda t: ~t.isin(doubles))
    baskets = rows.select(F.when(F.col(blocked), F.concat(items, F.array(F.lit(_BLOCK)))).otherwise(items).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCK).select(F.array_sort("antecedent").alias("tokens"), "confidence")
    headed = rules.withColumn("token", F.explode("tokens")).join(frequent, "token").groupBy("tokens", "confidence")
    rarest = F.min_by(F.struct("token", "together"), F.struct("freq", "token"))
    headed = keep(headed.agg(rarest.alias("rarest"), F.collect_list("together").alias("wanted")).withColumn("head", F.col("rarest.token")), "url-rules")
    wide = headed.select(F.col("tokens").alias("wide"), F.col("confidence").alias("c"), F.explode("tokens").alias("head"))
    part = (F.size("tokens") < F.size("wide")) & (F.size(F.array_except("tokens", "wide")) == 0) & (F.col("confidence") >= F.col("c"))
    implied = wide.join(headed.select("head", "tokens", "confidence"), "head").where(part).select(F.col("wide").alias("tokens")).distinct()
    return headed.join(implied, "tokens", "left_anti").select(F.explode("rarest.together").alias("head"), "wanted", "confidence")


def matches(urls: DataFrame, key: str, tokens: str, rules: DataFrame) -> DataFrame:
    """Rows (key, confidence): the best rule that a URL's tokens fit; URLs without one are left out."""
    met = urls.select(key, tokens, F.explode(tokens).alias("head")).join(rules, "head")
    fits = F.forall("wanted", lambda any_of: F.arrays_overlap(any_of, F.col(tokens)))
    return met.where(fits).groupBy(key).agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = CRAWL_RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Rows (key, host, path, rule, verdict, confidence) for every row of ``pages``.

    ``labels`` has rows (key, blocked).  Pages that a hand-written rule decides
    are labelled by it.  Where none fits, mined rules block, and everything
    else is allowed, null and malformed URLs included.
    """
    judged = pages.select(key, host(url).alias("host"), path(url).alias("path"), fitting_rule(rules, url).alias("fit"), url_tokens(url).alias("tokens"))
    judged = keep(judged, "urls")
    labelled = judged.join(labels.select(key, "blocked"), key, "left").select("tokens", F.coalesce(F.col("fit.verdict") == "block", "blocked").alias("blocked"))
    found = matches(judged.where("fit is null"), key, "tokens", mine_rules(labelled, "tokens", "blocked"))
    verdict = F.coalesce("fit.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return judged.join(found, key, "left").select(key, "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page; pages whose document was rated poor are examples of what to block."""
    labels = load(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("blocked"))
    return judge_urls(load(spark, folder, "pages"), labels)
