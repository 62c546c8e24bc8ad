"""Judge URLs by a fixed rule list and by association rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingflow.llm.tables import read_table, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SiteRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

# A mined rule must hold for at least this share of the labelled URLs and this many
# of them, and so large a share of the URLs with its tokens must be unwanted.
MIN_SUPPORT = 0.002
MIN_URLS = 20
MIN_CONFIDENCE = 0.6


def url_host(url: Column) -> Column:
    """The host in lower case (A-Z only); empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none fits."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        best = F.when(fits, found).otherwise(best)
    return best


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, words of the path, names in the query."""
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split(F.lower(url_path(url)), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    query = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("query:"), x))
    tokens = F.filter(F.concat(host, path, query), lambda x: ~x.endswith(":"))
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that point to unwanted URLs: (rule_id, tokens, confidence, support).

    ``labelled`` has ``url`` and ``unwanted`` (boolean).  FP-growth finds the
    frequent combinations of tokens and label over all labelled rows; rules below
    either bound are dropped, and so is a rule that some of its own tokens already
    give with at least its confidence.
    """
    label = F.when(F.col("unwanted"), F.array(F.lit("unwanted"))).otherwise(F.array().cast("array<string>"))
    baskets = labelled.where("url is not null and unwanted is not null").select(
        F.concat(url_tokens(F.col("url")), label).alias("items")
    )
    support = min(1.0, max(min_support, MIN_URLS / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == "unwanted").select(
        F.xxhash64(F.array_sort("antecedent")).alias("rule_id"),
        F.col("antecedent").alias("tokens"),
        "confidence",
        "support",
    )
    # A rule's shorter forms are looked up token by token, as for a URL.
    shorter = _matches(rules.select(F.col("rule_id").alias("of"), F.col("tokens").alias("given"), "confidence"), rules, "of")
    implied = (
        shorter.where("rule_id <> of")
        .join(rules.select(F.col("rule_id").alias("of"), F.col("confidence").alias("own")), "of")
        .where("confidence >= own")
        .select(F.col("of").alias("rule_id"))
        .distinct()
    )
    return rules.join(implied, "rule_id", "left_anti")


def _matches(rows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """(key, rule_id, confidence) of the rules all of whose tokens a row has in ``given``.

    The rules are an inverted index, one posting per token; a rule fits where as
    many of its postings are met as it has tokens.
    """
    postings = rules.select("rule_id", "confidence", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    met = rows.select(key, F.explode("given").alias("token")).join(postings, "token")
    return (
        met.groupBy(key, "rule_id")
        .agg(F.count(F.lit(1)).alias("met"), F.first("needed").alias("needed"), F.first("confidence").alias("confidence"))
        .where("met = needed")
        .select(key, "rule_id", "confidence")
    )


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[SiteRule] = SITE_RULES) -> DataFrame:
    """Add host, path, rule, verdict and confidence to every row of ``pages``.

    The longest fitting site rule decides.  Without one, a URL is blocked if a mined
    rule fits it (``confidence`` is that of the surest one) and allowed otherwise.
    A null or relative URL has an empty host and path and is allowed.  Each distinct
    URL is matched once.  Existing columns of the five names are replaced.
    """
    urls = pages.select("url").where("url is not null").distinct()
    mined = _matches(urls.select("url", url_tokens(F.col("url")).alias("given")), mine_rules(labelled), "url")
    # Stored, so that a join of two plain shuffles splits a URL that many rows have.
    surest = stored(mined.groupBy("url").agg(F.max("confidence").alias("confidence")), "matched-urls")
    found = site_rule(F.col("host"), F.col("path"), rules)
    return (
        pages.drop("host", "path", "rule", "verdict", "confidence")
        .join(surest, "url", "left")
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumn("_site", found)
        .withColumn("rule", F.col("_site.rule"))
        .withColumn(
            "verdict",
            F.coalesce("_site.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")),
        )
        .drop("_site")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page; a page labelled toxic or of low quality is unwanted."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    )
    judged = filter_urls(pages, pages.join(labels, "page_id"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")
