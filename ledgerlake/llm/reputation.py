"""Filtering of pages by url rules and by the reputation of their hosts.

Labelled outcomes of pages say how often a host's pages turned out bad. Few
outcomes say little, so each rate is shrunk towards that of the level above:
hosts towards their registered domain, domains towards their suffix, suffixes
towards all pages. Each level's beta prior has the mean of the level above and a
weight estimated from how much the rates of that level really differ. A host is
blocked if even the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.workspace import Workspace


class Rule(NamedTuple):
    """A verdict for all pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Standard deviations between the posterior mean and its lower bound.
BOUND = 1.645
#: Rate of bad pages that the lower bound may reach.
LIMIT = 0.25
LEVELS = ("suffix", "domain", "host")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        own = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, own).otherwise(found)
    return found


def _levels(host: Column) -> dict[str, Column]:
    return {"suffix": F.substring_index(host, ".", -1), "domain": F.substring_index(host, ".", -2), "host": host}


def _prior_weight(groups: DataFrame) -> float:
    """Weight of the prior, in outcomes, by the method of moments over rates ``k / n`` around ``mean``."""
    spread = F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - F.col("mean"), 2))
    noise = F.sum(F.col("mean") * (1 - F.col("mean")))
    within = F.sum(F.col("n") * F.col("mean") * (1 - F.col("mean")))
    row = groups.agg(spread.alias("spread"), noise.alias("noise"), within.alias("within")).first()
    if not row.within:
        return 10.0
    excess = (row.spread - row.noise) / row.within
    return 1000.0 if excess <= 0.001 else min(1000.0, max(1.0, 1 / excess - 1))


def host_reputation(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """The posterior rate of bad pages of each host, domain and suffix with outcomes.

    ``outcomes`` has a row for each judged page: its ``host`` and ``bad`` (boolean).
    Rows with a null are ignored. Returns ``level``, ``name``, ``rate`` and ``bound``,
    the lower bound of the rate.
    """
    space = Workspace(spark, "reputation")
    names = _levels(F.col("host"))
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host")
    hosts = space.keep(hosts.agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k")).select("n", "k", *(c.alias(x) for x, c in names.items())))
    total = hosts.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).first()
    overall = (total.k + 0.5) / (total.n + 1) if total.n else 0.5
    above, found = None, []
    for i, level in enumerate(LEVELS):
        keys = [level] if i == 0 else [LEVELS[i - 1], level]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.withColumn("mean", F.lit(overall)) if above is None else groups.join(above, LEVELS[i - 1])
        groups = space.keep(groups)
        weight = _prior_weight(groups)
        good, bad = weight * (1 - F.col("mean")) + F.col("n") - F.col("k"), weight * F.col("mean") + F.col("k")
        rate = bad / (good + bad)
        deviation = F.sqrt(rate * (1 - rate) / (good + bad + 1))
        found.append(groups.select(F.lit(level).alias("level"), F.col(level).alias("name"), rate.alias("rate"), (rate - BOUND * deviation).alias("bound")))
        above = groups.select(level, rate.alias("mean"))
    return space.keep(found[0].union(found[1]).union(found[2]))


def judge_pages(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block each page, by the longest fitting rule or else by its host's reputation.

    ``pages`` needs ``page_id`` and ``url``, ``outcomes`` is as for
    ``host_reputation``. A host without outcomes of its own is judged by its domain,
    then by its suffix; a page that nothing is known about is allowed.

    Returns a row for each row of ``pages``: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``bound``, the lower bound of the rate of bad pages.
    """
    host, path = host_and_path(F.col("url").cast("string"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(spark, outcomes)
    space = Workspace(spark, "pages")
    of = lambda level: known.where(F.col("level") == level).select(F.col("name").alias(level), F.col("bound").alias(f"{level}_bound"))
    names = _levels(F.col("host"))
    hosts = located.select("host").distinct().select(*(c.alias(x) for x, c in names.items()))
    for level in LEVELS:
        hosts = hosts.join(of(level), level, "left")
    bounds = space.keep(hosts.select("host", F.coalesce("host_bound", "domain_bound", "suffix_bound").alias("bound")))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bound") > LIMIT, "block").otherwise("allow")
    return (
        located.withColumn("fit", rule)
        .join(bounds, "host", "left")
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "bound")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page of ``folder``.

    The last number in a page's path names the document that was taken from it;
    that document's labels are the page's outcome.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    host, path = host_and_path(F.col("url"))
    document = F.regexp_extract(path, r"([0-9]{1,18})[^0-9/]*/?$", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = pages.select(host.alias("host"), document.alias("doc_id")).join(labels, "doc_id").select("host", bad.alias("bad"))
    return judge_pages(spark, pages, outcomes)
