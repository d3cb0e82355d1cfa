"""URL filtering: rules decide the urls that they fit, the link graph decides the rest, host by host.

Hosts whose pages the rules allow are trusted, those whose pages they block are distrusted, each in
proportion. Trust spreads along links: what trusted hosts link to is trusted. Distrust spreads against
them: what links to blocked hosts is distrusted. Both are personalised PageRanks over the host graph.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logweave.session import materialize

#: The share of a host's rank that it passes on.
DAMPING = 0.85
#: Passing on ends when no host gets more than this.
LEAST_RANK = 0.01
#: A host is blocked from this distrust on, if its trust is no higher.
BLOCK_FROM = 0.5

RULES = "host string, path string, verdict string"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The host of every link to another site: href="https://host/..." or href="//host/...".
_LINKED_HOSTS = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^"'\s<>/?#]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, _LETTERS, _LETTERS.lower())


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first '://', A-Z in lower case, and the path up to '?' or '#'. Both are empty without '://'."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    return _lower(F.regexp_extract(rest, r"\A[^/?#]*", 0)), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule of each distinct (host, path) that has one, as host, path, rule and ruling.

    A rule (host, path, verdict) fits its host and all subdomains where the path starts with the
    rule's. The longest rule wins, then the one with the longer host, then ``allow``. Both lists may
    be large: hosts are joined by their suffixes, paths by beginnings of the lengths that rules have.
    """
    named = rules.where("host is not null and verdict is not null").select(
        _lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("ruling"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = named.select("rule_host", F.length("rule_path").alias("length")).distinct()
    begun = (urls.select("host", "path").where("host <> ''").distinct().withColumn("rule_host", F.explode(suffixes))
             .join(lengths, "rule_host").where(F.length("path") >= F.col("length"))
             .withColumn("rule_path", F.expr("left(path, length)")))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("ruling") == "allow")
    best = begun.join(named, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "ruling"), rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.ruling")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: source, target and the number of links, from pages with host and html."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOSTS), 1)).alias("target")
    linked = pages.where("host <> '' and html is not null").select(F.col("host").alias("source"), targets).withColumn("target", _lower(F.col("target")))
    return linked.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, least: float = LEAST_RANK) -> DataFrame:
    """Personalised PageRank of trust and distrust: host, trust and distrust of all hosts that have any.

    ``seeds`` has host, trust and distrust; a seed without links to it keeps just that rank. Every
    round passes on what the last one brought, trust to linked hosts and distrust to linking ones, by
    their share of the links, times ``damping``. It is written, so that no round is done twice.
    """
    along = [("trust", "source", "target"), ("distrust", "target", "source")]
    ways = reduce(DataFrame.unionByName, (links.select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("next"), "links") for kind, a, b in along))
    out = ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    shares = materialize(ways.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("links") / F.col("all_links") * damping).alias("share")), "host-links")
    came = materialize(reduce(DataFrame.unionByName, (seeds.where(f"{kind} > 0").select(F.lit(kind).alias("kind"), "host", F.col(kind).alias("rank")) for kind, _, _ in along)), "host-ranks")
    rounds, most = [came], 1.0
    while most >= least and not shares.isEmpty():
        seen = Observation()
        came = materialize(came.join(shares, ["kind", "host"]).groupBy("kind", F.col("next").alias("host")).agg(F.sum(F.col("rank") * F.col("share")).alias("rank"))
                           .observe(seen, F.max("rank").alias("most")), "host-ranks")
        rounds.append(came)
        most = seen.get["most"] or 0.0
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return reduce(DataFrame.unionByName, rounds).groupBy("host").agg(rank("trust"), rank("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, block_from: float = BLOCK_FROM) -> DataFrame:
    """The verdict on every page's url: page_id, host, path, rule, verdict, trust and distrust.

    ``pages`` has page_id, url and html. A url that a rule fits gets the rule's verdict. Others are
    blocked if their host's distrust is at least ``block_from`` and its trust is no higher, else
    allowed. A host's seed values are the shares of its pages that rules allow and block, so that a
    rule for one part of a site weighs no more than that part. Null urls and urls without '://' have
    an empty host and are allowed. Repeated pages are judged alike and each returned.
    """
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    urls = named.drop("html")
    ruled = urls.join(fitting_rules(urls, rules), ["host", "path"], "left").select("page_id", "host", "path", "rule", "ruling")
    judged = materialize(ruled, "ruled-urls")
    share = lambda verdict: (F.count_if(F.col("ruling") == verdict) / F.count(F.lit(1)))
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    ranks = spread(seeds, host_links(named))
    trust, distrust = (F.coalesce(kind, F.lit(0.0)).alias(kind) for kind in ("trust", "distrust"))
    ranked = judged.join(ranks, "host", "left").select("page_id", "host", "path", "rule", "ruling", trust, distrust)
    bad = (F.col("distrust") >= block_from) & (F.col("distrust") >= F.col("trust"))
    return ranked.select("page_id", "host", "path", "rule", F.coalesce("ruling", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


#: Rules of the registered query: whole domains, and parts of them that are treated otherwise.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' urls may be used for training."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(SITE_RULES, RULES))
