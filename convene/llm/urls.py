"""URL filters: rules for hosts and paths, and verdicts from the link graph where no rule applies.

Trust and distrust spread over the links between hosts. A host that trusted hosts link to gains
trust, as in a personalised PageRank from the trusted hosts; a host that links to blocked hosts
gains distrust, which is the same walk over reversed links. What is known of a host itself never fades
because of its links, and both scores lie between 0 and 1, so they can be compared. Both are tables of one row per host, spread by joins with the table of links, so the
graph may be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convene.operators.common import materialize
from convene.session import table_path

#: Share of a host's score that comes over its links rather than from its own seed, if that makes it higher.
DAMPING = 0.85
#: A host is blocked if its distrust reaches this and is not below its trust.
BLOCK_FROM = 0.5
#: Rounds end when no host's score changes by more than this.
SETTLED = 1e-4

_ROUNDS_PER_CHECK = 4
# A link to another host in an attribute of a page.
_LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The rule that applies, as a struct of its name and verdict: the longest that fits. Null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "block")):
        this = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(host, path), this).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: how many links in the html of ``pages(host, html)`` lead from one host to another."""
    urls = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url")
    links = pages.where(F.col("html").contains("//") & (F.col("host") != "")).select(F.col("host").alias("source"), urls)
    links = links.select("source", url_host(F.concat(F.lit("x:"), F.regexp_replace("url", "^[^/]*", ""))).alias("target"))
    between = links.where((F.col("target") != "") & (F.col("target") != F.col("source")))
    return between.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """``host, trust, distrust`` for every host of ``seeds(host, trust, distrust)`` and ``links(source, target, n)``.

    Seeds are the shares, from 0 to 1, of a host's own pages that are known to be good or bad. No score
    is below its seed, so links to or from neutral hosts take nothing away. Repeats until all scores have settled.
    """
    ends = links.select(F.col("source").alias("host")).union(links.select("target"))
    zero = F.lit(0.0)
    seeds = materialize(
        seeds.select("host", "trust", "distrust")
        .union(ends.select("host", zero, zero))
        .groupBy("host")
        .agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
    )
    # Trust goes from source to target, distrust from target to source. Either is shared out by number of links
    # among a source's targets: as trust that it gives, and as the chance to end at a bad host.
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(total, "source").withColumn("share", F.col("n") / F.col("total"))
    forward = shares.select(F.col("source").alias("giver"), F.col("target").alias("host"), "share", F.lit(True).alias("good"))
    backward = shares.select(F.col("target").alias("giver"), F.col("source").alias("host"), "share", F.lit(False))
    flows = materialize(forward.union(backward))
    scores = seeds
    if flows.isEmpty():
        return scores
    while True:
        before = scores
        for _ in range(_ROUNDS_PER_CHECK):
            score = F.when(F.col("good"), F.col("trust")).otherwise(F.col("distrust")) * F.col("share")
            gained = (
                flows.join(scores.withColumnRenamed("host", "giver"), "giver")
                .groupBy("host")
                .agg(F.sum(F.when(F.col("good"), score)).alias("up"), F.sum(F.when(~F.col("good"), score)).alias("down"))
            )
            own = seeds.join(gained, "host", "left")
            scores = own.select(
                "host",
                *[
                    F.greatest(F.col(name), (1 - damping) * F.col(name) + damping * F.when(F.col(flow) > 1, 1.0).otherwise(F.col(flow))).alias(name)
                    for name, flow in (("trust", "up"), ("distrust", "down"))
                ],
            )
        scores = materialize(scores)
        old = before.toDF("host", "old_trust", "old_distrust")
        moved = F.greatest(F.abs(F.col("trust") - F.col("old_trust")), F.abs(F.col("distrust") - F.col("old_distrust")))
        if scores.join(old, "host").where(moved > settled).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, block_from: float = BLOCK_FROM) -> DataFrame:
    """A verdict on every row of ``pages(page_id, url, html)``.

    Returns ``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust``. The longest
    rule that fits a page decides. Other pages follow their host: blocked if its distrust is at least
    ``block_from`` and not below its trust, else allowed. A host's seeds are the shares of its pages that
    rules allow and block. A url without ``://``, or null, has an empty host and path and is allowed.
    """
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = {v: F.avg(F.coalesce((F.col("found.verdict") == v).cast("double"), F.lit(0.0))) for v in ("allow", "block")}
    seeds = ruled.where(F.col("host") != "").groupBy("host").agg(share["allow"].alias("trust"), share["block"].alias("distrust"))
    links = materialize(host_links(read))
    # Hosts that are only linked to have no pages; rules for all of a host still say what it is.
    verdict = F.coalesce(matching_rule(F.col("host"), F.lit("/"), rules)["verdict"], F.lit(""))
    linked = links.select(F.col("target").alias("host")).distinct().join(seeds, "host", "left_anti")
    linked = linked.select("host", *[(verdict == v).cast("double") for v in ("allow", "block")])
    scores = spread_trust(seeds.union(linked), links)
    # Scores are settled to four decimals.
    bad = (F.col("distrust") >= block_from) & (F.round("distrust", 3) >= F.round("trust", 3))
    return (
        ruled.drop("html")
        .join(scores, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every url of ``pages``."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
