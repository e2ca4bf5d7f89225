"""URL filtering by rules and by the company that hosts keep.

Rules decide the URLs they fit.  For all others the host decides: trust spreads from
hosts with allowed pages along their links, distrust spreads from hosts with blocked
pages to those that link to them.  Both are personalised PageRanks over the graph of
hosts, computed with joins and sums.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import ascii_lower, stored

_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def first_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    choices = []
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        choices.append(F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``a`` to ``b`` between different hosts; needs ``host`` and ``html``."""
    links = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
    to = host_and_path(F.when(F.col("url").startswith("//"), F.concat(F.lit(":"), "url")).otherwise(F.col("url")))[0]
    return links.select("a", to.alias("b")).filter("a != b and a != '' and b != ''").distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, most_steps: int = 30, tolerance: float = 1e-4) -> DataFrame:
    """Personalised PageRank of ``trust`` along ``links`` and of ``distrust`` against them.

    ``seeds`` has ``kind`` (trust or distrust), ``host`` and ``score``; the result has the
    same columns.  Stops when no score moves by more than ``tolerance``.
    """
    both = links.select(F.lit("trust").alias("kind"), "a", "b").unionByName(links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b")))
    shares = both.groupBy("kind", "a").agg((damping / F.count("*")).alias("share"))
    edges = stored(both.join(shares, ["kind", "a"]), "host-links")
    own = seeds.select("kind", "host", F.col("score").alias("own"))
    ranks = stored(seeds.select("kind", "host", "score"), "host-scores")
    for _ in range(most_steps):
        passed = edges.join(ranks.withColumnRenamed("host", "a"), ["kind", "a"]).select("kind", F.col("b").alias("host"), (F.col("share") * F.col("score")).alias("new"), F.lit(0.0).alias("old"))
        kept = own.select("kind", "host", F.col("own").alias("new"), F.lit(0.0).alias("old"))
        before = ranks.select("kind", "host", F.lit(0.0).alias("new"), F.col("score").alias("old"))
        moved = passed.unionByName(kept).unionByName(before).groupBy("kind", "host").agg(F.sum("new").alias("score"), F.sum("old").alias("old"))
        moved = stored(moved, "host-scores")
        most = moved.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0]
        ranks = moved.drop("old")
        if most is None or most <= tolerance:
            break
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", most_distrust: float = 0.5) -> DataFrame:
    """Allow or block every page by its ``url``, and by the links in ``html``.

    Returns ``id_column``, ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict`` (the rule's, or else the host's) and ``balance``: the host's distrust less
    its trust, where a host starts with the shares of its pages that rules block and
    allow.  Hosts over ``most_distrust`` are blocked.  URLs that are null or have no host
    are allowed unless a rule fits; repeated rows are judged alike and count as pages.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), "html")
    ruled = split.withColumn("by_rule", first_rule(rules, F.col("host"), F.col("path")))
    counts = ruled.filter("host != ''").groupBy("host").agg(*[F.avg((F.coalesce(F.col("by_rule.verdict"), F.lit("")) == v).cast("int")).alias(k) for k, v in (("trust", "allow"), ("distrust", "block"))])
    seeds = stored(counts.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "score")).filter("score > 0"), "host-seeds")
    scores = spread(seeds, host_links(ruled))
    balance = scores.groupBy("host").agg(F.sum(F.when(F.col("kind") == "trust", -F.col("score")).otherwise(F.col("score"))).alias("balance"))
    judged = ruled.drop("html").join(balance, "host", "left").withColumn("balance", F.coalesce("balance", F.lit(0.0)))
    by_host = F.when(F.col("balance") > most_distrust, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_column), "host", "path", "by_rule.rule", F.coalesce("by_rule.verdict", by_host).alias("verdict"), "balance")
