"""URL filter: stated rules first, then trust spread over the link graph.

Rules allow or block a path of a host and its subdomains. For what no rule
covers, hosts get two scores over the graph of links between hosts: trust
flows from hosts with allowed pages along links (personalised PageRank), and
distrust flows from hosts with blocked pages against them, as linking to a
bad host speaks against the one that links. A host whose distrust outweighs
its trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? # or the end."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, as a struct
    ``rule, verdict``; null if none does. The rule list is part of the plan."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, slash, rest = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame, host: Column, html: Column) -> DataFrame:
    """(source, target, links) between different hosts: absolute links in the
    pages, and one link from each host to the host above it (blog.b.org to
    b.org), which vouches for it."""
    linked = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("target"))
    above = pages.select(host.alias("source")).distinct().withColumn("target", F.regexp_replace("source", r"^[^.]*\.", ""))
    return (linked.withColumn("target", F.translate("target", CAPITALS, SMALL))
            .unionByName(above.where("target like '%.%'")).where("source <> target and source <> '' and target <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_trust(links: DataFrame, seeds: DataFrame, scratch: Scratch, keep: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``host, trust, distrust`` from seeds ``host, trusted, blocked`` (shares
    of 0 to 1). Each round passes on ``keep`` of a host's score, until a round
    changes the scores by less than ``tolerance`` of the seeds' sum. Hosts that
    no seed reaches are left out."""
    out = links.groupBy("source").agg(F.sum("links").alias("total"))
    into = links.groupBy("target").agg(F.sum("links").alias("total"))
    forward = links.join(out, "source").selectExpr("'trust' kind", "source host", "target to", "links / total part")
    back = links.join(into, "target").selectExpr("'distrust' kind", "target host", "source to", "links / total part")
    edges = scratch.keep(forward.unionByName(back))
    start = scratch.keep(seeds.selectExpr("'trust' kind", "host", "trusted score").where("score > 0")
                         .unionByName(seeds.selectExpr("'distrust' kind", "host", "blocked score").where("score > 0")))
    now = start
    base = start.withColumn("score", F.col("score") * (1 - keep))
    limit = tolerance * (start.agg(F.sum("score")).first()[0] or 0.0)
    change = None
    while change is None or change > limit:
        moved = now.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("part") * keep).alias("score"))
        after = scratch.keep(base.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        moves = after.unionByName(now.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.abs(F.sum("score")).alias("by"))
        change = moves.agg(F.sum("by")).first()[0] or 0.0
        if now is not start:
            scratch.drop(now)
        now = after
    return now.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                     for k in ("trust", "distrust")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html", limit: float = 0.5) -> DataFrame:
    """``id, host, path, rule, verdict, trust, distrust`` for every row.

    The verdict is the rule's; without one, a host is blocked if distrust is
    more than ``limit`` of its whole score. Hosts out of reach of every seed,
    and urls without a host, have no score and are allowed. A null url or one
    without :// has an empty host and path. Null html holds no links.
    """
    scratch = Scratch(pages.sparkSession, "host-trust")
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = scratch.keep(split.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
                          .select("id", "host", "path", "fit.rule", "fit.verdict"))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.when(F.col("verdict") == "allow", 1.0).otherwise(0.0)).alias("trusted"),
        F.avg(F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)).alias("blocked"))
    links = scratch.keep(host_links(pages, host_of(url), F.col(html_col)))
    scores = spread_trust(links, seeds, scratch)
    doubted = F.col("distrust") > limit * (F.col("trust") + F.col("distrust"))
    return scratch.result(judged.join(scores, "host", "left").select(
        "id", "host", "path", "rule", F.coalesce("verdict", F.when(doubted, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
