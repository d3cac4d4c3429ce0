"""Allow or block pages by URL rules and, where none fits, by trust that spreads over the graph of hosts.

Trust starts at hosts with allowed pages and follows links (personalised
PageRank); distrust starts at hosts with blocked pages and runs against them,
from a linked host to those that link to it. A host is blocked where distrust
outweighs trust.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import Workspace

ROUNDS = 12
DAMPING = 0.85


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, null where none fits.

    A rule is a verdict and a host followed by a path; it fits the host and its
    subdomains where the path starts with the rule's.
    """
    column = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        column = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(column)
    return column


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct ``source, target`` hosts: absolute links in the HTML, and each host with the domain above it, both ways."""
    hosts = pages.select(host_of(F.col("url")).alias("source"), "html")
    targets = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?([a-z]+://[^"'\s>]+)"""), 1))
    links = hosts.select("source", targets.alias("link")).select("source", host_of(F.col("link")).alias("target")).distinct()
    labels = F.split("source", r"\.")
    above = hosts.select("source").distinct().select("source", F.explode(F.sequence(F.lit(0), F.size(labels) - 1)).alias("k")).select(
        F.array_join(F.slice(labels, F.col("k") + 1, F.size(labels)), ".").alias("source")).distinct().where(
        F.instr("source", ".") > 0).select("source", F.expr("substring(source, instr(source, '.') + 1)").alias("target"))
    return links.unionByName(above).unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target"))).where(
        "source <> target and source <> '' and target <> ''").distinct()


def spread_trust(work: Workspace, links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` (``host, trust, distrust``, each summing to one) after ``rounds`` steps.

    A host passes on its trust in equal parts to those it links to, and its
    distrust to those that link to it.
    """
    ways = links.select(F.col("source").alias("host"), F.col("target").alias("to"), F.lit(1).alias("t")).unionByName(
        links.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0).alias("t")))
    degrees = ways.groupBy("host", "t").agg(F.count("*").alias("degree"))
    ways = work.save(ways.join(degrees, ["host", "t"]))
    restart = seeds.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")])
    scores = seeds
    for _ in range(rounds):
        part = DAMPING / F.col("degree")
        moved = scores.join(ways, "host").select(
            F.col("to").alias("host"), (F.col("trust") * part * F.col("t")).alias("trust"),
            (F.col("distrust") * part * (1 - F.col("t"))).alias("distrust"))
        scores = work.save(moved.unionByName(restart).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    return scores


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page.

    Without a fitting rule, a page is blocked if the distrust in its host is
    above ``threshold`` times the trust, and else allowed; so are pages whose
    host no seed reaches, and those without a host. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "host_trust")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = work.save(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "r", longest_rule(F.col("host"), F.col("path"), rules)))
    counts = judged.groupBy("host").agg(F.count_if(F.col("r.verdict") == "allow").alias("trust"), F.count_if(F.col("r.verdict") == "block").alias("distrust"))
    totals = counts.agg(F.sum("trust"), F.sum("distrust")).first()
    seeds = work.save(counts.where("trust + distrust > 0").select(
        "host", (F.col("trust") / F.lit(totals[0] or 1)).alias("trust"), (F.col("distrust") / F.lit(totals[1] or 1)).alias("distrust")))
    scores = spread_trust(work, work.save(host_links(pages)), seeds)
    method = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "r.rule", F.coalesce("r.verdict", method).alias("verdict"), "trust", "distrust")
