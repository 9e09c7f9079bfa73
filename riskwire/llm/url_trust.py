"""URL filter: explicit rules first, and for all other URLs the trust of their host.

Hosts that the rules allow spread trust along links, hosts that the rules block spread
distrust against them: linking to a blocked host is a bad sign, being linked from one is
not. Both are personalised PageRanks over the graph of hosts; a host whose distrust
outweighs its trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.llm.stores import checkpointed

# (host, path, verdict); a rule holds for its host and all subdomains and for paths that begin so.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]

# Rounds between two looks at how much is still on its way.
ROUNDS = 8
# Links between hosts that one task follows in a round.
LINKS = 1_000_000


def host_of(url: Column) -> Column:
    """The lower-case host behind the first ``://``; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits a host and path, as a struct of rule and verdict; null if none fits."""
    ordered = sorted(rules, key=lambda r: (len(r[0] + r[1]), r[0] + r[1]), reverse=True)
    table = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(("host", "path", "verdict"), r, strict=True))) for r in ordered))
    fits = F.filter(table, lambda r: ((host == r.host) | F.endswith(host, F.concat(F.lit("."), r.host))) & F.startswith(path, r.path))
    return F.when(F.size(fits) > 0, F.struct(F.concat(fits[0].host, fits[0].path).alias("rule"), fits[0].verdict.alias("verdict")))


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between hosts: absolute links of the pages, and a host with the domain above it.

    ``pages`` has host and html. Subdomains and their domain share an owner, so they vouch
    for each other in both directions; that also reaches hosts without links.
    """
    linked = (pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(r"""(?i)\b(?:href|src)\s*=\s*["']?(https?://[^"'\s>]+)""")))).alias("url"))
              .select("source", host_of(F.col("url")).alias("target")))
    hosts = pages.select("host").union(linked.select("target")).distinct().where("host != ''")
    above = (hosts.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.?", "").alias("target")).where("target like '%.%'"))
    both = above.union(above.select("target", "source"))
    return linked.union(both).where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, settle: float, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank from ``seeds`` (kind, host, seed) along ``edges`` (kind, source, target, weight).

    Each kind has a graph and seeds of its own. Mass only grows from round to round, and each
    round adds ``damping`` times what the last one did at most. So what some rounds have added
    bounds all that is to come; the rounds end when that is less than ``settle``. Mass that
    reaches a host without links ends there. Returns (kind, host, mass).
    """
    # Rounds are many and hosts few: each task takes as many links as it is worth starting for.
    tasks = edges.count() // LINKS + 1
    out = edges.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    steps = checkpointed(edges.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (damping * F.col("weight") / F.col("total")).alias("share")).coalesce(tasks))
    start = checkpointed(seeds.select("kind", "host", (F.col("seed") * (1 - damping)).alias("mass")).coalesce(tasks))
    mass, total, before = start, 0.0, -1.0
    while (total - before) * damping ** ROUNDS / (1 - damping ** ROUNDS) > settle:
        for _ in range(ROUNDS):
            moved = mass.join(steps, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
            mass = moved.union(start).groupBy("kind", "host").agg(F.sum("mass").alias("mass")).coalesce(tasks)
        mass = checkpointed(mass)
        total, before = mass.agg(F.sum("mass")).first()[0] or 0.0, total
    return mass


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, settle: float = 1e-3, tolerance: float = 1.0) -> DataFrame:
    """Judge every page's url: page_id, host, path, rule (null without one), verdict, trust and distrust.

    The seeds are the hosts' pages that the rules allow or block, both as shares of all
    pages with a rule: a page weighs the same on either side, however many there are of
    its kind elsewhere. A page without a rule is blocked if its host's distrust is more than
    ``tolerance`` times its trust, both known but for ``settle`` of the seeds. Urls that are
    null or without ``://`` have an empty host and path, fit no rule and are allowed, as
    nothing speaks against them. Rules are tried one by one in each row, so keep them to a
    few thousand.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("best", longest_rule(F.col("host"), F.col("path"), rules))
    edges = checkpointed(host_edges(pages.select(host_of(F.col("url")).alias("host"), "html")))
    seeds = checkpointed(urls.where("best is not null and host != ''").groupBy("best.verdict", "host").agg(F.count("*").alias("n")))
    total = seeds.agg(F.sum("n")).first()[0] or 1
    seeds = seeds.select(F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host", (F.col("n") / F.lit(total)).alias("seed"))
    ways = edges.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        edges.select(F.lit("distrust"), "target", "source", "weight"))
    marks = spread(ways, seeds, settle).groupBy("host").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")))
    judged = urls.join(marks, "host", "left").fillna(0.0, ["trust", "distrust"])
    # Hosts with as many allowed as blocked pages are common; rounding must not decide on them.
    own = F.when(F.col("distrust") > tolerance * F.col("trust") * (1 + 1e-9), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", own).alias("verdict"), "trust", "distrust")
