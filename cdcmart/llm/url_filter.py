"""URL verdicts from host rules and from trust that spreads over the link graph.

A rule names a host and a path; it fits the host with its subdomains and the paths it starts.
Pages that no rule fits are judged by their host: trust spreads from hosts with allowed pages
along links, distrust from wholly blocked hosts against them, to the hosts that link there.
Both are personalised PageRanks over host edges, computed with joins and sums only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcmart.llm.common import materialise, read_table

#: Rules and their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: A host is blocked when its distrust exceeds its trust this many times.
DISTRUST = 2.0
TOLERANCE = 1e-6
#: Iterations after which the ranks must have settled; at this damping about 85 do.
ITERATIONS = 200


def host_of(url: Column) -> Column:
    """After the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts with their number of links: source, target, links."""
    pattern = r"""(?i)(?:href|src)\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""
    links = pages.select(host_of(F.col(url)).alias("source"), F.explode(F.regexp_extract_all(html, F.lit(pattern), F.lit(1))).alias("link"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return (links.select("source", target.alias("target")).where("source != '' AND target != '' AND source != target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def pagerank(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: host, rank. ``edges``: source, target, links; ``seeds``: host, weight.

    Rank starts at the seeds and returns there; what hosts without links hold leaves the
    graph. Ranks sum to 1 at most. Raises an error if they have not settled in time.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    start = materialise(seeds.select("host", (F.col("weight") / (total or 1.0)).alias("start")), "rank-seeds")
    out = edges.groupBy("source").agg(F.sum("links").alias("all"))
    shares = materialise(edges.join(out, "source").select("source", "target", (F.col("links") / F.col("all")).alias("share")), "link-shares")
    ranks = start.withColumnRenamed("start", "rank")
    if shares.isEmpty() or not total:
        return ranks.withColumn("rank", F.col("rank") * (1 - damping))
    for _ in range(ITERATIONS):
        sent = (shares.join(ranks.withColumnRenamed("host", "source"), "source")
                .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("share") * F.col("rank")).alias("sent")))
        after = start.join(sent, "host", "full").select(
            "host", (F.coalesce("start", F.lit(0.0)) * (1 - damping) + F.coalesce("sent", F.lit(0.0)) * damping).alias("rank"))
        after = materialise(after, "ranks")
        change = (after.join(ranks.withColumnRenamed("rank", "was"), "host", "full")
                  .agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))))).first()[0])
        ranks = after
        if (change or 0.0) < tolerance:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {ITERATIONS} iterations")


def judged(pages: DataFrame, rules: dict[str, str] | None = None, url: str = "url", html: str = "html",
           distrust: float = DISTRUST) -> DataFrame:
    """``pages`` with host, path, rule and verdict ('allow' or 'block').

    A page gets its rule's verdict. Other pages are blocked when their host's distrust is more
    than ``distrust`` times its trust, and allowed otherwise; so are pages without a host.
    Columns of ``pages`` with these names are replaced.
    """
    rules = RULES if rules is None else rules
    blocked = [r for r in rules if rules[r] == "block"]
    row = F.struct(*[c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]).alias("row")
    placed = pages.select(row, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.when(F.col("rule").isin(blocked), "block").when(F.col("rule").isNotNull(), "allow")
    whole = matching_rule(F.col("host"), F.lit("/"), {r: v for r, v in rules.items() if r.endswith("/") and r.count("/") == 1})
    hosts = materialise(placed.where("host != ''").groupBy("host").agg(F.count(F.when(verdict == "allow", 1)).alias("allowed"))
                        .withColumn("blocked", F.coalesce(whole.isin(blocked), F.lit(False))), "hosts")
    links = materialise(host_links(pages, url, html), "host-links")
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = pagerank(links, hosts.where("allowed > 0 AND NOT blocked").select("host", F.lit(1.0).alias("weight")))
    doubt = pagerank(against, hosts.where("blocked").select("host", F.lit(1.0).alias("weight")))
    scores = (trust.withColumnRenamed("rank", "trust").join(doubt.withColumnRenamed("rank", "doubt"), "host", "full")
              .select("host", (F.coalesce("doubt", F.lit(0.0)) > distrust * F.coalesce("trust", F.lit(0.0))).alias("doubtful")))
    bad = materialise(scores.where("doubtful").select("host", "doubtful"), "doubtful-hosts")
    return (placed.join(bad, "host", "left")
            .select("row.*", "host", "path", "rule", F.coalesce(verdict, F.when(F.col("doubtful"), "block"), F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judged(read_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict")
