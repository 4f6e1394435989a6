"""Allow or block web pages by URL rules, and hosts without a rule by their links.

Rules name a host and a path prefix. Pages that no rule fits are judged by
their host: trust starts at hosts with allowed pages and follows links
forward (whom trusted hosts link to), distrust starts at hosts with blocked
pages and follows links backward (who links to blocked hosts). Both are
personalised PageRanks over one row per pair of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelens.llm.tables import read
from changelens.workspace import written

#: (verdict, host, path)
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, ruled) for the distinct places that a rule fits; the longest rule wins.

    ``rules`` has (verdict, rule_host, rule_path) and may be of any size. Of
    equally long rules a blocking one wins.
    """
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path"))
    candidates = places.select("host", "path").distinct().withColumn("rule_host", F.explode(_domains(F.col("host"))))
    fits = candidates.join(rules, "rule_host").filter(F.col("path").startswith(F.col("rule_path")))
    best = F.max(F.struct(F.length("rule").alias("n"), F.col("verdict"), F.col("rule"))).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", F.col("best.verdict").alias("ruled"))


def host_links(pages: DataFrame) -> DataFrame:
    """(a, b, n): how many links pages of host a (column host) have to other hosts b.

    A host and the domain directly above it count as linked once each way when
    both have pages or share that domain with others, since one owner runs
    them; top-level domains are left out.
    """
    linked = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    found = pages.select(F.col("host").alias("a"), linked.alias("b"))
    found = found.select("a", F.translate(F.regexp_replace("b", r"^.*@|:\d*$", ""), _UPPER, _LOWER).alias("b"), F.lit(1).alias("n"))
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    owned = pages.select("host").distinct().select("host", above.alias("up")).filter("up != ''")
    owned = owned.select(F.col("host").alias("a"), F.col("up").alias("b"), F.lit(1).alias("n")).union(owned.select("up", "host", F.lit(1)))
    return found.union(owned).filter("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.sum("n").cast("double").alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, settled: float = 0.02) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` (host, trusted, blocked), page counts that set where each rank starts.

    Ranks go on until they reach no new host and change by less than
    ``settled`` in all, of a total of 2.
    """
    ways = links.select(F.lit("trust").alias("kind"), "a", "b", "n").union(links.select(F.lit("distrust"), "b", "a", "n"))
    out = ways.groupBy("kind", "a").agg(F.sum("n").alias("all"))
    ways = written(ways.join(out, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("all")).alias("part")), "host_links")
    total = seeds.agg(F.sum("trusted").alias("trust"), F.sum("blocked").alias("distrust")).first()
    start = F.explode(F.create_map(F.lit("trust"), F.col("trusted") / float(total.trust or 1), F.lit("distrust"), F.col("blocked") / float(total.distrust or 1)))
    start = written(seeds.select("host", start.alias("kind", "start")).filter("start > 0"), "seeds")
    ranks = start.select("kind", "host", F.col("start").alias("rank"))
    new, change = 1, 1.0
    while new or change >= settled:
        before = ranks
        passed = ranks.join(ways, (ranks.kind == ways.kind) & (ranks.host == ways.a))
        passed = passed.select(ways.kind, F.col("b").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank"))
        restart = start.select("kind", "host", (F.col("start") * (1 - damping)).alias("rank"))
        ranks = written(passed.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "ranks")
        # A host that was reached stays so; one that stands in a single round is new.
        moved = ranks.union(before.select("kind", "host", -F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("by"), F.count(F.lit(1)).alias("n"))
        new, change = moved.agg(F.count_if(F.col("n") == 1), F.coalesce(F.sum(F.abs("by")), F.lit(0.0))).first()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, threshold: float = 1.0) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html).

    Where no rule fits, a page is blocked if its host's distrust exceeds
    ``threshold`` times its trust, else allowed; hosts that neither reaches
    are allowed. A null URL or one without '://' has an empty host and path, so
    no rule fits it and it is allowed. A null html has no links. Repeated rows
    stay repeated; an empty table gives an empty result.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    ruled = written(match_rules(placed, rules), "ruled")
    counted = placed.groupBy("host", "path").count().join(ruled, ["host", "path"])
    of = lambda verdict: F.sum(F.when(F.col("ruled") == verdict, F.col("count")).otherwise(0)).alias("trusted" if verdict == "allow" else "blocked")
    hosts = spread_trust(host_links(placed), counted.groupBy("host").agg(of("allow"), of("block")))
    joined = placed.drop("html").join(ruled, ["host", "path"], "left").join(hosts, "host", "left")
    distrusted = F.coalesce(F.col("distrust") > F.col("trust") * threshold, F.lit(False))
    verdict = F.coalesce("ruled", F.when(distrusted, "block").otherwise("allow"))
    return joined.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def rule_table(spark: SparkSession, rules: Sequence[Rule] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of every page by the standing rules, or by its host's links where none fits."""
    return judge_pages(read(spark, sf_dir, "pages"), rule_table(spark))
