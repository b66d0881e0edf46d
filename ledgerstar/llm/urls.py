"""URL filter: explicit rules first, then trust and distrust carried along the host graph.

Trust starts at the hosts of allowed pages and follows links (personalised PageRank); distrust
starts at the hosts of blocked pages and follows links backwards, to the hosts that point at
them. A host whose distrust outweighs its trust is blocked where no rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.frames import read
from ledgerstar.operators.joins import apart
from ledgerstar.session import cut_lineage, stored

# (host and path prefix, verdict). A rule holds for its host and all subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"),
         ("example.com/de/", "block"), ("org/fr/", "allow"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Links in HTML attributes that name another host.
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first :// to the next / ? # or the end, ASCII letters in lower case; '' without
    ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end; '' without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith("." + rule_host))
                           & path.startswith(slash + rule_path), F.lit(rule)))
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links between hosts (src, dst, weight) found in the pages' HTML. Subdomains are hosts
    of their own: under a shared domain they may belong to strangers."""
    return (pages.select(F.col("host").alias("src"),
                         F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1)))
                         .alias("dst"))
            .select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
            .where("src <> dst and src <> '' and dst <> ''")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame, damping: float, settled: float) -> DataFrame:
    """Trust and distrust of each host: (host, trust, distrust).

    ``seeds`` (kind, host, seed) holds both kinds' start weights, each kind summing to 1. Both
    spread in one pass, distrust over the reversed links. Every round passes on what arrived in the
    one before, until nothing does or less than ``settled`` is left on its way.
    """
    edges = (links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"),
                          F.col("dst").alias("to"), "weight")
             .union(links.select(F.lit("distrust"), "dst", "src", "weight")))
    total = edges.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    edges = stored(edges.join(apart(total), ["kind", "host"])
                   .select("kind", "host", "to", (F.col("weight") / F.col("total")).alias("share")),
                   "host-links")
    arrived = seeds.select("kind", "host", ((1 - damping) * F.col("seed")).alias("rank"))
    ranks = arrived
    while True:
        arrived = cut_lineage(edges.join(arrived, ["kind", "host"])
                              .select("kind", F.col("to").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
                              .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        left = arrived.groupBy("kind").agg(F.sum("rank").alias("left")).agg(F.max("left")).first()[0] or 0
        ranks = ranks.union(arrived)
        if left < settled * (1 - damping):
            break
    score = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    return ranks.groupBy("host").agg(score("trust").alias("trust"), score("distrust").alias("distrust"))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
                damping: float = 0.85, settled: float = 0.01, threshold: float = 0.5,
                least: float = 0.01) -> DataFrame:
    """A verdict for every page of ``pages`` (page_id, url, html).

    One row per input row: page_id, host, path, the rule that fits (null without one) and the
    verdict. Without a rule a host is blocked when distrust makes up more than ``threshold`` of
    its trust and distrust together and reaches ``least`` of what a blocked host starts with on
    average; it is allowed otherwise, unknown hosts included. So a link to a blocked site that many
    others link to as well does not count for much. A null url or
    one without :// has an empty host and path and is allowed; null HTML has no links.
    """
    verdicts = dict(rules)
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"), "html")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.coalesce(*(F.when(rule == name, F.lit(v)) for name, v in verdicts.items()))

    seeds = (parsed.withColumn("kind", F.when(ruled == "allow", "trust").when(ruled == "block", "distrust"))
             .where("kind is not null and host <> ''")
             .groupBy("kind", "host").agg(F.count(F.lit(1)).alias("pages")))
    whole = seeds.groupBy("kind").agg(F.sum("pages").alias("whole"))
    seeds = cut_lineage(seeds.join(F.broadcast(whole), "kind")  # two rows at most
                        .select("kind", "host", (F.col("pages") / F.col("whole")).alias("seed")))
    scores = propagate(host_links(parsed), seeds, damping, settled)
    starts = seeds.where("kind = 'distrust'").count()
    enough = F.col("distrust") >= least * (1 - damping) / max(starts, 1)
    blocked = cut_lineage(scores.where(enough & (F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))))
                          .select("host", F.lit("block").alias("spread")))
    return (parsed.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled"))
            .join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict")))


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules and the host graph allow."""
    return filter_urls(read(spark, folder, "pages"))
