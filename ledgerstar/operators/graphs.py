"""Groups of nodes that links connect, directly or over other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.joins import apart
from ledgerstar.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as pairs (a, b): one row (node, component) for
    each node that has a link to another one, ``component`` being its smallest node.

    Alternates two steps until only stars are left, whose centres are the components' smallest nodes:
    every node's larger neighbours are attached to the smallest node around it, then its smaller
    neighbours are. Links that form stars from the start need no step at all.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return apart(pairs.groupBy("node").agg(F.min("near").alias("least")))

    def only_stars(pairs: DataFrame) -> bool:
        """Whether every node has a single link, to one that has no link to a smaller node."""
        ends = pairs.select("node", F.lit(1).alias("up"), F.lit(0).alias("centre")).union(
            pairs.select("near", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")).where(
            "up > 1 or up = 1 and centre = 1").agg(F.count(F.lit(1))).first()[0] == 0

    pairs = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                   .where("node > near").distinct(), "links")
    while not only_stars(pairs):
        both = pairs.union(pairs.select("near", "node"))
        least = smallest(both).withColumn("least", F.least("least", "node"))
        larger = stored(both.where("near > node").join(least, "node")
                        .select(F.col("near").alias("node"), F.col("least").alias("near")), "larger")
        least = smallest(larger)
        pairs = stored(larger.join(least, "node").where("near > least")
                       .select(F.col("near").alias("node"), F.col("least").alias("near"))
                       .union(least.select("node", "least")).distinct(), "smaller")
    return (pairs.select("node", F.col("near").alias("component"))
            .union(pairs.select("near", "near")).distinct())


def groups_by_shared(uses: DataFrame, member: str, thing: str) -> DataFrame:
    """Group members that use the same things, directly or over other members.

    ``uses`` holds pairs without NULLs; repeated pairs make no difference. One row per ``member``:
    group_id (the smallest member of its group), members and things (how many distinct ones the
    group has). A thing links all its members to the smallest of them, never each to each, so one
    that a large share of members use costs no more than its rows.
    """
    pairs = stored(uses.select(F.col(member).alias("_member"), F.col(thing).alias("_thing")).distinct(), "uses")
    hubs = stored(pairs.groupBy("_thing").agg(F.min("_member").alias("_hub")), "hubs")
    links = pairs.join(apart(hubs), "_thing").select(F.col("_member").alias("a"), F.col("_hub").alias("b"))
    found = stored(connected_components(links), "components")

    def grouped(rows: DataFrame, node: str) -> DataFrame:
        joined = rows.join(apart(found), F.col(node) == F.col("node"), "left")
        return joined.withColumn("group_id", F.coalesce("component", node)).drop("node", "component")

    members = stored(grouped(pairs.select("_member").distinct(), "_member"), "members")
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    # All members of a thing are in its hub's group, so things are counted without their members.
    things = grouped(hubs, "_hub").groupBy("group_id").agg(F.count(F.lit(1)).alias("things"))
    return (members.join(apart(sizes.join(things, "group_id")), "group_id")
            .select(F.col("_member").alias(member), "group_id", "members", "things"))
