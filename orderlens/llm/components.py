"""Connected components over links that are costly to verify.

Candidates come as buckets: two nodes may be linked only if they share a bucket. Testing
all pairs of a bucket would square its size, so each round tests its members against a
few hubs only and merges what is linked. A bucket whose members are already connected
needs no further tests. Others go on with more hubs until every pair across components
has been tested, so no link is lost however the buckets look. What a member is known by
in its bucket rules most pairs out before they are made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

FIRST_HUBS = 1
MORE_HUBS = 4


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every ``a`` has a single edge, and none of them is the ``b`` of another."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("uses")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("uses")).distinct()
    )
    ends = ends.groupBy("node").agg(F.sum("uses").alias("uses"), F.min("uses").alias("least"))
    return ends.where("uses > 1 OR (uses = 1 AND least = 0)").isEmpty()


def roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``) but the roots.

    A root is the smallest node of its component. Two steps alternate until the graph is
    a forest of stars: every node's larger neighbours, then its smaller ones and itself,
    are hung onto the smallest of them.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while not _is_star_forest(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = tables.materialize(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def connect(
    members: DataFrame, possible: Column, linked: Callable[[DataFrame], DataFrame], more_hubs: int = MORE_HUBS
) -> DataFrame:
    """``node, component`` for the nodes of ``members`` (``bucket, node, traits``) that have a link.

    ``possible`` tells from the columns ``traits`` and ``traits_a`` of two members whether
    they may be linked; every link must be possible in one of its buckets. ``linked`` keeps
    those rows of candidate pairs ``a, b`` that are links. Each round tests ``more_hubs`` times
    as many hubs as the one before: the cheaper a test, the more are worth a round less. A
    component is named by its smallest node.
    """
    labels = seen = None
    tested, hubs = 0, FIRST_HUBS
    scratch = tables.Scratch(members.sparkSession)
    while True:
        if labels is None:
            named = members.withColumn("component", F.col("node"))
        else:
            named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = named.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
        )
        # The last member has met all others as hubs.
        split = split.where((F.col("low") < F.col("high")) & (F.col("size") > tested + 1)).select("bucket")
        open_members = scratch.materialize(named.join(split, "bucket", "left_semi"), "open-buckets")
        if open_members.isEmpty():
            scratch.remove()
            return labels if labels is not None else members.select("node", F.col("node").alias("component")).limit(0)
        nth = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
        chosen = open_members.withColumn("nth", nth).where(F.col("nth") <= tested + hubs).where(F.col("nth") > tested)
        chosen = chosen.select(
            "bucket", F.col("node").alias("a"), F.col("component").alias("component_a"), F.col("traits").alias("traits_a")
        )
        pairs = chosen.join(open_members, "bucket").where("a < node AND component_a != component").where(possible)
        pairs = pairs.select("a", F.col("node").alias("b")).distinct()
        # A hub of one bucket may have met the same nodes in another.
        pairs = tables.materialize(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "candidate-pairs")
        seen = pairs if seen is None else seen.unionByName(pairs)
        # The members are the largest tables here, and each round stores its own.
        scratch.remove()
        links = tables.materialize(linked(pairs).select("a", "b"), "links")
        if not links.isEmpty():
            # Earlier components take part as stars of their nodes.
            known = links if labels is None else links.unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
            found = roots(known)
            heads = found.select("root").distinct().select(F.col("root").alias("node"), F.col("root").alias("component"))
            labels = tables.materialize(found.select("node", F.col("root").alias("component")).unionByName(heads), "components")
        tested, hubs = tested + hubs, hubs * more_hubs
