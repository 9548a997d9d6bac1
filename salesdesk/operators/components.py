"""Connected components as iterated DataFrame joins.

Edges between nodes are contracted into stars.  In each round every node links its larger
neighbours, and then its smaller ones, to the smallest node it knows, so chains halve and each
component ends as one star around its smallest node.  The number of rounds grows with the
logarithm of the longest chain, and rounds repeat until no edge moves.

Each half round is one ``min`` per node (partly aggregated before the shuffle) joined back to the
edges.  Both are written to the shared checkpoint folder first: the plan stays one step deep, and
because both sides of the join are plain tables, adaptive execution splits the partition of a node
that has very many neighbours.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdesk.scratch import Scratch

log = logging.getLogger(__name__)


def _contract(work: Scratch, edges: DataFrame, name: str, larger: bool) -> DataFrame:
    """Link neighbours to the smallest known node; ``edges`` holds rows ``u > v``."""
    seen = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = work.table(seen.groupBy("u").agg(F.min("v").alias("m")), f"{name}-least")
    tagged = seen.join(least, "u").withColumn("m", F.least("u", "m"))
    if larger:
        moved = tagged.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        # The node itself and each of its smaller neighbours now hang on the smallest of them.
        moved = tagged.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    out = work.table(moved.where(F.col("u") != F.col("v")).distinct(), name)
    work.drop(f"{name}-least")
    return out


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that has a neighbour other than itself and
    is not the smallest of its component; ``component`` is that smallest node.

    Edges with a null end are ignored.  Nodes that are missing from the result are their own
    component's smallest node.
    """
    work = Scratch(edges.sparkSession, "components")
    now = work.table(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "edges-0",
    )
    before, mark, step = None, _mark(now), 0
    while mark != before:
        step += 1
        wide = _contract(work, now, f"wide-{step}", larger=True)
        now = _contract(work, wide, f"edges-{step}", larger=False)
        work.drop(f"wide-{step}")
        work.drop(f"edges-{step - 1}")
        before, mark = mark, _mark(now)
        log.info("components round %d: %d edges", step, mark[0])
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_groups(pairs: DataFrame, node: str, link: str) -> DataFrame:
    """``(node, group_id, group_size)`` for every node of ``pairs``, where nodes that share a link
    value belong together: ``group_id`` is the smallest node of the group and ``group_size`` the
    number of nodes in it."""
    work = Scratch(pairs.sparkSession, "groups")
    members = work.table(
        pairs.select(F.col(node).alias("n"), F.col(link).alias("l"))
        .where(F.col("n").isNotNull() & F.col("l").isNotNull())
        .distinct(),
        "members",
    )
    centres = work.table(members.groupBy("l").agg(F.min("n").alias("centre")), "centres")
    moved = connected_components(members.join(centres, "l").select("n", "centre"), "n", "centre")
    labels = work.table(
        members.select("n").distinct().join(moved, F.col("n") == F.col("node"), "left")
        .select("n", F.coalesce("component", "n").alias("group_id")),
        "labels",
    )
    for name in ("members", "centres"):
        work.drop(name)
    sizes = work.table(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "sizes")
    return labels.join(sizes, "group_id").select(F.col("n").alias(node), "group_id", "group_size")
