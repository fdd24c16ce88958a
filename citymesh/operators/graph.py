"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both loops end only when they have converged.  The lineage is cut by reliable
checkpoints, so a lost executor never forces a replay of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymesh.session import checkpoint

CHECKPOINT_EVERY = 10


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    src: str = "src",
    dst: str = "dst",
    weight: str = "w",
) -> DataFrame:
    """Weighted PageRank over directed edges; returns (node, rank) with ranks summing to 1.

    Nodes are all edge endpoints.  Mass of nodes without out-edges is spread
    evenly over all nodes.  As that is also how restarts are spread, the ranks
    are those of the walk that simply loses this mass, scaled to sum to 1; so
    no iteration needs a global sum.  The loop ends when no rank changes by
    ``tol`` or more between two checkpoints.
    """
    e = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out"))
    steps = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    nodes = steps.select(F.col("src").alias("node")).union(steps.select(F.col("dst").alias("node"))).distinct()
    # A self step of probability 0 keeps every node in each iteration's aggregation.
    steps = checkpoint(steps.union(nodes.select("node", "node", F.lit(0.0))))
    nodes = steps.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    restart = (1 - damping) / n
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    change = None
    while change is None or change >= tol * (1 - damping):
        before = ranks
        for _ in range(CHECKPOINT_EVERY):
            ranks = (
                ranks.join(steps, ranks["node"] == steps["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(restart) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
            )
        ranks = checkpoint(ranks)
        change = (
            ranks.join(before.select("node", F.col("rank").alias("_before")), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("_before"))))
            .first()[0]
        )
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable through undirected edges.

    ``nodes`` has a column ``node``, ``edges`` has ``a`` and ``b``; returns
    (node, label).  Alternates two contractions until the edges stay as they
    are: every node hands the smallest node it knows to its larger neighbours,
    then to its smaller ones.  The number of rounds grows with the logarithm of
    the graph's size, also for long paths, and no neighbourhood is gathered in
    one row.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, mark = _settled(links)
    while True:
        before = mark
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = checkpoint(links)
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        lower = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, mark = _settled(lower.union(least).distinct())
        if mark == before:
            break
    found = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The checkpointed edges and a fingerprint of the whole edge set."""
    links = checkpoint(links)
    return links, tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
