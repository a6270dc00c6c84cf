"""The reply graph: edges, connected components and PageRank.

Both iterative algorithms run as DataFrame joins and aggregations and end
only when they have converged.  The driver sees one row per round (a
fingerprint of the edges, or the total rank change), never the graph.  Each
round's result is written with ``checkpoint()`` into the session's checkpoint
folder, which cuts lineage so long runs stay cheap to plan and a lost
executor costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reply_edges(posts: DataFrame) -> DataFrame:
    """Directed, weighted author edges from replies (self-replies kept)."""
    return (
        posts.where(F.col("author_id").isNotNull() & F.col("in_reply_to_user_id").isNotNull())
        .groupBy(F.col("author_id").alias("src_author_id"), F.col("in_reply_to_user_id").alias("dst_author_id"))
        .agg(F.count(F.lit(1)).alias("replies"), F.min("created_at").alias("first_reply_at"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """node, component: the smallest node that each node can reach.

    Alternates large-star and small-star steps, which shrink every component
    to a star around its smallest node in a number of rounds that grows with
    the logarithm of its size, not with its diameter.  Edges with a NULL end
    are ignored; an edge from a node to itself yields that node.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    alone = ends.where("a = b").select(F.col("a").alias("node")).distinct().checkpoint()
    stars = ends.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct().checkpoint()

    def fingerprint(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                      F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()

    before = fingerprint(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = fingerprint(stars)
        if after == before:
            break
        before = after
    linked = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    found = linked.unionByName(centres)
    return found.unionByName(
        alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component"))
    )


def connected_components(edges: DataFrame, src: str = "src_author_id", dst: str = "dst_author_id") -> DataFrame:
    """author_id, component_id (smallest id of its component), size."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("author_id"), F.col("component").alias("component_id"), "size"
    )


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
             rounds_per_check: int = 10) -> DataFrame:
    """author_id, rank: the stationary weighted PageRank.

    ``edges`` has src, dst, weight (no self loops); ``nodes`` has author_id.
    Mass of nodes without outgoing edges is spread evenly over all nodes.
    Without nodes there are no rows; without edges all ranks are equal.

    With uniform teleport and uniform spreading of dangling mass, the
    solution is proportional to the fixed point of
    ``x = (1 - d) / N + d * P^T x`` (P the row-normalised edge weights), so
    the rounds need no global sum; one normalisation at the end makes the
    ranks sum to 1.  Each round is one join and one aggregation over the
    current ranks, read once.  The last of every ``rounds_per_check`` rounds
    is compared with the one before it, and the ranks are written with
    ``checkpoint()``, which cuts lineage.

    A round shrinks the summed distance to the fixed point by ``d`` or more,
    so after a round whose summed change is ``delta`` that distance is at most
    ``delta * d / (1 - d)``.  Every rank is at least ``(1 - d) / N``, so
    ``delta`` below ``rel_tol * (1 - d)^2 / (d * N)`` puts every rank within
    ``rel_tol`` (relative).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("author_id", F.lit(0.0).alias("rank"))
    tol = rel_tol * (1.0 - damping) ** 2 / (damping * n)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")).checkpoint()
    teleport = (1.0 - damping) / n

    def next_round(x: DataFrame) -> DataFrame:
        # Every node also sends its current rank to itself as ``old``, so the
        # change of a round comes out of the same aggregation.
        sent = x.join(norm, x["author_id"] == norm["src"], "left").select(
            F.explode(F.array(
                F.struct(F.col("author_id").alias("node"), F.lit(0.0).alias("c"), F.col("rank").alias("old")),
                F.struct(F.col("dst").alias("node"), (F.col("rank") * F.coalesce(F.col("p"), F.lit(0.0))).alias("c"),
                         F.lit(None).cast("double").alias("old")),
            )).alias("m")
        ).where(F.col("m.node").isNotNull())
        return sent.groupBy(F.col("m.node").alias("author_id")).agg(
            (F.lit(teleport) + F.lit(damping) * F.sum("m.c")).alias("rank"), F.max("m.old").alias("old")
        )

    ranks = nodes.select("author_id", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        for _ in range(rounds_per_check):
            ranks = next_round(ranks)
        ranks = ranks.checkpoint()
        delta, total = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first()
        if delta < tol:
            return ranks.select("author_id", (F.col("rank") / F.lit(total)).alias("rank"))
