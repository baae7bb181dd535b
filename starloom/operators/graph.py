"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep one row per node and one row per edge in Spark and iterate
with joins and aggregates; nothing is gathered on the driver except one convergence
number per round. Each round's state is written to the session's work folder, so a
round never repeats earlier work and the plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import session


def both_directions(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each undirected edge as two directed ones."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the least node id reachable from each node.

    Each round every node takes the least label among itself and its neighbours, and then
    the label of the node that its label names. The second step doubles the distance that
    a label travels, so a long chain needs a number of rounds that grows with the
    logarithm of its length. The loop ends when no label changes. Links and labels are
    written down, so a round never repeats earlier work.
    """
    links = session.written(both_directions(edges).where("src <> dst").distinct(), "links")
    labels = nodes.select(F.col("node"), F.col("node").alias("label"))
    while True:
        offered = (
            links.join(labels, links["src"] == labels["node"])
            .groupBy("dst")
            .agg(F.min("label").alias("offer"))
        )
        best = labels.join(offered, labels["node"] == offered["dst"], "left").select(
            "node", "label", F.least("label", F.coalesce("offer", "label")).alias("best")
        )
        named = best.select(F.col("node").alias("best"), F.col("best").alias("further"))
        updated = session.written(
            best.join(named, "best", "left").select(
                "node",
                F.least("best", F.coalesce("further", "best")).alias("label"),
                F.col("label").alias("_old"),
            ),
            "labels",
        )
        labels = updated.select("node", "label")
        if updated.where("label <> _old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-5,
) -> DataFrame:
    """``node, score`` on an undirected weighted graph (columns ``src, dst, w``).

    Solves r(i) = (1 - d) / N + d * sum_j r(j) * w(i, j) / W(j), where W(j) is the total
    weight at j, by Chebyshev iteration: each round steps beyond the plain update by what
    the round before has shown. Since the graph is undirected, the error falls by almost
    half a round, however large the graph is. Let c be the greatest change that a plain
    update would still make to any r(i) / W(i). Then r(i) is off by at most
    c * W(i) / (1 - d), and the loop ends when this is below ``rel_tol * r(i)`` for all
    nodes. Scores sum to 1.
    """
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = session.bucketed(edges.select(F.inline(ends), "w"), "src", "links")
    totals = session.written(
        links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("total_w")), "total-weights"
    )
    n, all_w = totals.agg(F.count(F.lit(1)), F.sum("total_w")).first()
    if n == 0:
        return totals.select("node", F.lit(None).cast("double").alias("score"))
    base = (1.0 - damping) / n
    start = F.lit(base) + F.lit(damping / all_w) * F.col("total_w")
    ranks = totals.select("node", "total_w", start.alias("score"), start.alias("before"))
    step = 1.0
    while True:
        shares = ranks.select(F.col("node").alias("src"), (F.col("score") / F.col("total_w")).alias("share"))
        flow = (
            links.join(shares.hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("w")).alias("inflow"))
        )
        plain = F.lit(base) + F.lit(damping) * F.col("inflow")
        ranks = session.written(
            ranks.join(flow, "node").select(
                "node",
                "total_w",
                (F.lit(step) * (plain - F.col("before")) + F.col("before")).alias("score"),
                F.col("score").alias("before"),
                (F.abs(plain - F.col("score")) / F.col("total_w")).alias("change"),
            ),
            "ranks",
        )
        change, scale = ranks.agg(
            F.max("change"), F.max(F.col("total_w") / F.greatest("before", F.lit(base)))
        ).first()
        if change * scale <= rel_tol * (1.0 - damping):
            return ranks.select("node", F.col("before").alias("score"))
        step = 1.0 / (1.0 - damping**2 * step / (2.0 if step == 1.0 else 4.0))
