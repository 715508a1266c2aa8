"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkseg.sources.writers import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; nodes of one component share a root.

    The graph is contracted: every node moves to the neighbour (or itself)
    with the smallest pseudo-random priority, drawn anew each round, and edges
    between nodes that met vanish. A constant share of the nodes disappears
    per round whatever the shape of the graph, so the rounds grow with the
    logarithm of its size. Priorities are reduced before the shuffle, so a
    node with very many neighbours is no hot key. Each round is stored, and
    the rounds are then replayed backwards to name every node's root.
    Self-loops and repeated edges are fine; an empty table gives an empty one.
    """
    edges = stored(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b").distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        order = F.xxhash64(F.lit(len(moves)), "to")
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("to")).union(
            edges.select(F.col("b"), F.col("a"))
        )
        both = both.union(both.select("node", F.col("node").alias("to")).distinct())
        move = both.groupBy("node").agg(F.min(F.struct(order.alias("priority"), "to"))["to"].alias("next"))
        move = stored(move, "moves")
        moves.append(move)
        moved = edges
        for end in ("a", "b"):
            step = move.select(F.col("node").alias(end), F.col("next").alias("next_" + end))
            moved = moved.join(step, end)
        moved = moved.where("next_a <> next_b").select(
            F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")
        )
        edges = stored(moved.distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = None
    for move in reversed(moves):
        if roots is None:
            roots = move.select("node", F.col("next").alias("root"))
        else:
            later = roots.select(F.col("node").alias("next"), "root")
            roots = move.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return roots
