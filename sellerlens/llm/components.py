"""Connected components of a graph by repeated contraction, all in joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long), one root per component.

    In each round every node moves to the neighbour, or itself, that comes first in a
    fresh pseudorandom order, and edges follow their ends. A constant share of the nodes
    vanishes per round whatever the graph's shape, so long chains and large stars end
    after a few rounds. Loops and repeated edges are harmless; nodes without edges to
    others are absent.
    """
    left = staged(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    moves, number = [], 0
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(number), F.col(c)), F.col(c).alias("to"))
        ends = left.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.least(order("a"), order("b")).alias("first")),
            F.struct(F.col("b").alias("node"), F.least(order("a"), order("b")).alias("first")))).alias("e"))
        move = staged(ends.groupBy("e.node").agg(F.min("e.first")["to"].alias("to")), "moves")
        moved = left.join(move.toDF("a", "x"), "a").join(move.toDF("b", "y"), "b").filter("x <> y")
        left = staged(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        moves.append(move)
        number += 1
    if not moves:
        return left.toDF("node", "root")
    roots = moves[0].toDF("node", "root")
    for move in moves[1:]:
        roots = roots.join(move.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return staged(roots, "roots")
