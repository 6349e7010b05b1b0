"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import Intermediates


def _rank(node: str) -> Column:
    # A fixed random order of the nodes: chains of ever smaller neighbours stay short in it.
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, as ``component``, of every ``node`` in ``links`` (``a``, ``b``).

    In each round every node moves to the first of itself and its neighbours in a
    random order, and on to where that one moves.  Links then join the nodes that
    their ends moved to, so a component shrinks by a large factor in each round
    whatever its shape.  All steps are grouped minima and joins, and each round is
    stored in the shared folder until the next one is.
    """
    kept = Intermediates()
    left = kept.store(links.filter("a <> b").select("a", "b").distinct(), "links")
    found = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_rank("b")).alias("near"))
        moves = first.select(F.col("a").alias("node"), F.least(_rank("a"), "near")["node"].alias("to"))
        onward = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moves = kept.store(moves.join(onward, "to").select("node", F.col("next").alias("to")), "moves")
        if found is None:
            found = moves
        else:
            onward = moves.select(F.col("node").alias("to"), F.col("to").alias("next"))
            former, found = found, kept.store(
                found.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to")), "moves"
            )
            kept.remove(former)
        ends = [moves.select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in ("a", "b")]
        moved = left.join(ends[0], "a").join(ends[1], "b").filter("to_a <> to_b")
        former, left = left, kept.store(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        kept.remove(former)
        if moves is not found:
            kept.remove(moves)
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")
