"""Connected components of an edge table, by contraction.

Each round, every node moves to its smallest neighbour in a random order, and on to where that one moves. Edges then
join the places moved to, repeated ones fall away, and groups that have come together in one place leave the table.
So most groups take part in two or three rounds only, and the table shrinks several times over in each, long chains
included. At the end the moves are put together, last one first, and each group is named after its smallest node.

A node with very many neighbours is no burden: minima are aggregated before the shuffle, and the moves that edges are
joined with have one row per node, so that adaptive execution can split the other side. Moves and edges are
checkpointed in every round; a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilink.session import checkpoint_root


def _moves(edges: DataFrame, order: int) -> DataFrame:
    """Where each node ``u`` moves (``to``): two steps towards smaller neighbours in the random order."""

    def rank(node: str):
        return F.struct(F.xxhash64(F.lit(order), node).alias("place"), F.col(node).alias("node"))

    step = edges.groupBy("u").agg(F.min(rank("v")).alias("least"))
    step = step.select("u", F.least("least", rank("u"))["node"].alias("to"))
    onward = step.select(F.col("u").alias("to"), F.col("to").alias("next"))
    return step.join(onward, "to").select("u", F.col("next").alias("to")).checkpoint()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Map each node of ``edges`` to the smallest node of its component.

    Returns columns ``node`` and ``component``. Node values must be orderable (strings compare by their UTF-8 bytes).
    A node that is only linked to itself is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct().checkpoint()
    both_ways = given.unionByName(given.select(F.col("v").alias("u"), F.col("u").alias("v")))
    left = both_ways.where(F.col("u") != F.col("v")).distinct().checkpoint()
    rounds = []
    while not left.isEmpty():
        moves = _moves(left, len(rounds))
        rounds.append(moves)
        half = left.join(moves, "u").select("v", F.col("to").alias("from"))
        moved = half.join(moves.withColumnRenamed("u", "v"), "v").select(F.col("from").alias("u"), F.col("to").alias("v"))
        left = moved.where(F.col("u") != F.col("v")).distinct().checkpoint()
    nodes = both_ways.select(F.col("u").alias("node")).distinct()
    if not rounds:
        return nodes.select("node", F.col("node").alias("component"))
    last = rounds.pop()
    while rounds:
        later = last.select(F.col("u").alias("to"), F.col("to").alias("end"))
        last = rounds.pop().join(later, "to", "left").select("u", F.coalesce("end", "to").alias("to")).checkpoint()
    names = last.groupBy("to").agg(F.min("u").alias("component"))
    named = last.join(names, "to").select(F.col("u").alias("node"), "component")
    alone = nodes.join(named, "node", "left_anti").select("node", F.col("node").alias("component"))
    return named.unionByName(alone)
