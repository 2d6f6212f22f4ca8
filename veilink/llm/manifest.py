"""Merkle manifest of a dataset: one hash per group of rows and one for all, with a proof for every row.

Rows are the leaves of one tree per group; 16 neighbours make one parent, level by level, until one node remains. The
roots of the groups are the leaves of a last tree, whose root stands for the whole dataset.

A tree is stored in van Emde Boas order: it is split at half its height into a top and equal bottom subtrees, each
stored in one piece and split again in the same way. Three levels of hashing (4,096 leaves) make one row of the stored
table, and the roots of these subtrees are the leaves of the next such table, so a billion rows need four tables. The
place of any node in its row follows from its depth and number by arithmetic, and so do those of its siblings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.operators.ordering import with_positions
from veilink.session import checkpoint_root

FANOUT = 16
# Levels of hashing in one stored subtree.
CLIMB = 3
LEAVES = FANOUT**CLIMB


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def tree_size(height: int) -> int:
    """Nodes of a complete tree with ``height`` levels of nodes."""
    return (FANOUT**height - 1) // (FANOUT - 1)


def address(depth: int, number, height: int):
    """Place in van Emde Boas order of node ``number`` of a level; ``number`` is a column or an integer.

    The root has depth 0 and the tree ``height`` levels.
    """
    if height == 1:
        return number * 0
    top = height // 2
    if depth < top:
        return address(depth, number, top)
    below, bottom = FANOUT ** (depth - top), height - top
    subtree = _div(number, below) if isinstance(number, Column) else number // below
    return tree_size(top) + subtree * tree_size(bottom) + address(depth - top, number % below, bottom)


def node_at(place: Column, height: int) -> tuple[Column, Column]:
    """Depth and number of the node at ``place``: the inverse of ``address``."""
    if height == 1:
        return F.lit(0), place * 0
    top, bottom = height // 2, height - height // 2
    rest = place - tree_size(top)
    subtree = _div(rest, tree_size(bottom))
    upper, lower = node_at(place, top), node_at(rest % tree_size(bottom), bottom)
    width = F.lit(1)
    for depth in range(1, bottom):
        width = F.when(lower[0] == depth, FANOUT**depth).otherwise(width)
    in_top = place < tree_size(top)
    return (
        F.when(in_top, upper[0]).otherwise(lower[0] + top),
        F.when(in_top, upper[1]).otherwise(subtree * width + lower[1]),
    )


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated texts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), _div(F.size(level) - 1, FANOUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(level, run * FANOUT + 1, FANOUT), ""), 256))


def _by_climb(climb: Column, make: Callable[[int], Column]) -> Column:
    """``make(levels of hashing)`` for the levels that a subtree has."""
    chosen = make(0)
    for levels in range(1, CLIMB + 1):
        chosen = F.when(climb == levels, make(levels)).otherwise(chosen)
    return chosen


def _in_storage_order(levels: Column, climb: int) -> Column:
    """Digests of a subtree, given by level from the root, in van Emde Boas order; missing nodes are null."""

    def pick(place: Column) -> Column:
        depth, number = node_at(place, climb + 1)
        return F.get(F.get(levels, depth.cast("int")), number.cast("int"))

    return F.transform(F.sequence(F.lit(0), F.lit(tree_size(climb + 1) - 1)), pick)


def _run(nodes: Column, depth: int, first: Column, climb: int) -> Column:
    """Digests of the neighbours under one parent, from node ``first`` of their level on."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda k: F.get(nodes, address(depth, first + k, climb + 1).cast("int"))
    )


def _siblings(nodes: Column, leaf: Column, climb: int) -> Column:
    """The digests before and after each node on the way from leaf number ``leaf`` to the root of its subtree."""
    steps = []
    for depth in range(climb, 0, -1):
        number = _div(leaf, FANOUT ** (climb - depth))
        own = (number % FANOUT).cast("int")
        run = _run(nodes, depth, number - own, climb)
        steps.append(
            F.struct(
                F.array_join(F.slice(run, F.lit(1), own), "").alias("before"),
                F.array_join(F.slice(run, own + 2, F.lit(FANOUT)), "").alias("after"),
            )
        )
    return F.array(*steps) if steps else F.array().cast("array<struct<before:string,after:string>>")


def _store(nodes: DataFrame) -> list[DataFrame]:
    """Hash every tree up to its root: tables of subtrees, from the leaves up.

    ``nodes`` has the columns tree, number (from 0), total (leaves of the tree), digest and row. No subtree has more
    than 4,096 leaves, so the work spreads over all tasks however large a tree is.
    """
    tables = []
    while True:
        subtrees = (
            nodes.withColumn("block", _div(F.col("number"), LEAVES))
            .repartition("tree", "block")
            .groupBy("tree", "block")
            .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "digest", "row"))).alias("leaves"))
        )
        climb = sum(F.when(F.col("total") > FANOUT**level, 1).otherwise(0) for level in range(CLIMB))
        levels = [F.col("leaves.digest")]
        subtrees = subtrees.withColumn("climb", climb).withColumn("level0", levels[0])
        for level in range(1, CLIMB + 1):
            subtrees = subtrees.withColumn(f"level{level}", F.when(F.col("climb") >= level, _parents(F.col(f"level{level - 1}"))))
        stored = _by_climb(
            F.col("climb"), lambda c: _in_storage_order(F.array(*[F.col(f"level{level}") for level in range(c, -1, -1)]), c)
        )
        subtrees = subtrees.select("tree", "block", "total", "climb", "leaves", stored.alias("nodes")).checkpoint()
        tables.append(subtrees)
        largest = subtrees.agg(F.max("total")).first()[0]
        if largest is None or largest <= LEAVES:
            return tables
        nodes = subtrees.select(
            "tree",
            F.col("block").alias("number"),
            (_div(F.col("total") - 1, LEAVES) + 1).alias("total"),
            F.col("nodes")[0].alias("digest"),
            F.lit(None).cast("int").alias("row"),
        )


def _roots(tables: list[DataFrame]) -> DataFrame:
    return tables[-1].select("tree", F.col("nodes")[0].alias("digest"))


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its siblings up to the last root; ``above`` has tree, top and the siblings above each tree."""
    reached = above.select("tree", F.lit(0).cast("long").alias("block"), "top", "siblings")
    for subtrees in reversed(tables):
        joined = subtrees.join(reached, ["tree", "block"])

        def one_leaf(leaf: Column, place: Column) -> Column:
            own = _by_climb(F.col("climb"), lambda c: _siblings(F.col("nodes"), place, c))
            return F.struct(
                leaf["number"].alias("block"), leaf["digest"], leaf["row"], F.concat(own, F.col("siblings")).alias("siblings")
            )

        reached = joined.select("tree", "top", F.explode(F.transform("leaves", one_leaf)).alias("leaf")).select(
            "tree", "top", "leaf.*"
        )
    return reached


@dataclass
class Manifest:
    """Stored trees: subtrees of every group by level, and those of the tree over all groups.

    Each table can be written as it is. ``nodes`` holds the digests of a subtree in storage order, the root first.
    """

    groups: list[DataFrame]
    dataset: list[DataFrame]

    def proofs(self) -> DataFrame:
        """One row per leaf: ``row`` (what was given to keep), ``digest``, ``subroot``, ``root`` and ``siblings``.

        ``siblings`` has one entry per level from the leaf to the root of the dataset: the joined digests before and
        after the node on the way.
        """
        root = _roots(self.dataset).select(F.col("digest").alias("root"))
        none = F.array().cast("array<struct<before:string,after:string>>")
        top = _roots(self.dataset).select("tree", F.col("digest").alias("top"), none.alias("siblings"))
        groups = _descend(self.dataset, top).select(
            F.col("row.tree").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "siblings"
        )
        return _descend(self.groups, groups).select("row", "digest", "top.subroot", "top.root", "siblings")


def build_manifest(df: DataFrame, group: str, order: str, leaf: Column, keep: Column) -> Manifest:
    """Hash the rows of ``df`` into one tree per value of ``group`` and one over all groups.

    ``leaf`` is the digest of a row and ``keep`` a column that its proof carries along. Leaves stand in the order of
    column ``order``; equal ones stand in the order of their digests, so repeated rows and null values have a fixed place
    too (nulls first). A null group is a group of its own and comes first. An empty table has no trees and no proofs.
    """
    checkpoint_root(df.sparkSession)
    # A struct equals another with the same value, null included.
    leaves = df.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(order).alias("at"), leaf.alias("digest"), keep.alias("row"))
    placed = with_positions(leaves.checkpoint().orderBy("tree", "at", "digest"), "place")
    starts = placed.groupBy("tree").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("total"))
    nodes = placed.join(starts, "tree").select(
        "tree", (F.col("place") - F.col("start")).alias("number"), "total", "digest", "row"
    )
    groups = _store(nodes)
    ranked = with_positions(_roots(groups).orderBy("tree"), "place")
    total = ranked.count()
    dataset = _store(
        ranked.select(
            F.lit(0).alias("tree"),
            (F.col("place") - 1).alias("number"),
            F.lit(total).cast("long").alias("total"),
            "digest",
            F.struct("tree").alias("row"),
        )
    )
    return Manifest(groups, dataset)


def fold(leaf: Column, siblings: Column) -> Column:
    """Root that follows from the digest of a leaf and its siblings; it differs if the row was changed."""
    return F.aggregate(siblings, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def field_text(value: Column) -> Column:
    """A value as unambiguous text: its length in bytes, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
