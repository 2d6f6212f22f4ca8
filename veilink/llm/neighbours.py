"""Approximate nearest neighbours with one navigable small-world graph per shard.

Distinct vectors are dealt by hash to shards of about ``SHARD_VECTORS``. Each shard gets a
hierarchical navigable small-world graph, stored as one row of flat arrays. Vectors enter the
graph one by one in hash order; as a shard is small, the candidates for a new vector's links come from exact distances
to the vectors already in it. Every query searches every shard, and the best of all shards are merged.

Equal vectors are one node that keeps their ``k + 1`` smallest ids, which is all that a result of ``k``
neighbours can need. So copies neither crowd the graph nor get lost.
"""

from __future__ import annotations

from heapq import heappop, heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from veilink.session import checkpoint_root

SHARD_VECTORS = 4_096
QUERIES_PER_BLOCK = 4_096
LINKS = 16
CANDIDATES = 48
BREADTH = 96


class SmallWorld:
    """A layered graph over the rows of ``vectors``.

    ``links`` has one row of ``2 * LINKS`` node numbers per layer and node, filled up with -1.
    Node 0 is on every layer and is where searches start.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        """Graph of all rows, entered in order."""
        n = len(vectors)
        levels = (np.random.default_rng(n).exponential(1 / np.log(LINKS), n)).astype(np.int64)
        levels[0] = levels.max()
        squares = np.einsum("ij,ij->i", vectors, vectors)
        distances = np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0)
        links = np.full((int(levels[0]) + 1, n, 2 * LINKS), -1, np.int32)
        for layer in range(len(links)):
            members = np.flatnonzero(levels >= layer)
            known: dict[int, list[int]] = {int(members[0]): []}
            for at in range(1, len(members)):
                node, earlier = int(members[at]), members[:at]
                row = distances[node]
                if at > CANDIDATES:
                    earlier = earlier[np.argpartition(row[earlier], CANDIDATES)[:CANDIDATES]]
                known[node] = _spread(earlier, row, distances, LINKS)
                for other in known[node]:
                    known[other].append(node)
                    if len(known[other]) > 2 * LINKS:
                        known[other] = _spread(np.array(known[other]), distances[other], distances, 2 * LINKS)
            for node, own in known.items():
                links[layer, node, : len(own)] = own
        return cls(vectors, links)

    def _search_layer(self, query: np.ndarray, start: int, breadth: int, layer: int) -> list[int]:
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        first = float(((self.vectors[start] - query) ** 2).sum())
        open_nodes, best = [(first, start)], [(-first, start)]
        while open_nodes:
            distance, node = heappop(open_nodes)
            if distance > -best[0][0] and len(best) >= breadth:
                break
            near = self.links[layer, node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            gaps = self.vectors[near] - query
            for d, other in zip(np.einsum("ij,ij->i", gaps, gaps).tolist(), near.tolist()):
                if len(best) < breadth:
                    heappush(best, (-d, other))
                elif d < -best[0][0]:
                    heappushpop(best, (-d, other))
                else:
                    continue
                heappush(open_nodes, (d, other))
        return [node for _, node in sorted(best, reverse=True)]

    def search(self, query: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
        """The nodes found nearest to ``query``, at most ``breadth``."""
        start = 0
        for layer in range(len(self.links) - 1, 0, -1):
            start = self._search_layer(query, start, 1, layer)[0]
        return np.array(self._search_layer(query, start, breadth, 0))


def _spread(candidates: np.ndarray, row: np.ndarray, distances: np.ndarray, most: int) -> list[int]:
    """Near candidates that lie in different directions, then the nearest others, up to ``most``."""
    ordered = candidates[np.argsort(row[candidates], kind="stable")]
    if len(ordered) <= most:
        return ordered.tolist()
    between = distances[np.ix_(ordered, ordered)]
    own, chosen, blocked = row[ordered], [], np.zeros(len(ordered), bool)
    for i in range(len(ordered)):
        if not blocked[i]:
            chosen.append(i)
            if len(chosen) == most:
                break
            blocked |= between[i] < own
            blocked[: i + 1] = True
    rest = [i for i in range(len(ordered)) if i not in set(chosen)][: most - len(chosen)]
    return ordered[chosen + rest].tolist()


def _number_type(vectors: DataFrame) -> type:
    """Numpy type of the numbers in column ``vector``."""
    return np.float64 if vectors.schema["vector"].dataType.elementType == DoubleType() else np.float32


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id``, ``vector`` and its length ``dims``, without null, zero and non-finite vectors.

    Numbers of four bytes stay as they are; all others become doubles.
    """
    numbers = F.col("vector")
    kind = "float" if df.schema[vector].dataType.elementType == FloatType() else "double"
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast(f"array<{kind}>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & numbers.isNotNull())
        .where(F.coalesce(fine, F.lit(False)) & F.exists(numbers, lambda x: x != 0))
        .withColumn("dims", F.size(numbers))
    )


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Graphs of all shards: one row of flat arrays for each (``dims``, ``shard``).

    ``ids`` holds up to ``k + 1`` numbers per node, ``copies`` how many each node has.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("dims", "vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    shards = max(1, -(-distinct.count() // shard_vectors))

    number = _number_type(vectors)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort([i[0] for i in rows["ids"]])]
        graph = SmallWorld.build(np.array(rows["vector"].tolist(), number))
        ids = np.zeros((len(rows), k + 1), np.int64)
        for i, own in enumerate(rows["ids"]):
            ids[i, : len(own)] = own
        flat = [graph.vectors.tobytes(), graph.links.tobytes(), ids.tobytes(), rows["ids"].map(len).to_numpy(np.int64).tobytes()]
        return pd.DataFrame([[*key, len(rows), *flat]], columns=["dims", "shard", "nodes", "vectors", "links", "ids", "copies"])

    schema = "dims int, shard int, nodes int, vectors binary, links binary, ids binary, copies binary"
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return dealt.groupBy("dims", "shard").applyInPandas(build, schema).checkpoint()


def search_index(index: DataFrame, queries: DataFrame, k: int, breadth: int = BREADTH) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``queries``, merged from all shards.

    Queries go in blocks of bounded size, each of which meets each graph of its number of dimensions once.
    """
    blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    each_block, each_shard = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shards - 1))
    graphs = index.withColumn("block", F.explode(each_block))
    asked = queries.select(
        "dims",
        F.col("vec_id").alias("query_id"),
        "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(each_shard).alias("shard"),
    )

    number = _number_type(queries)

    def search(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in graph.itertuples():
            vectors = np.frombuffer(row.vectors, number).reshape(row.nodes, -1)
            links = np.frombuffer(row.links, np.int32).reshape(-1, row.nodes, 2 * LINKS)
            world, ids = SmallWorld(vectors, links), np.frombuffer(row.ids, np.int64).reshape(row.nodes, -1)
            filled = np.arange(ids.shape[1]) < np.frombuffer(row.copies, np.int64)[:, None]
            for query_id, vector in zip(wanted["query_id"], wanted["vector"]):
                query = np.asarray(vector, number)
                nodes = world.search(query, max(breadth, k + 1))
                gaps = vectors[nodes].astype(np.float64) - query.astype(np.float64)
                distance = np.repeat(np.sqrt((gaps * gaps).sum(1)), ids.shape[1])
                near = ids[nodes].ravel()
                real = filled[nodes].ravel() & (near != query_id)
                near, distance = near[real], distance[real]
                best = np.lexsort((near, distance))[:k]
                found += zip([query_id] * len(best), near[best].tolist(), distance[best].tolist())
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "shard", "block"]
    found = graphs.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows found for each row where ``is_query`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double precision. Ties go
    to the smaller id; a row is never its own neighbour. Vectors that are null, zero or hold null or non-finite numbers take no
    part, and vectors of different lengths are not compared. Repeated rows count once.
    ``is_query`` is a condition on column ``vec_id``.
    """
    checkpoint_root(df.sparkSession)
    vectors = usable_vectors(df, vec_id, vector)
    return search_index(build_index(vectors, k), vectors.where(is_query).distinct(), k)
