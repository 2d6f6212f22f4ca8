"""Prefix tree of conversations, kept as a z-fast trie.

A node of the full tree is a distinct beginning of a conversation. Most have one child and no conversation of their own,
so the trie keeps only *edges*, each the turns that one conversation adds to those before it. To find where another one
leaves an edge takes one look-up for each bit of its length (a fat binary search), not one for each turn: each looks at
the *handle* of the stretch that is left, the beginning whose length the highest power of two within it divides.

Conversations are inserted in batches. Of those that leave the trie at the same place with the same next turn one is
inserted. The others share at least that turn with it and nothing with any other edge, so its edge is all that they are
searched on before the next batch. The one is picked by its hash, so the number of batches grows with the logarithm of
the conversations, and each edge hangs on one of the batch before. In the end the edges are expanded from the last batch
to the first, which gives every node its counts from the nodes below it.

The tables hold digests of turns, never their texts, and equal conversations are one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.session import checkpoint_root

KEY_BYTES = 16
ROOT = b"\0" * KEY_BYTES
# Ids of one piece of a long list.
PIECE_IDS = 10_000
NODE_FIELDS = ["key", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
NODES = "array<struct<key:binary,depth:int,conv_id:bigint,parent_conv_id:bigint,n_convs:bigint,n_children:bigint,n_leaves:bigint,saved:bigint>>"


def _beginning_keys(steps: list[bytes]) -> list[bytes]:
    state, found = sha256(), []
    for step in steps:
        state.update(step)
        found.append(state.digest()[:KEY_BYTES])
    return found


def beginnings(steps: str) -> Column:
    """Keys of all beginnings of a sequence of digests, the shortest first; null has none."""

    @F.arrow_udf("array<binary>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_beginning_keys(steps or []) for steps in batch.to_pylist()], pa.list_(pa.binary()))

    return keys(steps)


def handle_depth(above: Column, end: Column) -> Column:
    """The number in ``above + 1 .. end`` that the highest power of two divides."""
    bits = F.length(F.bin(above.bitwiseXOR(end))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", end, bits), bits)


def _together(tables: list[DataFrame]) -> DataFrame:
    """All rows of some tables, in no more partitions than one shuffle makes."""
    partitions = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reduce(DataFrame.unionByName, tables).coalesce(partitions)


def turns_shared(keys: str, edge: str, at: str) -> Column:
    """How many turns two conversations share, given the keys of their beginnings and that they share the first ``at``."""

    def halved(left: Column, _: Column) -> Column:
        above, end = left["above"], left["end"]
        handle = handle_depth(above, end)
        same = F.get(keys, handle - 1) == F.get(edge, handle - 1)
        narrower = F.when(same, F.struct(handle.alias("above"), end.alias("end"))).otherwise(F.struct(above.alias("above"), (handle - 1).alias("end")))
        return F.when(above < end, narrower).otherwise(left)

    end = F.least(F.size(keys), F.size(edge))
    left = F.struct(F.col(at).alias("above"), end.alias("end"))
    return F.aggregate(F.sequence(F.lit(1), F.length(F.bin(end))), left, halved, lambda found: found["above"])


def _insert_all(sequences: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Insert ``sequences`` in batches; returns the edges of each batch and the sequences that end on the batch before."""
    waiting = sequences.select("*", F.lit(ROOT).alias("host"), F.lit(0).alias("at"))
    batches, inner = [], []
    while True:
        inner.append(waiting.where(F.col("at") == F.size("keys")))
        leaving = waiting.where(F.col("at") < F.size("keys")).withColumn("next", F.get("keys", F.col("at")))
        # The next key alone tells the place as well. Grouping by more leaves the join free to split the rows of a common turn.
        chosen = leaving.groupBy("host", "at", "next").agg(F.min_by(F.struct("end", "keys"), F.xxhash64("end")).alias("edge"))
        placed = leaving.join(chosen.select("next", F.col("edge.end").alias("edge"), F.col("edge.keys").alias("edge_keys")), "next")
        placed = placed.select(*waiting.columns, "edge", turns_shared("keys", "edge_keys", "at").alias("shared")).checkpoint()
        itself = F.col("end") == F.col("edge")
        batches.append(placed.where(itself).select("edge", "host", F.col("at").alias("low"), F.size("keys").alias("high"), "keys", "sizes", "n", "conv_id"))
        waiting = placed.where(~itself).select(*sequences.columns, F.col("edge").alias("host"), F.col("shared").alias("at"))
        if waiting.isEmpty():
            return batches, inner


def _edge_nodes(low: int, keys: list[bytes], sizes: list[int], events: list[dict]) -> list[dict]:
    at = {event["depth"]: event for event in events}
    found, n, first, leaves, saved = [], 0, None, 0, 0
    for depth in range(len(keys), low, -1):
        children = int(depth < len(keys))
        if event := at.get(depth):
            n, leaves, saved = n + event["n"], leaves + event["leaves"], saved + event["saved"]
            first = event["conv_id"] if first is None else min(first, event["conv_id"])
            children += event["children"]
        leaves += not children
        saved += (n - 1) * (sizes[depth - 1] if depth else 0)
        if found:
            found[-1]["parent_conv_id"] = first
        key = keys[depth - 1] if depth else ROOT
        found.append(dict(zip(NODE_FIELDS, (key, depth, first, None, n, children, leaves, saved))))
    return found


def expand_edge(low: str, keys: str, sizes: str, events: str) -> Column:
    """All nodes of an edge, the deepest first, from what ends or hangs at each depth.

    Takes the depth that the edge hangs at, the keys and sizes of its turns and the events on it. The parent of the last
    node lies on another edge, so its ``parent_conv_id`` is null.
    """
    kind = pa.list_(pa.struct([(name, {"key": pa.binary(), "depth": pa.int32()}.get(name, pa.int64())) for name in NODE_FIELDS]))

    @F.arrow_udf(NODES)
    def nodes(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([_edge_nodes(*row) for row in zip(*(column.to_pylist() for column in columns))], kind)

    return nodes(low, keys, sizes, events)


def _events(df: DataFrame, edge: str, depth: str, children: int) -> DataFrame:
    """What ends (``children`` is 0) or hangs (1) at a depth of an edge."""
    leaves, saved = ("n_leaves", "saved") if children else (F.lit(0), F.lit(0))
    return df.select(
        F.col(edge).alias("edge"), F.col(depth).alias("depth"), F.col("n").cast("long").alias("n"), "conv_id",
        F.lit(children).cast("long").alias("children"),
        *[(F.col(c) if isinstance(c, str) else c).cast("long").alias(name) for c, name in ((leaves, "leaves"), (saved, "saved"))],
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the prefix tree of ``conversations``.

    Takes ``conv_id`` (each once), ``steps`` (an array of turn digests, binary) and ``sizes`` (the length of each turn,
    of any unit). Returns for every distinct beginning, the empty one included: ``key`` (of the beginning), ``depth`` (its
    turns), ``conv_id`` (the smallest that starts so), ``parent_conv_id`` (that of the beginning one turn shorter, null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or itself, without children) and ``saved``:
    the size of all turns below it that need not be stored again as conversations share them. Null or empty ``steps`` end
    at the root. An empty table has no nodes. One conversation's digests must fit in a task, 16 bytes a turn.
    """
    checkpoint_root(conversations.sparkSession)
    with_keys = conversations.select("conv_id", beginnings("steps").alias("keys"), F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes"))
    end = end_of("keys")
    sequences = with_keys.groupBy(end.alias("end")).agg(
        F.first("keys").alias("keys"), F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")
    )
    sequences = sequences.checkpoint()
    batches, inner = _insert_all(sequences)
    root = sequences.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(
        F.lit(ROOT).alias("edge"), F.lit(ROOT).alias("host"), F.lit(-1).alias("low"),
        F.array().cast("array<binary>").alias("keys"), F.array().cast("array<bigint>").alias("sizes"),
    )
    levels, hanging = [], []
    for batch in range(len(batches), -1, -1):
        edges = batches[batch - 1] if batch else root
        events = list(hanging)
        if batch:
            events.append(_events(edges, "edge", "high", 0))
        if batch < len(inner):
            events.append(_events(inner[batch], "host", "at", 0))
        gathered = _together(events).groupBy("edge", "depth").agg(
            *[F.sum(c).alias(c) for c in ("n", "leaves", "saved", "children")], F.min("conv_id").alias("conv_id")
        ).groupBy("edge").agg(F.collect_list(F.struct("depth", "n", "conv_id", "leaves", "saved", "children")).alias("events"))
        expanded = edges.join(gathered, "edge").select(
            "edge", "host", "low", expand_edge("low", "keys", "sizes", "events").alias("nodes")
        ).checkpoint()
        levels.append(expanded)
        top = expanded.select("host", "low", F.element_at("nodes", -1).alias("top"))
        hanging = [_events(top.select("host", "low", F.col("top.n_convs").alias("n"), "top.*"), "host", "low", 1)]
    return _with_parents(_together(levels))


def _with_parents(expanded: DataFrame) -> DataFrame:
    """Rows of all nodes; the first node of each edge gets its parent from the edge that it hangs on."""
    nodes = expanded.select("edge", "host", "low", F.inline("nodes"))
    first = (F.col("depth") == F.col("low") + 1) & (F.col("depth") > 0)
    hosts = nodes.select(F.col("edge").alias("host"), F.col("depth").alias("low"), F.col("conv_id").alias("_parent"))
    hanging = nodes.where(first).join(hosts, ["host", "low"]).withColumn("parent_conv_id", F.col("_parent"))
    return nodes.where(~first).select(NODE_FIELDS).unionByName(hanging.select(NODE_FIELDS))


def end_of(keys: str) -> Column:
    """Key of the node at which a conversation ends."""
    return F.when(F.size(keys) > 0, F.element_at(keys, -1)).otherwise(F.lit(ROOT))


def list_digests(df: DataFrame, key: str, number: str) -> DataFrame:
    """SHA-256 of each key's numbers in ascending order, joined by commas, in column ``sha256``.

    A list may hold most rows of the table: sorted rows are first joined to pieces where they lie, and only the pieces of
    a key meet in one task, one after another.
    """

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, numbers = None, []
        for batch in batches:
            pieces = []
            for own, number in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                if numbers and (own != key or len(numbers) >= PIECE_IDS):
                    pieces.append((key, numbers[0], ",".join(map(str, numbers))))
                    numbers = []
                key = own
                numbers.append(number)
            yield _piece_batch(pieces)
        if numbers:
            yield _piece_batch([(key, numbers[0], ",".join(map(str, numbers)))])

    def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, text in zip(batch[0].to_pylist(), batch[2].to_pylist()):
                if state and own == key:
                    state.update(b",")
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = own, sha256()
                state.update(text.encode())
            yield _digest_batch(done)
        if state:
            yield _digest_batch([(key, state.hexdigest())])

    rows = df.select(F.col(key).alias("key"), F.col(number).alias("number")).orderBy("key", "number")
    pieces = rows.mapInArrow(join_pieces, "key binary, number bigint, text string")
    return pieces.repartition("key").sortWithinPartitions("key", "number").mapInArrow(hash_pieces, "key binary, sha256 string")


def _piece_batch(pieces: list[tuple[bytes, int, str]]) -> pa.RecordBatch:
    keys, numbers, texts = zip(*pieces) if pieces else ([], [], [])
    return pa.record_batch([pa.array(keys, pa.binary()), pa.array(numbers, pa.int64()), pa.array(texts, pa.string())], ["key", "number", "text"])


def _digest_batch(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    keys, digests = zip(*done) if done else ([], [])
    return pa.record_batch([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "sha256"])
