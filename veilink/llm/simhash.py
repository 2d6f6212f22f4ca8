"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Finding close fingerprints is a range join on bit counts. A 64-bit fingerprint is cut
into 32 segments of two bits, and the number of set bits in each segment makes a point
with 32 coordinates. The Manhattan distance of two points is at most the number of bits
in which the fingerprints differ, so points further apart than that need no check.

The join works on a grid of whole coordinates. The segments are dealt into
``max_bits // 2 + 1`` parts; if two points are within ``max_bits``, they are within one
step of each other in at least one part. Every fingerprint is therefore placed in its own
cell of each part and in the cells one step below, and meets the others there by an equality
join. Fingerprints that meet are compared bit by bit, so nothing is missed or added.

Only distinct fingerprints take part; copies share one and are joined to their group last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.llm.batches import by_blocks
from veilink.operators.graph import connected_components
from veilink.session import checkpoint_root

HASH_SEED = 42
SEGMENTS = 32


def fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    """SimHash of every text over its word shingles, as signed 64-bit numbers.

    Words are runs free of ASCII white space with A-Z lower-cased. A text of fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    hashes, counts = [], []
    for text in texts:
        # For bytes, lower() and split() know ASCII letters and white space only.
        words = text.encode("utf-8", "replace").lower().split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles])
        counts.append(len(hashes) - before)
    result = np.zeros(len(texts), "<i8")
    counts = np.array(counts, np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
        sums = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int64)
        result[full] = np.packbits(2 * sums > counts[full, None], axis=1).view("<i8")[:, 0]
    return result


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of ``text`` as a signed long; null and blank texts have 0."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield by_blocks(batch, lambda texts: pa.array(fingerprints(texts, shingle_words), pa.int64()))

    return fingerprint(text)


def _cells(fingerprint: Column, max_bits: int, below: bool) -> Column:
    """Grid cells of a fingerprint as (part, cell, below); with ``below``, also those one step down."""
    parts = max(2, max_bits // 2 + 1)
    edges = [SEGMENTS * p // parts for p in range(parts + 1)]
    cells = []
    for part, (first, last) in enumerate(zip(edges, edges[1:])):
        odd_bits = sum(1 << 2 * i for i in range(last - first))
        bits = F.shiftrightunsigned(fingerprint, 2 * first)
        counts = bits.bitwiseAND(odd_bits) + F.shiftrightunsigned(bits, 1).bitwiseAND(odd_bits)
        cells.append(F.struct(F.lit(part).alias("part"), counts.alias("cell"), F.lit(False).alias("below")))
        for i in range(last - first) if below else ():
            step_down = F.struct(
                F.lit(part).alias("part"), (counts - F.lit(1 << 2 * i)).alias("cell"), F.lit(True).alias("below")
            )
            cells.append(F.when(counts.bitwiseAND(3 << 2 * i) != 0, step_down))
    return F.array_compact(F.array(*cells))


def close_fingerprints(df: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ``node`` values whose fingerprints differ in 1 to ``max_bits`` bits.

    ``df`` has one row per distinct ``fingerprint``, with its ``node``. A pair may come twice.
    """
    own = df.select("node", "fingerprint", F.inline(_cells(F.col("fingerprint"), max_bits, below=False))).drop("below")
    near = df.select("node", "fingerprint", F.inline(_cells(F.col("fingerprint"), max_bits, below=True)))
    own, near = own.alias("own"), near.alias("near")
    differing = F.bit_count(F.col("own.fingerprint").bitwiseXOR(F.col("near.fingerprint")))
    return (
        own.join(near, ["part", "cell"])
        .where(F.col("below") | (F.col("own.fingerprint") < F.col("near.fingerprint")))
        .where(differing.between(1, max_bits))
        .select(F.col("own.node").alias("a"), F.col("near.node").alias("b"))
    )


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by differences of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest id
    that can be reached by links, for every row of ``df``; other columns are left out. A document
    without links is its own group. Repeated rows stay repeated. Rows with a null id belong to
    their group, but never name it.
    """
    checkpoint_root(df.sparkSession)
    docs = df.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint"))
    docs = docs.checkpoint()
    distinct = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    named = distinct.where(F.col("node").isNotNull())
    groups = connected_components(close_fingerprints(named, max_bits), "a", "b")
    shared = (
        named.join(groups, "node", "left")
        .where((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "node").alias("component"))
    )
    return docs.join(shared, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
