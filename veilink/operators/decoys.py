"""Decoy rows: sizing, generation, injection, removal and the mixing sort.

Decoys hide how many of an owner's people link. Each decoy row carries the
marker id in clear and, in every attribute, an independent random code of one
letter A-Y and three digits 0-5 (5,400 codes, equally likely). Codes are drawn
from SHA-256 of (seed, column, row number), so one seed gives the same rows
under any partitioning.
"""

from __future__ import annotations

import random
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.operators.columns import int_div, qcol
from veilink.schema import DECOY_MARKER

# Decoy code alphabet: letters A-Y and digits 0-5 (upper bounds exclusive).
DECOY_LETTERS = 25
DECOY_DIGITS = 6


def check_noise(noise) -> int:
    """Noise is an integer percent from 0 to 100."""
    if noise is None or isinstance(noise, bool) or int(noise) != noise or not 0 <= noise <= 100:
        raise ValueError(f"noise must be an integer from 0 to 100, got {noise!r}")
    return int(noise)


def decoy_budget(clean_rows, noise) -> Column:
    """``floor(clean_rows * noise / 100)`` in exact integer arithmetic."""
    rows = clean_rows if isinstance(clean_rows, Column) else F.lit(clean_rows)
    pct = noise if isinstance(noise, Column) else F.lit(noise)
    return int_div(rows.cast("bigint") * pct.cast("bigint"), F.lit(100))


def decoy_count(clean_rows: int, noise: int) -> int:
    """Number of decoy rows for ``clean_rows`` clean rows at ``noise`` percent."""
    return clean_rows * check_noise(noise) // 100


def new_seed() -> str:
    """A fresh secret seed, used when the caller gives none."""
    return secrets.token_hex(16)


def decoy_draw(seed, column: str, row: Column) -> Column:
    """The random number behind decoy row ``row`` in ``column`` (32 bits, as bigint).

    ``seed`` is a string or a string column (one seed per group of decoys).
    """
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.conv(
        F.substring(F.sha2(F.concat_ws("|", seed, F.lit(column), row.cast("string")), 256), 1, 8),
        16,
        10,
    ).cast("bigint")


def code_of_draw(h: Column) -> Column:
    """The decoy code of a draw: a letter A-Y and three digits 0-5.

    ``h`` is used four times; pass a column computed in an earlier projection
    so the hash behind it is evaluated once per cell.
    """
    return F.concat(
        F.char(F.lit(65) + h % DECOY_LETTERS),
        (int_div(h, F.lit(DECOY_LETTERS)) % DECOY_DIGITS).cast("string"),
        (int_div(h, F.lit(DECOY_LETTERS * DECOY_DIGITS)) % DECOY_DIGITS).cast("string"),
        (int_div(h, F.lit(DECOY_LETTERS * DECOY_DIGITS * DECOY_DIGITS)) % DECOY_DIGITS).cast("string"),
    )


def decoy_code(seed, column: str, row: Column) -> Column:
    """Code for decoy row ``row`` in ``column``: a letter A-Y and three digits 0-5."""
    return code_of_draw(decoy_draw(seed, column, row))


def decoy_table(
    spark: SparkSession,
    rows: int,
    id_col: str,
    attributes: Sequence[str],
    seed: str,
    hashed: bool = False,
) -> DataFrame:
    """``rows`` decoy rows: the marker in ``id_col`` and a code in each attribute.

    With ``hashed=True`` each code is replaced by its SHA-256 (as it is, without
    phonetic coding), which is how decoys enter an encoded table.
    """
    n = F.col("id")
    cells = [decoy_code(seed, c, n) for c in attributes]
    if hashed:
        cells = [F.sha2(c, 256) for c in cells]
    return spark.range(int(rows)).select(
        F.lit(DECOY_MARKER).alias(id_col), *[cell.alias(c) for cell, c in zip(cells, attributes)]
    )


def inject_decoys(encoded: DataFrame, decoys: DataFrame) -> DataFrame:
    """Append the decoy rows to the encoded rows, matching columns by name."""
    return encoded.unionByName(decoys)


def remove_decoys(df: DataFrame, id_col: str) -> DataFrame:
    """Drop rows whose id is exactly the marker; a null id is dropped too."""
    return df.where(qcol(id_col).isNotNull() & (qcol(id_col) != F.lit(DECOY_MARKER)))


def choose_sort_column(columns: Sequence[str], seed: str | None) -> str:
    """One column picked at random; the same seed picks the same column."""
    rng = random.Random(seed) if seed is not None else random.SystemRandom()
    return rng.choice(list(columns))


def mixing_sort(df: DataFrame, chosen: str) -> DataFrame:
    """Globally sort on ``chosen``, ties broken by the other columns in order.

    After hashing, a sort on a digest column spreads decoys and real rows
    evenly, so row position says nothing about which is which.
    """
    order = [chosen] + [c for c in df.columns if c != chosen]
    return df.orderBy(*[qcol(c).asc() for c in order])
