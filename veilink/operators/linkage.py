"""Linking encoded tables and resolving links back to an owner's rows.

``link`` is the linking party's equi-join on digests. ``resolve`` is the
owner's step: join the returned links to its own encoded table by id, remove
its decoys and keep only its own columns. ``detect_id_column`` finds the one
column of an encoded table that is not made of digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.functions.digest import is_digest
from veilink.operators.columns import qcol
from veilink.schema import DECOY_MARKER


def join_keys(df: DataFrame, columns: Sequence[str], side: int, compact: bool = False) -> list:
    """Non-nullable join keys for ``columns`` that still never match a missing value.

    A row with any missing key gets the tag ``side`` (1 for the left input,
    2 for the right) in ``_null``, complete rows get 0, so incomplete rows
    match nothing on the other side; each key is coalesced to a constant.
    Keys that cannot be null keep Catalyst from inferring not-null filters
    that it would push below the projection, where they would recompute the
    whole encoding a second time.
    """
    raw = [F.unhex(qcol(c)) if compact else qcol(c) for c in columns]
    empty = F.lit(bytearray()) if compact else F.lit("")
    any_null = reduce(lambda x, y: x | y, [k.isNull() for k in raw])
    return [F.when(any_null, F.lit(side)).otherwise(F.lit(0)).alias("_null")] + [
        F.coalesce(k, empty).alias(f"_k{i}") for i, k in enumerate(raw)
    ]


def link(
    a: DataFrame,
    b: DataFrame,
    id_a: str,
    id_b: str,
    on: Sequence[str],
    compact: bool = False,
    names: tuple[str, str] = ("ncid_a", "ncid_b"),
) -> DataFrame:
    """Distinct id pairs of rows whose digests agree in every column of ``on``.

    Rows with a null in any ``on`` column match nothing. With ``compact=True``
    the digests are joined as 32 raw bytes instead of 64 hex characters, which
    halves the shuffle; use it only when both sides hold lower-case digests
    written by this library, since it would equate upper- and lower-case hex.
    Many-to-many pairs are kept; repeated rows add nothing.

    A pair can be found twice only if both ids have rows with different keys, so only such pairs are compared with each
    other; the rest, usually nearly all, are not shuffled again.
    """
    on = list(on)
    if not on:
        raise ValueError("link needs at least one attribute to compare")
    left = _keys_by_id(a.select(qcol(id_a).alias(names[0]), *join_keys(a, on, 1, compact)), names[0], "_several_a")
    right = _keys_by_id(b.select(qcol(id_b).alias(names[1]), *join_keys(b, on, 2, compact)), names[1], "_several_b")
    keys = ["_null"] + [f"_k{i}" for i in range(len(on))]
    once = left.join(right, keys).where(~(F.col("_several_a") & F.col("_several_b"))).select(*names)
    again = left.where("_several_a").join(right.where("_several_b"), keys).select(*names).distinct()
    return once.unionByName(again)


def _keys_by_id(rows: DataFrame, id_column: str, several: str) -> DataFrame:
    """The distinct rows, with a column ``several`` that tells whether their id has more than one."""
    found = rows.repartition(qcol(id_column)).distinct()
    return found.withColumn(several, F.count(F.lit(1)).over(Window.partitionBy(qcol(id_column))) > 1)


def rows_with_partners(a: DataFrame, b: DataFrame, on: Sequence[str], real: Column) -> DataFrame:
    """Rows of ``a`` that agree on every column of ``on`` with some row of ``b``.

    Each row of ``a`` appears once however many partners it has, and repeated
    rows stay repeated. ``real_partner`` tells whether one of the partners
    fulfils ``real``, a condition on the columns of ``b``.
    """
    on = list(on)
    if not on:
        raise ValueError("rows_with_partners needs at least one attribute to compare")
    keys = ["_null"] + [f"_k{i}" for i in range(len(on))]
    left = a.select("*", *join_keys(a, on, 1))
    right = b.select(*join_keys(b, on, 2), real.alias("_real")).groupBy(*keys).agg(F.bool_or("_real").alias("real_partner"))
    return left.join(right, keys).select(*[left[c] for c in a.columns], "real_partner")


def real_link_ids(links: DataFrame, link_id: str) -> DataFrame:
    """Distinct link ids that are neither null nor exactly the decoy marker."""
    return (
        links.select(qcol(link_id).alias("_link_id"))
        .where(F.col("_link_id").isNotNull() & (F.col("_link_id") != F.lit(DECOY_MARKER)))
        .distinct()
    )


def detect_id_column(encoded: DataFrame, columns: Sequence[str] | None = None) -> str:
    """The single column of ``encoded`` that is not all digests.

    A column is a digest column when every non-null value is 64 lower-case hex
    characters; an all-null column counts as one. One aggregate pass; a single
    row reaches the driver. Raises ``ValueError`` unless exactly one column
    qualifies.
    """
    columns = [c for c in (columns or encoded.columns) if c != "_c0"]
    flags = encoded.agg(
        *[F.bool_and(F.coalesce(is_digest(qcol(c)), F.lit(True))).alias(f"_d{i}") for i, c in enumerate(columns)]
    ).first()
    candidates = [c for i, c in enumerate(columns) if flags is None or flags[f"_d{i}"] is False]
    if len(candidates) != 1:
        raise ValueError(f"cannot tell the id column: candidates {candidates}")
    return candidates[0]


def resolve(
    encoded: DataFrame,
    links: DataFrame,
    id_col: str | None = None,
    link_id: str | None = None,
    how: str = "semi",
    keep_id: bool = True,
    complete: bool = False,
) -> DataFrame:
    """Release the owner's encoded rows that the links name, never its decoys.

    ``how="semi"`` returns each encoded row once if some link carries its id
    (links with a null or marker id are ignored). ``how="left"`` reproduces the
    original left join: every encoded row appears once per matching link row,
    or once if there is none, which releases unmatched rows too. Decoy rows of
    the owner are removed either way, and ``keep_id=False`` drops the id column.
    Rows with a missing value are dropped first; pass ``complete=True`` when
    the table comes from ``encode`` and has none, which spares Catalyst a
    not-null filter it would push below (and so repeat) the encoding.
    """
    own = [c for c in encoded.columns if c != "_c0"]
    if id_col is None:
        id_col = detect_id_column(encoded, own)
    link_id = link_id or id_col
    rows = encoded.select(*[qcol(c) for c in own])
    if not complete:
        rows = rows.dropna(how="any")
    rows = rows.where(qcol(id_col).isNotNull() & (qcol(id_col) != F.lit(DECOY_MARKER)))
    if how == "semi":
        ids = real_link_ids(links, link_id)
        out = rows.join(ids, qcol(id_col) == F.col("_link_id"), "left_semi")
    elif how == "left":
        ids = links.select(qcol(link_id).alias("_link_id"))
        out = rows.join(ids, qcol(id_col) == F.col("_link_id"), "left").select(*[rows[c] for c in own])
        out = out.where(qcol(id_col) != F.lit(DECOY_MARKER))
    else:
        raise ValueError(f"how must be 'semi' or 'left', got {how!r}")
    if not keep_id:
        out = out.drop(id_col)
    return out
