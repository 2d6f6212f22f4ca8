"""Cleaning and encoding of a person register.

``select_attributes`` keeps the id and the chosen attributes, ``drop_incomplete``
removes rows with a missing value, ``cast_to_string`` lines all columns up as
text and ``encode_attributes`` replaces every attribute by its digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.functions.phonetic import code_of_folded, fold_accents
from veilink.operators.columns import qcol


def select_attributes(df: DataFrame, id_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep ``id_col`` and ``columns`` (all other columns when None), in that order."""
    if columns is None:
        columns = [c for c in df.columns if c != id_col]
    wanted = [id_col] + [c for c in columns if c != id_col]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")
    return df.select(*[qcol(c) for c in wanted])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any column of ``subset`` (all columns when None).

    Empty strings, ``'NA'`` and blanks are values, not nulls.
    """
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def cast_to_string(df: DataFrame) -> DataFrame:
    """Cast every atomic column to string; nested columns are refused."""
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            raise ValueError(f"column {field.name!r} is nested; only atomic columns can be encoded")
    return df.select(*[qcol(c).cast("string").alias(c) for c in df.columns])


def clean_rows(df: DataFrame, id_col: str, attributes: Sequence[str]) -> DataFrame:
    """The id and the attributes, restricted to rows complete in all of them."""
    return drop_incomplete(select_attributes(df, id_col, attributes))


def encode_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each attribute by its digest; other columns pass through unchanged.

    Accents are folded in a projection of their own so that the folded value
    is computed once per cell and then coded and hashed.
    """
    attrs = set(attributes)
    missing = [c for c in attributes if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")
    folded = df.select(
        *[fold_accents(qcol(c)).alias(c) if c in attrs else qcol(c) for c in df.columns]
    )
    return folded.select(
        *[F.sha2(code_of_folded(qcol(c)), 256).alias(c) if c in attrs else qcol(c) for c in df.columns]
    )


def hash_codes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each phonetic code by its digest (the second half of the encoding).

    A digest takes 16 times the room of its code, so rows are best joined, stored and sorted before this step.
    """
    attrs = set(attributes)
    return df.select(*[F.sha2(qcol(c), 256).alias(c) if c in attrs else qcol(c) for c in df.columns])


def sort_as_digests(df: DataFrame, order: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Sort rows on the columns ``order`` as if the codes in ``attributes`` were their digests already.

    Only the first such column is hashed for every row; the others are hashed where rows tie.
    """
    first = next((c for c in order if c in set(attributes)), None)
    rows = df if first is None else df.withColumn("_digest", F.unhex(F.sha2(qcol(first), 256)))
    keys = [F.col("_digest") if c == first else F.sha2(qcol(c), 256) if c in set(attributes) else qcol(c) for c in order]
    # Three columns tell rows apart well enough to deal them out evenly.
    return rows.repartitionByRange(*keys[:3]).sortWithinPartitions(*keys).drop("_digest")


def phonetic_columns(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Replace each attribute by its phonetic code (the first half of the encoding)."""
    attrs = set(attributes)
    folded = df.select(
        *[fold_accents(qcol(c)).alias(c) if c in attrs else qcol(c) for c in df.columns]
    )
    return folded.select(
        *[code_of_folded(qcol(c)).alias(c) if c in attrs else qcol(c) for c in df.columns]
    )
