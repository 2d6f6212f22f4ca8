"""Pieces shared by the jobs: reading registers, clean encoded rows, one-row summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.functions.phonetic import code_of_folded, fold_accents
from veilink.operators.columns import qcol, stack_columns
from veilink.operators.encoding import clean_rows, encode_attributes
from veilink.schema import ATTRIBUTES, DECOY_MARKER, ID_COLUMN, read_table


def register(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A person register table (``people_a`` or ``people_b``)."""
    return read_table(spark, folder, table)


def encoded_clean(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Id and digests of the rows complete in the id and ``attributes``."""
    return encode_attributes(clean_rows(df, id_col, attributes), attributes)


def coded_clean(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Id and phonetic codes of the complete rows.

    Two digests are equal exactly when their codes are, so jobs that only
    compare or count digests work on the four-character codes and hash only
    what they output.
    """
    rows = clean_rows(df, id_col, attributes)
    attrs = set(attributes)
    folded = rows.select(*[fold_accents(qcol(c)).alias(c) if c in attrs else qcol(c) for c in rows.columns])
    return folded.select(*[code_of_folded(qcol(c)).alias(c) if c in attrs else qcol(c) for c in rows.columns])


def long_cells(df: DataFrame, columns: Sequence[str], key: str = "attribute", value: str = "value") -> DataFrame:
    """One row per (column, cell): ``key`` names the column, ``value`` holds the cell."""
    return df.select(F.explode(stack_columns(columns, value, key)).alias("_c")).select(
        F.col(f"_c.{key}").alias(key), F.col(f"_c.{value}").alias(value)
    )


def code_counts(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows per (attribute, code) over the non-null cells of ``df``'s coded attributes."""
    cells = long_cells(df, attributes, "attribute", "code").where(F.col("code").isNotNull())
    return cells.groupBy("attribute", "code").agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Rows per (attribute, raw value) over non-null cells: codes are then computed once per value."""
    cells = long_cells(df, attributes).where(F.col("value").isNotNull())
    return cells.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))


def one_row(parts: Sequence[DataFrame]) -> DataFrame:
    """Combine frames of one row each into a single row of exact counts, with all their columns.

    The parts are stacked and pivoted by one aggregation, so no join of
    single rows is needed.
    """
    names = [c for part in parts for c in part.columns]
    pieces = [
        part.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("decimal(38,0)").alias("v")) for c in part.columns]))
        )
        for part in parts
    ]
    stacked = pieces[0]
    for piece in pieces[1:]:
        stacked = stacked.unionByName(piece)
    return stacked.agg(*[F.max(F.when(F.col("k") == name, F.col("v"))).alias(name) for name in names])


def every_attribute(per_attribute: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """One row for each of the six attributes; those without a row get 0 in ``counts`` and null elsewhere."""
    names = per_attribute.sparkSession.createDataFrame([(a,) for a in ATTRIBUTES], "attribute string")
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c) for c in per_attribute.columns]
    return names.join(per_attribute, "attribute", "left").select(*filled)


def lower_project(c: Column) -> Column:
    """Project folder key: the name lower-cased, white space kept."""
    return F.lower(c)


def is_real_id(c: Column) -> Column:
    """True for an id that is neither null nor exactly the decoy marker."""
    return c.isNotNull() & (c != F.lit(DECOY_MARKER))
