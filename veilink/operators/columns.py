"""Column-name helpers: headers are arbitrary, so names are always quoted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column by exact name, even when it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def stack_columns(columns, value_name: str = "value", key_name: str = "attribute") -> Column:
    """An array of (key, value) structs, one per column, to explode into long form."""
    return F.array(
        *[
            F.struct(F.lit(c).alias(key_name), qcol(c).cast("string").alias(value_name))
            for c in columns
        ]
    )


def int_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward zero, exact for any bigint."""
    return F.call_function("div", a, b)
