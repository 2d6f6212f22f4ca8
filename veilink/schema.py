"""Names shared by every job: the register layout and the decoy marker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column that stays in clear: the registry id of a person.
ID_COLUMN = "ncid"

# Attribute columns of a person register, in register order.
ATTRIBUTES = [
    "last_name",
    "first_name",
    "midl_name",
    "street_name",
    "res_city_desc",
    "birth_age",
]

# Row-number column of a register file.
ROW_NUMBER_COLUMN = "rec_no"

# Id value that marks a decoy row (compared exactly, case-sensitive).
DECOY_MARKER = "Fake Index"

# Header names of a standard register upload, in standard order.
STANDARD_HEADER = [
    "NCID",
    "last_name",
    "first_name",
    "midl_name",
    "street_name",
    "res_city_desc",
    "birth_age",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def check_columns(df: DataFrame, names) -> None:
    """Raise ``ValueError`` when a requested column is not in ``df``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {missing}; table has {df.columns}")


def table_schema(spark: SparkSession, name: str):
    """Schema of a received table, for reading it as a stream (files may not exist yet)."""
    from pyspark.sql import types as T

    s, ts, ln, i = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType()
    fields = {
        "link_results": [("batch_id", ln), ("project_name", s), ("ncid", s), ("partner_ncid", s), ("received_at", ts)],
        "encoded_inbox": [("submission_id", ln), ("owner_code", s), ("ncid", s)]
        + [(a, s) for a in ATTRIBUTES]
        + [("received_at", ts)],
        "upload_lines": [("line_id", ln), ("file_name", s), ("line_no", i), ("line", s), ("uploaded_at", ts)],
    }[name]
    return T.StructType([T.StructField(n, t, True) for n, t in fields])
