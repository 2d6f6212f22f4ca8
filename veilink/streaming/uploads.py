"""Incremental encoding of uploaded register files as their lines arrive.

A data line can only be parsed once its file's header is known, and the
header may arrive in a later micro-batch than some of the file's lines. Each
micro-batch therefore (1) records the headers it brings, (2) parses its own
data lines plus the lines still waiting from the previous batch against all
headers known so far, and (3) hands lines whose header is still unknown on to
the next batch. Every line is encoded exactly once; a replayed batch rewrites
only its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.functions.digest import attribute_digest
from veilink.schema import ATTRIBUTES, ID_COLUMN, table_schema
from veilink.session import run_folder
from veilink.sources import uploads as up
from veilink.streaming.runner import landing_stream, path_exists, read_batches, run_to_end, write_batch

HEADER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("header", T.ArrayType(T.StringType()))])
ENCODED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in [ID_COLUMN, *ATTRIBUTES]]
)


def encode_parsed(parsed: DataFrame, known_headers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode parsed lines whose id and header-present attributes are all filled; columns of ``keep`` stay as they are."""
    with_head = parsed.join(known_headers.withColumnRenamed("header", "_h"), "file_name")
    present = lambda a: F.array_contains(F.col("_h"), F.lit(a))
    complete = F.col(ID_COLUMN).isNotNull()
    for a in ATTRIBUTES:
        complete = complete & (~present(a) | F.col(a).isNotNull())
    return with_head.where(complete).select(
        "file_name", "line_no", *keep, ID_COLUMN, *[attribute_digest(F.col(a)).alias(a) for a in ATTRIBUTES]
    )


def encode_uploads(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Run the incremental encode; output folders are under ``out``."""
    spark = lines.sparkSession
    headers_dir, pending_dir = f"{out}/headers", f"{out}/pending"
    encoded_dir, quarantine_dir = f"{out}/encoded", f"{out}/quarantine"
    line_schema = table_schema(spark, "upload_lines")

    def each(batch: DataFrame, bid: int) -> None:
        batch.persist()
        write_batch(up.headers(batch), headers_dir, bid)
        known = read_batches(spark, headers_dir, HEADER_SCHEMA).where(F.col("batch_id") <= bid).drop("batch_id")
        known = known.dropDuplicates(["file_name"]).persist()
        waiting_path = f"{pending_dir}/batch_id={bid - 1}"
        waiting = (
            spark.read.schema(line_schema).parquet(waiting_path)
            if bid > 0 and path_exists(spark, waiting_path)
            else spark.createDataFrame([], line_schema)
        )
        candidates = batch.where(F.col("line_no") > 1).unionByName(waiting)
        has_head = candidates.join(known.select("file_name"), "file_name", "left_semi")
        write_batch(candidates.join(known.select("file_name"), "file_name", "left_anti"), pending_dir, bid)
        write_batch(encode_parsed(up.parse_upload_lines(has_head, known), known), encoded_dir, bid)
        write_batch(up.quarantine_upload_lines(has_head, known), quarantine_dir, bid)
        known.unpersist()
        batch.unpersist()

    return run_to_end(lines, checkpoint, each, "append", available_now)


def encoded_uploads(spark: SparkSession, out: str) -> DataFrame:
    """All rows encoded so far."""
    return read_batches(spark, f"{out}/encoded", ENCODED_SCHEMA).drop("batch_id")


def encode_incremental_uploads(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Uploaded lines encoded as they stream in, each line exactly once."""
    run = run or run_folder(spark, "upload-encode")
    encode_uploads(landing_stream(spark, folder, "upload_lines"), f"{run}/out", f"{run}/checkpoint")
    return encoded_uploads(spark, f"{run}/out")
