"""Jobs over uploaded register files and the requests to encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.functions.digest import digest
from veilink.functions.phonetic import code_of_folded, fold_accents
from veilink.operators.columns import int_div
from veilink.operators.decoys import code_of_draw, decoy_budget as budget_of, decoy_draw, new_seed, remove_decoys
from veilink.plans.common import is_real_id, lower_project
from veilink.schema import ATTRIBUTES, DECOY_MARKER, ID_COLUMN, read_table
from veilink.session import checkpoint_root
from veilink.sources import uploads as up
from veilink.sources.results import publish

# Rows of decoys generated per task when a request's budget is expanded.
DECOY_CHUNK = 1 << 16
# Encoded rows that one task sorts and writes.
TABLE_ROWS = 200_000
# Parts of a file that are encoded apart.
FILE_DEALS = 8


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def upload_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded file with its column names, an unnamed row-number column hidden."""
    return up.upload_catalog(_lines(spark, folder))


def upload_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file: how its header departs from the standard register layout."""
    return up.schema_check(_lines(spark, folder))


def parse_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed data lines of every upload as person rows, by each file's own header.

    The rows and, apart from them, the lines that do not parse are written as named results.
    """
    publish(up.quarantine_upload_lines(_lines(spark, folder)), "quarantined-lines")
    return publish(up.parse_upload_lines(_lines(spark, folder)), "uploaded-people")


def quarantine_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty data lines that do not parse against their file's header, with the reason."""
    return up.quarantine_upload_lines(_lines(spark, folder))


def duplicate_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files whose content repeats another file's."""
    return up.duplicate_files(_lines(spark, folder))


def request_checks(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests with ``file_columns`` and the first failed rule as ``reason`` (null if none)."""
    cat = up.upload_catalog(lines).withColumnRenamed("columns", "file_columns")
    joined = requests.join(cat, "file_name", "left")
    cols, fcols, mf = F.col("columns"), F.col("file_columns"), F.col("matching_field")
    reason = (
        F.when(F.col("noise").isNull() | mf.isNull() | cols.isNull(), F.lit("missing_fields"))
        .when((F.col("noise") < 0) | (F.col("noise") > 100), F.lit("bad_noise"))
        .when(fcols.isNull(), F.lit("file_not_found"))
        .when(~F.array_contains(fcols, mf), F.lit("unknown_id_column"))
        .when(F.exists(cols, lambda c: c.isNull() | ~F.array_contains(fcols, c)), F.lit("unknown_column"))
        .when(F.size(F.filter(cols, lambda c: c != mf)) == 0, F.lit("no_attributes"))
    )
    return joined.withColumn("reason", reason)


def validate_encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each encode request, giving the first rule it fails."""
    checked = request_checks(read_table(spark, folder, "encode_requests"), _lines(spark, folder))
    return checked.select("request_id", F.col("reason").isNull().alias("accepted"), "reason")


def accepted_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted requests; ``id_at`` and ``at`` are the places of the id and the attributes among the file's cells."""
    names, id_name = F.col("file_columns"), F.col("matching_field")
    attributes = F.filter(F.array_distinct(names), lambda c: F.array_contains(F.col("columns"), c) & (c != id_name))
    return (
        request_checks(requests, lines)
        .where(F.col("reason").isNull())
        .withColumn("attributes", attributes)
        .select(
            "request_id",
            "requested_at",
            F.lower("project_name").alias("project"),
            "file_name",
            "noise",
            "attributes",
            F.array_position(names, id_name).cast("int").alias("id_at"),
            F.transform("attributes", lambda c: F.array_position(names, c).cast("int")).alias("at"),
        )
    )


def decoy_budgets(accepted: DataFrame, cells: DataFrame) -> DataFrame:
    """Clean row count and decoy budget of every accepted request.

    Lines are first reduced to counts per file and pattern of missing
    cells, so a request is checked against a handful of patterns, not
    against every line of its file.
    """
    missing = F.transform("cells", lambda v: v.isNull())
    masks = cells.groupBy("file_name", missing.alias("mask")).agg(F.count(F.lit(1)).alias("lines"))
    lacks = F.exists(F.array_append("at", F.col("id_at")), lambda p: F.element_at("mask", p))
    counted = accepted.join(masks, "file_name", "left").groupBy("request_id", "noise").agg(
        F.coalesce(F.sum(F.when(~lacks, F.col("lines"))), F.lit(0)).cast("bigint").alias("clean_rows")
    )
    return counted.select("request_id", "clean_rows", budget_of(F.col("clean_rows"), F.col("noise")).alias("budget"))


def accepted_budgets(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean row count and decoy budget of every request that passes the checks."""
    return decoy_budgets(accepted_requests(requests, lines), up.named_cells(lines))


def request_decoy_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted request: clean rows of its file and the decoy rows to add."""
    return accepted_budgets(read_table(spark, folder, "encode_requests"), _lines(spark, folder))


def code_accepted(accepted: DataFrame, lines: DataFrame, seed: str | None = None) -> DataFrame:
    """Rows of accepted requests before hashing: the clean rows of their files plus their decoys.

    ``id`` is the request's matching field in clear; ``codes`` holds one
    phonetic code for each name in ``attributes``, which are all other columns that the request chose. Decoy
    rows have no ``line_no`` and carry the marker and random codes, drawn per request from ``seed``
    (a fresh one unless given).

    Every line of a requested file is parsed and coded once, however many
    requests name the file. Budgets are expanded in two steps (chunks, then
    rows), so a request with a huge budget is spread over many tasks. Lines and
    chunks are few bytes that become many rows, so both are dealt to a fixed
    number of tasks: by their size they would end up in one.
    """
    checkpoint_root(lines.sparkSession)
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    accepted = accepted.checkpoint()
    wanted = up.named_cells(lines).join(accepted.select("file_name").distinct(), "file_name", "left_semi")
    codes = F.transform(F.transform("cells", fold_accents), code_of_folded)
    coded = wanted.withColumns({"all_codes": codes, "deal": F.col("line_no") % FILE_DEALS})
    coded = coded.repartition(tasks, "file_name", "deal").checkpoint()
    request = ["request_id", "project", "file_name"]
    dealt = accepted.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(FILE_DEALS - 1))))
    real = dealt.repartition(tasks, "file_name", "deal").join(coded, ["file_name", "deal"]).select(
        *request,
        "line_no",
        F.element_at("cells", F.col("id_at")).alias("id"),
        "attributes",
        F.transform("at", lambda p: F.element_at("all_codes", p)).alias("codes"),
    )
    real = real.where(F.col("id").isNotNull() & ~F.exists("codes", lambda c: c.isNull()))
    budgets = decoy_budgets(accepted, coded).where(F.col("budget") > 0).join(accepted, "request_id")
    last_chunk = int_div(F.col("budget") - 1, F.lit(DECOY_CHUNK))
    chunks = budgets.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    start = F.col("chunk") * DECOY_CHUNK
    stop = F.least(F.col("budget"), start + DECOY_CHUNK) - 1
    rows = chunks.repartition(tasks, "request_id", "chunk").withColumn("row", F.explode(F.sequence(start, stop)))
    own_seed = F.concat_ws("|", F.lit(seed or new_seed()), F.col("request_id").cast("string"))
    draws = F.transform("attributes", lambda name: decoy_draw(own_seed, name, F.col("row")))
    decoys = rows.select(
        *request,
        F.lit(None).cast("int").alias("line_no"),
        F.lit(DECOY_MARKER).alias("id"),
        "attributes",
        F.transform(draws, code_of_draw).alias("codes"),
    )
    return real.unionByName(decoys)


def _hashed(coded: DataFrame) -> DataFrame:
    """The rows with ``digests`` in place of ``codes``."""
    return coded.select(*[F.transform("codes", digest).alias("digests") if c == "codes" else F.col(c) for c in coded.columns])


def encode_requests(requests: DataFrame, lines: DataFrame, seed: str | None = None) -> DataFrame:
    """Encoded rows of every request that passes the checks."""
    return _hashed(code_accepted(accepted_requests(requests, lines), lines, seed))


def publish_encoded(coded: DataFrame, name: str) -> DataFrame:
    """Hash coded rows and write one encoded table per project and file, replacing the last ones.

    Rows are sorted on their digests, so decoys and real rows are interleaved and file order reveals nothing. They are
    made once and dealt out by their first digest while they are short; the rest is hashed where it is written.
    """
    coded = coded.checkpoint()
    first = F.unhex(digest(F.get("codes", F.lit(0))))
    dealt = coded.repartitionByRange(coded.count() // TABLE_ROWS + 1, "project", "file_name", first)
    ordered = _hashed(dealt).sortWithinPartitions("project", "file_name", "digests", "id")
    return publish(ordered, name, by=["project", "file_name"])


def run_encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every accepted request's file with all columns it chose; one table per project and file."""
    requests, lines = read_table(spark, folder, "encode_requests"), _lines(spark, folder)
    return publish_encoded(code_accepted(accepted_requests(requests, lines), lines), "encoded-requests")


def release_requested_site_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the files that sites asked for and release the rows linked in each project, never decoys.

    Per project and file the newest accepted request stands. Refused requests, encoded tables and releases are
    each written as a named result; a release is one folder per lower-cased project.
    """
    requests, lines = read_table(spark, folder, "site_requests"), read_table(spark, folder, "site_lines")
    refused = request_checks(requests, lines).where(F.col("reason").isNotNull())
    publish(refused.select("request_id", "reason"), "refused-site-requests")
    accepted = accepted_requests(requests, lines)
    newest = F.max_by(F.struct(*accepted.columns), F.struct("requested_at", "request_id"))
    standing = accepted.groupBy("project", "file_name").agg(newest.alias("r")).select("r.*")
    encoded = publish_encoded(code_accepted(standing, lines), "encoded-site-files")
    links = read_table(spark, folder, "link_results").where(is_real_id(F.col(ID_COLUMN)))
    linked = links.select(lower_project(F.col("project_name")).alias("project"), F.col(ID_COLUMN).alias("id")).distinct()
    released = remove_decoys(encoded, "id").join(linked, ["project", "id"], "left_semi")
    columns = ["project", "file_name", "line_no", "request_id", "id", "attributes", "digests"]
    return publish(released.select(columns), "released-site-files", by=["project"])


def merge_uploaded_registers(spark: SparkSession, folder: str) -> DataFrame:
    """All uploaded files as one register with one row per id: each attribute's newest known value.

    Maxima are combined before the shuffle, so an id repeated in many files costs one row per task.
    """
    rows = up.parse_upload_lines(_lines(spark, folder), keep=("uploaded_at",)).where(F.col(ID_COLUMN).isNotNull())
    age = F.struct("uploaded_at", "file_name", "line_no")
    newest = [F.max_by(a, F.when(F.col(a).isNotNull(), age)).alias(a) for a in ATTRIBUTES]
    merged = rows.groupBy(ID_COLUMN).agg(
        *newest, F.count_distinct("file_name").alias("files"), F.max("uploaded_at").alias("last_uploaded")
    )
    return merged.select(ID_COLUMN, *ATTRIBUTES, "files", "last_uploaded")


def encode_requests_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-cased project: accepted requests, their distinct files and the decoy rows they add."""
    requests = read_table(spark, folder, "encode_requests")
    named = requests.select("request_id", F.lower("project_name").alias("project"), "file_name")
    budgets = accepted_budgets(requests, _lines(spark, folder)).join(named, "request_id")
    return budgets.groupBy("project").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("file_name").alias("files"),
        F.sum("budget").cast("bigint").alias("decoys"),
    )
