"""Owner-side jobs over the links returned by the linking party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.operators.decoys import remove_decoys as drop_marked
from veilink.operators.encoding import clean_rows, encode_attributes, hash_codes
from veilink.operators.linkage import resolve
from veilink.plans.common import coded_clean, is_real_id, lower_project, register
from veilink.schema import ATTRIBUTES, DECOY_MARKER, ID_COLUMN, read_table
from veilink.session import run_folder
from veilink.sources.csv_files import CSV_WRITE_OPTIONS, read_csv, write_single_csv
from veilink.sources.results import publish
from veilink.sources.uploads import headers, parse_upload_lines
from veilink.streaming.uploads import encode_parsed

PROJECT = "Harbor Study"
PROJECT_FILES = 8
LATE_AFTER = "INTERVAL 24 HOURS"


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_results")


def project_links(links: DataFrame, project: str) -> DataFrame:
    """Link rows of one project; names compare lower-cased, white space kept."""
    return links.where(lower_project(F.col("project_name")) == F.lit(project.lower()))


def resolve_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Owner A's encoded clean rows linked in project 'Harbor Study', as one CSV release."""
    target = run_folder(spark, f"matched/{PROJECT.lower()}")
    clean = clean_rows(register(spark, folder, "people_a"), ID_COLUMN, ATTRIBUTES)
    links = project_links(_links(spark, folder), PROJECT)
    matched = resolve(clean, links, ID_COLUMN, ID_COLUMN, how="semi", complete=True)
    # Only matched rows are encoded, and the rows returned are those written.
    released = encode_attributes(matched, ATTRIBUTES).select(ID_COLUMN, *ATTRIBUTES).checkpoint()
    write_single_csv(released, target)
    return released


def resolve_left_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original resolve: left join to every project link row, decoys removed, id dropped."""
    coded = coded_clean(register(spark, folder, "people_a"))
    links = project_links(_links(spark, folder), PROJECT)
    # Hashed after the join, which then moves short codes instead of digests.
    return hash_codes(resolve(coded, links, ID_COLUMN, ID_COLUMN, how="left", keep_id=False, complete=True), ATTRIBUTES)


def rows_per_project(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Each row once per project whose real links carry its id exactly."""
    keys = (
        links.where(is_real_id(F.col(ID_COLUMN)))
        .select(lower_project(F.col("project_name")).alias("project"), F.col(ID_COLUMN).alias("_link_id"))
        .distinct()
    )
    return rows.join(keys, rows[ID_COLUMN] == keys["_link_id"], "inner").select(
        "project", *[rows[c] for c in rows.columns]
    )


def resolve_all_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Every project's release in one run, written as one folder per lower-cased project."""
    clean = clean_rows(register(spark, folder, "people_a"), ID_COLUMN, ATTRIBUTES)
    released = encode_attributes(rows_per_project(clean, _links(spark, folder)), ATTRIBUTES)
    # A few files per project, and large projects spread over several tasks.
    released = released.repartition("project", F.pmod(F.xxhash64(ID_COLUMN), F.lit(PROJECT_FILES)))
    out = run_folder(spark, "matched-all")
    # The name stays in the files too: a folder cannot tell an empty name from a missing one.
    named = released.withColumn("project_folder", F.col("project"))
    named.write.partitionBy("project_folder").options(**CSV_WRITE_OPTIONS).csv(out)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in named.columns])
    back = read_csv(spark, out, schema=schema)
    return back.select("project", ID_COLUMN, *ATTRIBUTES)


def remove_decoys(spark: SparkSession, folder: str) -> DataFrame:
    """Link rows whose ncid is neither null nor exactly the decoy marker."""
    return drop_marked(_links(spark, folder), ID_COLUMN)


def link_results_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per project: link rows, repeats, decoy and null ids, unknown ids and matched ids."""
    links = _links(spark, folder)
    known = register(spark, folder, "people_a").select(F.col(ID_COLUMN).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    distinct_rows = links.groupBy(*links.columns).agg(F.count(F.lit(1)).alias("n"))
    flagged = distinct_rows.join(known, distinct_rows[ID_COLUMN] == known["_known"], "left").select(
        lower_project(F.col("project_name")).alias("project"), ID_COLUMN, "n", F.col("_known").isNotNull().alias("is_known")
    )
    marker = F.col(ID_COLUMN) == F.lit(DECOY_MARKER)
    return flagged.groupBy("project").agg(
        F.sum("n").cast("bigint").alias("links"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"),
        F.coalesce(F.sum(F.when(marker, F.col("n"))), F.lit(0)).cast("bigint").alias("decoy_links"),
        F.coalesce(F.sum(F.when(F.col(ID_COLUMN).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(
            F.sum(F.when(F.col(ID_COLUMN).isNotNull() & ~marker & ~F.col("is_known"), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("unknown_ids"),
        F.count_distinct(F.when(~marker & F.col("is_known"), F.col(ID_COLUMN))).cast("bigint").alias("matched_ids"),
    )


def one_to_many_links(spark: SparkSession, folder: str) -> DataFrame:
    """Owner A ids linked to two or more distinct partners within a project."""
    links = _links(spark, folder).where(is_real_id(F.col(ID_COLUMN)) & is_real_id(F.col("partner_ncid")))
    per_partner = links.groupBy(lower_project(F.col("project_name")).alias("project"), ID_COLUMN, "partner_ncid").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_id = per_partner.groupBy("project", ID_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("partners"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_id.where(F.col("partners") >= 2)


def late_link_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Link batches with rows received more than 24 hours after the batch began."""
    links = _links(spark, folder).select("batch_id", "received_at")
    span = links.groupBy("batch_id").agg(
        F.min("received_at").alias("start"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    late = (
        links.join(span.select("batch_id", "start"), "batch_id")
        .where(F.col("received_at") > F.col("start") + F.expr(LATE_AFTER))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return span.join(late, "batch_id").select(
        "batch_id",
        "start",
        F.col("rows").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.call_function("div", F.unix_micros("last") - F.unix_micros("start"), F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def project_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Project names that differ only by case or surrounding spaces."""
    names = (
        _links(spark, folder).select("project_name")
        .unionByName(read_table(spark, folder, "encode_requests").select("project_name"))
    )
    keyed = names.groupBy("project_name").agg(F.count(F.lit(1)).alias("n")).select(
        F.lower(F.btrim(F.col("project_name"), F.lit(" "))).alias("project_key"), "project_name", "n"
    )
    grouped = keyed.groupBy("project_key").agg(
        F.sort_array(F.collect_list("project_name")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)


def release_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per project: released rows, those whose id is also linked to a partner's decoy, and those linked to decoys only.

    Rows are counted per id and links per (project, id) before they meet, so repeated links and ids cost nothing.
    """
    links = _links(spark, folder).withColumn("project", lower_project(F.col("project_name")))
    decoy = F.coalesce(F.col("partner_ncid") == F.lit(DECOY_MARKER), F.lit(False))
    ids = links.where(is_real_id(F.col(ID_COLUMN))).groupBy("project", ID_COLUMN).agg(
        F.bool_or(decoy).alias("any_decoy"), F.bool_and(decoy).alias("only_decoys")
    )
    clean = clean_rows(register(spark, folder, "people_a"), ID_COLUMN, ATTRIBUTES)
    counts = clean.groupBy(ID_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    released = ids.join(counts, ID_COLUMN).groupBy("project").agg(
        F.sum("n").alias("released_rows"),
        F.sum(F.when(F.col("any_decoy"), F.col("n"))).alias("decoy_paired_rows"),
        F.sum(F.when(F.col("only_decoys"), F.col("n"))).alias("decoy_only_rows"),
    )
    names = ("released_rows", "decoy_paired_rows", "decoy_only_rows")
    return links.select("project").distinct().join(released, "project", "left").select(
        "project", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    )


def encoded_versions(lines: DataFrame) -> DataFrame:
    """Every version of a person that uploaded files brought, encoded, with the time from which it was current."""
    parsed = parse_upload_lines(lines, keep=("uploaded_at",))
    return encode_parsed(parsed, headers(lines).dropDuplicates(["file_name"]), keep=("uploaded_at",))


def release_as_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's linked people with the record that was current when their link arrived, one release per project.

    Versions and links of an id are put in order of time, and each link takes the last version before it, so nothing is
    multiplied. An id first keeps one version per upload time and one link per project and arrival time, which bounds
    what meets in one task.
    """
    newest = F.max_by(F.struct("file_name", "line_no", *ATTRIBUTES), F.struct("file_name", "line_no")).alias("version")
    versions = encoded_versions(read_table(spark, folder, "upload_lines")).groupBy(ID_COLUMN, "uploaded_at").agg(newest)
    links = _links(spark, folder).where(is_real_id(F.col(ID_COLUMN))).select(
        lower_project(F.col("project_name")).alias("project"), ID_COLUMN, F.col("received_at").alias("linked_at")
    ).distinct()
    events = versions.select(
        ID_COLUMN, F.col("uploaded_at").alias("at"), F.lit(0).alias("kind"), F.struct("uploaded_at", "version.*").alias("version"), F.lit(None).cast("string").alias("project")
    ).unionByName(links.select(ID_COLUMN, F.col("linked_at").alias("at"), F.lit(1).alias("kind"), "project"), allowMissingColumns=True)
    so_far = Window.partitionBy(ID_COLUMN).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    current = events.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    found = current.where((F.col("kind") == 1) & F.col("version").isNotNull())
    return publish(found.select("project", ID_COLUMN, F.col("at").alias("linked_at"), "version.*"), "released-as-linked", by=["project"])
