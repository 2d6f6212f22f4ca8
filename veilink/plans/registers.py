"""Jobs over one owner's person register: encoding, decoys, sorting, exports, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.functions.phonetic import code_of_folded, fold_accents, phonetic_code as code_of
from veilink.operators.columns import qcol
from veilink.operators.decoys import decoy_budget as budget_expr
from veilink.operators.decoys import decoy_count, decoy_table as make_decoys, mixing_sort as sort_mixed, new_seed
from veilink.operators.encoding import drop_incomplete, encode_attributes as encode_cells, select_attributes as choose
from veilink.operators.graph import connected_components
from veilink.operators.linkage import join_keys
from veilink.operators.ordering import with_positions
from veilink.plans.common import every_attribute, coded_clean, encoded_clean, long_cells, register, value_counts
from veilink.plans.pipelines import encode
from veilink.schema import ATTRIBUTES, ID_COLUMN, ROW_NUMBER_COLUMN
from veilink.session import checkpoint_root, run_folder
from veilink.sources.csv_files import file_lines, read_csv, write_csv, write_single_csv

EXPORT_ORDER = ["last_name", "ncid", "first_name", "midl_name", "street_name", "res_city_desc", "birth_age"]
SUBSET = ["last_name", "first_name", "birth_age"]


def phonetic_code(spark: SparkSession, folder: str) -> DataFrame:
    """Phonetic code of every distinct non-null attribute value of people_a."""
    values = value_counts(register(spark, folder, "people_a")).select("attribute", "value")
    return values.select("attribute", "value", code_of(F.col("value")).alias("code"))


def attribute_digest(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 digest of every distinct phonetic code of people_a's attributes."""
    values = value_counts(register(spark, folder, "people_a")).select("value")
    codes = values.select(code_of(F.col("value")).alias("code")).distinct()
    return codes.select("code", F.sha2(F.col("code"), 256).alias("digest"))


def encode_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Every people_a row with its attributes replaced by digests; ids and nulls unchanged."""
    people = register(spark, folder, "people_a").select(ROW_NUMBER_COLUMN, ID_COLUMN, *ATTRIBUTES)
    return encode_cells(people, ATTRIBUTES)


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """people_b rows without a null in any column."""
    return drop_incomplete(register(spark, folder, "people_b"))


def select_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The id and three chosen attributes of people_a, rows complete in those only."""
    return drop_incomplete(choose(register(spark, folder, "people_a"), ID_COLUMN, SUBSET))


def decoy_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Decoy rows the encode job would add to people_a, for every noise level 0-100."""
    clean = coded_clean(register(spark, folder, "people_a")).agg(F.count(F.lit(1)).alias("clean_rows"))
    levels = clean.select(F.explode(F.sequence(F.lit(0), F.lit(100))).alias("noise"), "clean_rows")
    return levels.select(
        F.col("noise").cast("int").alias("noise"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        budget_expr(F.col("clean_rows"), F.col("noise")).cast("bigint").alias("decoys"),
    )


def decoy_table(spark: SparkSession, folder: str, seed: str | None = None) -> DataFrame:
    """The decoy rows for people_a at noise 10, as codes (not yet hashed)."""
    people = register(spark, folder, "people_a")
    n = decoy_count(people.select(ID_COLUMN, *ATTRIBUTES).dropna().count(), 10)
    return make_decoys(spark, n, ID_COLUMN, ATTRIBUTES, seed or new_seed())


def mixing_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded clean rows of people_a sorted on street_name, with their 1-based position."""
    checkpoint_root(spark)
    # Checkpointed, as the sort samples its input first and would encode it twice.
    ordered = sort_mixed(encoded_clean(register(spark, folder, "people_a")).checkpoint(), "street_name")
    numbered = with_positions(ordered, "pos")
    return numbered.select(F.col("pos").cast("bigint"), ID_COLUMN, *ATTRIBUTES)


def encode_dataset(spark: SparkSession, folder: str, seed: str | None = None) -> DataFrame:
    """The owner's encode job on people_a at noise 10, written as CSV and read back.

    The newest run is the current result. Decoys and the sort column follow from ``seed``, which is drawn anew
    unless given, so that nobody can tell decoys apart.
    """
    encoded = encode(register(spark, folder, "people_a"), ID_COLUMN, ATTRIBUTES, noise=10, seed=seed)
    out = run_folder(spark, "encoded")
    write_csv(encoded, out, compression="gzip")
    return read_csv(spark, out, [ID_COLUMN, *ATTRIBUTES])


def write_encoded_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded clean rows of people_a written as headed CSV part files, then read back."""
    encoded = encoded_clean(register(spark, folder, "people_a"))
    out = run_folder(spark, "encoded-csv")
    write_csv(encoded, out)
    return read_csv(spark, out)


def export_single_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded clean rows of people_a as one sorted CSV file; returns the file's lines."""
    checkpoint_root(spark)
    coded = coded_clean(register(spark, folder, "people_a")).checkpoint()
    path = write_single_csv(coded, run_folder(spark, "export"), EXPORT_ORDER, codes=ATTRIBUTES)
    return file_lines(spark, path)


def attribute_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per register column: rows, nulls, empty and padded values, and rows only it makes incomplete."""
    cols = [ID_COLUMN, *ATTRIBUTES]
    people = register(spark, folder, "people_a").select(*cols)
    row_nulls = sum((qcol(c).isNull().cast("int") for c in cols), F.lit(0))
    flagged = people.withColumn("_row_nulls", row_nulls)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = qcol(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == "").alias(f"e{i}"),
            F.count_if((v != "") & (v.startswith(" ") | v.endswith(" "))).alias(f"p{i}"),
            F.count_if(v.isNull() & (F.col("_row_nulls") == 1)).alias(f"o{i}"),
        ]
    # One pass over the rows gives one row of totals; it is then turned into
    # one row per column.
    totals = flagged.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"e{i}").alias("empty"),
                F.col(f"p{i}").alias("padded"),
                F.col(f"o{i}").alias("only_here"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return totals.select(F.explode(per_column).alias("r")).select(
        "r.column_name", *[F.col(f"r.{k}").cast("bigint").alias(k) for k in ("rows", "nulls", "empty", "padded", "only_here")]
    )


def whitespace_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: non-null cells, and cells whose code changes when surrounding spaces go."""
    counts = value_counts(register(spark, folder, "people_a"))
    trimmed = F.btrim(F.col("value"), F.lit(" "))
    changed = code_of(F.col("value")) != code_of(trimmed)
    changes = counts.groupBy("attribute").agg(
        F.sum("rows").cast("bigint").alias("cells"),
        F.sum(F.when(changed, F.col("rows"))).cast("bigint").alias("changed"),
    )
    return every_attribute(changes, ["cells", "changed"])


def duplicate_ncid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids on two or more people_a rows, with their number of distinct versions."""
    people = register(spark, folder, "people_a").where(F.col(ID_COLUMN).isNotNull())
    versions = people.groupBy(ID_COLUMN, *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy(ID_COLUMN).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_id.where(F.col("rows") >= 2)


def code_collision_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute and phonetic code: distinct raw values sharing it, and their rows."""
    counts = value_counts(register(spark, folder, "people_a"))
    coded = counts.select("attribute", "rows", code_of(F.col("value")).alias("code"))
    return coded.groupBy("attribute", "code").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values"), F.sum("rows").cast("bigint").alias("rows")
    )


def register_dedup_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of people_a rows that share an id or agree in all six encoded attributes.

    Each id group and each attribute group becomes a star of edges from its
    rows to the group's smallest rec_no, so no pairs within a group are
    formed; connected components then merge groups that share rows.
    """
    people = register(spark, folder, "people_a").select(ROW_NUMBER_COLUMN, ID_COLUMN, *ATTRIBUTES)
    by_id = people.where(F.col(ID_COLUMN).isNotNull()).select(ROW_NUMBER_COLUMN, ID_COLUMN)
    id_roots = by_id.groupBy(ID_COLUMN).agg(F.min(ROW_NUMBER_COLUMN).alias("root"))
    id_edges = by_id.join(id_roots, ID_COLUMN).select(F.col(ROW_NUMBER_COLUMN).alias("src"), F.col("root").alias("dst"))
    complete = people.dropna(subset=ATTRIBUTES).select(ROW_NUMBER_COLUMN, *ATTRIBUTES)
    folded = complete.select(ROW_NUMBER_COLUMN, *[fold_accents(qcol(c)).alias(c) for c in ATTRIBUTES])
    coded = folded.select(ROW_NUMBER_COLUMN, *[code_of_folded(qcol(c)).alias(c) for c in ATTRIBUTES])
    keyed = coded.select(ROW_NUMBER_COLUMN, *join_keys(coded, ATTRIBUTES, 1))
    keys = ["_null"] + [f"_k{i}" for i in range(len(ATTRIBUTES))]
    attr_roots = keyed.groupBy(*keys).agg(F.min(ROW_NUMBER_COLUMN).alias("root"))
    attr_edges = keyed.join(attr_roots, keys).select(F.col(ROW_NUMBER_COLUMN).alias("src"), F.col("root").alias("dst"))
    edges = id_edges.unionByName(attr_edges).where(F.col("src") != F.col("dst"))
    components = connected_components(edges, "src", "dst")
    return (
        people.select(ROW_NUMBER_COLUMN)
        .join(components, people[ROW_NUMBER_COLUMN] == components["node"], "left")
        .select(
            F.col(ROW_NUMBER_COLUMN).cast("bigint"),
            F.coalesce(F.col("component"), F.col(ROW_NUMBER_COLUMN)).cast("bigint").alias("cluster"),
        )
    )
