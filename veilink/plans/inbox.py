"""Jobs over encoded submissions received from partner owners, and privacy audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilink.functions.digest import is_digest, is_upper_hex
from veilink.operators.columns import int_div
from veilink.operators.linkage import join_keys
from veilink.plans.common import encoded_clean, is_real_id, long_cells, register
from veilink.schema import ATTRIBUTES, DECOY_MARKER, ID_COLUMN, read_table
from veilink.sources.results import publish

LATE_AFTER = "INTERVAL 24 HOURS"
# Lookup table of code-shaped strings: a first character from A-Z or 0-9,
# then three digits 0-6.
DICTIONARY_FIRST = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
DICTIONARY_DIGITS = 7


def _inbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "encoded_inbox")


def latest_rows(inbox: DataFrame) -> DataFrame:
    """Distinct rows of each owner's most recent submission (ties to the larger id)."""
    subs = inbox.groupBy("owner_code", "submission_id").agg(F.min("received_at").alias("arrival"))
    # A submission arrives once, even if its rows name several owners.
    whole = Window.partitionBy("submission_id")
    subs = subs.withColumn("arrival", F.min("arrival").over(whole))
    latest = subs.groupBy("owner_code").agg(
        F.max_by("submission_id", F.struct("arrival", "submission_id")).alias("submission_id")
    )
    return inbox.join(latest, ["owner_code", "submission_id"], "left_semi").distinct()


def latest_submission_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each partner's most recent encoded submission, each distinct row once."""
    return latest_rows(_inbox(spark, folder)).select(_inbox(spark, folder).columns)


def link_partner_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Links between every two partners' latest submissions, written as one folder per owner to download.

    Rows link when all six cells are equal as delivered. Each link is seen from both sides.
    """
    real = latest_rows(_inbox(spark, folder)).where(is_real_id(F.col(ID_COLUMN))).dropna(subset=ATTRIBUTES)
    rows = real.select("owner_code", ID_COLUMN, *ATTRIBUTES).distinct()
    partners = rows.withColumnsRenamed({"owner_code": "partner_code", ID_COLUMN: "partner_ncid"})
    pairs = rows.join(partners, ATTRIBUTES).where(F.col("owner_code") != F.col("partner_code"))
    links = pairs.select("owner_code", ID_COLUMN, "partner_code", "partner_ncid").distinct()
    return publish(links, "partner-links", by=["owner_code"])


def detect_id_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: how many columns are not all digests, and the id column if just one.

    A submission should come from one partner; if its rows name several,
    the smallest owner code is reported, as in the other per-submission jobs.
    """
    cols = [ID_COLUMN, *ATTRIBUTES]
    flags = _inbox(spark, folder).groupBy("submission_id").agg(
        F.min("owner_code").alias("owner_code"),
        *[F.bool_and(F.coalesce(is_digest(F.col(c)), F.lit(True))).alias(f"d{i}") for i, c in enumerate(cols)]
    )
    candidates = sum((F.when(~F.col(f"d{i}"), 1).otherwise(0) for i in range(len(cols))), F.lit(0))
    name = F.coalesce(*[F.when(~F.col(f"d{i}"), F.lit(c)) for i, c in enumerate(cols)])
    return flags.select(
        "submission_id",
        "owner_code",
        candidates.cast("int").alias("candidates"),
        F.when(candidates == 1, name).alias("id_column"),
    )


def digest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and attribute: cells that are digests, upper-case hex, null or other."""
    inbox = _inbox(spark, folder)
    cells = inbox.select("owner_code", F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("v")) for a in ATTRIBUTES])).alias("c"))
    v = F.col("c.v")
    out = cells.groupBy("owner_code", F.col("c.attribute").alias("attribute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(is_digest(v)).alias("digests"),
        F.count_if(is_upper_hex(v)).alias("upper_hex"),
    )
    return out.select(
        "owner_code",
        "attribute",
        *[F.col(c).cast("bigint") for c in ("rows", "nulls", "digests", "upper_hex")],
        (F.col("rows") - F.col("nulls") - F.col("digests") - F.col("upper_hex")).cast("bigint").alias("other"),
    )


def _bad_row(prefix: str = "") -> F.Column:
    return F.exists(
        F.array(*[F.col(prefix + a) for a in ATTRIBUTES]), lambda x: x.isNull() | ~is_digest(x)
    )


def submission_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: rows, distinct rows, null ids, malformed rows, arrival, late rows, verdict."""
    inbox = _inbox(spark, folder)
    distinct_rows = inbox.groupBy(*inbox.columns).agg(F.count(F.lit(1)).alias("n"))
    arrival = distinct_rows.groupBy("submission_id").agg(F.min("received_at").alias("arrival"))
    rows = distinct_rows.join(arrival, "submission_id")
    late = F.col("received_at") > F.col("arrival") + F.expr(LATE_AFTER)
    out = rows.groupBy("submission_id", "arrival").agg(
        F.min("owner_code").alias("owner_code"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(ID_COLUMN).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.coalesce(F.sum(F.when(_bad_row(), F.col("n"))), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_rows"),
    )
    return out.select(
        "submission_id", "owner_code", "rows", "distinct_rows", "null_ids", "bad_rows", "arrival", "late_rows",
        ((F.col("null_ids") == 0) & (F.col("bad_rows") == 0)).alias("accepted"),
    )


def partner_rows(inbox: DataFrame) -> DataFrame:
    """Rows of the latest submissions whose id is real (not null, not the marker)."""
    return latest_rows(inbox).where(is_real_id(F.col(ID_COLUMN)))


def inbox_links(encoded_a: DataFrame, partners: DataFrame) -> DataFrame:
    """Distinct (owner_code, ncid_a, partner_ncid) agreeing in all six digests, compared as text."""
    a = encoded_a.select(F.col(ID_COLUMN).alias("ncid_a"), *join_keys(encoded_a, ATTRIBUTES, 1))
    p = partners.select("owner_code", F.col(ID_COLUMN).alias("partner_ncid"), *join_keys(partners, ATTRIBUTES, 2))
    keys = ["_null"] + [f"_k{i}" for i in range(len(ATTRIBUTES))]
    return a.join(p, keys, "inner").select("owner_code", "ncid_a", "partner_ncid").distinct()


def inbox_link_to_register(spark: SparkSession, folder: str) -> DataFrame:
    """Owner A's encoded register linked to each partner's latest submission on all digests."""
    return inbox_links(encoded_clean(register(spark, folder, "people_a")), partner_rows(_inbox(spark, folder)))


def inbox_overlap_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner: its real submitted rows, and the distinct ids on both sides that link."""
    inbox = _inbox(spark, folder)
    latest = latest_rows(inbox)
    owners = latest.select("owner_code").distinct()
    rows = latest.where(is_real_id(F.col(ID_COLUMN))).groupBy("owner_code").agg(F.count(F.lit(1)).alias("partner_rows"))
    links = inbox_links(encoded_clean(register(spark, folder, "people_a")), latest.where(is_real_id(F.col(ID_COLUMN))))
    linked = links.groupBy("owner_code").agg(
        F.count_distinct("partner_ncid").alias("linked_partner_ids"), F.count_distinct("ncid_a").alias("linked_a_ids")
    )
    return owners.join(rows, "owner_code", "left").join(linked, "owner_code", "left").select(
        "owner_code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("partner_rows", "linked_partner_ids", "linked_a_ids")]
    )


def code_dictionary(spark: SparkSession) -> DataFrame:
    """All code-shaped strings (36 x 343) with their digests; a fixed-size lookup table."""
    size = len(DICTIONARY_FIRST) * DICTIONARY_DIGITS**3
    i = F.col("id")
    d = DICTIONARY_DIGITS
    code = F.concat(
        F.substring(F.lit(DICTIONARY_FIRST), (int_div(i, F.lit(d**3)) + 1).cast("int"), F.lit(1)),
        (int_div(i, F.lit(d * d)) % d).cast("string"),
        (int_div(i, F.lit(d)) % d).cast("string"),
        (i % d).cast("string"),
    )
    return spark.range(size).select(code.alias("code")).select("code", F.sha2("code", 256).alias("digest"))


def _reversed_cells(spark: SparkSession, inbox: DataFrame, keys) -> DataFrame:
    cells = inbox.select(*keys, F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("v")) for a in ATTRIBUTES])).alias("c"))
    cells = cells.select(*keys, "c.attribute", F.col("c.v").alias("v"))
    # The dictionary has a fixed 12,348 rows whatever the data size, so it is broadcast.
    dictionary = F.broadcast(code_dictionary(spark))
    return cells.join(dictionary, cells["v"] == dictionary["digest"], "left").select(*keys, "attribute", "v", "code")


def dictionary_reversal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner and attribute: non-null cells, cells a code lookup table reverses, their share."""
    rev = _reversed_cells(spark, _inbox(spark, folder), ["owner_code"])
    out = rev.groupBy("owner_code", "attribute").agg(
        F.count("v").cast("bigint").alias("cells"), F.count("code").cast("bigint").alias("reversed")
    )
    return out.select("*", F.when(F.col("cells") > 0, F.col("reversed") / F.col("cells")).alias("share"))


def impossible_code(code: F.Column) -> F.Column:
    """A code no real value produces: a 0 digit followed later by a non-zero digit."""
    return F.substring(code, 2, 3).rlike("0[0-9]*[1-9]")


def decoy_detectability(spark: SparkSession, folder: str) -> DataFrame:
    """Per submission: rows, marker rows, and impossible reversed codes in marker and other rows."""
    inbox = _inbox(spark, folder)
    keyed = inbox.withColumn("_marker", F.coalesce(F.col(ID_COLUMN) == F.lit(DECOY_MARKER), F.lit(False)))
    totals = keyed.groupBy("submission_id").agg(
        F.min("owner_code").alias("owner_code"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_marker")).alias("marker_rows"),
    )
    rev = _reversed_cells(spark, keyed, ["submission_id", "_marker"])
    bad = F.coalesce(impossible_code(F.col("code")), F.lit(False))
    cells = rev.groupBy("submission_id").agg(
        F.count_if(bad & F.col("_marker")).alias("marker_impossible"),
        F.count_if(bad & ~F.col("_marker")).alias("other_impossible"),
    )
    return totals.join(cells, ["submission_id"], "left").select(
        "submission_id", "owner_code",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "marker_rows", "marker_impossible", "other_impossible")],
    )


def frequency_attack_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many received digests a frequency attack decodes, per partner and attribute.

    The attacker ranks the digests of each attribute by how often they occur
    in the inbox and pairs rank r with the r-th most frequent value of a
    public name list (here owner A's register, encoded the same way). A guess
    is right when the paired digests are equal. Ties go to the smaller digest.
    There are at most as many digests per attribute as codes, so ranking them is cheap.
    """
    inbox = _inbox(spark, folder).where(is_real_id(F.col(ID_COLUMN)))
    cells = inbox.select("owner_code", F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("digest")) for a in ATTRIBUTES])).alias("c"))
    received = cells.where(F.col("c.digest").isNotNull()).groupBy("owner_code", "c.attribute", "c.digest").agg(
        F.count(F.lit(1)).alias("n")
    )
    public = encoded_clean(register(spark, folder, "people_a"))
    pub = long_cells(public, ATTRIBUTES, "attribute", "digest").groupBy("attribute", "digest").agg(F.count(F.lit(1)).alias("pn"))
    rank_r = Window.partitionBy("owner_code", "attribute").orderBy(F.col("n").desc(), F.col("digest"))
    rank_p = Window.partitionBy("attribute").orderBy(F.col("pn").desc(), F.col("digest"))
    top_r = received.withColumn("rank", F.row_number().over(rank_r))
    top_p = pub.withColumn("rank", F.row_number().over(rank_p)).select(
        "attribute", "rank", F.col("digest").alias("guess")
    )
    guesses = top_r.join(top_p, ["attribute", "rank"], "left")
    hit = F.col("digest") == F.col("guess")
    decoded = guesses.groupBy("owner_code", "attribute").agg(
        F.count_if(hit).alias("decoded_digests"), F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("decoded_cells")
    )
    totals = received.groupBy("owner_code", "attribute").agg(
        F.sum("n").alias("cells"), F.count(F.lit(1)).alias("distinct_digests")
    )
    out = totals.join(decoded, ["owner_code", "attribute"], "left")
    return out.select(
        "owner_code", "attribute",
        F.col("cells").cast("bigint"), F.col("distinct_digests").cast("bigint"),
        F.coalesce("decoded_digests", F.lit(0)).cast("bigint").alias("decoded_digests"),
        F.coalesce("decoded_cells", F.lit(0)).cast("bigint").alias("decoded_cells"),
        (F.coalesce("decoded_cells", F.lit(0)) / F.col("cells")).alias("decoded_share"),
    )


def overlap_by_owner_group(spark: SparkSession, folder: str) -> DataFrame:
    """For each group of owners, the people (combinations of six digests) that exactly these owners hold.

    A combination is known by the 32 bytes of its own digest, which move in place of its six digests.
    """
    partners = partner_rows(_inbox(spark, folder)).select("owner_code", *ATTRIBUTES).dropna(subset=ATTRIBUTES)
    held = partners
    for owner, table in (("A", "people_a"), ("B", "people_b")):
        own = encoded_clean(register(spark, folder, table)).select(F.lit(owner).alias("owner_code"), *ATTRIBUTES)
        held = held.unionByName(own)
    # One name per owner and person, so a set is never larger than the number of owners.
    person = F.unhex(F.sha2(F.to_json(F.array(*ATTRIBUTES)), 256)).alias("person")
    people = held.select("owner_code", person).groupBy("person").agg(F.array_sort(F.collect_set("owner_code")).alias("owners"))
    return people.groupBy("owners").agg(F.count(F.lit(1)).alias("people"))
