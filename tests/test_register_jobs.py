"""Jobs over whole registers, against results worked out by hand or by plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from test_graph_and_estimates import _union_find
from veilink.plans import estimates, inbox, registers, resolving
from veilink.plans.common import encoded_clean
from veilink.schema import ATTRIBUTES, ID_COLUMN

PERSON = "rec_no bigint, ncid string, " + ", ".join(f"{a} string" for a in ATTRIBUTES)


def _write(spark, folder, **tables):
    """Made-up registers: each row is an id and the six attributes."""
    for name, rows in tables.items():
        numbered = [(i, *row) for i, row in enumerate(rows)]
        spark.createDataFrame(numbered, PERSON).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _person(ncid, last="Smith", first="Bob", middle="Lee", street="Main", city="Oslo", age="40"):
    return (ncid, last, first, middle, street, city, age)


def _encoded(spark, folder, table):
    rows = encoded_clean(spark.read.parquet(f"{folder}/{table}.parquet"))
    return [(r[0], tuple(r)[1:]) for r in rows.select(ID_COLUMN, *ATTRIBUTES).collect()]


def test_dedup_clusters_match_union_find(spark, data_dir):
    folder = f"{data_dir}/odd"
    members = defaultdict(list)
    for r in registers.encode_attributes(spark, folder).collect():
        members["row", r.rec_no].append(r.rec_no)
        if r.ncid is not None:
            members["id", r.ncid].append(r.rec_no)
        digests = tuple(r[a] for a in ATTRIBUTES)
        if None not in digests:
            members[digests].append(r.rec_no)
    expected = _union_find([(rows[0], row) for rows in members.values() for row in rows])
    got = {r.rec_no: r.cluster for r in registers.register_dedup_clusters(spark, folder).collect()}
    assert got == expected


def test_frequency_attack_ranks_every_digest(spark, scratch_dir):
    letters = "BDLMR"  # one letter for each of five Soundex digits
    names = ["S" + "".join(f"a{letters[n // 5 ** k % 5]}" for k in range(3)) for n in range(125)]
    folder = _write(spark, scratch_dir, people_a=[_person(str(i), last=name) for i, name in enumerate(names)])
    received = encoded_clean(spark.read.parquet(f"{folder}/people_a.parquet")).select(
        F.lit(1).cast("bigint").alias("submission_id"), F.lit("P01").alias("owner_code"), ID_COLUMN, *ATTRIBUTES,
        F.lit(dt.datetime(2026, 1, 1)).alias("received_at"),
    )
    received.write.parquet(f"{folder}/encoded_inbox.parquet")
    got = {r.attribute: r for r in inbox.frequency_attack_audit(spark, folder).collect()}
    assert set(got) == set(ATTRIBUTES)
    # What is received equals the public register, so every digest is decoded, the rarest included.
    assert got["last_name"].distinct_digests > 100
    assert all(r.decoded_digests == r.distinct_digests and r.decoded_share == 1.0 for r in got.values())


def test_block_sizes_and_heavy_codes(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    clean = _encoded(spark, folder, "people_a")
    blocks = {a: sorted(Counter(row[i] for _, row in clean).values()) for i, a in enumerate(ATTRIBUTES)}
    for r in estimates.approx_block_size_quantiles(spark, folder).collect():
        sizes = blocks[r.attribute]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(s < value for s in sizes), sum(s <= value for s in sizes)
            assert below - 1 <= share * len(sizes) + 0.01 * len(sizes) and upto + 1 >= share * len(sizes) - 0.01 * len(sizes)
    rows = registers.encode_attributes(spark, folder).collect()
    expected = {}
    for a in ATTRIBUTES:
        cells = Counter(r[a] for r in rows if r[a] is not None)
        expected |= {(a, d): n / cells.total() for d, n in cells.items() if n >= 0.01 * cells.total()}
    got = {(r.attribute, r.digest): r.share for r in estimates.approx_heavy_codes(spark, folder).collect()}
    assert got == pytest.approx(expected)


def test_release_of_a_project_without_a_name(spark, scratch_dir):
    _write(spark, scratch_dir, people_a=[_person("a1")])
    links = [("", "a1"), (None, "a1"), ("Harbor", "a1")]
    spark.createDataFrame(links, "project_name string, ncid string").write.parquet(f"{scratch_dir}/link_results.parquet")
    found = resolving.resolve_all_projects(spark, scratch_dir).collect()
    assert sorted((r.project for r in found), key=str) == ["", None, "harbor"]
