"""The five-row owners: linking, resolving and the encode job's laws."""

import pytest
from pyspark.sql import functions as F

from veilink.operators.decoys import decoy_budget, decoy_count, decoy_table, remove_decoys
from veilink.operators.linkage import detect_id_column, link, resolve
from veilink.plans.common import encoded_clean
from veilink.plans.pipelines import encode
from veilink.schema import ATTRIBUTES

COLS = "_c0 string, NCID string, last_name string, first_name string, midl_name string, street_name string, res_city_desc string, birth_age string"
OWNER_A = [
    ("0", "A1", "Smith", "Robert", "Lee", "Main", "Raleigh", "42"),
    ("1", "A2", "Ashcraft", "Mary", "Ann", "Oak", "Durham", "35"),
    ("2", "A3", "Tymczak", "John", None, "Pine", "Cary", "58"),
    ("3", "A4", "Pfister", "Carl", "Ray", "5th Avenue", "Apex", "61"),
    ("4", "007", "O'Brien", "Émile", "Jo", "Elm", "Wilson", "29"),
]
OWNER_B = [
    ("0", "B1", "Smyth", "Rupert", "Lea", "Maine", "Raleigh", "47"),
    ("1", "B2", "Smithe", "Robert", "Leo", "Mann", "Raleigh", "42"),
    ("2", "B3", "Ashcroft", "Marie", "Anne", "Oak", "Durham", "35"),
    ("3", "B4", "Tymczak", "John", "Paul", "Pine", "Cary", "58"),
    ("4", "B5", "Fister", "Karl", "Ray", "5th Avenue", "Apex", "61"),
]


@pytest.fixture()
def owners(spark):
    a = spark.createDataFrame(OWNER_A, COLS)
    b = spark.createDataFrame(OWNER_B, COLS)
    return a, b


def _enc(df):
    return encoded_clean(df.drop("_c0"), ATTRIBUTES, "NCID")


def test_link_pairs(owners):
    a, b = owners
    pairs = link(_enc(a), _enc(b), "NCID", "NCID", ATTRIBUTES, compact=True)
    assert sorted(map(tuple, pairs.collect())) == [("A1", "B1"), ("A1", "B2"), ("A2", "B3")]


def test_link_is_symmetric(owners):
    a, b = owners
    ab = {tuple(r) for r in link(_enc(a), _enc(b), "NCID", "NCID", ATTRIBUTES).collect()}
    ba = {(y, x) for x, y in link(_enc(b), _enc(a), "NCID", "NCID", ATTRIBUTES).collect()}
    assert ab == ba


def test_link_refuses_empty_attribute_list(owners):
    a, b = owners
    with pytest.raises(ValueError):
        link(_enc(a), _enc(b), "NCID", "NCID", [])


def test_resolve_semi_and_left(spark, owners):
    a, b = owners
    enc_a = _enc(a)
    links = link(enc_a, _enc(b), "NCID", "NCID", ATTRIBUTES).select(F.col("ncid_a").alias("NCID"))
    semi = resolve(enc_a, links, "NCID")
    assert sorted(r.NCID for r in semi.collect()) == ["A1", "A2"]
    left = resolve(enc_a, links, "NCID", how="left")
    assert sorted(r.NCID for r in left.collect()) == ["007", "A1", "A1", "A2", "A4"]
    no_id = resolve(enc_a, links, "NCID", how="left", keep_id=False)
    assert "NCID" not in no_id.columns and no_id.count() == 5


def test_detect_id_column(owners):
    a, _ = owners
    assert detect_id_column(_enc(a)) == "NCID"


def test_encode_laws(spark, owners):
    a, _ = owners
    out = encode(a, "NCID", ATTRIBUTES, noise=100, seed="s1")
    clean = _enc(a)
    assert out.count() == 2 * clean.count()
    real = remove_decoys(out, "NCID")
    assert sorted(map(tuple, real.collect())) == sorted(map(tuple, clean.collect()))
    decoys = out.where(F.col("NCID") == "Fake Index")
    assert decoys.where(F.exists(F.array(*ATTRIBUTES), lambda x: ~x.rlike("^[0-9a-f]{64}$"))).count() == 0
    again = encode(a.repartition(3), "NCID", ATTRIBUTES, noise=100, seed="s1")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_encode_refuses_bad_input(spark, owners):
    a, _ = owners
    with pytest.raises(ValueError):
        encode(a, "NCID", ATTRIBUTES, noise=101)
    with pytest.raises(ValueError):
        encode(a, "NCID", ATTRIBUTES, noise=-1)
    with pytest.raises(ValueError):
        encode(a, "nope", ATTRIBUTES, noise=10)
    with pytest.raises(ValueError):
        encode(a, "NCID", ["last_name", "nope"], noise=10)


def test_id_keeps_leading_zeros(owners):
    a, _ = owners
    assert "007" in {r.NCID for r in encode(a, "NCID", ATTRIBUTES, noise=0).collect()}


def test_budget_arithmetic(spark):
    assert decoy_count(100, 29) == 29
    assert decoy_count(7, 0) == 0 and decoy_count(7, 100) == 7
    row = spark.range(1).select(decoy_budget(100, 29).alias("b")).first()
    assert row.b == 29


def test_decoy_codes_shape_and_spread(spark):
    rows = decoy_table(spark, 20000, "NCID", ["last_name"], seed="42").select("last_name")
    codes = [r[0] for r in rows.collect()]
    assert all(len(c) == 4 and "A" <= c[0] <= "Y" and all("0" <= d <= "5" for d in c[1:]) for c in codes)
    assert len(set(codes)) > 5000


def test_noise_does_not_change_real_links(spark, owners):
    a, b = owners
    plain = link(_enc(a), _enc(b), "NCID", "NCID", ATTRIBUTES)
    noisy = link(
        encode(a, "NCID", ATTRIBUTES, noise=100, seed="a", sort=False),
        encode(b, "NCID", ATTRIBUTES, noise=100, seed="b", sort=False),
        "NCID", "NCID", ATTRIBUTES,
    ).where((F.col("ncid_a") != "Fake Index") & (F.col("ncid_b") != "Fake Index"))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, noisy.collect()))
