import duckdb
import pytest
from pyspark.sql import functions as F
from veilink.functions.phonetic import phonetic_code, phonetic_code_sql

# Expected codes of the phonetic encoding (first character kept, three digits).
VECTORS = {
    "Robert": "R163", "Rupert": "R163", "Rubin": "R150", "Ashcraft": "A261", "Tymczak": "T522",
    "Pfister": "P236", "Honeyman": "H555", "smith": "S530", "Smyth": "S530", "O'Brien": "O165",
    "van der Berg": "V536", "Mac Call": "M224", "42": "4000", "47": "4000", "7": "7000",
    "123 Main St": "1552", " Smith": " 253", "Émile": "E540", "Müller": "M460", "Çelik": "C420",
    "Øster": "Ø236", "Straße": "S360", "N310": "N000", "": "",
}


def test_vectors(spark):
    df = spark.createDataFrame([(k,) for k in VECTORS] + [(None,)], "v string")
    got = {r[0]: r[1] for r in df.select("v", phonetic_code("v")).collect()}
    assert got.pop(None) is None
    assert got == VECTORS


def test_ascii_case_never_matters(spark):
    values = ["Robert", "mIxEd Case", "Ashcraft", "émile", "o'brien", "42 main"]
    df = spark.createDataFrame([(v, v.swapcase()) for v in values], "a string, b string")
    rows = df.select(phonetic_code("a"), phonetic_code("b")).collect()
    assert all(x == y for x, y in rows)


def test_duckdb_expression_agrees(spark):
    values = list(VECTORS) + ["Hwang", "ß", "-1", " 42", "Ĳssel", "😀abc", "áb", "Ŀlo", "Åsa-Britt", "d'Ăr"]
    con = duckdb.connect()
    con.execute("CREATE TABLE t(v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    duck = dict(con.execute(f"SELECT v, {phonetic_code_sql('v')} FROM t").fetchall())
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ours = {r[0]: r[1] for r in df.select("v", phonetic_code("v")).collect()}
    assert ours == duck
