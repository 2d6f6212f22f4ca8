"""Licences of files, from their own notices or from the nearest licence file above them.

A notice is a line or paragraph that speaks of licences, copyright or permission; a licence file also counts as a whole.
Notices and templates become sparse vectors of words weighted by TF-IDF, with word frequencies
from all notices of the corpus. A notice has the licence of the template with the largest cosine,
if that reaches ``LEAST_SIMILARITY`` and no other licence comes close. Names, versions and other telling words must be
those of the template, since "version 2" and "version 3" are nearly the same text but not the same licence.

A file without a notice of its own takes the licence of the closest directory above it whose licence file
has one. Directories are looked up once each, however many files they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.llm.licence_texts import TEMPLATES
from veilink.session import checkpoint_root

LEAST_SIMILARITY = 0.5
CUES = r"(?i)licen[cs]|copyright|permission|redistribut|public domain"
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)([.-][^/]*)?$"
WORD = r"[a-z]+|[0-9]+"

# Best templates of two licences this close leave a notice open.
LEAST_LEAD = 0.01
# Words that tell licences apart: a notice has exactly those of its template.
TELLING = (
    "affero agpl apache bsd cddl eclipse endorse epl eupl gnu gpl isc lesser lgpl library mit mozilla nc nd no noncommercial "
    "noderivatives noderivs not proprietary reserved sa sharealike"
).split()
VERSION = r"(?:version|v|gpl|license|cc by(?:[ -](?:nc|nd|sa))*)[.,]? ?-?([0-9](?:[.][1-9])?)(?:[.]0)?(?![0-9])"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _telling(text: Column) -> Column:
    """Telling words and versions of a text, each once and in order."""
    plain = F.regexp_replace(F.lower(text), r"\s+", " ")
    words = F.array_intersect(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), F.array(*map(F.lit, TELLING)))
    return F.array_join(F.array_sort(F.array_distinct(F.concat(words, F.regexp_extract_all(plain, F.lit(VERSION), F.lit(1))))), " ")


def _notices(files: DataFrame) -> DataFrame:
    """Every notice with its file: ``path``, ``key`` (a digest of the notice) and ``notice``."""
    pieces = F.array_union(F.split("text", "\n"), F.split("text", r"\n\s*\n"))
    lines = files.where(F.col("text").rlike(CUES)).select("path", F.explode(pieces).alias("notice"))
    whole = files.where(F.col("path").rlike(LICENCE_FILE)).select("path", F.col("text").alias("notice"))
    notices = lines.where(F.col("notice").rlike(CUES)).union(whole.where(F.col("notice").isNotNull()))
    return notices.select("path", F.md5("notice").alias("key"), "notice")


def _similar_templates(notices: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """``key``, ``licence`` and ``similarity`` of the distinct notices that resemble a template."""
    distinct = notices.groupBy("key").agg(F.any_value("notice").alias("notice"))
    words = distinct.select("key", F.explode(_words(F.col("notice"))).alias("word"))
    counts = words.groupBy("key", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.count_distinct("key")).first()[0]
    rarity = 1 + F.ln((total + 1) / (F.coalesce("notices", F.lit(0)) + 1))
    frequency = counts.groupBy("word").agg(F.count(F.lit(1)).alias("notices"))

    # Templates are a few pages, so their words and weights always fit into a broadcast.
    known = notices.sparkSession.createDataFrame([(i, t[1]) for i, t in enumerate(templates)], "template int, notice string")
    terms = known.select("template", F.explode(_words(F.col("notice"))).alias("word"))
    terms = terms.groupBy("template", "word").agg(F.count(F.lit(1)).alias("n")).join(frequency, "word", "left")
    terms = terms.withColumn("weight", (1 + F.ln("n")) * rarity)
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("template")))
    terms = terms.withColumn("weight", F.col("weight") / length)
    by_word = terms.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("template", "weight"))).alias("in"))

    telling = [r[0] for r in known.orderBy("template").select(_telling(F.col("notice"))).collect()]

    weighted = counts.join(frequency, "word").withColumn("weight", (1 + F.ln("n")) * rarity)
    products = [
        F.sum(F.col("weight") * F.coalesce(F.col("in")[i], F.lit(0.0))).alias(f"t{i}") for i in range(len(templates))
    ]
    scored = weighted.join(F.broadcast(by_word), "word", "left").groupBy("key").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"), *products
    )
    scored = scored.join(distinct.select("key", _telling(F.col("notice")).alias("telling")), "key")
    candidates = [
        F.when(F.col("telling") == words, F.struct((F.col(f"t{i}") / F.col("length")).alias("similarity"), F.lit(name).alias("licence")))
        for i, ((name, _), words) in enumerate(zip(templates, telling))
    ]
    scored = scored.select("key", F.array_compact(F.array(*candidates)).alias("all")).checkpoint().withColumn("best", F.array_max("all"))
    near = F.exists("all", lambda c: (c["licence"] != F.col("best.licence")) & (c["similarity"] > F.col("best.similarity") - LEAST_LEAD))
    return scored.where((F.col("best.similarity") >= LEAST_SIMILARITY) & ~near).select("key", "best.*")


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def find_licences(
    files: DataFrame, path: str = "path", text: str = "text", templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """Licence of every file: ``path``, ``licence``, ``similarity`` and ``inherited_from``.

    ``inherited_from`` is the directory whose licence file applies, "" being the top; it is null for a file
    with a notice of its own. A file without any licence has nulls. Rows with a null path are left out,
    null texts count as empty, and repeated paths give one row, with the licence found most similar.
    Of a file's notices that are equally similar, the licence that comes last by name counts.
    """
    checkpoint_root(files.sparkSession)
    given = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where(F.col("path").isNotNull())
    notices = _notices(given).checkpoint()
    similar = _similar_templates(notices, templates or TEMPLATES)
    best = F.max(F.struct("similarity", "licence")).alias("best")
    own = notices.select("path", "key").distinct().join(similar, "key").groupBy("path").agg(best).checkpoint()

    licensed = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above"))
    licensed = licensed.agg(F.max("best").alias("best"))
    paths = given.select("path").distinct()
    directories = paths.select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.size(parts), F.lit(0)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    above = directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("above")).join(licensed, "above")
    nearest = above.groupBy("directory").agg(F.max_by(F.struct("above", "best"), F.length("above")).alias("nearest"))

    joined = paths.join(own, "path", "left").withColumn("directory", _directory(F.col("path")))
    found = F.coalesce("best", "nearest.best")
    return joined.join(nearest, "directory", "left").select(
        "path",
        found["licence"].alias("licence"),
        found["similarity"].alias("similarity"),
        F.when(F.col("best").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
