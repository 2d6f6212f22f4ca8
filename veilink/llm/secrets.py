"""Find credentials in texts with Spark's own column functions.

Two kinds of spans are reported. Known forms (an assigned password or token, an access key id, a
long hexadecimal number) are found by pattern. Other long tokens are put through a battery of
randomness tests, since generated keys look random and words do not:

* the encoding is inferred from the characters (hexadecimal, base 32, small letters with digits, or base 64);
* characters: a random token uses its alphabet evenly, ordinary text prefers some letters;
* runs: digits, capitals and small letters alternate as often as the encoding makes them, more often than in words;
* serial dependence: vowels and consonants alternate less often than in words.

Each test compares how likely the token is as a random one of its encoding and as ordinary text. The chance that
ordinary text reaches a ratio of R is at most 1 / R, so the product of the three ratios gives one p-value.
Tokens that cannot be random, as their characters are too uneven or depend on each other, have a p-value of 1.

How many tokens pass by chance depends on how many are tested and on their length. So the
p-values are compared with a limit that controls the false discovery rate (Benjamini and
Hochberg) within each class of lengths over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.session import checkpoint_root

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEYWORDS = r"(?i:passw|secret|token|api_?key)"
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_NUMBER = "[0-9a-f]{16,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12
FALSE_DISCOVERY_RATE = 0.001
# Inferred encodings: pattern, size of the alphabet, how often random tokens change between digits, capitals, small
# letters and signs, per character, and how often ordinary names of these characters do.
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", 16.0, 0.47, 0.05),
    ("^[A-Z2-7]+=*$", 32.0, 0.30, 0.05),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 36.0, 0.40, 0.05),
    ("", 64.0, 0.62, 0.15),
]
# Letters in ordinary text, per thousand.
LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (120, 85, 80, 74, 70, 67, 63, 55, 60, 42, 42, 30, 28, 26, 20, 22, 20, 18, 20, 16, 11, 9, 4, 4, 4, 5)))
# How often vowels and consonants alternate, per character, in words and in random letters.
ALTERNATING_WORDS, ALTERNATING_RANDOM = 0.62, 0.31
# A test of randomness fails beyond this many standard deviations.
RANDOM_LIMIT = 3.0
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each value joined with all before it, in passes that reach twice as far each time."""

    def pass_over(reached: Column, distance: Column) -> Column:
        return F.transform(
            reached, lambda value, i: F.when(i >= distance, join(value, F.get(reached, i - distance))).otherwise(value)
        )

    passes = F.length(F.bin(F.size(values)))
    distances = F.transform(F.sequence(F.lit(1), passes), lambda k: F.call_function("shiftleft", F.lit(1), k - 1))
    return F.aggregate(distances, values, pass_over)


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as structs of start, end (code points) and the matched string.

    Splitting at the pattern gives the gaps between matches, whose lengths give the places.
    """

    def placed(found: Column) -> Column:
        # The last gap has no match after it.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        lengths = F.zip_with(gaps, found, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
        ends = _once(lengths, lambda values: _running(values, lambda a, b: a + b))
        return F.zip_with(
            ends, found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("found"))
        )

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _known(text: Column, present: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of one known form, searched only where ``present`` holds."""
    spans = _matches(text, pattern)
    if keep:
        spans = F.filter(spans, keep)
    named = F.transform(spans, lambda s: F.struct(s["start"], F.lit(kind).alias("kind"), s["end"]))
    return F.when(present, named).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms in ``text``, which must not be null."""

    def long_enough(span: Column) -> Column:
        return F.length(F.regexp_extract(span["found"], ASSIGNED, 2)) >= MIN_ASSIGNED

    return F.concat(
        _known(text, text.rlike(KEYWORDS), ASSIGNED, 0, long_enough),
        _known(text, text.contains("AKIA"), ACCESS_KEY, 1),
        _known(text, text.rlike(HEX_NUMBER), HEX_NUMBER, 2),
    )


def _by_encoding(token: Column, field: int) -> Column:
    """A number of ``ENCODINGS`` for the inferred encoding."""
    chosen = F.lit(ENCODINGS[-1][field])
    for encoding in reversed(ENCODINGS[:-1]):
        chosen = F.when(token.rlike(encoding[0]), encoding[field]).otherwise(chosen)
    return chosen


def _spread_evenly(token: Column) -> Column:
    """Chi-squared test: true unless some characters come too often for a random token."""
    n, symbols = F.length(token), _by_encoding(token, 1)
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    return symbols / n * squares - n - (symbols - 1) <= RANDOM_LIMIT * F.sqrt(2 * (symbols - 1))


def _uncorrelated(token: Column) -> Column:
    """Serial test: true unless the places of neighbouring characters in the alphabet depend on each other."""
    n, zero = F.length(token), F.lit(0.0)
    start = F.struct(zero.alias("last"), zero.alias("sum"), zero.alias("squares"), zero.alias("products"))

    def add(state: Column, x: Column) -> Column:
        return F.struct(
            x.alias("last"),
            (state["sum"] + x).alias("sum"),
            (state["squares"] + x * x).alias("squares"),
            (state["products"] + state["last"] * x).alias("products"),
        )

    def correlation(state: Column) -> Column:
        centre = state["sum"] * state["sum"] / n
        # The last character is followed by the first, so that every place has a neighbour.
        products = state["products"] + state["last"] * F.instr(F.lit(BASE64), F.substring(token, 1, 1))
        return (products - centre) / F.greatest(state["squares"] - centre, F.lit(1e-9))

    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(BASE64), c).cast("double"))
    return F.abs(F.aggregate(places, start, add, correlation)) * F.sqrt(n) <= RANDOM_LIMIT


def _alternation(text: Column, runs: str, random: Column, words: Column) -> Column:
    """Log-likelihood ratio of the number of runs, random against words, by how often each starts a new run."""
    changes = F.greatest(F.size(F.regexp_extract_all(text, F.lit(runs), F.lit(0))) - 1, F.lit(0))
    pairs = F.greatest(F.length(text) - 1, F.lit(0))
    return changes * F.ln(random / words) + (pairs - changes) * F.ln((1 - random) / (1 - words))


def _rare_letters(letters: Column) -> Column:
    """Log-likelihood ratio of small letters, evenly drawn against ordinary text."""
    total = sum(LETTERS.values())
    ratios = F.array(*[F.lit(log(total / 26 / LETTERS[c])) for c in sorted(LETTERS)])
    return F.aggregate(
        F.filter(F.split(letters, ""), lambda c: c != ""), F.lit(0.0), lambda state, c: state + F.get(ratios, F.ascii(c) - ord("a"))
    )


def _surprise(token: Column) -> Column:
    """Minus ten times the decimal logarithm of the p-value, rounded down; 0 if the token cannot be random."""
    letters = F.regexp_replace(F.lower(token), "[^a-z]", "")
    ratio = (
        _alternation(token, "[0-9]+|[a-z]+|[A-Z]+|[^0-9A-Za-z]+", _by_encoding(token, 2), _by_encoding(token, 3))
        + _alternation(letters, "[aeiou]+|[^aeiou]+", F.lit(ALTERNATING_RANDOM), F.lit(ALTERNATING_WORDS))
        + _rare_letters(letters)
    )
    tested = (ratio > 0) & _spread_evenly(token) & _uncorrelated(token)
    return F.when(tested, F.floor(10 / log(10) * ratio).cast("int")).otherwise(0)


def long_tokens(text: Column) -> Column:
    """Long tokens of ``text`` with their place, class of length and surprise."""

    def tested(span: Column) -> Column:
        size = F.least(F.floor(F.log2((span["end"] - span["start"]) / 20)), F.lit(4)).cast("int")
        return F.struct(span["start"], span["end"], size.alias("size"), _surprise(span["found"]).alias("surprise"))

    found = F.transform(_matches(text, LONG_TOKEN), tested)
    none = F.array().cast("array<struct<start:bigint,end:bigint,size:int,surprise:int>>")
    return F.when(text.rlike(LONG_TOKEN), found).otherwise(none)


def surprise_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Least surprise that counts as a discovery, for each class of length in column ``tokens``.

    Tokens are counted by surprise first, so the ranking works on a few hundred rows per class.
    """
    counts = tokens.select(F.inline("tokens")).groupBy("size", "surprise").agg(F.count(F.lit(1)).alias("n"))
    by_size = Window.partitionBy("size")
    ranked = counts.select(
        "size",
        "surprise",
        F.sum("n").over(by_size.orderBy(F.desc("surprise"))).alias("rank"),
        F.sum("n").over(by_size).alias("tests"),
    )
    passing = ranked.where(F.pow(F.lit(10.0), -F.col("surprise") / 10) <= rate * F.col("rank") / F.col("tests"))
    return {r["size"]: r["limit"] for r in passing.groupBy("size").agg(F.min("surprise").alias("limit")).collect()}


def all_secrets(known: Column, tokens: Column, limits: dict[int, int]) -> Column:
    """Known spans and random tokens that overlap none of them, by start and then kind."""

    def discovered(token: Column) -> Column:
        passes = F.lit(False)
        for size, limit in limits.items():
            passes = passes | ((token["size"] == size) & (token["surprise"] >= limit))
        return passes & ~F.exists(known, lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))

    named = F.transform(
        F.filter(tokens, discovered), lambda t: F.struct(t["start"], F.lit(3).alias("kind"), t["end"])
    )
    return F.array_sort(F.concat(known, named))


def find_secrets(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of credentials for every row of ``df``.

    Returns ``doc_id``, ``known`` and ``spans``: arrays of (start, kind, end) in code points, the end
    exclusive, in order of start and then kind; ``kind`` is an index into ``KINDS``. ``known`` has
    the spans found by pattern, ``spans`` also the random tokens. A null or empty text has none.
    Repeated rows stay repeated; other columns are left out.
    """
    checkpoint_root(df.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = df.select(
        F.col(doc_id).alias("doc_id"),
        F.array_sort(known_secrets(whole)).alias("known"),
        long_tokens(whole).alias("tokens"),
    ).checkpoint()
    limits = surprise_limits(scanned)
    return scanned.select("doc_id", "known", all_secrets(F.col("known"), F.col("tokens"), limits).alias("spans"))


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``df`` with every credential in ``text`` replaced by ``mark``; overlapping spans get one mark.

    Rows and other columns stay as they are, and so do null texts.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    limits = surprise_limits(df.select(long_tokens(whole).alias("tokens")))

    def part(wide: Column, start: Column, end: Column) -> Column:
        """Characters of a text of four bytes each: unlike in UTF-8, a place is found without reading what precedes it."""
        return F.decode(F.substring(wide, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")

    def shown(span: Column, before: Column, wide: Column) -> Column:
        return F.when(span["start"] >= before, F.concat(part(wide, before, span["start"]), F.lit(mark))).otherwise("")

    def joined(state: Column) -> Column:
        pieces = F.transform(state["spans"], lambda span, i: shown(span, F.get(state["reached"], i), state["wide"]))
        rest = part(state["wide"], F.element_at(state["reached"], -1), F.length(whole))
        return F.concat(F.array_join(pieces, ""), rest)

    def hidden(spans: Column) -> Column:
        # How far the spans before and at each place reach; a span that starts earlier adds no mark.
        ends = _once(F.transform(spans, lambda s: s["end"]), lambda values: _running(values, F.greatest))
        reached = F.concat(F.array(F.lit(0).cast("bigint")), ends)
        state = F.struct(spans.alias("spans"), reached.alias("reached"), F.encode(whole, "UTF-32").alias("wide"))
        return F.when(F.size(spans) > 0, _once(state, joined)).otherwise(whole)

    found = F.struct(known_secrets(whole).alias("known"), long_tokens(whole).alias("tokens"))
    spans = _once(found, lambda f: all_secrets(f["known"], f["tokens"], limits))
    return df.withColumn(text, F.when(F.col(text).isNotNull(), _once(spans, hidden)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(parts, ",")
