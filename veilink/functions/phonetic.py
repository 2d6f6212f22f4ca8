"""Phonetic code of a value: accent folding followed by American Soundex.

Spark's built-in ``soundex`` returns its input unchanged when the first
character is not an ASCII letter, so a street such as ``123 Main St`` or an
age such as ``42`` would pass through in clear. The code here keeps the first
character as it is and codes the rest, so every non-empty value gets a
character followed by three digits:

* ``''`` stays ``''`` and null stays null;
* each letter of U+00C0-U+017F that decomposes (NFKD) into an ASCII letter plus
  combining marks becomes that letter followed by ``-``, which separates
  consonants just as the combining mark would;
* the first character is kept, upper-cased if it is an ASCII letter;
* the digits are those of Soundex over the folded value: B F P V=1,
  C G J K Q S X Z=2, D T=3, L=4, M N=5, R=6; vowels, Y and anything that is not
  an ASCII letter separate; H and W are skipped without separating; equal
  adjacent digits count once, the first letter's digit included.

Everything is a native Spark expression, so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_fold_table() -> tuple[str, str]:
    """Letters of U+00C0-U+017F that NFKD-decompose to an ASCII letter plus marks."""
    accented, base = [], []
    for cp in range(0xC0, 0x180):
        ch = chr(cp)
        parts = unicodedata.normalize("NFKD", ch)
        if (
            len(parts) > 1
            and parts[0].isascii()
            and parts[0].isalpha()
            and all(unicodedata.combining(m) for m in parts[1:])
        ):
            accented.append(ch)
            base.append(parts[0])
    return "".join(accented), "".join(base)


ACCENTED, ACCENT_BASE = _accent_fold_table()

# The fold letters as a Java character class: the block U+00C0-U+017F minus
# the letters that do not fold. A range test is far cheaper per character
# than a list of 161 single characters.
_NOT_FOLDED = "".join(chr(cp) for cp in range(0xC0, 0x180) if chr(cp) not in ACCENTED)
FOLD_CLASS = f"[\\u00C0-\\u017F&&[^{_NOT_FOLDED}]]"
# Values without any letter of the block skip the replacement entirely.
FOLD_BLOCK = "[\\u00C0-\\u017F]"

# Separator written after a folded letter.
FOLD_SEPARATOR = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c) -> Column:
    """Replace each foldable accented letter by its base letter and a separator."""
    c = _col(c)
    marked = F.when(c.rlike(FOLD_BLOCK), F.regexp_replace(c, f"({FOLD_CLASS})", "$1" + FOLD_SEPARATOR)).otherwise(c)
    return F.translate(marked, ACCENTED, ACCENT_BASE)


def code_of_folded(f) -> Column:
    """Phonetic code of a value whose accents are already folded."""
    f = _col(f)
    first = F.substring(f, 1, 1)
    # Soundex of the value with a letter in front: the value's own first letter
    # when it has one, else a vowel, which codes nothing and separates.
    lead = F.when(first.rlike("^[A-Za-z]$"), first).otherwise(F.lit("A"))
    digits = F.substring(F.soundex(F.concat(lead, F.substring(f, 2, 1 << 30))), 2, 3)
    shown = F.when(first.rlike("^[a-z]$"), F.upper(first)).otherwise(first)
    return F.when(f == "", f).otherwise(F.concat(shown, digits))


def phonetic_code(c) -> Column:
    """Phonetic code of a string column (null stays null, '' stays '')."""
    return code_of_folded(fold_accents(c))


def phonetic_code_sql(x: str) -> str:
    """The same phonetic code as a DuckDB SQL expression over the SQL expression ``x``.

    DuckDB has no Soundex, so the code is spelled out: fold accents; replace
    the first character by 0 unless it is an ASCII letter other than H or W;
    in the rest delete H and W and turn every non-letter into 0; map letters
    to digits (vowels and Y to 0); collapse runs of each digit; drop the first
    character and all zeros; pad to three digits; put the first character in
    front, upper-cased if it is an ASCII letter.
    """
    f = f"translate(regexp_replace({x}, '([{ACCENTED}])', '\\1{FOLD_SEPARATOR}', 'g'), '{ACCENTED}', '{ACCENT_BASE}')"
    first = f"substr({f}, 1, 1)"
    rest = f"substr({f}, 2)"
    s = (
        f"(CASE WHEN regexp_matches({first}, '^[A-GI-VX-Za-gi-vx-z]$') THEN {first} ELSE '0' END"
        f" || regexp_replace(regexp_replace({rest}, '[HWhw]', '', 'g'), '[^A-Za-z]', '0', 'g'))"
    )
    s = f"translate(upper({s}), 'AEIOUYBFPVCGJKQSXZDTLMNR', '000000111122222222334556')"
    for d in "123456":
        s = f"regexp_replace({s}, '{d}+', '{d}', 'g')"
    digits = f"substr(replace(substr({s}, 2), '0', '') || '000', 1, 3)"
    shown = f"(CASE WHEN regexp_matches({first}, '^[a-z]$') THEN upper({first}) ELSE {first} END)"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN '' ELSE {shown} || {digits} END)"


def attribute_digest_sql(x: str) -> str:
    """DuckDB expression for the digest of the phonetic code of ``x``."""
    return f"sha256({phonetic_code_sql(x)})"
