"""Find exact copies of texts by progressive refinement.

Only texts of equal length can be equal, and only if they also begin alike. So three questions are asked, each of fewer
texts than the one before: which lengths occur more than once, which beginnings of those texts do, and which whole
texts. Only the last question hashes whole texts.

The answers of the first two are kept as bitmaps of a fixed size that every task gets. Two keys may share a bit; then a
text is hashed that need not have been, which changes no result. No text is ever shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.session import checkpoint_root

# Characters of the beginning that is compared before whole texts are.
BEGINNING = 256
# Size of a bitmap: 2^26 bits are 8 MB.
BITMAP_BITS = 1 << 26


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    whole = F.coalesce(text, F.lit(""))
    plain = F.octet_length(whole) == F.char_length(whole)
    return F.when(plain, F.lower(whole)).otherwise(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase)
    )


def _place(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def repeated_keys(keys: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """Bitmap of the values of the only column of ``keys`` that occur more than once, in rows of 4 KB.

    Counts are combined before the shuffle, so a value held by most rows costs no more than another.
    """
    (name,) = keys.columns
    repeated = keys.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    place = repeated.select(_place(F.col(name), bits).alias("place"))
    return place.groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_marks")
    )


def with_mark(df: DataFrame, key: Column, bitmap: DataFrame, name: str, bits: int = BITMAP_BITS) -> DataFrame:
    """``df`` with a column ``name``: false if ``key`` certainly occurs only once."""
    place = _place(key, bits)
    position = F.bitmap_bit_position(place)
    byte = F.substring(F.col("_marks"), (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    marked = F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0
    joined = df.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
    return joined.withColumn(name, F.coalesce(marked, F.lit(False))).drop("_bucket", "_marks")


def exact_copies(df: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Group the rows of ``df`` whose texts are equal but for the case of A-Z.

    Returns one row for each row of ``df``: ``doc_id``, ``keep_id`` (the largest id of its group), ``group_size``,
    ``kept`` (true for exactly one row of the group, which has that id) and the columns named in ``keep``. Null texts
    count as empty. A null id is smaller than any other. Repeated rows are copies like any others. An empty table
    gives an empty result; other columns of ``df`` play no part, whatever their names.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(
        F.col(doc_id).alias("_id"), lower_ascii(F.col(text)).alias("_text"), F.struct(F.lit(0), *map(F.col, keep)).alias("_kept")
    )
    length = F.octet_length("_text")
    beginning = F.xxhash64(length, F.substring("_text", 1, BEGINNING))
    lengths = repeated_keys(rows.select(length.alias("length"))).checkpoint()
    alike = with_mark(rows, length, lengths, "_alike").where("_alike")
    beginnings = repeated_keys(alike.select(beginning.alias("beginning"))).checkpoint()
    # A text that is alone has a key of its own, so that these rows spread over all tasks.
    number = F.monotonically_increasing_id()
    hashed = with_mark(rows, beginning, beginnings, "_alike").select(
        "_id", "_kept", number.alias("_row"), F.when(F.col("_alike"), F.sha2("_text", 256)).alias("_hash")
    )
    hashed = hashed.withColumn("_hash", F.coalesce("_hash", F.col("_row").cast("string"))).checkpoint()
    groups = hashed.groupBy("_hash").agg(
        F.max(F.struct("_id", "_row")).alias("_last"), F.count(F.lit(1)).alias("group_size")
    )
    # Checkpointed, so that the join reads both sides from a shuffle and can split a large group over several tasks.
    found = hashed.join(groups.where(F.col("group_size") > 1).checkpoint(), "_hash", "left")
    return found.select(
        F.col("_id").alias("doc_id"),
        F.when(F.col("_last").isNull(), F.col("_id")).otherwise(F.col("_last._id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_last").isNull() | (F.col("_last._row") == F.col("_row"))).alias("kept"),
        *[F.col("_kept")[name].alias(name) for name in keep],
    )
