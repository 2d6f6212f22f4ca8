"""The owner's two jobs as DataFrame functions: encode a register, resolve links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veilink.operators.decoys import (
    check_noise,
    choose_sort_column,
    decoy_count,
    decoy_table,
    inject_decoys,
    new_seed,
)
from veilink.operators.encoding import (
    cast_to_string,
    drop_incomplete,
    hash_codes,
    phonetic_columns,
    select_attributes,
    sort_as_digests,
)
from veilink.operators.linkage import resolve
from veilink.session import checkpoint_root

__all__ = ["encode", "resolve"]


def codes_with_decoys(
    df: DataFrame, id_col: str, columns: Sequence[str] | None = None, noise: int = 0, seed: str | None = None
) -> DataFrame:
    """An encoded table before hashing: clear ids, phonetic codes, decoys appended.

    Steps: drop an unnamed leading ``_c0``; keep the id and ``columns`` (all
    when None); cast to text; drop rows with any null; size the decoys from
    the clean row count (``floor(rows * noise / 100)``; the only action, and
    skipped at noise 0). Give each owner its own seed, or their decoys will
    link to each other.
    """
    noise = check_noise(noise)
    if id_col not in df.columns:
        raise ValueError(f"unknown id column {id_col!r}; table has {df.columns}")
    seed = seed if seed is not None else new_seed()
    table = df.drop("_c0") if "_c0" in df.columns and id_col != "_c0" else df
    table = drop_incomplete(cast_to_string(select_attributes(table, id_col, columns)))
    attrs = [c for c in table.columns if c != id_col]
    coded = phonetic_columns(table, attrs)
    if noise:
        n = decoy_count(table.count(), noise)
        coded = inject_decoys(coded, decoy_table(df.sparkSession, n, id_col, attrs, seed).select(*table.columns))
    return coded


def encode(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str] | None = None,
    noise: int = 0,
    seed: str | None = None,
    sort_column: str | None = None,
    sort: bool = True,
) -> DataFrame:
    """Raw register to encoded table: clear ids, attribute digests, decoys mixed in.

    Takes the steps of ``codes_with_decoys``, sorts on one column chosen from
    the seed (or ``sort_column``) and hashes the codes. Hashing comes last, as
    digests would make the sort move many times as much; the order is that of
    the digests all the same.
    """
    seed = seed if seed is not None else new_seed()
    coded = codes_with_decoys(df, id_col, columns, noise, seed)
    attrs = [c for c in coded.columns if c != id_col]
    if sort:
        # The sort first samples its input; without the checkpoint it would encode everything twice.
        checkpoint_root(df.sparkSession)
        chosen = sort_column or choose_sort_column(coded.columns, seed)
        coded = sort_as_digests(coded.checkpoint(), [chosen, *(c for c in coded.columns if c != chosen)], attrs)
    return hash_codes(coded, attrs)
