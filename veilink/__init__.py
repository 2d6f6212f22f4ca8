"""veilink: privacy-preserving record linkage as Spark DataFrame jobs.

Two data owners each encode their person register (phonetic code, then
SHA-256, with decoy rows mixed in), a linking party pairs the encoded rows,
and each owner resolves the returned links back to its own rows. Every step
is a ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so Catalyst plans it and the work runs on the executors.

The encoding pseudonymises the data; it does not make it anonymous.
"""

from veilink.schema import ATTRIBUTES, DECOY_MARKER, ID_COLUMN
from veilink.functions.phonetic import phonetic_code, fold_accents

__all__ = [
    "ATTRIBUTES",
    "DECOY_MARKER",
    "ID_COLUMN",
    "phonetic_code",
    "fold_accents",
]
