"""Find benchmark passages in documents by the q-gram lemma and banded alignment.

Texts are compared by their letters and digits alone, in UTF-8, without regard to case or to how
accented letters are composed.
If a passage of ``m`` bytes occurs in a document with at most ``e`` edits, the two share at least
``m + 1 - q * (e + 1)`` q-grams whose places differ by nearly the same offset. So the shared
q-grams are counted in bands of offsets (diagonals); two neighbouring bands together are
wide enough to hold every shift that ``e`` edits allow. Where they reach the bound, the passage is aligned with
that part of the document, within the band, and reported if it needs at most ``e`` edits.

A benchmark is a small fixed set. It is read in parts of bounded size, each of which goes to the
executors as one index, and every document is compared with every part.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDIT_RATE = 0.1
# Length of the q-grams by the bytes of a passage: a short one shares too few long q-grams once it is edited.
LONG_PASSAGE, LONG_GRAM, SHORT_GRAM = 51, 8, 5
# Shorter passages are everyday phrases; finding one proves little. Callers can go down to SHORT_GRAM.
LEAST_BYTES = 20
PART_BYTES = 4_000_000
BLOCK_BYTES = 1 << 20
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _first, _last in (("0", "9"), ("a", "z")):
    _LETTERS[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)


def folded(text: str) -> bytes:
    """UTF-8 of a text in which letters that differ only in case or composition are the same."""
    text = normalize("NFKC", normalize("NFKC", text).casefold())
    if not text.isascii():
        # Typographic quotes and dashes are no letters, just as their plain forms.
        signs = {ord(c): None for c in set(text) if c > "\x7f" and category(c)[0] not in "LMN"}
        text = text.translate(signs) if signs else text
    return text.encode("utf-8", "replace")


def letters_of(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits of folded UTF-8 bytes, and which bytes they come from."""
    mapped = _LETTERS[raw]
    kept = mapped != 0
    return mapped[kept], kept


def grams_of(letters: np.ndarray, gram: int) -> np.ndarray:
    """The q-gram of ``gram`` (at most 8) bytes that starts at each place, as one number."""
    if len(letters) < gram:
        return np.zeros(0, "<u8")
    if gram == 8:
        return np.ndarray((len(letters) - 7,), "<u8", np.ascontiguousarray(letters), strides=(1,))
    padded = np.append(letters, np.zeros(8 - gram, np.uint8))
    return np.ndarray((len(letters) - gram + 1,), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * gram) - 1)


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - bits)


class PassageIndex:
    """Places of all q-grams of the passages of ``least`` to ``most`` bytes among some (id, text) pairs."""

    def __init__(self, passages: list[tuple[int | None, str]], gram: int = LONG_GRAM, least: int = LONG_PASSAGE, most: float = inf):
        items = [(i, letters_of(np.frombuffer(folded(t), np.uint8))[0]) for i, t in passages]
        items = [(i, letters) for i, letters in items if least <= len(letters) <= most]
        self.gram = gram
        self.ids = [i for i, _ in items]
        self.letters = [letters for _, letters in items]
        sizes = np.array([len(letters) for letters in self.letters], np.int64)
        self.edits = (sizes * EDIT_RATE).astype(np.int64)
        self.shared = np.maximum(sizes + 1 - gram * (self.edits + 1), 1)
        self.shifts = np.ceil(np.log2(self.edits + 1)).astype(np.int64)
        grams = np.concatenate([grams_of(x, gram) for x in self.letters] or [np.zeros(0, "<u8")])
        item = np.repeat(np.arange(len(sizes)), sizes - gram + 1)
        place = np.concatenate([np.arange(n - gram + 1) for n in sizes] or [np.zeros(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.starts, self.counts = np.unique(grams[order], return_index=True, return_counts=True)
        self.item, self.place = item[order], place[order]
        self.present = np.zeros(1 << _TABLE_BITS, bool)
        self.present[_slots(self.grams, _TABLE_BITS)] = True

    def _candidates(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and bands of offsets that share enough q-grams with ``letters``."""
        grams = grams_of(letters, self.gram)
        at = np.flatnonzero(self.present[_slots(grams, _TABLE_BITS)])
        entry = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[entry] == grams[at]
        at, entry = at[same], entry[same]
        counts = self.counts[entry]
        first = np.cumsum(counts) - counts
        posting = np.arange(int(counts.sum())) + np.repeat(self.starts[entry] - first, counts)
        item = self.item[posting]
        # Offsets start at the longest passage, so none is negative.
        band = (np.repeat(at, counts) - self.place[posting] + (1 << 24)) >> self.shifts[item]
        keys = (item << 40) | band
        # Counts by hash are never too low, and leave few keys for exact counting.
        slots = _slots(keys.view("<u8"), 20).view(np.int64)
        next_slots = _slots((keys + 1).view("<u8"), 20).view(np.int64)
        last_slots = _slots((keys - 1).view("<u8"), 20).view(np.int64)
        rough = np.bincount(slots, minlength=1 << 20)
        hopeful = rough[slots] + np.maximum(rough[next_slots], rough[last_slots]) >= self.shared[item]
        keys, exact = np.unique(keys[hopeful], return_counts=True)
        if not len(keys):
            return keys, keys
        following = np.append(np.where(np.diff(keys) == 1, exact[1:], 0), 0)
        keys = keys[exact + following >= self.shared[keys >> 40]]
        return keys >> 40, keys & ((1 << 40) - 1)

    def _edits(self, letters: np.ndarray, low: int, high: int, item: int, offset: int) -> int:
        """Fewest edits that turn a passage into some part of ``letters[low:high]`` near ``offset``."""
        passage, edits = self.letters[item], int(self.edits[item])
        width = (2 << int(self.shifts[item])) + 2 * edits
        first = offset - edits
        window = np.zeros(len(passage) + width, np.uint8)
        a, b = max(low, first), min(high, first + len(window))
        if a >= b:
            return edits + 1
        window[a - first : b - first] = letters[a:b]
        if passage.tobytes() in window.tobytes():
            return 0
        steps, row = np.arange(width), np.zeros(width, np.int64)
        for i, letter in enumerate(passage):
            skipped = np.append(row[1:], edits + 1) + 1
            row = np.minimum(row + (window[i : i + width] != letter), skipped)
            row = np.minimum.accumulate(row - steps) + steps
            if row.min() > edits:
                break
        return int(row.min())

    def find(self, raw: np.ndarray, offsets: np.ndarray) -> list[dict[int, int]]:
        """Passages in each text, with their edits; folded text ``k`` is ``raw[offsets[k]:offsets[k + 1]]``."""
        found = [{} for _ in range(len(offsets) - 1)]
        letters, kept = letters_of(raw)
        if len(letters) < self.gram or not len(self.grams):
            return found
        bounds = np.append(0, np.cumsum(kept, dtype=np.int64))[offsets]
        for item, band in zip(*map(np.ndarray.tolist, self._candidates(letters))):
            shift, edits = int(self.shifts[item]), int(self.edits[item])
            offset = (band << shift) - (1 << 24)
            # The band may touch several texts when they are short.
            first = max(0, int(np.searchsorted(bounds, offset - edits, side="right")) - 1)
            last = offset + (2 << shift) + len(self.letters[item]) + edits
            for text in range(first, len(found)):
                if bounds[text] >= last:
                    break
                needed = self._edits(letters, int(bounds[text]), int(bounds[text + 1]), item, offset)
                if needed <= edits:
                    found[text][item] = min(needed, found[text].get(item, needed))
        return found

    def search(self, batch: pa.Array) -> pa.Array:
        """Passages found in every text of an Arrow column."""
        batch = batch.cast(pa.large_string())
        offsets = np.frombuffer(batch.buffers()[1], np.int64)[batch.offset : batch.offset + len(batch) + 1]
        data = memoryview(batch.buffers()[2] or b"")
        rows, start = [], 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            texts = [folded(str(data[a:b], "utf-8", "replace")) for a, b in zip(offsets[start:end], offsets[start + 1 : end + 1])]
            bounds = np.cumsum([0, *map(len, texts)])
            for text in self.find(np.frombuffer(b"".join(texts), np.uint8), bounds):
                rows.append([{"item_id": self.ids[k], "edits": text[k]} for k in sorted(text)])
            start = end
        return pa.array(rows, _FOUND)


def passage_indexes(
    benchmark: DataFrame, item_id: str = "item_id", text: str = "text", least_bytes: int = LEAST_BYTES
) -> list[PassageIndex]:
    """Indexes of all passages of at least ``least_bytes`` letters, in parts of about ``PART_BYTES`` bytes.

    Short and long passages have indexes of their own.
    """
    if least_bytes < SHORT_GRAM:
        raise ValueError(f"passages under {SHORT_GRAM} letters cannot be searched")
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).dropna(subset=["text"])
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(total // PART_BYTES) + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    indexes = []
    for k in range(parts):
        passages = [tuple(r) for r in items.where(part == k).collect()]
        indexes += [PassageIndex(passages), PassageIndex(passages, SHORT_GRAM, least_bytes, LONG_PASSAGE - 1)]
    return [index for index in indexes if index.ids]


def benchmark_passages(text: Column, indexes: list[PassageIndex]) -> Column:
    """Array of (``item_id``, ``edits``) for the benchmark passages that ``text`` contains.

    Null and empty texts contain none.
    """

    def searching(index: PassageIndex) -> Column:
        @F.arrow_udf("array<struct<item_id:bigint,edits:int>>")
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield index.search(batch)

        return search.asNondeterministic()(text)

    return F.concat(F.array().cast("array<struct<item_id:bigint,edits:int>>"), *map(searching, indexes))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", least_bytes: int = LEAST_BYTES
) -> DataFrame:
    """One row (``doc_id``, ``item_id``, ``edits``) for each benchmark passage that a document contains.

    Clean documents have no row. Repeated rows of either table are reported each. Passages with a null
    text or fewer than ``least_bytes`` letters (in UTF-8) are not searched.
    """
    found = benchmark_passages(F.col(text), passage_indexes(benchmark, least_bytes=least_bytes))
    return docs.select(F.col(doc_id).alias("doc_id"), found.alias("found")).select("doc_id", F.inline("found"))
