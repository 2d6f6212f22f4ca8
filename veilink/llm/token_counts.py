"""Exact token counts of texts of any length, without encoding a huge text in one piece.

A text longer than ``chunk_chars`` is encoded in chunks that overlap. Two neighbouring
chunks are spliced where both start a new word of the pre-tokenizer. Such a place is a
stable boundary: the pre-tokenizer reads from left to right and looks back at nothing, and
merges never cross a word, so what follows the boundary is encoded as in the whole text.
The left chunk proves the boundary, except for its last word and the length of the longest
special token, which more text could still change. If the overlap holds no common
boundary (one endless word, say), the left chunk is widened and the search repeated.

Other texts are one chunk. A single space between two other characters is such a boundary
as well, so their pieces between spaces are counted one by one, each distinct piece once per task.

This holds for byte-level BPE files whose splitting has no look-behind, which
``TokenCounter`` checks when it loads a file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilink.llm.batches import ChunkCodes, by_blocks

CHUNK_CHARS = 100_000
OVERLAP_CHARS = 1_000
# A space that may belong to a longer run of white space.
_UNCLEAR_SPACE = re.compile(r"^ | $| \s|\s ")


class TokenCounter:
    """Counts tokens as the tokenizers library does, special strings in a text included."""

    def __init__(self, path: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        splitter = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._margin = max((len(t["content"]) for t in parts["added_tokens"]), default=0)
        self._chunk, self._overlap = chunk_chars, overlap_chars
        self._forget()
        self._pieces = ChunkCodes(self._learn, self._forget)

    def _forget(self) -> None:
        self._piece_tokens = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        self._piece_tokens = np.append(self._piece_tokens, self._count_whole([" " + p for p in pieces]))

    def _count_whole(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _count_by_piece(self, texts: list[str]) -> np.ndarray:
        pieces = [t.split(" ") for t in texts]
        first = self._count_whole([p[0] for p in pieces])
        codes, starts = self._pieces.encode([p[1:] for p in pieces])
        return np.diff(np.append(0, np.cumsum(self._piece_tokens[codes]))[starts]) + first

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of every text."""
        counts = np.zeros(len(texts), np.int64)
        ways = {self._count_by_piece: [], self._count_whole: [], self._count_long: []}
        for i, text in enumerate(texts):
            if len(text) > self._chunk:
                ways[self._count_long].append(i)
            else:
                ways[self._count_whole if _UNCLEAR_SPACE.search(text) else self._count_by_piece].append(i)
        for way, rows in ways.items():
            if rows:
                counts[rows] = way([texts[i] for i in rows])
        return counts

    def _words(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where the words of ``text[start:end]`` start, their first tokens, and the number of tokens."""
        encoding = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        words = np.array(encoding.word_ids, np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-1))
        offsets = np.array(encoding.offsets, np.int64)
        return offsets[first, 0] + start, first, len(words)

    def _count_long(self, texts: list[str]) -> list[int]:
        return [self._count_spliced(t) for t in texts]

    def _count_spliced(self, text: str) -> int:
        total = done = start = 0
        overlap, end = self._overlap, min(len(text), self._chunk)
        places, tokens, n = self._words(text, start, end)
        while end < len(text):
            next_start = max(start, end - overlap)
            next_end = min(len(text), next_start + self._chunk + overlap)
            following = self._words(text, next_start, next_end)
            stable = places[:-1][places[:-1] <= end - self._margin]
            common = np.intersect1d(stable[stable > done], following[0])
            if not len(common):
                overlap *= 2
                end = min(len(text), end + overlap)
                places, tokens, n = self._words(text, start, end)
                continue
            splice = common[-1]
            total += int(tokens[np.searchsorted(places, splice)] - tokens[np.searchsorted(places, done)])
            done, start, end, overlap = splice, next_start, next_end, self._overlap
            places, tokens, n = following
        return total + n - int(tokens[np.searchsorted(places, done)])


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Tokens of ``text`` under the tokenizer file ``path``, which every executor can open.

    A null or empty text has none.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(path)
        for batch in batches:
            yield by_blocks(batch, lambda texts: pa.array(counter.count(texts), pa.int64()))

    return count(text)
