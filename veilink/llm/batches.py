"""Small helpers for column functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex

BLOCK_CHARS = 1_000_000
KNOWN_CHUNKS = 250_000
_INFORMATION_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
_NOT_WHITE = regex.compile(r"\P{White_Space}+")


def text_blocks(texts: Sequence[str], max_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``(start, end)`` of about ``max_chars`` characters, whole texts each.

    Work tables of a batch then stay small however many long texts it holds.
    """
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= max_chars:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def by_blocks(batch: pa.Array, work: Callable[[list[str]], pa.Array]) -> pa.Array:
    """Apply ``work`` to a text column block by block; a null text counts as empty."""
    texts = [t or "" for t in batch.to_pylist()]
    parts = [work(texts[a:b]) for a, b in text_blocks(texts)] or [work([])]
    return pa.concat_arrays(parts)


def white_space_chunks(text: str) -> list[str]:
    """The runs of characters between Unicode white space.

    ``str.split`` also splits at U+001C to U+001F, which are not white space in Unicode.
    """
    if any(c in text for c in _INFORMATION_SEPARATORS):
        return _NOT_WHITE.findall(text)
    return text.split()


class ChunkCodes:
    """Numbers the distinct chunks of a stream of texts, so that each is analysed once.

    ``learn`` is called with the list of new chunks, in the order of their numbers. When
    more than ``limit`` chunks are known, ``forget`` is called and numbering starts again,
    which bounds memory and changes no result.
    """

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None], limit: int = KNOWN_CHUNKS):
        self._learn, self._forget, self._limit = learn, forget, limit
        self._codes: dict[str, int] = {}

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Chunk numbers of all texts in one flat array, and where each text starts in it."""
        if len(self._codes) > self._limit:
            self._codes.clear()
            self._forget()
        chunks = [c for text in texts for c in text]
        new = [c for c in dict.fromkeys(chunks) if c not in self._codes]
        if new:
            self._codes.update(zip(new, range(len(self._codes), len(self._codes) + len(new))))
            self._learn(new)
        starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=starts[1:])
        return np.fromiter(map(self._codes.__getitem__, chunks), np.int64, len(chunks)), starts


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every run ``i``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
