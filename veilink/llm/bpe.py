"""Byte-pair encoding and decoding as column functions, with merges done in numpy.

The symbols of many distinct words lie in one flat array. Every round looks up all
neighbouring pairs by binary search in the sorted keys of the merge table, finds each
word's pair of lowest rank and merges it. Words without a pair left leave the array.

A round may merge all places of the pair in a word at once, unless the merged symbol
could take part in a merge of lower rank; then only the leftmost place is merged. So the
result is that of merging one pair at a time.

Texts are cut at white space, which no token of such a file contains, and each distinct
chunk is encoded once per task.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veilink.llm.batches import ChunkCodes, by_blocks, gather_runs, white_space_chunks

# Characters on which Unicode versions agree; others are normalised by the tokenizer's own rules.
_SETTLED = regex.compile(r"[\u0001-ɏͰ-ԯḀ-⁯₠-₿぀-ヿ一-龥가-힣]*")
_NONE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def symbol_texts(parts: dict) -> pa.Array:
    """Text of every token id of a parsed tokenizer file."""
    texts = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array([texts.get(i, "") for i in range(max(texts) + 1)])


def join_symbols(symbols: pa.Array, ids: pa.Array) -> pa.Array:
    """Texts of lists of token ids, joined by one space."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, symbols.take(ids.flatten())), " ")


class WordBpe:
    """A tokenizer file with word-end symbols, lower-cased and free of white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        model, library = parts["model"], Tokenizer.from_file(path)
        self._normalise, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + r"|\n")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        symbols = byte_symbols()
        self._bytes = {c: b for b, c in enumerate(symbols)}
        self._inner = np.array([vocabulary[c] for c in symbols], np.int64)
        self._last = np.array([vocabulary[c + end] for c in symbols], np.int64)
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._symbols = symbol_texts(parts)
        self._size = len(self._symbols)

        left, right = (np.array([vocabulary[m[k]] for m in model["merges"]], np.int64) for k in (0, 1))
        merged = np.array([vocabulary["".join(m)] for m in model["merges"]], np.int64)
        keys = left * self._size + right
        self._order = np.argsort(keys)
        self._keys, self._merged = keys[self._order], merged
        first_use = np.full(self._size, len(merged))
        np.minimum.at(first_use, left, np.arange(len(merged)))
        np.minimum.at(first_use, right, np.arange(len(merged)))
        self._at_once = first_use[merged] > np.arange(len(merged))
        self._forget()
        self._codes = ChunkCodes(self._learn, self._forget)

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place, or ``_NONE``."""
        ranks = np.full(len(symbols), _NONE)
        keys = symbols[:-1] * self._size + symbols[1:]
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        found = (self._keys[at] == keys) & (word[:-1] == word[1:])
        ranks[:-1][found] = self._order[at[found]]
        return ranks

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words in one flat array, and the number of tokens of each word."""
        raw = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
        breaks = np.flatnonzero(raw == 10)
        lengths = np.diff(breaks, prepend=-1) - 1
        raw = np.delete(raw, breaks)
        symbols, word = self._inner[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[raw[ends]]
        done_words, done_symbols = [], []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(ranks, starts)
            finished = np.repeat(lowest == _NONE, sizes)
            done_words.append(word[finished])
            done_symbols.append(symbols[finished])
            places = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & ~finished)
            owner = word[places]
            leftmost = np.diff(owner, prepend=-1) != 0
            # In a run like "aaaa" every second place starts a merge.
            new_run = np.diff(places, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run | leftmost, np.arange(len(places)), 0))
            every_second = (np.arange(len(places)) - run_start) % 2 == 0
            places = places[leftmost | (self._at_once[ranks[places]] & every_second)]
            symbols[places] = self._merged[ranks[places]]
            keep = ~finished
            keep[places + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner = np.concatenate(done_words)
        return np.concatenate(done_symbols)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _split_settled(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all chunks, and the number of words of each chunk."""
        joined = unicodedata.normalize("NFC", "\n".join([*chunks, ""]))
        found = self._words.findall(joined.replace("Σ", "σ").lower())
        breaks = np.flatnonzero(np.fromiter((w == "\n" for w in found), bool, len(found)))
        return [w for w in found if w != "\n"], np.diff(breaks, prepend=-1) - 1

    def _split_others(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The same by the tokenizer's own Unicode tables."""
        words = [[w for w, _ in self._split(self._normalise(c))] for c in chunks]
        plain = [bytes(self._bytes[c] for c in w).decode() for ws in words for w in ws]
        return plain, np.array([len(ws) for ws in words], np.int64)

    def _forget(self) -> None:
        self._ids, self._starts, self._lengths = (np.zeros(0, np.int64) for _ in range(3))

    def _learn(self, chunks: list[str]) -> None:
        if _SETTLED.fullmatch("".join(chunks)):
            kinds = np.zeros(len(chunks), np.int64)
        else:
            kinds = np.array([0 if _SETTLED.fullmatch(c) else 1 for c in chunks])
        kinds[[i for i, c in enumerate(chunks) if c in self._special]] = 2
        starts, lengths = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
        for kind in np.unique(kinds):
            places = np.flatnonzero(kinds == kind)
            group = [chunks[i] for i in places]
            if kind == 2:
                ids, sizes = np.array([self._special[c] for c in group]), np.ones(len(group), np.int64)
            else:
                words, counts = (self._split_others if kind else self._split_settled)(group)
                ids, tokens = self.merge_words(words)
                sizes = np.bincount(np.repeat(np.arange(len(group)), counts), tokens, len(group)).astype(np.int64)
            starts[places] = len(self._ids) + np.cumsum(sizes) - sizes
            lengths[places] = sizes
            self._ids = np.append(self._ids, ids)
        self._starts, self._lengths = np.append(self._starts, starts), np.append(self._lengths, lengths)

    def _chunks(self, text: str) -> list[str]:
        if "<|" not in text:
            return white_space_chunks(text)
        pieces = self._special_split.split(text)
        return [c for p in pieces for c in ([p] if p in self._special else white_space_chunks(p))]

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of every text, as a column of int lists."""
        codes, text_starts = self._codes.encode([self._chunks(t) for t in texts])
        lengths = self._lengths[codes]
        ids = self._ids[gather_runs(self._starts[codes], lengths)]
        offsets = np.append(0, np.cumsum(lengths))[text_starts]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of token ids: the symbols joined by one space, as the file has no decoder."""
        return join_symbols(self._symbols, ids)


@lru_cache(maxsize=2)
def _loaded(path: str) -> WordBpe:
    return WordBpe(path)


@lru_cache(maxsize=2)
def _loaded_symbols(path: str) -> pa.Array:
    """What decoding needs; its workers hold no merge tables."""
    with open(path, encoding="utf-8") as f:
        return symbol_texts(json.load(f))


def bpe_encode(text: Column, path: str) -> Column:
    """Token ids of ``text`` under the tokenizer file ``path``; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _loaded(path)
        for batch in batches:
            yield by_blocks(batch, tokenizer.encode)

    return encode(text)


def bpe_decode(ids: Column, path: str) -> Column:
    """Text of token ids under the tokenizer file ``path``; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = _loaded_symbols(path)
        for batch in batches:
            yield join_symbols(symbols, batch)

    return decode(ids)
