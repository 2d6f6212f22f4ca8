"""Language of a text by known words first, and by ever shorter character n-grams for unseen words.

The model holds, for the most frequent words of each language, how much more often each
language uses them than the average (log frequencies, centred). A word the model knows adds that evidence. An
unseen word is read from left to right: the longest known n-gram at each place adds its
evidence at a discount, and reading goes on behind it. The language with most evidence wins.

The model is fitted on at most about ``docs_per_language`` documents of each language, whole texts
chosen by a hash of their ids, and keeps ``words_per_language`` words. So its size, and
what the driver collects and broadcasts, does not depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.llm.batches import ChunkCodes, by_blocks, white_space_chunks

DOCS_PER_LANGUAGE = 4_000
WORDS_PER_LANGUAGE = 20_000
LONGEST_GRAM = 5
GRAM_DISCOUNT = 0.3
SMOOTHING = 0.5
UNDETERMINED = "und"
WORD = r"\p{L}[\p{L}\p{M}]*"
_WORD_OR_BREAK = regex.compile(WORD + r"|\n")


@dataclass
class LanguageModel:
    """Evidence per language (columns, in order of ``languages``) for every known word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    word_evidence: np.ndarray
    grams: dict[str, int]
    gram_evidence: np.ndarray

    def evidence(self, word: str) -> np.ndarray:
        """Evidence of one lower-case word."""
        known = self.words.get(word)
        if known is not None:
            return self.word_evidence[known]
        marked, at = f"<{word}>", 0
        total = np.zeros(len(self.languages), np.float32)
        while at < len(marked):
            for size in range(min(LONGEST_GRAM, len(marked) - at), 0, -1):
                gram = self.grams.get(marked[at : at + size])
                if gram is not None:
                    total += self.gram_evidence[gram]
                    break
            at += size
        return total * GRAM_DISCOUNT


def _centred_logs(counts: np.ndarray) -> np.ndarray:
    if not counts.size:
        return counts.astype(np.float32)
    smoothed = counts + SMOOTHING
    logs = np.log(smoothed / smoothed.sum(0))
    return (logs - logs.mean(1, keepdims=True)).astype(np.float32)


def build_model(rows: list[tuple[str, str, int]]) -> LanguageModel:
    """Model from (language, word, count) rows."""
    languages = sorted({r[0] for r in rows})
    column = {name: i for i, name in enumerate(languages)}
    words = {w: i for i, w in enumerate(dict.fromkeys(r[1] for r in rows))}
    counts = np.zeros((len(words), len(languages)))
    for language, word, n in rows:
        counts[words[word], column[language]] += n
    grams, owners, places = {}, [], []
    for word, i in words.items():
        marked = f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            for at in range(len(marked) - size + 1):
                owners.append(i)
                places.append(grams.setdefault(marked[at : at + size], len(grams)))
    gram_counts = np.zeros((len(grams), len(languages)))
    np.add.at(gram_counts, np.array(places, np.int64), np.sqrt(counts)[np.array(owners, np.int64)])
    return LanguageModel(languages, words, _centred_logs(counts), grams, _centred_logs(gram_counts))


def fit_languages(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    words_per_language: int | None = WORDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the rows of ``df`` that have a language and a text.

    It learns from about ``docs_per_language`` rows of each language and keeps their most frequent words; with
    ``words_per_language=None`` it keeps them all. Without such rows the model knows no language, and every text is
    undetermined.
    """
    known = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(F.col(lang)).count().collect()}
    if not sizes:
        return build_model([])
    share = F.coalesce(*[F.when(F.col(lang) == k, F.lit(docs_per_language / n)) for k, n in sizes.items()])
    chosen = known.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < share * 1_000_000)
    words = F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word")
    counts = chosen.select(F.col(lang).alias("lang"), words).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("place", F.row_number().over(order))
    if words_per_language is not None:
        top = top.where(F.col("place") <= words_per_language)
    return build_model([tuple(r) for r in top.select("lang", "word", "n").orderBy("lang", "place").collect()])


class LanguageScorer:
    """Applies a model to batches of texts; every distinct chunk of text is analysed once."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._forget()
        self._chunks = ChunkCodes(self._learn, self._forget)

    def _forget(self) -> None:
        self._evidence = np.zeros((0, len(self._model.languages)), np.float32)
        self._has_word = np.zeros(0, bool)

    def _learn(self, chunks: list[str]) -> None:
        found = _WORD_OR_BREAK.findall("\n".join([*chunks, ""]).lower())
        evidence, has_word = np.zeros((len(chunks), len(self._model.languages)), np.float32), np.zeros(len(chunks), bool)
        chunk, look_up = 0, self._model.evidence
        for word in found:
            if word == "\n":
                chunk += 1
            else:
                evidence[chunk] += look_up(word)
                has_word[chunk] = True
        self._evidence = np.concatenate([self._evidence, evidence])
        self._has_word = np.append(self._has_word, has_word)

    def score(self, texts: list[str]) -> pa.Array:
        """Language and probability of every text."""
        codes, starts = self._chunks.encode([white_space_chunks(t) for t in texts])
        names, best = [], []
        for first, last in zip(starts, starts[1:]):
            own = codes[first:last]
            if not self._model.languages or not self._has_word[own].any():
                names.append(UNDETERMINED)
                best.append(0.0)
                continue
            total = self._evidence[own].sum(0, dtype=np.float64)
            top = int(total.argmax())
            names.append(self._model.languages[top])
            best.append(1.0 / np.exp(total - total[top]).sum())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for ``text``.

    A null text and one without letters are ``und`` with score 0. Ties go to the language that comes
    first by name.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageScorer(model)
        for batch in batches:
            yield by_blocks(batch, scorer.score)

    return detect.asNondeterministic()(text)
