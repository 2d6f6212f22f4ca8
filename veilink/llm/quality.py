"""Quality of documents from good and bad lines, labelled by a linear-chain conditional random field.

Every line has features of its own and of the lines before and after it: length, length of
words, share of repeated words, of signs, capitals and digits. The chain adds how
likely a good line follows a good one. The forward-backward algorithm gives each line's
probability of being good. Their mean, weighted by the lengths of the lines, is turned into the
document's quality by a logistic curve fitted to the same labels.

The model is fitted on a bounded number of labelled documents, all of whose lines carry
the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.llm.batches import by_blocks

TRAINING_DOCS = 4_000
TRAINING_STEPS = 150
# Longer documents are cut into sequences of this many lines for fitting only.
TRAINING_LINES = 64
_SIGN, _CAPITAL, _DIGIT = 1, 2, 3
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[0x21:0x7F] = _SIGN
_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_CLASSES[ord("a") : ord("z") + 1] = 0
_CLASSES[ord("0") : ord("9") + 1] = _DIGIT


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours, lines per text, and bytes per line."""
    lines, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.split("\n")
        counts[i] = len(own)
        lines.extend(own)
    raw = np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(raw == 10)
    sizes = np.diff(ends, prepend=-1) - 1
    classes = _CLASSES[raw]
    shares = [np.add.reduceat(classes == c, ends - sizes, dtype=np.int64) / np.maximum(sizes, 1) for c in (1, 2, 3)]
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines)) / np.maximum(n_words, 1)
    own = np.column_stack(
        [np.log1p(sizes), np.minimum(sizes / np.maximum(n_words, 1), 40), distinct, *shares, n_words < 3]
    )
    # The first and last line of a text have no neighbour on one side.
    firsts = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[firsts] = 0
    after[firsts + counts - 1] = 0
    return np.hstack([own, before, after]), counts, sizes


def forward_backward(evidence: np.ndarray, counts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of "good" from the lines up to each line, and from the lines after it.

    ``evidence`` holds each line's own log odds, ``counts`` the lines of each sequence and ``links[i, j]``
    the weight of label ``j`` after label ``i``. All sequences advance together, line by line.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    for t in range(1, longest):
        at = starts[: active[t]] + t
        last = forward[at - 1]
        forward[at] += np.logaddexp(last + links[1, 1], links[0, 1]) - np.logaddexp(last + links[1, 0], links[0, 0])
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        rest = evidence[at] + backward[at]
        backward[at - 1] = np.logaddexp(rest + links[1, 1], links[1, 0]) - np.logaddexp(rest + links[0, 1], links[0, 0])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class LineField:
    """A fitted field: scaling of features, their weights (the last is a constant) and link weights."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    curve: tuple[float, float] = (0.0, 1.0)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([(features - self.centre) / self.scale, np.ones(len(features))])

    def score(self, texts: list[str]) -> pa.Array:
        """Quality of each text and whether each of its lines is good."""
        features, counts, sizes = line_features(texts) if texts else (np.zeros((0, len(self.centre))), *[np.zeros(0, np.int64)] * 2)
        good = _sigmoid(sum(forward_backward(self.scaled(features) @ self.weights, counts, self.links)))
        scores = _sigmoid(self.curve[0] + self.curve[1] * self.mean_odds(good, counts, sizes))
        lines = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(good >= 0.5))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), lines], ["score", "good_lines"])

    @staticmethod
    def mean_odds(good: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log odds of the mean probability of each text's lines, weighted by length."""
        of_text, weight = np.repeat(np.arange(len(counts)), counts), sizes + 1.0
        mean = np.bincount(of_text, good * weight, len(counts)) / np.bincount(of_text, weight, len(counts))
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))


def _fit_curve(odds: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic curve through ``odds`` by Newton's method, with a small penalty."""
    x, curve = np.column_stack([np.ones(len(odds)), odds]), np.array([0.0, 1.0])
    for _ in range(25):
        p = _sigmoid(x @ curve)
        slope = x.T @ (label - p) - 0.1 * (curve - [0.0, 1.0])
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-1, 1)
    return float(curve[0]), float(curve[1])


def fit_lines(texts: list[str], labels: list[int], steps: int = TRAINING_STEPS) -> LineField:
    """Maximum-likelihood field for texts whose lines all have the text's label, with a small penalty."""
    features, lines, sizes = line_features(texts)
    label = np.repeat(np.array(labels, np.float64), lines)
    pieces = [min(TRAINING_LINES, n - at) for n in lines for at in range(0, n, TRAINING_LINES)]
    counts = np.array(pieces, np.int64)
    field = LineField(features.mean(0), features.std(0) + 1e-6, np.zeros(features.shape[1] + 1), np.zeros((2, 2)))
    x = field.scaled(features)
    later = np.ones(len(x), bool)
    later[np.cumsum(counts) - counts] = False
    later = np.flatnonzero(later)
    same = np.array([[np.sum((label[later - 1] == i) & (label[later] == j)) for j in (0, 1)] for i in (0, 1)])
    momentum, square = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)
    for step in range(1, steps + 1):
        evidence = x @ field.weights
        forward, backward = forward_backward(evidence, counts, field.links)
        before, rest = forward[later - 1], (evidence + backward)[later]
        joint = np.stack([field.links[i, j] + i * before + j * rest for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        expected = (joint / joint.sum(0)).sum(1).reshape(2, 2)
        gradient = np.append(x.T @ (label - _sigmoid(forward + backward)), same - expected) / len(x)
        gradient -= 1e-3 * np.append(field.weights, field.links)
        momentum = 0.9 * momentum + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        change = 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + change[:-4]
        field.links = field.links + change[-4:].reshape(2, 2)
    good = _sigmoid(sum(forward_backward(x @ field.weights, lines, field.links)))
    field.curve = _fit_curve(field.mean_odds(good, lines, sizes), np.array(labels, np.float64))
    return field


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_docs: int = TRAINING_DOCS,
) -> LineField:
    """Fit a field on at most ``max_docs`` labelled documents, chosen by a hash of their ids.

    ``label`` is 1 for good and 0 for bad. Null labels and texts are left out. If no document
    remains, every score is 0.5.
    """
    named = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    chosen = named.orderBy(F.xxhash64("doc_id"), "label").limit(max_docs)
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna()
    rows = found.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "label", "text").limit(max_docs).collect()
    if not rows:
        size = line_features([""])[0].shape[1]
        return LineField(np.zeros(size), np.ones(size), np.zeros(size + 1), np.zeros((2, 2)))
    return fit_lines([r["text"] for r in rows], [r["label"] for r in rows])


def text_quality(text: Column, field: LineField) -> Column:
    """Struct of ``score`` (0 to 1, higher is better) and ``good_lines``, one boolean per line.

    A null text counts as empty, which is one line of length 0.
    """

    @F.arrow_udf("struct<score:double,good_lines:array<boolean>>")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield by_blocks(batch, field.score)

    return quality.asNondeterministic()(text)
