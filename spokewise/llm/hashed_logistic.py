"""Logistic regression on hashed n-grams, fitted on a bounded labelled sample.

A text's features are the shares of its n-grams that fall in each of ``2**bits``
buckets, so a score is the mean of the weights its n-grams point to. Fitting
reads one document at a time and follows the regularised leader: each weight
has its own step size and stays zero until its evidence exceeds ``l1``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spokewise.llm.sampling import among_lowest
from spokewise.llm.text_hashing import SpanHasher, mix, span_sums, text_blocks, word_spans

# Buckets of all n-grams of a block of texts, and where each text's run lies.
Family = tuple[np.ndarray, np.ndarray, np.ndarray]
Features = Callable[[np.ndarray, np.ndarray], list[Family]]


@dataclass(frozen=True)
class NGrams:
    """Which n-grams to take: up to ``words`` words, and the given byte lengths."""
    words: int = 2
    chars: tuple[int, ...] = ()
    bits: int = 18

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> list[Family]:
        hasher = SpanHasher(data)
        shift = np.uint64(64 - self.bits)
        starts, ends, bounds = word_spans(data, offsets)
        single = hasher.spans(starts, ends)
        families, run = [], single
        for size in range(1, self.words + 1):
            if size > 1:
                run = mix(run[:-1] * np.uint64(31) + single[size - 1:]) if len(run) else run
            stops = np.maximum(bounds[:-1], bounds[1:] - (size - 1))
            families.append(((run >> shift).astype(np.int32), bounds[:-1], stops))
        for size in self.chars:
            grams = hasher.windows(size) * np.uint64(2 * size + 1)
            stops = np.maximum(offsets[:-1], offsets[1:] - (size - 1))
            starts_of = np.minimum(offsets[:-1], len(grams))
            families.append(((grams >> shift).astype(np.int32), starts_of,
                             np.maximum(starts_of, np.minimum(stops, len(grams)))))
        return families


@dataclass(frozen=True)
class HashedLogistic:
    """Fitted weights; ``slope`` and ``offset`` map raw scores to log-odds."""
    ngrams: NGrams
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.zeros(len(offsets) - 1)
        count = np.zeros(len(offsets) - 1)
        for buckets, starts, stops in self.ngrams(data, offsets):
            total += span_sums(self.weights[buckets], starts, stops)
            count += stops - starts
        return self.bias + total / np.maximum(count, 1)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.margins(data, offsets) + self.offset)


def logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


class FollowTheLeader:
    """Per-weight gradient sums of follow-the-regularised-leader learning."""

    def __init__(self, size: int, rate: float, l1: float, l2: float):
        self.sums, self.squares = np.zeros(size + 1), np.zeros(size + 1)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        step = (1.0 + np.sqrt(self.squares[at])) / self.rate + self.l2
        return -np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0.0) / step

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        gradient = (logistic(float(weights @ values)) - label) * values
        before = self.squares[at]
        after = before + gradient * gradient
        self.sums[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


def fit(texts: pa.Array, labels: np.ndarray, ngrams: NGrams, passes: int = 2, rate: float = 2.0,
        l1: float = 1e-4, l2: float = 1e-3, scale: float = 30.0) -> HashedLogistic:
    """Learn from ``labels`` (0 or 1), one text after the other, ``passes`` times.

    Shares of n-grams are multiplied by ``scale`` so that the steps suit them.
    Without both labels the model is a constant: the share of ones, or one half.
    """
    size = 1 << ngrams.bits
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1.0) / (len(labels) + 2.0)
        return HashedLogistic(ngrams, np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    leader = FollowTheLeader(size, rate, l1, l2)
    for _ in range(passes):
        for row, data, offsets in text_blocks(texts):
            families = ngrams(data, offsets)
            for i in range(len(offsets) - 1):
                buckets = np.concatenate([b[s[i]:e[i]] for b, s, e in families])
                at, counts = np.unique(buckets, return_counts=True)
                leader.learn(np.append(at, size), np.append(scale * counts / max(len(buckets), 1), 1.0),
                             float(labels[row + i]))
    weights = leader.weights()
    return HashedLogistic(ngrams, (scale * weights[:size]).astype(np.float32), float(weights[size]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents.

    The same documents are taken in every run: those whose ids hash lowest.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    picked = (known.where(among_lowest(order, max_rows, known.count()))
              .select("doc_id", F.col(label).cast("double").alias("label"), order.alias("place"))
              .orderBy("place", "label").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("place", "label", "text")
