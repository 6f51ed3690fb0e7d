"""Quality rules: fixed limits on a text's make-up, then a calibrated classifier.

Counts and probabilities are computed in numpy over whole Arrow batches. The
classifier is a logistic regression on hashed word and character n-grams whose
scores are calibrated on labelled documents it was not fitted on.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.hashed_logistic import (HashedLogistic, NGrams, fit, labelled_sample, logistic)
from spokewise.llm.sampling import fit_in_one_task
from spokewise.llm.text_hashing import SPACE, SpanHasher, mix, repeats, span_sums, text_blocks, word_spans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
KEEP_FROM = 0.3
NGRAMS = NGrams(words=2, chars=(4,), bits=18)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits ``labels`` best.

    Target values stay a little off 0 and 1, so separable margins keep a finite
    slope; a slope is never negative.
    """
    ones = labels.sum()
    target = np.where(labels > 0.5, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    design = np.stack([margins, np.ones_like(margins)], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(design @ found)
        curve = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (p - target) + 1e-6 * found)
        found = found - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def fit_calibrated(texts: pa.Array, labels: np.ndarray, ngrams: NGrams = NGRAMS) -> HashedLogistic:
    """Fit on four fifths of the rows and calibrate on the others."""
    aside = np.arange(len(labels)) % 5 == 4
    model = fit(texts.filter(pa.array(~aside)), labels[~aside], ngrams)
    if aside.sum() < 20 or labels[aside].min() == labels[aside].max():
        return model
    margins = np.concatenate([model.margins(data, offsets)
                              for _, data, offsets in text_blocks(texts.filter(pa.array(aside)))])
    slope, offset = calibrate(margins, labels[aside])
    return dataclasses.replace(model, slope=slope, offset=offset)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 10_000) -> HashedLogistic:
    """Fit and calibrate on at most ``max_rows`` labelled documents (``doc_id``, ``text``)."""
    sample = labelled_sample(docs, labels, label, max_rows)
    return fit_in_one_task(sample, lambda rows: fit_calibrated(rows["text"].combine_chunks(), rows["label"].to_numpy()))


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text of a block.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line of the text;
    ``n_repeat_words``, words inside three-word runs that the text repeats.
    """
    starts, ends, bounds = word_spans(data, offsets)
    hasher = SpanHasher(data)
    solid = ~SPACE[data]
    row_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))

    word = hasher.spans(starts, ends)
    covered = np.zeros(len(word), bool)
    if len(word) > 2:
        inside = np.flatnonzero(row_of_word[2:] == row_of_word[:-2])
        run = mix(mix(word[:-2] * np.uint64(3) + word[1:-1]) * np.uint64(5) + word[2:])
        run = run[inside] + mix(row_of_word[inside].astype(np.uint64) + np.uint64(1))
        again = inside[repeats(run)]
        for k in range(3):
            covered[again + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    row_of_line = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
    line_ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = span_sums(solid, line_starts, line_ends) > 0
    row_of_line = row_of_line[filled]
    line = hasher.spans(line_starts[filled], line_ends[filled])
    line = mix(line + np.uint64(7)) + mix(row_of_line.astype(np.uint64) + np.uint64(1))
    distinct = np.bincount(row_of_line[np.unique(line, return_index=True)[1]], minlength=len(offsets) - 1)

    return {
        "n_words": np.diff(bounds),
        "word_chars": span_sums(solid & ((data & 0xC0) != 0x80), offsets[:-1], offsets[1:]),
        "n_symbols": span_sums(_SYMBOL[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(row_of_line, minlength=len(offsets) - 1) - distinct,
        "n_repeat_words": span_sums(covered, bounds[:-1], bounds[1:]),
    }


def judge(text: Column | str, model: HashedLogistic, keep_from: float = KEEP_FROM) -> Column:
    """Counts, ``base_failed``, ``probability`` of good quality, and ``kept``.

    A text fails the fixed limits with under ``MIN_WORDS`` words, or when over
    ``MAX_REPEAT_PERCENT`` percent of them lie in repeated runs. Others are kept
    from a probability of ``keep_from``. Null counts as the empty text: it fails.
    """
    kind = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, base_failed boolean, probability double, kept boolean")

    @F.arrow_udf(kind)
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for _, data, offsets in text_blocks(texts):
                found = measures(data, offsets)
                words, again = found["n_words"], found["n_repeat_words"]
                found["base_failed"] = (words < MIN_WORDS) | (100 * again > MAX_REPEAT_PERCENT * words)
                found["probability"] = model.probabilities(data, offsets)
                found["kept"] = ~found["base_failed"] & (found["probability"] >= keep_from)
                parts.append(pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in found.items()}))
            yield (pa.Table.from_batches(parts).to_struct_array().combine_chunks() if parts
                   else texts.slice(0, 0).cast(pa.string()))

    return judged(text)
