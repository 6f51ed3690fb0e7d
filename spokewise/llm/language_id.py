"""Language identification with interpolated Kneser-Ney character models.

Each language has a three-character model. All models share sorted arrays of
n-gram hashes with one column of log-probabilities per language, so one binary
search per character serves every language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.llm.sampling import among_lowest, fit_in_one_task
from spokewise.llm.text_hashing import mix, span_sums, text_blocks

UNDETERMINED = "und"
UNSEEN = np.log(1e-6)  # of a character that no language has
SHARPNESS = 25.0  # how fast confidence grows with the gap in nats per character


def _code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each text starts among them."""
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return points.astype(np.uint64), starts[offsets]


def _ngrams(points: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each character, itself and the two- and three-character runs it ends.

    Spaces stand before the first character of a text.
    """
    grams, run, before = [points], points, points
    first = starts[:-1][starts[:-1] < starts[1:]]
    for size in (2, 3):
        before = np.concatenate([[np.uint64(32)], before[:-1]]) if len(points) else points
        before[first] = 32
        run = run | (before << np.uint64(21 * (size - 1)))
        grams.append(run)
    return grams


@dataclass(frozen=True)
class SortedTable:
    """Rows of values found by the hash of an n-gram."""
    hashes: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray) -> "SortedTable":
        hashes = mix(keys.copy())
        order = np.argsort(hashes)
        return SortedTable(hashes[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key, and whether the table has it."""
        if not len(self.hashes):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        hashes = mix(keys)
        rows = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return rows, self.hashes[rows] == hashes


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities of n-grams and, for their contexts, of falling back.

    ``limits`` is the cross-entropy up to which a text counts as its language.
    """
    languages: list[str]
    ngrams: list[SortedTable]
    contexts: list[SortedTable]
    limits: np.ndarray

    def log_probabilities(self, grams: list[np.ndarray], order: int = 2) -> np.ndarray:
        keys = grams[order]
        rows, known = self.ngrams[order].find(keys)
        found = (self.ngrams[order].values[rows] if len(self.ngrams[order].values)
                 else np.zeros((len(keys), len(self.languages)), np.float32))
        missing = np.flatnonzero(~known)
        if len(missing):
            if order == 0:
                found[missing] = UNSEEN
                return found
            lower = self.log_probabilities([g[missing] for g in grams[:order]], order - 1)
            rows, known = self.contexts[order].find(keys[missing] >> np.uint64(21))
            fallback = self.contexts[order].values[rows] if len(self.contexts[order].values) else 0.0
            found[missing] = lower + np.where(known[:, None], fallback, 0.0)
        return found

    def cross_entropies(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Nats per character of each text under each language."""
        points, starts = _code_points(data, offsets)
        found = self.log_probabilities(_ngrams(points, starts))
        sums = [span_sums(found[:, k], starts[:-1], starts[1:]) for k in range(len(self.languages))]
        return -np.stack(sums, axis=1) / np.maximum(np.diff(starts), 1)[:, None]


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(once / (once + 2 * twice)) if once and twice else 0.5


def kneser_ney(points: np.ndarray, starts: np.ndarray) -> tuple[list, list]:
    """Interpolated probabilities of one language, by order.

    The highest order uses counts; lower orders count the different characters
    before an n-gram. Each order gives up a discount per n-gram to the next.
    Returns ``(keys, probabilities)`` and ``(contexts, fallback weights)``.
    """
    keys, counts = np.unique(_ngrams(points, starts)[2], return_counts=True)
    levels = [(keys, counts)]
    for order in (1, 0):
        tails = levels[0][0] & np.uint64((1 << (21 * (order + 1))) - 1)
        levels.insert(0, np.unique(tails, return_counts=True))
    ngrams, contexts = [], []
    for order, (keys, counts) in enumerate(levels):
        discount = _discount(counts)
        context, at = np.unique(keys >> np.uint64(21) if order else keys * np.uint64(0), return_inverse=True)
        totals = np.bincount(at, counts)
        weights = discount * np.bincount(at) / totals
        if order:
            tails = keys & np.uint64((1 << (21 * order)) - 1)
            lower = ngrams[-1][1][np.searchsorted(ngrams[-1][0], tails)]
        else:
            lower = np.exp(UNSEEN)
        ngrams.append((keys, np.maximum(counts - discount, 0) / totals[at] + weights[at] * lower))
        contexts.append((context, weights))
    return ngrams, contexts


def fit(texts: pa.Array, languages: np.ndarray, accepted: float = 0.995) -> LanguageModels:
    """One model per language; a limit that ``accepted`` of its unseen texts meet.

    Every fifth text is kept aside to set the limits. Languages are in
    alphabetical order, which also decides ties.
    """
    names = sorted(set(languages.tolist()))
    aside = np.arange(len(languages)) % 5 == 4
    parts = []
    for name in names:
        chosen = texts.filter(pa.array((languages == name) & ~aside))
        chosen = chosen if len(chosen) else texts.filter(pa.array(languages == name))
        blocks = list(text_blocks(chosen, 1 << 40))
        parts.append(kneser_ney(*_code_points(*blocks[0][1:])))

    def combined(kind: int, order: int) -> np.ndarray:
        return np.unique(np.concatenate([np.empty(0, np.uint64)] + [part[kind][order][0] for part in parts]))

    models = LanguageModels(names, [], [], np.full(len(names), np.inf))
    for order in range(3):
        contexts = combined(1, order)
        weights = np.zeros((len(contexts), len(names)), np.float32)
        for k, part in enumerate(parts):
            known, values = part[1][order]
            weights[np.searchsorted(contexts, known), k] = np.log(values + 1e-12)
        models.contexts.append(SortedTable.of(contexts, weights))
        keys = combined(0, order)
        values = np.empty((len(keys), len(names)), np.float32)
        if order:  # what a language has not seen falls back to its lower order
            lower = models.log_probabilities(
                [keys & np.uint64((1 << (21 * (k + 1))) - 1) for k in range(order)], order - 1)
            rows, _ = models.contexts[order].find(keys >> np.uint64(21))
            values[:] = lower + models.contexts[order].values[rows] if len(keys) else lower
        else:
            values[:] = UNSEEN
        for k, part in enumerate(parts):
            known, chances = part[0][order]
            values[np.searchsorted(keys, known), k] = np.log(chances)
        models.ngrams.append(SortedTable.of(keys, values))
    for k, name in enumerate(names):
        own = texts.filter(pa.array((languages == name) & aside))
        if len(own) >= 20:
            costs = [models.cross_entropies(data, offsets)[:, k] for _, data, offsets in text_blocks(own)]
            models.limits[k] = np.quantile(np.concatenate(costs), accepted)
    return models


def train(docs: DataFrame, language: str = "lang", max_texts: int = 400) -> LanguageModels:
    """Fit on at most ``max_texts`` documents of each language, in one executor task.

    ``docs`` has ``doc_id``, ``text`` and ``language``; rows with a null among
    these are ignored. The documents whose ids hash lowest are taken.
    """
    known = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    place = F.xxhash64("doc_id")
    sizes = known.groupBy(F.col(language).alias("language")).agg(F.count("*").alias("texts"))
    # The models hold every language, so their sizes fit into a broadcast as well.
    picked = (known.select("doc_id", F.col(language).alias("language"), place.alias("place"))
              .join(F.broadcast(sizes), "language")
              .where(among_lowest(F.col("place"), max_texts, F.col("texts")))
              .withColumn("nth", F.row_number().over(Window.partitionBy("language").orderBy("place")))
              .where(F.col("nth") <= max_texts).select("doc_id", "language", "place"))
    sample = known.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    return fit_in_one_task(
        sample.select("place", "language", "text"),
        lambda rows: fit(rows["text"].combine_chunks(), np.array(rows["language"].to_pylist(), object)))


def identify(text: Column | str, models: LanguageModels) -> Column:
    """``language``, ``confidence`` (0 to 1), ``cross_entropy`` and ``accepted``.

    The language with the lowest cross-entropy per character over the whole
    text is chosen. ``accepted`` is false where even that one explains the text
    worse than nearly all texts it was calibrated on. A null text, or one
    without a letter, is undetermined with confidence 0.
    """
    kind = "language string, confidence double, cross_entropy double, accepted boolean"
    block = max(1 << 14, (1 << 21) // max(4, len(models.languages)))

    @F.arrow_udf(kind)
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*models.languages, UNDETERMINED], object)
        for texts in batches:
            costs = np.concatenate([np.empty((0, len(models.languages)))] + [
                models.cross_entropies(data, offsets) for _, data, offsets in text_blocks(texts, block)])
            written = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            written = written & (len(models.languages) > 0)
            best = np.where(written, costs.argmin(axis=1) if costs.shape[1] else 0, len(models.languages))
            lowest = costs.min(axis=1) if costs.shape[1] else np.zeros(len(texts))
            share = np.exp(-SHARPNESS * (costs - lowest[:, None])).sum(axis=1)
            limits = np.append(models.limits, -1.0)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.where(written, 1 / np.maximum(share, 1), 0.0)),
                 pa.array(lowest), pa.array(lowest <= limits[best])],
                ["language", "confidence", "cross_entropy", "accepted"])

    return identified(text)
