"""Groups of words that differ by one letter, led by their usual spelling.

The words of one cell share their first ``head`` and last ``tail`` code points. What
lies between is kept in a minimised acceptor, which is composed with a transducer of
one edit and with itself again: both sides follow the same letters up to the edit, then
take one insertion or two different letters, then follow the same letters to the end.
Every accepted path is a pair of near words. A state counts the words below it, so a
path also gives the places of its two words.

One edit leaves at least half of the shorter word alone, at its start or at its end. So
each word goes to the cells of its first and of its last half, and cells of very many
words are cut by longer common ends, which hold at most a few letters' combinations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.groups import whole_groups
from spokewise.llm.tables import stored
from spokewise.llm.text_hashing import mix

LETTERS = r"[A-Za-zÀ-ÿ]"
CROWDED = 100_000  # words of one cell that are compared without cutting it
PATHS = 1 << 20  # paths that a task follows at once
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column | str, min_letters: int = 1) -> Column:
    """The maximal runs of at least ``min_letters`` Latin letters, A-Z in lower case; null has none."""
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def count_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough; null words are left out."""
    return (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


@dataclass
class Acceptor:
    """The words of several cells, sorted, as states that equal endings share.

    Nodes are numbered by depth, then by the words below them; the first ones are the
    starts of the cells. ``state`` is the first node from which the same endings lead on.
    """
    parent: np.ndarray
    label: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    count: np.ndarray
    final: np.ndarray
    state: np.ndarray
    arcs: np.ndarray
    degree: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> Acceptor:
        lengths = np.diff(offsets)
        rows, node, nodes = np.arange(len(cells)), np.zeros(len(cells), np.int64), 0
        levels, parent, label = [], cells, np.zeros(len(cells), np.int64)
        while len(rows):
            new = np.ones(len(rows), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (label[1:] != label[:-1])
            starts = np.flatnonzero(new)
            node = nodes + np.cumsum(new) - 1
            ends = np.append(starts[1:], len(rows))
            levels.append((parent[starts] if levels else np.full(len(starts), -1), label[starts], rows[starts],
                           rows[ends - 1] - rows[starts] + 1, lengths[rows[starts]] == len(levels)))
            nodes += len(starts)
            longer = lengths[rows] > len(levels) - 1
            rows, parent = rows[longer], node[longer]
            label = codes[offsets[rows] + len(levels) - 1].astype(np.int64)
        parent, label, first, count, final = (np.concatenate(part) for part in zip(*levels))
        depth = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
        degree = np.bincount(parent[parent >= 0], minlength=nodes)
        arcs = np.cumsum(degree) - degree + len(levels[0][0])

        # Equal endings have equal sums of their arcs' hashes, worked out from the last letters on.
        ends = final.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for level in range(len(levels) - 1, 0, -1):
            low, high = np.searchsorted(depth, [level, level + 1])
            arc = mix(mix(ends[low:high] + np.uint64(1)) + label[low:high].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            heads = np.flatnonzero(np.append(True, parent[low + 1:high] != parent[low:high - 1]))
            ends[parent[low:high][heads]] += np.add.reduceat(arc, heads)
        _, shared, which = np.unique(ends, return_index=True, return_inverse=True)
        return cls(parent, label, depth, first, count, final, shared[which], arcs, degree)

    def near_pairs(self, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of all words one edit apart whose first difference lies before their cell's limit."""
        allowed = self.depth - 1 < limits[self.first]
        node = np.flatnonzero((self.parent >= 0) & allowed)
        yield from self._follow(node, self.parent[node], self.label[node])
        step, left = 1, node
        while True:  # two different letters after the same beginning
            left = left[left + step < len(self.parent)]
            left = left[self.parent[left] == self.parent[left + step]]
            if not len(left):
                return
            yield from self._follow(left, left + step, None)
            step += 1

    def _follow(self, one: np.ndarray, other: np.ndarray, inserted: np.ndarray | None
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words that go on alike from two nodes.

        After an insertion, the other word goes on with another letter: else the words differ only later.
        """
        work = np.cumsum(np.minimum(self.count[one], self.count[other]))
        cuts = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, PATHS), "right")
        for low, high in zip(cuts, [*cuts[1:], len(one)]):
            a, b, barred = one[low:high], other[low:high], None if inserted is None else inserted[low:high]
            i, j, a, b = self.first[a], self.first[b], self.state[a], self.state[b]
            while len(a):
                if barred is None:
                    same = a == b
                    if same.any():  # shared endings need not be followed
                        size = self.count[a[same]]
                        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                        yield np.repeat(i[same], size) + step, np.repeat(j[same], size) + step
                        a, b, i, j = a[~same], b[~same], i[~same], j[~same]
                both = self.final[a] & self.final[b]
                yield i[both], j[both]
                if barred is None:  # try the letters of the state that has fewer
                    swap = self.degree[a] > self.degree[b]
                    a, b, i, j = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, j, i), np.where(swap, i, j)
                a, b, i, j = self._step(a, b, i, j, barred)
                barred = None

    def _step(self, a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, barred: np.ndarray | None) -> tuple:
        size = self.degree[a]
        row = np.repeat(np.arange(len(a)), size)
        to_a = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + self.arcs[a[row]]
        wanted = (b[row] << 21) + self.label[to_a]
        keys = self._keys()
        to_b = np.searchsorted(keys, wanted)
        found = np.flatnonzero(keys[np.minimum(to_b, len(keys) - 1)] == wanted)
        if barred is not None:
            found = found[self.label[to_a[found]] != barred[row[found]]]
        row, to_a, to_b = row[found], to_a[found], to_b[found]
        i = i[row] + self.first[to_a] - self.first[a[row]]
        j = j[row] + self.first[to_b] - self.first[b[row]]
        return self.state[to_a], self.state[to_b], i, j

    def _keys(self) -> np.ndarray:
        if not hasattr(self, "_arc_keys"):
            self._arc_keys = np.where(self.parent < 0, -1, (self.parent << 21) + self.label)
        return self._arc_keys


def _near_in_cells(table: pa.Table) -> pa.RecordBatch:
    """For each word of some whole cells, how many near words it has there and the most frequent one."""
    words, counts = table["word"].combine_chunks(), table["n"].to_numpy()
    middles = table["middle"].to_pylist()
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, middles), np.int64, len(middles)))])
    codes = np.frombuffer("".join(middles).encode("utf-32-le"), np.uint32)
    short, limits = table["short"].to_numpy(), table["differ_before"].to_numpy()
    order = np.empty(len(words), np.int64)
    order[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    number = np.zeros(len(words), np.int64)
    best = np.full(len(words), -1)
    for i, j in Acceptor.of(table["cell"].to_numpy(), codes, offsets).near_pairs(limits):
        kept = short[i] | short[j]
        i, j = np.concatenate([i[kept], j[kept]]), np.concatenate([j[kept], i[kept]])
        number += np.bincount(i, minlength=len(words))
        held = np.flatnonzero(best >= 0)
        i, j = np.concatenate([i, held]), np.concatenate([j, best[held]])
        rank = np.lexsort((order[j], -counts[j], i))
        i, j = i[rank], j[rank]
        leads = np.flatnonzero(np.append(True, i[1:] != i[:-1])[:len(i)])
        best[i[leads]] = j[leads]
    rows = pa.array(np.flatnonzero(number))
    near = pa.array(best[number > 0])
    return pa.RecordBatch.from_pydict({"word": words.take(rows), "n_near": pa.array(number[number > 0]),
                                       "near": words.take(near), "near_n": pa.array(counts).take(near)})


def _cells(words: DataFrame, crowded: int) -> DataFrame:
    """Every word in each of its cells, with the part in which the words of the cell may differ.

    ``least`` is the shortest length whose near words the cell finds (it and the next
    length: ``short``). Words that first differ at ``differ_before`` or later also meet in the
    cell of the longer common beginning, and are found there only.
    """
    size, least = F.char_length("word"), F.col("least")
    even = F.array((size - size % 2).alias("least"), (size - 2 + size % 2).alias("least"))
    ends = words.select("word", "n", F.explode(F.array_distinct(even)).alias("least")).where("least >= 0").select(
        "*", F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(2 ** 31 - 1).alias("below"))
    done = None
    while True:
        half = F.floor((least - F.col("head") - F.col("tail")) / 2).cast("int")
        ends = ends.withColumn("half", half).select("word", "n", "least", F.explode(F.array(
            F.struct((F.col("head") + F.col("half")).alias("head"), "tail", "below"),
            F.struct("head", (F.col("tail") + F.col("half")).alias("tail"),
                     F.least("below", F.col("head") + F.col("half")).alias("below")))).alias("end"))
        ends = ends.select("word", "n", "least", "end.*")
        cell = F.xxhash64("least", "head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)"), "below")
        ends = stored(ends.withColumn("cell", cell), "spelling-cells")
        large = ends.where(least - F.col("head") - F.col("tail") >= 2).groupBy("cell").count().where(
            F.col("count") > crowded).select("cell")
        if not large.head(1):
            done = ends if done is None else done.unionByName(ends)
            break
        large = stored(large, "large-cells")
        kept = ends.join(large, "cell", "left_anti")
        done = kept if done is None else done.unionByName(kept)
        ends = ends.join(large, "cell", "left_semi").drop("cell")
    return done.select("cell", "word", "n", F.expr("substring(word, head + 1, char_length(word) - head - tail)").alias("middle"),
                       (size <= least + 1).alias("short"), (F.col("below") - F.col("head")).alias("differ_before"))


def near_words(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``word``, ``n_near``, and ``near`` and ``near_n`` of its most frequent near word.

    ``words`` has distinct words and their counts ``n``. Words are near if one inserted,
    deleted or replaced code point makes them equal. Equal counts go to the smaller word
    in code-point order; words without near words have no row.
    """
    cells = _cells(words, crowded).repartition("cell").sortWithinPartitions("cell", "middle")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 8 << 20):
            yield _near_in_cells(table)

    found = cells.mapInArrow(compare, "word string, n_near bigint, near string, near_n bigint")
    first = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", "first.near", (-F.col("first.rank")).alias("near_n"))


def spelling_variants(words: DataFrame, times: int = 10, crowded: int = CROWDED) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct words and their counts ``n``.

    A word's form is its most frequent near word, if that is at least ``times`` as
    frequent, else null. Its root is reached by going from form to form; a word without a
    form is its own root. An empty table gives an empty table.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words, crowded), "word", "left")
    usual = F.col("near_n") >= times * F.col("n")
    forms = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Counts grow ``times``-fold from form to form, which limits the steps; each turn doubles them.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most, times)) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
