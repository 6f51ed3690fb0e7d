"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through their bit counts.
The 64 bits are cut into 32 segments of two; the Manhattan distance between the
segments' counts never exceeds the number of differing bits. The segments form
``groups`` of neighbours: if at most d bits differ, at least ``groups - d`` groups
have distance zero, so the two fingerprints share a grid cell made of the counts
of that many groups. Within a cell the count distance discards most pairs before
the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from spokewise.llm.groups import connected_components, forest, whole_groups
from spokewise.llm.tables import stored

SEED = 42
CELL = 64  # fingerprints that a grid cell may hold on average before the grid is made finer
BLOCK = 4096  # fingerprints of one cell that a task compares with each other
_ODD = 0x5555555555555555


def simhash(words: list[bytes], shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
    hashes = b"".join([xxhash.xxh64_digest(text[i:j], SEED) for i, j in zip(starts, ends[size - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    full = len(bits) // 255 * 255
    counts = bits[full:].sum(axis=0, dtype=np.int64)
    if full:  # sums of 255 bits fit in a byte, which adds them up faster
        counts += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of each whole text, as a signed 64-bit number.

    A-Z is lower-cased; words end at ASCII white space. Fewer words than a
    shingle count as one shingle; null and empty texts give 0.
    """
    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [simhash((text.as_py() or "").encode().lower().split(), shingle_words) for text in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _cells(fingerprint_: str, max_distance: int, groups: int) -> Column:
    """The grid cells of a fingerprint: which groups agree, and their counts."""
    x = F.col(fingerprint_)
    next_ = F.shiftrightunsigned(x, 1)  # a count has its high bit if both bits are set, its low bit if one is
    counts = F.shiftleft(x.bitwiseAND(next_).bitwiseAND(F.lit(_ODD)), 1).bitwiseOR(
        x.bitwiseXOR(next_).bitwiseAND(F.lit(_ODD)))
    edges = [round(i * 32 / groups) for i in range(groups + 1)]
    cells = []
    for agree in combinations(range(groups), groups - max_distance):
        mask = sum(3 << 2 * segment for g in agree for segment in range(edges[g], edges[g + 1]))
        mask -= (1 << 64) if mask >> 63 else 0
        cells.append(F.xxhash64(F.lit(len(cells)), counts.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*cells)


def grid_groups(fingerprints: int, max_distance: int) -> int:
    """Into how many groups to cut the segments, so that cells stay small for this many fingerprints.

    A count of two random bits carries 1.5 bits, so cells over k segments tell about
    ``2 ** (1.5 * k)`` places apart. Every number of groups finds the same pairs.
    """
    groups = max_distance + 2
    while groups < 2 * max_distance and fingerprints > CELL * 2 ** (1.5 * 32 * (groups - max_distance) / groups):
        groups += 1
    return groups


def _links(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_distance: int) -> tuple:
    """Links that connect all close fingerprints of each cell; rows are sorted by cell."""
    counts = prints - ((prints >> np.uint64(1)) & np.uint64(_ODD))
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    counts = ((counts[:, None] >> shifts) & np.uint64(3)).astype(np.int8)
    labels, rows, step = np.arange(len(cells)), np.arange(len(cells)), 1
    while True:
        rows = rows[:np.searchsorted(rows, len(cells) - step)]
        rows = rows[cells[rows] == cells[rows + step]]
        if not len(rows):
            break
        apart = rows[labels[rows] != labels[rows + step]]
        near = apart[np.abs(counts[apart] - counts[apart + step]).sum(axis=1, dtype=np.int8) <= max_distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_distance]
        if len(near):
            labels = forest(near, near + step, labels)
        step += 1
    linked = np.flatnonzero(labels != np.arange(len(cells)))
    return nodes[linked], nodes[labels[linked]]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, groups: int | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component``, the smallest reachable ``doc_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits. Equal fingerprints are compared once. Documents with
    a null id get a fingerprint but no component. More ``groups`` make smaller
    cells, but more of them per fingerprint; by default their number follows from
    that of the fingerprints.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")), "fingerprints")
    nodes = prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    return (prints.join(fingerprint_classes(nodes, max_distance, groups), "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component")))


def later_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, groups: int | None = None) -> DataFrame:
    """``row_key``, ``first`` and ``copies`` of the rows that are not the only one to keep of their class.

    The first of a near-duplicate class has the smallest ``doc_id``, then the
    smallest ``row_key``, a hash of the whole row; rows without an id come last.
    A first row is listed only if it was given more than once.
    """
    prints = stored(docs.select("doc_id", row_key(docs), fingerprint("text", shingle_words).alias("fingerprint")),
                    "fingerprints")
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    rows = (prints.join(fingerprint_classes(nodes, max_distance, groups), "fingerprint")
            .groupBy("component", "doc_id", "row_key").agg(F.count("*").alias("copies")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    # Joined by row, not by class: one class may hold a large part of all rows.
    firsts = rows.groupBy("component").agg(F.min(order).alias("least")).select("least.row_key", F.lit(True).alias("first"))
    return (rows.join(firsts, "row_key", "left").select("row_key", F.coalesce("first", F.lit(False)).alias("first"), "copies")
            .where("not first or copies > 1"))


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(*docs.columns).alias("row_key")


def one_per_class(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, groups: int | None = None) -> DataFrame:
    """Exactly one row of each near-duplicate class; see ``later_copies`` for which."""
    # Written down, so that Spark sees whether they are few enough to send to every task.
    copies = stored(later_copies(docs, shingle_words, max_distance, groups), "copies")
    keyed = docs.select(F.struct("*").alias("row"), row_key(docs))  # any column names of the documents will do
    again = keyed.join(copies.where("first").select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(copies, "row_key", "left_anti").unionByName(again).select("row.*")


def fingerprint_classes(nodes: DataFrame, max_distance: int = 4, groups: int | None = None) -> DataFrame:
    """``fingerprint`` and ``component``, the smallest reachable ``node``, for distinct fingerprints."""
    groups = groups or grid_groups(nodes.count(), max_distance)
    cells = nodes.select("fingerprint", "node", F.explode(_cells("fingerprint", max_distance, groups)).alias("cell"))

    # Large cells are cut into blocks, and every two blocks are compared.
    sizes = cells.groupBy("cell").count().where("count > 1").select(
        "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda other: F.xxhash64("cell", F.least(block, other), F.greatest(block, other)))
    compared = (cells.join(sizes, "cell").select("fingerprint", "node", F.explode(others).alias("cell"))
                .repartition("cell").sortWithinPartitions("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 4 << 20):
            a, b = _links(table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64),
                          table["node"].to_numpy(), max_distance)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    components = connected_components(compared.mapInArrow(compare, "a bigint, b bigint"))
    return nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
