"""Removal of long byte strings that occurred before, anywhere in the corpus.

A window is a string of ``length`` bytes. Each window is filed under the rarest
looking of its short grams (the one with the lowest hash, its anchor), so equal
windows meet under the same key wherever they stand. Neighbouring windows with
one anchor form a run, and a run's bytes travel together:

1. runs with equal bytes are settled by their hashes, without moving any text;
2. only keys whose runs differ need a closer look: their bytes are joined, and
   breadth-first backward extension on their Burrows-Wheeler transform derives
   the common prefixes of neighbouring suffixes by increasing length up to
   ``length``, which tells the equal windows of different runs;
3. keys with more differing bytes than a task should join are settled window by
   window, by hashes;
4. each document loses the bytes of all its repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from spokewise.llm.groups import whole_groups
from spokewise.llm.tables import stored
from spokewise.llm.text_hashing import SpanHasher, text_blocks

LENGTH = 100
GRAM = 32
PIECE = 8 << 20  # longer texts are read in overlapping pieces of this many bytes
SAMPLED = 64  # one document in so many is looked at to find very common anchors
COMMON = 0.01  # share of the documents from which an anchor counts as very common
CROWDED = 4 << 20  # differing bytes of one anchor that a task joins at most
_PLACE = np.uint64((1 << 24) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    count, step, found = len(values) - width + 1, 1, values
    while 2 * step <= width:
        found = np.minimum(found[:-step], found[step:])
        step *= 2
    return np.minimum(found[:count], found[width - step:width - step + count])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, start in it, number of windows, key, hash of the bytes."""
    gram = min(GRAM, length)
    if len(data) < length:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hasher = SpanHasher(data)
    grams = hasher.windows(gram)
    # The place in the low bits makes the first of equal grams the anchor.
    lowest = _lowest((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchor = (lowest & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    at = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[1:][text])
    if not len(at):
        return window_runs(data[:0], offsets[:1], length)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[at[1:]] != anchor[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    return (text[start], start - offsets[text[start]], count, grams[anchor[start]],
            hasher.spans(start, start + count - 1 + length))


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, place in its text, bytes and offsets of pieces that together hold every window once."""
    for row, data, offsets in text_blocks(texts):
        for begin in range(0, max(1, len(data)), PIECE):
            piece = data[begin:begin + PIECE + length - 1]
            yield row, begin, piece, offsets if len(data) <= PIECE else np.array([0, len(piece)])


def _text_runs(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    for row, begin, piece, bounds in _pieces(texts, length):
        text, start, count, key, content = window_runs(piece, bounds, length)
        yield text + row, start + begin, count, key, content


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by doubling."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + len(data)]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranks = np.empty(len(data), np.uint64)
        sorted_ = key[order]
        ranks[order] = np.cumsum(np.concatenate([[1], sorted_[1:] != sorted_[:-1]]))
        if known >= depth or int(ranks[order[-1]]) == len(data):
            return order
        after = np.zeros(len(data), np.uint64)
        after[:-known] = ranks[known:]
        key = ranks * np.uint64(len(data) + 1) + after
        known *= 2


def short_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common prefix of each suffix and the one sorted before it, -1 from ``limit`` on.

    ``data`` ends with a byte that occurs nowhere else. An interval of suffixes
    that begin with some string w is extended backwards to those that begin
    with cw, for every byte c before it. Strings of one length are extended
    together; each new interval ends where neighbours first differ, so the
    prefixes come out by increasing length and the search stops at ``limit``.
    """
    size = len(data)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable")
    extended = np.empty(size, np.int64)  # where the suffix one byte longer is sorted
    extended[by_byte] = np.arange(size)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous, following = np.full(size, -1), np.full(size, size)
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]

    prefixes = np.full(size + 1, -1, np.int32)
    prefixes[0] = prefixes[size] = 0
    low, high = np.array([0]), np.array([size - 1])
    for length in range(limit):
        if not len(low):
            break
        sizes = high - low + 1
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(int(sizes.sum())) + np.repeat(low - begins, sizes)
        ends = extended[inside[following[inside] > np.repeat(high, sizes)]]
        starts = extended[inside[previous[inside] < np.repeat(low, sizes)]]
        # Intervals do not overlap, so sorted ends and starts belong together.
        ends, starts = np.sort(ends), np.sort(starts)
        fresh = prefixes[ends + 1] < 0
        prefixes[ends[fresh] + 1] = length
        low, high = starts[fresh], ends[fresh]
    return prefixes[:size]


def repeated_windows(segments: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each segment, which of its windows also start earlier.

    Earlier means in a segment before it or further left in the same one.
    """
    sizes = np.array([len(s) + 1 for s in segments])
    joined = np.full(int(sizes.sum()), 0xFF, np.uint8)  # neither 0xFF nor 0xFE occurs in UTF-8
    begins = np.cumsum(sizes) - sizes
    window = np.zeros(len(joined), bool)
    for begin, segment in zip(begins, segments):
        joined[begin:begin + len(segment)] = segment
        window[begin:begin + len(segment) - length + 1] = True
    joined[-1] = 0xFE
    order = suffix_order(joined, length + 1)
    groups = np.flatnonzero(short_prefixes(joined, order, length) >= 0)
    earliest = np.minimum.reduceat(np.where(window[order], order, len(joined)), groups)
    first = np.empty(len(joined), np.int64)
    first[order] = np.repeat(earliest, np.diff(np.append(groups, len(joined))))
    repeated = window & (first < np.arange(len(joined)))
    return [repeated[b:b + len(s) - length + 1] for b, s in zip(begins, segments)]


def _common_keys(docs: DataFrame, length: int) -> np.ndarray:
    """Anchors of so many sampled documents that their runs are filed window by window.

    This only spreads work: every window is compared under either kind of key.
    At most about ``1 / COMMON`` times a document's runs can be so common.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, _, _, key, _ in _text_runs(batch["text"], length):
                pairs = np.unique(np.stack([text.astype(np.uint64), key]), axis=1)
                yield pa.RecordBatch.from_pydict({"key": pa.array(pairs[1].view(np.int64))})

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    least = max(20, int(COMMON * sample.count()))
    common = sample.mapInArrow(anchors, "key bigint").groupBy("key").count().where(F.col("count") >= least)
    return np.sort(np.array([row["key"] for row in common.select("key").collect()], np.int64).view(np.uint64))


def _crowded_windows(docs: DataFrame, crowded: np.ndarray, length: int) -> DataFrame:
    """Repeated windows under the ``crowded`` anchors, apart from those in whole runs that occurred before."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            for row, begin, piece, bounds in _pieces(batch["text"], length):
                text, start, count, key, content = window_runs(piece, bounds, length)
                mine = np.flatnonzero(np.isin(key, crowded))
                if not len(mine):
                    continue
                mine = mine[np.lexsort((start[mine], versions[text[mine] + row], ids[text[mine] + row], content[mine]))]
                mine = mine[np.append(True, content[mine[1:]] != content[mine[:-1]])]
                hasher = SpanHasher(piece)
                for part in np.array_split(mine, -(-int(count[mine].sum()) // (1 << 16))):
                    each = np.repeat(part, count[part])
                    ends = np.cumsum(count[part])
                    places = start[each] + np.arange(len(each)) - np.repeat(ends - count[part], count[part])
                    at = bounds[text[each]] + places
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[text[each] + row]), "version": pa.array(versions[text[each] + row]),
                        "start": pa.array(places + begin, pa.int32()),
                        "content": pa.array(hasher.spans(at, at + length).view(np.int64))})

    found = docs.select(*_identity(), "text").mapInArrow(
        windows, "doc_id bigint, version bigint, start int, content bigint")
    nth = F.rank().over(Window.partitionBy("content").orderBy("doc_id", "version", "start"))
    return found.withColumn("nth", nth).where("nth > 1").select(
        "doc_id", "version", "start", F.lit(1).alias("windows"))


def _identity() -> list[Column]:
    """``doc_id`` with a number for null, and ``version``, which tells apart the texts of one id."""
    return [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("doc_id", "text").alias("version")]


def repeated_runs(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``windows``: where windows begin that also start earlier.

    Earlier is a smaller ``doc_id``, or the same and further left. A null id
    comes first. Different texts with one id, or with none, are documents of
    their own in the order of their ``version``; rows with the same id and text
    are treated alike.
    """
    common = _common_keys(docs, length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(), batch["version"].to_numpy()
            parts = list(_text_runs(batch["text"], length))
            text, start, count, key, content = (np.concatenate(column) for column in zip(*parts))
            doc, version = ids[text], versions[text]
            # Within a batch, equal runs after the first are settled at once: a common
            # passage leaves one row per batch.
            order = np.lexsort((start, version, doc, content, key))
            doc, version, start, count, key, content, text = (
                x[order] for x in (doc, version, start, count, key, content, text))
            new = np.ones(len(doc), bool)
            new[1:] = (key[1:] != key[:-1]) | (content[1:] != content[:-1])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            settled = (doc != doc[first]) | (version != version[first]) | (start != start[first])
            single = ~settled & np.isin(key, common)
            if single.any():
                each = np.repeat(np.flatnonzero(single), count[single])
                nth = np.arange(len(each)) - np.repeat(np.cumsum(count[single]) - count[single], count[single])
                hashes = _window_hashes(batch["text"], text[each], start[each] + nth, length)
                keep = ~single
                doc, version = np.append(doc[keep], doc[each]), np.append(version[keep], version[each])
                start = np.append(start[keep], start[each] + nth)
                count, settled = np.append(count[keep], np.ones(len(each), int)), np.append(
                    settled[keep], np.zeros(len(each), bool))
                key, content = np.append(key[keep], hashes), np.append(content[keep], hashes)
            # Settled runs need no company: their key only spreads them.
            key = np.where(settled, content + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), key)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc), "version": pa.array(version),
                "start": pa.array(start, pa.int32()), "windows": pa.array(count, pa.int32()),
                "key": pa.array(key.view(np.int64)), "content": pa.array(np.where(settled, 0, content).view(np.int64))})

    found = docs.select(*_identity(), "text").mapInArrow(
        runs, "doc_id bigint, version bigint, start int, windows int, key bigint, content bigint")
    by_content = Window.partitionBy("key", "content").orderBy("doc_id", "version", "start")
    by_key = Window.partitionBy("key")
    marked = (found.withColumn("nth", F.rank().over(by_content))
              .withColumn("differ", F.min("content").over(by_key) != F.max("content").over(by_key))
              .withColumn("settled", (F.col("content") == 0) | (F.col("nth") > 1))
              .where("settled or differ").select("doc_id", "version", "start", "windows", "key", "settled"))
    marked = stored(marked, "repeated-runs")

    # There is at most one such key for every CROWDED bytes, so the driver can hold them.
    crowded = (marked.where("not settled").groupBy("key").agg(F.sum(F.col("windows") + F.lit(length)).alias("bytes"))
               .where(F.col("bytes") > CROWDED).select("key"))
    crowded = np.array([row["key"] for row in crowded.collect()], np.int64)
    settled, open_ = marked.where("settled"), marked.where("not settled")
    settled = settled.select("doc_id", "version", "start", "windows")
    if len(crowded):
        settled = settled.union(_crowded_windows(docs, crowded.view(np.uint64), length))
        keys = docs.sparkSession.createDataFrame(pa.table({"key": crowded}))
        open_ = open_.join(F.broadcast(keys), "key", "left_anti")

    open_ = open_.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "windows", "key")).alias("runs"))
    texts = docs.select(*_identity(), "text").join(open_, ["doc_id", "version"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for doc, version, text, wanted in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(),
                                                  batch["text"], batch["runs"].to_pylist()):
                data = text.as_py().encode() if text.is_valid else b""
                for run in wanted:
                    start, end = run["start"], run["start"] + run["windows"] - 1 + length
                    if end <= len(data):
                        spans.append((run["key"], doc, version, start, data[start:end]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = zip(*spans) if spans else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             ["key", "doc_id", "version", "start", "bytes"])

    segments = (texts.mapInArrow(cut, "key bigint, doc_id bigint, version bigint, start int, bytes binary")
                .repartition("key").sortWithinPartitions("key", "doc_id", "version", "start"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 1 << 19):
            doc, version, start = (table[name].to_numpy() for name in ("doc_id", "version", "start"))
            order = np.lexsort((start, version, doc))
            once = np.zeros(len(order), bool)  # a row given twice is no repetition of itself
            once[:1] = True
            for part in (doc, version, start):
                once[1:] |= part[order[1:]] != part[order[:-1]]
            order = order[once]
            column = table["bytes"].take(pa.array(order)).to_pylist()
            repeated = repeated_windows([np.frombuffer(b, np.uint8) for b in column], length)
            owner = np.repeat(np.arange(len(order)), [len(r) for r in repeated])
            nth = np.concatenate([np.arange(len(r)) for r in repeated])
            hit = np.flatnonzero(np.concatenate(repeated))
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
            first = np.flatnonzero(new)
            row = order[owner[hit[first]]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc[row]), "version": pa.array(version[row]),
                "start": pa.array(start[row] + nth[hit[first]], pa.int32()),
                "windows": pa.array(np.diff(np.append(first, len(hit))), pa.int32())})

    closer = segments.mapInArrow(compare, "doc_id bigint, version bigint, start int, windows int")
    return settled.union(closer)


def _window_hashes(texts: pa.Array, text: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """The hash of single windows, given by text and start."""
    found = np.empty(len(text), np.uint64)
    for row, data, offsets in text_blocks(texts):
        mine = np.flatnonzero((text >= row) & (text < row + len(offsets) - 1))
        if len(mine):
            at = offsets[text[mine] - row] + start[mine]
            found[mine] = SpanHasher(data).spans(at, at + length)
    return found


def remove_spans(text: Column | str, runs: Column | str, length: int = LENGTH, as_text: bool = False) -> Column:
    """``kept`` bytes, ``n_removed`` and ``n_spans`` (maximal removed stretches).

    With ``as_text``, ``kept`` is a string without the rest of cut characters.
    """
    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_removed bigint, n_spans bigint")
    def removed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, lost, spans = [], [], []
        for text, found in zip(texts, runs.to_pylist()):
            data = text.as_py().encode() if text.is_valid else b""
            parts, end, stretches = [], 0, 0
            for start, stop in sorted((r["start"], r["start"] + r["windows"] - 1 + length) for r in found or ()):
                start, stop = min(start, len(data)), min(stop, len(data))
                if start > end or not stretches:
                    parts.append(data[end:start])
                    stretches += stop > start
                end = max(end, stop)
            kept.append(b"".join([*parts, data[end:]]))
            lost.append(len(data) - len(kept[-1]))
            spans.append(stretches)
        kept = (pa.array([data.decode("utf-8", "ignore") for data in kept], pa.string()) if as_text
                else pa.array(kept, pa.binary()))
        return pa.StructArray.from_arrays([kept, pa.array(lost, pa.int64()),
                                           pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])

    return removed(text, runs)


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` with a struct ``repeats``: what ``remove_spans`` gives for each document.

    A null text counts as empty. A column of that name is replaced.
    """
    # Runs whose bytes touch are joined first: a long text can have very many.
    before = Window.partitionBy("doc_id", "version").orderBy("start", "windows")
    end = F.col("start") + F.col("windows")
    reach = F.max(end).over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = (repeated_runs(docs, length)
            .withColumn("apart", F.coalesce(F.col("start") >= reach + F.lit(length), F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "version", "stretch").agg(F.min("start").alias("start"), F.max(end).alias("end"))
            .groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("windows"))).alias("runs")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "repeats"]).alias("row"), *_identity())
    return rows.join(runs, ["doc_id", "version"], "left").select(
        "row.*", remove_spans("row.text", "runs", length, as_text).alias("repeats"))
