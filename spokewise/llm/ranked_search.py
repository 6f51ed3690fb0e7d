"""Ranked search of whole documents by the weight of the query's terms.

Queries are searched in blocks of bounded size. Each document is reduced to the terms
of the block's queries that it holds; groups of documents then become small indexes of
posting lists. In each index a query starts from the interval of all documents. An
interval's bound is the sum of the largest impact of each term in it, which a range-maximum
table over the posting lists answers at once. The intervals of the highest bounds are
scored at the document of their largest impact and split there, until no bound reaches the
documents already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window, functions as F

from spokewise.llm.tables import stored
from spokewise.llm.text_hashing import SPACE, SpanHasher, text_blocks, word_spans

QUERY_BYTES, QUERY_ROWS = 4 << 20, 5_000  # text and number of the queries searched together
INDEX_POSTINGS = 2_000_000  # postings of one index, which take about 150 MB
AT_ONCE = 256  # intervals split in one step
PARTS = 64  # in which the documents found for one query are first compared

# Terms are runs of ASCII letters, digits and all other characters beyond ASCII; A-Z is lower-cased.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)
_TERM_BYTES[0x30:0x3A] = np.arange(0x30, 0x3A)
_TERM_BYTES[0x61:0x7B] = _TERM_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the hash of every term in turn, and the number of terms before each text."""
    for _, data, offsets in text_blocks(texts):
        data = _TERM_BYTES[data]
        starts, ends, bounds = word_spans(data, offsets)
        yield SpanHasher(data).spans(starts, ends), bounds


def _query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct terms of some queries, and for each query the places of its own among them."""
    own = [np.unique(hashes[low:high]) for hashes, bounds in term_hashes(pa.array(texts, pa.string()))
           for low, high in zip(bounds, bounds[1:])]
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *own]))
    return terms, [np.searchsorted(terms, hashes) for hashes in own]


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, the number ``n`` of all terms, and which of ``terms`` each document holds how often.

    ``terms`` are sorted hashes; 64 bits tell all terms of the documents from them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, bounds in term_hashes(batch["text"]):
                size = len(bounds) - 1
                place = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
                known = np.flatnonzero(terms[place] == hashes) if len(terms) else np.empty(0, np.int64)
                doc = np.searchsorted(bounds, known, "right") - 1
                pairs, often = np.unique(doc * len(terms) + place[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(size + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, size).cast(pa.int64()), "n": pa.array(np.diff(bounds)),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(terms)), pa.int32())),
                    "often": pa.ListArray.from_arrays(offsets, pa.array(often, pa.int32()))})
                row += size

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, often array<int>")


class Index:
    """Posting lists of some documents, numbered by ascending id, with a range-maximum table.

    ``best[k][i]`` is the place of the largest impact among the ``2 ** k`` postings from ``i``.
    """

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.keys = terms[order].astype(np.int64) * n_docs + self.docs
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.best, longest = [np.arange(len(docs), dtype=np.int32)], int(np.diff(self.bounds).max(initial=0))
        while 2 << len(self.best) - 1 <= longest:
            last, half = self.best[-1], 1 << len(self.best) - 1
            left, right = last[:-half], last[half:]
            self.best.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.levels = np.zeros((len(self.best), len(docs)), np.int32)
        for level, best in zip(self.levels, self.best):
            level[:len(best)] = best

    def largest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and impact of the largest posting from ``low`` to before ``high``; impact 0 if there is none."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.levels[level, np.minimum(low, len(self.docs) - 1)]
        right = self.levels[level, np.maximum(high - (1 << level), 0)]
        place = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return place, np.where(size > 0, self.impacts[place], 0)

    def search(self, terms: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the ``k`` best documents that score ``floor`` or more, in no order."""
        terms = terms[self.bounds[terms] < self.bounds[terms + 1]]
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return found, scores
        low, high = self.bounds[terms][None], self.bounds[terms + 1][None]
        first = terms * self.n_docs
        place, most = self.largest(low, high)
        bound, split = most.sum(axis=1), self.docs[place[[0], most.argmax(axis=1)]]
        while len(bound):
            best = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[best] = False
            doc, low_, high_ = split[best], low[best], high[best]
            middle = np.searchsorted(self.keys, first + doc[:, None])
            holds = (middle < high_) & (self.docs[np.minimum(middle, len(self.docs) - 1)] == doc[:, None])
            found = np.append(found, doc)
            scores = np.append(scores, np.where(holds, self.impacts[np.minimum(middle, len(self.docs) - 1)], 0).sum(axis=1))
            if len(found) > k:
                kept = np.lexsort((found, -scores))[:k]
                found, scores = found[kept], scores[kept]
            last = (scores[-1], found[-1]) if len(found) == k else (0, self.n_docs)

            new_low, new_high = np.concatenate([low_, middle + holds]), np.concatenate([middle, high_])
            place, most = self.largest(new_low, new_high)
            widest = most.argmax(axis=1)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            bound = np.concatenate([bound[rest], most.sum(axis=1)])
            split = np.concatenate([split[rest], self.docs[place[np.arange(len(place)), widest]]])
            # Of equal scores the smaller number wins, so an equal bound matters only before the last one found.
            starts = np.where(low < high, self.docs[np.minimum(low, len(self.docs) - 1)], self.n_docs).min(axis=1)
            open_ = (bound >= floor) & ((bound > last[0]) | ((bound == last[0]) & (starts < last[1])))
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
        good = scores >= floor
        return found[good], scores[good]


def _search_block(docs: DataFrame, block: list[Row], k: int) -> DataFrame:
    """``query``, the place in ``block``, ``doc_id`` and ``score`` of the ``k`` best documents of each index."""
    terms, queries = _query_terms([row["text"] for row in block])
    counted = stored(count_terms(docs, terms), "term-counts")
    n_docs, n_terms = counted.agg(F.coalesce(F.sum((F.col("n") > 0).cast("long")), F.lit(0)),
                                  F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))

    def index(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, Index]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        number = np.empty(len(ids), np.int64)
        number[np.argsort(ids, kind="stable")] = np.arange(len(ids))
        lists = table["terms"].combine_chunks()
        row = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        term, often = lists.flatten().to_numpy(), table["often"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * n * n_docs // n_terms  # in hundredths: half fixed, half relative to the mean
        impacts = weights[term] * (1_000_000_000 * often // (1000 * often + 20 * length[row]))
        return np.sort(ids), Index(number[row], term, impacts, len(ids), len(terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.empty(0, np.int64)] * len(queries)  # the best of this task so far
        held, size = [], 0
        for batch in _with_end(batches):
            if batch is not None:
                held.append(batch)
                size += len(batch["terms"].flatten())
            if held and (batch is None or size >= INDEX_POSTINGS):
                ids, postings = index(held)
                held, size = [], 0
                for query, own in enumerate(queries):
                    floor = int(scores[query][-1]) if len(scores[query]) == k else 1
                    found, score = postings.search(own, k, floor)
                    scores[query] = -np.sort(-np.append(scores[query], score))[:k]
                    yield pa.RecordBatch.from_pydict({"query": pa.array(np.full(len(found), query, np.int32)),
                                                      "doc_id": pa.array(ids[found]), "score": pa.array(score)})

    return (counted.where("doc_id is not null and size(terms) > 0")
            .mapInArrow(search, "query int, doc_id bigint, score bigint"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= QUERY_BYTES or len(block) >= QUERY_ROWS:
            yield block
            block, size = [], 0
    yield block


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``k`` best documents (``doc_id``, ``text``).

    A document scores by each distinct term of the item: rare terms weigh more, and
    occurrences count less the more there are and the longer the document is. Only scores
    above 0 count; equal ones go to the smaller ``doc_id``. Null texts have no terms.
    Documents without an id count in the statistics but are not found; repeated ids and
    repeated items are ranked as rows of their own.
    """
    spark, found = docs.sparkSession, None
    for block in _blocks(items):
        part = _search_block(docs, block, k)
        order = [F.desc("score"), F.asc("doc_id")]
        some = Window.partitionBy("query", F.pmod(F.hash("doc_id"), F.lit(PARTS))).orderBy(*order)
        best = part.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], "query int, item_id long")
        best = stored(best.join(names, "query").select("item_id", "rank", "doc_id", "score"), "found")
        found = best if found is None else found.unionByName(best)
    return found
