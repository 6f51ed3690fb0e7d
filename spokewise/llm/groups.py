"""Streaming through sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from spokewise.llm.tables import stored


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, min_bytes: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of at least ``min_bytes`` that split no group."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= min_bytes:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                # Copied, so that what was passed on can be freed.
                rest = table.slice(cut).combine_chunks().take(pa.array(np.arange(len(keys) - cut)))
                held = rest.to_batches()
            else:
                held = table.combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def forest(left: np.ndarray, right: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``labels`` after joining the classes of each ``left`` and ``right`` element.

    An element's label is the smallest element of its class.
    """
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return labels
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for linked nodes.

    ``links`` has the long columns ``a`` and ``b``. Links are turned to point at
    ever smaller nodes until each class is a star around its smallest: first
    every node passes its smallest neighbour to the larger ones, then to the
    smaller ones. Each turn is written down, so the plan does not grow.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    stars = stored(links.where("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                stars.select("b", "b").distinct().join(stars.select("a"), F.col("b") == F.col("a"), "left_anti")
                .toDF("node", "component"))
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .where("a <> b").distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(lowest, "a")
        stars = stored(near.select("a", F.col("low").alias("b"))
                       .union(near.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct(), "links")
