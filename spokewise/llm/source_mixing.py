"""Mixing sources to target weights, in whole documents.

Each source gets a target size. Whole passes over a source cover the full
multiples of its size; the rest is fitted as a subset sum over the counts of
documents by exact size, and seeded documents are taken for each size's count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from spokewise.llm.tables import stored

MAX_PASSES = 3
CLOSE = 200_000  # the largest gap that the knapsack closes, which bounds its memory
BLOCK = 10_000  # repeated rows that a task writes out at once


def target_sizes(sizes: Sequence[int], weights: Sequence[float], limit: float = MAX_PASSES) -> list[float]:
    """Shares of the total size by weight; none above ``limit`` times its source.

    What a source cannot take is shared among the others by weight.
    """
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > limit * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = rest * weights[i] / weight
            break
        for i in full:
            targets[i] = float(limit * sizes[i])
        open_ -= full
        rest -= sum(targets[i] for i in full)
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to ``budget``.

    Every size gives its proportional share first and the largest sizes fill up
    most of the rest. A bounded knapsack over the documents left then closes the
    remaining gap exactly or as closely from below as they allow. The gap is at most a
    few times the largest size, or ``CLOSE`` if texts are very long and shorter ones
    are there to reach it.
    """
    sizes, counts = sizes.astype(object), counts.astype(object)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.astype(np.int64)
    taken = np.maximum(counts * budget // total - 2, 0)  # a few are held back to close the gap with
    gap = int(budget - (sizes * taken).sum())
    order = np.argsort(-sizes.astype(np.int64), kind="stable")
    close = min(2 * int(sizes.max()), CLOSE)
    for i in order:
        if gap > close and sizes[i]:
            more = min(counts[i] - taken[i], (gap - close) // sizes[i])
            taken[i] += more
            gap -= int(more * sizes[i])

    # Bit s of ``reached`` is set if some documents sum to s; each step keeps the
    # sums that it was the first to reach, which is enough to trace a sum back.
    reached, steps, wanted = 1, [], (1 << (gap + 1)) - 1
    for i in order[::-1]:
        left, part = min(counts[i] - taken[i], gap // sizes[i] if sizes[i] else 0), 1
        while left > 0 and not reached >> gap & 1:
            part = min(part, left)
            new = (reached << int(part * sizes[i])) & wanted & ~reached
            reached |= new
            steps.append((i, part, new))
            left, part = left - part, part * 2
    closest = reached.bit_length() - 1
    for i, part, new in reversed(steps):
        if new >> closest & 1:
            taken[i] += part
            closest -= int(part * sizes[i])
    return taken.astype(np.int64)


def mix_sources(docs: DataFrame, size: str, source: str, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times``: how often the mix takes each.

    The sources, in code-point order with null last, take their weights from
    ``weights`` in turn. A null size counts as 0. Documents are drawn by the
    hash of the whole row, so reruns agree; rows may lack an id or be repeated. One row
    per source passes through the driver. Columns with the new names are replaced.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in ("source_size", "target", "times")]
    draw = F.xxhash64(F.lit(seed), *others)
    slim = stored(docs.select(F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                              draw.alias("draw")), "mix-sizes")

    totals = sorted(slim.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda row: (row["source"] is None, (row["source"] or "").encode()))
    turn = [weights[i % len(weights)] for i in range(len(totals))]
    targets = target_sizes([row["size"] for row in totals], turn)
    plan = [(i, row["source"], row["size"], target, int(target // row["size"]) if row["size"] else 1)
            for i, (row, target) in enumerate(zip(totals, targets))]
    plan = spark.createDataFrame(
        plan, f"place int, source {slim.schema['source'].dataType.simpleString()}, source_size long, target double, passes int")
    budgets = {row["place"]: round(row["target"]) - row["passes"] * row["source_size"] for row in plan.collect()}

    # A size may be very common, so its documents are handled in 256 parts by hash.
    part = F.shiftright("draw", 56)
    slim = slim.join(F.broadcast(plan), slim["source"].eqNullSafe(plan["source"])).select("place", "size", "draw")
    parts = stored(slim.groupBy("place", "size", part.alias("part")).count(), "mix-parts")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = fit_budget(rows["size"].to_numpy(), rows["count"].to_numpy(), budgets[int(rows["place"].iloc[0])])
        return rows[["place", "size"]].assign(wanted=chosen)

    wanted = (parts.groupBy("place", "size").agg(F.sum("count").alias("count"))
              .groupBy("place").applyInPandas(fit, "place int, size long, wanted long"))
    before = F.sum("count").over(Window.partitionBy("place", "size").orderBy("part")) - F.col("count")
    open_ = (parts.join(wanted, ["place", "size"]).withColumn("still", F.col("wanted") - before)
             .where(F.col("still") > 0).drop("count"))
    # The last draw taken from each part sets the limit for the others; repeated rows share a draw.
    draws = (slim.withColumn("part", part).join(open_, ["place", "size", "part"])
             .groupBy("place", "size", "part", "still", "draw").agg(F.count("*").alias("ties")))
    in_order = Window.partitionBy("place", "size", "part").orderBy("draw")
    left = F.col("still") - (F.sum("ties").over(in_order) - F.col("ties"))
    last = F.row_number().over(Window.partitionBy("place", "size", "part").orderBy(F.desc("draw")))
    limits = stored(draws.withColumn("left", left).where("left > 0").withColumn("last", last).where("last = 1")
                    .select("place", "size", "part", F.col("draw").alias("limit"), F.least("left", "ties").alias("left"), "ties"),
                    "mix-limits")

    rows = (docs.select(F.struct(*others).alias("row"), F.col(source).alias("source"),
                        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), draw.alias("draw"))
            .withColumn("part", part))
    rows = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).drop("source")
    rows = rows.join(limits, ["place", "size", "part"], "left")
    more = F.coalesce((F.col("draw") <= F.col("limit")).cast("int"), F.lit(0))
    result = ["row.*", "source_size", "target"]
    tied = F.coalesce((F.col("draw") == F.col("limit")) & (F.col("left") < F.col("ties")), F.lit(False))
    mixed = rows.where(~tied).select(*result, (F.col("passes") + more).alias("times"))
    if limits.where("left < ties").isEmpty():
        return mixed
    # Of rows that are all alike any will do: they are counted, and written out again in blocks.
    alike = rows.where(tied).groupBy("draw").agg(*[F.first(c).alias(c) for c in (
        "row", "source_size", "target", "passes", "left", "ties")])
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ties") - 1, F.lit(BLOCK).cast("long"))).alias("start")
    blocks = alike.select("*", starts).repartition("draw", "start")
    nth = F.explode(F.sequence("start", F.least(F.col("start") + BLOCK, "ties") - 1)).alias("nth")
    return mixed.unionByName(blocks.select("*", nth).select(
        *result, (F.col("passes") + (F.col("nth") < F.col("left")).cast("int")).alias("times")))
