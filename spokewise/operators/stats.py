"""Exact interpolated percentiles without holding a column in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task's memory. Here rows are first counted per value, so a value that most rows
share is one row from then on; a distributed running count over the values then
tells which ranks each of them covers, and the two ranks next to every requested
level are interpolated: the linear-interpolation percentile, for any column size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.keys import running_total
from spokewise.session import materialise


def exact_percentiles(df: DataFrame, col: str, levels) -> list[float | None]:
    """Linear-interpolation percentiles of the non-NULL values of ``col``.

    Returns one value per level (``None`` when the column has no values).
    """
    return exact_percentiles_by(df, [], col, levels).get((), [None for _ in levels])


def exact_percentiles_by(df: DataFrame, groups: list[str], col: str, levels) -> dict:
    """Linear-interpolation percentiles of ``col`` within each group.

    One distributed ranking serves every group; only the group sizes and the
    values next to each level reach the driver. Returns
    ``{group tuple: [value per level]}`` for groups with at least one value.
    """
    values = df.select(*groups, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = materialise(values.groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    sizes = {tuple(r[g] for g in groups): r["size"]
             for r in counts.groupBy(*groups).agg(F.sum("n").alias("size")).collect() if r["size"]}
    if not sizes:
        return {}
    # The ranks around each level: one row per group and rank, a bounded broadcast.
    wanted = {key + (rank,) for key, n in sizes.items() for p in levels
              for rank in (math.floor((n - 1) * p) + 1, math.ceil((n - 1) * p) + 1)}
    names = [f"_g{i}" for i in range(len(groups))]
    schema = counts.select(*[F.col(g).alias(n) for g, n in zip(groups, names)]).schema.add("rank", "long")
    picks = df.sparkSession.createDataFrame(sorted(wanted, key=str), schema)
    ranked = running_total(counts, "last", ["v"], F.col("n"), partition_by=groups)
    inside = (F.col("rank") <= F.col("last")) & (F.col("rank") > F.col("last") - F.col("n"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(n)) for g, n in zip(groups, names)], inside)
    found = {tuple(r[n] for n in names) + (r["rank"],): r["v"]
             for r in ranked.join(F.broadcast(picks), same).collect()}

    def level(key: tuple, p: float) -> float:
        h = (sizes[key] - 1) * p
        low, high = found[key + (math.floor(h) + 1,)], found[key + (math.ceil(h) + 1,)]
        return low + (h - math.floor(h)) * (high - low)

    return {key: [level(key, p) for p in levels] for key in sizes}
