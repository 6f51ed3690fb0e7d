"""Row selection per key and dense surrogate keys, without single-partition steps.

``first_per_key`` keeps one row per key. Rows are dealt by key before they are
sorted, so each task sorts its share of the keys and never a whole input split.

``assign_dense_keys`` numbers rows 1..N without a global window: rows are cut
into buckets (ranges of the first ordering column, or hashes when any order
will do), numbered within each bucket, and shifted by the sizes of the
buckets before them. Only one row per bucket reaches the driver or a
broadcast, and the bucket count is a parameter, so both stay bounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from spokewise.session import materialise


def _sort_columns(df: DataFrame, order: list) -> list[Column]:
    cols = []
    for item in order:
        name, direction = (item, "asc") if not isinstance(item, tuple) else item
        c = F.col(name) if isinstance(name, str) else name
        cols.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return cols


def first_per_key(df: DataFrame, keys: list, order: list) -> DataFrame:
    """One row per key: the first by ``order`` (NULLs last).

    Columns not named in ``order`` break remaining ties in their table order,
    so the choice never depends on partitioning.
    """
    cols = df.columns
    named = {o if isinstance(o, str) else o[0] for o in order}
    full_order = list(order) + [c for c in cols if c not in named]
    key_exprs = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*key_exprs).orderBy(*_sort_columns(df, full_order))
    return df.repartition(*key_exprs).withColumn("_first", F.row_number().over(w)) \
        .where(F.col("_first") == 1).drop("_first")


def _range_bucket(value: Column, bounds: list) -> Column:
    """Index of the range a value falls in: the number of bounds below it."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.when(value.isNull(), F.lit(-1)).otherwise(F.size(F.filter(arr, lambda b: b < value)))


def _buckets(df: DataFrame, order_cols: list, n: int, by_range: bool) -> Column:
    if not by_range:
        return F.pmod(F.xxhash64(*order_cols), F.lit(n))
    first = order_cols[0]
    dtype = df.select(first).schema.fields[0].dataType
    value = F.unix_date(first) if isinstance(dtype, DateType) else first
    levels = [i / n for i in range(1, n)]
    row = df.select(F.percentile_approx(value, levels, 10000).alias("q")).first()
    bounds = sorted(set(row["q"] or [])) if row is not None else []
    return _range_bucket(value, bounds)


def running_total(df: DataFrame, out: str, order: list, weight: Column | None = None,
                  partition_by: list[str] | None = None, buckets: int | None = None,
                  by_range: bool = True) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (default 1) in ``order``
    within ``partition_by``, inclusive of the current row.

    Rows are cut into buckets (ranges of the first ordering column, or hashes),
    summed within each bucket by a window, and shifted by the totals of the
    buckets before them; the per-bucket totals are the only small side.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = list(partition_by or [])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w_col = F.lit(1) if weight is None else weight
    tagged = (df.withColumn("_bucket", _buckets(df, order_cols, n, by_range).cast("int"))
              .withColumn("_w", w_col))
    within = (Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0))
    summed = tagged.withColumn("_run", F.sum("_w").over(within))
    sizes = tagged.groupBy(*parts, "_bucket").agg(F.sum("_w").alias("_n"))
    # One row per partition and bucket: the running offsets are a small window.
    offsets = sizes.select(
        *parts, "_bucket",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    of = {c: f"_of_{c}" for c in (*parts, "_bucket")}  # a NULL partition has offsets too
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(o)) for c, o in of.items()])
    return (summed.join(F.broadcast(offsets.withColumnsRenamed(of)), same)
            .withColumn(out, F.col("_offset") + F.col("_run"))
            .drop("_bucket", "_w", "_run", "_offset", *of.values()))


def assign_dense_keys(df: DataFrame, key: str, order: list, start: int = 1,
                      buckets: int | None = None, by_range: bool = True,
                      partition_by: list[str] | None = None) -> DataFrame:
    """Add ``key`` numbering rows ``start``, ``start``+1, ... in ``order``
    (restarting within each ``partition_by`` group).

    With ``by_range`` the numbers follow ``order`` exactly (the first column
    must be numeric or a date); otherwise any dense numbering is produced,
    bucketed by a hash of the ordering columns. ``order`` must identify rows
    uniquely for the result to be repeatable.
    """
    numbered = running_total(df, "_position", order, None, partition_by, buckets, by_range)
    out = numbered.withColumn(key, (F.col("_position") + F.lit(start - 1)).cast("bigint")) \
        .drop("_position")
    return out.select([key] + [c for c in df.columns if c != key])


def write_dense_keys(df: DataFrame, key: str, order: list, start: int = 1) -> DataFrame:
    """``assign_dense_keys`` without ``by_range``, for tables of any size.

    Rows are computed, shuffled and sorted once, and written with their place.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(n)).cast("int")).repartitionById(n, F.col("_part"))
    placed = dealt.sortWithinPartitions(*order).drop("_part").withColumn("_place", F.monotonically_increasing_id())
    return dense_from_partitions(materialise(placed, "keyed"), "_place", key, start)


def dense_from_partitions(written: DataFrame, number: str, key: str, start: int = 1) -> DataFrame:
    """Replace ``number``, a ``monotonically_increasing_id`` stored with the rows,
    by ``key`` numbering them ``start``, ``start``+1, ... in the same order.

    Such an id holds the partition above its 33 low bits and the place in it below.
    Only the row count of each partition reaches the driver; no row is moved.
    """
    part = F.shiftright(number, 33)
    sizes = {r["part"]: r["count"] for r in written.groupBy(part.alias("part")).count().collect()}
    before = [start]
    for i in range(max(sizes, default=0)):
        before.append(before[-1] + sizes.get(i, 0))
    place = F.col(number) - F.shiftleft(part, 33)
    return written.select((F.lit(before)[part.cast("int")] + place).cast("bigint").alias(key),
                          *[c for c in written.columns if c != number])
