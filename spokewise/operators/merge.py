"""Upserts on plain Parquet: insert new keys, update changed rows, never delete.

Parquet tables cannot be updated in place, so an upsert is one full outer join
of the current table with the reduced source, producing the next version of
the table plus an ``action`` per row (INSERT, UPDATE, UNCHANGED, or RETAINED
for target rows the source no longer carries). Keys match NULL to NULL and
attributes are compared as typed with null-safe equality, so no value hides
behind a text hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.keys import assign_dense_keys, first_per_key
from spokewise.session import materialise

INSERT, UPDATE, UNCHANGED, RETAINED = "INSERT", "UPDATE", "UNCHANGED", "RETAINED"
RESTAMPED = "RESTAMPED"  # only bookkeeping columns differ: written, but no update


def reduce_source(source: DataFrame, keys: list) -> DataFrame:
    """One source row per key: exact repeats once, otherwise the first row in
    ascending order of its columns (NULLs last)."""
    return first_per_key(source, keys, list(source.columns))


def differs(left: dict, right: dict, tracked: list[str]) -> Column:
    """True when any tracked column differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b,
                  [~F.col(left[c]).eqNullSafe(F.col(right[c])) for c in tracked], F.lit(False))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], tracked: list[str],
           run_ts=None, updated_col: str | None = None, bookkeeping: tuple = ()) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Returns the merged table with an ``action`` column. Matched rows take the
    source's values; target-only columns (surrogate keys, creation stamps) are
    kept. ``updated_col`` is set to ``run_ts`` on updated rows. A change of
    ``bookkeeping`` columns alone is taken over without counting as an update.
    """
    t = {c: f"_t_{c}" for c in target.columns}
    s = {c: f"_s_{c}" for c in source.columns}
    tgt = target.select([F.col(c).alias(t[c]) for c in target.columns]).withColumn("_in_t", F.lit(True))
    src = reduce_source(source, keys)
    src = src.select([F.col(c).alias(s[c]) for c in source.columns]).withColumn("_in_s", F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(t[k]).eqNullSafe(F.col(s[k])) for k in keys])
    joined = tgt.join(src, cond, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    action = (F.when(~in_t, F.lit(INSERT)).when(~in_s, F.lit(RETAINED))
              .when(differs(t, s, tracked), F.lit(UPDATE))
              .when(differs(t, s, list(bookkeeping)), F.lit(RESTAMPED)).otherwise(F.lit(UNCHANGED)))
    joined = joined.withColumn("_action", action)
    take_source = F.col("_action").isin(INSERT, UPDATE, RESTAMPED)
    cols = []
    for c in target.columns:
        if c in source.columns:
            cols.append(F.when(take_source, F.col(s[c])).otherwise(F.col(t[c])).alias(c))
        elif c == updated_col:
            cols.append(F.when(F.col("_action") == UPDATE, F.lit(run_ts).cast("timestamp"))
                        .otherwise(F.col(t[c])).alias(c))
        else:
            cols.append(F.col(t[c]).alias(c))
    extra = [F.col(s[c]).alias(c) for c in source.columns if c not in target.columns]
    return joined.select(*cols, *extra, F.col("_action").alias("action"))


def merge_counts(merged: DataFrame, name_col: str = "table_name", name: str | None = None) -> DataFrame:
    """Inserted, updated and unchanged row counts of one merge."""
    out = merged.agg(
        F.count_if(F.col("action") == INSERT).alias("rows_inserted"),
        F.count_if(F.col("action") == UPDATE).alias("rows_updated"),
        F.count_if(F.col("action") == UNCHANGED).alias("rows_unchanged"))
    if name is not None:
        out = out.select(F.lit(name).alias(name_col), "*")
    return out


def upsert_dimension(target: DataFrame, source: DataFrame, natural_key: str, surrogate: str,
                     new_key_order: list, tracked: list[str], run_ts) -> DataFrame:
    """Type-1 dimension upsert: members keep surrogate key and ``created_at``;
    changed members get ``updated_at``; new members get keys above the maximum."""
    src = source.drop(surrogate, "created_at", "updated_at")
    merged = upsert(target, src, [natural_key], tracked, run_ts, updated_col="updated_at")
    # Written once: old and new members are taken from it separately.
    merged = materialise(merged.withColumn(
        "created_at", F.when(F.col("action") == INSERT, F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("created_at"))), "merge")
    top = target.agg(F.max(surrogate)).first()[0] or 0
    existing = merged.where(F.col("action") != INSERT)
    inserts = assign_dense_keys(merged.where(F.col("action") == INSERT).drop(surrogate),
                                surrogate, new_key_order, start=top + 1)
    return existing.unionByName(inserts)


def line_state_per_batch(cleansed: DataFrame, key: list, batch_col: str = "dwh_batch_id",
                         extracted_col: str = "dwh_extracted_at") -> DataFrame:
    """The row that each batch leaves for each line key it holds.

    The latest extract time wins, then the first row in ascending order of its
    columns. The key is added as ``_k0``, ``_k1``, ...
    """
    names = [f"_k{i}" for i in range(len(key))]
    cols = [c for c in cleansed.columns if c not in (extracted_col, "rows_updates")]
    keyed = cleansed.select(*[k.alias(n) for k, n in zip(key, names)], *cleansed.columns)
    within_batch = Window.partitionBy(*names, batch_col).orderBy(
        F.col(extracted_col).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in cols])
    return keyed.withColumn("_pick", F.row_number().over(within_batch)).where(F.col("_pick") == 1).drop("_pick")


def latest_line_state(cleansed: DataFrame, key: list, batch_col: str = "dwh_batch_id",
                      extracted_col: str = "dwh_extracted_at",
                      compare: list[str] | None = None) -> DataFrame:
    """Latest state per line key after applying batches in ascending order.

    Within a batch, one row per line wins (see ``line_state_per_batch``).
    ``rows_updates`` counts later batches
    whose row differed from the state before them in the ``compare`` columns.
    The result equals applying the batches one by one as upserts. Rows that are
    such a state already bring their ``rows_updates`` along.

    Rows are shuffled once, by key, and sorted once.
    """
    return _state_of_dealt_lines(cleansed.repartition(*key), key, batch_col, extracted_col, compare)


def numbered_line_state(cleansed: DataFrame, key: list, number: str) -> DataFrame:
    """``latest_line_state`` with a ``number`` per line for ``keys.dense_from_partitions``.

    Lines are dealt by a hash of their key and numbered in key order where they
    are sorted anyway, so the numbers cost no further shuffle and repeat in a rerun.
    """
    n = int(cleansed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")
    dealt = cleansed.withColumn("_part", part).repartitionById(n, F.col("_part"))
    state = _state_of_dealt_lines(dealt, [F.col("_part"), *key])
    return state.drop("_part").withColumn(number, F.monotonically_increasing_id())


def _state_of_dealt_lines(cleansed: DataFrame, key: list, batch_col: str = "dwh_batch_id",
                          extracted_col: str = "dwh_extracted_at", compare: list[str] | None = None) -> DataFrame:
    """``latest_line_state`` of rows that are partitioned by their key.

    All windows follow the order of the first one, which needs the only sort.
    """
    if "rows_updates" not in cleansed.columns:
        cleansed = cleansed.withColumn("rows_updates", F.lit(0))
    cols = [c for c in cleansed.columns if c not in (extracted_col, "rows_updates")]
    compare = compare or [c for c in cols if c != batch_col]
    per_batch = line_state_per_batch(cleansed, key, batch_col, extracted_col)
    by_batch = Window.partitionBy(*[f"_k{i}" for i in range(len(key))]).orderBy(batch_col)
    row = F.struct(*[F.col(c) for c in compare])
    prev = F.lag(row).over(by_batch)
    changed = F.when(prev.isNotNull() & ~row.eqNullSafe(prev), 1).otherwise(0)
    # The running sum is the whole key's sum on its last row, the only one kept.
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = (per_batch.withColumn("_changed", changed)
             .withColumn("_later", F.lead(F.lit(1)).over(by_batch))
             .withColumn("rows_updates", F.sum(F.col("_changed") + F.col("rows_updates")).over(so_far).cast("int"))
             .where(F.col("_later").isNull()))
    return state.select(*cols, "rows_updates")


def advance_line_state(state: DataFrame, cleansed: DataFrame, key: list, batch_col: str = "dwh_batch_id",
                       extracted_col: str = "dwh_extracted_at") -> DataFrame:
    """The new state of the lines that ``cleansed`` has later batches of.

    ``state`` is an earlier result of ``latest_line_state``. Batches up to a
    line's stored one were applied before and change nothing.
    """
    names = [f"_k{i}" for i in range(len(key))]

    def same(left: DataFrame, right: DataFrame) -> Column:
        return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[f"{n}_"]) for n in names])

    def keys(table: DataFrame, *more: Column) -> DataFrame:
        return table.select(*[k.alias(f"{n}_") for k, n in zip(key, names)], *more)

    def keyed(table: DataFrame) -> DataFrame:
        return table.select("*", *[k.alias(n) for k, n in zip(key, names)])

    stored, delivered = keyed(state), keyed(cleansed)
    applied = keys(state, F.col(batch_col).alias("_applied"))
    later = delivered.join(applied, same(delivered, applied) & (delivered[batch_col] <= applied["_applied"]),
                           "left_anti").drop(*names)
    new_keys = keys(later)
    before = stored.join(new_keys, same(stored, new_keys), "left_semi").select(
        *[c for c in cleansed.columns if c != extracted_col], "rows_updates")
    return latest_line_state(
        later.withColumn("rows_updates", F.lit(0)).unionByName(before, allowMissingColumns=True), key,
        batch_col, extracted_col)
