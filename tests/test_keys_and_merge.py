"""Per-key selection, dense keys, upserts and the batch-ordered line state."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokewise import session
from spokewise.operators import keys, merge, quality, profile
from spokewise.operators.stats import exact_percentiles, exact_percentiles_by
from spokewise.plans import warehouse
from spokewise.plans.layers import Layers
from spokewise.sources.schemas import SOURCE_SCHEMAS


def test_dense_keys_equal_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 10007).alias("v"), F.col("id"))
    got = keys.assign_dense_keys(df, "k", ["v", "id"], buckets=7)
    ref = df.withColumn("k", F.row_number().over(Window.orderBy("v", "id")))
    assert got.select("k", "v", "id").exceptAll(ref.select("k", "v", "id")).count() == 0
    assert got.count() == 5000


def test_hash_keys_are_dense_and_distinct(spark):
    df = spark.range(0, 1000).select(F.concat(F.lit("SO"), F.col("id").cast("string")).alias("o"))
    got = keys.assign_dense_keys(df, "k", ["o"], by_range=False, start=11)
    stats = got.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(stats) == (11, 1010, 1000)


def test_running_total_within_groups(spark):
    df = spark.createDataFrame([(g, i, i) for g in ("a", "b") for i in range(1, 101)],
                               "g string, i int, w int")
    got = keys.running_total(df, "s", ["i"], F.col("w"), partition_by=["g"], buckets=5)
    assert {(r.g, r.i, r.s) for r in got.collect()} == \
        {(g, i, i * (i + 1) // 2) for g in ("a", "b") for i in range(1, 101)}


def test_upsert_actions(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    source = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (4, "d")], "id int, v string")
    out = {r.id: (r.v, r.action) for r in merge.upsert(target, source, ["id"], ["v"]).collect()}
    assert out == {1: ("a", "UNCHANGED"), 2: ("B", "UPDATE"), 3: ("c", "RETAINED"),
                   4: ("d", "INSERT")}


def test_upsert_null_keys_match(spark):
    target = spark.createDataFrame([(None, "a")], "id int, v string")
    source = spark.createDataFrame([(None, "a")], "id int, v string")
    assert [r.action for r in merge.upsert(target, source, ["id"], ["v"]).collect()] == ["UNCHANGED"]


def test_dimension_upsert_keeps_keys(spark):
    ts0, ts1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    target = spark.createDataFrame([(1, 10, "x", ts0, None), (2, 20, "y", ts0, None)],
                                   "k long, id int, name string, created_at timestamp, updated_at timestamp")
    source = spark.createDataFrame([(10, "x"), (20, "Y"), (5, "z")], "id int, name string")
    out = merge.upsert_dimension(target, source, "id", "k", ["id"], ["name"], ts1)
    got = {r.id: (r.k, r.action, r.created_at, r.updated_at) for r in out.collect()}
    assert got[10] == (1, "UNCHANGED", ts0, None)
    assert got[20] == (2, "UPDATE", ts0, ts1)
    assert got[5] == (3, "INSERT", ts1, None)


def test_line_state_follows_batches(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("SO1", "p", 1, 100, t), ("SO1", "P", 1, 200, t), ("SO1", "p", 2, 300, t),
            ("SO2", "q", 5, 100, t), ("SO2", "q", 5, 200, t), ("SO2", "q", 5, 200, t),
            (None, "r", 7, 100, t)]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_quantity int, "
                                     "dwh_batch_id long, dwh_extracted_at timestamp")
    out = merge.latest_line_state(df, [F.col("sls_ord_num"), F.upper("sls_prd_key")])
    got = {(r.sls_ord_num, r.sls_prd_key.upper()): (r.sls_quantity, r.dwh_batch_id, r.rows_updates)
           for r in out.collect()}
    assert got == {("SO1", "P"): (2, 300, 2), ("SO2", "Q"): (5, 200, 0), (None, "R"): (7, 100, 0)}


def test_line_state_takes_one_shuffle_and_one_sort(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(f"SO{i % 40}", "pP"[i % 2], i, 100 + i % 3, t) for i in range(200)]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_quantity int, "
                                     "dwh_batch_id long, dwh_extracted_at timestamp")
    key = [F.col("sls_ord_num"), F.upper("sls_prd_key")]
    state, numbered = merge.latest_line_state(df, key), merge.numbered_line_state(df, key, "line")
    for result in (state, numbered):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
    keyed = keys.dense_from_partitions(numbered, "line", "k")
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 41))
    assert not state.exceptAll(keyed.drop("k")).count() and state.count() == 40
    assert not keyed.exceptAll(keys.dense_from_partitions(numbered, "line", "k")).count()
    assert keys.dense_from_partitions(numbered.limit(0), "line", "k").isEmpty()


def test_rows_are_dealt_before_they_are_sorted(spark):
    df = spark.range(300).selectExpr("id % 100 as k", "id as v", "cast(id % 7 as string) as t")
    first = keys.first_per_key(df, ["k"], ["v"])
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Exchange ")  # the root comes first
    assert {(r.k, r.v) for r in first.collect()} == {(i, i) for i in range(100)}
    written = keys.write_dense_keys(df, "n", [F.col("k"), F.col("v")], start=11)
    lazy = keys.assign_dense_keys(df, "n", ["k", "v"], start=11, by_range=False)
    assert written.count() == 300 and not written.exceptAll(lazy).count()


def test_duplicate_groups_and_surplus(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k int")
    assert quality.duplicate_groups(df, ["k"]).first()[0] == 2
    counts = profile.duplicate_counts(df, "t", ["k"]).first()
    assert (counts.rows, counts.surplus_rows, counts.surplus_keys) == (6, 3, 2)


def test_exact_percentiles_match_interpolation(spark):
    from spokewise.operators.stats import exact_percentiles
    vals = [10, 20, 40, 100]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "g int")
    got = exact_percentiles(df, "g", [0.5, 0.9])
    assert abs(got[0] - 30.0) < 1e-9 and abs(got[1] - 82.0) < 1e-9
    rows = [((i * 37) % 101 / 7.0,) for i in range(1000)]
    big = spark.createDataFrame(rows, "x double")
    got = exact_percentiles(big, "x", [0.0, 0.3, 0.7, 1.0])
    ref = big.agg(F.percentile("x", [0.0, 0.3, 0.7, 1.0])).first()[0]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, ref))


def test_percentiles_of_mostly_equal_values(spark):
    values = [7.0] * 900 + [float(i) for i in range(100)]
    table = spark.createDataFrame([("a" if i % 3 else None, v) for i, v in enumerate(values)] + [("a", None)],
                                  "g string, v double")
    levels = [0.0, 0.05, 0.5, 0.9, 0.975, 1.0]
    assert exact_percentiles(table, "v", levels) == pytest.approx(np.percentile(values, [100 * p for p in levels]))
    found = exact_percentiles_by(table, ["g"], "v", levels)
    for group, own in (("a", [v for i, v in enumerate(values) if i % 3]), (None, values[::3])):
        assert found[(group,)] == pytest.approx(np.percentile(own, [100 * p for p in levels]))
    assert exact_percentiles(table.limit(0), "v", [0.5]) == [None]


def test_a_merge_is_counted_while_it_is_written(spark):
    kind = "id int, name string"
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], kind)
    source = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (5, "e")], kind)
    written, counts = warehouse.write_merge(merge.upsert(stored, source, ["id"], ["name"]))
    assert counts == {"INSERT": 2, "UPDATE": 1, "RESTAMPED": 0, "UNCHANGED": 1, "RETAINED": 1}
    assert {r.action: r["count"] for r in written.groupBy("action").count().collect()} == {a: n for a, n in counts.items() if n}
    written, counts = warehouse.write_merge(merge.upsert(stored.limit(0), source.limit(0), ["id"], ["name"]))
    assert written.isEmpty() and set(counts.values()) == {0}


def test_shuffles_get_partitions_for_their_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PART", 10)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    lines = [(f"SO{i}", "P1", 1, 20240101, 20240108, 20240113, 5, 1, 5, 20240108, None) for i in range(990)]
    sales = spark.createDataFrame(lines, SOURCE_SCHEMAS["crm_sales_details"])
    others = {n: spark.createDataFrame([], s) for n, s in SOURCE_SCHEMAS.items() if n != "crm_sales_details"}
    fact = Layers(spark, "", extracts={**others, "crm_sales_details": sales}).fact_sales
    assert {r.sales_key for r in fact.collect()} == set(range(1, 991))
    assert len(fact.inputFiles()) > 50 and spark.conf.get(name) == before
    with pytest.raises(ValueError), session.partitions_for(sales):
        assert spark.conf.get(name) == "99"
        raise ValueError
    assert spark.conf.get(name) == before
