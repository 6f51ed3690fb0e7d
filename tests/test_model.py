"""Splits, folds, metrics, tiers and a model on data with a planted signal.

All rows here are made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from spokewise.operators import model as ml


def _customers(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        churned = 1 if i % 4 == 0 else 0
        recency = rnd.randint(300, 700) if churned else rnd.randint(0, 200)
        rows.append((i, recency if i % 53 else None, rnd.randint(1, 9), float(rnd.randint(10, 900)),
                     float(rnd.randint(10, 100)), rnd.randint(-5, 1500), rnd.randint(18, 80),
                     ["Male", "Female", None][i % 3], ["Single", "Married"][i % 2],
                     ["Australia", "Canada", "France", None][i % 4 if i % 7 else 0], churned))
    return spark.createDataFrame(rows, "customer_id long, recency_days int, frequency int, "
                                       "monetary double, avg_order_value double, tenure_days int, "
                                       "age int, gender string, marital_status string, "
                                       "country string, churned int")


def test_split_is_exact_and_repeatable(spark):
    df = _customers(spark)
    a = ml.stratified_split(df)
    sizes = {(r.churned, r.split): r["count"] for r in a.groupBy("churned", "split").count().collect()}
    assert sizes[(1, "test")] == 30 and sizes[(0, "test")] == 90
    b = ml.stratified_split(df.repartition(7))
    assert a.select("customer_id", "split").exceptAll(b.select("customer_id", "split")).count() == 0


def test_folds_balanced(spark):
    folds = ml.stratified_folds(_customers(spark), k=5)
    per = folds.groupBy("churned", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per if r.churned == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_metrics_match_brute_force(spark):
    rows = [(i % 2, (i * 37 % 11) / 10.0) for i in range(200)]
    df = spark.createDataFrame(rows, "label int, probability double")
    m = {r["class"]: r for r in ml.classification_metrics(df).collect()}
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    u = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert math.isclose(m["all"].roc_auc, u / (len(pos) * len(neg)))
    tp = sum(1 for y, p in rows if y == 1 and p >= 0.5)
    fp = sum(1 for y, p in rows if y == 0 and p >= 0.5)
    assert m["1"].tp == tp and m["1"].fp == fp
    assert math.isclose(m["1"].precision, tp / (tp + fp))
    assert m["0"].support + m["1"].support == 200


def test_quantile_and_threshold_tiers(spark):
    df = spark.createDataFrame([(i, i / 10.0) for i in range(1, 11)] + [(11, None)],
                               "customer_id int, p double")
    tiers = {r.customer_id: r.risk_tier for r in ml.quantile_tiers(df, "p").collect()}
    assert [tiers[i] for i in range(1, 12)] == ["Low"] * 7 + ["Medium"] * 2 + ["High", None]
    t = spark.createDataFrame([(0.2499,), (0.25,), (0.5,)], "p double")
    assert [r[0] for r in t.select(ml.threshold_tiers(F.col("p"))).collect()] == ["Low", "Medium", "High"]


def test_validation_reasons(spark):
    df = spark.createDataFrame([(1, None, 1, 1.0, 1.0, -1, 130, "a", "b", "c"),
                                (2, 1, 1, 1.0, 1.0, 1, 30, "x", "y", "z")],
                               "request_id long, recency_days int, frequency int, monetary double, "
                               "avg_order_value double, tenure_days int, age int, gender string, "
                               "marital_status string, country string")
    out = {r.request_id: (r.valid, r.reasons) for r in ml.validate_features(df).collect()}
    assert out[1] == (False, ["missing:recency_days", "negative:tenure_days", "age_out_of_range"])
    assert out[2] == (True, [])


def test_planted_signal_and_reload(spark, tmp_path):
    df = _customers(spark, n=800)
    split = ml.stratified_split(df)
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    model = ml.fit_pipeline(train, ml.random_forest(42, trees=20, depth=5))
    scored = ml.churn_probability(model, test)
    auc = ml.roc_auc(scored.select(F.col("churned").alias("label"),
                                   F.col("probability_churn").alias("probability"))).first()[0]
    assert auc > 0.9
    path = str(tmp_path / "model")
    ml.save_model(model, path)
    again = ml.churn_probability(ml.load_model(path), test)
    a = {r.customer_id: r.probability_churn for r in scored.collect()}
    b = {r.customer_id: r.probability_churn for r in again.collect()}
    assert a == b
    imp = ml.importances(model)
    assert abs(sum(v for _, v in imp) - 1.0) < 1e-9 and imp[0][0] == "recency_days"
    # An unseen country encodes as all zeros rather than failing.
    odd = test.limit(1).withColumn("country", F.lit("Atlantis"))
    assert ml.churn_probability(model, odd).count() == 1


def _observe_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}


def test_a_fitted_forest_scores_after_an_observed_query(spark):
    _observe_a_query(spark)
    rows = _customers(spark, 100)
    model = ml.fit_pipeline(rows, ml.random_forest(1, trees=2, depth=2))
    assert ml.churn_probability(model, rows).where("probability_churn between 0 and 1").count() == 100


def test_classifiers_share_the_encoding_of_each_fold(spark, monkeypatch):
    prepared, encodings = ml.preprocessing_stages, []
    monkeypatch.setattr(ml, "preprocessing_stages", lambda *args: encodings.append(1) or prepared(*args))
    _observe_a_query(spark)
    folds = ml.materialise(ml.stratified_folds(_customers(spark, 200), k=2).coalesce(1), "folds")
    compared = [ml.Candidate("logistic_regression", True, lambda: ml.logistic_regression(200)),
                ml.Candidate("gradient_boosting", False, lambda: ml.gradient_boosting(1, 3, 3))]
    found = ml.cross_validate(folds, compared, 2)
    assert len(encodings) == 2 and [len(found[c.name]) for c in compared] == [2, 2]
    for c in compared:
        model = ml.fit_pipeline(folds.where("fold != 0"), c.build(), c.weighted)
        alone = ml.fold_metrics(ml.churn_probability(model, folds.where("fold = 0")))
        assert found[c.name][0] == pytest.approx(alone)


def test_density_integrates_to_one(spark):
    from spokewise.operators import profile
    df = spark.createDataFrame([(float(i % 17),) for i in range(500)], "v double")
    curve = sorted((r.x, r.density) for r in profile.density_curve(df, ["v"], 200).collect())
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:]))
    assert 0.85 < area < 1.0


def test_density_equals_the_sum_of_kernels(spark):
    from spokewise.operators import profile
    rnd = random.Random(3)
    values = [rnd.gauss(50, 12) for _ in range(400)] + [60.0] * 100
    mean = sum(values) / len(values)
    width = 1.06 * math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1)) * len(values) ** -0.2
    curve = profile.density_curve(spark.createDataFrame([(v,) for v in values], "v double"), ["v"], 20).collect()
    exact = {r.x: sum(math.exp(-0.5 * ((r.x - v) / width) ** 2) for v in values)
             / (len(values) * width * math.sqrt(2 * math.pi)) for r in curve}
    assert len(curve) == 20 and all(abs(r.density - exact[r.x]) < 1e-4 * max(exact.values()) for r in curve)


def test_first_trees_equal_a_shorter_fit(spark):
    rows = _customers(spark, 200)

    def scores(model):
        return [round(r.p, 9) for r in ml.churn_probability(model, rows, "p").orderBy("customer_id").collect()]

    long, short = (ml.fit_pipeline(rows, ml.gradient_boosting(3, n, 2, 0.1, 1, 0.8), False) for n in (6, 3))
    long.stages[-1] = ml.first_trees(long.stages[-1], 3)
    assert scores(long) == scores(short)
