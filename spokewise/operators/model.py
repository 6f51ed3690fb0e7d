"""Churn model: splits, folds, preprocessing, MLlib classifiers, metrics, tiers.

Training, scoring and evaluation stay distributed: preprocessing statistics
(medians, modes, class counts) are small aggregates, the classifiers are
MLlib estimators, and the metrics are grouped counts. Only model parameters
and a handful of statistics reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.operators.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from spokewise.operators.keys import assign_dense_keys, running_total
from spokewise.operators.stats import exact_percentiles, exact_percentiles_by
from spokewise.session import materialise

TRAIN, TEST = "train", "test"
FEATURES_COL = "features"
WEIGHT_COL = "class_weight"


# -- splits and folds -------------------------------------------------------

def _seeded_rank(df: DataFrame, id_col: str, label: str, seed: int) -> DataFrame:
    """Rank rows within each label by a seeded hash of the id (1..n_label).

    The order depends only on the ids and the seed, never on partitioning.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    return assign_dense_keys(hashed, "_rank", ["_h", id_col], by_range=False,
                             partition_by=[label])


def stratified_split(df: DataFrame, id_col: str = "customer_id", label: str = LABEL,
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly round(test_fraction * n) rows of each label as test (halves up)."""
    ranked = _seeded_rank(df, id_col, label, seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5))
    # One row per label value: a bounded broadcast.
    j = ranked.join(F.broadcast(sizes), label)
    return j.withColumn("split", F.when(F.col("_rank") <= cut, TEST).otherwise(TRAIN)) \
        .drop("_h", "_rank", "_n")


def stratified_folds(df: DataFrame, id_col: str = "customer_id", label: str = LABEL,
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold 0..k-1; within a label, fold sizes differ by at most one."""
    ranked = _seeded_rank(df, id_col, label, seed + 1)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


# -- preprocessing ----------------------------------------------------------

def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def fill_statistics(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES):
    """Training medians (interpolated, from one distributed ranking of all
    numeric inputs) and modes (ties to the smallest value) of the categorical
    ones; only these few values reach the driver."""
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in numeric])).alias("p")).select("p.*")
    medians = exact_percentiles_by(long, ["feature"], "value", [0.5])
    row = train.agg(*[F.mode(F.col(c), True).alias(c) for c in categorical]).first()
    stats = {c: medians.get((c,), [None])[0] for c in numeric}
    stats.update({c: row[c] for c in categorical})
    return stats


def preprocessing_stages(train: DataFrame, numeric=NUMERIC_FEATURES,
                         categorical=CATEGORICAL_FEATURES) -> list:
    """Median and mode filling, standardising and one-hot encoding.

    The fills are fitted here on the training rows and stored as SQL, so they
    travel with the saved pipeline. Unseen categories encode as all zeros.
    """
    stats = fill_statistics(train, numeric, categorical)
    fills = [f"coalesce(CAST({c} AS DOUBLE), {_sql_literal(stats[c])}) AS _num_{c}"
             for c in numeric]
    fills += [f"coalesce({c}, {_sql_literal(stats[c])}) AS _cat_{c}" for c in categorical]
    impute = SQLTransformer(statement="SELECT *, " + ", ".join(fills) + " FROM __THIS__")
    num_vec = VectorAssembler(inputCols=[f"_num_{c}" for c in numeric], outputCol="_num_vec")
    scaler = StandardScaler(inputCol="_num_vec", outputCol="_num_scaled", withMean=True,
                            withStd=True)
    indexer = StringIndexer(inputCols=[f"_cat_{c}" for c in categorical],
                            outputCols=[f"_idx_{c}" for c in categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=[f"_idx_{c}" for c in categorical],
                            outputCols=[f"_ohe_{c}" for c in categorical], dropLast=True)
    assemble = VectorAssembler(inputCols=["_num_scaled"] + [f"_ohe_{c}" for c in categorical],
                               outputCol=FEATURES_COL)
    return [impute, num_vec, scaler, indexer, encoder, assemble]


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Weight n / (classes * n_class) per row, so both classes weigh the same."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = F.sum("_nc").over(Window.partitionBy())
    classes = F.count(F.lit(1)).over(Window.partitionBy())
    # One row per class: the window and the broadcast are bounded by the class count.
    weights = counts.select(label, (total / (classes * F.col("_nc"))).alias(WEIGHT_COL))
    return df.join(F.broadcast(weights), label)


# -- classifiers ------------------------------------------------------------

@dataclass(frozen=True)
class Candidate:
    name: str
    weighted: bool
    build: object


def random_forest(seed: int = 42, trees: int = 100, depth: int = 8):
    return RandomForestClassifier(labelCol=LABEL, featuresCol=FEATURES_COL, weightCol=WEIGHT_COL,
                                  numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                  seed=seed)


def logistic_regression(n_rows: int):
    return LogisticRegression(labelCol=LABEL, featuresCol=FEATURES_COL, weightCol=WEIGHT_COL,
                              maxIter=1000, regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0,
                              standardization=False)


def gradient_boosting(seed: int = 42, iterations: int = 100, depth: int = 3, step: float = 0.1,
                      min_instances: int = 1, subsampling: float = 1.0):
    return GBTClassifier(labelCol=LABEL, featuresCol=FEATURES_COL, maxIter=iterations,
                         maxDepth=depth, stepSize=step, minInstancesPerNode=min_instances,
                         subsamplingRate=subsampling, seed=seed)


def candidates(n_rows: int, seed: int = 42) -> list[Candidate]:
    """The four compared classifiers."""
    return [
        Candidate("logistic_regression", True, lambda: logistic_regression(n_rows)),
        Candidate("random_forest", True, lambda: random_forest(seed)),
        Candidate("gradient_boosting", False, lambda: gradient_boosting(seed)),
        Candidate("deep_boosting", False, lambda: gradient_boosting(seed, 100, 6, 0.3)),
    ]


def without_summary(model):
    """The fitted classifier without its training summary.

    The summary holds the session, which cannot be sent to executors with the model
    once the session has observed a query.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active().sparkContext._jvm.scala.Option.empty())
    return model


def fit_pipeline(train: DataFrame, classifier, weighted: bool = True) -> PipelineModel:
    """Fit preprocessing and classifier on the training rows only."""
    rows = with_class_weights(train) if weighted else train
    model = Pipeline(stages=preprocessing_stages(train) + [classifier]).fit(rows)
    without_summary(model.stages[-1])
    return model


def churn_probability(model: PipelineModel, df: DataFrame, out: str = "probability_churn") -> DataFrame:
    """Apply a fitted pipeline; the churn probability as a plain double column."""
    scored = model.transform(df)
    keep = [c for c in df.columns] + [vector_to_array("probability")[1].alias(out)]
    return scored.select(keep)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def feature_names(model: PipelineModel, numeric=NUMERIC_FEATURES,
                  categorical=CATEGORICAL_FEATURES) -> list[str]:
    """Names of the encoded inputs: numeric names, then '<column>_<value>' per
    training category (the unseen slot is dropped by the encoder)."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = list(numeric)
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}_{v}" for v in labels]
    return names


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity importances per encoded input, rounded to six places so that
    they still sum to one (largest remainders get the last millionths)."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    names = feature_names(model)
    scaled = [v * 1_000_000 for v in values]
    floors = [int(x) for x in scaled]
    short = 1_000_000 - sum(floors) if sum(values) > 0 else 0
    order = sorted(range(len(values)), key=lambda i: (-(scaled[i] - floors[i]), i))
    for i in order[:max(short, 0)]:
        floors[i] += 1
    return [(names[i], floors[i] / 1_000_000) for i in range(len(values))]


# -- metrics ----------------------------------------------------------------

def roc_auc(df: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """Probability that a random positive outscores a random negative, ties half.

    Scores are grouped, and the negatives below each score come from a
    bucketed running total, so no single task sorts all scores.
    """
    per = df.groupBy(score).agg(F.count_if(F.col(label) == 1).alias("_p"),
                                F.count_if(F.col(label) == 0).alias("_n"))
    run = running_total(per, "_neg_upto", [score], F.col("_n"))
    return run.agg(
        F.sum(F.col("_p") * (F.col("_neg_upto") - F.col("_n") + 0.5 * F.col("_n"))).alias("_u"),
        F.sum("_p").alias("_P"), F.sum("_n").alias("_N")).select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0),
               F.col("_u") / (F.col("_P") * F.col("_N"))).alias("roc_auc"))


def classification_metrics(df: DataFrame, label: str = "label", score: str = "probability",
                           threshold: float = 0.5) -> DataFrame:
    """Confusion counts, per-class precision, recall and F1, macro and weighted
    means, accuracy and ROC-AUC (a 0/0 ratio is 0; unused cells NULL)."""
    pred = F.when(F.col(score) >= threshold, 1).otherwise(0)
    y = F.col(label)
    c = df.agg(F.count_if((y == 1) & (pred == 1)).alias("tp1"),
               F.count_if((y == 0) & (pred == 1)).alias("fp1"),
               F.count_if((y == 1) & (pred == 0)).alias("fn1"),
               F.count_if((y == 0) & (pred == 0)).alias("tn1"))

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    def per_class(name, tp, fp, fn, tn):
        p = ratio(tp, tp + fp)
        r = ratio(tp, tp + fn)
        f1 = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        return F.struct(F.lit(name).alias("class"), tp.alias("tp"), fp.alias("fp"),
                        fn.alias("fn"), tn.alias("tn"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), (tp + fn).alias("support"))

    tp1, fp1, fn1, tn1 = F.col("tp1"), F.col("fp1"), F.col("fn1"), F.col("tn1")
    rows = c.select(per_class("0", tn1, fn1, fp1, tp1).alias("c0"),
                    per_class("1", tp1, fp1, fn1, tn1).alias("c1"),
                    ((tp1 + tn1) / (tp1 + tn1 + fp1 + fn1)).alias("accuracy"))
    auc = roc_auc(df.select(F.col(label).alias("label"), F.col(score).alias("probability")))
    n = F.col("c0.support") + F.col("c1.support")

    def mean(field, weighted):
        if weighted:
            return F.when(n == 0, F.lit(0.0)).otherwise(
                (F.col(f"c0.{field}") * F.col("c0.support")
                 + F.col(f"c1.{field}") * F.col("c1.support")) / n)
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2

    null_l, null_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")

    def summary(name, weighted):
        return F.struct(F.lit(name).alias("class"), null_l.alias("tp"), null_l.alias("fp"),
                        null_l.alias("fn"), null_l.alias("tn"),
                        mean("precision", weighted).alias("precision"),
                        mean("recall", weighted).alias("recall"),
                        mean("f1", weighted).alias("f1"), null_l.alias("support"))

    stacked = rows.select(F.explode(F.array(
        F.col("c0"), F.col("c1"), summary("macro", False), summary("weighted", True))).alias("r"),
        "accuracy").select("r.*", F.lit(None).cast("double").alias("accuracy"),
                           F.lit(None).cast("double").alias("roc_auc"))
    overall = rows.select(F.lit("all").alias("class"), null_l.alias("tp"), null_l.alias("fp"),
                          null_l.alias("fn"), null_l.alias("tn"), null_d.alias("precision"),
                          null_d.alias("recall"), null_d.alias("f1"),
                          null_l.alias("support"),
                          F.col("accuracy").cast("double").alias("accuracy"))
    overall = overall.unionByName(auc.select(
        F.lit("all").alias("class"), null_l.alias("tp"), null_l.alias("fp"), null_l.alias("fn"),
        null_l.alias("tn"), null_d.alias("precision"), null_d.alias("recall"), null_d.alias("f1"),
        null_l.alias("support"), null_d.alias("accuracy"), F.col("roc_auc")),
        allowMissingColumns=True)
    # Two one-row partial results (accuracy, AUC) folded into the 'all' row.
    merged = overall.groupBy("class").agg(
        *[F.max(c).alias(c) for c in ["tp", "fp", "fn", "tn", "precision", "recall", "f1",
                                      "support", "accuracy", "roc_auc"]])
    return stacked.unionByName(merged.select(stacked.columns))


# -- tiers --------------------------------------------------------------------

LOW, MEDIUM, HIGH = "Low", "Medium", "High"


def quantile_tiers(df: DataFrame, score: str, levels=(0.7, 0.9), out: str = "risk_tier") -> DataFrame:
    """Low up to and including the first percentile, Medium up to the second,
    else High; interpolated percentiles of all non-NULL scores, ties share a tier.

    The cuts are exact and computed with a distributed ranking, so scoring
    any number of customers never gathers the scores in one task.
    """
    cuts = exact_percentiles(df, score, list(levels))
    s = F.col(score)
    tier = (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= F.lit(cuts[0]), LOW).when(s <= F.lit(cuts[1]), MEDIUM).otherwise(HIGH))
    return df.withColumn(out, tier)


def threshold_tiers(score: Column, medium: float = 0.25, high: float = 0.5) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= high, HIGH).when(score >= medium, MEDIUM).otherwise(LOW))


# -- what-if validation -------------------------------------------------------

WHATIF_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
NON_NEGATIVE = ["recency_days", "frequency", "monetary", "avg_order_value", "tenure_days"]


def validate_features(df: DataFrame) -> DataFrame:
    """Reasons a request cannot be scored: missing features, negatives, ages
    outside 0-120, in that order; valid when there are none."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in WHATIF_FEATURES]
    reasons += [F.when(F.col(c) < 0, F.lit(f"negative:{c}")) for c in NON_NEGATIVE]
    reasons += [F.when((F.col("age") < 0) | (F.col("age") > 120), F.lit("age_out_of_range"))]
    listed = F.array_compact(F.array(*reasons))
    return df.withColumn("reasons", listed).withColumn("valid", F.size("reasons") == 0)


# -- cross-validation -----------------------------------------------------------

def fold_metrics(scored: DataFrame, label: str = LABEL, score: str = "probability_churn") -> DataFrame:
    """Accuracy, churn-class precision, recall, F1 and ROC-AUC of one held-out fold."""
    m = classification_metrics(scored, label, score)
    one = m.where(F.col("class") == "1").select("precision", "recall", "f1")
    overall = m.where(F.col("class") == "all").select("accuracy", "roc_auc")
    r1, ra = one.first(), overall.first()
    return {"accuracy": ra["accuracy"], "precision": r1["precision"], "recall": r1["recall"],
            "f1": r1["f1"], "roc_auc": ra["roc_auc"]}


def encoded_fold(df: DataFrame, fold: int, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """The other folds and the held-out one, encoded by preprocessing fitted on the others.

    Both are written once, so every classifier trains on a few stored columns
    instead of computing the features again for each of its many jobs.
    """
    train, test = df.where(F.col("fold") != fold), df.where(F.col("fold") == fold)
    weighted = with_class_weights(train, label)
    encoder = Pipeline(stages=preprocessing_stages(train)).fit(weighted)
    return (materialise(encoder.transform(weighted).select(label, WEIGHT_COL, FEATURES_COL), "encoded"),
            materialise(encoder.transform(test).select(label, FEATURES_COL), "encoded"))


def cross_validate(df: DataFrame, compared: list[Candidate], k: int = 5, label: str = LABEL,
                   parallelism: int = 20) -> dict[str, list[dict]]:
    """Held-out metrics per candidate and fold; preprocessing is refitted for each fold.

    All fits run concurrently from a thread pool, as in MLlib's own cross-validator,
    since boosting is a long chain of small jobs that leaves most of a cluster idle.
    """
    def one(fit: tuple[Candidate, int]) -> dict:
        candidate, fold = fit
        train, test = encoded[fold]
        model = without_summary(candidate.build().fit(train))
        return fold_metrics(materialise(churn_probability(model, test).select(label, "probability_churn"), "fold"))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        encoded = list(pool.map(lambda fold: encoded_fold(df, fold, label), range(k)))
        # The longest fits, listed last, start first.
        fits = [(candidate, fold) for candidate in reversed(compared) for fold in range(k)]
        results = dict(zip([(candidate.name, fold) for candidate, fold in fits], pool.map(one, fits)))
    return {candidate.name: [results[candidate.name, fold] for fold in range(k)] for candidate in compared}


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted model of the first ``n`` trees, as if boosting had stopped there."""
    context, whole = SparkSession.active().sparkContext, model._java_obj
    package, new_array = context._jvm.org.apache.spark.ml, context._gateway.new_array
    trees, weights = new_array(package.regression.DecisionTreeRegressionModel, n), new_array(context._jvm.double, n)
    for i in range(n):
        trees[i], weights[i] = whole.trees()[i], whole.treeWeights()[i]
    part = package.classification.GBTClassificationModel(f"{model.uid}_{n}", trees, weights)
    return GBTClassificationModel(part.setFeaturesCol(model.getFeaturesCol()))


def staged_f1(train: DataFrame, test: DataFrame, classifier, stages: list[int], label: str = LABEL) -> dict[int, float]:
    """Churn-class F1 on ``test`` after each number of trees in ``stages``, from one fit of the most."""
    model = fit_pipeline(train, classifier, weighted=False)
    boosted, encoded = model.stages[-1], PipelineModel(model.stages[:-1]).transform(test).select(label, FEATURES_COL)
    encoded = materialise(encoded, "encoded")
    found = {}
    for n in stages:
        hit = (F.col("prediction") == 1).cast("long")
        right, guessed, true = first_trees(boosted, n).transform(encoded).agg(
            F.sum(hit * F.col(label)), F.sum(hit), F.sum(label)).first()
        found[n] = 2 * (right or 0) / (guessed + true) if guessed or true else 0.0
    return found


def summarize_folds(spark, model_name: str, results: list[dict]) -> DataFrame:
    rows = [(model_name, m, float(r[m]) if r[m] is not None else None, i)
            for i, r in enumerate(results) for m in ("accuracy", "precision", "recall", "f1",
                                                     "roc_auc")]
    df = spark.createDataFrame(rows, "model string, metric string, value double, fold int")
    return df.groupBy("model", "metric").agg(F.avg("value").alias("mean"),
                                              F.stddev_pop("value").alias("std"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
