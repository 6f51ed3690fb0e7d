"""Churn feature jobs, their diagnostics and the training-set profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import customers, features, profile
from spokewise.operators.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from spokewise.plans.layers import Layers


def churn_snapshot(spark: SparkSession, folder: str, window_days: int = 365) -> DataFrame:
    return features.snapshot_frame(spark, features.snapshot(Layers.of(spark, folder).fact_sales, window_days))


def churn_window_comparison(spark: SparkSession, folder: str, windows=(180, 365, 540)) -> DataFrame:
    """Training-set size, churn rate and needed history of several churn windows."""
    return customers.window_comparison(Layers.of(spark, folder).fact_sales, windows)


def churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).training_set


def churn_scoring_set(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).scoring_set


def reorder_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).reorder_gaps


def reorder_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return features.gap_percentiles(Layers.of(spark, folder).reorder_gaps)


def approx_reorder_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return features.approx_gap_percentiles(Layers.of(spark, folder).reorder_gaps)


def order_history_span(spark: SparkSession, folder: str) -> DataFrame:
    return features.history_span(Layers.of(spark, folder).fact_sales)


def churn_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return features.class_balance(Layers.of(spark, folder).training_set)


def churn_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and churn rate per country of the training set, largest first."""
    return features.churn_rate_by(Layers.of(spark, folder).training_set, "country")


# -- training-set profiles -------------------------------------------------

def feature_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(Layers.of(spark, folder).training_set, NUMERIC_FEATURES + [LABEL])


def feature_categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_categorical(Layers.of(spark, folder).training_set, CATEGORICAL_FEATURES)


def feature_histograms(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    return profile.histogram(Layers.of(spark, folder).training_set, NUMERIC_FEATURES, bins)


def feature_density(spark: SparkSession, folder: str, points: int = 50) -> DataFrame:
    """Kernel density curve of each numeric feature on an even grid."""
    return profile.density_curve(Layers.of(spark, folder).training_set, NUMERIC_FEATURES, points)


def feature_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(Layers.of(spark, folder).training_set, NUMERIC_FEATURES, LABEL)


def feature_means_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mean_by_label(Layers.of(spark, folder).training_set, NUMERIC_FEATURES, LABEL)


def churn_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profile.crosstab_pct(Layers.of(spark, folder).training_set,
                                ["gender", "marital_status"], LABEL)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(Layers.of(spark, folder).training_set, NUMERIC_FEATURES + [LABEL])


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.label_correlations(feature_correlations(spark, folder), LABEL)


def feature_range_checks(spark: SparkSession, folder: str) -> DataFrame:
    return profile.range_checks(Layers.of(spark, folder).training_set)


def training_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_summary(Layers.of(spark, folder).training_set, LABEL)


def country_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(Layers.of(spark, folder).training_set, "country", top=10)


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(Layers.of(spark, folder).training_set)
