"""Churn features, labels and the order-history diagnostics behind the window.

Each customer's lines are added up per order and then on ``customer_key``, and
only then joined to the dimension for demographics, so the join sees one row
per customer, not per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx

NUMERIC_FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value",
                    "tenure_days", "age"]
CATEGORICAL_FEATURES = ["gender", "marital_status", "country"]
FEATURE_COLUMNS = ["customer_id"] + NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "churned"


def dated_lines(fact: DataFrame) -> DataFrame:
    """Fact lines with a known order date, the date decoded from its key."""
    return (fact.where(F.col("order_date_key").isNotNull())
            .withColumn("order_date", fx.key_to_date("order_date_key")))


def snapshot(fact: DataFrame, window_days: int = 365) -> dict:
    """The latest order date in the data and that date minus the window.

    Returns plain values: the bounds are one row, and literals let the later
    filters reach the scans.
    """
    top = fact.agg(F.max("order_date_key")).first()[0]
    if top is None:
        return {"max_order_date": None, "snapshot_date": None, "window_days": window_days}
    max_date = dt.date(top // 10000, top // 100 % 100, top % 100)
    return {"max_order_date": max_date,
            "snapshot_date": max_date - dt.timedelta(days=window_days),
            "window_days": window_days}


def snapshot_frame(spark, snap: dict) -> DataFrame:
    return spark.createDataFrame(
        [(snap["max_order_date"], snap["snapshot_date"], snap["window_days"])],
        "max_order_date date, snapshot_date date, window_days int")


def _customer_activity(fact: DataFrame, customers: DataFrame, as_of, label_end=None) -> DataFrame:
    """Per customer: last order date, orders and spend up to ``as_of``, and
    whether any line falls in (as_of, label_end]. Membership in the dimension
    is enforced by the inner join that follows.

    Lines are dealt by order and each order is added up first, so no task has to
    hold the orders of a whole input split to count them."""
    lines = dated_lines(fact.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "order_number", "order_date_key", "sales_amount").repartition("customer_key", "order_number"))
    upto = F.col("order_date") <= F.lit(as_of)
    per_order = [F.max(F.when(upto, F.col("order_date"))).alias("_last"),
                 F.sum(F.when(upto, F.col("sales_amount"))).alias("_spend")]
    aggs = [F.max("_last").alias("_last"),
            F.count(F.when(F.col("_last").isNotNull(), F.col("order_number"))).alias("_orders"),
            F.sum("_spend").cast("decimal(28,2)").alias("_spend")]
    if label_end is not None:
        later = (F.col("order_date") > F.lit(as_of)) & (F.col("order_date") <= F.lit(label_end))
        per_order.append(F.max(F.when(later, 1).otherwise(0)).alias("_returned"))
        aggs.append(F.max("_returned").alias("_returned"))
    orders = lines.groupBy("customer_key", "order_number").agg(*per_order)
    return orders.groupBy("customer_key").agg(*aggs).where(F.col("_last").isNotNull())


def customer_features(fact: DataFrame, customers: DataFrame, as_of, label_end=None) -> DataFrame:
    """Recency, frequency, monetary value and demographics at ``as_of``."""
    act = _customer_activity(fact, customers, as_of, label_end)
    dim = customers.select("customer_key", "customer_id", "birth_date", "created_date",
                           "gender", "marital_status", "country")
    j = act.join(dim, "customer_key", "inner")
    monetary = F.col("_spend").cast("decimal(18,2)")
    cols = [
        F.col("customer_id"),
        F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"),
        F.col("_orders").cast("int").alias("frequency"),
        monetary.alias("monetary"),
        F.when(F.col("_orders") > 0,
               F.round(F.col("_spend") / F.col("_orders"), 2)).cast("decimal(18,2)")
        .alias("avg_order_value"),
        F.datediff(F.lit(as_of), F.col("created_date")).alias("tenure_days"),
        (F.lit(as_of.year) - F.year("birth_date")).cast("int").alias("age"),
        "gender", "marital_status", "country",
    ]
    if label_end is not None:
        cols.append((1 - F.col("_returned")).cast("int").alias(LABEL))
    return j.select(cols)


def training_set(fact: DataFrame, customers: DataFrame, snap: dict) -> DataFrame:
    """Features at the snapshot plus the label: churned when no order follows
    within the window. Customers first ordering after the snapshot are absent."""
    return customer_features(fact, customers, snap["snapshot_date"], snap["max_order_date"])


def scoring_set(fact: DataFrame, customers: DataFrame, snap: dict) -> DataFrame:
    """The same features at the latest order date, without a label."""
    return customer_features(fact, customers, snap["max_order_date"])


def reorder_gaps(fact: DataFrame) -> DataFrame:
    """Days between each customer's consecutive distinct order dates."""
    days = (dated_lines(fact.where(F.col("customer_key").isNotNull()))
            .select("customer_key", "order_date").distinct())
    w = Window.partitionBy("customer_key").orderBy("order_date")
    return days.select("customer_key", "order_date",
                       F.datediff("order_date", F.lag("order_date").over(w)).alias("gap_days"))


def gap_percentiles(gaps: DataFrame) -> DataFrame:
    """Interpolated median and 90th percentile of the non-NULL gaps."""
    g = F.col("gap_days")
    return gaps.agg(F.count(g).alias("gaps"),
                    F.percentile(g, 0.5).cast("double").alias("median_gap_days"),
                    F.percentile(g, 0.9).cast("double").alias("p90_gap_days"))


def approx_gap_percentiles(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile in bounded memory (rank error about 1/accuracy)."""
    g = F.col("gap_days")
    q = F.percentile_approx(g, [0.5, 0.9], accuracy)
    return gaps.agg(F.count(g).alias("gaps"), q.alias("_q")).select(
        "gaps", F.col("_q")[0].cast("int").alias("median_gap_days"),
        F.col("_q")[1].cast("int").alias("p90_gap_days"))


def history_span(fact: DataFrame) -> DataFrame:
    d = dated_lines(fact)
    return d.agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")).select(
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("total_days_span"))


def class_balance(training: DataFrame, label: str = LABEL) -> DataFrame:
    """Customers and their share per label value."""
    # One row per label value: the share is a window over two rows.
    total = F.sum("customers").over(Window.partitionBy())
    return (training.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
            .select(label, "customers", (100.0 * F.col("customers") / total).alias("pct")))


def churn_rate_by(training: DataFrame, col: str = "country", label: str = LABEL) -> DataFrame:
    """Customers and churn rate per value, largest group first."""
    return (training.groupBy(col)
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg(F.col(label).cast("double")).alias("churn_rate"))
            .orderBy(F.desc("customers"), F.asc_nulls_first(col)))
