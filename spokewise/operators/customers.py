"""How customers behave over time: cohorts, value scores and churn windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.features import dated_lines, history_span
from spokewise.operators.keys import running_total


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new buyers who order again so many months later.

    Months without orders are included, up to the latest month with an order.
    """
    months = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date_key").isNotNull())
              .select("customer_key", (F.floor(F.col("order_date_key") / 10000) * 12
                                       + F.floor(F.col("order_date_key") / 100) % 100 - 1)
                      .cast("int").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_key"))
    active = (months.select(first.alias("cohort"), (F.col("month") - first).alias("months_since"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    # One row per pair of months: the last month is a window over a small table.
    last = F.max(F.col("cohort") + F.col("months_since")).over(Window.partitionBy())
    cohorts = (active.withColumn("last", last).where("months_since = 0")
               .select("cohort", F.col("active").alias("customers"),
                       F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("months_since")))
    found = F.coalesce("active", F.lit(0)).cast("bigint")
    return cohorts.join(active, ["cohort", "months_since"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "customers", found.alias("active_customers"), (found / F.col("customers")).alias("retention"))


def rfm_scores(scoring: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and spend of each customer, scored 1 (worst) to ``levels``.

    A score follows from the share of customers with a strictly worse value, so
    equal values share it. Values are counted before they are ranked: however
    many customers share one, it is one row of the ranking.
    """
    worst_first = {"recency": ("recency_days", -F.col("value")), "frequency": ("frequency", F.col("value")),
                   "monetary": ("monetary", F.col("value"))}
    totals = scoring.agg(*[F.count(column).alias(name) for name, (column, _) in worst_first.items()]).first()
    for name, (column, order) in worst_first.items():
        counts = (scoring.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
                  .agg(F.count(F.lit(1)).alias("customers")))
        worse = F.col("not_better") - F.col("customers")
        scores = running_total(counts, "not_better", [order], F.col("customers")).select(
            F.col("value").alias(column),
            (1 + F.floor(levels * worse / F.lit(max(totals[name], 1)))).cast("int").alias(f"{name}_score"))
        scoring = scoring.join(scores, column, "left")
    return scoring.select("customer_id", *[f"{name}_score" for name in worst_first])


def window_comparison(fact: DataFrame, windows=(180, 365, 540)) -> DataFrame:
    """Size and churn rate of the training set that each churn window would give.

    A customer belongs to it after a first order up to the snapshot, and has
    churned if the last order is not later either: one pass finds both dates.
    """
    span = history_span(fact).first()
    buyers = (dated_lines(fact.where(F.col("customer_key").isNotNull())).groupBy("customer_key")
              .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    snapshots = [span["last_order_date"] and span["last_order_date"] - dt.timedelta(days=w) for w in windows]
    counts = buyers.agg(*[
        F.count_if(F.col(column) <= F.lit(day).cast("date")).alias(f"{column}{i}")
        for i, day in enumerate(snapshots) for column in ("first", "last")])
    rows = F.array(*[F.struct(
        F.lit(w).alias("window_days"), F.lit(day).cast("date").alias("snapshot_date"),
        F.col(f"first{i}").alias("customers"), F.col(f"last{i}").alias("churned"))
        for i, (w, day) in enumerate(zip(windows, snapshots))])
    return counts.select(F.inline(rows)).select(
        "*", F.try_divide("churned", "customers").alias("churn_rate"),
        F.datediff("snapshot_date", F.lit(span["first_order_date"]).cast("date")).alias("feature_days"),
        (F.lit(span["total_days_span"] or 0) >= 2 * F.col("window_days")).alias("supported"))
