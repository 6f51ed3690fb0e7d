"""Business measures over the star: sales, orders, customers, products, time.

Each measure is an aggregate over the fact (joined to a dimension only for
the attribute it groups by). Distinct order counts stay exact; Spark splits
them into a two-level aggregate, so a hot customer or product is partially
aggregated on every executor before the final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx

MONEY = "decimal(38,2)"


def headline_kpis(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers (in the dimension), sales, orders, units, average order value
    and orders per customer.

    Fact and dimension are stacked into one input so that a single aggregate
    computes every figure without joining the two.
    """
    stacked = fact.select(F.lit(None).cast("bigint").alias("customer_key"), "sales_amount",
                          "order_number", "quantity").unionByName(
        customers.select("customer_key", F.lit(None).cast("decimal(18,2)").alias("sales_amount"),
                         F.lit(None).cast("string").alias("order_number"),
                         F.lit(None).cast("int").alias("quantity")))
    kpis = stacked.agg(F.count_distinct("customer_key").alias("total_customers"),
                       F.sum("sales_amount").cast(MONEY).alias("total_sales"),
                       F.count_distinct("order_number").alias("total_orders"),
                       F.sum("quantity").cast("bigint").alias("total_quantity"))
    return kpis.select(
        "total_customers", "total_sales", "total_orders", "total_quantity",
        F.try_divide(F.col("total_sales").cast("double"), F.col("total_orders"))
        .alias("average_order_value"),
        F.try_divide(F.col("total_orders").cast("double"), F.col("total_customers"))
        .alias("orders_per_customer"))


def average_age(scoring: DataFrame) -> DataFrame:
    return scoring.agg(F.count("age").alias("customers_with_age"),
                       F.avg(F.col("age").cast("double")).alias("average_age"))


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country; the most common non-NULL country is flagged."""
    counts = customers.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    # One row per country: ranking the grouped counts is a small window.
    rank = F.row_number().over(Window.orderBy(F.col("country").isNull(),
                                              F.desc("customers"), "country"))
    return counts.select("country", "customers",
                         ((rank == 1) & F.col("country").isNotNull()).alias("most_common"))


def _attribute_values(df: DataFrame, attributes) -> Column:
    """One (attribute, value) struct per attribute, for exploding into long form."""
    return F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes])).alias("p")


def demographics_mix(customers: DataFrame, attributes=("gender", "marital_status")) -> DataFrame:
    """Share of all dimension rows per value of each attribute."""
    long = customers.select(_attribute_values(customers, attributes)).select("p.*")
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("customers"))
    # Every attribute covers all rows, so its group counts add up to the total.
    total = F.sum("customers").over(Window.partitionBy("attribute"))
    return counts.select("attribute", "value", "customers",
                         (100.0 * F.col("customers") / total).alias("pct"))


def new_customers(customers: DataFrame, grain: str = "month") -> DataFrame:
    d = F.col("created_date")
    return (customers.where(d.isNotNull())
            .groupBy(F.trunc(d, grain).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def _month_spine(bounds: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """One row per month from ``lo`` to ``hi`` (a one-row frame of two dates)."""
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi),
                                              F.expr("INTERVAL 1 MONTH"))).alias(name))


def customer_growth(customers: DataFrame) -> DataFrame:
    """New and cumulative customers per month, months without sign-ups included."""
    per_month = new_customers(customers, "month").withColumnRenamed("period_start", "month_start")
    bounds = per_month.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = _month_spine(bounds, "lo", "hi", "month_start")
    # The spine has one row per calendar month, so this window is over a small table.
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = (spine.join(per_month, "month_start", "left")
              .select("month_start", F.coalesce("new_customers", F.lit(0)).alias("new_customers")))
    cum = filled.withColumn("cumulative_customers", F.sum("new_customers").over(w).cast("bigint"))
    prev = F.lag("cumulative_customers").over(Window.orderBy("month_start"))
    return cum.select("month_start", F.col("new_customers").cast("bigint").alias("new_customers"),
                      "cumulative_customers",
                      F.try_divide(F.col("new_customers").cast("double"), prev).alias("growth_rate"))


def orders_per_customer(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key").agg(F.count_distinct("order_number").alias("orders")))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    per = orders_per_customer(fact)
    return per.agg(F.count_if(F.col("orders") >= 1).alias("buyers"),
                   F.count_if(F.col("orders") >= 2).alias("repeat_buyers")).select(
        "buyers", "repeat_buyers",
        F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers")).alias("repeat_rate"))


def purchase_behavior(fact: DataFrame) -> DataFrame:
    return (orders_per_customer(fact).groupBy(F.col("orders").cast("bigint").alias("orders"))
            .agg(F.count(F.lit(1)).alias("customers")))


def orders_by_date_role(fact: DataFrame, dates: DataFrame,
                        roles=("order", "shipping", "due")) -> DataFrame:
    """Distinct orders per month through each role of the one calendar.

    The calendar is bounded by its date range (about 9,500 rows), so it is
    broadcast to every fact partition.
    """
    cal = F.broadcast(dates.select("date_key", "year_month"))
    parts = []
    for role in roles:
        key = f"{role}_date_key"
        lines = fact.where(F.col(key).isNotNull()).select(F.col(key).alias("date_key"),
                                                          "order_number")
        parts.append(lines.join(cal, "date_key").groupBy("year_month")
                     .agg(F.count_distinct("order_number").alias("orders"))
                     .select(F.lit(role).alias("role"), "year_month", "orders"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_by_product_level(fact: DataFrame, products: DataFrame,
                           levels=(("product", "product_number"), ("product_line", "product_line"),
                                   ("category", "category"))) -> DataFrame:
    """Sales, units and share of total per product, line or category.

    Lines are first reduced to one row per product key, so the join to the
    product attributes and the per-level regrouping work on products, not lines.
    """
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("sales"),
                                              F.sum("quantity").alias("quantity"))
    attrs = products.select("product_key", *[c for _, c in levels])
    j = per_key.join(attrs, "product_key", "left")
    parts = []
    for level, column in levels:
        parts.append(j.groupBy(F.col(column).cast("string").alias("group_value"))
                     .agg(F.sum("sales").cast(MONEY).alias("sales"),
                          F.sum("quantity").cast("bigint").alias("quantity"))
                     .select(F.lit(level).alias("level"), "group_value", "sales", "quantity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Each level covers every line, so its groups add up to total sales.
    total = F.sum("sales").over(Window.partitionBy("level"))
    return out.select("level", "group_value", "sales", "quantity",
                      F.try_divide(100.0 * F.col("sales").cast("double"), total.cast("double"))
                      .alias("share_pct"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n best products by revenue and by units, ties by product key."""
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
           .agg(F.sum("sales_amount").cast("double").alias("revenue"),
                F.sum("quantity").cast("double").alias("volume")))
    names = products.select("product_key", "product_name")
    parts = []
    for metric in ("revenue", "volume"):
        top = per.orderBy(F.desc_nulls_last(metric), "product_key").limit(n)
        # At most n rows per metric: the rank window runs on the top-n only.
        ranked = top.select(F.lit(metric).alias("metric"),
                            F.row_number().over(Window.orderBy(F.desc_nulls_last(metric),
                                                               "product_key")).alias("rank"),
                            "product_key", F.col(metric).alias("value"))
        parts.append(ranked)
    out = parts[0].unionByName(parts[1])
    return out.join(names, "product_key", "left").select(
        "metric", F.col("rank").cast("int"), "product_key", "product_name", "value")


def products_per_category(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("products"))


def sales_by_customer_attribute(fact: DataFrame, customers: DataFrame,
                                attributes=("gender", "country")) -> DataFrame:
    """Sales and distinct orders per customer gender and per country."""
    attrs = customers.select("customer_key", *attributes)
    lines = fact.select("customer_key", "order_number", "sales_amount").join(
        attrs, "customer_key", "left")
    long = lines.select("order_number", "sales_amount", _attribute_values(lines, attributes)) \
        .select("order_number", "sales_amount", "p.*")
    return long.groupBy("attribute", "value").agg(
        F.sum("sales_amount").cast(MONEY).alias("sales"),
        F.count_distinct("order_number").alias("orders"))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales, orders and units per month of order date, empty months as zero."""
    lines = fact.where(F.col("order_date_key").isNotNull()).withColumn(
        "_month", F.trunc(fx.key_to_date("order_date_key"), "month"))
    per = lines.groupBy("_month").agg(F.sum("sales_amount").alias("sales"),
                                     F.count_distinct("order_number").alias("orders"),
                                     F.sum("quantity").alias("quantity"))
    bounds = per.agg(F.min("_month").alias("lo"), F.max("_month").alias("hi"))
    spine = _month_spine(bounds, "lo", "hi", "_month")
    return spine.join(per, "_month", "left").select(
        F.date_format("_month", "yyyy-MM").alias("year_month"),
        F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY).alias("sales"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("quantity"))


def sales_year_over_year(fact: DataFrame) -> DataFrame:
    lines = fact.where(F.col("order_date_key").isNotNull()).withColumn(
        "year", F.floor(F.col("order_date_key") / 10000).cast("int"))
    per = lines.groupBy("year").agg(F.sum("sales_amount").alias("sales"))
    bounds = per.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    filled = spine.join(per, "year", "left").select(
        "year", F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY).alias("sales"))
    # One row per year: a small window.
    prev = F.lag("sales").over(Window.orderBy("year"))
    return filled.select(
        "year", "sales", prev.alias("previous_sales")).select(
        "year", "sales", "previous_sales",
        F.when(F.col("previous_sales") != 0,
               (F.col("sales") - F.col("previous_sales")).cast("double")
               / F.col("previous_sales").cast("double")).alias("growth"))
