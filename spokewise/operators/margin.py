"""Gross margin, and how sales differ between the extract and the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.operators.measures import MONEY
from spokewise.operators.star import CALENDAR_END, CALENDAR_START


def _month(date_key: str) -> Column:
    """``yyyy-MM`` of a ``yyyyMMdd`` key."""
    text = F.col(date_key).cast("string")
    return F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2))


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(MONEY)


def monthly_gross_margin(fact: DataFrame, versions: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per month and category.

    Lines cost what the product version valid on their order date costs.
    ``versions`` are all cleansed product versions. Lines are summed per product
    and day before the lookup, so a product on many lines is not joined line by line.
    """
    whole = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    daily = (fact.where(F.col("order_date_key").isNotNull())
             .groupBy("order_date_key", "product_key", F.upper("product_number").alias("number"))
             .agg(F.sum("sales_amount").alias("sales"), F.sum(F.when(whole, F.col("sales_amount"))).alias("whole_sales"),
                  F.sum(F.when(whole, F.col("quantity"))).alias("units")))
    # Of versions that start on one day, the one with the highest id counts.
    starts = versions.groupBy(F.upper("prd_key").alias("version_of"), F.col("prd_start_dt").alias("valid_from")).agg(
        F.max_by("prd_cost", "prd_id").cast("decimal(18,2)").alias("unit_cost"))
    following = F.lead("valid_from").over(Window.partitionBy("version_of").orderBy("valid_from"))
    day = fx.key_to_date("order_date_key")
    costed = (daily.withColumn("day", day).join(
        starts.withColumn("valid_until", following),
        (F.col("number") == F.col("version_of")) & (F.col("day") >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))), "left")
        .join(products.select("product_key", "category"), "product_key", "left"))
    totals = costed.groupBy(_month("order_date_key").alias("year_month"), "category").agg(
        _money(F.sum("sales")).alias("sales"),
        _money(F.sum(F.when(F.col("version_of").isNotNull(), F.col("whole_sales")))).alias("costed_sales"),
        _money(F.sum(F.col("units") * F.col("unit_cost"))).alias("cost"))
    return totals.withColumn("margin", (F.col("costed_sales") - F.col("cost")).cast(MONEY))


def reconcile_sales(extract: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly sales as delivered, as cleansed and in the fact, and what changed them:
    repaired amounts, and lines sent again."""
    delivered = extract.select(
        fx.date_key(fx.parse_int_date("sls_order_dt"), CALENDAR_START, CALENDAR_END).alias("key"),
        F.col("sls_sales").cast("bigint").alias("raw"), fx.repaired_sales().alias("repaired"))
    delivered = delivered.groupBy(_month("key").alias("year_month")).agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.sum("raw").alias("delivered_sales"),
        F.sum("repaired").alias("cleansed_sales"))
    gold = fact.groupBy(_month("order_date_key").alias("year_month")).agg(
        F.count(F.lit(1)).alias("gold_lines"), F.sum("sales_amount").alias("gold_sales"))
    counts = ("delivered_rows", "delivered_sales", "cleansed_sales", "gold_lines")
    both = delivered.unionByName(gold, allowMissingColumns=True).groupBy("year_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        _money(F.sum("gold_sales")).alias("gold_sales"))
    return both.select(
        "year_month", *counts, "gold_sales", (F.col("cleansed_sales") - F.col("delivered_sales")).alias("repair_effect"),
        (F.col("gold_sales") - F.col("cleansed_sales")).cast(MONEY).alias("resend_effect"))
