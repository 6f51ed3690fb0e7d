"""Gold star schema: customer, product and date dimensions and the sales fact.

Lookups into the dimensions are equi-joins on normalised keys; adaptive
execution turns them into broadcast joins when the dimension is small at run
time, and splits a hot product or customer key when it is not. The date keys
are computed arithmetically from the dates, so the fact needs no calendar join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.functions.calendar import calendar_columns
from spokewise.operators.keys import assign_dense_keys, dense_from_partitions, first_per_key
from spokewise.session import materialise

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)
CUSTOMER_KEY_ORDER = ["customer_id"]
PRODUCT_KEY_ORDER = ["product_start_date", "product_id"]


def fact_line_key() -> list:
    """An order line: order number and upper-cased product number."""
    return [F.col("order_number"), F.upper(F.col("product_number"))]


def prefer_source(primary, fallback, final=fx.NOT_AVAILABLE):
    """The primary value unless it is 'n/a', else the fallback, else ``final``."""
    chosen = F.coalesce(F.nullif(fx.col(primary), F.lit(fx.NOT_AVAILABLE)), fx.col(fallback))
    return chosen if final is None else F.coalesce(chosen, F.lit(final))


def one_erp_row_per_customer(erp: DataFrame) -> DataFrame:
    """ERP rows keyed by the normalised customer number, one per key (the first
    in ascending order of its columns), so enrichment never multiplies rows."""
    keyed = erp.withColumn("_match", fx.match_key("cid"))
    return first_per_key(keyed, ["_match"], [c for c in erp.columns])


def customer_members(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                     run_ts) -> DataFrame:
    """One row per silver customer with ERP birth date, gender and country, no key yet."""
    demo = one_erp_row_per_customer(demographics.select("cid", "bdate", "gen")) \
        .select("_match", "bdate", "gen")
    loc = one_erp_row_per_customer(locations.select("cid", "cntry")).select("_match", "cntry")
    base = customers.withColumn("_match", fx.match_key("cst_key"))
    joined = (base.join(demo, "_match", "left").join(loc, "_match", "left")
              .select(F.col("cst_id").alias("customer_id"),
                      F.col("cst_key").alias("customer_number"),
                      F.col("cst_firstname").alias("first_name"),
                      F.col("cst_lastname").alias("last_name"),
                      F.col("cst_marital_status").alias("marital_status"),
                      prefer_source("cst_gndr", "gen").alias("gender"),
                      F.col("bdate").alias("birth_date"),
                      F.col("cntry").alias("country"),
                      F.col("cst_create_date").alias("created_date"),
                      F.lit(run_ts).cast("timestamp").alias("created_at"),
                      F.lit(None).cast("timestamp").alias("updated_at")))
    return joined


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  run_ts, buckets: int | None = None) -> DataFrame:
    """The customer dimension, keyed 1..N in ascending customer id."""
    # Written once: finding the key ranges, sizing and numbering them each read the members.
    members = materialise(customer_members(customers, demographics, locations, run_ts), "members")
    return assign_dense_keys(members, "customer_key", CUSTOMER_KEY_ORDER, buckets=buckets)


def current_products(products: DataFrame) -> DataFrame:
    """Open versions, one per product number: latest start, then highest id."""
    open_versions = products.where(F.col("prd_end_dt").isNull())
    return first_per_key(open_versions, [fx.match_key("prd_key").alias("_pn")],
                         [("prd_start_dt", "desc"), ("prd_id", "desc")])


def product_members(products: DataFrame, categories: DataFrame, run_ts) -> DataFrame:
    """One row per product number with its category data, no key yet."""
    cats = categories.select(F.col("id").alias("cat_id"), "cat", "subcat", "maintenance")
    joined = (current_products(products).join(cats, "cat_id", "left")
              .select(F.col("prd_id").alias("product_id"),
                      F.col("prd_key").alias("product_number"),
                      F.col("prd_nm").alias("product_name"),
                      F.col("cat_id").alias("category_id"),
                      F.col("cat").alias("category"),
                      F.col("subcat").alias("subcategory"),
                      F.col("maintenance"),
                      F.col("prd_cost").cast("decimal(18,2)").alias("product_cost"),
                      F.col("prd_line").alias("product_line"),
                      F.col("prd_start_dt").alias("product_start_date"),
                      F.lit(run_ts).cast("timestamp").alias("created_at"),
                      F.lit(None).cast("timestamp").alias("updated_at")))
    return joined


def dim_products(products: DataFrame, categories: DataFrame, run_ts,
                 buckets: int | None = None) -> DataFrame:
    """The product dimension, keyed 1..N by start date, then product id."""
    members = product_members(products, categories, run_ts)
    return assign_dense_keys(members, "product_key", PRODUCT_KEY_ORDER, buckets=buckets)


def dim_dates(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    return days.select(calendar_columns(F.col("d")))


def _lookup_keys(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    cust = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    prod = products.select(fx.match_key("product_number").alias("_pn"), "product_key")
    return (sales
            .join(cust, sales["sls_cust_id"] == cust["_cid"], "left")
            .join(prod, F.upper(sales["sls_prd_key"]) == prod["_pn"], "left"))


def fact_lines(sales_state: DataFrame, customers: DataFrame, products: DataFrame, run_ts,
               start=CALENDAR_START, end=CALENDAR_END, keep: tuple = ()) -> DataFrame:
    """One row per order line of the latest sales state with its dimension and
    date keys, before the line gets its own surrogate key. Columns named in
    ``keep`` are passed on."""
    return _lookup_keys(sales_state, customers, products).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("customer_key"),
        F.col("product_key"),
        fx.date_key("sls_order_dt", start, end).alias("order_date_key"),
        fx.date_key("sls_ship_dt", start, end).alias("shipping_date_key"),
        fx.date_key("sls_due_dt", start, end).alias("due_date_key"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").cast("decimal(18,2)").alias("price"),
        F.col("sls_sales").cast("decimal(18,2)").alias("sales_amount"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"), *keep)


def fact_sales(numbered_state: DataFrame, customers: DataFrame, products: DataFrame, run_ts,
               start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """The sales fact: every line gets a distinct key 1..N (any order).

    ``numbered_state`` is a ``merge.numbered_line_state`` with its number in ``_line``.
    The lines are written once, with that number, and get their keys when they are read.
    """
    lines = fact_lines(numbered_state, customers, products, run_ts, start, end, keep=("_line",))
    return dense_from_partitions(materialise(lines, "layer"), "_line", "sales_key")


def fact_sales_view(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The older view form: every silver sales row, plain dates, repaired amounts."""
    return _lookup_keys(sales, customers, products).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"))


def with_order_date(fact: DataFrame) -> DataFrame:
    """The fact with ``order_date`` decoded from its key (NULL key, NULL date)."""
    return fact.withColumn("order_date", fx.key_to_date("order_date_key"))
