"""Bronze-to-silver cleansing, one operator per source extract.

Every operator is a single projection (plus one per-key reduction or window
where the table needs it), so a full reload is one scan and one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.operators.keys import first_per_key

CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                    "cst_marital_status", "cst_gndr", "cst_create_date"]
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", "dwh_batch_id"]


def latest_customers(bronze: DataFrame) -> DataFrame:
    """One record per non-NULL cst_id: latest create date (NULL last), then the
    first in ascending order of the remaining columns."""
    return first_per_key(bronze.where(F.col("cst_id").isNotNull()), ["cst_id"],
                         [("cst_create_date", "desc")])


def clean_customers(bronze: DataFrame, run_ts=None) -> DataFrame:
    cur = latest_customers(bronze.select(CUSTOMER_COLUMNS))
    out = cur.select(
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        fx.decode("cst_marital_status", fx.MARITAL_STATUS).alias("cst_marital_status"),
        fx.decode("cst_gndr", fx.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date")
    return _stamp(out, run_ts)


def clean_products(bronze: DataFrame, run_ts=None) -> DataFrame:
    """Every version kept; the end date is rebuilt from the next version's start.

    Versions are grouped by the raw key as delivered, before it is split.
    """
    versions = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id")
    out = bronze.select(
        "prd_id",
        fx.category_id("prd_key").alias("cat_id"),
        fx.product_number("prd_key").alias("prd_key"),
        F.trim("prd_nm").alias("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).alias("prd_cost"),
        fx.decode("prd_line", fx.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.date_sub(F.lead("prd_start_dt").over(versions), 1).alias("prd_end_dt"))
    return _stamp(out, run_ts)


def clean_sales_columns(bronze: DataFrame) -> list:
    return [
        F.trim("sls_ord_num").alias("sls_ord_num"),
        F.trim("sls_prd_key").alias("sls_prd_key"),
        F.col("sls_cust_id"),
        fx.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        fx.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        fx.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        fx.repaired_sales().alias("sls_sales"),
        F.col("sls_quantity"),
        fx.repaired_price().alias("sls_price"),
        F.col("dwh_batch_id"),
    ]


def clean_sales(bronze: DataFrame, run_ts=None, keep_extract_time: bool = False) -> DataFrame:
    """Row for row: trimmed keys, parsed dates, repaired sales and price."""
    cols = clean_sales_columns(bronze)
    if keep_extract_time:
        cols.append(F.col("dwh_extracted_at"))
    return _stamp(bronze.select(cols), run_ts)


def clean_demographics(bronze: DataFrame, as_of, run_ts=None) -> DataFrame:
    out = bronze.select(
        fx.strip_prefix("cid", "NAS").alias("cid"),
        fx.null_future("bdate", as_of).alias("bdate"),
        fx.decode("gen", fx.ERP_GENDER).alias("gen"))
    return _stamp(out, run_ts)


def clean_locations(bronze: DataFrame, run_ts=None) -> DataFrame:
    out = bronze.select(fx.strip_separators("cid").alias("cid"),
                        fx.normalize_country("cntry").alias("cntry"))
    return _stamp(out, run_ts)


def clean_categories(bronze: DataFrame, run_ts=None) -> DataFrame:
    return _stamp(bronze.select("id", "cat", "subcat", "maintenance"), run_ts)


def _stamp(df: DataFrame, run_ts) -> DataFrame:
    if run_ts is None:
        return df
    return df.withColumn("dwh_create_date", F.lit(run_ts).cast("timestamp"))
