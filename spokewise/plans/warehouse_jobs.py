"""Warehouse jobs over a folder of extracts: silver tables, the gold star,
constraint checks and source profiling.

Each job takes ``(spark, folder)`` and returns the DataFrame it produces; the
writing loaders in :mod:`spokewise.plans.warehouse` use the same plans.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.operators import merge, profile, quality, rules, star
from spokewise.plans.layers import Layers, sales_line_key
from spokewise.plans.warehouse import CHECK_HISTORY, append_checks
from spokewise.session import materialise, scratch_path
from spokewise.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from spokewise.sources.store import TableStore

SALES_OUTPUT = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                "sls_due_dt", "sls_sales", "sls_quantity", "sls_price", "dwh_batch_id"]


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One current, cleansed record per customer id."""
    return Layers.of(spark, folder).silver_customers


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with split key, default cost, decoded line and rebuilt end date."""
    return Layers.of(spark, folder).silver_products


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered order line, cleansed (full reload)."""
    return Layers.of(spark, folder).silver_sales.select(SALES_OUTPUT)


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).silver_demographics.select("cid", "bdate", "gen")


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).silver_locations.select("cid", "cntry")


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).silver_categories.select("id", "cat", "subcat", "maintenance")


def silver_sales_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every order line after the weekly extracts, with update counts."""
    return Layers.of(spark, folder).silver_sales_state


def gold_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).dim_customers


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).dim_products


def gold_dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).dim_dates


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return Layers.of(spark, folder).fact_sales


def gold_star_views(spark: SparkSession, folder: str) -> DataFrame:
    """The view form of the star, registered for SQL clients; returns the fact view."""
    layers = Layers.of(spark, folder)
    publish_star_views(layers)
    return layers.fact_sales_view


def publish_star_views(layers: Layers) -> None:
    """Register the customer, product and sales views (older view form) for SQL."""
    layers.dim_customers.select(
        "customer_key", "customer_id", "customer_number",
        F.col("first_name").alias("firstname"), F.col("last_name").alias("lastname"),
        "country", "marital_status", "gender", F.col("birth_date").alias("birthdate"),
        F.col("created_date").alias("create_date")).createOrReplaceTempView("gold_customers_view")
    layers.dim_products.drop("created_at", "updated_at") \
        .createOrReplaceTempView("gold_products_view")
    layers.fact_sales_view.createOrReplaceTempView("gold_sales_view")


def gold_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per declared key constraint of the gold tables."""
    layers = Layers.of(spark, folder)
    return quality.constraint_report(layers.dim_customers, layers.dim_products, layers.fact_sales)


# -- quality checks ---------------------------------------------------------

def dq_customer_checks(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return quality.customer_checks(layers.dim_customers, layers.as_of) \
        .select(quality.RESULT_COLUMNS)


def dq_product_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.product_checks(Layers.of(spark, folder).dim_products).select(quality.RESULT_COLUMNS)


def dq_fact_checks(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return quality.fact_checks(layers.fact_sales, layers.dim_customers, layers.dim_products) \
        .select(quality.RESULT_COLUMNS)


def dq_check_run(spark: SparkSession, folder: str, run_id: str | None = None, target: str | None = None) -> DataFrame:
    """All nineteen checks as one run, appended to the check history of ``target``
    (by default a new warehouse folder); critical failures only warn."""
    layers = Layers.of(spark, folder)
    out = quality.run_checks(layers.dim_customers, layers.dim_products, layers.fact_sales,
                             layers.as_of, run_id or str(uuid.uuid4()),
                             dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return append_checks(TableStore(spark, target or scratch_path(spark, "warehouse")), out)


def dq_check_trend(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Failed records per check after each weekly sales extract, and their change.

    One run per extract is added to the history of ``target``, as if the checks had
    followed every load; the runs of earlier calls stay and are not read.
    """
    layers = Layers.of(spark, folder)
    lines = merge.line_state_per_batch(layers.timed_sales, sales_line_key())
    facts = star.fact_lines(lines, layers.dim_customers, layers.dim_products, layers.run_ts,
                            layers.calendar_start, layers.calendar_end, keep=("dwh_batch_id",))
    results = materialise(quality.fact_checks_per_batch(facts), "check-runs")
    # The dimensions are the same in every run: nine rows, repeated for each extract.
    same = quality.customer_checks(layers.dim_customers, layers.as_of).unionByName(
        quality.product_checks(layers.dim_products)).collect()
    repeated = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in row.asDict().items()]) for row in same]))
    results = results.unionByName(
        results.select("dwh_batch_id").distinct().select("dwh_batch_id", repeated.alias("r")).select("dwh_batch_id", "r.*"))
    batch, series = F.col("dwh_batch_id").cast("string"), f"extracts-{uuid.uuid4()}"
    store = TableStore(spark, target or scratch_path(spark, "warehouse"))
    append_checks(store, quality.as_run(results, F.concat_ws("/", F.lit(series), batch),
                                        F.try_to_timestamp(batch, F.lit("yyyyMMdd"))), warn=False)
    own = store.read_log("meta", CHECK_HISTORY).where(F.startswith("run_id", F.lit(f"{series}/")))
    return quality.check_trend(own).select(
        F.substring_index("run_id", "/", -1).cast("long").alias("dwh_batch_id"), "check_name", "table_name", "severity",
        "failed_records", "status", "change")


SILVER_RULES = [
    rules.Rule(1, "erp_cust_az12", "Repeated cid", "unique", ["cid"], (), "Uniqueness"),
    rules.Rule(2, "crm_sales_details", "Missing customer", "present", ["sls_cust_id"], (), "Completeness"),
    rules.Rule(3, "crm_cust_info", "Unknown gender", "one_of", ["cst_gndr"], ["Male", "Female"]),
    rules.Rule(4, "crm_prd_info", "No product cost", "compared", ["prd_cost"], [">", "0"]),
    rules.Rule(5, "crm_sales_details", "Shipped before ordered", "in_order", ["sls_order_dt", "sls_ship_dt"]),
    rules.Rule(6, "crm_sales_details", "Unknown customer", "found_in", ["sls_cust_id"], ["crm_cust_info", "cst_id"],
               "Referential Integrity"),
    rules.Rule(7, "crm_sales_details", "Sales are not quantity x price", "product",
               ["sls_sales", "sls_quantity", "sls_price"], ["0.01"], "Consistency"),
]
RULE_TABLE = "quality_rules"


def quality_rule_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the rules of the table ``meta.quality_rules`` of ``target`` on the silver tables.

    ``SILVER_RULES`` fill the table if there is none; users add and change rows. The results
    join the check history, and failing rows go to ``quality.<table>`` with rule and run.
    """
    layers = Layers.of(spark, folder)
    store = TableStore(spark, target or scratch_path(spark, "warehouse"))
    if not store.exists("meta", RULE_TABLE):
        rows = [tuple(getattr(rule, name) for name in rule.__dataclass_fields__) for rule in SILVER_RULES]
        store.replace("meta", RULE_TABLE, spark.createDataFrame(rows, rules.RULE_SCHEMA))
    kept = rules.read_rules(store.read("meta", RULE_TABLE))
    tables = {
        "crm_cust_info": layers.silver_customers, "crm_prd_info": layers.silver_products,
        "crm_sales_details": materialise(layers.silver_sales_state, "lines"), "erp_cust_az12": layers.silver_demographics,
        "erp_loc_a101": layers.silver_locations, "erp_px_cat_g1v2": layers.silver_categories}
    results = materialise(rules.apply_rules(tables, kept, {"as_of": layers.as_of}), "rule-results")
    run_id, now = str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    append_checks(store, quality.as_run(results, F.lit(run_id), F.lit(now), "silver"), warn=False)
    for name in dict.fromkeys(rule.table_name for rule in kept):
        store.append("quality", name, rules.failing_rows(tables, kept, name, {"as_of": layers.as_of})
                     .select(F.lit(run_id).alias("run_id"), "*"))
    return results.select("rule_id", "table_name", "failed_records", "status")


# -- validation probes ------------------------------------------------------

def gender_resolution_preview(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return quality.resolution_preview(layers.silver_customers, layers.silver_demographics)


def join_fanout_keys(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return quality.join_fanout(layers.silver_customers,
                               {"demographics": layers.silver_demographics,
                                "locations": layers.silver_locations})


def unmatched_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return quality.unmatched_rows(layers.fact_sales, {
        "customers": (layers.dim_customers, "customer_key"),
        "products": (layers.dim_products, "product_key")})


def orders_with_many_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_valued(Layers.of(spark, folder).fact_sales, "order_number",
                                "customer_key", "customers")


def orders_with_many_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_valued(Layers.of(spark, folder).fact_sales, "order_number",
                                "product_key", "products")


# -- source profiling -------------------------------------------------------

def source_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    names = ["crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    parts = [profile.duplicate_keys(layers.extract(n), SOURCE_KEYS[n][0], n) for n in names]
    return reduce(DataFrame.unionByName, parts).orderBy(
        F.desc("occurrences"), "table_name", "key_value")


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rows_with_duplicate_key(Layers.of(spark, folder).extract("crm_cust_info"),
                                           "cst_id")


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_key_rows(Layers.of(spark, folder).extract("crm_cust_info"), "cst_id")


def whitespace_profile(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    parts = [profile.whitespace_profile(layers.extract(n), n) for n in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def source_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    parts = [profile.duplicate_counts(layers.extract(n), n, SOURCE_KEYS[n]) for n in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def sales_extract_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, late lines, re-sent lines and undated lines per weekly extract.

    A line is re-sent when its key appeared in an earlier extract: the first
    extract of every key comes from one grouped aggregate, joined back on the key.
    """
    raw = Layers.of(spark, folder).extract("crm_sales_details")
    lines = raw.select(
        "dwh_batch_id",
        fx.parse_int_date("sls_order_dt").alias("order_date"),
        F.trim("sls_ord_num").alias("_o"), F.upper(F.trim("sls_prd_key")).alias("_p"))
    first_seen = lines.groupBy("_o", "_p").agg(F.min("dwh_batch_id").alias("_first"))
    j = lines.join(first_seen, [lines["_o"].eqNullSafe(first_seen["_o"]),
                                lines["_p"].eqNullSafe(first_seen["_p"])], "inner") \
        .select(lines["dwh_batch_id"], "order_date", "_first")
    extract_date = F.to_date(F.col("dwh_batch_id").cast("string"), "yyyyMMdd")
    return j.groupBy("dwh_batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.datediff(extract_date, F.col("order_date")) > 7).alias("late_lines"),
        F.count_if(F.col("_first") < F.col("dwh_batch_id")).alias("resent_lines"),
        F.count_if(F.col("order_date").isNull()).alias("unknown_date_lines"))
