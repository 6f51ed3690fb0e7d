"""Data-quality checks of the gold tables, validation probes and key constraints.

The nineteen checks are rules like those that users keep (see
:mod:`spokewise.operators.rules`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.operators.rules import (CRITICAL, FAIL, PASS, WARNING, Rule, apply_rules, duplicate_groups,
                                       failing, orphans, result_rows)
from spokewise.operators.star import prefer_source

GENDERS = ["Male", "Female", "n/a"]
PRODUCT_LINES = ["Mountain", "Road", "Other Sales", "Touring", "n/a"]

RESULT_COLUMNS = ["check_name", "table_name", "check_category", "severity",
                  "failed_records", "status"]

CUSTOMER_CHECKS = [
    Rule(1, "dim_customers", "Duplicate customer_id", "unique", ["customer_id"], (), "Uniqueness", CRITICAL,
         "customer_id held by several rows"),
    Rule(2, "dim_customers", "Missing customer_number", "present", ["customer_number"], [""], "Completeness",
         description="customer_number NULL or blank"),
    Rule(3, "dim_customers", "Invalid gender value", "one_of", ["gender"], GENDERS,
         description="gender not Male, Female or n/a"),
    Rule(4, "dim_customers", "Future birthdate", "compared", ["birth_date"], ["<=", "as_of"],
         description="birth_date after the run date", nulls_pass=True),
    Rule(5, "dim_customers", "Missing country", "present", ["country"], [fx.NOT_AVAILABLE], "Completeness",
         description="country NULL or n/a"),
]

PRODUCT_CHECKS = [
    Rule(6, "dim_products", "Duplicate product_id", "unique", ["product_id"], (), "Uniqueness", CRITICAL,
         "product_id held by several rows"),
    Rule(7, "dim_products", "Negative product_cost", "compared", ["product_cost"], [">=", "0"], severity=CRITICAL,
         description="product_cost below zero", nulls_pass=True),
    Rule(8, "dim_products", "Missing product_name", "present", ["product_name"], [""], "Completeness",
         description="product_name NULL or blank"),
    Rule(9, "dim_products", "Invalid product_line", "one_of", ["product_line"], PRODUCT_LINES,
         description="product_line not a known line"),
]

FACT_CHECKS = [
    Rule(10, "fact_sales", "Orphaned customer_key", "found_in", ["customer_key"], ["dim_customers", "customer_key"],
         "Referential Integrity", CRITICAL, "customer_key not found in dim_customers"),
    Rule(11, "fact_sales", "Orphaned product_key", "found_in", ["product_key"], ["dim_products", "product_key"],
         "Referential Integrity", CRITICAL, "product_key not found in dim_products"),
    Rule(12, "fact_sales", "Unmatched customer lookup", "present", ["customer_key"], (), "Completeness",
         description="customer_key is NULL"),
    Rule(13, "fact_sales", "Unmatched product lookup", "present", ["product_key"], (), "Completeness",
         description="product_key is NULL"),
    Rule(14, "fact_sales", "Non-positive sales_amount", "compared", ["sales_amount"], [">", "0"], severity=CRITICAL,
         description="sales_amount zero, negative or NULL"),
    Rule(15, "fact_sales", "Non-positive quantity", "compared", ["quantity"], [">", "0"], severity=CRITICAL,
         description="quantity zero, negative or NULL"),
    Rule(16, "fact_sales", "sales_amount <> quantity x price", "product", ["sales_amount", "quantity", "price"], ["0.01"],
         "Consistency", description="sales_amount differs from quantity x price by more than 0.01"),
    Rule(17, "fact_sales", "Duplicate order line", "unique", ["order_number", "product_key"], (), "Uniqueness", CRITICAL,
         "(order_number, product_key) held by several rows"),
    Rule(18, "fact_sales", "shipping_date before order_date", "in_order", ["order_date_key", "shipping_date_key"],
         description="shipped before ordered"),
    Rule(19, "fact_sales", "due_date before order_date", "in_order", ["order_date_key", "due_date_key"],
         description="due before ordered"),
]


def customer_checks(customers: DataFrame, as_of) -> DataFrame:
    return apply_rules({"dim_customers": customers}, CUSTOMER_CHECKS, {"as_of": as_of})


def product_checks(products: DataFrame) -> DataFrame:
    return apply_rules({"dim_products": products}, PRODUCT_CHECKS)


def fact_checks(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    return apply_rules({"fact_sales": fact, "dim_customers": customers, "dim_products": products}, FACT_CHECKS)


def fact_checks_per_batch(lines: DataFrame, batch: str = "dwh_batch_id") -> DataFrame:
    """The fact checks as they stood after each batch, with the column ``batch``.

    ``lines`` holds the fact line that each batch left for every order line it
    delivered, with keys looked up in the dimensions (so none is orphaned). A
    line changes a check's count only in a batch that delivers it, so the counts
    are running sums of those changes, from one pass over all batches.
    """
    rules = {f"r{rule.rule_id}": fails.cast("int") for rule in FACT_CHECKS if (fails := failing(rule, lines)) is not None}
    lines = lines.select(batch, "order_number", "product_key", F.upper("product_number").alias("_pn"),
                         *[fails.alias(name) for name, fails in rules.items()])
    states = Window.partitionBy("order_number", "_pn").orderBy(batch)
    changes = lines.select(
        batch, "order_number", "product_key", (F.row_number().over(states) == 1).alias("arrived"),
        *[(F.col(name) - F.lag(name, 1, 0).over(states)).alias(name) for name in rules])
    # An order line's key becomes a duplicate when the second line with it arrives.
    arrivals = Window.partitionBy("order_number", "product_key").orderBy(batch)
    doubled = (changes.where("arrived").withColumn("nth", F.row_number().over(arrivals)).where(F.col("nth") == 2)
               .groupBy(batch).agg(F.count(F.lit(1)).alias("r17")))
    per_batch = changes.groupBy(batch).agg(*[F.sum(name).alias(name) for name in rules]).join(doubled, batch, "left")
    so_far = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)  # one row per batch
    return result_rows(FACT_CHECKS, per_batch.select(
        batch, F.lit(0).alias("r10"), F.lit(0).alias("r11"),
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in (*rules, "r17")]))


def run_checks(customers: DataFrame, products: DataFrame, fact: DataFrame, as_of,
               run_id: str, executed_at, layer: str = "gold") -> DataFrame:
    """All nineteen checks as one run, ready to append to the check history."""
    results = (customer_checks(customers, as_of)
               .unionByName(product_checks(products))
               .unionByName(fact_checks(fact, customers, products)))
    return as_run(results, F.lit(run_id), F.lit(executed_at).cast("timestamp"), layer)


def as_run(results: DataFrame, run_id: Column, executed_at: Column, layer: str = "gold") -> DataFrame:
    """Check results as rows of the check history."""
    return results.select(run_id.alias("run_id"), F.lit(layer).alias("layer"),
                          "table_name", "check_name", "check_category", "severity",
                          "failed_records", "status", "check_description", executed_at.alias("executed_at"))


def check_trend(history: DataFrame) -> DataFrame:
    """``history`` with ``change``: failed records against the same check's run before."""
    runs = Window.partitionBy("check_name").orderBy("executed_at", "run_id")
    return history.withColumn("change", F.col("failed_records") - F.lag("failed_records").over(runs))


def check_summary(history: DataFrame) -> DataFrame:
    """Total, passed, failed and critical failed checks per run."""
    return history.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.count_if((F.col("status") == FAIL) & (F.col("severity") == CRITICAL))
        .alias("critical_failed"))


def failing_checks(history: DataFrame, run_id: str) -> DataFrame:
    """Failures of one run: CRITICAL first, then by table and check name."""
    severity_rank = F.when(F.col("severity") == CRITICAL, 0).otherwise(1)
    return (history.where((F.col("run_id") == run_id) & (F.col("status") == FAIL))
            .orderBy(severity_rank, "table_name", "check_name")
            .select("check_name", "table_name", "severity", "failed_records"))


def latest_run(history: DataFrame) -> DataFrame:
    """Every result of the run with the latest execution time (ties: greatest run id)."""
    newest = history.agg(F.max_by("run_id", F.struct("executed_at", "run_id")).alias("run_id"))
    return (history.join(newest, "run_id", "left_semi")
            .select("run_id", "check_name", "table_name", "severity", "failed_records", "status"))


# -- validation probes ----------------------------------------------------

def resolution_preview(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct CRM, ERP and resolved genders, without the final 'n/a' fallback."""
    demo = demographics.select(fx.match_key("cid").alias("_m"), F.col("gen").alias("erp_gender"))
    j = customers.select(fx.match_key("cst_key").alias("_m"), F.col("cst_gndr").alias("crm_gender")) \
        .join(demo, "_m", "left")
    return j.select("crm_gender", "erp_gender",
                    prefer_source("crm_gender", "erp_gender", final=None)
                    .alias("resolved_gender")).distinct()


def join_fanout(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Customers whose enrichment join would match several rows of a source.

    Each source is counted per normalised key first, so the join sees one row
    per key and never materialises the multiplied rows.
    """
    base = customers.select("cst_id", fx.match_key("cst_key").alias("_m"))
    parts = []
    for name, df in sources.items():
        counts = df.groupBy(fx.match_key("cid").alias("_m")).agg(F.count(F.lit(1)).alias("matches"))
        parts.append(base.join(counts.where(F.col("matches") > 1), "_m")
                     .select(F.col("cst_id").alias("customer_id"), F.lit(name).alias("source"),
                             "matches"))
    return reduce(DataFrame.unionByName, parts)


def unmatched_rows(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact lines whose key is NULL or absent from the dimension."""
    parts = []
    for name, (dim, key) in dims.items():
        parts.append(fact.join(dim.select(key), key, "left_anti").select(
            "order_number", "product_number", F.lit(name).alias("dimension"),
            F.col(key).alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def multi_valued(fact: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Groups with more than one distinct non-NULL value."""
    return (fact.groupBy(group).agg(F.count_distinct(value).alias(out))
            .where(F.col(out) > 1))


# -- key constraints before publishing -----------------------------------

def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """``missing``: rows without the first key; ``surplus``: rows beyond the first
    per key value (NULLs equal)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.sum(F.when(F.col(keys[0]).isNull(), F.col("_n"))).alias("missing"),
                 F.sum(F.col("_n") - 1).alias("surplus")))


def _violations(table: str, counts: DataFrame, **constraints: str) -> DataFrame:
    """One row per constraint, from the single row of ``counts`` and the column named for it."""
    items = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                      F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias("violations"))
             for count, name in constraints.items()]
    return counts.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def _key_constraints(table: str, df: DataFrame, key: str) -> DataFrame:
    return _violations(table, key_violations(df, [key]), missing=f"{key} not null", surplus=f"{key} unique")


def _line_constraints(fact: DataFrame, customers: DataFrame, products: DataFrame) -> list[DataFrame]:
    lines = fact.withColumn("_pn", F.upper("product_number"))
    return [
        _violations("fact_sales", key_violations(lines, ["order_number", "_pn"]), surplus="order line unique"),
        _violations("fact_sales", orphans(fact, "customer_key", customers, "c"), c="customer_key references dim_customers"),
        _violations("fact_sales", orphans(fact, "product_key", products, "c"), c="product_key references dim_products")]


def constraint_report(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Violations per declared constraint of the three gold tables."""
    parts = [
        _key_constraints("dim_customers", customers, "customer_key"),
        _key_constraints("dim_products", products, "product_key"),
        _key_constraints("fact_sales", fact, "sales_key"),
        _violations("dim_customers", key_violations(customers, ["customer_id"]), surplus="customer_id unique"),
        _violations("dim_products", key_violations(products, ["product_number"]), surplus="product_number unique"),
        *_line_constraints(fact, customers, products)]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


def changed_lines_report(changed: DataFrame, stored: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The fact's part of ``constraint_report`` once ``changed`` lines replace those of the same order line.

    ``stored`` holds its constraints, so only its lines with a changed line's sales key are
    looked at. The dimensions are those that it refers to.
    """
    new = changed.select("sales_key", "order_number", F.upper("product_number").alias("_pn"))
    lines = new.select(F.col("order_number").alias("_order"), F.col("_pn").alias("_product"))
    old = (stored.select("sales_key", "order_number", F.upper("product_number").alias("_pn"))
           .join(new.select("sales_key"), "sales_key", "left_semi"))
    kept = old.join(lines, old["order_number"].eqNullSafe(lines["_order"]) & old["_pn"].eqNullSafe(lines["_product"]), "left_anti")
    parts = [_key_constraints("fact_sales", new.unionByName(kept), "sales_key"), *_line_constraints(changed, customers, products)]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


class ConstraintViolation(RuntimeError):
    """Raised instead of publishing a table that breaks a declared constraint."""


def enforce_constraints(report: DataFrame) -> DataFrame:
    """Raise when any constraint fails; otherwise return the report."""
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in failed)
        raise ConstraintViolation(f"constraints violated: {detail}")
    return report
