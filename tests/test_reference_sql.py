"""Queries on the smallest delivery against their reference SQL in DuckDB,
and plan checks: no Python evaluation, filters and pruning at the scan."""

import datetime as dt
import decimal

import duckdb
import pytest

from spokewise.plans import churn_jobs, report_jobs, warehouse_jobs
from spokewise.plans import reference_sql as R

TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_px_cat_g1v2", "churn_whatif_requests"]

CASES = [
    (warehouse_jobs.silver_sales, R.SILVER_SALES_SQL),
    (warehouse_jobs.silver_sales_upsert, R.SILVER_SALES_UPSERT_SQL),
    (warehouse_jobs.silver_demographics, R.SILVER_DEMOGRAPHICS_SQL),
    (warehouse_jobs.silver_locations, R.SILVER_LOCATIONS_SQL),
    (warehouse_jobs.gold_star_views, R.STAR_VIEW_SQL),
    (warehouse_jobs.gold_dim_dates, R.DIM_DATES_SQL),
    (warehouse_jobs.dq_fact_checks, R.DQ_FACT_CHECKS_SQL),
    (warehouse_jobs.dq_customer_checks, R.DQ_CUSTOMER_CHECKS_SQL),
    (warehouse_jobs.whitespace_profile, R.WHITESPACE_PROFILE_SQL),
    (warehouse_jobs.source_duplicate_counts, R.SOURCE_DUPLICATE_COUNTS_SQL),
    (warehouse_jobs.sales_extract_arrivals, R.SALES_EXTRACT_ARRIVALS_SQL),
    (churn_jobs.churn_training_set, R.CHURN_TRAINING_SET_SQL),
    (churn_jobs.churn_scoring_set, R.CHURN_SCORING_SET_SQL),
    (churn_jobs.reorder_gap_percentiles, R.REORDER_GAP_PERCENTILES_SQL),
    (churn_jobs.churn_rate_by_country, R.CHURN_RATE_BY_COUNTRY_SQL),
    (churn_jobs.feature_numeric_summary, R.FEATURE_NUMERIC_SUMMARY_SQL),
    (report_jobs.headline_sales_kpis, R.HEADLINE_SALES_KPIS_SQL),
    (report_jobs.sales_measures_report, R.SALES_MEASURES_REPORT_SQL),
    (report_jobs.sales_by_product_level, R.SALES_BY_PRODUCT_LEVEL_SQL),
    (report_jobs.monthly_sales_trend, R.MONTHLY_SALES_TREND_SQL),
    (report_jobs.customer_growth, R.CUSTOMER_GROWTH_SQL),
    (report_jobs.monthly_gross_margin, R.MONTHLY_GROSS_MARGIN_SQL),
    (report_jobs.sales_reconciliation, R.SALES_RECONCILIATION_SQL),
    (report_jobs.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL),
    (report_jobs.customer_rfm_segments, R.CUSTOMER_RFM_SEGMENTS_SQL),
    (churn_jobs.churn_window_comparison, R.CHURN_WINDOW_COMPARISON_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, small_folder, duck, job, sql):
    df = job(spark, small_folder)
    res = duck.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _rows(df.collect()) == _rows(res.fetchall())


def test_dimension_keys_match_reference(spark, small_folder, duck):
    got = warehouse_jobs.gold_dim_customers(spark, small_folder).drop("created_at", "updated_at")
    exp = duck.execute(R.DIM_CUSTOMERS_SQL)
    assert _rows(got.collect()) == _rows(exp.fetchall())
    got = warehouse_jobs.gold_dim_products(spark, small_folder).drop("created_at", "updated_at")
    assert _rows(got.collect()) == _rows(duck.execute(R.DIM_PRODUCTS_SQL).fetchall())


def test_fact_keeps_every_line_with_distinct_keys(spark, small_folder, duck):
    fact = warehouse_jobs.gold_fact_sales(spark, small_folder)
    got = fact.drop("sales_key", "created_at", "updated_at")
    assert _rows(got.collect()) == _rows(duck.execute(R.FACT_LINES_SQL).fetchall())
    n = fact.count()
    stats = fact.agg({"sales_key": "min"}).first()[0], fact.select("sales_key").distinct().count()
    assert stats == (1, n)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, small_folder):
    for job in (churn_jobs.churn_training_set, report_jobs.sales_by_product_level,
                warehouse_jobs.silver_sales_upsert):
        plan = _plan(job(spark, small_folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    sales = warehouse_jobs.silver_sales(spark, small_folder).where("sls_cust_id = 11000") \
        .select("sls_ord_num")
    plan = _plan(sales)
    assert "PushedFilters: [IsNotNull(sls_cust_id), EqualTo(sls_cust_id,11000)]" in plan
    assert "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint>" in plan


@pytest.mark.parametrize("job,sql", [(warehouse_jobs.silver_customers, R.SILVER_CUSTOMERS_SQL),
                                     (warehouse_jobs.silver_products, R.SILVER_PRODUCTS_SQL)],
                         ids=["silver_customers", "silver_products"])
def test_stamped_silver_tables_match(spark, small_folder, duck, job, sql):
    df = job(spark, small_folder)
    assert df.select("dwh_create_date").distinct().count() == 1
    assert _rows(df.drop("dwh_create_date").collect()) == _rows(duck.execute(sql).fetchall())
