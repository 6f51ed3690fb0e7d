"""Report measures over the star: the figures behind the sales and customer pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.operators import customers, margin, measure_report, measures
from spokewise.plans.layers import Layers


def headline_sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return measures.headline_kpis(layers.fact_sales, layers.dim_customers)


def sales_measures_report(spark: SparkSession, folder: str, by=("order_year", "category", "country"),
                          where: dict | None = None) -> DataFrame:
    """The sales measures for every subset of the attributes ``by``, under the conditions ``where``."""
    layers = Layers.of(spark, folder)
    return measure_report.sales_measures(layers.fact_sales, layers.dim_customers, layers.dim_products, by, where)


def average_customer_age(spark: SparkSession, folder: str) -> DataFrame:
    return measures.average_age(Layers.of(spark, folder).scoring_set)


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customers_by_country(Layers.of(spark, folder).dim_customers)


def customer_demographics_mix(spark: SparkSession, folder: str) -> DataFrame:
    return measures.demographics_mix(Layers.of(spark, folder).dim_customers)


def new_customers_by_period(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    return measures.new_customers(Layers.of(spark, folder).dim_customers, grain)


def customer_growth(spark: SparkSession, folder: str) -> DataFrame:
    return measures.customer_growth(Layers.of(spark, folder).dim_customers)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return measures.repeat_purchase_rate(Layers.of(spark, folder).fact_sales)


def purchase_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return measures.purchase_behavior(Layers.of(spark, folder).fact_sales)


def orders_by_date_role(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return measures.orders_by_date_role(layers.fact_sales, layers.dim_dates)


def sales_by_product_level(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return measures.sales_by_product_level(layers.fact_sales, layers.dim_products)


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    layers = Layers.of(spark, folder)
    return measures.top_products(layers.fact_sales, layers.dim_products, n)


def products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return measures.products_per_category(Layers.of(spark, folder).dim_products)


def sales_by_customer_attribute(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers.of(spark, folder)
    return measures.sales_by_customer_attribute(layers.fact_sales, layers.dim_customers)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.monthly_sales_trend(Layers.of(spark, folder).fact_sales)


def sales_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_year_over_year(Layers.of(spark, folder).fact_sales)


def monthly_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Margin per month and category at the product cost valid on the order date."""
    layers = Layers.of(spark, folder)
    return margin.monthly_gross_margin(layers.fact_sales, layers.silver_products, layers.dim_products)


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Why monthly report totals differ from the delivered extract."""
    layers = Layers.of(spark, folder)
    return margin.reconcile_sales(layers.extract("crm_sales_details"), layers.fact_sales)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers who order again in each month after their first order."""
    return customers.cohort_retention(Layers.of(spark, folder).fact_sales)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers scored 1 to 5 by recency, frequency and spend."""
    return customers.rfm_scores(Layers.of(spark, folder).scoring_set)
