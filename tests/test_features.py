"""Customer features on hand-made order lines."""

import datetime as dt
from decimal import Decimal

from spokewise.operators.features import customer_features


def test_orders_are_counted_once_without_holding_a_split(spark):
    fact = spark.createDataFrame([
        (1, "A", 20230101, Decimal(10)), (1, "A", 20230105, Decimal(5)), (1, "A", 20240105, Decimal(1)), (1, "B", 20230110, None),
        (1, None, 20230112, Decimal(6)), (2, "A", 20230101, Decimal(4)), (3, "C", 20240101, Decimal(4)), (None, "D", 20230101, Decimal(4))],
        "customer_key long, order_number string, order_date_key int, sales_amount decimal(18,2)")
    customers = spark.createDataFrame(
        [(k, 10 + k, None, None, "Male", "Single", "Spain") for k in (1, 2, 3)],
        "customer_key long, customer_id long, birth_date date, created_date date, gender string, marital_status string, country string")
    found = customer_features(fact, customers, dt.date(2023, 1, 31), dt.date(2024, 1, 31))
    rows = {r.customer_id: (r.recency_days, r.frequency, r.monetary, r.avg_order_value, r.churned) for r in found.collect()}
    assert rows == {11: (19, 2, Decimal(21), Decimal("10.5"), 0), 12: (30, 1, Decimal(4), Decimal(4), 1)}
    plan = customer_features(fact, customers, dt.date(2023, 1, 31))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_COL")  # the root comes first
