"""Streaming upserts with a restart, and atomic table replacement.

The order lines are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.operators import merge
from spokewise.sources import schemas
from spokewise.sources.store import TableStore


def _lines(spark):
    rows = []
    for b, batch in enumerate([20240101, 20240108, 20240115, 20240122]):
        t = dt.datetime(2024, 1, 1 + 7 * b)
        for i in range(30):
            if (i + b) % 3 == 0 or b == 0:
                qty = 1 + (i * b) % 3
                rows.append((f"SO{i}", "P-1" if i % 2 else "p-1", i, 20231220 + i % 9, None, None,
                             10 * qty, qty, 10, batch, t))
    rows.append((None, "P-2", 1, 20231201, None, None, 5, 1, 5, 20240122, dt.datetime(2024, 1, 22)))
    return spark.createDataFrame(rows, schemas.CRM_SALES_DETAILS)


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("gold", "t", spark.range(3))
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("id"))
    try:
        store.replace("gold", "t", bad.select(F.assert_true(F.col("id") < 0).alias("id")))
    except Exception:
        pass
    assert store.read("gold", "t").count() == 3
