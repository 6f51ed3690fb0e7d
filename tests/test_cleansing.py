"""Cleansing rules on small hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from spokewise.functions import cleansing as fx
from spokewise.operators import cleanse, star
from spokewise.sources import schemas


def _rows(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_latest_customer_record_per_id(spark):
    rows = [(1, "K1", "a", "x", "S", "M", dt.date(2020, 5, 1)),
            (1, "K1", "b", "x", "S", "M", dt.date(2020, 5, 3)),
            (1, "K1", "c", "x", "S", "M", None),
            (None, "K9", "z", "z", "S", "M", dt.date(2021, 1, 1)),
            (2, "K2", "b", "y", "M", "F", dt.date(2020, 1, 1)),
            (2, "K2", "a", "y", "M", "F", dt.date(2020, 1, 1))]
    out = cleanse.clean_customers(_rows(spark, schemas.CRM_CUST_INFO, rows)).collect()
    got = {r.cst_id: r.cst_firstname for r in out}
    assert got == {1: "b", 2: "a"}


def test_code_decoding(spark):
    df = spark.createDataFrame([(" s",), ("M",), ("x",), (None,)], "c string")
    assert [r[0] for r in df.select(fx.decode("c", fx.MARITAL_STATUS)).collect()] == \
        ["Single", "Married", "n/a", "n/a"]
    g = spark.createDataFrame([("F",), ("S",), ("f ",)], "c string")
    assert [r[0] for r in g.select(fx.decode("c", fx.CRM_GENDER)).collect()] == \
        ["Female", "n/a", "Female"]


def test_country_normalisation(spark):
    df = spark.createDataFrame([("DE",), ("usa ",), (" ",), (None,), (" Peru",), ("Österreich",)],
                               "c string")
    assert [r[0] for r in df.select(fx.normalize_country("c")).collect()] == \
        ["Germany", "United States", "n/a", "n/a", "Peru", "Österreich"]


def test_product_key_split_and_intervals(spark):
    rows = [(1, "AB-CD-XY-1", "n", None, "M ", dt.date(2020, 1, 1), dt.date(2019, 1, 1)),
            (2, "AB-CD-XY-1", "n", 5.0, None, dt.date(2020, 3, 1), None)]
    out = cleanse.clean_products(_rows(spark, schemas.CRM_PRD_INFO, rows)).orderBy("prd_id").collect()
    assert (out[0].cat_id, out[0].prd_key) == ("AB_CD", "XY-1")
    assert out[0].prd_end_dt == dt.date(2020, 2, 29) and out[1].prd_end_dt is None
    assert out[0].prd_cost == 0.0 and out[0].prd_line == "Mountain" and out[1].prd_line == "n/a"


def test_integer_dates(spark):
    df = spark.createDataFrame([(20130228,), (0,), (1234,), (None,), (20130231,)], "d int")
    assert [r[0] for r in df.select(fx.parse_int_date("d")).collect()] == \
        [dt.date(2013, 2, 28), None, None, None, None]


def test_sales_and_price_repair(spark):
    # (raw sales, quantity, raw price) -> (sales, price)
    cases = [((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((-20, 2, 10), (20, 10)),
             ((25, 2, 10), (20, 10)), ((20, 2, -10), (20, 10)), ((25, 2, None), (25, 12)),
             ((20, 2, 0), (0, 0)), ((None, 2, -10), (20, None)), ((30, 2, -10), (20, 15)),
             ((-20, 2, -10), (20, -10)), ((-20, 2, None), (None, -10)), ((20, 0, None), (20, None))]
    df = spark.createDataFrame([c[0] for c in cases], "sls_sales int, sls_quantity int, sls_price int")
    got = [(r[0], r[1]) for r in df.select(fx.repaired_sales(), fx.repaired_price()).collect()]
    assert got == [c[1] for c in cases]


def test_erp_ids_and_birth_dates(spark):
    as_of = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("NASAW01", as_of, " female "), ("nasAW02", dt.date(2024, 1, 2), "M"),
                                ("AW03", dt.date(1900, 1, 1), "")], schemas.ERP_CUST_AZ12)
    out = cleanse.clean_demographics(df, as_of).collect()
    assert [r.cid for r in out] == ["AW01", "AW02", "AW03"]
    assert [r.bdate for r in out] == [as_of, None, dt.date(1900, 1, 1)]
    assert [r.gen for r in out] == ["Female", "Male", "n/a"]
    loc = spark.createDataFrame([("AW-01", "DE")], schemas.ERP_LOC_A101)
    assert cleanse.clean_locations(loc).first().cid == "AW01"


def test_gender_preference(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(star.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_calendar(spark):
    cal = star.dim_dates(spark)
    assert cal.count() == 9496
    rows = {r.full_date: r for r in cal.where(F.col("full_date").isin(
        dt.date(2012, 1, 1), dt.date(2028, 12, 31), dt.date(2024, 1, 6))).collect()}
    assert rows[dt.date(2012, 1, 1)].week_of_year == 1
    assert rows[dt.date(2028, 12, 31)].week_of_year == 54
    sat = rows[dt.date(2024, 1, 6)]
    assert (sat.day_name, sat.day_short, sat.day_of_week, sat.is_weekend) == ("Saturday", "Sat", 7, True)
    assert sat.month_year == "Jan 2024" and sat.date_key == 20240106
