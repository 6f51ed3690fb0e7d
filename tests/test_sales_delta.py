"""New sales batches rewrite only the order years that they change."""

import pytest
from pyspark.sql import functions as F

from spokewise.operators import quality
from spokewise.plans import warehouse
from spokewise.plans.layers import Layers
from spokewise.sources.store import TableStore


def test_parts_that_are_not_replaced_keep_their_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = spark.createDataFrame([(2021, "a"), (2022, "b"), (None, "c")], "year int, name string")
    store.replace_parts("gold", "t", table, "year")
    before, reader = store.part_folders("gold", "t"), store.read("gold", "t")
    changed = spark.createDataFrame([(2022, "B"), (2023, "d")], "year int, name string")
    assert len(store.replace_parts("gold", "t", changed, "year", [2022, 2023, None])) == 2
    after = store.part_folders("gold", "t")
    assert after["2021"] == before["2021"] and after["2022"] != before["2022"]
    assert sorted(map(tuple, store.read("gold", "t").select("year", "name").collect())) == [(2021, "a"), (2022, "B"), (2023, "d")]
    assert {r.name for r in reader.collect()} == {"a", "b", "c"}  # who reads the old version can go on
    store.replace_parts("gold", "t", changed.limit(0), "year", [2021, 2022, 2023])
    assert store.read("gold", "t").count() == 0 and store.read("gold", "t").schema["year"].dataType.simpleString() == "int"


@pytest.fixture(scope="module")
def warehouse_before(spark, small_folder, tmp_path_factory):
    """A warehouse with all but the last weeks of sales, and the later rows."""
    target = str(tmp_path_factory.mktemp("wh"))
    layers = Layers(spark, small_folder)
    sales = layers.extract("crm_sales_details")
    earlier = Layers(spark, small_folder, extracts={"crm_sales_details": sales.where("dwh_batch_id < 20240401")})
    store, log = TableStore(spark, target), warehouse.LoadLog(TableStore(spark, target), "first")
    warehouse.init_warehouse(spark, store)
    warehouse.load_silver(earlier, store, log)
    warehouse.load_gold(earlier, store, log)
    return store, Layers(spark, small_folder, extracts={"crm_sales_details": sales.where("dwh_batch_id >= 20240401")})


def test_a_delta_touches_only_its_years_and_equals_a_full_load(spark, small_folder, warehouse_before):
    store, later = warehouse_before
    before, keys = store.part_folders("gold", "fact_sales"), store.read("gold", "fact_sales")
    report = {r.order_year: r for r in warehouse.load_sales_delta(later, store, warehouse.LoadLog(store, "delta")).collect()}
    after = store.part_folders("gold", "fact_sales")
    for year, row in report.items():
        name = "__HIVE_DEFAULT_PARTITION__" if year is None else str(year)
        assert row.rewritten == (before.get(name) != after.get(name)) == (row.rows_inserted + row.rows_updated + row.rows_left > 0)
    assert {row.rewritten for row in report.values()} == {True, False}

    fact = store.read("gold", "fact_sales")
    full = Layers(spark, small_folder).fact_sales
    columns = ["order_number", F.upper("product_number"), *warehouse.FACT_TRACKED]
    assert fact.select(columns).exceptAll(full.select(columns)).isEmpty() and fact.count() == full.count()
    kept = ["order_number", F.upper("product_number"), "sales_key", "created_at"]
    assert keys.select(kept).exceptAll(fact.select(kept)).isEmpty()
    assert fact.select("sales_key").distinct().count() == fact.count()

    again = warehouse.load_sales_delta(later, store, warehouse.LoadLog(store, "again"))
    assert again.where("rewritten").isEmpty() and store.part_folders("gold", "fact_sales") == after


def test_a_fact_that_breaks_a_constraint_is_not_published(spark, warehouse_before, monkeypatch):
    """Every line of the made-up merge comes twice."""
    store, later = warehouse_before
    before = {name: store.versions("gold", name) for name in store.tables("gold")}

    def twice(current, *_):
        rows = current.withColumns({"action": F.lit("UPDATE"), "left_year": F.lit(None).cast("int")})
        return rows.unionByName(rows)

    monkeypatch.setattr(warehouse, "merge_fact", twice)
    log = warehouse.LoadLog(store, "refused")
    with pytest.raises(quality.ConstraintViolation, match="order line unique"):
        warehouse.load_gold(later, store, log)
    log.flush()
    assert before == {name: store.versions("gold", name) for name in store.tables("gold")}
    failed = store.read_log("meta", "load_log").where("run_id = 'refused' and status = 'FAILED'").collect()
    assert [r.table_name for r in failed] == ["fact_sales"] and "constraints violated" in failed[0].error_message


def test_changed_lines_are_checked_like_the_whole_fact(spark):
    """Made-up lines: the changes repeat a line, take a stored line's key, lack a key and refer to nobody."""
    kind = "sales_key long, order_number string, product_number string, customer_key long, product_key long"
    stored = spark.createDataFrame([(1, "A", "x", 1, 1), (2, "A", "y", 1, None), (3, None, "x", 2, 1)], kind)
    customers = spark.createDataFrame([(1, 10), (2, 20)], "customer_key long, customer_id long")
    products = spark.createDataFrame([(1, "x")], "product_key long, product_number string")
    for rows in ([], [(1, "A", "X", 2, 1), (4, "B", "x", None, 1), (3, None, "x", 1, 1)],
                 [(4, "B", "x", 1, 1), (5, "B", "X", 1, 1), (2, "C", "x", 9, 1), (None, "D", "x", 1, 7)]):
        changed = spark.createDataFrame(rows, kind)
        replaced = {(order, product.upper()) for _, order, product, *_ in rows}
        rest = [tuple(r) for r in stored.collect() if (r.order_number, r.product_number.upper()) not in replaced]
        whole = quality.constraint_report(customers, products, spark.createDataFrame(rest + rows, kind))
        found = quality.changed_lines_report(changed, stored, customers, products)
        assert sorted(found.collect()) == sorted(whole.where("table_name = 'fact_sales'").collect())
        assert found.where("not passed").isEmpty() == (len(rows) < 4)


def test_a_delta_that_breaks_a_constraint_changes_nothing(spark, warehouse_before, monkeypatch):
    """Every touched line of the made-up merge gets the sales key of another line."""
    store, later = warehouse_before
    before = {(layer, name): store.versions(layer, name) for layer in ("silver", "gold") for name in store.tables(layer)}

    def one_key(current, lines, run_ts, delta):
        rows = current.limit(2).withColumns({"action": F.lit("UPDATE"), "left_year": F.lit(None).cast("int")})
        return rows.withColumn("sales_key", F.lit(1).cast("long"))

    monkeypatch.setattr(warehouse, "merge_fact", one_key)
    with pytest.raises(quality.ConstraintViolation, match="sales_key unique"):
        warehouse.load_sales_delta(later, store, warehouse.LoadLog(store, "refused delta"))
    assert before == {(layer, name): store.versions(layer, name) for layer, name in before}
