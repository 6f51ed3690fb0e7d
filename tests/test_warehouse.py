"""The writing load: restart after a stop, unchanged re-run, load log, CSV landing."""

import pytest
from pyspark.sql import functions as F

from spokewise.operators import quality
from spokewise.plans import warehouse, warehouse_jobs
from spokewise.plans.layers import Layers
from spokewise.sources import schemas
from spokewise.sources.extracts import ingest_csv, read_csv_lines
from spokewise.sources.store import TableStore


def test_refresh_resumes_and_reruns_cleanly(spark, small_folder, tmp_path):
    target = str(tmp_path / "wh")
    with pytest.raises(RuntimeError):
        warehouse.refresh(spark, small_folder, target, fail_at="gold")
    first = {(r.layer, r.table_name): r.row_count
             for r in warehouse.refresh(spark, small_folder, target).collect()}
    store = TableStore(spark, target)
    stages = store.read_log("meta", "refresh_stages")
    assert stages.where("stage = 'bronze'").count() == 1      # not repeated on resume
    assert store.read_log("meta", "dq_check_results").count() == 19
    keys_before = store.read("gold", "fact_sales").select("order_number", "product_number", "sales_key")
    second = {(r.layer, r.table_name): r.row_count
              for r in warehouse.refresh(spark, small_folder, target).collect()}
    assert first == second
    keys_after = store.read("gold", "fact_sales").select("order_number", "product_number", "sales_key")
    assert keys_before.exceptAll(keys_after).count() == 0
    status = warehouse.latest_load_status(store.read_log("meta", "load_log"))
    silver = {r.table_name: (r.rows_inserted, r.rows_updated)
              for r in status.where("layer = 'silver'").collect()}
    assert all(v == (0, 0) for v in silver.values())
    assert status.where("last_run_status <> 'SUCCESS'").count() == 0


def test_deliveries_add_up_to_one_full_load(spark, small_folder):
    sales = spark.read.parquet(f"{small_folder}/crm_sales_details.parquet")
    middle = sales.agg(F.percentile_approx("dwh_batch_id", 0.5)).first()[0]
    older, newer = sales.where(F.col("dwh_batch_id") < middle), sales.where(F.col("dwh_batch_id") >= middle)
    lines = None
    for delivered in (older, newer, older):  # the first is sent once more
        layers = Layers(spark, small_folder, extracts={"crm_sales_details": delivered})
        applied = layers._cut(warehouse.upsert_lines(lines, layers))
        lines = applied.drop("action")
    assert {r.action for r in applied.select("action").distinct().collect()} == {"RETAINED"}
    expected = Layers(spark, small_folder).silver_sales_state
    assert lines.where("dwh_create_date is null").count() == 0
    assert lines.count() == expected.count()
    assert lines.select(expected.columns).exceptAll(expected).count() == 0


def test_reloaded_tables_keep_repeated_rows(spark, small_folder, tmp_path):
    store, layers = TableStore(spark, str(tmp_path)), Layers(spark, small_folder)
    rows = layers.silver_locations.count()
    assert warehouse._reload_silver(layers, store, "erp_loc_a101", layers.silver_locations) == (rows, rows)
    assert warehouse._reload_silver(layers, store, "erp_loc_a101", layers.silver_locations) == (rows, 0)
    assert store.read("silver", "erp_loc_a101").count() == rows and len(store.versions("silver", "erp_loc_a101")) == 1


def test_only_the_stopped_delivery_is_resumed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("meta", "refresh_stages", spark.createDataFrame(
        [("run", "monday", "bronze", "DONE", warehouse._now())], warehouse.STAGE_SCHEMA))
    assert warehouse._resume_point(store, "monday") == ("run", {"bronze"})
    assert warehouse._resume_point(store, "tuesday")[1] == set()


def test_failed_silver_load_is_logged(spark, small_folder, tmp_path, monkeypatch):
    def broken(*_):
        raise ValueError("no such column")

    monkeypatch.setattr(warehouse, "upsert_lines", broken)
    with pytest.raises(ValueError):
        warehouse.refresh(spark, small_folder, str(tmp_path / "wh"))
    log = TableStore(spark, str(tmp_path / "wh")).read_log("meta", "load_log")
    failed = log.where("status = 'FAILED'").collect()
    assert [(r.table_name, r.layer, r.error_message) for r in failed] == [
        ("crm_sales_details", "silver", "no such column")]


def test_csv_landing_keeps_spaces_and_nulls(spark, tmp_path):
    path = tmp_path / "prd_info.csv"
    # Made-up product rows for the test.
    path.write_text("PRD_ID,PRD_KEY,PRD_NM,PRD_COST,PRD_LINE,PRD_START_DT,PRD_END_DT\n"
                    "1,CO-RF-FR-R92B-58,Frame ,,R ,2003-07-01,\n")
    row = ingest_csv(spark, str(path), schemas.CRM_PRD_INFO).first()
    assert row.prd_nm == "Frame " and row.prd_line == "R " and row.prd_cost is None
    assert row.prd_end_dt is None and row.prd_id == 1


def test_csv_lines_that_do_not_fit_are_kept_apart(spark, tmp_path):
    path = tmp_path / "prd_info.csv"
    # Made-up product rows for the test: two good ones, a comma too many, a field too few, no number.
    good = ['1,A-1,"Frame" ,12.5,R ,2003-07-01,', "2,A-2,,,,2004-01-01,2005-01-01"]
    bad = ["3,A-3,Frame, red,1,R,2003-07-01,", "4,A-4,Frame,1,R,2003-07-01", "x,A-5,Frame,1,R,2003-07-01,"]
    path.write_text("\n".join(["id,key,nm,cost,line,start,end", *good, *bad]) + "\n")
    lines = read_csv_lines(spark, str(path), schemas.CRM_PRD_INFO).cache()
    assert sorted(r.rejected_line for r in lines.where("rejected_line is not null").collect()) == sorted(bad)
    loaded = {r.prd_id: r for r in lines.where("rejected_line is null").collect()}
    assert set(loaded) == {1, 2} and loaded[1].prd_nm == '"Frame" ' and loaded[1].prd_cost == 12.5
    assert loaded[2].prd_nm is None and loaded[1].file_name.endswith("prd_info.csv")


def test_check_runs_are_appended_and_the_trend_ends_with_them(spark, small_folder, tmp_path):
    target = str(tmp_path / "wh")
    for run in ("first", "second"):
        results = warehouse_jobs.dq_check_run(spark, small_folder, run, target)
    history = TableStore(spark, target).read_log("meta", warehouse.CHECK_HISTORY)
    assert sorted(r.check_id for r in history.collect()) == list(range(1, 39))
    assert {r.run_id for r in quality.latest_run(history).collect()} == {"second"}
    columns = ["check_name", "table_name", "severity", "failed_records", "status"]
    # The history has other runs by now, and the trend is asked for twice.
    first = warehouse_jobs.dq_check_trend(spark, small_folder, target).count()
    trend = warehouse_jobs.dq_check_trend(spark, small_folder, target).cache()
    assert first == trend.count() == trend.select("dwh_batch_id", "check_name").distinct().count()
    last = trend.agg(F.max("dwh_batch_id")).first()[0]
    assert trend.where(F.col("dwh_batch_id") == last).select(columns).exceptAll(results.select(columns)).isEmpty()
    # One earlier run, checked on the star built from the extracts up to it.
    layers = Layers(spark, small_folder)
    middle = trend.agg(F.percentile_approx("dwh_batch_id", 0.4)).first()[0]
    earlier = Layers(spark, small_folder, extracts={
        "crm_sales_details": layers.extract("crm_sales_details").where(F.col("dwh_batch_id") <= middle)})
    expected = quality.fact_checks(earlier.fact_sales, earlier.dim_customers, earlier.dim_products).select(columns)
    found = trend.where((F.col("dwh_batch_id") == middle) & (F.col("table_name") == "fact_sales")).select(columns)
    assert found.count() == 10 and found.exceptAll(expected).isEmpty()
