"""Writing loads: bronze, silver, gold and quality checks into a table store.

``refresh`` runs the stages in order (bronze, silver, gold dimensions, the
fact, quality checks), records every table load in an append-only load log,
and stops at the first error, re-raising it. A stage whose tables were all
committed by an unfinished earlier refresh is not repeated, so a restart
resumes at the failed stage. Silver and gold tables are upserted against their
current version and replaced atomically (see :mod:`spokewise.sources.store`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import merge, quality, star
from spokewise.operators.keys import write_dense_keys
from spokewise.plans.layers import Layers, delivery_fingerprint, sales_line_key
from spokewise.session import materialise, partitions_for, run_date, run_timestamp, scratch_path
from spokewise.sources import catalogue
from spokewise.sources.extracts import read_csv_lines, read_extract
from spokewise.sources.schemas import SOURCE_SCHEMAS
from spokewise.sources.store import TableStore

LOG_SCHEMA = ("run_id string, table_name string, layer string, status string, "
              "rows_inserted bigint, rows_updated bigint, error_message string, "
              "run_started_at timestamp, run_ended_at timestamp")
STAGE_SCHEMA = "refresh_id string, delivery string, stage string, status string, finished_at timestamp"

CHECK_HISTORY = "dq_check_results"
SILVER_KEYS = {
    "crm_cust_info": ["cst_id"],
    "crm_prd_info": ["prd_id"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
    "erp_px_cat_g1v2": ["id"],
}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class LoadLog:
    """Append-only record of every table load: status, counts, times, error.

    Rows of one stage are buffered and appended together when the stage ends
    (or fails), so the log costs one small write per stage.
    """

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self._rows: list[tuple] = []

    def record(self, table: str, layer: str, status: str, inserted: int | None,
               updated: int | None, started: dt.datetime, error: str | None = None) -> None:
        self._rows.append((self.run_id, table, layer, status, inserted, updated, error, started,
                           _now()))

    @contextmanager
    def watching(self, table: str, layer: str) -> Iterator[None]:
        """Log the table as failed, with the whole error, if what is inside raises."""
        started = _now()
        try:
            yield
        except Exception as exc:
            self.record(table, layer, "FAILED", None, None, started, str(exc))
            raise

    def flush(self) -> None:
        if self._rows:
            self.store.append("meta", "load_log",
                              self.store.spark.createDataFrame(self._rows, LOG_SCHEMA))
            self._rows = []


def latest_load_status(log: DataFrame) -> DataFrame:
    """The latest entry per table and layer, with its duration in whole seconds."""
    latest = log.groupBy("table_name", "layer").agg(
        F.max_by(F.struct(*[c for c in log.columns]),
                 F.struct("run_started_at", "run_ended_at")).alias("r"))
    r = F.col("r")
    return latest.select(
        "table_name", "layer", r["status"].alias("last_run_status"),
        r["rows_inserted"].alias("rows_inserted"), r["rows_updated"].alias("rows_updated"),
        r["error_message"].alias("error_message"),
        F.when(r["run_ended_at"].isNotNull(),
               F.floor((F.unix_micros(r["run_ended_at"]) - F.unix_micros(r["run_started_at"]))
                       / 1_000_000)).cast("bigint")
        .alias("duration_seconds"))


def _unchanged(store: TableStore, layer: str, name: str, counts: dict | None) -> bool:
    """True when a merge changed nothing in a table that already exists."""
    return (counts is not None and store.exists(layer, name)
            and not any(counts.get(a, 0) for a in (merge.INSERT, merge.UPDATE, merge.RESTAMPED)))


def _stored(store: TableStore, layer: str, name: str) -> DataFrame | None:
    """The current table, or None before anything was loaded into it."""
    table = store.read(layer, name) if store.exists(layer, name) else None
    return None if table is None or table.isEmpty() else table


def _current_count(store: TableStore, layer: str, name: str) -> int:
    return store.read(layer, name).count()


def _write_counted(store: TableStore, layer: str, name: str, df: DataFrame) -> int:
    """Replace a table and return its committed row count (from the Parquet
    footers of the new version, so the data is not scanned again)."""
    path = store.replace(layer, name, df)
    return store.spark.read.parquet(path).count()


def load_bronze(spark: SparkSession, folder: str, store: TableStore, log: LoadLog) -> DataFrame:
    """Land each extract with its declared schema, replacing the previous load."""
    results = []
    for name in SOURCE_SCHEMAS:
        started = _now()
        try:
            rows = _write_counted(store, "bronze", name, read_extract(spark, folder, name))
        except Exception as exc:
            log.record(name, "bronze", "FAILED", None, None, started, str(exc))
            results.append((name, None, "FAILED"))
            raise
        log.record(name, "bronze", "SUCCESS", rows, 0, started)
        results.append((name, rows, "SUCCESS"))
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint, status string")


def load_bronze_csv(spark: SparkSession, folder: str, store: TableStore, log: LoadLog) -> DataFrame:
    """Land each extract from the comma-separated files in ``{folder}/{name}.csv``.

    Rejected lines are appended to ``meta.rejected_lines`` with their file name.
    Returns loaded and rejected rows and the NULL fields of the loaded ones.
    """
    results = []
    for name, schema in SOURCE_SCHEMAS.items():
        started = _now()
        with log.watching(name, "bronze"):
            lines = materialise(read_csv_lines(spark, f"{folder.rstrip('/')}/{name}.csv", schema), "csv-lines")
            good, bad = lines.where("rejected_line is null"), lines.where("rejected_line is not null")
            nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in schema.names])
            loaded, null_fields = good.agg(F.count(F.lit(1)), F.coalesce(F.sum(nulls), F.lit(0))).first()
            rejected = bad.count()
            if rejected:
                store.append("meta", "rejected_lines", bad.select(
                    F.lit(name).alias("table_name"), "file_name", "rejected_line", F.lit(started).alias("rejected_at")))
            store.replace("bronze", name, good.select(schema.names))
        log.record(name, "bronze", "SUCCESS", loaded, 0, started)
        results.append((name, loaded, rejected, null_fields))
    return spark.createDataFrame(
        results, "table_name string, rows_loaded bigint, rows_rejected bigint, null_fields bigint")


def csv_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land comma-separated extracts as bronze tables of the warehouse ``target``
    (by default a new one), with the loaded and rejected rows per table."""
    store = TableStore(spark, target or scratch_path(spark, "warehouse"))
    log = LoadLog(store, str(uuid.uuid4()))
    try:
        return load_bronze_csv(spark, folder, store, log)
    finally:
        log.flush()


def bronze_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the six extracts as bronze tables and report rows loaded per table.

    ``target`` is the warehouse root; by default a new folder under the shared
    checkpoint folder.
    """
    store = TableStore(spark, target or scratch_path(spark, "warehouse"))
    log = LoadLog(store, str(uuid.uuid4()))
    try:
        return load_bronze(spark, folder, store, log)
    finally:
        log.flush()


def _silver_sources(layers: Layers) -> dict[str, DataFrame]:
    return {
        "crm_cust_info": layers.silver_customers,
        "crm_prd_info": layers.silver_products,
        "erp_cust_az12": layers.silver_demographics,
        "erp_loc_a101": layers.silver_locations,
        "erp_px_cat_g1v2": layers.silver_categories,
    }


def upsert_silver(current: DataFrame | None, source: DataFrame, keys: list[str], run_ts) -> DataFrame:
    """Merge a cleansed extract into the current silver table; never deletes.

    Tracked columns are all cleansed columns except the keys and the stamps.
    """
    stamp_cols = {"dwh_create_date", "dwh_update_date"}
    src = source.drop(*[c for c in source.columns if c in stamp_cols])
    if current is None:
        empty = src.limit(0).withColumn("dwh_create_date", F.lit(None).cast("timestamp")) \
            .withColumn("dwh_update_date", F.lit(None).cast("timestamp"))
        current = empty
    tracked = [c for c in src.columns if c not in keys]
    merged = merge.upsert(current, src, keys, tracked, run_ts, updated_col="dwh_update_date")
    return merged.withColumn(
        "dwh_create_date", F.when(F.col("action") == merge.INSERT, F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("dwh_create_date")))


def silver_upsert_counts(layers: Layers, current: dict[str, DataFrame | None]) -> tuple[dict, DataFrame]:
    """Upsert every silver table (sales aside) and count inserted, updated, unchanged."""
    merged, counts = {}, []
    for name, source in _silver_sources(layers).items():
        m = upsert_silver(current.get(name), source, SILVER_KEYS[name], layers.run_ts)
        merged[name] = m
        counts.append(merge.merge_counts(m, name=name))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return merged, out


RELOADED = ("erp_cust_az12", "erp_loc_a101")  # may repeat keys, and are kept as delivered
LINE_FACTS = ["sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def _reload_silver(layers: Layers, store: TableStore, name: str, source: DataFrame) -> tuple[int, int]:
    """Replace a table by its cleansed extract if they differ; rows now and new rows."""
    columns = [c for c in source.columns if not c.startswith("dwh_")]
    source = layers._cut(source.select(columns))
    rows = new = source.count()
    if store.exists("silver", name):
        current = store.read("silver", name).select(columns)
        new = source.exceptAll(current).count()
        if not new and current.count() == rows:
            return rows, 0
    store.replace("silver", name, source.withColumn("dwh_create_date", F.lit(layers.run_ts).cast("timestamp")))
    return rows, new


def upsert_lines(current: DataFrame | None, layers: Layers) -> DataFrame:
    """Apply the delivered sales batches to the stored lines, with an ``action`` per line.

    Lines keep their creation stamp and count their changes over all deliveries.
    """
    created = F.lit(layers.run_ts).cast("timestamp")
    if current is None:
        return layers.silver_sales_state.withColumn("dwh_create_date", created).withColumn("action", F.lit(merge.INSERT))
    state = merge.advance_line_state(current, layers.timed_sales, sales_line_key())
    product = F.upper("sls_prd_key")
    merged = merge.upsert(current.withColumn("_product", product), state.withColumn("_product", product),
                          ["sls_ord_num", "_product"], LINE_FACTS,
                          bookkeeping=("sls_prd_key", "dwh_batch_id", "rows_updates"))
    return merged.drop("_product").withColumn(
        "dwh_create_date", F.when(F.col("action") == merge.INSERT, created).otherwise(F.col("dwh_create_date")))


def write_merge(merged: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """A merge written under the shared folder, and its rows per action, counted while they are written."""
    counts = Observation()
    actions = (merge.INSERT, merge.UPDATE, merge.RESTAMPED, merge.UNCHANGED, merge.RETAINED)
    counted = merged.observe(counts, *[F.count_if(F.col("action") == a).alias(a) for a in actions])
    return materialise(counted, "merge"), counts.get


def _publish(store: TableStore, layer: str, name: str, written: tuple[DataFrame, dict[str, int]], log: LoadLog) -> tuple:
    """Make a merge from ``write_merge`` the next version of its table and log its counts."""
    started = _now()
    df, counts = written
    with log.watching(name, layer):
        # A table whose merge changed nothing keeps its current version.
        if not _unchanged(store, layer, name, counts):
            store.replace(layer, name, df.drop("action"))
    log.record(name, layer, "SUCCESS", counts[merge.INSERT], counts[merge.UPDATE], started)
    return (layer, name, sum(counts.values()))


def load_silver(layers: Layers, store: TableStore, log: LoadLog) -> list[tuple]:
    """Upsert the keyed silver tables and the sales lines; reload the ERP customer tables."""
    written = []
    for name, source in _silver_sources(layers).items():
        started = _now()
        with log.watching(name, "silver"):
            if name in RELOADED:
                rows, new = _reload_silver(layers, store, name, source)
                log.record(name, "silver", "SUCCESS", new, 0, started)
                written.append(("silver", name, rows))
                continue
            merged = write_merge(upsert_silver(_stored(store, "silver", name), source, SILVER_KEYS[name], layers.run_ts))
        written.append(_publish(store, "silver", name, merged, log))
    name = "crm_sales_details"
    with log.watching(name, "silver"), partitions_for(layers.timed_sales):
        lines = write_merge(upsert_lines(_stored(store, "silver", name), layers))
    written.append(_publish(store, "silver", name, lines, log))
    return written


def upsert_customer_dimension(current: DataFrame | None, members: DataFrame, run_ts) -> DataFrame:
    if current is None:
        return star.assign_dense_keys(materialise(members, "members"), "customer_key", star.CUSTOMER_KEY_ORDER) \
            .withColumn("action", F.lit(merge.INSERT))
    tracked = [c for c in members.columns
               if c not in ("customer_id", "customer_key", "created_at", "updated_at")]
    return merge.upsert_dimension(current, members, "customer_id", "customer_key",
                                  star.CUSTOMER_KEY_ORDER, tracked, run_ts)


def upsert_product_dimension(current: DataFrame | None, members: DataFrame, run_ts) -> DataFrame:
    if current is None:
        return star.assign_dense_keys(members, "product_key", star.PRODUCT_KEY_ORDER) \
            .withColumn("action", F.lit(merge.INSERT))
    m = members.withColumn("_pn", F.upper("product_number"))
    cur = current.withColumn("_pn", F.upper("product_number"))
    tracked = [c for c in members.columns
               if c not in ("product_key", "created_at", "updated_at")]
    out = merge.upsert_dimension(cur, m, "_pn", "product_key", star.PRODUCT_KEY_ORDER,
                                 tracked, run_ts)
    return out.drop("_pn")


FACT_TRACKED = ["customer_key", "product_key", "order_date_key", "shipping_date_key",
                "due_date_key", "quantity", "price", "sales_amount"]


def upsert_fact(current: DataFrame | None, lines: DataFrame, run_ts, top: int | None = None) -> DataFrame:
    """Lines keep their sales key; changed lines are updated; new lines get keys
    above ``top``, by default the maximum of ``current``; nothing is deleted."""
    if current is None:
        return write_dense_keys(lines, "sales_key", star.fact_line_key()) \
            .withColumn("action", F.lit(merge.INSERT))
    src = lines.drop("created_at", "updated_at").withColumn("_pn", F.upper("product_number"))
    cur = current.withColumn("_pn", F.upper("product_number"))
    merged = merge.upsert(cur, src, ["order_number", "_pn"], FACT_TRACKED, run_ts,
                          updated_col="updated_at")
    # Written once: old and new lines are taken from it separately.
    merged = materialise(merged.withColumn(
        "created_at", F.when(F.col("action") == merge.INSERT, F.lit(run_ts).cast("timestamp"))
        .otherwise(F.col("created_at"))), "merge")
    if top is None:
        top = current.agg(F.max("sales_key")).first()[0] or 0
    inserts = write_dense_keys(merged.where(F.col("action") == merge.INSERT).drop("sales_key"),
                               "sales_key", [F.col("order_number"), F.col("_pn")], start=top + 1)
    return merged.where(F.col("action") != merge.INSERT).unionByName(inserts).drop("_pn")


def with_order_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_year", F.floor(F.col("order_date_key") / 10000).cast("int"))


def merge_fact(current: DataFrame | None, lines: DataFrame, run_ts, delta: bool = False) -> DataFrame:
    """``upsert_fact`` with each line's ``order_year`` and the ``left_year`` that it moved away from.

    With ``delta``, ``lines`` are only those that a delivery touched. Stored lines are then
    looked up by them, and the result leaves out all others.
    """
    if current is None:
        return with_order_year(upsert_fact(None, lines, run_ts)).withColumn("left_year", F.lit(None).cast("int"))
    top = current.agg(F.max("sales_key")).first()[0] or 0
    if delta:
        touched = lines.select(F.col("order_number").alias("_order"), F.upper("product_number").alias("_product"))
        current = current.join(touched, current["order_number"].eqNullSafe(touched["_order"])
                               & F.upper(current["product_number"]).eqNullSafe(touched["_product"]), "left_semi")
    merged = with_order_year(upsert_fact(current.withColumnRenamed("order_year", "_was"), lines, run_ts, top))
    moved = (F.col("action") == merge.UPDATE) & ~F.col("_was").eqNullSafe(F.col("order_year"))
    # A line without a date leaves the year "none", written as 0.
    return merged.withColumn("left_year", F.when(moved, F.coalesce("_was", F.lit(0)))).drop("_was")


def fact_changes_by_year(merged: DataFrame) -> DataFrame:
    """Lines of ``merge_fact`` that were inserted, updated or moved away, per order year.

    ``rewritten`` says whether the year's stored lines change at all.
    """
    def count(action: str) -> Column:
        return F.count_if(F.col("action") == action)

    now = merged.groupBy("order_year").agg(count(merge.INSERT).alias("rows_inserted"), count(merge.UPDATE).alias("rows_updated"),
                                           F.lit(0).cast("long").alias("rows_left"))
    left = merged.where("left_year is not null").groupBy(F.nullif("left_year", F.lit(0)).alias("order_year")).agg(
        F.lit(0).cast("long").alias("rows_inserted"), F.lit(0).cast("long").alias("rows_updated"), F.count("*").alias("rows_left"))
    total = [F.sum(c).alias(c) for c in ("rows_inserted", "rows_updated", "rows_left")]
    return now.unionByName(left).groupBy("order_year").agg(*total).withColumn(
        "rewritten", F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_left") > 0)


def publish_fact(store: TableStore, merged: DataFrame, log: LoadLog, delta: bool = False) -> list[Row]:
    """Write the order years that ``merged`` changes; the others keep their stored files.

    ``merged`` is a written result of ``merge_fact`` with the same ``delta``. Returns
    ``fact_changes_by_year``, one row per year.
    """
    started = _now()
    with log.watching("fact_sales", "gold"):
        changes = fact_changes_by_year(merged).collect()
        years = [row["order_year"] for row in changes if row["rewritten"]]
        if years:
            def in_years(lines: DataFrame) -> DataFrame:
                return lines.where(reduce(lambda a, b: a | b, [F.col("order_year").eqNullSafe(F.lit(y)) for y in years]))

            rows = in_years(merged).drop("action", "left_year")
            if delta and (current := _stored(store, "gold", "fact_sales")) is not None:
                others = in_years(current).join(merged.select("sales_key"), "sales_key", "left_anti")
                rows = others.unionByName(rows)
            store.replace_parts("gold", "fact_sales", rows, "order_year", years)
    log.record("fact_sales", "gold", "SUCCESS", sum(row["rows_inserted"] for row in changes),
               sum(row["rows_updated"] for row in changes), started)
    return changes


def load_gold(layers: Layers, store: TableStore, log: LoadLog) -> list[tuple]:
    """Dates, customers and products, then the fact against the merged keys, all
    from the stored silver tables; constraints are checked before anything is published."""
    def current(name):
        return _stored(store, "gold", name)

    def silver(name):
        return store.read("silver", name)

    with log.watching("dim_customers", "gold"):
        customers = write_merge(upsert_customer_dimension(
            current("dim_customers"),
            star.customer_members(silver("crm_cust_info"), silver("erp_cust_az12"), silver("erp_loc_a101"),
                                  layers.run_ts), layers.run_ts))
    with log.watching("dim_products", "gold"):
        products = write_merge(upsert_product_dimension(
            current("dim_products"),
            star.product_members(silver("crm_prd_info"), silver("erp_px_cat_g1v2"), layers.run_ts),
            layers.run_ts))
    with log.watching("fact_sales", "gold"), partitions_for(silver("crm_sales_details")):
        lines = star.fact_lines(silver("crm_sales_details"), customers[0], products[0], layers.run_ts,
                                layers.calendar_start, layers.calendar_end)
        fact = layers._cut(merge_fact(current("fact_sales"), lines, layers.run_ts))
        quality.enforce_constraints(quality.constraint_report(
            customers[0].drop("action"), products[0].drop("action"), fact.drop("action")))
    with log.watching("dim_dates", "gold"):
        dates = (_current_count(store, "gold", "dim_dates") if store.exists("gold", "dim_dates")
                 else _write_counted(store, "gold", "dim_dates", layers.dim_dates))
    written = [("gold", "dim_dates", dates)]
    log.record("dim_dates", "gold", "SUCCESS", None, None, _now())
    written.append(_publish(store, "gold", "dim_customers", customers, log))
    written.append(_publish(store, "gold", "dim_products", products, log))
    # The fact is stored by order year, so readers filtering on a year prune files.
    publish_fact(store, fact, log)
    written.append(("gold", "fact_sales", _current_count(store, "gold", "fact_sales")))
    return written


def run_quality(layers: Layers, store: TableStore, run_id: str) -> DataFrame:
    """Run the nineteen checks on the published gold tables and append them to
    the check history; a CRITICAL failure warns and does not stop the run."""
    customers = store.read("gold", "dim_customers")
    products = store.read("gold", "dim_products")
    fact = store.read("gold", "fact_sales").drop("order_year")
    return append_checks(store, quality.run_checks(customers, products, fact, layers.as_of, run_id, _now()))


def append_checks(store: TableStore, results: DataFrame, warn: bool = True) -> DataFrame:
    """Append check results to the history with increasing ids; CRITICAL failures warn."""
    results = materialise(results, "checks")
    prior = store.read_log("meta", CHECK_HISTORY).agg(F.max("check_id")).first()[0] \
        if store.has_log("meta", CHECK_HISTORY) else 0
    numbered = star.assign_dense_keys(results, "check_id", ["run_id", "table_name", "check_name"],
                                      start=(prior or 0) + 1, by_range=False)
    store.append("meta", CHECK_HISTORY, numbered)
    failed = (F.col("status") == quality.FAIL) & (F.col("severity") == quality.CRITICAL)
    for run in results.where(failed).groupBy("run_id").count().collect() if warn else ():
        warnings.warn(f"{run['count']} CRITICAL quality checks failed in run {run['run_id']}")
    return results


def _publish_views(store: TableStore) -> None:
    for name in ("dim_customers", "dim_products", "dim_dates", "fact_sales"):
        if store.exists("gold", name):
            store.read("gold", name).createOrReplaceTempView(f"gold_{name}")
    catalogue.refresh_names(store.spark, store.root)


STAGES = ["bronze", "silver", "gold", "quality"]
GOLD_TABLES = ["dim_dates", "dim_customers", "dim_products", "fact_sales"]


def init_warehouse(spark: SparkSession, store: TableStore) -> None:
    """Create empty tables with the types of every layer, and the calendar, when
    absent, so readers find every layer before the first load."""
    if store.exists("gold", "dim_dates"):  # created last
        return
    empty = {name: spark.createDataFrame([], schema) for name, schema in SOURCE_SCHEMAS.items()}
    layers = Layers(spark, "", extracts=empty, materialize=False)
    sources = _silver_sources(layers)
    silver = {name: upsert_silver(None, source, SILVER_KEYS[name], layers.run_ts) for name, source in sources.items()}
    silver |= {name: sources[name] for name in RELOADED}
    silver["crm_sales_details"] = layers.silver_sales_state.withColumn(
        "dwh_create_date", F.lit(layers.run_ts).cast("timestamp"))
    customers = upsert_customer_dimension(None, star.customer_members(
        silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], layers.run_ts), layers.run_ts)
    products = upsert_product_dimension(None, star.product_members(
        silver["crm_prd_info"], silver["erp_px_cat_g1v2"], layers.run_ts), layers.run_ts)
    fact = upsert_fact(None, star.fact_lines(silver["crm_sales_details"], customers, products, layers.run_ts),
                       layers.run_ts).withColumn("order_year", F.lit(None).cast("int"))
    gold = {"dim_customers": customers, "dim_products": products, "fact_sales": fact}
    for layer, tables in (("bronze", empty), ("silver", silver), ("gold", gold)):
        for name, table in tables.items():
            if not store.exists(layer, name):
                store.replace(layer, name, spark.createDataFrame([], table.drop("action").schema))
    store.replace("gold", "dim_dates", star.dim_dates(spark))


def refresh(spark: SparkSession, folder: str, target: str, as_of=None, run_ts=None,
            fail_at: str | None = None, land=load_bronze) -> DataFrame:
    """Run bronze, silver, gold and quality in order; resume an unfinished refresh.

    Every layer is built from the stored one before it. If the last refresh of the same
    day ended with this very delivery, only the checks run again. ``land`` loads the
    delivery into bronze: ``load_bronze`` or ``load_bronze_csv``. Returns one row
    per written table: layer, table_name, row_count. ``fail_at`` names a stage
    to stop before, for exercising restarts.
    """
    store = TableStore(spark, target)
    init_warehouse(spark, store)
    run_ts = run_ts or run_timestamp()
    delivery = hashlib.sha256(repr(delivery_fingerprint(spark, folder)).encode()).hexdigest()
    refresh_id, done = _resume_point(store, delivery)
    log = LoadLog(store, refresh_id)
    if as_of is None and not done and _just_loaded(store, delivery):
        done = set(STAGES[:-1])
        for layer in done - {"bronze"}:
            for name in store.tables(layer):
                if name in (*SOURCE_SCHEMAS, *GOLD_TABLES):
                    log.record(name, layer, "SUCCESS", 0, 0, _now())
    written = []
    for stage in STAGES:
        if stage in done:
            continue
        if stage == fail_at:
            raise RuntimeError(f"refresh stopped before stage {stage}")
        try:
            if stage == "bronze":
                land(spark, folder, store, log)
            layers = Layers(spark, folder, as_of=as_of, run_ts=run_ts,
                            extracts={name: store.read("bronze", name) for name in SOURCE_SCHEMAS})
            if stage == "silver":
                load_silver(layers, store, log)
            elif stage == "gold":
                load_gold(layers, store, log)
            elif stage == "quality":
                run_quality(layers, store, str(uuid.uuid4()))
        finally:
            log.flush()
        store.append("meta", "refresh_stages", spark.createDataFrame(
            [(refresh_id, delivery, stage, "DONE", _now())], STAGE_SCHEMA))
    _publish_views(store)
    for layer, names in (("bronze", list(SOURCE_SCHEMAS)),
                         ("silver", list(SOURCE_SCHEMAS)),
                         ("gold", GOLD_TABLES)):
        for n in names:
            if store.exists(layer, n):
                written.append((layer, n, store.read(layer, n).count()))
    return spark.createDataFrame(written, "layer string, table_name string, row_count bigint")


def load_sales_delta(layers: Layers, store: TableStore, log: LoadLog) -> DataFrame:
    """Load newly delivered sales batches into a warehouse that holds the earlier ones.

    ``layers`` has the delivered rows as its sales extract. Only the lines they touch are
    looked up, checked and merged in gold, and only the order years they change are written. The
    silver lines are published last: a load that stopped before can simply be repeated.
    Returns one row per order year with lines before or after.
    """
    silver = store.read("silver", "crm_sales_details")
    state = layers._cut(merge.advance_line_state(silver, layers.timed_sales, sales_line_key()))
    fact = _stored(store, "gold", "fact_sales")
    customers, products = store.read("gold", "dim_customers"), store.read("gold", "dim_products")
    lines = star.fact_lines(state, customers, products, layers.run_ts, layers.calendar_start, layers.calendar_end)
    with log.watching("fact_sales", "gold"):
        merged = layers._cut(merge_fact(fact, lines, layers.run_ts, delta=True))
        quality.enforce_constraints(quality.changed_lines_report(
            merged, merged.limit(0) if fact is None else fact, customers, products))
    changes = {row["order_year"]: row for row in publish_fact(store, merged, log, delta=True)}
    with log.watching("crm_sales_details", "silver"):
        if not state.isEmpty():
            _publish(store, "silver", "crm_sales_details", write_merge(upsert_lines(silver, layers)), log)
    log.flush()
    counts = {row["order_year"]: row["count"] for row in
              store.read("gold", "fact_sales").groupBy("order_year").count().collect()}
    rows = [(year, counts.get(year, 0), *((change["rows_inserted"], change["rows_updated"], change["rows_left"], change["rewritten"])
                                          if (change := changes.get(year)) else (0, 0, 0, False))) for year in {*counts, *changes}]
    return layers.spark.createDataFrame(rows, "order_year int, row_count bigint, rows_inserted bigint, rows_updated bigint, "
                                              "rows_left bigint, rewritten boolean")


def load_deliveries(spark: SparkSession, folders: list[str], target: str) -> DataFrame:
    """Load deliveries one after another and report what each did to the order lines.

    One row per delivery (from 1) and layer: lines inserted, lines updated, and
    lines the layer holds afterwards.
    """
    results = []
    for number, folder in enumerate(folders, 1):
        rows = {(r.layer, r.table_name): r.row_count for r in refresh(spark, folder, target).collect()}
        log = TableStore(spark, target).read_log("meta", "load_log")
        for r in latest_load_status(log).where("table_name in ('crm_sales_details', 'fact_sales')").collect():
            if r.layer != "bronze":
                results.append((number, r.layer, r.rows_inserted, r.rows_updated, rows[r.layer, r.table_name]))
    return spark.createDataFrame(
        results, "delivery int, layer string, rows_inserted bigint, rows_updated bigint, row_count bigint")


def warehouse_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole load into ``target`` (by default a new folder under the shared
    checkpoint folder), with row counts per written table."""
    return refresh(spark, folder, target or scratch_path(spark, "warehouse"))


def warehouse_attach(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the warehouse, then let a second session name its tables and count them by name."""
    target = target or scratch_path(spark, "warehouse")
    refresh(spark, folder, target)
    second, prefix = spark.newSession(), f"warehouse_{uuid.uuid4().hex[:8]}"
    objects = catalogue.attach(second, target, prefix).collect()
    counts = [(*o, second.table(f"{catalogue.database(prefix, o.layer)}.{o.object_name}").count()) for o in objects
              if o.object_name in (*SOURCE_SCHEMAS, *GOLD_TABLES, *catalogue.STAR_VIEWS)]
    return spark.createDataFrame(counts, "layer string, object_name string, kind string, row_count bigint")


def _just_loaded(store: TableStore, delivery: str) -> bool:
    """Whether the last refresh finished today and loaded the same files, so their tables stand.

    The day matters because birth dates after the run date are dropped.
    """
    if not store.has_log("meta", "refresh_stages"):
        return False
    last = store.read_log("meta", "refresh_stages").orderBy(F.desc("finished_at")).first()
    return (last["stage"], last["delivery"], last["finished_at"].date()) == (STAGES[-1], delivery, run_date())


def _resume_point(store: TableStore, delivery: str) -> tuple[str, set]:
    """The refresh to resume, if the last one left this delivery unfinished, or a new one."""
    if store.has_log("meta", "refresh_stages"):
        stages = store.read_log("meta", "refresh_stages")
        last = stages.orderBy(F.desc("finished_at")).first()
        if last is not None and last["stage"] != STAGES[-1] and last["delivery"] == delivery:
            rid = last["refresh_id"]
            done = {r["stage"] for r in stages.where(F.col("refresh_id") == rid).collect()}
            return rid, done
    return str(uuid.uuid4()), set()
