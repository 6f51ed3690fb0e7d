"""The bronze, silver and gold layers of one delivery, built lazily from a folder.

``Layers`` is the composition every job starts from: each property is one
Spark plan over the extracts of ``folder``. Dimensions and the fact are cut
from their lineage as Parquet tables in the shared folder the first time they
are used, so the many reports and features built on the star read
a materialised table instead of re-running the cleansing and key assignment.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators import cleanse, features, merge, star
from spokewise.session import materialise, partitions_for, run_date, run_timestamp
from spokewise.sources.extracts import read_extract


def delivery_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and modification times of the files under ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    files = fs.listFiles(path, True)
    out = []
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def sales_line_key():
    """The order-line key: order number and upper-cased product number."""
    return [F.col("sls_ord_num"), F.upper(F.col("sls_prd_key"))]


class Layers:
    """All warehouse layers of the extracts in ``folder``.

    ``as_of`` is the run date (future birth dates are dropped against it) and
    ``run_ts`` the one timestamp stamped on every row of the run.

    ``Layers.of`` returns one shared instance per session, folder and run date
    while the extract files are unchanged, so a series of jobs on one delivery
    builds and materialises the star once.
    """

    _shared: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, folder: str, **options) -> "Layers":
        key = (id(spark), folder.rstrip("/"), run_date(), tuple(sorted(options.items())),
               delivery_fingerprint(spark, folder))
        layers = cls._shared.get(key)
        if layers is None:
            layers = cls(spark, folder, **options)
            cls._shared[key] = layers
        return layers

    def __init__(self, spark: SparkSession, folder: str, as_of: dt.date | None = None,
                 run_ts: dt.datetime | None = None, calendar_start=star.CALENDAR_START,
                 calendar_end=star.CALENDAR_END, window_days: int = 365,
                 materialize: bool = True, extracts: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of or run_date()
        self.run_ts = run_ts or run_timestamp()
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.window_days = window_days
        self.materialize = materialize
        self._extracts = extracts or {}

    # -- bronze ---------------------------------------------------------
    def extract(self, name: str) -> DataFrame:
        if name in self._extracts:
            return self._extracts[name]
        return read_extract(self.spark, self.folder, name)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as Parquet in the shared folder and read it back:
        later plans start from the files (with pruning and pushdown) instead of
        recomputing the lineage, and a lost executor only re-reads files."""
        if not self.materialize:
            return df
        return materialise(df, "layer")

    # -- silver ---------------------------------------------------------
    @cached_property
    def silver_customers(self) -> DataFrame:
        return cleanse.clean_customers(self.extract("crm_cust_info"), self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return cleanse.clean_products(self.extract("crm_prd_info"), self.run_ts)

    @cached_property
    def silver_sales(self) -> DataFrame:
        """Full reload: every delivered line, cleansed."""
        return cleanse.clean_sales(self.extract("crm_sales_details"), self.run_ts)

    @cached_property
    def silver_sales_state(self) -> DataFrame:
        """Latest state per order line after applying the weekly extracts in order."""
        return merge.latest_line_state(self.timed_sales, sales_line_key())

    @cached_property
    def timed_sales(self) -> DataFrame:
        """Every delivered line, cleansed, with the time of its extract."""
        return cleanse.clean_sales(self.extract("crm_sales_details"), keep_extract_time=True)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return cleanse.clean_demographics(self.extract("erp_cust_az12"), self.as_of, self.run_ts)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return cleanse.clean_locations(self.extract("erp_loc_a101"), self.run_ts)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return cleanse.clean_categories(self.extract("erp_px_cat_g1v2"), self.run_ts)

    # -- gold -----------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._cut(star.dim_customers(self.silver_customers, self.silver_demographics,
                                            self.silver_locations, self.run_ts))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._cut(star.dim_products(self.silver_products, self.silver_categories,
                                           self.run_ts))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def fact_sales(self) -> DataFrame:
        customers, products = self.dim_customers, self.dim_products
        with partitions_for(self.timed_sales):
            state = merge.numbered_line_state(self.timed_sales, sales_line_key(), "_line")
            return star.fact_sales(state, customers, products, self.run_ts, self.calendar_start, self.calendar_end)

    @cached_property
    def fact_sales_view(self) -> DataFrame:
        return star.fact_sales_view(self.silver_sales, self.dim_customers, self.dim_products)

    # -- churn features -------------------------------------------------
    @cached_property
    def snapshot(self) -> dict:
        return features.snapshot(self.fact_sales, self.window_days)

    @cached_property
    def training_set(self) -> DataFrame:
        training = features.training_set(self.fact_sales, self.dim_customers, self.snapshot)
        with partitions_for(self.timed_sales):
            return self._cut(training)

    @cached_property
    def scoring_set(self) -> DataFrame:
        scoring = features.scoring_set(self.fact_sales, self.dim_customers, self.snapshot)
        with partitions_for(self.timed_sales):
            return self._cut(scoring)

    @cached_property
    def reorder_gaps(self) -> DataFrame:
        return features.reorder_gaps(self.fact_sales)
