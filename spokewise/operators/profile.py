"""Profiling of source extracts and of the churn training set.

Every profile is a distributed aggregate that returns the numbers behind a
chart or a notebook summary; no table is pulled to the driver. Wide profiles
(one figure per column) compute all columns in one aggregate and unpivot the
single result row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spokewise.operators.stats import exact_percentiles_by


def _unpivot_row(row_df: DataFrame, names: list[str], name_col: str, value_cols: dict) -> DataFrame:
    """Explode a one-row aggregate into one row per name.

    ``value_cols`` maps output column -> format string for the aggregate column
    of each name (``"{}__n"``).
    """
    items = [F.struct(F.lit(n).alias(name_col),
                      *[F.col(fmt.format(i)).alias(out) for out, fmt in value_cols.items()])
             for i, n in enumerate(names)]
    return row_df.select(F.explode(F.array(*items)).alias("r")).select("r.*")


# -- source extracts -------------------------------------------------------

def duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values held by more than one row; NULL keys ignored."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"), "occurrences"))


def rows_with_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-NULL key occurs on two or more rows."""
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(key))
    return df.join(dup, key, "left_semi")


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNull())


def whitespace_profile(df: DataFrame, table: str) -> DataFrame:
    """Per string column: non-NULL values with leading or trailing spaces."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    row = df.agg(*[F.count_if(F.col(c) != F.trim(F.col(c))).alias(f"c{i}")
                   for i, c in enumerate(cols)])
    out = _unpivot_row(row, cols, "column_name", {"affected_rows": "c{}"})
    return out.select(F.lit(table).alias("table_name"), "column_name",
                      F.col("affected_rows").cast("bigint"))


def duplicate_counts(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows, surplus rows over distinct rows, and surplus non-NULL keys."""
    whole = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("surplus_rows")))
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    by_key = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.sum(F.col("_n") - 1).alias("surplus_keys")))
    stacked = whole.select("rows", "surplus_rows", F.lit(None).cast("bigint").alias("surplus_keys")) \
        .unionByName(by_key.select(F.lit(None).cast("bigint").alias("rows"),
                                   F.lit(None).cast("bigint").alias("surplus_rows"),
                                   "surplus_keys"))
    return stacked.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce(F.sum("surplus_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
                       F.coalesce(F.sum("surplus_keys"), F.lit(0)).cast("bigint").alias("surplus_keys")) \
        .select(F.lit(table).alias("table_name"), "rows", "surplus_rows", "surplus_keys")


# -- training-set profiles ------------------------------------------------

def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max.

    Quartiles come from one distributed ranking of all columns (no column is
    gathered in one task); the other figures from one aggregate.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    out = _unpivot_row(row, cols, "feature", {"count": "n{}", "mean": "m{}", "std": "s{}",
                                              "min": "lo{}", "max": "hi{}"})
    quart = exact_percentiles_by(_long(df, cols, "double"), ["feature"], "value",
                                 [0.25, 0.5, 0.75])
    q = df.sparkSession.createDataFrame(
        [(c, *quart.get((c,), [None, None, None])) for c in cols],
        "feature string, q25 double, q50 double, q75 double")
    # One row per column: a bounded broadcast.
    return out.join(F.broadcast(q), "feature").select(
        "feature", F.col("count").cast("bigint"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max")


def _long(df: DataFrame, cols: list[str], value_type: str = "string", keep=()) -> DataFrame:
    """(feature, value) rows, one per input row and column."""
    items = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
             for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("p")).select(*keep, "p.*")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest) and its count."""
    counts = (_long(df, cols).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy("feature").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").cast("bigint").alias("top_freq"))


def missing_profile(df: DataFrame) -> DataFrame:
    """NULL count and share per column, worst first."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    out = _unpivot_row(row, cols, "column_name", {"null_count": "c{}", "_rows": "_rows"})
    return out.select("column_name", F.col("null_count").cast("bigint"),
                      F.try_divide(100.0 * F.col("null_count"), F.col("_rows")).alias("null_pct")) \
        .orderBy(F.desc("null_count"), "column_name")


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] per column; the maximum joins the last bin.

    Bounds come from one aggregate; every bin, empty or not, gets a row.
    """
    long = _long(df, cols, "double").where(F.col("value").isNotNull())
    bounds = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    near = F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    # Division may round a value on an edge into the bin below or above it.
    exact = (F.when((F.col("near") < bins) & (F.col("value") >= F.col("lo") + F.col("near") * width),
                    F.col("near") + 1)
             .when(F.col("value") < F.col("lo") + (F.col("near") - 1) * width, F.col("near") - 1)
             .otherwise(F.col("near")))
    binned = (long.join(F.broadcast(bounds), "feature")
              .withColumn("near", F.when(F.col("hi") == F.col("lo"), 1).otherwise(near))
              .select("feature", F.when(F.col("hi") == F.col("lo"), 1).otherwise(exact).alias("bin")))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
        .alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def box_stats(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per column and group.

    Quartiles come from one distributed ranking per (column, group); whiskers
    and outliers from one pass against the broadcast quartiles.
    """
    long = _long(df, cols, "double", keep=(by,)).where(F.col("value").isNotNull())
    quart = exact_percentiles_by(long, ["feature", by], "value", [0.25, 0.5, 0.75])
    by_type = df.select(by).schema.fields[0].dataType.simpleString()
    q = df.sparkSession.createDataFrame(
        [(f, g, *v) for (f, g), v in quart.items()],
        f"feature string, {by} {by_type}, q1 double, median double, q3 double")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # One row of quartiles per feature and group: small enough to broadcast.
    j = long.join(F.broadcast(q), ["feature", by])
    extra = j.groupBy("feature", by).agg(
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_f) | (F.col("value") > hi_f)).alias("outliers"))
    return q.join(extra, ["feature", by]).select(
        "feature", F.col(by).cast("int").alias(by), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint"))


def mean_by_label(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    long = _long(df, cols, "double", keep=(label,))
    out = long.groupBy("feature").agg(
        F.avg(F.when(F.col(label) == 0, F.col("value"))).alias("mean_retained"),
        F.avg(F.when(F.col(label) == 1, F.col("value"))).alias("mean_churned"))
    return out.withColumn("difference", F.col("mean_churned") - F.col("mean_retained"))


def value_counts(df: DataFrame, col: str, top: int = 10) -> DataFrame:
    """Frequency of every value (NULL included) and a flag for the top non-NULL ones."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("customers"))
    # One row per distinct value: ranking the grouped counts is a small window.
    rank = F.row_number().over(Window.orderBy(F.col(col).isNull(), F.desc("customers"),
                                              F.asc(col)))
    return counts.select(col, "customers", ((rank <= top) & F.col(col).isNotNull()).alias("top10"))


def crosstab_pct(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    long = _long(df, cols, keep=(label,)).withColumnRenamed("feature", "attribute")
    out = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 0).alias("_r"), F.count_if(F.col(label) == 1).alias("_c"))
    return out.select("attribute", "value", "customers",
                      (100.0 * F.col("_r") / F.col("customers")).alias("pct_retained"),
                      (100.0 * F.col("_c") / F.col("customers")).alias("pct_churned"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-NULL.

    One aggregate computes the pairwise sums; NULL when fewer than two rows or
    a constant column.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xa, ya = F.when(both, x), F.when(both, y)
        aggs.append(F.struct(F.count(xa).alias("n"), F.covar_samp(xa, ya).alias("cov"),
                             F.stddev_samp(xa).alias("sx"), F.stddev_samp(ya).alias("sy"))
                    .alias(f"p{k}"))
    row = df.agg(*aggs)
    items = []
    for k, (a, b) in enumerate(pairs):
        p = F.col(f"p{k}")
        r = F.when((p["n"] >= 2) & (p["sx"] > 0) & (p["sy"] > 0),
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), p["cov"] / (p["sx"] * p["sy"]))))
        items.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("r")))
    return row.select(F.explode(F.array(*items)).alias("c")).select("c.*")


def label_correlations(corr: DataFrame, label: str) -> DataFrame:
    return (corr.where((F.col("y") == label) & (F.col("x") != label))
            .select(F.col("x").alias("feature"), "r")
            .orderBy(F.abs("r").desc_nulls_last(), "feature"))


def range_checks(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(F.col("recency_days") < 0).alias("negative_recency"),
        F.count_if(F.col("frequency") < 0).alias("negative_frequency"),
        F.count_if(F.col("monetary") < 0).alias("negative_monetary"),
        F.count_if(F.col("avg_order_value") < 0).alias("negative_avg_order_value"),
        F.count_if(F.col("tenure_days") < 0).alias("negative_tenure"),
        F.count_if((F.col("age") < 0) | (F.col("age") > 120)).alias("age_out_of_range"))


def dataset_summary(df: DataFrame, label: str) -> DataFrame:
    """Rows, feature columns, class counts, churn rate, NULL cells, duplicate rows."""
    cols = df.columns
    missing = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in cols])
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(label) == 1, F.col("_n"))).cast("bigint").alias("churned"),
        F.sum(F.when(F.col(label) == 0, F.col("_n"))).cast("bigint").alias("retained"),
        F.sum(missing * F.col("_n")).cast("bigint").alias("missing_cells"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))
    return out.select("rows", F.lit(len(cols) - 1).alias("feature_columns"),
                      F.coalesce("churned", F.lit(0)).alias("churned"),
                      F.coalesce("retained", F.lit(0)).alias("retained"),
                      F.try_divide(F.col("churned").cast("double"), F.col("rows")).alias("churn_rate"),
                      F.coalesce("missing_cells", F.lit(0)).alias("missing_cells"),
                      F.coalesce("duplicate_rows", F.lit(0)).alias("duplicate_rows"))


def density_curve(df: DataFrame, cols: list[str], points: int = 50) -> DataFrame:
    """Gaussian kernel density of each column on an even grid of ``points``
    between its minimum and maximum (Scott's bandwidth), the curve drawn over
    a histogram. Values are first counted in bins of 1/64 bandwidth, and only
    the mean of each filled bin meets the grid; this changes a density by less
    than a ten-thousandth of its peak.
    """
    long = _long(df, cols, "double").where(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"), F.count(F.lit(1)).alias("n"))
    bw = F.greatest(1.06 * F.coalesce(F.col("sd"), F.lit(0.0)) * F.pow(F.col("n"), -0.2),
                    F.lit(1e-9))
    width = bw / 64
    bins = (long.join(F.broadcast(stats.select("feature", "lo", width.alias("width"))), "feature")
            .groupBy("feature", F.round((F.col("value") - F.col("lo")) / F.col("width")).alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("value").alias("value")))
    grid = stats.select("feature", bw.alias("bw"), "n", F.explode(F.sequence(
        F.lit(0), F.lit(points - 1))).alias("i"),
        (F.col("hi") - F.col("lo")).alias("span"), "lo")
    grid = grid.select("feature", "bw", "n", "i",
                       (F.col("lo") + F.col("span") * F.col("i") / F.lit(points - 1)).alias("x"))
    # One row per feature and grid point: a bounded table broadcast to every partition.
    j = bins.join(F.broadcast(grid), "feature")
    z = (F.col("x") - F.col("value")) / F.col("bw")
    kernel = F.exp(-0.5 * z * z) / (F.col("bw") * F.lit((2 * 3.141592653589793) ** 0.5))
    return j.groupBy("feature", "i", "x").agg((F.sum(kernel * F.col("rows")) / F.first("n")).alias("density")) \
        .select("feature", F.col("i").cast("int").alias("point"), "x", "density")
