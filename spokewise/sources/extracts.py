"""Reading source extracts with their declared types.

Extracts arrive as Parquet tables (one folder per delivery) or as headed CSV
files bound by position. Both readers project to the declared schema, so
column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spokewise.sources.schemas import ALL_SCHEMAS


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, folder: str, name: str,
                 schema: StructType | None = None) -> DataFrame:
    """Read one Parquet extract ``{folder}/{name}.parquet`` with its declared schema."""
    schema = schema or ALL_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return _conform(df, schema)


def read_extracts(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    names = names or [n for n in ALL_SCHEMAS if n != "churn_whatif_requests"]
    return {n: read_extract(spark, folder, n) for n in names}


def read_csv_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of headed, comma-separated files, bound by position, good and bad.

    Quote marks are ordinary characters, nothing is trimmed, an empty field is
    NULL. ``rejected_line`` holds a line with too few or too many fields or a
    value that does not fit its column (else NULL), ``file_name`` its file.
    """
    return (spark.read.schema(StructType([*schema.fields, StructField("rejected_line", StringType())]))
            .option("header", True).option("enforceSchema", True).option("quote", "")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "rejected_line")
            .csv(path).select("*", F.col("_metadata.file_path").alias("file_name")))


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed, comma-separated file by position.

    No quote handling and no trimming: a field keeps its spaces, an empty field
    is NULL, and a malformed row fails the load instead of being dropped.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", "")
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path))
