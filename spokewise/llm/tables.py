"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.session import scratch_path

BATCH_ROWS = 2000


def limit_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Let Python receive fewer rows at once than Spark's default, as texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to the folder all executors share, and read from there.

    What follows neither computes it again nor depends on the executors that did.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
