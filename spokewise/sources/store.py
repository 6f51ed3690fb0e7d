"""Warehouse tables on plain Parquet with atomic replacement.

A replaced table is written as a new version directory; Spark's commit
protocol writes ``_SUCCESS`` only after every task has committed, and readers
always take the newest version that has it. A failed or interrupted write
therefore never hides the previous table, and readers never see it empty.
A table stored in parts by one column has versions that only list its folders, so
parts that did not change keep their files from version to version.
Append-only tables (load log, quality history) are plain appends.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SUCCESS = "_SUCCESS"
LISTED = "-parts"  # ends the names of versions that list the folders of their parts
WRITTEN = "_written"  # the partition column that tells the writes of one part apart
FIND_BLOCK = 8 << 20  # bytes of a row group in tables that are searched for single values
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    """Tables under ``root``: ``{root}/{layer}/{name}/v=<version>/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FS, so any shared store works) -----
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- replaced tables -------------------------------------------------
    def versions(self, layer: str, name: str) -> list[str]:
        base = self.table_path(layer, name)
        return [d for d in self._list_dirs(base)
                if d.startswith("v=") and self._exists(f"{base}/{d}/{SUCCESS}")]

    def current_path(self, layer: str, name: str) -> str | None:
        v = self.versions(layer, name)
        return f"{self.table_path(layer, name)}/{v[-1]}" if v else None

    def tables(self, layer: str) -> list[str]:
        """Names of the replaced tables of a layer."""
        return [name for name in self._list_dirs(f"{self.root}/{layer}") if self.exists(layer, name)]

    def in_parts(self, layer: str, name: str) -> bool:
        return (self.current_path(layer, name) or "").endswith(LISTED)

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name}")
        if not path.endswith(LISTED):
            return self.spark.read.parquet(path)
        listed = self.spark.read.parquet(path).collect()  # one row per part
        schema = StructType.fromJson(json.loads(listed[0]["schema"]))
        folders = [f"{self.parts_path(layer, name)}/{row['folder']}" for row in listed if row["folder"]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields]).add(WRITTEN, StringType())
        return (self.spark.read.schema(stored).option("basePath", self.parts_path(layer, name))
                .parquet(*folders).select(schema.names))

    def replace(self, layer: str, name: str, df: DataFrame,
                partition_by: list[str] | None = None, find_by: str | None = None) -> str:
        """Write ``df`` as the next version; it becomes current once committed.

        With ``find_by``, rows are sorted by that column and its values get Bloom filters, so
        a filter on a few of them reads only the row groups that may hold one.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.table_path(layer, name)}/v={stamp}"
        if find_by:
            df = df.repartitionByRange(find_by).sortWithinPartitions(find_by)
        writer = df.write.mode("errorifexists")
        if find_by:
            writer = (writer.option(f"parquet.bloom.filter.enabled#{find_by}", "true")
                      .option("parquet.block.size", FIND_BLOCK))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # -- tables in parts --------------------------------------------------
    def parts_path(self, layer: str, name: str) -> str:
        return f"{self.table_path(layer, name)}/parts"

    def part_folders(self, layer: str, name: str) -> dict[str, str]:
        """Folder of each part of the current version, by the value of its column as text."""
        path = self.current_path(layer, name)
        if path is None or not path.endswith(LISTED):
            return {}
        return {row["value"]: row["folder"] for row in self.spark.read.parquet(path).collect() if row["folder"]}

    def replace_parts(self, layer: str, name: str, df: DataFrame, by: str, values: Iterable | None = None) -> list[str]:
        """Write the parts of a table whose column ``by`` has one of ``values``; the others keep their files.

        ``df`` holds these parts in full; without ``values``, or if the table was not stored in
        parts, it holds the whole table. ``by`` must have few values. Readers see the
        previous version until all parts are written. Returns the folders written.
        """
        kept = {} if values is None else self.part_folders(layer, name)
        for value in values or ():
            kept.pop(NO_VALUE if value is None else str(value), None)
        stamp = "w" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        base = self.parts_path(layer, name)
        df.withColumn(WRITTEN, F.lit(stamp)).write.mode("append").partitionBy(by, WRITTEN).parquet(base)
        new = {d.partition("=")[2]: f"{d}/{WRITTEN}={stamp}" for d in self._list_dirs(base)
               if d.startswith(f"{by}=") and self._exists(f"{base}/{d}/{WRITTEN}={stamp}")}
        ordered = StructType([f for f in df.schema.fields if f.name != by] + [df.schema[by]]).json()
        rows = [(value, folder, ordered) for value, folder in {**kept, **new}.items()] or [(None, None, ordered)]
        self.spark.createDataFrame(rows, "value string, folder string, schema string").coalesce(1).write.parquet(
            f"{self.table_path(layer, name)}/v={stamp[1:]}{LISTED}")
        return sorted(new.values())

    # -- append-only tables -----------------------------------------------
    def append(self, layer: str, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.table_path(layer, name)}/log")

    def read_log(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_path(layer, name)}/log")

    def has_log(self, layer: str, name: str) -> bool:
        return self._exists(f"{self.table_path(layer, name)}/log")
