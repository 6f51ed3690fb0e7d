"""Session settings and the shared working folder.

Jobs never pick a machine-local folder on their own: intermediate tables and
streaming progress live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting (a
developer laptop, a unit test) gets a fresh temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clock, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast
# conversion after the real sizes are known).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "spokewise") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    registered as its checkpoint directory; a cluster session without it is
    refused, since a task-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="spokewise-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back from there.

    Later plans start from the files instead of computing ``df`` again, and a
    lost executor costs no more than reading them anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_PART = 250_000  # sales lines that one task sorts in under 100 MB of memory


@contextmanager
def partitions_for(rows: DataFrame) -> Iterator[None]:
    """Plan the shuffles inside with partitions enough for ``rows``, so that no task needs spill files.

    The session's number is the least; adaptive execution merges small partitions. ``rows``
    should be a stored table or a projection of one: counting it reads no columns.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    conf.set(name, str(max(int(before), -(-rows.count() // ROWS_PER_PART))))
    try:
        yield
    finally:
        conf.set(name, before)


def run_timestamp() -> _dt.datetime:
    """One UTC timestamp for a whole run, stamped on every row it writes."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_date() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()
