"""Session settings and the shared work folder.

Every job works in UTC: visit texts without an offset are read as UTC instants and
hours of the day are UTC hours. Scratch output (staging tables, report folders of a
test run, checkpoints) goes under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a private
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
#: Most bytes that Spark hands to Python at once, unless the session says otherwise.
BATCH_BYTES = "4m"
#: Shuffled bytes that adaptive execution gathers for one task, unless the session says
#: otherwise. A join of pairs and a table of groups need some forty times as much memory.
PARTITION_BYTES = "16m"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all timestamp logic assumes, and bound what one
    task gets to join or group."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, PARTITION_BYTES)
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Bound Arrow batches by bytes: by rows alone, a batch of long values could exceed a
    worker's memory. A value that the session has set stays."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, BATCH_BYTES)


@contextmanager
def adaptive(spark: SparkSession):
    """Plan adaptively inside a stream's ``foreachBatch`` function.

    A stream turns adaptive execution off in its session. The jobs that merge a finished
    micro-batch into tables are ordinary batch jobs and need it: without it Spark neither
    splits skewed joins nor gathers rows by partition before a write.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the running session. A local session that has none gets a fresh private
    folder (as tests do); a cluster session without it is a configuration error,
    because a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="starloom-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back.

    For loops: it cuts the lineage as a checkpoint does, and the next plan sees the real
    size of the files. A checkpoint keeps the planner's estimate instead, which joins
    multiply round after round.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` written to the work folder by the hash of ``key``, so that joins and groups on it
    read the rows where they lie instead of shuffling them each time."""
    spark = df.sparkSession
    buckets = 2 * spark.sparkContext.defaultParallelism
    name, path = f"bucketed_{uuid.uuid4().hex}", scratch_path(spark, label)
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and the frame knows their layout
    return stored
