"""Table storage: reading the star schema, staged overwrites, partitioned appends and
report exports.

A *store* is a folder holding one Parquet dataset per table at
``<root>/<table>.parquet`` (a single file or a folder of part files; the fact table
is normally a folder partitioned by ``year``, ``month`` and ``day``). Plain Parquet
has no ``MERGE``, and Spark refuses to overwrite a path it is reading (with a bare
path the write would delete the data and then fail). A merge therefore writes its
result to a staging folder beside the target first, overwrites the target from the
staged copy, and removes the staging folder only after that succeeded, so a failure
always leaves one complete copy behind.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS

#: What follows a table's name in that of a copy that is about to replace it.
COPY = ".staging-"
#: The file by which Spark marks a folder that it has written completely.
FINISHED = "_SUCCESS"


def table_path(root: str, name: str) -> str:
    """Where a table of a store lives."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table; known tables are read with their declared schema (no
    inference, and an empty partitioned table still has its columns)."""
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(schema).parquet(table_path(root, name))


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path as its own type."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging folders only)."""
    fs, jpath = file_system(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to a table schema by column name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staged_overwrite(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_cols: Sequence[str] = (),
    compare: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the dataset at ``target`` with ``df``, which may be derived from it.

    The result is written to a staging folder first; the target is overwritten from
    that copy; the staging folder is removed only after the overwrite succeeded.
    Should the job stop in between, ``recovery.stored_table`` finishes the overwrite.
    ``compare`` gets the staged rows while the target still has the old ones.
    Returns the new table as read back.
    """
    staging = f"{target.rstrip('/')}{COPY}{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(df.schema).parquet(staging)
    if compare:
        compare(staged)
    out = staged.hint("rebalance", *partition_cols) if partition_cols else staged
    writer = out.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)
    remove_own_path(spark, staging)
    return spark.read.schema(df.schema).parquet(target)


def partitioned_append(
    df: DataFrame, target: str, partition_cols: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Append rows, each into the folder of its own partition values.

    ``rebalance`` on the partition columns sends each partition value to few tasks
    (so few files per folder) while adaptive execution still splits a very large day
    across several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("append")
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """Drop and recreate an empty, typed Parquet catalog table at ``location``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{parts} LOCATION '{location}'")


def insert_into(df: DataFrame, name: str, partition_cols: Sequence[str] = ()) -> None:
    """Append ``df`` to a catalog table; columns are matched by the table's order."""
    target_cols = df.sparkSession.table(name).columns
    out = df.select(*target_cols)
    if partition_cols:
        out = out.hint("rebalance", *partition_cols)
    out.write.insertInto(name)


def parquet_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report folder; the caller picks the save mode (the default refuses to
    replace an existing report)."""
    df.write.mode(mode).parquet(path)


def day_filter(day: dt.date | str, cols: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """Equality on the partition values of one day (prunes partition folders)."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    y, m, dd = cols
    return (F.col(y) == d.year) & (F.col(m) == d.month) & (F.col(dd) == d.day)


def partition_scan(facts: DataFrame, day: dt.date | str) -> DataFrame:
    """The facts of one day, chosen by the partition values (not by ``visitDate``)."""
    return facts.where(day_filter(day))


def sorted_preview(df: DataFrame, order: Iterable[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order (NULLs first), numbered from 1.

    The limit is the feature here. ``orderBy`` + ``limit`` plans as a per-partition
    top-n followed by a merge of n rows per partition, never a full sort.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("position"), *df.columns)
