"""Whole partitions of a partitioned Parquet table: finding, counting and replacing them.

A partition is named by the text of its values, so a filter on a list of names depends on
partition values alone and Spark opens no other folder. Lists of partitions are as long as
the calendar, however much data there is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import PARTITION_COLUMNS
from starloom.sources.tables import create_table

#: The folder value that Spark and Hive give a NULL partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def partition_name(cols: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """A row's partition as text, such as ``2025/3/15``; ``-`` stands for NULL."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cols])


def in_partitions(names: Iterable[str], cols: Sequence[str] = PARTITION_COLUMNS) -> Column:
    """Whether a row lies in one of the named partitions."""
    return partition_name(cols).isin(list(names))


def partition_names(df: DataFrame, cols: Sequence[str] = PARTITION_COLUMNS) -> list[str]:
    """The names of all partitions that hold a row of ``df``."""
    return [r[0] for r in df.select(partition_name(cols)).distinct().collect()]


def partition_files(spark: SparkSession, path: str, cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """``files, bytes`` of each partition with a file, from a listing alone."""
    listed = spark.read.format("binaryFile").load(path)
    return listed.groupBy(*cols).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def overwrite_partitions(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    emptied: Iterable[str] = (),
    cols: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Replace the partitions that ``rows`` has, and leave those named in ``emptied`` without
    rows. Others keep their files. Spark writes all new files before it swaps a folder.

    ``rows`` must not be read from ``path``; they are written in the partitioning that they have.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)
    if not (emptied := list(emptied)):
        return
    # Only a statement that names a partition can empty it. With values as text, a NULL
    # value can be named by its folder.
    text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in cols else f for f in rows.schema])
    name = f"partitions_{uuid.uuid4().hex[:10]}"
    create_table(spark, name, text, path, cols)
    try:
        spark.catalog.recoverPartitions(name)
        rows.createOrReplaceTempView(f"{name}_rows")
        others = ", ".join(f"`{c}`" for c in rows.columns if c not in cols)
        for part in emptied:
            values = [NULL_FOLDER if v == "-" else v for v in part.split("/")]
            spec = ", ".join(f"{c} = '{v}'" for c, v in zip(cols, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {others} FROM {name}_rows WHERE false")
    finally:
        spark.catalog.dropTempView(f"{name}_rows")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
