"""Reading stored tables safely after a job that broke off while it replaced one.

A replacement is first written beside its table, as a *copy* that Spark marks as finished. If
the job then stops between deleting the old files and writing the new ones, the copy is the
only complete one. Whoever next reads the table puts its rows back. Copies left by an earlier
run are marked as settled and never deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.partitions import in_partitions, overwrite_partitions, partition_names
from starloom.sources.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS
from starloom.sources.tables import (
    COPY,
    FINISHED,
    file_system,
    partitioned_append,
    path_exists,
    read_table,
    remove_own_path,
    table_path,
)

PARTITIONS_COPY = ".partitions-"
_SETTLED = "_SETTLED"


def unsettled_copies(spark: SparkSession, path: str, kind: str) -> list[str]:
    """Finished copies that an earlier job left beside the table at ``path``, latest first."""
    fs, table = file_system(spark, path)
    if not fs.exists(table.getParent()):
        return []
    found = []
    for entry in fs.listStatus(table.getParent()):
        copy = entry.getPath().toString()
        if entry.getPath().getName().startswith(table.getName() + kind) and path_exists(spark, f"{copy}/{FINISHED}"):
            if not path_exists(spark, f"{copy}/{_SETTLED}"):
                found.append((entry.getModificationTime(), copy))
    return [copy for _, copy in sorted(found, reverse=True)]


def _settle(spark: SparkSession, copies: list[str]) -> None:
    for copy in copies:
        fs, mark = file_system(spark, f"{copy}/{_SETTLED}")
        fs.create(mark, True).close()


def restore_table(spark: SparkSession, path: str) -> None:
    """Finish replacing the table at ``path`` if a job broke off while it wrote the new files."""
    copies = unsettled_copies(spark, path, COPY)
    if copies and not path_exists(spark, f"{path}/{FINISHED}"):
        spark.read.parquet(copies[0]).write.mode("overwrite").parquet(path)
    _settle(spark, copies)


def restore_partitions(spark: SparkSession, path: str) -> None:
    """Put back partitions that a job deleted and did not get to write again."""
    copies = unsettled_copies(spark, path, PARTITIONS_COPY)
    for copy in copies:
        rows = spark.read.parquet(copy)
        there = set(partition_names(spark.read.schema(rows.schema).parquet(path)))
        lost = [name for name in partition_names(rows) if name not in there]
        if lost:
            partitioned_append(rows.where(in_partitions(lost)), path)
    _settle(spark, copies)


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A table of a store that jobs write to, complete also after one that broke off."""
    path = table_path(store, name)
    restore_table(spark, path)
    if name == "fct_user_place_interaction":
        restore_partitions(spark, path)
    return read_table(spark, store, name)


def replace_partitions(
    spark: SparkSession, path: str, rows: DataFrame, emptied: list[str] | None = None, spread=None, expected: int | None = None
) -> int:
    """Replace the partitions that ``rows`` has, which may be read from ``path``, by way of a
    copy beside the table. Returns the number of rows.

    ``spread`` arranges the rows before they are written. If the copy has another number of
    rows than ``expected``, nothing is replaced.
    """
    copy = f"{path.rstrip('/')}{PARTITIONS_COPY}{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(copy)
    staged = spark.read.schema(rows.schema).parquet(copy)
    count = staged.count()
    if expected is not None and count != expected:
        remove_own_path(spark, copy)
        raise RuntimeError(f"{count} rows instead of {expected} would replace partitions of {path}")
    arranged = spread(staged) if spread else staged.hint("rebalance", *PARTITION_COLUMNS)
    overwrite_partitions(spark, path, arranged, emptied or [])
    remove_own_path(spark, copy)
    return count
