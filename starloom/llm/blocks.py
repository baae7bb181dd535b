"""Documents stored so that a decision on single rows reaches them without a shuffle.

Deduplication decides from small keys which rows go. To act on that, the whole documents
would have to be shuffled to meet the decisions. Instead they are written once to the shared
work folder, one *block* for each partition that they come in, bucketed by block. Decisions
are packed into one byte for each row, grouped by block, and joined to the block where it
lies. A lost task reads the same rows with the same places again.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import session

_ROW_BITS = 33  # monotonically_increasing_id: the partition's number above these bits
IN_BLOCK = (1 << _ROW_BITS) - 1
MARKS = "block int, marks binary"


def store(docs: DataFrame, block: Column | None = None, **more: Column) -> DataFrame:
    """``doc`` (the whole row), ``place`` (its number), ``block`` (by default the partition's
    number, as the marks below need it), and the columns in ``more``, which are computed from
    ``docs``."""
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.monotonically_increasing_id().alias("place"),
        (F.spark_partition_id() if block is None else block).alias("block"),
        *[column.alias(name) for name, column in more.items()],
    )
    name, path = f"blocks_{uuid.uuid4().hex}", session.scratch_path(spark, "blocks")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(buckets, "block").option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and the frame knows their layout
    return stored


def pack(block: int, places: np.ndarray, values: np.ndarray | int = 1) -> pa.Table:
    """``values`` (0 or 1) of the rows of a block, as one byte for each of its rows."""
    at = places & IN_BLOCK
    marks = np.zeros(int(at.max(initial=0)) + 1, np.uint8)
    marks[at] = values
    return pa.table({"block": pa.array([block], pa.int32()), "marks": pa.array([marks.tobytes()], pa.binary())})


def marked(stored: DataFrame, marks: DataFrame) -> DataFrame:
    """``stored`` with ``marked``: whether ``marks`` (``block, marks``) has a 1 for the row."""
    at = F.col("place").bitwiseAND(IN_BLOCK).cast("int") + 1
    return (
        stored.join(marks.hint("shuffle_hash"), "block", "left")
        .withColumn("marked", F.coalesce(F.substring("marks", at, 1) == F.lit(b"\x01"), F.lit(False)))
        .drop("marks")
    )


def marks_of(places: DataFrame) -> DataFrame:
    """Marks for the rows whose ``place`` is given."""

    def gather(rows: pa.Table) -> pa.Table:
        return pack(rows["block"][0].as_py(), rows["place"].to_numpy())

    block = F.shiftright("place", _ROW_BITS).cast("int")
    return places.select("place", block.alias("block")).groupBy("block").applyInArrow(gather, MARKS)
