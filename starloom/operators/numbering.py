"""Row numbers and neighbours in a global order, without one task per group.

A window over a whole group sorts the group in one task, so a group holding a large
share of the rows stalls the job. Here rows are cut into *slices* by ranges of (group,
order): each slice is sorted on its own, and one aggregated row per (group, slice) tells
how many rows of the group lie in the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import session

SLICE = "_slice"
ROW = "_row"


def in_slices(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``group`` and ``order`` across slices, with ``_slice`` (ascending in
    that order) and ``_row`` (ascending within a slice). Rows with equal keys share a slice.

    The rows are written out once: range bounds come from a sample, so two runs of the same
    plan could cut differently.
    """
    keys = [*[F.col(c).asc_nulls_first() for c in group], *order]
    cut = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = cut.withColumn(SLICE, F.spark_partition_id()).withColumn(
        ROW, F.monotonically_increasing_id()
    )
    return session.written(placed, "slices")


def number_placed_rows(placed: DataFrame, group: Sequence[str], block: str, name: str) -> DataFrame:
    """Number rows within ``group`` from 1 by (``block``, ``_row``).

    The rows of a group within one block must have consecutive ``_row`` values. Drops
    ``block`` and ``_row``.
    """
    # Keys wrapped in a struct are never NULL, so NULL groups join like any other.
    where = F.struct(*[F.col(c) for c in group], F.col(block))
    blocks = placed.groupBy(*group, block).agg(
        F.min(ROW).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = (
        Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum("_rows").over(before), F.lit(0))
    shifts = blocks.select(
        where.alias("_block_key"), (rows_before - F.col("_first") + 1).alias("_shift")
    )
    joined = placed.withColumn("_block_key", where).join(shifts, "_block_key")
    return joined.withColumn(name, F.col(ROW) + F.col("_shift")).drop(
        "_block_key", "_shift", ROW, block
    )


def numbered(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows within each group by ``order``, as ``row_number`` does."""
    return number_placed_rows(in_slices(df, group, order), group, SLICE, name)
