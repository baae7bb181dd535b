"""Time between a user's consecutive events.

The mean of the gaps between consecutive times telescopes: over m sorted times
t1..tm it is (tm - t1) / (m - 1). So the per-user mean gap needs no sort and no
window, only ``min``, ``max`` and ``count`` -- a plain aggregate with partial
aggregation, which stays balanced even when one user holds a large share of the
rows. Times are cut to whole seconds before subtracting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.temporal import epoch_seconds, hours_between
from starloom.operators.numbering import ROW, SLICE, in_slices

SINGLE_VISIT_SENTINEL = -9994.0


def mean_gap_hours(
    df: DataFrame,
    group: str,
    ts: str,
    sentinel: float = SINGLE_VISIT_SENTINEL,
    name: str = "avg_hrs",
) -> DataFrame:
    """Per group: ``sentinel`` for a group of one row; otherwise the mean gap in hours
    between consecutive non-NULL times (NULL with fewer than two of them)."""
    secs = epoch_seconds(ts)
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(secs).alias("_m"),
        F.min(secs).alias("_first"),
        F.max(secs).alias("_last"),
    )
    mean = F.try_divide(
        (F.col("_last") - F.col("_first")).cast("double"),
        ((F.col("_m") - 1) * 3600).cast("double"),
    )
    value = F.when(F.col("_n") == 1, F.lit(float(sentinel))).when(F.col("_m") >= 2, mean)
    return agg.select(group, value.cast("double").alias(name))


def with_next_event(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    ts: str,
    next_name: str = "next_visit_time",
    gap_name: str = "gap_hours",
) -> DataFrame:
    """Add the next row's ``ts`` for the same ``key`` (NULL for the key's last row; a
    NULL key is one group) and the whole-second gap to it in hours.

    ``order`` must sort by ``ts`` first (NULLs first). A key's rows may span several
    slices (see ``numbering``), so neither a busy key nor a busy day of one key has to fit
    one task. The last row of a slice takes the first time of the key's next slice, found
    from one aggregated row per (key, slice).
    """
    placed = in_slices(df, [key], order).drop(ROW)
    # Keys wrapped in structs are never NULL, and two wrapped NULLs are equal, so they
    # serve as ordinary equi-join and partitioning keys for NULL keys too.
    key_slice = F.struct(F.col(key).alias("k"), F.col(SLICE).alias("s"))
    placed = placed.withColumn("_key_slice", key_slice)
    within = Window.partitionBy("_key_slice").orderBy(*order)
    rows = placed.withColumn("_next_in_slice", F.lead(F.col(ts)).over(within)).withColumn(
        "_last_of_slice", F.lead(F.lit(1)).over(within).isNull()
    )
    first_time = F.when(F.count(ts) == F.count(F.lit(1)), F.min(ts))
    slices = placed.groupBy(key, SLICE).agg(first_time.alias("_first_time"))
    across = Window.partitionBy(key).orderBy(SLICE)
    following = slices.select(
        key_slice.alias("_key_slice"),
        F.lead("_first_time").over(across).alias("_next_slice_first"),
    )
    joined = rows.join(following, "_key_slice")
    nxt = F.when(F.col("_last_of_slice"), F.col("_next_slice_first")).otherwise(
        F.col("_next_in_slice")
    )
    out = joined.withColumn(next_name, nxt).withColumn(gap_name, hours_between(ts, next_name))
    return out.drop("_key_slice", SLICE, "_next_in_slice", "_last_of_slice", "_next_slice_first")
