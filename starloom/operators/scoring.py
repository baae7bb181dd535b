"""Scores by rank over a whole table, with ties sharing a score.

Rows are counted for each distinct value, and the counts are added up in slices of the value's
range, so no task sorts the whole table. A score covers a range of values; with at most as many
ranges as scores, rows are scored where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.numbering import ROW, SLICE, in_slices


def score_bounds(df: DataFrame, measure: str, scores: int) -> list[tuple[int, object]]:
    """``score, least value`` of each score from 1 that occurs, in ascending order.

    A row's score is ``1 + floor(scores * w / n)``, for ``w`` of ``n`` rows with a smaller value.
    """
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    placed = in_slices(values, [], [F.col(measure)])
    within = Window.partitionBy(SLICE).orderBy(ROW).rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(SLICE).agg(F.sum("_n").alias("_rows"))
    # One row for each slice, as many as there are tasks.
    earlier = slices.select(
        SLICE,
        F.coalesce(F.sum("_rows").over(Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy()).alias("_all"),
    )
    worse = F.coalesce(F.sum("_n").over(within), F.lit(0))
    ranked = placed.withColumn("_worse", worse).join(earlier, SLICE)
    score = (1 + F.floor(scores * (F.col("_worse") + F.col("_before")) / F.col("_all"))).cast("int")
    bounds = ranked.groupBy(score.alias("score")).agg(F.min(measure).alias("least"))
    return sorted(tuple(r) for r in bounds.collect())


def score(measure: str, bounds: Sequence[tuple[int, object]]) -> Column:
    """The score of a value by ``score_bounds``."""
    above = lambda so_far, bound: F.when(F.col(measure) >= F.lit(bound[1]), F.lit(bound[0])).otherwise(so_far)
    return reduce(above, bounds, F.lit(None).cast("int"))
