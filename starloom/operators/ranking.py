"""Ranking within groups: full rank, top-k and exactly n-th.

Rows are numbered with ``row_number`` (so numbers never repeat) over an ordering that
ends in a unique tie-break, which makes the result deterministic. For ``rank <= k``
and ``rank == n`` Spark inserts a ``WindowGroupLimit`` before the shuffle, so each
input partition forwards at most k rows per group; a hot group cannot swamp the
final window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows within each group by ``order`` (``row_number``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``."""
    return ranked(df, group, order, name).where(F.col(name) <= k)


def nth_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """Exactly the ``n``-th row of each group by ``order``; groups with fewer rows give none."""
    return ranked(df, group, order, name).where(F.col(name) == n)
