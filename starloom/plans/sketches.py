"""Approximate answers that stay cheap on skewed data.

- distinct visitors per place and per day from HyperLogLog sketches, merged across
  partitions, so the flagship place never needs its full set of users in one task;
- heavy-hitter places: places taking at least a given share of all visits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.sources.tables import read_table

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def _sketch(rsd: float) -> Column:
    """A sketch of the distinct users. It starts as a short list of hashes and only
    grows with the users it has seen, so many groups with few users each take little memory."""
    registers = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    user = F.when(F.col("userId").isNotNull(), F.xxhash64("userId"))
    return F.hll_sketch_agg(user, F.lit(registers))


def approx_distinct_users_by_place(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per place: exact visits and a sketch estimate of distinct visitors."""
    f = facts.where(F.col("placeID").isNotNull())
    return f.groupBy("placeID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(_sketch(rsd)).alias("visitors_estimate"),
    )


def approx_daily_distinct_users(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per visit day: exact visits and a sketch estimate of distinct users."""
    f = facts.where(F.col("visitDate").isNotNull())
    return f.groupBy("visitDate").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(_sketch(rsd)).alias("users_estimate"),
    )


def heavy_hitter_places(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Places with at least ``share`` of all visits that have a place.

    Visits are counted per place with map-side partial aggregation (the flagship
    place is pre-counted in every task); the total is a scalar summed from those
    counts, and only places above the share are kept. The counts are exact, which is
    within any error bound."""
    per_place = (
        facts.where(F.col("placeID").isNotNull())
        .groupBy("placeID")
        .agg(F.count(F.lit(1)).alias("visits_estimate"))
    )
    total = per_place.agg(F.sum("visits_estimate")).first()[0] or 0
    out = per_place.where(F.col("visits_estimate") >= F.lit(share * total)).select(
        "placeID",
        "visits_estimate",
        (F.col("visits_estimate") / F.lit(float(total) if total else None)).alias("share_estimate"),
    )
    return out


def _facts(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "fct_user_place_interaction")


def approx_distinct_users_by_place_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_users_by_place(_facts(spark, root))


def approx_daily_distinct_users_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_users(_facts(spark, root))


def heavy_hitter_places_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_places(_facts(spark, root))
