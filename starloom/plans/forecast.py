"""Visits of each place on each coming day, forecast from its earlier visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def forecast_place_visits(facts: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """``placeID, visitDate, visits, predicted`` for every place with a visit before ``first`` and
    every day up to ``last``, days without a visit included.

    A place is expected to have its mean visits per day, more or less of them by the day of the
    week. How much a weekday matters is learned from all places together, as most have too few
    visits to tell. Visits from ``first`` on have no influence on ``predicted``.
    """
    dated = facts.where(F.col("placeID").isNotNull() & F.col("visitDate").isNotNull())
    counts = dated.where(F.col("visitDate") <= F.lit(last)).groupBy("placeID", "visitDate").agg(F.count(F.lit(1)).alias("visits"))
    counts = session.written(counts, "place-days")
    learned = counts.where(F.col("visitDate") < F.lit(first))

    # One row for each calendar day, without gaps, and from these one for each day of the week.
    daily = learned.groupBy("visitDate").agg(F.sum("visits").alias("visits"))
    span = daily.agg(F.min("visitDate").alias("since"), F.max("visitDate").alias("until"), F.sum("visits").alias("total"))
    span = span.where("total IS NOT NULL").withColumn("days", F.date_diff("until", "since") + 1)
    calendar = span.select(F.explode(F.sequence("since", "until")).alias("visitDate"), (F.col("total") / F.col("days")).alias("usual"))
    weekdays = calendar.join(daily, "visitDate", "left").groupBy(F.weekday("visitDate").alias("weekday"))
    factors = weekdays.agg((F.sum(F.coalesce("visits", F.lit(0))) / F.sum("usual")).alias("factor"))
    days = {r.weekday: r.factor for r in factors.collect()}
    length = (span.first() or {"days": 1})["days"]

    factor = F.lit(1.0)
    for weekday, value in days.items():
        factor = F.when(F.weekday("visitDate") == weekday, F.lit(value)).otherwise(factor)
    places = learned.groupBy("placeID").agg((F.sum("visits") / F.lit(length)).alias("mean"))
    coming = places.withColumn("visitDate", F.explode(F.sequence(F.lit(first), F.lit(last))))
    return coming.join(counts, ["placeID", "visitDate"], "left").select(
        "placeID", "visitDate", F.coalesce("visits", F.lit(0)).alias("visits"), (F.col("mean") * factor).alias("predicted")
    )


def forecast_place_visits_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return forecast_place_visits(read_table(spark, root, "fct_user_place_interaction"))
