"""Visits whose amount is far outside what guests usually spend at the place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money
from starloom.operators.numbering import ROW, SLICE, in_slices
from starloom.sources.tables import read_table

#: How many times the distance between the quartiles an amount may lie outside them.
WIDTH = 3


def quartiles(df: DataFrame, group: str, measure: str) -> DataFrame:
    """``group, q1, q3``: the values at a quarter and three quarters of each group's rows, in
    ascending order, positions rounded up.

    Equal values are counted first and the counts added up across slices of the order, so a
    group with a large share of the rows is never sorted in one task.
    """
    counts = df.groupBy(group, measure).agg(F.count(F.lit(1)).alias("_n"))
    placed = in_slices(counts, [group], [F.col(measure)])
    before = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy(group, SLICE).agg(F.sum("_n").alias("_rows")).select(
        group,
        SLICE,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("_all"),
    )
    within = Window.partitionBy(group, SLICE).orderBy(ROW).rowsBetween(Window.unboundedPreceding, 0)
    counted = placed.withColumn("_within", F.sum("_n").over(within)).join(slices, [group, SLICE])
    upto = F.col("_within") + F.col("_before")
    at = lambda quarters: F.min(F.when(4 * upto >= quarters * F.col("_all"), F.col(measure)))
    return counted.groupBy(group).agg(at(1).alias("q1"), at(3).alias("q3"))


def unusual_amounts(facts: DataFrame, width: int = WIDTH) -> DataFrame:
    """Facts with an amount below ``usual_low`` or above ``usual_high`` of their place.

    The limits lie ``width`` times the distance between the place's quartiles outside them,
    rounded to cents. Facts without a place or an amount are neither counted nor returned.
    """
    known = facts.where(F.col("placeID").isNotNull() & F.col("salesAmount").isNotNull())
    found = session.written(quartiles(known, "placeID", "salesAmount"), "quartiles")
    q1, q3 = money("q1"), money("q3")
    spread = (q3 - q1) * F.lit(width)
    limits = found.select(
        "placeID",
        F.round(q1 - spread, 2).cast("double").alias("usual_low"),
        F.round(q3 + spread, 2).cast("double").alias("usual_high"),
    )
    outside = (F.col("salesAmount") < F.col("usual_low")) | (F.col("salesAmount") > F.col("usual_high"))
    return known.join(limits, "placeID").where(outside).select(*facts.columns, "usual_low", "usual_high")


def unusual_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the flagged facts to a side table for review and return it as read back."""
    session.prepare(spark)
    return session.written(unusual_amounts(read_table(spark, root, "fct_user_place_interaction")), "unusual-amounts")


# Reference SQL (DuckDB dialect, tables as views under their names).
UNUSUAL_AMOUNTS_SQL = """
with known as (
  select * from fct_user_place_interaction where placeID is not null and salesAmount is not null
), numbered as (
  select placeID, salesAmount::decimal(38,9) as amount,
    row_number() over (partition by placeID order by salesAmount) as spot,
    count(*) over (partition by placeID) as n
  from known
), quartiles as (
  select placeID, max(amount) filter (spot = (n + 3) // 4) as q1, max(amount) filter (spot = (3 * n + 3) // 4) as q3
  from numbered group by placeID
), limits as (
  select placeID, round(q1 - (q3 - q1) * 3, 2)::double as usual_low, round(q3 + (q3 - q1) * 3, 2)::double as usual_high
  from quartiles
)
select userId, placeID, foodRating, restRating, serviceRating, salesAmount, visitDate, visitDateTime,
  insertedDateTime, year, month, day, usual_low, usual_high
from known join limits using (placeID) where salesAmount < usual_low or salesAmount > usual_high
"""
