"""Accounts that belong to one person, told by their profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.graph import connected_components
from starloom.plans.cleaning import clean_profiles
from starloom.sources.tables import read_table

#: Degrees by which the latitudes and longitudes of matching records may differ.
TOLERANCE = 0.0005
#: Of two cells that touch, the one that looks for the other: rows and columns to go.
_NEXT = ((0, 1), (1, -1), (1, 0), (1, 1))


def match_accounts(user_feed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``userId, person_id, accounts`` of every account whose person has another one.

    Accounts match if two of their records have the same year of birth and height, and places
    at most ``tolerance`` apart in latitude and in longitude. A chain of matches is one person,
    named by the least of its userIds. Missing values match nothing, nor do coordinates
    beyond 1000 degrees, which are reading errors.

    Records are put into square cells as wide as the tolerance. All records of a cell match, so
    each is linked to the cell's least account only. Cells that touch are linked once, if any of
    their records match. For that, the two outermost records of each latitude in a cell are
    enough, so a crowded cell never makes all its pairs.
    """
    lat, lon = (F.col(c).cast("double") for c in ("latitude", "longitude"))
    cell = lambda c: F.floor(c / F.lit(tolerance))
    records = (
        clean_profiles(user_feed)
        .select("userId", "birth_year", "height", lat.alias("lat"), lon.alias("lon"))
        .dropna()
        .where((F.abs("lat") <= 1000) & (F.abs("lon") <= 1000))
        .distinct()
        .withColumns({"row": cell(F.col("lat")), "column": cell(F.col("lon"))})
    )
    records = session.written(records, "records")
    where = ["birth_year", "height", "row", "column"]
    cells = session.written(records.groupBy(*where).agg(F.min("userId").alias("first")), "cells")
    within = records.join(cells, where).select(F.col("first").alias("src"), F.col("userId").alias("dst"))

    edges = records.groupBy(*where, "lat").agg(F.min("lon").alias("west"), F.max("lon").alias("east")).join(cells, where)
    step = F.explode(F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r, c in _NEXT]))
    looking = edges.withColumn("_step", step).select(
        "birth_year",
        "height",
        (F.col("row") + F.col("_step.r")).alias("row"),
        (F.col("column") + F.col("_step.c")).alias("column"),
        F.col("first").alias("src"),
        *[F.col(c).alias(f"_{c}") for c in ("lat", "west", "east")],
    )
    near: Column = (F.abs(F.col("lat") - F.col("_lat")) <= tolerance) & (
        F.greatest(F.col("west") - F.col("_east"), F.col("_west") - F.col("east")) <= tolerance
    )
    across = looking.join(edges, where).where(near).select("src", F.col("first").alias("dst"))
    links = session.written(within.unionByName(across).where("src <> dst").distinct(), "matches")

    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    people = connected_components(nodes, links)
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "component").select(
        F.col("node").alias("userId"), F.col("component").alias("person_id"), "accounts"
    )


def match_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return match_accounts(read_table(spark, root, "user_details"))
