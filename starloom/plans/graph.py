"""The place co-visit graph: places linked when one user visits both on one day.

- ``place_pair_co_visits``: every linked pair with the number of user-days and users
  linking it. The pairs are the answer, so each user-day emits all pairs of its
  places; the self-join is on (user, day) and adaptive execution splits a user-day
  that is much larger than the rest.
- ``place_co_visit_components``: connected groups of places. Components need no
  pairs: each user-day links its places to its least place (a star), which keeps
  the edge count linear in the visits.
- ``place_rank``: PageRank on the weighted pair graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.graph import connected_components, weighted_pagerank
from starloom.sources.tables import read_table


def user_day_places(facts: DataFrame) -> DataFrame:
    """Distinct (user, day, place) triples with all three known."""
    f = facts.where(
        F.col("userId").isNotNull() & F.col("placeID").isNotNull() & F.col("visitDate").isNotNull()
    )
    return f.select("userId", "visitDate", "placeID").distinct()


def place_pair_co_visits(facts: DataFrame) -> DataFrame:
    """Every place pair visited by one user on one day, with the linking user-days and users."""
    visits = user_day_places(facts)
    a, b = visits.alias("a"), visits.alias("b")
    pairs = a.join(
        b,
        (F.col("a.userId") == F.col("b.userId"))
        & (F.col("a.visitDate") == F.col("b.visitDate"))
        & (F.col("a.placeID") < F.col("b.placeID")),
    )
    return pairs.groupBy(
        F.col("a.placeID").alias("place_a"), F.col("b.placeID").alias("place_b")
    ).agg(
        F.count(F.lit(1)).alias("co_visits"),
        F.countDistinct(F.col("a.userId")).alias("users"),
    )


def place_co_visit_components(facts: DataFrame) -> DataFrame:
    """Each place with its component (least place key) and the component's size."""
    nodes = (
        facts.where(F.col("placeID").isNotNull()).select(F.col("placeID").alias("node")).distinct()
    )
    visits = user_day_places(facts)
    hubs = visits.groupBy("userId", "visitDate").agg(F.min("placeID").alias("hub"))
    edges = (
        visits.join(hubs, ["userId", "visitDate"])
        .where(F.col("placeID") != F.col("hub"))
        .select(F.col("hub").alias("src"), F.col("placeID").alias("dst"))
        .distinct()
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("placeID"), "component", "component_size"
    )


def place_rank(facts: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of places on the pair graph weighted by linking user-days."""
    pairs = place_pair_co_visits(facts).select(
        F.col("place_a").alias("src"), F.col("place_b").alias("dst"), F.col("co_visits").cast("double").alias("w")
    )
    scores = weighted_pagerank(pairs, damping)
    return scores.select(F.col("node").alias("placeID"), "score")


def _facts(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "fct_user_place_interaction")


def place_pair_co_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return place_pair_co_visits(_facts(spark, root))


def place_co_visit_components_job(spark: SparkSession, root: str) -> DataFrame:
    return place_co_visit_components(_facts(spark, root))


def place_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return place_rank(_facts(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names).

PLACE_PAIR_CO_VISITS_SQL = """
with v as (
  select distinct userId, visitDate, placeID from fct_user_place_interaction
  where userId is not null and placeID is not null and visitDate is not null
)
select a.placeID as place_a, b.placeID as place_b, count(*) as co_visits,
  count(distinct a.userId) as users
from v a join v b on a.userId = b.userId and a.visitDate = b.visitDate and a.placeID < b.placeID
group by all
"""
