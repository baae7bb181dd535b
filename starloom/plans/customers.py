"""What users are worth: scores by how recently, how often and for how much they visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money
from starloom.operators.scoring import score, score_bounds
from starloom.sources.tables import read_table

SCORES = 5


def user_value_scores(facts: DataFrame) -> DataFrame:
    """Each user's days since the last visit, days with a visit and spend, each with a score from
    1 to 5. A fifth of the users is worse than a score of 2, and so on; equal users share one."""
    visits = facts.where(F.col("userId").isNotNull() & F.col("visitDate").isNotNull())
    users = visits.groupBy("userId").agg(
        F.max("visitDate").alias("last"),
        F.count_distinct("visitDate").alias("visit_days"),
        F.coalesce(F.round(F.sum(money("salesAmount")), 2), F.lit(0)).cast("double").alias("spend"),
    )
    users = session.written(users, "users")
    newest = users.agg(F.max("last")).first()[0]
    users = users.withColumn("recency_days", F.date_diff(F.lit(newest), "last")).withColumn("_recent", -F.col("recency_days"))
    measures = {"recency_score": "_recent", "frequency_score": "visit_days", "spend_score": "spend"}
    scores = [score(c, score_bounds(users, c, SCORES)).alias(name) for name, c in measures.items()]
    return users.select("userId", "recency_days", "visit_days", "spend", *scores)


def user_value_scores_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return user_value_scores(read_table(spark, root, "fct_user_place_interaction"))


# Reference SQL (DuckDB dialect, tables as views under their names).
USER_VALUE_SCORES_SQL = """
with u as (
  select userId, max(visitDate) as last, count(distinct visitDate) as visit_days,
    coalesce(round(sum(salesAmount::decimal(38,9)), 2), 0)::double as spend
  from fct_user_place_interaction where userId is not null and visitDate is not null group by userId
), r as (select *, (max(last) over () - last)::int as recency_days, count(*) over () as n from u)
select userId, recency_days, visit_days, spend,
  (1 + 5 * (rank() over (order by recency_days desc) - 1) // n)::int,
  (1 + 5 * (rank() over (order by visit_days) - 1) // n)::int,
  (1 + 5 * (rank() over (order by spend) - 1) // n)::int
from r
"""
