"""Stored facts checked against the feed that they were loaded from.

Both sides are stacked and grouped, first by key and amount and then by key. That is a full
outer comparison in which NULL equals NULL, also in keys, and in which a key with a large share
of the rows is summed up before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money
from starloom.plans.cleaning import FLATTEN_FACTS_SQL, VISIT_CANDIDATES_SQL, earliest_visit_order, visit_candidates
from starloom.operators.merge import first_per_key
from starloom.sources.schemas import FACT_KEY
from starloom.sources.tables import read_table


def reconcile_facts(user_feed: DataFrame, facts: DataFrame) -> DataFrame:
    """For each visit date: how many visits were delivered (one a user, place and day), how many
    were dropped by that rule, and how many are stored, missing, stored without a delivery, or
    stored with other amounts only."""
    visits = session.written(visit_candidates(user_feed).distinct(), "visits")
    kept = first_per_key(visits, FACT_KEY, earliest_visit_order())

    amount = F.coalesce("salesAmount", F.lit(0.0)), F.col("salesAmount").isNull().alias("no_amount")
    side = lambda df, delivered: df.select(
        *FACT_KEY, amount[0].alias("amount"), amount[1], F.lit(delivered).alias("delivered"), F.lit(not delivered).alias("stored")
    )
    both = side(kept, True).unionByName(side(facts, False))
    amounts = both.groupBy(*FACT_KEY, "amount", "no_amount").agg(
        F.max("delivered").alias("delivered"), F.max("stored").alias("stored")
    )
    money_of = F.when(F.col("delivered") & ~F.col("no_amount"), money("amount"))
    keys = amounts.groupBy(*FACT_KEY).agg(
        F.max("delivered").alias("delivered"),
        F.max("stored").alias("stored"),
        F.max(F.col("delivered") & F.col("stored")).alias("same"),
        F.max(money_of).alias("revenue"),
    )
    count = lambda condition: F.count(F.when(condition, 1))
    delivered, stored = F.col("delivered"), F.col("stored")
    compared = keys.groupBy("visitDate").agg(
        count(delivered).alias("delivered"),
        count(stored).alias("stored"),
        count(delivered & ~stored).alias("missing"),
        F.sum(F.when(delivered & ~stored, F.col("revenue"))).cast("double").alias("missing_revenue"),
        count(stored & ~delivered).alias("stored_only"),
        count(delivered & stored & ~F.col("same")).alias("amount_differs"),
        F.sum("revenue").alias("kept_revenue"),
        F.count("revenue").alias("kept_amounts"),
    )
    every = visits.groupBy(F.col("visitDate").alias("_day")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum(money("salesAmount")).alias("all_revenue"), F.count("salesAmount").alias("amounts")
    )
    joined = compared.join(every, F.col("visitDate").eqNullSafe(F.col("_day")), "left")
    rest = F.col("all_revenue") - F.coalesce("kept_revenue", F.lit(0))
    return joined.select(
        "visitDate",
        "delivered",
        (F.coalesce("visits", F.lit(0)) - F.col("delivered")).alias("dropped"),
        F.when(F.col("amounts") > F.col("kept_amounts"), rest).cast("double").alias("dropped_revenue"),
        "stored",
        "missing",
        "missing_revenue",
        "stored_only",
        "amount_differs",
    )


def reconcile_facts_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return reconcile_facts(read_table(spark, root, "user_details"), read_table(spark, root, "fct_user_place_interaction"))


# Reference SQL (DuckDB dialect, tables as views under their names).
RECONCILE_FACTS_SQL = f"""
with v as (select distinct * from ({VISIT_CANDIDATES_SQL})),
d as (select userId, placeID, visitDate, salesAmount from ({FLATTEN_FACTS_SQL})),
s as (select userId, placeID, visitDate, list(distinct coalesce(salesAmount::varchar, '-')) as amounts
      from fct_user_place_interaction group by all),
k as (
  select coalesce(d.visitDate, s.visitDate) as day, d.rowid_d is not null as is_d, s.amounts is not null as is_s, d.salesAmount,
    not list_contains(s.amounts, coalesce(d.salesAmount::varchar, '-')) as differs
  from (select *, 1 as rowid_d from d) d full join s on d.userId is not distinct from s.userId
    and d.placeID is not distinct from s.placeID and d.visitDate is not distinct from s.visitDate
),
g as (
  select day, count(*) filter (is_d) as delivered, count(*) filter (is_s) as stored,
    count(*) filter (is_d and not is_s) as missing,
    sum(salesAmount::decimal(38,9)) filter (is_d and not is_s) as missing_revenue,
    count(*) filter (is_s and not is_d) as stored_only, count(*) filter (is_d and is_s and differs) as amount_differs,
    sum(salesAmount::decimal(38,9)) as kept, count(salesAmount) as kept_n
  from k group by day
),
a as (select visitDate, count(*) as n, sum(salesAmount::decimal(38,9)) as revenue, count(salesAmount) as m from v group by all)
select day, delivered, coalesce(n, 0) - delivered, case when m > kept_n then (revenue - coalesce(kept, 0))::double end,
  stored, missing, missing_revenue::double, stored_only, amount_differs
from g left join a on g.day is not distinct from a.visitDate
"""
