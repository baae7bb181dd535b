"""Visit analytics over the fact table and the user dimension.

Every question is answered by aggregating as early as possible: facts are reduced
to one row per (user, place), (place, day) or user before they meet another table,
so joins run between aggregated sides and the flagship place or a heavy user is
absorbed by map-side partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.functions.numbers import money, money_sum
from starloom.operators.gaps import with_next_event
from starloom.operators.merge import first_per_key
from starloom.operators.numbering import numbered
from starloom.operators.ranking import top_k_per_group
from starloom.sources.tables import read_table


def daily_place_revenue(facts: DataFrame) -> DataFrame:
    """Per (visit day, place): visits, exact revenue and distinct visitors."""
    f = facts.where(F.col("placeID").isNotNull() & F.col("visitDate").isNotNull())
    return f.groupBy("visitDate", "placeID").agg(
        F.count(F.lit(1)).alias("visits"),
        money_sum("salesAmount").alias("revenue"),
        F.countDistinct("userId").alias("visitors"),
    )


def daily_active_users(facts: DataFrame) -> DataFrame:
    """Per visit day: visits, distinct active users and distinct places."""
    f = facts.where(F.col("visitDate").isNotNull())
    return f.groupBy("visitDate").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct("placeID").alias("places"),
    )


def user_visit_summary(facts: DataFrame) -> DataFrame:
    """Per user: visits, distinct places and days, exact spend, first and last visit."""
    f = facts.where(F.col("userId").isNotNull())
    return f.groupBy("userId").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("placeID").alias("places"),
        F.countDistinct("visitDate").alias("visit_days"),
        money_sum("salesAmount").alias("spend"),
        F.min("visitDateTime").alias("first_visit"),
        F.max("visitDateTime").alias("last_visit"),
    )


def place_rating_summary(facts: DataFrame) -> DataFrame:
    """Per place: visits, rated visits and the mean of each rating."""
    f = facts.where(F.col("placeID").isNotNull())
    return f.groupBy("placeID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("foodRating").alias("rated"),
        F.avg("foodRating").alias("avg_food"),
        F.avg("restRating").alias("avg_rest"),
        F.avg("serviceRating").alias("avg_service"),
    )


def repeat_visit_rate(facts: DataFrame) -> DataFrame:
    """Per place: distinct visitors, those who came on two or more days, the rate."""
    f = facts.where(
        F.col("userId").isNotNull() & F.col("placeID").isNotNull() & F.col("visitDate").isNotNull()
    )
    per_user = f.groupBy("placeID", "userId").agg(F.countDistinct("visitDate").alias("days"))
    return per_user.groupBy("placeID").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("days") >= 2, 1)).alias("returning"),
    ).withColumn("repeat_rate", F.col("returning") / F.col("visitors"))


def _user_days(facts: DataFrame) -> DataFrame:
    f = facts.where(F.col("userId").isNotNull() & F.col("visitDate").isNotNull())
    return f.select("userId", "visitDate").distinct()


def _first_days(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("userId").agg(F.min("visitDate").alias("first_day"))


def new_vs_returning_users(facts: DataFrame) -> DataFrame:
    """Per visit day: users on their first day, and users seen on an earlier day."""
    days = _user_days(facts)
    tagged = days.join(_first_days(days), "userId")
    return tagged.groupBy("visitDate").agg(
        F.count(F.when(F.col("visitDate") == F.col("first_day"), 1)).alias("new_users"),
        F.count(F.when(F.col("visitDate") > F.col("first_day"), 1)).alias("returning_users"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Users grouped by the Monday of their first week; per later week, how many of
    them were active."""
    days = _user_days(facts)
    cohorts = _first_days(days).select(
        "userId", F.date_trunc("week", "first_day").cast("date").alias("cohort_week")
    )
    weeks = days.select("userId", F.date_trunc("week", "visitDate").cast("date").alias("week")).distinct()
    active = weeks.join(cohorts, "userId").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
    )
    counts = active.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def top_spenders_by_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest spend in each visit month, ties by user key."""
    f = facts.where(
        F.col("userId").isNotNull() & F.col("visitDate").isNotNull() & F.col("salesAmount").isNotNull()
    )
    monthly = f.groupBy(
        F.year("visitDate").alias("year"), F.month("visitDate").alias("month"), "userId"
    ).agg(money_sum("salesAmount").alias("spend"), F.count(F.lit(1)).alias("visits"))
    order = [F.col("spend").desc(), F.col("userId").asc()]
    top = top_k_per_group(monthly, ["year", "month"], order, k, "user_rank")
    return top.select("year", "month", "userId", "spend", "visits", F.col("user_rank").cast("int"))


def user_place_loyalty(facts: DataFrame) -> DataFrame:
    """Per user: the most visited place (ties by key), its visits, all visits, places, and its share."""
    f = facts.where(F.col("userId").isNotNull() & F.col("placeID").isNotNull())
    pairs = f.groupBy("userId", "placeID").agg(F.count(F.lit(1)).alias("n"))
    fav = first_per_key(pairs, ["userId"], [-F.col("n"), F.col("placeID")]).select(
        "userId", F.col("placeID").alias("favourite_place"), F.col("n").alias("favourite_visits")
    )
    totals = pairs.groupBy("userId").agg(
        F.sum("n").cast("bigint").alias("visits"), F.count(F.lit(1)).alias("places")
    )
    return fav.join(totals, "userId").select(
        "userId",
        "favourite_place",
        "favourite_visits",
        "visits",
        "places",
        (F.col("favourite_visits") / F.col("visits")).alias("loyalty"),
    )


def monthly_place_rank_change(facts: DataFrame) -> DataFrame:
    """Each place's revenue rank per visit month and its move since the month before."""
    f = facts.where(F.col("placeID").isNotNull() & F.col("visitDate").isNotNull())
    monthly = f.groupBy(
        F.year("visitDate").alias("year"), F.month("visitDate").alias("month"), "placeID"
    ).agg(money_sum("salesAmount").alias("revenue"))
    order = [F.col("revenue").desc_nulls_last(), F.col("placeID").asc()]
    ranks = numbered(monthly, ["year", "month"], order, "place_rank").withColumn(
        "_m", F.col("year") * 12 + F.col("month")
    )
    prev = ranks.select(
        "placeID", (F.col("_m") + 1).alias("_m"), F.col("place_rank").alias("prev_rank")
    )
    out = ranks.join(prev, ["placeID", "_m"], "left")
    return out.select(
        "year",
        "month",
        "placeID",
        "revenue",
        F.col("place_rank").cast("int"),
        F.col("prev_rank").cast("int"),
        (F.col("prev_rank") - F.col("place_rank")).cast("int").alias("rank_change"),
    )


def next_visit(facts: DataFrame) -> DataFrame:
    """Every fact with the same user's next visit time and the whole-second gap."""
    order = [
        F.col("visitDateTime").asc_nulls_first(),
        F.col("placeID").asc_nulls_first(),
        F.col("insertedDateTime").asc_nulls_first(),
        F.col("salesAmount").asc_nulls_first(),
    ]
    cols = facts.select("userId", "placeID", "visitDateTime", "insertedDateTime", "salesAmount")
    out = with_next_event(cols, "userId", order, "visitDateTime")
    return out.select(
        "userId", "placeID", "visitDateTime", "insertedDateTime", "next_visit_time", "gap_hours"
    )


def _per_user_spend(facts: DataFrame) -> DataFrame:
    """Facts reduced to one row per user: visits, exact spend and non-NULL amounts."""
    f = facts.where(F.col("userId").isNotNull())
    return f.groupBy("userId").agg(
        F.count(F.lit(1)).alias("_visits"),
        F.sum(money("salesAmount")).alias("_spend"),
        F.count("salesAmount").alias("_amounts"),
    )


def _spend_by_user_attribute(facts: DataFrame, users: DataFrame, attribute, name: str) -> DataFrame:
    pairs = users.where(F.col("userId").isNotNull()).select("userId", attribute.alias(name)).distinct()
    joined = pairs.join(_per_user_spend(facts), "userId")
    return joined.groupBy(name).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_visits").cast("bigint").alias("visits"),
        F.sum("_spend").cast("double").alias("spend"),
        F.try_divide(F.sum("_spend").cast("double"), F.sum("_amounts")).alias("avg_spend"),
    )


def spend_by_budget(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Visits and spend per stated budget of the user dimension (a user counts in each of its budgets)."""
    return _spend_by_user_attribute(facts, users, F.col("budget"), "budget")


def spend_by_birth_decade(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Visits and spend per birth decade of the user dimension."""
    decade = (F.floor(F.col("birth_year") / 10) * 10).cast("int")
    return _spend_by_user_attribute(facts, users, decade, "decade")


# Jobs over a store folder: (spark, root) -> DataFrame.


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, name)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "fct_user_place_interaction")


def daily_place_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_place_revenue(_facts(spark, root))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(_facts(spark, root))


def user_visit_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_visit_summary(_facts(spark, root))


def place_rating_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return place_rating_summary(_facts(spark, root))


def repeat_visit_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_visit_rate(_facts(spark, root))


def new_vs_returning_users_job(spark: SparkSession, root: str) -> DataFrame:
    return new_vs_returning_users(_facts(spark, root))


def cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(_facts(spark, root))


def top_spenders_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders_by_month(_facts(spark, root))


def user_place_loyalty_job(spark: SparkSession, root: str) -> DataFrame:
    return user_place_loyalty(_facts(spark, root))


def monthly_place_rank_change_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_place_rank_change(_facts(spark, root))


def next_visit_job(spark: SparkSession, root: str) -> DataFrame:
    return next_visit(_facts(spark, root))


def spend_by_budget_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_budget(_facts(spark, root), _t(spark, root, "users"))


def spend_by_birth_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_birth_decade(_facts(spark, root), _t(spark, root, "users"))



# Reference SQL (DuckDB dialect, tables as views under their names) stating what each
# question returns; the tests compare the jobs with it.

_MONEY = "sum(try_cast(salesAmount as decimal(38,9)))"

DAILY_PLACE_REVENUE_SQL = f"""
select visitDate, placeID, count(*) as visits, {_MONEY}::double as revenue,
  count(distinct userId) as visitors
from fct_user_place_interaction
where placeID is not null and visitDate is not null group by visitDate, placeID
"""

DAILY_ACTIVE_USERS_SQL = """
select visitDate, count(*) as visits, count(distinct userId) as active_users,
  count(distinct placeID) as places
from fct_user_place_interaction where visitDate is not null group by visitDate
"""

USER_VISIT_SUMMARY_SQL = f"""
select userId, count(*) as visits, count(distinct placeID) as places,
  count(distinct visitDate) as visit_days, {_MONEY}::double as spend,
  min(visitDateTime) as first_visit, max(visitDateTime) as last_visit
from fct_user_place_interaction where userId is not null group by userId
"""

PLACE_RATING_SUMMARY_SQL = """
select placeID, count(*) as visits, count(foodRating) as rated, avg(foodRating) as avg_food,
  avg(restRating) as avg_rest, avg(serviceRating) as avg_service
from fct_user_place_interaction where placeID is not null group by placeID
"""

REPEAT_VISIT_RATE_SQL = """
with p as (
  select placeID, userId, count(distinct visitDate) as d from fct_user_place_interaction
  where userId is not null and placeID is not null and visitDate is not null
  group by placeID, userId
)
select placeID, count(*) as visitors, count(*) filter (where d >= 2) as returning,
  (count(*) filter (where d >= 2))::double / count(*) as repeat_rate
from p group by placeID
"""

_USER_DAYS = """
ud as (
  select distinct userId, visitDate from fct_user_place_interaction
  where userId is not null and visitDate is not null
), firsts as (select userId, min(visitDate) as first_day from ud group by userId)
"""

NEW_VS_RETURNING_USERS_SQL = f"""
with {_USER_DAYS}
select visitDate, count(*) filter (where visitDate = first_day) as new_users,
  count(*) filter (where visitDate > first_day) as returning_users
from ud join firsts using (userId) group by visitDate
"""

COHORT_RETENTION_SQL = f"""
with {_USER_DAYS},
c as (select userId, date_trunc('week', first_day)::date as cohort_week from firsts),
w as (select distinct userId, date_trunc('week', visitDate)::date as wk from ud),
a as (select cohort_week, ((wk - cohort_week) // 7)::int as weeks_since from w join c using (userId)),
s as (select cohort_week, count(*) as cohort_users from c group by cohort_week)
select cohort_week, weeks_since, cohort_users, count(*) as active_users,
  count(*)::double / cohort_users as retention
from a join s using (cohort_week) group by cohort_week, weeks_since, cohort_users
"""

TOP_SPENDERS_BY_MONTH_SQL = f"""
with m as (
  select year(visitDate)::int as year, month(visitDate)::int as month, userId,
    {_MONEY}::double as spend, count(*) as visits
  from fct_user_place_interaction
  where userId is not null and visitDate is not null and salesAmount is not null
  group by all
)
select * from (
  select *, row_number() over (partition by year, month order by spend desc, userId)::int
    as user_rank from m
) where user_rank <= 10
"""

USER_PLACE_LOYALTY_SQL = """
with p as (
  select userId, placeID, count(*) as n from fct_user_place_interaction
  where userId is not null and placeID is not null group by userId, placeID
)
select userId, placeID as favourite_place, n as favourite_visits, visits, places,
  n::double / visits as loyalty
from (
  select *, row_number() over (partition by userId order by n desc, placeID) as rn,
    (sum(n) over (partition by userId))::bigint as visits,
    count(*) over (partition by userId) as places
  from p
) where rn = 1
"""

MONTHLY_PLACE_RANK_CHANGE_SQL = f"""
with m as (
  select year(visitDate)::int as year, month(visitDate)::int as month, placeID,
    {_MONEY}::double as revenue
  from fct_user_place_interaction where placeID is not null and visitDate is not null
  group by all
), r as (
  select *, row_number() over (partition by year, month
    order by revenue desc nulls last, placeID)::int as place_rank,
    year * 12 + month as mi from m
)
select a.year, a.month, a.placeID, a.revenue, a.place_rank, b.place_rank as prev_rank,
  (b.place_rank - a.place_rank)::int as rank_change
from r a left join r b on a.placeID = b.placeID and b.mi = a.mi - 1
"""

NEXT_VISIT_SQL = """
select userId, placeID, visitDateTime, insertedDateTime, next_visit_time,
  (epoch(date_trunc('second', next_visit_time)) - epoch(date_trunc('second', visitDateTime)))
    / 3600.0 as gap_hours
from (
  select *, lead(visitDateTime) over (partition by userId order by visitDateTime nulls first,
    placeID nulls first, insertedDateTime nulls first, salesAmount nulls first)
    as next_visit_time
  from fct_user_place_interaction
)
"""

_SPEND_BY = """
with pairs as (select distinct userId, {expr} as {name} from users where userId is not null),
f as (
  select userId, count(*) as v, sum(try_cast(salesAmount as decimal(38,9))) as s,
    count(salesAmount) as c
  from fct_user_place_interaction where userId is not null group by userId
)
select {name}, count(*) as users, sum(v)::bigint as visits, sum(s)::double as spend,
  case when sum(c) > 0 then sum(s)::double / sum(c) end as avg_spend
from pairs join f using (userId) group by {name}
"""
SPEND_BY_BUDGET_SQL = _SPEND_BY.format(expr="budget", name="budget")
SPEND_BY_BIRTH_DECADE_SQL = _SPEND_BY.format(
    expr="(floor(birth_year / 10) * 10)::int", name="decade"
)
