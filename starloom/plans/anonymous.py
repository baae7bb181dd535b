"""Visits for partners outside the company, in groups too large to single out a guest."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.merge import agreed
from starloom.sources.tables import read_table

log = logging.getLogger(__name__)

#: Fewest guests that a released group may have.
LEAST_GUESTS = 10
SHOWN = ("placeID", "year", "month", "birth_decade", "marital_status")
#: What each level hides, besides what the level before it hides.
HIDDEN = ((), ("marital_status",), ("birth_decade",), ("placeID",))
MEASURES = ("foodRating", "salesAmount")


def anonymous_visits(facts: DataFrame, users: DataFrame, k: int = LEAST_GUESTS) -> tuple[DataFrame, DataFrame]:
    """The released visits, and those withheld.

    Visits are grouped by place, month and two answers of the guest's profile. Groups of at least
    ``k`` guests are released at level 0. The others are grouped again with one column less
    at each further level, and are withheld if even the month has too few of them. A released
    row has ``level``, the columns of ``SHOWN`` (NULL where hidden), and ``MEASURES``; never the
    guest. Stored rows of a user that disagree on an answer count as no answer.
    """
    people = users.where(F.col("userId").isNotNull()).groupBy("userId").agg(
        (F.floor(agreed("birth_year") / 10) * 10).cast("int").alias("birth_decade"),
        agreed("marital_status").alias("marital_status"),
    )
    known = facts.where(" and ".join(f"{c} is not null" for c in ("userId", "placeID", "visitDate")))
    visits = known.select(
        "userId", "placeID", F.year("visitDate").alias("year"), F.month("visitDate").alias("month"), *MEASURES
    )
    left = session.written(visits.join(people, "userId", "left"), "visits")
    released, shown = [], list(SHOWN)
    for level, hidden in enumerate(HIDDEN):
        shown = [c for c in shown if c not in hidden]
        group = F.struct(*shown)  # never NULL itself, so groups with a NULL join like any other
        large = left.groupBy(*shown).agg(F.count_distinct("userId").alias("_guests")).where(F.col("_guests") >= k)
        large = large.select(group.alias("_group"), F.lit(True).alias("_large"))
        judged = session.written(left.withColumn("_group", group).join(large, "_group", "left").drop("_group"), "judged")
        columns = [F.col(c) if c in shown else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in SHOWN]
        released.append(judged.where("_large").select(F.lit(level).alias("level"), *columns, *MEASURES))
        left = judged.where("_large is null").drop("_large")
    return reduce(DataFrame.unionByName, released), left


def anonymous_visits_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the released visits as a table of their own and return it as read back; the number
    of withheld visits is logged."""
    session.prepare(spark)
    released, withheld = anonymous_visits(
        read_table(spark, root, "fct_user_place_interaction"), read_table(spark, root, "users")
    )
    log.info("%d visits withheld", withheld.count())
    return session.written(released, "anonymous-visits")


# Reference SQL (DuckDB dialect, tables as views under their names).


def _level_sql(level: int) -> str:
    hidden = [c for part in HIDDEN[: level + 1] for c in part]
    shown = [c for c in SHOWN if c not in hidden]
    same = " and ".join(f"g.{c} is not distinct from r.{c}" for c in shown)
    return f"""
g{level} as (
  select {', '.join(shown)} from r{level} group by all having count(distinct userId) >= {LEAST_GUESTS}
), r{level + 1} as (select * from r{level} r where not exists (select 1 from g{level} g where {same})),
out{level} as (
  select {level} as level, {', '.join(c if c in shown else f'null as {c}' for c in SHOWN)}, foodRating, salesAmount
  from r{level} r where exists (select 1 from g{level} g where {same})
)"""


ANONYMOUS_VISITS_SQL = f"""
with people as (
  select userId,
    case when min(birth_year) = max(birth_year) then min(birth_year) // 10 * 10 end as birth_decade,
    case when min(marital_status) = max(marital_status) then min(marital_status) end as marital_status
  from users where userId is not null group by userId
), r0 as (
  select userId, placeID, year(visitDate) as year, month(visitDate) as month, birth_decade, marital_status,
    foodRating, salesAmount
  from fct_user_place_interaction left join people using (userId)
  where userId is not null and placeID is not null and visitDate is not null
), {', '.join(map(_level_sql, range(len(HIDDEN))))}
{' union all '.join(f'select * from out{level}' for level in range(len(HIDDEN)))}
"""
