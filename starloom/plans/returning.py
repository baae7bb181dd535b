"""How likely each user is to visit again in the coming month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
#: Spans of days, up to the day of the forecast, in which a user's visits are counted.
SPANS = (14, 30, 60)
FEATURES = ["days", "rate", "gone", *[f"last_{n}" for n in SPANS]]


def _users_before(visits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each user with a visit before ``first``: ``returned`` by ``last``, and what the earlier
    visits tell, on scales that suit a linear model."""
    day, start = F.col("visitDate"), F.lit(first)
    earlier = lambda value: F.when(day < start, value)
    count = lambda when: F.count(F.when(when & (day < start), F.lit(1)))
    log = lambda c: F.log1p(c.cast("double"))
    since, latest = F.min(earlier(day)), F.max(earlier(day))
    visit_days = count(F.lit(True))
    measured: list[Column] = [
        log(visit_days).alias("days"),
        (visit_days / F.date_diff(start, since)).alias("rate"),
        log(F.date_diff(start, latest)).alias("gone"),
        *[log(count(day >= F.date_sub(start, n))).alias(f"last_{n}") for n in SPANS],
    ]
    returned = F.coalesce(F.max(day.between(start, F.lit(last))), F.lit(False)).alias("returned")
    return visits.groupBy("userId").agg(returned, *measured).where(F.col("days") > 0)


def predict_return(facts: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """``userId, returned, probability`` for every user with a visit before ``first``.

    A logistic regression learns from the time just before, as long as the one to forecast:
    who came back then, told from the visits before that. Visits from ``first`` on have no
    influence on ``probability``. If earlier visits are too few to learn from (everyone came
    back, or no one), the share of users who came back is the probability for all, or a half
    if there is none.
    """
    known = facts.where(F.col("userId").isNotNull() & F.col("visitDate").isNotNull())
    days = session.written(known.select("userId", "visitDate").distinct(), "user-days")
    span = last - first
    past = days.where(F.col("visitDate") < F.lit(first))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lesson = _users_before(past, first - span - dt.timedelta(days=1), first - dt.timedelta(days=1))
    lesson = session.written(lesson.withColumn("label", F.col("returned").cast("double")), "lesson")
    users = _users_before(days, first, last)
    share = lesson.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return users.select("userId", "returned", F.lit(0.5 if share is None else share).alias("probability"))
    model = LogisticRegression(regParam=1e-3).fit(vector.transform(lesson))
    scored = model.transform(vector.transform(users))
    return scored.select("userId", "returned", vector_to_array("probability")[1].alias("probability"))


def predict_return_job(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return predict_return(read_table(spark, root, "fct_user_place_interaction"))
