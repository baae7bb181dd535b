"""The forecast of who returns, against giving every user the true share."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.plans.returning import FIRST_DAY, LAST_DAY, predict_return
from starloom.sources.tables import read_table


def test_better_than_the_true_share_for_all(spark, data_dir):
    facts = read_table(spark, os.path.join(data_dir, "sf0.01"), "fct_user_place_interaction")
    rows = predict_return(facts).collect()
    seen = [(r.userId, r.visitDate) for r in facts.collect() if r.userId is not None and r.visitDate is not None]
    came_back = {u for u, d in seen if FIRST_DAY <= d <= LAST_DAY}
    assert sorted(r.userId for r in rows) == sorted({u for u, d in seen if d < FIRST_DAY})
    assert all(r.returned == (r.userId in came_back) and 0 <= r.probability <= 1 for r in rows)
    error = lambda of: sum((of(r) - r.returned) ** 2 for r in rows) / len(rows)
    share = sum(r.returned for r in rows) / len(rows)
    assert error(lambda r: r.probability) <= 0.95 * error(lambda r: share)

    early = predict_return(facts.where(F.col("visitDate") < F.lit(FIRST_DAY))).collect()
    near = {r.userId: round(r.probability, 6) for r in early}
    assert near == {r.userId: round(r.probability, 6) for r in rows}


def test_nothing_to_learn_from(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    assert predict_return(facts.limit(0)).count() == 0
