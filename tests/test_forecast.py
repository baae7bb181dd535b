"""The forecast of visits against always expecting a place's mean."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.forecast import FIRST_DAY, LAST_DAY, forecast_place_visits
from starloom.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_error_is_that_of_the_mean_at_most(spark, data_dir, scale):
    facts = read_table(spark, os.path.join(data_dir, scale), "fct_user_place_interaction")
    rows = forecast_place_visits(facts).collect()
    seen = [(r.placeID, r.visitDate) for r in facts.collect() if r.placeID is not None and r.visitDate is not None]
    early = [(p, d) for p, d in seen if d < FIRST_DAY]
    days = (max(d for _, d in early) - min(d for _, d in early)).days + 1
    mean, count = {}, {}
    for p, _ in early:
        mean[p] = mean.get(p, 0) + 1 / days
    for key in seen:
        count[key] = count.get(key, 0) + 1
    assert len(rows) == len(mean) * ((LAST_DAY - FIRST_DAY).days + 1) == len({(r.placeID, r.visitDate) for r in rows})
    assert all(r.visits == count.get((r.placeID, r.visitDate), 0) and r.predicted >= 0 for r in rows)
    error = lambda of: math.sqrt(sum((of(r) - r.visits) ** 2 for r in rows) / len(rows))
    assert error(lambda r: r.predicted) <= 1.02 * error(lambda r: mean[r.placeID])

    expected = lambda df: {(r.placeID, r.visitDate): r.predicted for r in forecast_place_visits(df).collect()}
    assert expected(facts.where(F.col("visitDate") < F.lit(FIRST_DAY))) == {(r.placeID, r.visitDate): r.predicted for r in rows}


def test_no_earlier_visits(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    assert forecast_place_visits(facts.where(F.col("visitDate") >= F.lit(FIRST_DAY))).count() == 0
