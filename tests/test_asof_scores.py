"""As-of joins against a search in each key's states, scores in the presence of many ties, and
the laws of reconciliation."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.asof import with_latest_state
from starloom.operators.numbering import SLICE, in_slices
from starloom.operators.scoring import score, score_bounds
from starloom.plans import merges, reconcile
from starloom.sources.tables import read_table


@pytest.fixture
def many_slices(spark):
    """Small tables would otherwise end up in one slice."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def moment(hours):
    return hours if hours is None else dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


def test_latest_state_equals_a_search(spark, many_slices):
    """One key has most rows, so it lies in several slices; times and rows repeat."""
    rng = random.Random(4)
    keys = ["busy"] * 8 + ["a", "b", None]
    events = [(rng.choice(keys), rng.choice([None, *range(300)]), k) for k in range(3_000)] * 2
    states = sorted({(rng.choice(keys), rng.choice([None, *range(5, 300, 7)])) for _ in range(200)}, key=str)
    left = spark.createDataFrame([(k, moment(t), n) for k, t, n in events], "who string, at timestamp, n int").repartition(4)
    right = spark.createDataFrame([(k, moment(t), f"{k}{t}") for k, t in states], "who string, since timestamp, what string")
    known = {}
    for k, t in states:
        if k is not None and t is not None:
            known.setdefault(k, []).append(t)

    def latest(k, t):
        times = [x for x in known.get(k, ()) if t is not None and x <= t]
        return f"{k}{max(times)}" if times else None

    found = with_latest_state(left, right, "who", "at", "since", "was").select("who", "at", "n", "was.what").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((k, moment(t), n, latest(k, t))) for k, t, n in events)
    slices = in_slices(left, ["who"], [F.col("at")]).where("who = 'busy'").select(SLICE).distinct().count()
    assert slices > 1


def test_equal_values_share_a_score(spark, many_slices):
    values = [7.0] * 700 + [float(k % 90) for k in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    found = {r.v: r.s for r in df.select("v", score("v", score_bounds(df, "v", 5)).alias("s")).distinct().collect()}
    assert found == {v: 1 + 5 * sum(x < v for x in values) // len(values) for v in values}
    assert score_bounds(df.limit(0), "v", 5) == []


def test_after_a_load_nothing_is_missing(spark, data_dir):
    folder = os.path.join(data_dir, "odd" if os.path.isdir(os.path.join(data_dir, "odd")) else "sf0.001")
    feed, facts = read_table(spark, folder, "user_details"), read_table(spark, folder, "fct_user_place_interaction")
    rows = reconcile.reconcile_facts(feed, facts).collect()
    assert any(r.missing for r in rows) and all(r.delivered - r.missing == r.stored - r.stored_only for r in rows)
    batch = merges.flatten_facts(feed).checkpoint()
    loaded = facts.unionByName(merges.new_facts(facts, batch))
    assert all(r.missing == 0 and r.missing_revenue is None for r in reconcile.reconcile_facts(feed, loaded).collect())
