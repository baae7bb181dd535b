"""Results stay whole and exact when one key holds a third of the rows, and the hot
key is pre-aggregated before it is shuffled.

The rows are generated for the test: one user with a third of all visits, a NULL
user with many more, and a long tail of users with a few visits each.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.gaps import mean_gap_hours, with_next_event
from starloom.operators.merge import first_per_key, latest_rows_per_key
from starloom.operators.numbering import SLICE, in_slices, numbered
from starloom.operators.ranking import ranked
from starloom.plans import graph, tags


def skewed_visits(spark, n=9000, seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            user = "HOT"
        elif i % 7 == 0:
            user = None
        else:
            user = f"U{rng.randrange(400)}"
        when = base + dt.timedelta(minutes=rng.randrange(60 * 24 * 30))
        rows.append((user, rng.randrange(5), when, float(rng.randrange(1000)) / 10))
    return spark.createDataFrame(rows, "userId string, placeID int, ts timestamp, amount double"), rows


@pytest.fixture
def many_slices(spark):
    """Keeps Spark from joining the small slices of a test into one."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_first_per_key_is_exact_and_pre_aggregated(spark):
    df, rows = skewed_visits(spark)
    out = first_per_key(df, ["userId"], [F.col("ts"), F.col("amount")])
    assert "partial_min" in plan(out)
    want = {}
    for r in rows:
        key = r[0]
        if key not in want or (r[2], r[3], r[1]) < (want[key][2], want[key][3], want[key][1]):
            want[key] = r
    got = {r.userId: (r.userId, r.placeID, r.ts, r.amount) for r in out.collect()}
    assert got == want


def test_latest_rows_keep_every_tied_row(spark):
    df, rows = skewed_visits(spark)
    df = df.withColumn("day", F.to_date("ts"))
    out = latest_rows_per_key(df, ["userId"], ["day"]).collect()
    last_day = {}
    for r in rows:
        last_day[r[0]] = max(last_day.get(r[0], r[2].date()), r[2].date())
    want = sorted((r[0] or "", r[2]) for r in rows if r[2].date() == last_day[r[0]])
    assert sorted((r.userId or "", r.ts) for r in out) == want


def test_mean_gap_matches_consecutive_differences(spark):
    df, rows = skewed_visits(spark)
    got = {r.userId: r.avg_hrs for r in mean_gap_hours(df, "userId", "ts").collect()}
    per_user = {}
    for r in rows:
        per_user.setdefault(r[0], []).append(r[2])
    for user, times in per_user.items():
        times.sort()
        if len(times) == 1:
            assert got[user] == -9994.0
        else:
            gaps = [(b - a).total_seconds() / 3600 for a, b in zip(times, times[1:])]
            assert abs(got[user] - sum(gaps) / len(gaps)) < 1e-9


def test_next_event_matches_sorted_order(spark, many_slices):
    df, rows = skewed_visits(spark)
    order = [F.col("ts").asc_nulls_first(), F.col("placeID"), F.col("amount")]
    out = with_next_event(df, "userId", order, "ts").collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r[0], []).append(r)
    want = []
    for user, rs in per_user.items():
        rs.sort(key=lambda r: (r[2], r[1], r[3]))
        for a, b in zip(rs, rs[1:] + [None]):
            want.append((user or "", a[2], a[1], a[3], b[2] if b else None))
    got = [(r.userId or "", r.ts, r.placeID, r.amount, r.next_visit_time) for r in out]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_numbering_equals_row_number_for_a_dominant_group(spark, many_slices):
    df, _ = skewed_visits(spark)
    order = [F.col("ts").desc_nulls_last(), F.col("placeID"), F.col("amount")]
    got = numbered(df, ["userId"], order, "n")
    want = ranked(df, ["userId"], order, "n")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    assert in_slices(df, ["userId"], order).where("userId = 'HOT'").select(SLICE).distinct().count() > 1


def test_next_event_within_one_busy_day(spark, many_slices):
    rows = [("HOT", i % 3, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i)) for i in range(5000)]
    rows += [("HOT", 1, None), ("HOT", 2, None)]
    df = spark.createDataFrame(rows, "userId string, placeID int, ts timestamp").repartition(4)
    out = with_next_event(df, "userId", [F.col("ts").asc_nulls_first(), F.col("placeID")], "ts")
    got = {(r.placeID if r.ts is None else r.ts): r.next_visit_time for r in out.collect()}
    times = [r[2] for r in rows[:5000]]
    assert got == {1: None, 2: times[0], **dict(zip(times, times[1:] + [None]))}


@pytest.fixture
def small_parts(spark, monkeypatch):
    """Bounds what a task gets so tightly that the few rows of a test need several tasks."""
    names = ["advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize", "coalescePartitions.parallelismFirst"]
    keys = [f"spark.sql.adaptive.{n}" for n in names]
    before = [spark.conf.get(k, None) for k in keys]
    monkeypatch.setattr(session, "PARTITION_BYTES", "2k", raising=False)
    spark.conf.unset(keys[0])
    spark.conf.set(keys[1], "1k")
    spark.conf.set(keys[2], "false")
    yield
    for k, value in zip(keys, before):
        spark.conf.unset(k) if value is None else spark.conf.set(k, value)


@pytest.mark.parametrize("job", [graph.place_pair_co_visits_job, tags.user_cuisine_affinity_job])
def test_a_task_gets_a_bounded_part_of_the_rows(spark, small, small_parts, job):
    assert job(spark, small).rdd.getNumPartitions() > 1
