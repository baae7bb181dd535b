"""Merges and comparisons of tables with NULLs, and how often they shuffle rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import first_per_key, without_keys_of
from starloom.plans.withdraw import row_changes


@pytest.fixture
def no_broadcast(spark):
    """Joins the few rows of a test as large tables are joined."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_keys_are_shuffled_once_and_null_equals_null(spark, no_broadcast):
    stored = spark.createDataFrame([(1, "a"), (1, None), (None, "a"), (None, None), (None, None), (2, "b")], "k int, t string")
    other = spark.createDataFrame([(None, None), (1, None), (1, None), (3, "c")], "k int, t string")
    left = without_keys_of(stored, other, ["k", "t"])
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "a"), (2, "b"), (None, "a")]
    assert without_keys_of(stored, stored.where("k = 1"), ["k", "t"]).count() == 4
    plan = without_keys_of(stored, other, ["k", "t"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_first_per_key_takes_names_and_expressions(spark):
    rows = spark.createDataFrame([("u", 2, 5), ("u", None, 7), ("u", 1, 9), ("u", 1, 8)], "k string, a int, b int")
    named = first_per_key(rows, ["k"], [F.col("a").isNull(), "a"])
    assert named.columns == rows.columns
    assert named.collect() == first_per_key(rows, ["k"], [F.col("a").isNull(), F.col("a")]).collect() == [("u", 1, 8)]


def test_changes_tell_null_columns_apart_and_count_repeats(spark):
    before = spark.createDataFrame([(1, None), (None, 1), (5, 5), (5, 5), (5, 5)], "a int, b int")
    after = spark.createDataFrame([(1, None), (1, None), (5, 5)], "a int, b int")
    assert tuple(row_changes(before, after).first()) == (5, 3, 3, 1)
    assert tuple(row_changes(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0)
