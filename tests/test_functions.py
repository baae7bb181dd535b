"""Column expressions: normalisers, lenient numbers, visit time parsing, gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import numbers, temporal
from starloom.functions import (
    hours_between,
    lenient_double,
    lenient_float,
    lenient_int,
    lenient_long,
    normalize_category,
    normalize_tag,
    slice_parts_mismatch,
    visit_date,
    visit_instant,
)


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tag_normaliser_keeps_spaces_and_nulls(spark):
    raw = ["Fast-Food", "FAST-FOOD", "Fast_Food", "fast food", "Bar ", None, ""]
    assert one_column(spark, raw, normalize_tag) == [
        "fast_food", "fast_food", "fast_food", "fast food", "bar ", None, "",
    ]


def test_category_normaliser(spark):
    raw = ["?", "Social Drinker", "Hard-Worker", " a\tb\nc\x0bd\x0ce\rf ", "x ", "??", None, ""]
    assert one_column(spark, raw, normalize_category) == [
        "unknown", "social_drinker", "hard_worker", "_a_b_c_d_e_f_", "x ",
        "unknownunknown", None, "",
    ]


def test_lenient_numbers(spark):
    raw = ["1987.0", " 1990 ", "69.5kg", "1,77", "?", "", None, "3.1e+01", "-2.5", "\t7\n", "1d", ".5"]
    assert one_column(spark, raw, lenient_int) == [1987, 1990, None, None, None, None, None, 31, -2, 7, None, 0]
    assert one_column(spark, raw, lenient_double) == [
        1987.0, 1990.0, None, None, None, None, None, 31.0, -2.5, 7.0, None, 0.5,
    ]
    assert one_column(spark, ["200123.0", " 200123", "?"], lenient_long) == [200123, 200123, None]
    heights = one_column(spark, ["1.77", "177"], lenient_float)
    assert heights[0] == pytest.approx(1.77, rel=1e-6) and heights[1] == 177.0


def test_visit_date_and_instant(spark):
    raw = [
        "2025-03-04 09:05:00",
        "2025-3-4 9:05:00",
        "2025-03-04T09:05:00Z",
        "2025-03-04 01:05:00+02:00",
        "2025-03-04",
        "2025-02-30 10:00:00",
        "N/A",
        None,
        "2025-03-04 09:05:00.123456",
    ]
    days = one_column(spark, raw, visit_date)
    assert days == [
        dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 4),
        dt.date(2025, 3, 4), None, None, None, dt.date(2025, 3, 4),
    ]
    instants = one_column(spark, raw, visit_instant)
    assert instants[0] == dt.datetime(2025, 3, 4, 9, 5)
    assert instants[1] == dt.datetime(2025, 3, 4, 9, 5)
    assert instants[3] == dt.datetime(2025, 3, 3, 23, 5)
    assert instants[4] == dt.datetime(2025, 3, 4, 0, 0)
    assert instants[5] is None and instants[6] is None and instants[7] is None
    assert instants[8] == dt.datetime(2025, 3, 4, 9, 5, 0, 123456)


def test_slicing_mismatch_flags_unpadded_text(spark):
    df = spark.createDataFrame(
        [("2025-03-04 09:00:00",), ("2025-3-4 9:05:00",), (None,), ("N/A",)], "t string"
    )
    out = df.select(slice_parts_mismatch("t", visit_date("t"))).collect()
    assert [r[0] for r in out] == [False, True, None, True]


def test_gap_cuts_to_whole_seconds_first(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 0, 1, 900000), dt.datetime(2025, 1, 1, 0, 0, 3, 100000))],
        "a timestamp, b timestamp",
    )
    assert df.select(hours_between("a", "b")).first()[0] == pytest.approx(2 / 3600)


def test_large_keys_and_bare_times(spark):
    texts = ["9007199254740993", "1.9", "10:22:21", "2025-03-04\n", "2025-03-04 10:22:21"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        numbers.lenient_long("t"), temporal.visit_date("t").cast("string"), temporal.visit_instant("t").cast("string")
    ).collect()
    assert [r[0] for r in rows[:2]] == [9007199254740993, 1]
    assert [tuple(r[1:]) for r in rows[2:]] == [(None, None), (None, None), ("2025-03-04", "2025-03-04 10:22:21")]
