"""Options of bridge building and of replacing by key."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.bridge import build_bridge
from starloom.operators.merge import replace_by_key


def test_distinct_bridge_rows(spark):
    feed = spark.createDataFrame(
        [(1, ["Bar", "bar", None, None]), (1, ["bar"]), (2, None), (2, None), (3, [])], "id long, tags array<string>"
    )

    def rows(**options):
        return sorted(build_bridge(feed, F.col("id"), "id", "tags", "tag", **options).collect(), key=str)

    assert len(rows()) == 7
    assert rows(distinct=True) == [(1, "bar"), (1, None), (2, "unknown")]


def test_a_delivered_key_without_rows_is_cleared_on_request(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d")], "id long, tag string")
    batch = spark.createDataFrame([(1, "new")], "id long, tag string")
    delivered = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    assert sorted(replace_by_key(stored, batch, ["id"], delivered).collect()) == [(1, "new"), (3, "d")]
    assert replace_by_key(stored, batch, ["id"]).count() == 4
