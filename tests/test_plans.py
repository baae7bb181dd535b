"""Plan shape: filters reach the scan, top-k is limited before the shuffle, merges are
anti-joins, and no Python function runs per row."""

from __future__ import annotations

import pytest

from starloom.plans import analytics, cleaning, merges, reports, tags
from starloom.sources.schemas import PARTITION_COLUMNS
from starloom.sources.tables import partition_scan, read_table, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def partitioned_store(spark, small, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("plans"))
    facts = read_table(spark, small, "fct_user_place_interaction")
    facts.write.partitionBy(*PARTITION_COLUMNS).parquet(table_path(store, "fct_user_place_interaction"))
    return store


def test_day_scan_prunes_partitions(spark, partitioned_store):
    facts = read_table(spark, partitioned_store, "fct_user_place_interaction")
    text = plan(partition_scan(facts, "2025-03-15"))
    assert "PartitionFilters" in text and "(year#" in text.split("PartitionFilters")[1][:400]


def test_day_scan_pushes_filters_on_flat_files(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    assert "PushedFilters: [IsNotNull(year)" in plan(partition_scan(facts, "2025-03-15"))


def test_top_k_and_nth_limit_rows_before_the_window(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    bridge = read_table(spark, small, "place_cuisines")
    assert "WindowGroupLimit" in plan(reports.top_places_by_tag(facts, bridge))
    assert "WindowGroupLimit" in plan(reports.nth_place_by_tag(facts, bridge, 3))


def test_revenue_is_summed_per_place_before_the_join(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    bridge = read_table(spark, small, "place_cuisines")
    text = plan(reports.top_places_by_tag(facts, bridge))
    physical = text.split("== Physical Plan ==")[1]
    join_at = physical.find("Join")
    assert "HashAggregate" in physical[join_at:]


def test_visits_are_not_grouped_before_they_are_shuffled_to_their_user(spark, small):
    physical = plan(tags.user_cuisine_affinity_job(spark, small)).split("== Physical Plan ==")[1]
    above_scan = physical[: physical.index("FileScan parquet [userId#")]
    assert "Aggregate" not in above_scan.rsplit("Exchange hashpartitioning(userId#", 1)[1]


def test_merges_are_anti_joins(spark, small):
    stored = read_table(spark, small, "users")
    feed = read_table(spark, small, "user_details")
    assert "LeftAnti" in plan(merges.upsert_users(stored, feed))


def test_scans_read_only_needed_columns(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    text = plan(analytics.daily_place_revenue(facts))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "foodRating" not in read_schema and "insertedDateTime" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        reports.top_places_by_tag_job,
        cleaning.clean_profiles_job,
        cleaning.flatten_facts_job,
        tags.median_spend_by_tag_job,
        analytics.next_visit_job,
    ],
)
def test_no_python_functions_in_plans(spark, small, job):
    text = plan(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text
