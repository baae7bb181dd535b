"""Upkeep of a store: compaction, erasure, pruned appends, and tables after a job broke off."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from starloom.operators.mentions import without_mentions
from starloom.plans import merges, privacy, storage
from starloom.sources import recovery
from starloom.sources.partitions import in_partitions
from starloom.sources.schemas import FACT_SCHEMA, PARTITION_COLUMNS
from starloom.sources.tables import read_table, staged_overwrite, table_path
from tests.helpers import same_rows

FACTS = "fct_user_place_interaction"


def fact(user, place, day, part=None, amount=5.0):
    part = part or (day and (day.year, day.month, day.day)) or (None, None, None)
    return (user, place, 1, 1, 1, amount, day, None, None, *part)


@pytest.fixture
def store(spark, tmp_path):
    """Days with several files each, one with a single file, and facts without a day."""
    rows = [fact(f"U{i}", i, dt.date(2025, 1, 1 + i % 3)) for i in range(60)] + [fact("U1", 1, None), fact(None, 2, None, (2025, 2, 30))]
    df = spark.createDataFrame(rows * 2, FACT_SCHEMA).repartition(4)
    df.write.partitionBy(*PARTITION_COLUMNS).parquet(table_path(str(tmp_path), FACTS))
    one = spark.createDataFrame([fact("U9", 9, dt.date(2025, 3, 1))], FACT_SCHEMA).coalesce(1)
    one.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table_path(str(tmp_path), FACTS))
    return str(tmp_path)


def files(store):
    top = table_path(store, FACTS)
    return {os.path.join(d, f) for d, _, names in os.walk(top) for f in names if f.endswith(".parquet")}


def test_compaction_keeps_rows_and_leaves_tidy_partitions_alone(spark, store):
    rows, before = read_table(spark, store, FACTS).collect(), files(store)
    report = storage.compact_facts(spark, store).collect()
    assert same_rows(read_table(spark, store, FACTS).collect(), rows)
    assert sum(r.rows for r in report) == len(rows) and sum(r.files_before for r in report) == len(before)
    assert {r.files_after for r in report} == {1}
    assert {f for f in before if "month=3/" in f} <= files(store)
    tidy = files(store)
    again = storage.compact_facts(spark, store).collect()
    assert files(store) == tidy and all(r.files_before == 1 for r in again)


def test_large_partitions_keep_several_files(spark, store):
    rows = read_table(spark, store, FACTS).collect()
    report = storage.compact_facts(spark, store, target_bytes=4_000).collect()
    assert same_rows(read_table(spark, store, FACTS).collect(), rows)
    assert all(r.files_after <= r.files_before for r in report)


def test_nothing_is_replaced_if_rows_are_missing(spark, store):
    rows, before = read_table(spark, store, FACTS).collect(), files(store)
    some = read_table(spark, store, FACTS).limit(5)
    with pytest.raises(RuntimeError):
        recovery.replace_partitions(spark, table_path(store, FACTS), some, expected=len(rows))
    assert files(store) == before


def test_a_table_that_was_being_replaced_is_restored(spark, tmp_path, monkeypatch):
    """The job stops after Spark has deleted the old table."""
    target = table_path(str(tmp_path), "users")
    spark.range(5).write.parquet(target)
    monkeypatch.setattr("starloom.sources.tables.remove_own_path", lambda *_: None)
    staged_overwrite(spark, spark.range(7), target)
    shutil.rmtree(target)
    recovery.restore_table(spark, target)
    assert spark.read.parquet(target).count() == 7
    spark.range(3).write.mode("overwrite").parquet(target)
    os.remove(f"{target}/_SUCCESS")
    recovery.restore_table(spark, target)  # a copy serves once only
    assert spark.read.parquet(target).count() == 3


def test_partitions_that_were_being_replaced_are_restored(spark, store, monkeypatch):
    """The job stops after one of its partitions has been deleted."""
    rows = read_table(spark, store, FACTS).collect()
    monkeypatch.setattr(recovery, "remove_own_path", lambda *_: None)
    storage.compact_facts(spark, store)
    shutil.rmtree(f"{table_path(store, FACTS)}/year=2025/month=1/day=2")
    assert same_rows(recovery.stored_table(spark, store, FACTS).collect(), rows)
    assert same_rows(recovery.stored_table(spark, store, FACTS).collect(), rows)


def test_appends_open_the_days_of_the_batch_and_of_misplaced_facts(spark, store):
    """A stored fact in the partition of another day still counts as stored."""
    day = dt.date(2025, 3, 1)
    storage.append_to_store(spark, store, spark.createDataFrame([fact("M", 1, day, (2025, 1, 3))], FACT_SCHEMA))
    batch = [fact("M", 1, day), fact("new", 1, day), fact("U9", 9, day), fact("U1", 1, None), fact(None, 2, None), fact("U1", 2, None)]
    plan = storage.facts_of_days(spark, store, [day])._jdf.queryExecution().toString()
    assert "PartitionFilters: [concat_ws" in plan
    for want in ({"new", "U1"}, set()):
        added = merges.append_facts_in_store(spark, store, spark.createDataFrame(batch, FACT_SCHEMA))
        assert {r.userId for r in added.collect()} == want
    storage.repair_fact_partitions(spark, store)
    assert storage.misplaced_facts(spark, store).isEmpty()
    assert read_table(spark, store, FACTS).where(in_partitions(["2025/3/1"]) & F.expr("userId = 'M'")).count() == 1


IDS = ["U7", "U 17", "x-1", "?!", "é", "U7", "(a+b)*", " ", None, "a\\E"]
LINES = [
    '{"userId": "U7"}', '{"userId": "U77"}', "aU7", "U7a", "_U7_", "bad line U7", "u7", "U 17.", "U 178", "x-1", "xx-1", "?!", "a?!", "?!b",
    "é", "ée", "+é+", "f((a+b)*)", "(a+b)", None, "", "line\nU7\n", "a\\E.", "a\\Eb",
]


def test_lines_that_mention_a_name(spark):
    """Made-up ids and lines, compared with one search for each id and line."""
    names, lines = spark.createDataFrame([(i,) for i in IDS], "id string"), spark.createDataFrame([(t, 1) for t in LINES * 2], "body string, _name int")
    asked = [i for i in IDS if i and i.strip()]
    named = lambda t: any(re.search(f"(?<![A-Za-z0-9]){re.escape(i)}(?![A-Za-z0-9])", t) for i in asked)
    got = without_mentions(lines, "body", names.where("trim(id) <> ''"), "id").collect()
    assert sorted(r.body or "-" for r in got) == sorted(t or "-" for t in LINES * 2 if t is None or not named(t))


def test_erased_users_are_gone_from_every_table(spark, small, tmp_path):
    store = str(tmp_path)
    for name in (*privacy.USER_TABLES, privacy.LINES):
        rows = read_table(spark, small, name).write
        (rows.partitionBy(*PARTITION_COLUMNS) if name == FACTS else rows).parquet(table_path(store, name))
    users = [r[0] for r in read_table(spark, small, FACTS).where("userId IS NOT NULL").select("userId").distinct().limit(20).collect()]
    requests = spark.createDataFrame([(f" {u}  ",) for u in users] + [(None,), ("  ",)], "userId string")
    before = {name: read_table(spark, small, name).collect() for name in (*privacy.USER_TABLES, privacy.LINES)}
    report = {r.table_name: r for r in privacy.erase_users(spark, store, requests).collect()}
    for name, rows in before.items():
        if name == privacy.LINES:
            goes = lambda r: any(re.search(f"(?<![A-Za-z0-9]){re.escape(u)}(?![A-Za-z0-9])", r.body) for u in users)
        else:
            goes = lambda r: r.userId is not None and r.userId.strip(" ") in users
        rest = [r for r in rows if not goes(r)]
        assert same_rows(read_table(spark, store, name).select(*rows[0].__fields__).collect(), rest), name
        assert (report[name].rows_before, report[name].removed, report[name].rows_after) == (len(rows), len(rows) - len(rest), len(rest))
    assert all(r.removed == 0 for r in privacy.erase_users(spark, store, requests).collect())
