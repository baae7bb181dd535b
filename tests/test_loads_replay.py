"""The one-pass loads equal applying the deliveries one at a time, oldest first.

The replay below is a plain Python loop over deliveries, as if one load ran per
delivery; the loads fold every delivery in one Spark pass.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starloom.plans import loads
from starloom.plans.cleaning import clean_profiles, visit_candidates
from starloom.sources.schemas import PARTITION_COLUMNS, USERS_COLUMNS
from starloom.sources.tables import read_table, table_path

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
SPACE = " \t\n\x0b\f\r"


def place_key(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    return int(float(t)) if NUMBER.fullmatch(t) else None


def tag_rows(key, values):
    if values is None:
        return [(key, "unknown")]
    return [(key, None if v is None else v.replace("-", "_").lower()) for v in values]


def seed(spark, source, store, tables):
    for name in tables:
        df = read_table(spark, source, name)
        writer = df.write.mode("errorifexists")
        if name == "fct_user_place_interaction":
            writer = writer.partitionBy(*PARTITION_COLUMNS)
        writer.parquet(table_path(store, name))


def replay_replace(stored, deliveries):
    for batch in deliveries:
        keys = {k for k, _ in batch}
        stored = [r for r in stored if r[0] not in keys] + batch
    return stored


def srt(rows):
    return sorted(rows, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def test_place_load_equals_replay(spark, small, tmp_path):
    store = str(tmp_path / "store")
    seed(spark, small, store, ["place_cuisines", "place_payment_methods", "place_parking"])
    feed = read_table(spark, small, "place_details")
    records = [r.asDict() for r in feed.collect()]
    order = sorted({(r["landed_at"], r["source_file"]) for r in records})
    expected = {}
    for list_col, table in (
        ("servedCuisines", "place_cuisines"),
        ("acceptedPayments", "place_payment_methods"),
        ("parkingType", "place_parking"),
    ):
        stored = [tuple(r) for r in read_table(spark, small, table).collect()]
        batches = [
            [row for r in records if (r["landed_at"], r["source_file"]) == d
             for row in tag_rows(place_key(r["placeId"]), r[list_col])]
            for d in order
        ]
        expected[table] = srt(replay_replace(stored, batches))
    got = loads.load_places(spark, store, feed).collect()
    for table, rows in expected.items():
        assert srt([(r.placeId, r.tag) for r in got if r.bridge == table]) == rows, table


def test_user_load_equals_replay(spark, small, tmp_path):
    store = str(tmp_path / "store")
    tables = ["users", "user_cuisines", "user_payment_methods", "fct_user_place_interaction"]
    seed(spark, small, store, tables)
    feed = read_table(spark, small, "user_details")
    order = sorted({(r.landed_at, r.source_file) for r in feed.select("landed_at", "source_file").collect()})

    cleaned = [r.asDict() for r in clean_profiles(feed).collect()]
    users = [tuple(r) for r in read_table(spark, small, "users").collect()]
    for d in order:
        batch = [tuple(r[c] for c in USERS_COLUMNS) for r in cleaned if (r["landed_at"], r["source_file"]) == d]
        keys = {r[0] for r in batch}
        users = [r for r in users if r[0] not in keys] + batch

    cands = visit_candidates(feed, F.col("landed_at"), "landed_at", "source_file").collect()
    facts = [tuple(r) for r in read_table(spark, small, "fct_user_place_interaction").collect()]
    seen = {(r[0], r[1], r[6]) for r in facts}
    new = []
    for d in order:
        best = {}
        for c in cands:
            if (c.landed_at, c.source_file) != d:
                continue
            key = (c.userId, c.placeID, c.visitDate)
            rank = (
                c.visitDateTime is None, c.visitDateTime,
                (c.salesAmount is not None, c.salesAmount or 0.0),
                (c.foodRating is not None, c.foodRating or 0),
                (c.restRating is not None, c.restRating or 0),
                (c.serviceRating is not None, c.serviceRating or 0),
            )
            if key not in best or rank < best[key][0]:
                best[key] = (rank, c)
        for key, (_, c) in best.items():
            if key not in seen:
                seen.add(key)
                new.append(key)

    counts = {r.table_name: r for r in loads.load_users(spark, store, feed).collect()}
    assert counts["users"].rows == len(users)
    got_users = [tuple(r) for r in read_table(spark, store, "users").collect()]
    assert srt(got_users) == srt(users)
    got_facts = read_table(spark, store, "fct_user_place_interaction")
    assert counts["fct_user_place_interaction"].new_rows == len(new)
    assert got_facts.count() == len(facts) + len(new)


@pytest.mark.parametrize("table", ["place_cuisines"])
def test_place_load_is_idempotent(spark, small, tmp_path, table):
    store = str(tmp_path / "store")
    seed(spark, small, store, ["place_cuisines", "place_payment_methods", "place_parking"])
    feed = read_table(spark, small, "place_details")
    first = srt([tuple(r) for r in loads.load_places(spark, store, feed).collect()])
    second = srt([tuple(r) for r in loads.load_places(spark, store, feed).collect()])
    assert first == second
