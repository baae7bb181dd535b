"""Approximate answers within their bounds, graph jobs against brute force, and the
models against simple baselines."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom import session
from starloom.operators.graph import connected_components, weighted_pagerank
from starloom.plans import graph, sketches, tags
from starloom.sources.tables import read_table


@pytest.fixture(scope="module")
def facts_rows(spark, data_dir):
    import os

    facts = read_table(spark, os.path.join(data_dir, "sf0.01"), "fct_user_place_interaction")
    return facts, [r.asDict() for r in facts.collect()]


def test_distinct_visitors_within_bounds(facts_rows):
    facts, rows = facts_rows
    exact = defaultdict(set)
    for r in rows:
        if r["placeID"] is not None and r["userId"] is not None:
            exact[r["placeID"]].add(r["userId"])
    got = {r.placeID: r.visitors_estimate for r in sketches.approx_distinct_users_by_place(facts).collect()}
    errors = [abs(got[p] - len(exact.get(p, ()))) for p in got]
    within = sum(e <= max(0.05 * len(exact.get(p, ())), 2) for p, e in zip(got, errors))
    assert within >= 0.99 * len(got)


def test_daily_distinct_users_within_bounds(facts_rows):
    facts, rows = facts_rows
    exact = defaultdict(set)
    for r in rows:
        if r["visitDate"] is not None and r["userId"] is not None:
            exact[r["visitDate"]].add(r["userId"])
    for r in sketches.approx_daily_distinct_users(facts).collect():
        n = len(exact.get(r.visitDate, ()))
        assert abs(r.users_estimate - n) <= max(0.05 * n, 2)


def test_heavy_hitters(facts_rows):
    facts, rows = facts_rows
    counts = defaultdict(int)
    for r in rows:
        if r["placeID"] is not None:
            counts[r["placeID"]] += 1
    n = sum(counts.values())
    got = {r.placeID: r.visits_estimate for r in sketches.heavy_hitter_places(facts).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n for p in got)
    assert 200000 in got


def test_quantiles_within_rank_error(spark, data_dir, facts_rows):
    import os

    facts, rows = facts_rows
    cuisines = read_table(spark, os.path.join(data_dir, "sf0.01"), "place_cuisines")
    pairs = defaultdict(set)
    for r in cuisines.collect():
        if r.placeId is not None and r.servedCuisines not in (None, "unknown"):
            pairs[r.placeId].add(r.servedCuisines)
    values = defaultdict(list)
    for r in rows:
        if r["salesAmount"] is not None:
            for t in pairs.get(r["placeID"], ()):
                values[t].append(r["salesAmount"])
    for r in tags.approx_spend_quantiles_by_tag(facts, cuisines).collect():
        vals = values[r.servedCuisines]
        n = len(vals)
        assert r.visits == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_components_match_union_find(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    rows = facts.collect()
    nodes = {r.placeID for r in rows if r.placeID is not None}
    groups = defaultdict(set)
    for r in rows:
        if r.userId is not None and r.placeID is not None and r.visitDate is not None:
            groups[(r.userId, r.visitDate)].add(r.placeID)
    edges = [(a, b) for g in groups.values() for a in g for b in g if a < b]
    want = union_find_components(nodes, edges)
    got = {r.placeID: (r.component, r.component_size) for r in graph.place_co_visit_components(facts).collect()}
    assert got == want


def test_place_rank_matches_dense_solution(spark, small):
    facts = read_table(spark, small, "fct_user_place_interaction")
    pairs = graph.place_pair_co_visits(facts).collect()
    nodes = sorted({p.place_a for p in pairs} | {p.place_b for p in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        w[index[p.place_a], index[p.place_b]] = w[index[p.place_b], index[p.place_a]] = p.co_visits
    m = w / w.sum(axis=0, keepdims=True)
    n = len(nodes)
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {row.placeID: row.score for row in graph.place_rank(facts).collect()}
    assert set(got) == set(nodes)
    for node, i in index.items():
        assert got[node] == pytest.approx(r[i], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_rank_takes_few_rounds_on_a_star_with_a_long_tail(spark, monkeypatch):
    rounds = []
    write = session.written
    monkeypatch.setattr(session, "written", lambda df, label: rounds.append(label) or write(df, label))
    pairs = [(0, k, 1.0 + k % 3) for k in range(1, 60)] + [(k, k + 1, 500.0) for k in range(59, 99)]
    got = {r.node: r.score for r in weighted_pagerank(spark.createDataFrame(pairs, "src long, dst long, w double")).collect()}
    assert 0 < rounds.count("ranks") < 45
    w = np.zeros((100, 100))
    for a, b, weight in pairs:
        w[a, b] = w[b, a] = weight
    want = np.linalg.solve(np.eye(100) - 0.85 * w / w.sum(axis=0), np.full(100, 0.0015))
    assert [got[k] for k in range(100)] == pytest.approx(list(want), rel=1e-5)


def test_sketches_of_small_places_stay_small(spark):
    """Map tasks send one sketch for each place, so its size counts."""
    visits = spark.range(20_000).selectExpr("id div 2 AS placeID", "concat('U', id) AS userId")
    one = visits.groupBy("placeID").agg(sketches._sketch(sketches.DISTINCT_RSD).alias("s"))
    assert one.selectExpr("max(length(s))").first()[0] < 100
    assert {tuple(r)[1:] for r in sketches.approx_distinct_users_by_place(visits).collect()} == {(2, 2)}


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(301).withColumnRenamed("id", "node")
    edges = spark.range(299).selectExpr("id AS src", "id + 1 AS dst")
    rows = connected_components(nodes, edges).collect()
    assert {(r.node, r.component) for r in rows} == {(n, 0) for n in range(300)} | {(300, 300)}
