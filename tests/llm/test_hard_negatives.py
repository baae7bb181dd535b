"""Hard negatives against scoring all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, number int, block int, anchor_id int"


def rows_of(seed: int):
    """Clusters of whole numbers, equal vectors among them, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-40, 40, (6, 20))
    rows = []
    for k in range(600):
        label = int(rng.integers(0, 6))
        vector = centres[label if rng.random() < 0.8 else 0] + rng.integers(-30, 30, 20) * (rng.random() < 0.9)
        rows.append((k, label, vector.astype(float).tolist()))
    odd = [(None, 1, [1.0] * 20), (1_000, None, [1.0] * 20), (1_010, 1, None), (1_020, 1, [None] * 20), (1_030, 1, [math.nan] * 20)]
    return rows + odd + [(1_040, 1, [math.inf] * 20), (1_050, 2, [90.0] * 15), (1_060, 2, []), (1_070, 77, [5.0] * 20)]


def by_all_pairs(rows, positives=5, negatives=3):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [r for r in rows if None not in r[:2] and usable(r[2])]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([r[2] + [0.0] * (20 - len(r[2])) for r in rows])
    out = []
    for k in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[k]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[k]]
        for p in [j for j in order if labels[j] == labels[k]][:positives]:
            near = [j for j in order if labels[j] != labels[k] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out += [(ids[k], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 13])
def test_equal_to_scoring_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rows = rows_of(1)
    table = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA).repartition(3).checkpoint()
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = by_all_pairs(rows)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("segments", [1, 3, 4, 16])
def test_summaries_bound_inner_products(segments):
    rng = np.random.default_rng(segments)
    a, b = rng.normal(1, 2, (50, 30)), rng.normal(-1, 3, (60, 30))
    low, high = hard_negatives._bounds(hard_negatives.summarise(a, segments), hard_negatives.summarise(b, segments))
    assert (low <= a @ b.T).all() and (a @ b.T <= high).all()


def test_anchors_are_copied_to_groups_and_never_broadcast(spark):
    anchors = spark.range(3).selectExpr("cast(id as int) block")
    others = spark.range(1_000).selectExpr("cast(id as int) block")
    met = hard_negatives._meetings(anchors, others, 1_000)
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    pairs = met.select("anchors.block", "others.block").collect()
    assert len(pairs) == len(set(pairs)) == 3_000
