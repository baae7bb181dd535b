"""Accounts of one person, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from starloom.plans.accounts import TOLERANCE, match_accounts
from starloom.sources.schemas import USER_FEED_SCHEMA


def feed(spark, people):
    """Records of made-up users: userId, year of birth, height, latitude and longitude as text."""
    names = ("userId", "birth_year", "height", "latitude", "longitude")
    rows = [tuple(dict(zip(names, p)).get(f.name) for f in USER_FEED_SCHEMA.fields) for p in people]
    return spark.createDataFrame(rows, USER_FEED_SCHEMA)


def by_pairs(people):
    """The same by comparing every two records."""
    parent = {}

    def root(u):
        while parent.setdefault(u, u) != u:
            u = parent[u]
        return u

    known = [(u, y, h, *(float(np.float32(c)) for c in at)) for u, y, h, *at in people if None not in (u, y, h, *at)]
    for i, (u, *a) in enumerate(known):
        for v, *b in known[:i]:
            if a[:2] == b[:2] and max(abs(a[2] - b[2]), abs(a[3] - b[3])) <= TOLERANCE:
                least, other = sorted((root(u), root(v)))
                parent[other] = least
    sizes = Counter(map(root, list(parent)))
    return {(u, root(u), sizes[root(u)]) for u in list(parent) if sizes[root(u)] > 1}


@pytest.mark.parametrize("seed, spread", [(1, 0.004), (2, 0.01), (3, 0.02)])
def test_same_people_as_by_comparing_all_pairs(spark, seed, spread):
    dice = random.Random(seed)
    place = lambda middle: f"{middle + dice.uniform(-spread, spread):.6f}"
    people = [
        (f"U{dice.randrange(250)}", dice.choice(["1980", "1981"]), "1.7", place(0.0), place(-99.1)) for _ in range(300)
    ]
    people += [("U1", None, "1.7", "0.0", "-99.1"), (None, "1980", "1.7", "0.0", "-99.1"), *people[:5]]
    assert {tuple(r) for r in match_accounts(feed(spark, people)).collect()} == by_pairs(people)


def test_no_records(spark):
    assert match_accounts(feed(spark, [])).count() == 0
