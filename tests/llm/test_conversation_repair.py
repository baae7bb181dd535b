"""Conversation repair against an exhaustive search, and long conversations in parts against
whole ones. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from starloom.llm.conversation_repair import conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, part int, conv string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def faults(turns):
    said = set()
    for turn in turns:
        core = turn[1].strip(" \t\n\v\f\r")
        yield "blank" if not core else "duplicate" if turn in said else "truncated" if core[-1] not in ".!?" else None
        said.add(turn)


def search(turns):
    """Cost, edits and result of the cheapest repair, by trying all in order of cost."""
    found = list(faults(turns))
    usable = lambda roles: re.fullmatch("s?(ua)*u?", roles)
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, roles, out = heapq.heappop(heap)
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, "\n".join(out)
        if (k, roles[-1:]) in seen:
            continue
        seen.add((k, roles[-1:]))
        options = [(5, "I", k, name, "") for name in ("user", "assistant")]
        if k < len(turns):
            role, text = turns[k]
            heapq.heappush(heap, (cost + 2, edits + "D", k + 1, roles, out))
            if found[k] not in ("blank", "duplicate"):
                loss = 5 * (found[k] == "truncated")
                options += [(loss + 1, "R", k + 1, name, text) for name in ("user", "assistant")] + [(loss, "K", k + 1, role, text)]
        for more, edit, at, role, text in options:
            if usable(roles + role[:1]):
                heapq.heappush(heap, (cost + more, edits + edit, at, roles + role[:1], (*out, f"{role}:{text}")))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    out = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", f"No {rng.random()}!", "What?\n", "It breaks o", " \n", "", None, "x" * 5_000 + "."])
            out += [(conv, rng.choice([turn, turn, turn, None, turn + 3]), role, text)] * rng.choice([1, 1, 1, 2])
    return out


def test_repairs_equal_an_exhaustive_search(spark, rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn, " " if role is None else role, " " if text is None else text))
    found = {r.conv: r for r in conversation_report(repair_conversations(frame(spark, rows).coalesce(1))).collect()}
    assert set(found) == set(turns)
    for conv, own in turns.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        said = [t[1:] for t in own]
        numbers = {t[0] for t in own} - {None}
        kinds = list(faults(said))
        cost, edits, left = search(said)
        r = found[conv]
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, hashlib.sha256(left.encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))


def test_parts_of_a_long_conversation_join_up(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "system", "tool"]
    rows = [(k // 500 or None, k % 500, rng.choice(roles), f"{rng.randint(0, 400)}{rng.choice(['.', ''])}") for k in range(1_500)]
    turns = frame(spark, rows).repartition(3).checkpoint()
    whole = sorted(map(str, conversation_report(repair_conversations(turns)).collect()))
    parts = repair_conversations(turns, part_turns=9).checkpoint()
    assert parts.count() > 150
    assert sorted(map(str, conversation_report(parts).collect())) == whole


def test_no_turns(spark):
    assert conversation_report(repair_conversations(frame(spark, [(1, 1, "a", "b")]).limit(0))).count() == 0
