"""Logged conversations repaired with the cheapest edits.

A usable conversation may begin with a system turn and then goes back and forth between user
and assistant, who speaks last. Turns without text or said before have to go, and a turn that
breaks off is a loss if it stays. The cheapest edits that make a conversation usable are a
shortest path through its turns: each turn is kept, given to the other speaker or deleted,
and empty turns may be inserted. Of equally cheap paths the one whose edits' initials come
first in the alphabet wins.

Most conversations fit into one part and one task. A longer one is cut into parts of some
thousand turns, which all start at once from a guess of what the turns after them cost. Each
part is run anew as long as the part after it tells otherwise; costs that differ by a constant
alone lead to the same path, so the passes soon end. With true costs at its end, each part
says in which state it leaves the conversation for any state in which it is entered, and the
paths are read off part by part, again side by side.

A null role or text counts as one space. Turns are ordered by number, null first; those with the
same number stay in the order in which they come. Turns without a conversation id form one
conversation. A repeated row is a turn that was said before. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.llm.words import bound_batches

#: Turns, and characters of their texts, from which a part of a conversation is full.
PART_TURNS, PART_CHARS = 10_000, 1 << 22
DELETE, INSERT, KEEP, REROLE, BROKEN = 2, 5, 0, 1, 5
_BLANKS = " \t\n\v\f\r"

# A conversation's state is who spoke last: nobody, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who speaks next if a turn is inserted or given to another speaker.
_THEN = (USER, USER, ASSISTANT, USER)
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_KEPT = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT} | {(before, "u"): USER for before in (START, SYSTEM, ASSISTANT)}
#: What it costs to end in each state.
END = (0, 2 * INSERT, INSERT, 0)


def _steps(kind: str, after: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """``edit, state, cost`` of all that can be done with a turn, ``cost`` up to the end.

    ``kind`` is the role's initial (``x`` if it is none of the three), in upper case if the text
    breaks off, or ``d`` if the turn has to go.
    """
    out = [("D", state, DELETE + after[state])]
    if kind != "d":
        loss, role = BROKEN * kind.isupper(), kind.lower()
        if (state, role) in _KEPT:
            out.append(("K", _KEPT[state, role], KEEP + loss + after[_KEPT[state, role]]))
        out.append(("R", _THEN[state], REROLE + loss + after[_THEN[state]]))
    return out


def _before(kind: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from before a turn, given those from after it."""
    cost = [min(c for _, _, c in _steps(kind, after, state)) for state in range(4)]
    cost[USER], cost[ASSISTANT] = min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER])
    return min(cost[START], INSERT + cost[USER]), min(cost[SYSTEM], INSERT + cost[USER]), cost[USER], cost[ASSISTANT]


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@lru_cache(1 << 11)
def costs_before(kinds: str, end: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from before some turns, less the smallest, given those from after them."""
    for kind in reversed(kinds):
        end = _relative(_before(kind, end))
    return end


@lru_cache(1 << 11)
def cheapest_edits(kinds: str, end: tuple[int, ...], last: bool, state: int = START) -> tuple[str, int]:
    """The edits' initials, and the state after them."""
    costs = [end]
    for kind in reversed(kinds):
        costs.append(_before(kind, costs[-1]))
    costs.reverse()
    edits, k = [], 0
    while k < len(kinds):
        best = costs[k][state]
        steps = {edit: to for edit, to, cost in _steps(kinds[k], costs[k + 1], state) if cost == best}
        if INSERT + costs[k][_THEN[state]] == best:
            steps["I"] = _THEN[state]
        edit = min(steps)
        edits.append(edit)
        state = steps[edit]
        k += edit != "I"
    while last and END[state]:
        edits.append("I")
        state = _THEN[state]
    return "".join(edits), state


def apply_edits(kinds: str, edits: str, state: int, roles: list[str], texts: list[str]) -> tuple[int, list[dict]]:
    """The cost of the edits, and the turns that they leave."""
    cost, k, out = 0, 0, []
    for edit in edits:
        if edit == "I":
            state = _THEN[state]
            out.append({"role": _NAMES[state], "text": ""})
            cost += INSERT
            continue
        if edit == "D":
            cost += DELETE
        else:
            state = _KEPT[state, kinds[k].lower()] if edit == "K" else _THEN[state]
            out.append({"role": roles[k] if edit == "K" else _NAMES[state], "text": texts[k]})
            cost += (KEEP if edit == "K" else REROLE) + BROKEN * kinds[k].isupper()
        k += 1
    return cost, out


def _judged(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn with its first ``fault`` and its ``kind``."""
    spoken = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), *spoken)
    said = F.md5(F.concat(F.length("role"), F.lit(":"), F.col("role"), F.col("text")).cast("binary"))
    rows = session.written(rows.withColumns({"said": said, "at": F.monotonically_increasing_id()}), "turns")
    # Only what is said more than once is looked up again.
    first = rows.groupBy("conv", "said").agg(F.min(F.struct("turn", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
    first = first.where("times > 1").select(F.col("conv").alias("of"), F.col("said").alias("same"), "first.at")
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same"))
    rows = rows.alias("t").join(first.withColumnRenamed("at", "first_at"), same, "left")
    core = F.rtrim(F.col("text"), F.lit(_BLANKS))
    fault = (
        F.when(core == "", "blank")
        .when(F.col("first_at") != F.col("at"), "duplicate")
        .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.withColumn("fault", fault).select("conv", "turn", "at", "role", "text", "fault", initial.alias("initial"), kind.alias("kind"))


_COUNTS = ("turns", "distinct_turns", "blank", "duplicate", "truncated", "illegal")
_PART = (
    "first_turn long, last_turn long, first_initial string, last_initial string, "
    + "".join(f"{name} long, " for name in _COUNTS)
    + "kinds string, roles array<string>, texts array<string>"
)
_LEGAL = {"su", "ua", "au"}


def _parts(most_turns: int):
    """For turns in order: one row for each conversation, or for each part of a long one."""

    def row(turns: list[dict]) -> dict:
        numbers = [t["turn"] for t in turns if t["turn"] is not None]
        initials, faults = [t["initial"] for t in turns], Counter(t["fault"] for t in turns)
        return {
            "conv": turns[0]["conv"],
            "first_turn": numbers[0] if numbers else None,
            "last_turn": numbers[-1] if numbers else None,
            "first_initial": initials[0],
            "last_initial": initials[-1],
            "turns": len(turns),
            "distinct_turns": len(set(numbers)),
            **{name: faults[name] for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
            "kinds": "".join(t["kind"] for t in turns),
            "roles": [t["role"] for t in turns],
            "texts": [t["text"] for t in turns],
        }

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars, schema = [], 0, None
        for batch in batches:
            if schema is None:
                whole, text, texts = pa.int64(), pa.string(), pa.list_(pa.string())
                kinds = [batch["conv"].type, whole, whole, text, text, *[whole] * len(_COUNTS), text, texts, texts]
                names = ["conv", "first_turn", "last_turn", "first_initial", "last_initial", *_COUNTS, "kinds", "roles", "texts"]
                schema = pa.schema(zip(names, kinds))
            done = []
            for turn in batch.to_pylist():
                if held and (turn["conv"] != held[0]["conv"] or len(held) >= most_turns or chars >= PART_CHARS):
                    done.append(row(held))
                    held, chars = [], 0
                held.append(turn)
                chars += len(turn["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if held:
            yield pa.RecordBatch.from_pylist([row(held)], schema=schema)

    return gather


def _rerun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts with the costs that were ``told``, run anew."""
    for batch in batches:
        found = [costs_before(kinds, tuple(told)) for kinds, told in zip(batch["kinds"].to_pylist(), batch["told"].to_pylist())]
        costs = pa.array([list(x) for x in found], pa.list_(pa.int32()))
        yield pa.record_batch([batch["part"], batch["next"], batch["kinds"], batch["told"], costs], ["part", "next", "kinds", "told", "costs"])


def _settled(parts: DataFrame) -> DataFrame:
    """``part, conv, kinds, told``: each part of the long conversations with the true costs at
    its end, up to a constant."""
    number = Window.partitionBy("conv").orderBy("part")
    linked = parts.select("part", "conv").withColumns({"next": F.lead("part").over(number), "before": F.lag("part").over(number)})
    long = session.written(linked.where("next IS NOT NULL OR before IS NOT NULL").drop("before"), "long-conversations")
    guess = F.when(F.col("next").isNull(), F.array(*map(F.lit, END))).otherwise(F.array(*[F.lit(0)] * 4))
    schema = "part long, next long, kinds string, told array<int>, costs array<int>"
    tried = long.join(parts.select("part", "kinds"), "part").select("part", "next", "kinds", guess.alias("told"))
    tried = session.written(tried.mapInArrow(_rerun, schema), "costs")
    while True:
        after = tried.select(F.col("part").alias("next"), F.col("costs").alias("true"))
        wrong = F.col("true") != F.col("told")
        heard = tried.join(after, "next", "left").withColumn("wrong", F.coalesce(wrong, F.lit(False)))
        if heard.where("wrong").isEmpty():
            return tried.join(long.select("part", "conv"), "part")
        again = heard.where("wrong").select("part", "next", "kinds", F.col("true").alias("told")).mapInArrow(_rerun, schema)
        tried = session.written(heard.where("NOT wrong").select(*tried.columns).unionByName(again), "costs")


def _entries(settled: DataFrame) -> DataFrame:
    """``part, told, state, last``: how each part of a long conversation is entered."""

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["kinds"].to_pylist(), batch["told"].to_pylist(), batch["next"].to_pylist())
            exits = [[cheapest_edits(kinds, tuple(told), after is None, s)[1] for s in range(4)] for kinds, told, after in rows]
            yield pa.record_batch([batch["part"], batch["conv"], pa.array(exits, pa.list_(pa.int32()))], ["part", "conv", "exits"])

    def follow(rows: pa.Table) -> pa.Table:
        rows, state, states = rows.sort_by("part"), START, []
        for exits in rows["exits"].to_pylist():
            states.append(state)
            state = exits[state]
        return pa.table({"part": rows["part"], "state": pa.array(states, pa.int32())})

    kind = settled.schema["conv"].dataType.simpleString()
    exits = settled.select("part", "conv", "kinds", "told", "next").mapInArrow(leave, f"part long, conv {kind}, exits array<int>")
    # A few numbers for each ten thousand turns.
    states = exits.groupBy("conv").applyInArrow(follow, "part long, state int")
    return settled.select("part", "told", F.col("next").isNull().alias("last")).join(states, "part")


def repair_conversations(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """The repaired turns, one row for each conversation or for each ``part`` of a long one, in
    order: ``conv, part, repaired`` (an array of ``role, text``), ``audit`` (the edits' initials:
    Delete, Insert, Keep, Rerole), ``cost``, and counts of the turns as they were."""
    session.work_dir(turns.sparkSession)
    bound_batches(turns.sparkSession)
    judged = _judged(turns, conversation, turn, role, text)
    kind = judged.schema["conv"].dataType.simpleString()
    order = ["conv", "turn", "at"]
    parts = judged.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_parts(part_turns), f"conv {kind}, {_PART}")
    # Rows are numbered in the order of their partitions, which is that of the turns.
    parts = session.written(parts.withColumn("part", F.monotonically_increasing_id()), "parts")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("kinds", "told", "last", "state", "roles", "texts"))
            audits, costs, repaired = [], [], []
            for kinds, told, last, state, roles, texts in zip(*columns):
                edits, _ = cheapest_edits(kinds, tuple(told), last, state)
                cost, left = apply_edits(kinds, edits, state, roles, texts)
                audits.append(edits)
                costs.append(cost)
                repaired.append(left)
            said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            made = [pa.array(audits, pa.string()), pa.array(costs, pa.int64()), pa.array(repaired, said)]
            yield pa.record_batch([*(batch[name] for name in kept), *made], [*kept, "audit", "cost", "repaired"])

    kept = ["conv", "part", "first_turn", "last_turn", "first_initial", "last_initial", *_COUNTS]
    whole = {"told": F.array(*map(F.lit, END)), "state": F.lit(START), "last": F.lit(True)}
    entered = parts.join(_entries(_settled(parts)), "part", "left").withColumns({c: F.coalesce(c, x) for c, x in whole.items()})
    counts = "".join(f"{name} long, " for name in _COUNTS)
    return entered.mapInArrow(
        mend,
        f"conv {kind}, part long, first_turn long, last_turn long, first_initial string, last_initial string, {counts}"
        "audit string, cost long, repaired array<struct<role: string, text: string>>",
    )


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv, gaps`` (turn numbers missing between the first and
    the last), ``blank, duplicate, truncated, illegal`` (neighbours that must not follow each
    other), ``cost, audit`` and ``repaired_sha256``, of ``role:text`` lines. Its parts pass one
    after the other, so that a digest needs no more memory for a long conversation."""
    kind = repaired.schema["conv"].dataType.simpleString()
    whole = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None

        def row() -> dict:
            if total["first"] is not None:
                total["gaps"] = total["last"] - total["first"] + 1 - total["distinct"]
            return {c: total[c] for c in ("conv", *whole)} | {
                "audit": "".join(total["audit"]), "repaired_sha256": total["digest"].hexdigest()
            }

        for batch in batches:
            names = [("conv", batch["conv"].type), *[(name, pa.int64()) for name in whole]]
            schema = pa.schema([*names, ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for part in batch.to_pylist():
                if total is None or part["conv"] != total["conv"]:
                    if total is not None:
                        done.append(row())
                    total = dict.fromkeys(whole, 0) | {"conv": part["conv"], "first": None, "last": None, "distinct": 0}
                    total |= {"audit": [], "digest": hashlib.sha256(), "said": False, "initial": None}
                for name in whole[1:]:
                    total[name] += part[name]
                if total["initial"] is not None:
                    total["illegal"] += total["initial"] + part["first_initial"] not in _LEGAL
                total["initial"] = part["last_initial"]
                if part["first_turn"] is not None:
                    total["distinct"] += part["distinct_turns"] - (part["first_turn"] == total["last"])
                    total["first"] = part["first_turn"] if total["first"] is None else total["first"]
                    total["last"] = part["last_turn"]
                total["audit"].append(part["audit"])
                for turn in part["repaired"]:
                    total["digest"].update(("\n" * total["said"] + turn["role"] + ":" + turn["text"]).encode())
                    total["said"] = True
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if total is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    sizes = "".join(f"{name} long, " for name in whole)
    rows = repaired.repartition("conv").sortWithinPartitions("conv", "part")
    return rows.mapInArrow(report, f"conv {kind}, {sizes}audit string, repaired_sha256 string")
