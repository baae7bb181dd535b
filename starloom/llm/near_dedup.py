"""Near duplicates by ProbMinHash signatures, banding and an exact check.

A text is a weighted set of five-word shingles; a shingle that repeats weighs a little more
(one plus the logarithm of its count). Each shingle sends arrivals of a Poisson process at
the rate of its weight to random registers, and a register keeps the shingle that arrives
first. Two texts agree in a register with the probability Jaccard similarity of their sets.
A shingle stops as soon as its next arrival is later than what every register has.

Links are judged by the plain sets, and a passage that one text repeats many times can keep
the weighted signatures of two similar sets apart. A text with repeated shingles therefore
has a second signature in which each shingle weighs one, as all do in a text without repeats.

Texts that agree in all registers of a band, in either signature, share a bucket. Instead of all pairs, each member
is checked against one of the bucket, which joins most copies. Texts still apart in a bucket
often share just a passage. They are grouped anew by their rarest shared shingles, which no
similar pair can miss, and a growing number of each group's members meets all that are of
another class, until all have met. A link is a Jaccard similarity of at least 0.8 between
the whole sets of shingles. Linked texts form a class; texts with equal sets share one row
throughout.

Words are separated by white space; A-Z count as lower case. A text of one to four words is
one shingle. Null, empty and blank texts have no shingle and are each alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.llm import blocks
from starloom.llm.words import bound_batches, mix, shingles, slices, word_hashes
from starloom.operators.graph import connected_components
from starloom.sources.tables import read_table

LEAST_SIMILAR = 0.8
#: 24 bands of 5 registers miss a pair with a similarity of 0.8 once in 14,000 times.
BANDS, ROWS = 24, 5
#: Members of a group that meet all others in the first turn; each further turn takes four times as many.
CENTRES = 32
_ID_BITS = 50  # of a shingle's hash, so that a text's number in its slice fits above them


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, shingle, weight`` of the distinct shingles, sorted by text and shingle. At
    most 16,384 texts at a time, as ``slices`` gives them."""
    found, starts = shingles(*word_hashes(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    both = np.sort(text << np.uint64(_ID_BITS) | found >> np.uint64(64 - _ID_BITS))
    new = np.flatnonzero(np.diff(both, prepend=np.uint64((1 << 64) - 1)))
    count = np.diff(new, append=len(both))
    both = both[new]
    return (both >> np.uint64(_ID_BITS)).astype(np.int64), both & np.uint64((1 << _ID_BITS) - 1), 1 + np.log(count)


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The signature of each text: the shingle that reaches each register first."""
    first = np.full(texts * registers, np.inf)
    owner = np.zeros(texts * registers, np.uint64)
    time, state = np.zeros(len(text)), mix(shingle + np.uint64(0x9E3779B97F4A7C15))
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        register = text * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        owner[register[won]] = shingle[won]
        latest = first.reshape(texts, registers).max(1)
        open_ = time < latest[text]
        text, shingle, weight, time, state = (x[open_] for x in (text, shingle, weight, time, state))
    return owner.reshape(texts, registers)


def _bands(owner: np.ndarray) -> np.ndarray:
    """A hash of each band's number and registers, for each signature."""
    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(owner), 1))
    for k in range(ROWS):
        band = mix(band + owner[:, k::ROWS] + np.uint64(k + 1))
    return band


def banded_signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """``bands, starts``: the different bands of text ``i``, by weighted and by plain shingles,
    are ``bands[starts[i]:starts[i + 1]]``."""
    weighted = _bands(prob_minhash(text, shingle, weight, texts, BANDS * ROWS))
    repeats = np.zeros(texts, bool)
    repeats[text[weight > 1]] = True
    own, again = repeats[text], np.flatnonzero(repeats)
    number = np.cumsum(repeats) - 1
    plain = weighted.copy()
    plain[again] = _bands(prob_minhash(number[text[own]], shingle[own], np.ones(own.sum()), len(again), BANDS * ROWS))
    there = np.concatenate([np.ones_like(weighted, bool), plain != weighted], axis=1)
    return np.concatenate([weighted, plain], axis=1)[there], np.concatenate(([0], np.cumsum(there.sum(1))))


def _features(text: str):
    """For each row: its origin and id, a hash of its set, its bands, and its set (the upper 32
    bits of each shingle, sorted)."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch[text]):
                at, shingle, weight = weighted_shingles(part)
                band, starts = banded_signatures(at, shingle, weight, len(part))
                ends = np.searchsorted(at, np.arange(len(part) + 1))
                content = np.zeros(len(part), np.uint64)
                some = np.flatnonzero(np.diff(ends))
                if len(some):
                    content[some] = np.add.reduceat(mix(shingle), ends[some])
                small = (shingle >> np.uint64(_ID_BITS - 32)).astype(np.uint32)
                size = pa.array((4 * ends).astype(np.int32)).buffers()[1]
                yield pa.record_batch(
                    [
                        batch["origin"].slice(first, len(part)),
                        batch["id"].slice(first, len(part)),
                        pa.array(np.diff(ends), pa.int32()),
                        pa.array(content.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(band.view(np.int64))),
                        pa.Array.from_buffers(pa.binary(), len(part), [None, size, pa.py_buffer(small.tobytes())]),
                    ],
                    ["origin", "id", "n", "content", "bands", "shingles"],
                )

    return make


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``src, dst`` whose sets have at least that Jaccard similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(both) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("place").alias("src"), F.col("shingles").alias("a"), F.col("n").alias("n_a"))
    two = sets.select(F.col("place").alias("dst"), F.col("shingles").alias("b"), F.col("n").alias("n_b"))
    # Sets whose sizes differ more than this can't be that similar.
    sizes = F.least("n_a", "n_b") >= F.lit(least) * F.greatest("n_a", "n_b")
    return pairs.join(one, "src").join(two, "dst").where(sizes).select("src", "dst", "a", "b").mapInArrow(
        check, "src long, dst long"
    )


def _classes(rows: DataFrame, least: float) -> DataFrame:
    """``origin, id, place, class`` for each row with ``origin``, ``id`` and ``text``.
    ``place`` is a new number for each row, and the class is the least one of the rows that
    belong together."""
    bound_batches(rows.sparkSession)
    kind = rows.schema["id"].dataType.simpleString()
    features = f"origin long, id {kind}, n int, content long, bands array<long>, shingles binary"
    stored = blocks.store(rows.mapInArrow(_features("text"), features))
    # A text without shingles is like no other, so its own place sets it apart.
    alone = F.when(F.col("doc.n") == 0, F.col("place")).otherwise(-1)
    every = stored.select("doc.origin", "doc.id", "doc.n", "doc.content", "doc.bands", "place", alone.alias("alone"))
    equal = ["n", "content", "alone"]
    same = every.groupBy(*equal).agg(F.min("place").alias("place"))
    distinct = every.join(same.where("n > 0").select("place"), "place", "left_semi")

    banded = distinct.select("place", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = session.written(banded.join(shared, "bucket").select("place", "bucket"), "buckets")
    shares = blocks.marks_of(buckets.select("place").distinct())
    sets = session.written(
        blocks.marked(stored, shares).where("marked").select("place", "doc.n", "doc.shingles"), "sets"
    )
    classes = sets.select("place", F.col("place").alias("class"))
    classes = _merged(classes, _similar(_with_least(buckets), sets, least))
    groups = session.written(_rarest_shared(_still_apart(buckets, classes, sets), least), "groups")
    done, more = 0, CENTRES
    while True:
        members = groups.join(classes, "place")
        mixed = session.written(_mixed(members, "shingle").where(F.col("members") > done), "mixed")
        if mixed.isEmpty():
            break
        pairs = session.written(_with_centres(members.join(mixed, "shingle", "left_semi"), done, done + more, least), "pairs")
        classes = _merged(classes, _similar(pairs, sets, least))
        done, more = done + more, 4 * more
    whole = same.join(classes, "place", "left").select(*equal, F.coalesce("class", "place").alias("class"))
    return every.select("origin", "id", "place", *equal).join(whole, equal).select("origin", "id", "place", "class")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``place, class`` after the classes at both ends of each link became one."""
    of = classes.select(F.col("place").alias("src"), F.col("class").alias("a"))
    other = classes.select(F.col("place").alias("dst"), F.col("class").alias("b"))
    links = session.written(links, "links")
    joined = session.written(
        links.join(of, "src").join(other, "dst").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(),
        "joined",
    )
    if joined.isEmpty():
        return classes
    ends = joined.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    merged = connected_components(ends, joined).select(F.col("node").alias("class"), "component")
    return session.written(
        classes.join(merged, "class", "left").select("place", F.coalesce("component", "class").alias("class")), "classes"
    )


def _with_least(buckets: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's least place, so that the bands of a group of
    copies agree on whom to check."""
    least = buckets.groupBy("bucket").agg(F.min("place").alias("src"))
    return buckets.join(least, "bucket").where("src < place").select("src", F.col("place").alias("dst")).distinct()


def _mixed(members: DataFrame, group: str) -> DataFrame:
    """``group, members`` of the groups whose members are not all of one class."""
    sizes = members.groupBy(group).agg(
        F.count(F.lit(1)).alias("members"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    return sizes.where("low < high").select(group, "members")


def _still_apart(buckets: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets that share a bucket with one of another class."""
    mixed = _mixed(buckets.join(classes, "place"), "bucket")
    return sets.join(buckets.join(mixed, "bucket", "left_semi").select("place").distinct(), "place", "left_semi")


def _rarest_shared(sets: DataFrame, least: float) -> DataFrame:
    """``shingle, place, n, position``: for each set, the shingles by which it can meet a similar one.

    Order the shingles of a set from the most to the least frequent. A similar set has at
    least ``least * n`` of them, so the rarest that both have stands at that position or
    later. Shingles of one set alone don't count, which leaves out every set that shares
    too little with all others.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):  # rows take four times the bytes of a set
                part = batch.slice(first, 64)
                shingle = np.frombuffer(b"".join(part["shingles"].to_pylist()), np.int32)
                n = part["n"].to_numpy()
                rows = [np.repeat(part["place"].to_numpy(), n), np.repeat(n, n), shingle]
                yield pa.record_batch([pa.array(x) for x in rows], ["place", "n", "shingle"])

    held = sets.select("place", "n", "shingles").mapInArrow(spread, "place long, n int, shingle int")
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    order = Window.partitionBy("place").orderBy(F.desc("holders"), "shingle")
    return (
        held.join(common, "shingle")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") >= F.ceil(F.col("n") * F.lit(least) - F.lit(1e-6)))
        .select("shingle", "place", "n", "position")
    )


def _with_centres(members: DataFrame, first: int, last: int, least: float) -> DataFrame:
    """``src, dst``: the members of each group numbered after ``first`` up to ``last`` with
    all that are of another class.

    The group of the rarest shingle that two sets share bounds what they have in common: no
    more than either's position there. Pairs that this keeps below ``least`` are left out.
    """
    number = F.row_number().over(Window.partitionBy("shingle").orderBy("place"))
    centres = (
        members.withColumn("number", number)
        .where(F.col("number") <= last)
        .where(F.col("number") > first)
        .select("shingle", *[F.col(c).alias(f"centre_{c}") for c in ("place", "class", "n", "position")])
    )
    return (
        members.join(centres, "shingle")
        .where("class <> centre_class")
        .where(F.least("position", "centre_position") >= F.lit(least / (1 + least)) * (F.col("n") + F.col("centre_n")) - F.lit(1e-6))
        .select(F.least("place", "centre_place").alias("src"), F.greatest("place", "centre_place").alias("dst"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", least: float = LEAST_SIMILAR
) -> DataFrame:
    """One row for each document: its id, ``class_id`` (the id of the row that stays for
    its class) and ``kept``."""
    rows = docs.select(F.lit(0).cast("long").alias("origin"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    classes = _classes(rows, least).checkpoint()
    stays = classes.where("place = class").select("class", F.col("id").alias("class_id"))
    return classes.join(stays, "class").select(
        F.col("id").alias(id_column), "class_id", (F.col("place") == F.col("class")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, text: str = "text", least: float = LEAST_SIMILAR) -> DataFrame:
    """One document of each class."""
    stored = blocks.store(docs)
    rows = stored.select(F.col("place").alias("origin"), F.lit(0).alias("id"), F.col(f"doc.`{text}`").alias("text"))
    gone = _classes(rows, least).where("place <> class")
    dropped = blocks.marks_of(gone.select(F.col("origin").alias("place")))
    return blocks.marked(stored, dropped).where("NOT marked").select("doc.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the near duplicate that stays for it."""
    return near_duplicates(read_table(spark, root, "documents"))
