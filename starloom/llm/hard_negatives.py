"""Hard negatives for training embeddings, found by segment summaries.

An anchor's positives are the vectors of its own label with the highest inner products. Its
hard negatives are vectors of another label that score almost as high: between two given
percentages of the positive's score.

A vector is cut into segments, of which the mean and the deviation are stored. The inner
product of two segments is that of their means plus or minus at most the product of their
deviations, so summaries bound a score from both sides. Few long segments rule out what is
far off, more and shorter ones are then asked about the rest, and what is still open is
scored exactly. Vectors are packed in blocks of about a megabyte, and every block of anchors
meets every block of vectors once. The anchors are copied to groups of blocks, not to each
block. Only the best few of each meeting are shuffled.

Rows without an id, a label or a vector, and those with a component that is null or not
finite, take no part. Missing components at the end of a shorter vector count as 0. Rows of
one id are never each other's partner; a repeated row counts as often as it is there. Of
equal scores the smaller id comes first. Labels that aren't integers are compared by a 64-bit
hash. Other columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import session
from starloom.llm.words import bound_batches

BLOCK_BYTES = 1 << 20
#: Blocks are dealt to as many groups, so that they are met in parallel. A group has at most as many
#: blocks, so that a task can hold them; more blocks make more groups.
GROUPS = GROUP_BLOCKS = 64
#: Numbers of segments, in the order in which they are asked.
LEVELS = (4, 16)
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most these percentages of the positive.
BAND = (50, 95)
_BLOCK = "block int, number array<long>, id array<long>, label array<long>, vectors binary, summaries array<binary>"


def summarise(vectors: np.ndarray, segments: int) -> np.ndarray:
    """For each vector, its segments' means (times the root of their length), then their
    deviations, so that products of rows bound inner products."""
    size = -(-vectors.shape[1] // segments)
    parts = np.zeros((len(vectors), segments * size))
    parts[:, : vectors.shape[1]] = vectors
    parts = parts.reshape(len(vectors), segments, size)
    mean = parts.mean(2)
    return np.hstack([mean * math.sqrt(size), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))])


@dataclass
class Block:
    """Vectors with their numbers, ids, labels and a summary for each level."""

    number: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def read(cls, row: dict) -> Block:
        n = len(row["id"])
        table = lambda x: np.frombuffer(x).reshape(n, -1)
        whole = [np.array(row[name], np.int64) for name in ("number", "id", "label")]
        return cls(*whole, table(row["vectors"]), [table(x) for x in row["summaries"]])

    def take(self, rows: np.ndarray) -> Block:
        """The given rows."""
        return Block(self.number[rows], self.id[rows], self.label[rows], self.vectors[rows], [x[rows] for x in self.summaries])


def _bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest that the scores can be, with room for rounding."""
    half = a.shape[1] // 2
    middle, around = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    around += 1e-9 * (np.abs(middle) + around) + 1e-9
    return middle - around, middle + around


def _open_scores(anchors: Block, others: Block, least: np.ndarray | None, most: np.ndarray | None, best: int = 0):
    """``others, scores``: the vectors that some anchor may want, and their scores, -inf where
    bounds rule out the pair. Wanted are scores from ``least`` to ``most`` or, without these, the
    ``best`` highest."""
    alive = anchors.id[:, None] != others.id
    for level in range(len(LEVELS)):
        low, high = _bounds(anchors.summaries[level], others.summaries[level])
        if least is None:
            low[~alive] = -np.inf
            enough = np.partition(low, -best, axis=1)[:, -best] if low.shape[1] >= best else np.full(len(low), -np.inf)
            alive &= high >= enough[:, None]
        else:
            alive &= (high >= least[:, None]) & (low <= most[:, None])
        wanted = alive.any(0)
        others, alive = others.take(wanted), alive[:, wanted]
    return others, np.where(alive, anchors.vectors @ others.vectors.T, -np.inf)


def _pack(width: int):
    """Rows of a block as one row."""

    def pack(rows: pa.Table) -> pa.Table:
        lists = rows["vector"].combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(rows), width))
        vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
        whole = [pa.array([rows[name].to_numpy()], pa.list_(pa.int64())) for name in ("number", "id", "label")]
        summaries = [summarise(vectors, n).tobytes() for n in LEVELS]
        return pa.table(
            [rows["block"].combine_chunks()[:1], *whole, pa.array([vectors.tobytes()]), pa.array([summaries])],
            names=["block", "number", "id", "label", "vectors", "summaries"],
        )

    return pack


def _blocks(rows: DataFrame, count: int, width: int) -> DataFrame:
    """``rows`` dealt out evenly to blocks, numbered from 0."""
    blocks = max(1, math.ceil(count * width * 8 / BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int"))
    return session.written(dealt.groupBy("block").applyInArrow(_pack(width), _BLOCK), "vectors")


def _meetings(anchors: DataFrame, others: DataFrame, blocks: int) -> DataFrame:
    """Every block of anchors beside every block of vectors.

    The planner takes the copies of the anchors for no larger than the anchors and would
    broadcast them, so the join is told to merge. It holds one group of ``others`` at a time.
    """
    groups = max(min(blocks, GROUPS), math.ceil(blocks / GROUP_BLOCKS))
    each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    asked = anchors.select(F.struct("*").alias("anchors"), each)
    met = others.select((F.col("block") % groups).alias("group"), F.struct("*").alias("others"))
    return asked.join(met.hint("merge"), "group").select("anchors", "others")


def _positives(most: int):
    """For each meeting, each anchor's best partners of its own label."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                anchors, others = Block.read(row["anchors"]), Block.read(row["others"])
                found = [np.zeros((4, 0))]
                for label in np.unique(anchors.label):
                    mine, same = anchors.take(anchors.label == label), others.take(others.label == label)
                    same, scores = _open_scores(mine, same, None, None, most)
                    for k, own in enumerate(scores):
                        at = np.flatnonzero(own > -np.inf)
                        at = at[np.lexsort((same.id[at], -own[at]))[:most]]
                        found.append(np.array([np.full(len(at), mine.number[k]), np.full(len(at), mine.id[k]), same.id[at], own[at]], object))
                number, anchor, other, score = np.concatenate(found, axis=1)
                whole = [pa.array(x.astype(np.int64)) for x in (number, anchor, other)]
                yield pa.record_batch([*whole, pa.array(score.astype(float))], ["number", "anchor_id", "positive_id", "positive_score"])

    return find


def _negatives(most: int, band: tuple[int, int]):
    """For each meeting, each anchor's best partners of other labels in the band of each positive."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
                anchors, others = Block.read(row["anchors"]), Block.read(row["others"])
                positives = {p["number"]: p["scores"] for p in row["anchors"]["positives"]}
                anchors = anchors.take(np.isin(anchors.number, list(positives)))
                limits = [np.array([s["positive_score"] for s in positives[n]]) for n in anchors.number]
                least = np.array([(x * band[0]).min() / 100 for x in limits])
                greatest = np.array([(x * band[1]).max() / 100 for x in limits])
                slack = 1e-9 * (np.abs(least) + np.abs(greatest)) + 1e-9
                others, scores = _open_scores(anchors, others, least - slack, greatest + slack)
                found: list[tuple] = []
                for k, own in enumerate(scores):
                    at = np.flatnonzero((own >= least[k] - slack[k]) & (others.label != anchors.label[k]))
                    at = at[np.lexsort((others.id[at], -own[at]))]
                    for p in positives[anchors.number[k]]:
                        first = np.searchsorted(-100 * own[at], -band[1] * p["positive_score"])
                        for j in at[first : first + most]:
                            if 100 * own[j] >= band[0] * p["positive_score"]:
                                found.append((anchors.number[k], p["rank"], int(others.id[j]), float(own[j])))
                columns = list(zip(*found)) or [()] * 4
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
                yield pa.record_batch(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["number", "place", "negative_id", "negative_score"]
                )

    return find


def _best(rows: DataFrame, keys: list[str], score: str, number: str, most: int, name: str) -> DataFrame:
    """The highest scores of each key, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), number)
    return rows.withColumn(name, F.row_number().over(order)).where(F.col(name) <= most)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for each
    row where ``is_anchor`` holds and each of its ``positives``, the ``negatives`` highest scores
    of another label within the ``band``. A positive without any has no row."""
    spark = vectors.sparkSession
    session.work_dir(spark)
    bound_batches(spark)
    kind = vectors.schema[label].dataType
    key = F.col(label).cast("long") if isinstance(kind, T.IntegralType) else F.xxhash64(label)
    numbers = F.col(vector).cast("array<double>")
    usual = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.forall(numbers, usual)).select(
        F.col(id_column).cast("long").alias("id"),
        key.alias("label"),
        numbers.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.monotonically_increasing_id().alias("number"),
    )
    sizes = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("anchor"), 1)), F.max(F.size("vector"))).first()
    count, asked, width = sizes[0], sizes[1], max(1, sizes[2] or 0)
    others = _blocks(rows.drop("anchor"), count, width)
    anchors = _blocks(rows.where("anchor").drop("anchor"), asked, width)
    blocks = max(1, math.ceil(count * width * 8 / BLOCK_BYTES))

    found = _meetings(anchors, others, blocks).mapInArrow(
        _positives(positives), "number long, anchor_id long, positive_id long, positive_score double"
    )
    best = session.written(_best(found, ["number"], "positive_score", "positive_id", positives, "place"), "positives")
    told = best.groupBy("number").agg(F.collect_list(F.struct("positive_score", F.col("place").alias("rank"))).alias("scores"))
    of = anchors.select("block", F.explode("number").alias("number"))
    scores = told.join(of, "number").groupBy("block").agg(F.collect_list(F.struct("number", "scores")).alias("positives"))
    near = _meetings(anchors.join(scores, "block"), others, blocks).mapInArrow(
        _negatives(negatives, band), "number long, place int, negative_id long, negative_score double"
    )
    return (
        _best(near, ["number", "place"], "negative_score", "negative_id", negatives, "rank")
        .join(best, ["number", "place"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
