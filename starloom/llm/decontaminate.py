"""Documents that contain benchmark texts, found by greedy string tiling.

A benchmark text and a document are compared where they share a run of five words. Each
shared run is grown to its full length; the longest one becomes a tile, its words are used
up on both sides, and so on until no five free words match. A document leaks an item if its
tiles cover enough of the item's words, so a passage whose sentences were moved around is
still caught. Runs are found by Karp-Rabin hashes of all five-word windows.

The benchmark goes to the tasks in blocks of a fixed number of words, and the documents
pass through one block after the other without a shuffle, whatever the size of either.

Words are separated by white space; A-Z count as lower case. Null and empty texts, and
texts of fewer than five words, neither leak nor are leaked. Repeated benchmark rows are
each reported.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import SHINGLE, bound_batches, shingles, slices, word_hashes
from starloom.sources.tables import read_table

#: Share of an item's words that tiles have to cover.
LEAST_COVERED = 0.5
#: Words of benchmark text in a block (some 100 MB in a task).
BLOCK_WORDS = 2_000_000

LEAKS = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("covered", T.DoubleType()),
            T.StructField(
                "tiles",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("item_word", T.LongType()),
                            T.StructField("doc_word", T.LongType()),
                            T.StructField("words", T.LongType()),
                        ]
                    )
                ),
            ),
        ]
    )
)


def tile(left: np.ndarray, right: np.ndarray, size: int = SHINGLE) -> list[tuple[int, int, int]]:
    """Greedy string tiling, given where windows of ``size`` words match: ``left[k]`` and
    ``right[k]`` are the positions of match ``k``. Returns tiles (left, right, words)."""
    order = np.lexsort((left, right - left))
    left, right = left[order], right[order]
    breaks = np.flatnonzero((np.diff(left) != 1) | (np.diff(right) != 1)) + 1
    heap = [
        (-(int(b - a) + size - 1), int(left[a]), int(right[a]))
        for a, b in zip([0, *breaks], [*breaks, len(left)])
    ]
    heapq.heapify(heap)
    used_left = np.zeros(int(left.max()) + size, bool)
    first = int(right.min())
    used_right = np.zeros(int(right.max()) - first + size, bool)
    tiles = []
    while heap:
        n, i, j = heapq.heappop(heap)
        taken = used_left[i : i - n] | used_right[j - first : j - first - n]
        if not taken.any():
            tiles.append((i, j, -n))
            used_left[i : i - n] = used_right[j - first : j - first - n] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([1], taken, [1]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= size:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return tiles


class Block:
    """Benchmark texts with an index of their five-word windows."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        hashes, starts = word_hashes(pa.array(texts, pa.string()))
        windows, first = shingles(hashes, starts)
        self.ids, self.words = ids, np.diff(starts)
        item = np.repeat(np.arange(len(ids)), np.diff(first))
        place = np.arange(len(windows)) - first[item]
        order = np.argsort(windows[long := self.words[item] >= SHINGLE], kind="stable")
        self.windows, self.item, self.place = (x[long][order] for x in (windows, item, place))
        self.seen = np.zeros(1 << 22, bool)  # a quick first look, by the lowest bits
        self.seen[self.windows & np.uint64((1 << 22) - 1)] = True

    def leaks(self, texts: pa.Array, least: float) -> list[list[dict]]:
        """For each text, the items that it leaks."""
        found: list[list[dict]] = []
        for _, part in slices(texts):
            hashes, starts = word_hashes(part)
            windows, first = shingles(hashes, starts)
            own: list[list[dict]] = [[] for _ in range(len(part))]
            at = np.flatnonzero(self.seen[windows & np.uint64((1 << 22) - 1)])
            low = np.searchsorted(self.windows, windows[at], "left")
            times = np.searchsorted(self.windows, windows[at], "right") - low
            index = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(at, times)
            doc = np.searchsorted(first, at, "right") - 1
            item, left, right = self.item[index], self.place[index], at - first[doc]
            order = np.lexsort((left, item, doc))
            doc, item, left, right = doc[order], item[order], left[order], right[order]
            new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
            for a, b in zip(new, [*new[1:], len(doc)]):
                words = int(self.words[item[a]])
                # No tiles can cover more than the item's words under any match.
                gaps = np.minimum(np.diff(left[a:b]), SHINGLE).sum() + SHINGLE
                if gaps < least * words:
                    continue
                tiles = tile(left[a:b], right[a:b])
                covered = sum(n for _, _, n in tiles) / words
                if covered >= least:
                    names = ("item_word", "doc_word", "words")
                    own[doc[a]].append(
                        {"item_id": self.ids[item[a]], "covered": covered, "tiles": [dict(zip(names, t)) for t in tiles]}
                    )
            found += own
        return found


def _blocks(benchmark: DataFrame, item: str, text: str, most: int) -> Iterator[Block]:
    ids, texts, words = [], [], 0
    for row in benchmark.select(F.col(item).cast("long"), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        words += len(texts[-1].split())
        if words >= most:
            yield Block(ids, texts)
            ids, texts, words = [], [], 0
    if ids:
        yield Block(ids, texts)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    least: float = LEAST_COVERED,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``leaks``: the items that a document contains, how much of each, and
    the matching runs of words."""
    bound_batches(docs.sparkSession)
    docs = docs.drop("leaks")
    rows = docs.select(F.struct("*").alias("doc"), F.array().cast(LEAKS).alias("leaks"))
    schema = T.StructType([rows.schema["doc"], T.StructField("leaks", LEAKS)])
    to_arrow = pa.list_(
        pa.struct(
            [
                ("item_id", pa.int64()),
                ("covered", pa.float64()),
                ("tiles", pa.list_(pa.struct([(k, pa.int64()) for k in ("item_word", "doc_word", "words")]))),
            ]
        )
    )
    for block in _blocks(benchmark, item, item_text, block_words):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = sent.value.leaks(batch["doc"].field(text), least)
                old = batch["leaks"].to_pylist()
                both = pa.array([a + b for a, b in zip(old, new)], to_arrow)
                yield pa.record_batch([batch["doc"], both], ["doc", "leaks"])

        rows = rows.mapInArrow(look, schema)
    return rows.select("doc.*", "leaks")


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items that it contains."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
