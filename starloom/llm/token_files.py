"""A corpus as token ids in files that give any token without decoding what is before it.

Ids are stored as directly addressable codes. The lowest 8 bits of every id form the first
level, and a bitmap says which ids go on; the next 8 bits of those form the second level,
and so on. A directory of running totals over each bitmap gives, for any id, its place in
the next level, so one id costs a few look-ups and frequent (small) ids take one byte.

A dataset is a folder of Parquet files. Each row is a *segment* of about a million ids in
order of document id: the documents' ids and ends, the levels, the bitmaps and the
directories. Rows with equal ids are ordered by text; a null id comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import session
from starloom.llm.tokenizing import BYTE_BPE, ENCODED_BYTES, encoder, tokenizer_path
from starloom.llm.words import bound_batches, slices
from starloom.sources.tables import read_table

END_OF_TEXT = 2
SEGMENT_IDS = 1 << 20
#: Bits of a bitmap for each running total.
STRIDE = 512


@dataclass
class DirectCodes:
    """Unsigned integers of up to 32 bits with access to each."""

    levels: list[np.ndarray]
    bitmaps: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def encode(cls, values: np.ndarray) -> DirectCodes:
        """Split the values into levels."""
        out, rest = cls([], [], []), values.astype(np.uint32)
        while True:
            out.levels.append(rest.astype(np.uint8))
            more = rest > 0xFF
            padded = np.zeros(-(-len(more) // STRIDE) * STRIDE, bool)
            padded[: len(more)] = more
            totals = np.cumsum(padded.reshape(-1, STRIDE).sum(1))
            out.bitmaps.append(np.packbits(padded))
            out.ranks.append(np.concatenate(([0], totals)).astype(np.uint32))
            if not more.any():
                return out
            rest = rest[more] >> np.uint32(8)

    def __getitem__(self, k: int) -> int:
        """The value at ``k``."""
        value = 0
        for n, (level, bits, ranks) in enumerate(zip(self.levels, self.bitmaps, self.ranks)):
            value |= int(level[k]) << 8 * n
            if not bits[k >> 3] >> (7 - (k & 7)) & 1:
                break
            first = k // STRIDE
            k = int(ranks[first]) + int(np.unpackbits(bits[first * STRIDE >> 3 : (k >> 3) + 1])[: k % STRIDE].sum())
        return value

    def decode(self) -> np.ndarray:
        """All values."""
        rest = np.zeros(0, np.uint32)
        for level, bits in zip(self.levels[::-1], self.bitmaps[::-1]):
            here = level.astype(np.uint32)
            here[np.unpackbits(bits)[: len(level)].astype(bool)] |= rest << np.uint32(8)
            rest = here
        return rest


SEGMENT = (
    "part int, before long, n long, doc array<long>, doc_end array<long>, "
    "levels array<binary>, bitmaps array<binary>, ranks array<binary>"
)
_SEGMENT = pa.schema(
    [
        ("part", pa.int32()), ("before", pa.int64()), ("n", pa.int64()),
        ("doc", pa.list_(pa.int64())), ("doc_end", pa.list_(pa.int64())),
        *((name, pa.list_(pa.binary())) for name in ("levels", "bitmaps", "ranks")),
    ]
)


def _segments(path: str, end: int, most: int):
    """For documents in order: their ids in segments."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode = TaskContext.get().partitionId(), 0, encoder(path)
        docs: list[int | None] = []
        ids: list[bytes] = []
        ends: list[int] = []
        last = np.array([end], "<u4").tobytes()

        def segment() -> pa.RecordBatch:
            codes = DirectCodes.encode(np.frombuffer(b"".join(ids), "<u4"))
            packed = ([x.tobytes() for x in xs] for xs in (codes.levels, codes.bitmaps, codes.ranks))
            row = [part, before, ends[-1], docs, ends, *packed]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SEGMENT)], schema=_SEGMENT)

        for batch in batches:
            names = batch["doc"].to_pylist()
            for k, texts in slices(batch["text"], ENCODED_BYTES):
                found, cuts = encode(texts)
                for name, a, b in zip(names[k : k + len(texts)], cuts[:-1].tolist(), cuts[1:].tolist()):
                    docs.append(name)
                    ids.append(found[a:b].tobytes() + last)
                    ends.append((ends[-1] if ends else 0) + len(ids[-1]) // 4)
                    if ends[-1] >= most:
                        yield segment()
                        before += ends[-1]
                        docs, ids, ends = [], [], []
        if docs:
            yield segment()

    return write


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    id_column: str = "doc_id",
    text: str = "text",
    end: int = END_OF_TEXT,
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Write the ids of all documents, each followed by ``end``, in order of their ids."""
    bound_batches(docs.sparkSession)
    (
        docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).alias("text"))
        .repartitionByRange("doc", F.xxhash64("text"))
        .sortWithinPartitions("doc", "text")
        .mapInArrow(_segments(tokenizer, end, segment_ids), SEGMENT)
        .write.parquet(path)
    )


def _codes(row: dict) -> DirectCodes:
    kinds = (("levels", np.uint8), ("bitmaps", np.uint8), ("ranks", np.uint32))
    return DirectCodes(*([np.frombuffer(x, kind) for x in row[name]] for name, kind in kinds))


def _positioned(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the ids before each in the whole corpus."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n").alias("n"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each task that wrote, however many documents there are.
    first = parts.select("part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("first"))
    return segments.join(F.broadcast(first), "part").withColumn("start", F.col("first") + F.col("before")).drop("first")


def read_token_files(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Each document's id, ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = _codes(row).decode().astype("<u4")
                ends = np.array(row["doc_end"])
                starts = np.concatenate(([0], ends[:-1]))
                offsets = pa.array((4 * np.concatenate(([0], ends))).astype(np.int32)).buffers()[1]
                yield pa.record_batch(
                    [
                        pa.array(row["doc"], pa.int64()),
                        pa.array(row["start"] + starts),
                        pa.array(ends - starts),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids.tobytes())]),
                    ],
                    [id_column, "start", "n_tokens", "ids"],
                )

    return _positioned(spark, path).mapInArrow(read, f"`{id_column}` long, start long, n_tokens long, ids binary")


def tokens_at(positions: DataFrame, path: str, position: str = "position") -> DataFrame:
    """``position, token`` for each given position in the corpus; none beyond its end."""
    spark = positions.sparkSession
    segments = _positioned(spark, path)
    # Segments are cut at documents, so each step of SEGMENT_IDS meets few of them.
    step = lambda p: F.floor(p / SEGMENT_IDS)
    wanted = positions.select(F.col(position).alias("position")).withColumn("step", step(F.col("position")))
    spans = segments.select("start", "n").withColumn(
        "step", F.explode(F.sequence(step(F.col("start")), step(F.col("start") + F.col("n") - 1)))
    )
    asked = (
        wanted.join(spans, "step")
        .where("position >= start AND position < start + n")
        .groupBy("start")
        .agg(F.collect_list(F.col("position") - F.col("start")).alias("at"))
    )

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                codes = _codes(row)
                found = [codes[p] for p in row["at"]]
                yield pa.record_batch(
                    [pa.array([row["start"] + p for p in row["at"]], pa.int64()), pa.array(found, pa.int64())],
                    ["position", "token"],
                )

    return segments.join(asked, "start").mapInArrow(pick, "position long, token long")


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to files, and describe each document as read from them."""
    session.work_dir(spark)
    path = session.scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(BYTE_BPE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
