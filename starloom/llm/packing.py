"""Documents packed into training sequences of a fixed length, by best-two-fit.

A sequence is filled greedily: always the longest piece that still fits. Then its shortest
piece is exchanged for two pieces that are still waiting, if two together fill the gap that
this opens more tightly. Only documents longer than a sequence are cut.

Placing a piece needs its length alone. Tokens are counted where the documents are; small
rows of lengths are dealt out at random to shares of about a hundred thousand, which are
packed on their own. A share wastes one sequence at most, so their number hardly matters.

A null text counts as empty and has the end token only. Rows with equal ids are packed each
for itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import session
from starloom.llm.tokenizing import ENCODED_BYTES, REMEMBERED, WORD_BPE, encoder, tokenizer_path
from starloom.llm.words import bound_batches, slices
from starloom.sources.tables import read_table

LENGTH = 4096
END_OF_TEXT = 1
SHARE = 100_000


def best_two_fit(lengths: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """``sequence, offset`` for each piece; ``lengths`` are from 1 to ``room``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=room + 1)  # waiting pieces of each length
    first = np.concatenate(([0], np.cumsum(left)[:-1]))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    given = np.zeros(room + 1, np.int64)  # pieces of each length that have a place
    sizes = np.arange(room + 1)

    def longest_up_to() -> np.ndarray:
        return np.maximum.accumulate(np.where(left > 0, sizes, 0))

    fits, number = longest_up_to(), 0
    while fits[room]:
        taken: list[int] = []
        gap = room
        while gap:
            size = int(fits[gap])
            if not size:
                break
            if not left[size]:
                fits = longest_up_to()
                continue
            left[size] -= 1
            taken.append(size)
            gap -= size
        if gap and len(taken) > 1:
            shortest = taken[-1]
            fits = longest_up_to()
            wider = gap + shortest
            one = sizes[: wider + 1][left[: wider + 1] > 0]
            other = fits[wider - one]
            other = np.where((other == one) & (left[one] < 2), fits[np.maximum(one - 1, 0)], other)
            both = np.where(other > 0, one + other, 0)
            if len(both) and both.max() > shortest:
                k = int(both.argmax())
                taken[-1:] = [int(one[k]), int(other[k])]
                left[shortest] += 1
                left[one[k]] -= 1
                left[other[k]] -= 1
                fits = longest_up_to()
        at = 0
        for size in taken:
            piece = order[first[size] + given[size]]
            sequence[piece], offset[piece] = number, at
            given[size] += 1
            at += size
        number += 1
    return sequence, offset


def _pieces(path: str, end: int, room: int, remembered: int):
    """For documents: their pieces, with place, length and checksum."""
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path, remembered)
        for batch in batches:
            for first, texts in slices(batch["text"], ENCODED_BYTES):
                part = batch.slice(first, len(texts))
                row, piece, start, length, check = [], [], [], [], []
                found, cuts = encode(texts)
                for n, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                    ids = found[a:b].tobytes() + last
                    for number, at in enumerate(range(0, len(ids), 4 * room)):
                        own = ids[at : at + 4 * room]
                        row.append(n)
                        piece.append(number)
                        start.append(at // 4)
                        length.append(len(own) // 4)
                        check.append(zlib.crc32(own))
                columns = [pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, check))]
                yield pa.record_batch(
                    [part["id"].take(pa.array(row, pa.int64())), *columns], ["id", "piece", "start", "length", "ids_crc32"]
                )

    return cut


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text: str = "text",
    end: int = END_OF_TEXT,
    room: int = LENGTH,
    share: int = SHARE,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """One row for each piece: its document's id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` (its place in the sequence).

    ``remembered`` words are kept by each Python worker with their ids: fewer need less memory
    and more time, and the result is the same."""
    session.work_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    fields = [T.StructField("piece", T.IntegerType())]
    fields += [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]
    pieces = rows.mapInArrow(_pieces(tokenizer, end, room, remembered), T.StructType([rows.schema["id"], *fields])).checkpoint()
    shares = max(1, round(pieces.count() / share))

    def pack(rows: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), room)
        sequence += rows["share"][0].as_py() << 32
        return rows.drop_columns("share").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    out = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    dealt = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shares))
    return (
        pieces.withColumn("share", dealt).groupBy("share").applyInArrow(pack, out).withColumnRenamed("id", id_column)
    )


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path(WORD_BPE))
