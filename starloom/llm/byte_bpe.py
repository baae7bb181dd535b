"""Byte-level BPE ids of whole texts, and texts from ids, with a public rank file.

A pattern splits a text into pre-tokens, whose bytes are merged each for itself. Most texts
are encoded where they lie. A long one is cut into overlapping chunks that go to different
tasks. Each task splits its chunk from the chunk's own start, which may lie inside a
pre-token, so its first boundaries can be wrong. Once it has a boundary in common with the
chunk before, both go on alike. There the text is cut into pieces, which are encoded apart;
their ids together are those of the whole text. Decoding puts the ids' bytes together.

A null text counts as empty and has no ids. An unbroken word can be longer than an overlap;
such a text is encoded in one piece. An existing column with the name of the result is
replaced; other columns, repeated rows and their order don't matter.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import session
from starloom.llm.tokenizing import tokenizer_path
from starloom.llm.words import bound_batches, slices
from starloom.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the published ranks split a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and of the next one that it also has.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: The library's splitter gives up on white space that is much longer than this.
LONG_GAP = 10_000


@cache
def _read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes texts and decodes ids in one process."""

    def __init__(self, path: str, pattern: str):
        import regex
        import tiktoken

        ranks = _read_ranks(path)
        make = lambda name, split: tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.by_pattern, self.as_one = make("texts", pattern), make("gaps", "(?s).+")
        self.split = regex.compile(pattern)
        self.gap = regex.compile(r"\s{%d,}" % LONG_GAP)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. White space before another character leaves its last
        character to the pre-token after it; a long gap is merged apart."""
        if len(text) < LONG_GAP or not (gaps := list(self.gap.finditer(text))):
            return self.by_pattern.encode_to_numpy(text, disallowed_special=())
        parts, at = [], 0
        for gap in gaps:
            end = gap.end() - (gap.end() < len(text))
            parts.append(self.by_pattern.encode_to_numpy(text[at : gap.start()], disallowed_special=()))
            parts.append(self.as_one.encode_to_numpy(text[gap.start() : end], disallowed_special=()))
            at = end
        return np.concatenate([*parts, self.by_pattern.encode_to_numpy(text[at:], disallowed_special=())])

    def boundaries(self, chunk: str) -> np.ndarray:
        """Where pre-tokens end before white space. What follows has no say in such an end."""
        ends = [m.end() for m in self.split.finditer(chunk)][:-1]
        return np.array([e for e in ends if chunk[e] in " \t\r\n" and not chunk[e - 1].isspace()], np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def codec(path: str, pattern: str = PATTERN) -> Codec:
    """Loaded once in each Python worker."""
    return Codec(path, pattern)


def _encode(path: str, pattern: str):
    """``ids`` beside the column ``kept``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path, pattern)
        for batch in batches:
            for first, part in slices(batch["body"]):
                ids = [own.encode(t or "") for t in part.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.record_batch([batch["kept"].slice(first, len(part)), lists], ["kept", "ids"])

    return encode


def _with_ids(rows: DataFrame, path: str, pattern: str) -> DataFrame:
    ids = T.StructField("ids", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(_encode(path, pattern), T.StructType([rows.schema["kept"], ids]))


def _cut(size: int, overlap: int):
    """The chunks of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text in zip(batch["place"].to_pylist(), batch["body"]):
                text = text.as_py()
                for k, at in enumerate(range(0, len(text), size)):
                    yield pa.record_batch([[place], [k], [at], [text[at : at + size + overlap]]], ["place", "k", "start", "chunk"])

    return cut


def _edges(path: str, pattern: str, size: int, overlap: int):
    """The boundaries that each chunk sees in what it has in common with its neighbours."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path, pattern)
        for batch in batches:
            head, tail = [], []
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"].to_pylist()):
                ends = own.boundaries(chunk)
                head.append(start + ends[ends < overlap])
                tail.append(start + ends[ends >= size])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (head, tail)]
            yield pa.record_batch([batch["place"], batch["k"], *lists], ["place", "k", "head", "tail"])

    return find


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text between its cuts."""
    for batch in batches:
        for place, text, cuts in zip(batch["place"].to_pylist(), batch["body"], batch["cuts"].to_pylist()):
            text = text.as_py()
            for start, end in zip([0, *cuts], [*cuts, len(text)]):
                yield pa.record_batch([[place], [start], [text[start:end]]], ["place", "start", "body"])


def _encode_long(rows: DataFrame, path: str, pattern: str, size: int, overlap: int) -> DataFrame:
    """``kept, ids`` of texts that are cut into chunks."""
    stored = session.written(rows.withColumn("place", F.monotonically_increasing_id()), "long-texts")
    chunks = stored.select("place", "body").mapInArrow(_cut(size, overlap), "place long, k long, start long, chunk string")
    edges = chunks.repartition("place", "k").mapInArrow(
        _edges(path, pattern, size, overlap), "place long, k long, head array<long>, tail array<long>"
    )
    following = F.lead("head").over(Window.partitionBy("place").orderBy("k"))
    common = edges.withColumn("next", following).where("next IS NOT NULL").select(
        "place", F.array_min(F.array_intersect("tail", "next")).alias("cut")
    )
    met = common.groupBy("place").agg(F.sort_array(F.collect_list("cut")).alias("cuts"), F.count(F.lit(1)).alias("n"))
    # Boundaries are certain only as long as each chunk has met the one before.
    cuts = F.when(F.size("cuts") == F.col("n"), F.col("cuts")).otherwise(F.array().cast("array<long>"))
    pieces = (
        stored.select("place", "body")
        .join(met.select("place", cuts.alias("cuts")), "place", "left")
        .withColumn("cuts", F.coalesce("cuts", F.array().cast("array<long>")))
        .mapInArrow(_pieces, "place long, start long, body string")
        .repartition("place", "start")
    )
    done = _with_ids(pieces.select(F.struct("place", "start").alias("kept"), "body"), path, pattern)
    whole = done.groupBy("kept.place").agg(F.sort_array(F.collect_list(F.struct("kept.start", "ids"))).alias("parts"))
    return stored.join(whole, "place").select("kept", F.flatten("parts.ids").alias("ids"))


def encode_texts(
    docs: DataFrame,
    ranks: str,
    pattern: str = PATTERN,
    text: str = "text",
    ids: str = "ids",
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """``docs`` with the ids of each text, by the rank file at ``ranks``."""
    session.work_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    docs = docs.drop(ids)
    rows = docs.select(F.struct("*").alias("kept"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    short = _with_ids(rows.where(F.length("body") <= chunk), ranks, pattern)
    long = _encode_long(rows.where(F.length("body") > chunk), ranks, pattern, chunk, overlap)
    return short.unionByName(long).select("kept.*", F.col("ids").alias(ids))


def decode_ids(
    docs: DataFrame, ranks: str, pattern: str = PATTERN, ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """``docs`` with the bytes of each list of ids; they need not be valid text. A null list
    gives no bytes."""
    bound_batches(docs.sparkSession)
    docs = docs.drop(decoded)
    rows, at = docs.select(F.struct("*").alias("kept")), docs.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks, pattern)
        for batch in batches:
            for first in range(0, len(batch), 250):
                kept = batch["kept"].slice(first, 250)
                found = [own.decode(x.values.to_numpy()) if x.is_valid else b"" for x in kept.field(at)]
                yield pa.record_batch([kept, pa.array(found, pa.binary())], ["kept", "decoded"])

    schema = T.StructType([*rows.schema.fields, T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(decode, schema).select("kept.*", F.col("decoded").alias(decoded))


def text_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of ids, and digests of its ids and of what they decode to."""
    ranks = tokenizer_path(RANKS)
    docs = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_ids(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
