"""Exact duplicates, found by exchanging Golomb-coded fingerprints instead of texts.

1. The documents are stored in *blocks* (see ``blocks``), one for each input partition.
2. Each block sends the sorted 48-bit fingerprints of its texts to the fingerprints'
   *owners*, as Golomb-coded gaps.
3. An owner answers each block with a bitmap: which of its fingerprints other blocks hold
   too. A block adds those that it holds several times itself.
4. Only the rows marked that way, the suspects, are shuffled, grouped by their whole text:
   equal bytes decide, and each task sends one copy of a text at most.

Texts are compared as they are; a null text counts as empty. Of equal texts the row with
the largest id stays (a null id is the smallest; of rows alike in both, any one stays).
An empty table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import session
from starloom.llm import blocks
from starloom.llm.golomb import coded_parts, golomb_decode
from starloom.sources.tables import read_table

PRINT_BITS = 48


def _messages(owners: int):
    """For a block's rows: a coded list of fingerprints for each owner."""

    def send(rows: pa.Table) -> pa.Table:
        prints = np.unique(rows["fingerprint"].to_numpy().astype(np.uint64))
        block = rows["block"][0].as_py()
        out = [(block, *part[:-1]) for part in coded_parts(prints, owners, PRINT_BITS)]
        columns = list(zip(*out))
        return pa.table(
            {
                "block": pa.array(columns[0], pa.int32()),
                "owner": pa.array(columns[1], pa.int32()),
                "base": pa.array(columns[2], pa.int64()),
                "n": pa.array(columns[3], pa.int32()),
                "width": pa.array(columns[4], pa.int32()),
                "coded": pa.array(columns[5], pa.binary()),
            }
        )

    return send


def _answer(messages: pa.Table) -> pa.Table:
    """For all lists of an owner: a bitmap for each, of what other lists hold too."""
    lists = [
        golomb_decode(m["coded"], m["n"], m["width"]) + np.uint64(m["base"])
        for m in messages.select(["base", "n", "width", "coded"]).to_pylist()
    ]
    every = np.concatenate(lists)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    twice = np.zeros(len(every), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    cuts = np.cumsum([len(x) for x in lists])[:-1]
    bitmaps = [np.packbits(x).tobytes() for x in np.split(twice, cuts)]
    return messages.select(["block", "owner", "n"]).append_column(
        "bitmap", pa.array(bitmaps, pa.binary())
    )


def _mark(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """One byte for each row of a block, in the order of its rows: 1 for a suspect."""
    _, where, times = np.unique(
        rows["fingerprint"].to_numpy().astype(np.uint64), return_inverse=True, return_counts=True
    )
    told = sorted(answers.to_pylist(), key=lambda a: a["owner"])
    found = [np.unpackbits(np.frombuffer(a["bitmap"], np.uint8))[: a["n"]] for a in told]
    suspect = (np.concatenate(found).astype(bool) | (times > 1))[where]
    return blocks.pack(rows["block"][0].as_py(), rows["place"].to_numpy(), suspect)


def _compared(docs: DataFrame, id_column: str, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows with ``suspect``; and the groups of equal texts among the suspects."""
    spark = docs.sparkSession
    session.work_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    body = F.coalesce(F.col(text), F.lit(""))
    stored = blocks.store(
        docs,
        text_sha256=F.sha2(body.cast("binary"), 256),
        fingerprint=F.shiftrightunsigned(F.xxhash64(body), 64 - PRINT_BITS),
    )
    keys = stored.select("block", "place", "fingerprint")
    answers = (
        keys.groupBy("block")
        .applyInArrow(
            _messages(buckets),
            "block int, owner int, base long, n int, width int, coded binary",
        )
        .groupBy("owner")
        .applyInArrow(_answer, "block int, owner int, n int, bitmap binary")
    )
    marks = (
        keys.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_mark, blocks.MARKS)
        .checkpoint()
    )
    rows = blocks.marked(stored, marks).withColumnRenamed("marked", "suspect")
    number = F.col(f"doc.`{id_column}`")
    groups = (
        rows.where("suspect")
        .groupBy(F.coalesce(F.col(f"doc.`{text}`"), F.lit("")).alias("body"))
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.max(number).alias("keep_id"),
            F.max_by("place", F.coalesce(number, F.lit(-(1 << 63)))).alias("stays"),
        )
        .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "group_size", "keep_id", "stays")
        .checkpoint()
    )
    return rows, groups


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``keep_id`` (the id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``."""
    rows, groups = _compared(docs, id_column, text)
    number = F.col(f"doc.`{id_column}`")
    alone = rows.where("NOT suspect").select(
        number.alias(id_column),
        number.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "text_sha256",
    )
    grouped = (
        rows.where("suspect")
        .select(number.alias(id_column), "text_sha256", "place")
        .join(groups, "text_sha256")
        .select(
            id_column, "keep_id", "group_size", (F.col("place") == F.col("stays")).alias("kept"), "text_sha256"
        )
    )
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those whose text another kept document has."""
    rows, groups = _compared(docs, id_column, text)
    kept = rows.where("suspect").join(groups.select(F.col("stays").alias("place")), "place", "left_semi")
    return rows.where("NOT suspect").select("doc.*").unionByName(kept.select("doc.*"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, root, "documents"))
