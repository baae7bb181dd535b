"""From raw documents to packed training sequences.

``STAGES`` lists the steps. Each takes ``(spark, docs, root)``, where ``root`` is the folder
of the tables, and returns what the next one gets. All but the last return the columns that
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import session
from starloom.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from starloom.llm.tokenizing import WORD_BPE, tokenizer_path
from starloom.sources.tables import read_table

#: Words that a Python worker remembers while it packs. The executors still hold the memory that
#: earlier stages made them take, so packing gets less of it here than in a job of its own.
REMEMBERED = 100_000


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told."""
    return language_id.keep_identified(docs)


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark texts."""
    return decontaminate.drop_leaking(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path(WORD_BPE), remembered=REMEMBERED)


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct),
    ("near deduplication", dissimilar),
    ("benchmark decontamination", unleaked),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result is written to the shared work
    folder, so a failure later on repeats nothing before it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = session.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
