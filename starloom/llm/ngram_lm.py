"""A word-pair language model by deleted interpolation, and every text's score under it.

The probability of a word after another is a mixture of two estimates: how often the pair
occurs among all pairs with that first word, and how often the word occurs at all. The share
of the first depends on how frequent the first word is (one share for each power of two).
The shares are learned by expectation maximisation on counts from which the event at hand
was deleted, over a tenth of the training texts.

The counts cover all training texts, so there are about as many as there are words in the
corpus. They are never in one place:

1. Documents are stored in blocks of some megabytes of text (see ``blocks``). Each block
   sends its distinct words and pairs, with its own counts, to the hashes' owners, as sorted
   Golomb-coded lists.
2. An owner adds up the counts and answers each list with the totals.
3. Each block then knows the corpus counts of all that it contains, and reduces a text to
   the ratios between the two estimates. Learning the shares and scoring need only those.

Words are separated by white space, with A-Z in lower case. After each text comes an end
token, which counts as a word; it also precedes the first word. A null text counts as empty
and has the end token only. Without any training text all estimates are 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import session
from starloom.llm import blocks
from starloom.llm.golomb import coded_parts, golomb_decode
from starloom.llm.language_id import fold
from starloom.llm.words import bound_batches, mix, word_hashes
from starloom.sources.tables import read_table

#: Bytes of text in a block; bits of a word's or a pair's hash; added to every word's count.
BLOCK_BYTES, GRAM_BITS, ADDED = 12_000_000, 52, 0.1
#: Classes of contexts by the powers of two of their count.
CONTEXTS = 64
END = np.uint64(0xE5D)
WORD, PAIR = 0, 1


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``block``: a new number after every BLOCK_BYTES of text."""
    partition, before = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        length = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        reached = before + np.cumsum(length.astype(np.int64))
        before = int(reached[-1]) if len(reached) else before
        yield batch.append_column("block", pa.array(partition + reached // BLOCK_BYTES, pa.int64()))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of all pairs, and where each text begins. A text's last
    token is its end, which is also what precedes the next text's first."""
    hashes, starts = word_hashes(texts)
    first = starts + np.arange(len(starts))
    token = np.full(int(first[-1]), END, np.uint64)
    token[np.arange(len(hashes)) + np.repeat(np.arange(len(texts)), np.diff(starts))] = hashes
    pair = mix(np.concatenate(([END], token[:-1])) * np.uint64(0x9E3779B97F4A7C15) + token)
    drop = np.uint64(64 - GRAM_BITS)
    return mix(token) >> drop, pair >> drop, first


def _ask(owners: int):
    """For a block: its distinct words and pairs, each with its count in training texts."""

    def ask(rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py()
        word, pair, first = _grams(rows["text"].combine_chunks())
        trains = np.repeat(~rows["held_out"].to_numpy(), np.diff(first)).astype(np.uint64)
        out = []
        for kind, gram in ((WORD, word), (PAIR, pair)):
            both = np.sort(gram << np.uint64(1) | trains)
            gram = both >> np.uint64(1)
            new = np.flatnonzero(np.diff(gram, prepend=np.uint64((1 << 64) - 1)))
            counts = np.add.reduceat(both & np.uint64(1), new).astype(np.uint32)
            for owner, base, n, width, coded, part in coded_parts(gram[new], owners, GRAM_BITS):
                out.append((block, kind, owner, base, n, width, coded, counts[part].tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _ASKED)], schema=_ASKED)

    return ask


_ASKED = pa.schema(
    [
        ("block", pa.int64()), ("kind", pa.int32()), ("owner", pa.int32()), ("base", pa.int64()),
        ("n", pa.int32()), ("width", pa.int32()), ("coded", pa.binary()), ("counts", pa.binary()),
    ]
)
ASKED = "block long, kind int, owner int, base long, n int, width int, coded binary, counts binary"
TOTALS = "block long, kind int, owner int, totals binary, tokens long, distinct long"


def _answer(lists: pa.Table) -> pa.Table:
    """For all lists of an owner: the summed counts, in each list's order. The first row
    also has the owner's sum and its number of different words or pairs seen in training."""
    asked = lists.select(["base", "n", "width", "coded"]).to_pylist()
    gram = np.concatenate([golomb_decode(m["coded"], m["n"], m["width"]) + np.uint64(m["base"]) for m in asked])
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in lists["counts"]])
    order = np.argsort(gram, kind="stable")
    new = np.diff(gram[order], prepend=np.uint64((1 << 64) - 1)) != 0
    sums = np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new))
    totals = np.empty(len(gram), np.int64)
    totals[order] = sums[np.cumsum(new) - 1]
    parts = np.split(totals, np.cumsum([m["n"] for m in asked])[:-1])
    rest = [0] * (len(asked) - 1)
    return pa.table(
        {
            "block": lists["block"],
            "kind": lists["kind"],
            "owner": lists["owner"],
            "totals": pa.array([p.astype(np.uint32 if p.max() < 1 << 32 else np.int64).tobytes() for p in parts], pa.binary()),
            "tokens": pa.array([int(sums.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((sums > 0).sum()), *rest], pa.int64()),
        }
    )


def _totals(answers: pa.Table, kind: int, asked: np.ndarray, owners: int) -> np.ndarray:
    """The answered counts for the sorted distinct hashes ``asked``."""
    told = {a["owner"]: a["totals"] for a in answers.to_pylist() if a["kind"] == kind}
    out, at = np.empty(len(asked), np.int64), 0
    owner = (asked >> np.uint64(GRAM_BITS - 24)) * np.uint64(owners) >> np.uint64(24)
    for name, n in zip(*(x.tolist() for x in np.unique(owner, return_counts=True))):
        out[at : at + n] = np.frombuffer(told[name], np.uint32 if len(told[name]) == 4 * n else np.int64)
        at += n
    return out


RATIOS = T.StructType(
    [
        T.StructField("unseen", T.ArrayType(T.LongType())),  # by context class: pairs never seen
        T.StructField("context", T.BinaryType()),  # of each other pair, its context class
        T.StructField("ratio", T.BinaryType()),  # and the pair's estimate over the word's
    ]
)


def _ratios(count: np.ndarray, context: np.ndarray, pair: np.ndarray, share: np.ndarray) -> dict:
    kind = np.zeros(len(count), np.uint8)
    some = context > 0
    kind[some] = np.log2(context[some]).astype(np.uint8) + 1
    seen = some & (pair > 0)
    ratio = pair[seen] / context[seen] / share[seen]
    return {
        "unseen": np.bincount(kind[~seen], minlength=CONTEXTS).tolist(),
        "context": kind[seen].tobytes(),
        "ratio": ratio.astype(np.float32).tobytes(),
    }


def _reduce(owners: int, tokens: int, distinct: int):
    """For a block and its answers: each text's counts, its score by words alone, and its
    ratios; for texts that teach the shares also the ratios with each event deleted."""
    whole = tokens + ADDED * (distinct + 1)
    kind = pa.struct([("unseen", pa.list_(pa.int64())), ("context", pa.binary()), ("ratio", pa.binary())])

    def reduce(rows: pa.Table, answers: pa.Table) -> pa.Table:
        word, pair, first = _grams(rows["text"].combine_chunks())
        asked = np.unique(word)
        count = _totals(answers, WORD, asked, owners)
        end = count[np.searchsorted(asked, mix(np.array([END])) >> np.uint64(64 - GRAM_BITS))]
        count = count[np.searchsorted(asked, word)]
        asked = np.unique(pair)
        together = _totals(answers, PAIR, asked, owners)[np.searchsorted(asked, pair)]
        context = np.concatenate((end, count[:-1]))
        share = (count + ADDED) / whole
        score = np.add.reduceat(np.log10(share), first[:-1])
        known = np.add.reduceat((count > 0).astype(np.int64), first[:-1])
        own, deleted = [], []
        for a, b, teaches in zip(first[:-1], first[1:], rows["teaches"].to_pylist()):
            c, h, p = count[a:b], context[a:b], together[a:b]
            own.append(_ratios(c, h, p, share[a:b]))
            deleted.append(_ratios(c - 1, h - 1, p - 1, (c - 1 + ADDED) / (whole - 1)) if teaches else None)
        return pa.table(
            {
                "id": rows["id"],
                "held_out": rows["held_out"],
                "n_tokens": pa.array(np.diff(first), pa.int64()),
                "n_known": pa.array(known, pa.int64()),
                "base_score": pa.array(score, pa.float64()),
                "own": pa.array(own, kind),
                "deleted": pa.array(deleted, kind),
            }
        )

    return reduce


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many events of each context class have which ratio, to a 32nd of a power of two
    (step -100000: a pair never seen)."""
    for batch in batches:
        for row in batch["deleted"].to_pylist():
            context = np.frombuffer(row["context"], np.uint8).astype(np.int64)
            step = np.rint(32 * np.log2(np.frombuffer(row["ratio"], np.float32))).astype(np.int64)
            context = np.concatenate((np.arange(CONTEXTS), context))
            step = np.concatenate((np.full(CONTEXTS, -100_000), step))
            n = np.concatenate((row["unseen"], np.ones(len(context) - CONTEXTS, np.int64)))
            yield pa.record_batch([pa.array(context), pa.array(step), pa.array(n.astype(np.int64))], ["context", "step", "n"])


def learn_shares(context: np.ndarray, ratio: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Expectation maximisation: for each context class the share of the pair estimate,
    from ``n`` events with each ``ratio`` between the estimates. A class without events gets
    the share over all classes; class 0 (contexts never seen) has none."""

    def fit(ratio: np.ndarray, n: np.ndarray) -> float:
        share, total = 0.5, n.sum()
        for _ in range(10_000 if total else 0):
            new = float((n * share * ratio / (share * ratio + 1 - share)).sum() / total)
            if abs(new - share) < 1e-9:
                break
            share = new
        return min(share, 0.999) if total else 0.0

    some = context > 0
    every = fit(ratio[some], n[some])
    shares = [fit(ratio[context == k], n[context == k]) if n[context == k].sum() else every for k in range(CONTEXTS)]
    return np.array([0.0, *shares[1:]])


def score_texts(docs: DataFrame, held_out: Column, teaches: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (of the corpus), ``base_score`` (by words alone) and
    ``score``, both log10 probabilities of the whole text.

    The model learns its counts from rows that are not ``held_out``, and its shares from
    those of them for which ``teaches`` holds.
    """
    spark = docs.sparkSession
    session.work_dir(spark)
    bound_batches(spark)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_column).alias("id"), held_out.alias("held_out"), (teaches & ~held_out).alias("teaches"), F.col(text).cast("string").alias("text")
    )
    numbered = rows.mapInArrow(_number_blocks, T.StructType([*rows.schema.fields, T.StructField("block", T.LongType())]))
    stored = blocks.store(numbered, block=F.col("block")).select("block", "doc.id", "doc.held_out", "doc.teaches", "doc.text")

    path = session.scratch_path(spark, "ngram-counts")
    stored.select("block", "held_out", "text").groupBy("block").applyInArrow(_ask(owners), ASKED).groupBy(
        "kind", "owner"
    ).applyInArrow(_answer, TOTALS).write.parquet(path)
    answers = spark.read.parquet(path)
    tokens, distinct = answers.where(F.col("kind") == WORD).agg(F.sum("tokens"), F.sum("distinct")).first()
    tokens, distinct = tokens or 0, distinct or 0

    schema = T.StructType(
        [
            rows.schema["id"], T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
            T.StructField("own", RATIOS), T.StructField("deleted", RATIOS),
        ]
    )
    path = session.scratch_path(spark, "ngram-ratios")
    stored.groupBy("block").cogroup(answers.select("block", "kind", "owner", "totals").groupBy("block")).applyInArrow(
        _reduce(owners, tokens, distinct), schema
    ).write.parquet(path)
    reduced = spark.read.parquet(path)

    events = (
        reduced.where("deleted IS NOT NULL")
        .select("deleted")
        .mapInArrow(_events, "context long, step long, n long")
        .groupBy("context", "step")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # 64 classes, and some hundred steps in each
    )
    step = events["step"].to_numpy(np.float64)
    ratio = np.where(step == -100_000, 0.0, 2.0 ** (np.maximum(step, -1000) / 32))
    shares = learn_shares(events["context"].to_numpy(), ratio, events["n"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = np.log10(1 - shares)
        for batch in batches:
            gain = []
            for row in batch["own"].to_pylist():
                share = shares[np.frombuffer(row["context"], np.uint8)]
                ratio = np.frombuffer(row["ratio"], np.float32).astype(np.float64)
                gain.append(float(np.log10(1 - share + share * ratio).sum() + unseen @ np.array(row["unseen"])))
            columns = [c for c in batch.schema.names if c != "own"]
            yield batch.select(columns).append_column("gain", pa.array(gain, pa.float64()))

    own = reduced.drop("deleted")
    out = T.StructType([*(f for f in own.schema.fields if f.name != "own"), T.StructField("gain", T.DoubleType())])
    return own.mapInArrow(score, out).select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score", (F.col("base_score") + F.col("gain")).alias("score"),
    )


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score, by a model of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    number = F.col("doc_id")
    return score_texts(docs, held_out=fold(number, 10) == 0, teaches=fold(number, 10) == 1)
