"""The language of a text, by binary classifiers and an error-correcting code.

Each language has a codeword of bits. For each bit a classifier on byte trigrams tells the
languages with a 1 there from those with a 0. Its odds come from trigram counts over all
labelled texts, summed in Spark, with equal weight for each language. A text's language is
the one whose codeword its bits contradict least: each bit adds a logistic loss, weighted by
how well that bit tells the language apart. A few wrong bits therefore do no harm. A text
whose best language is not clearly ahead is flagged as ambiguous.

Only the text decides. A null text, or one without a letter, gets ``und`` and a score of 0;
so does every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import bound_batches, buffers, slices
from starloom.sources.tables import read_table

FEATURES = 1 << 13
UNKNOWN = "und"
#: Below this share of the belief, the best language is not clearly ahead.
CLEAR = 0.8
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature number for each byte, with the two after it (spaces beyond the end), and
    where each text begins."""
    raw, offsets = buffers(texts)
    low = _LOWER[raw]
    ends = offsets[1:][np.diff(offsets) > 0]
    second, third = np.roll(low, -1), np.roll(low, -2)
    second[ends - 1] = 32
    third[ends - 1] = 32
    third[ends[ends > 1] - 2] = 32
    whole = low << np.uint32(16) | second << np.uint32(8) | third
    return (whole * np.uint32(2654435761)) >> np.uint32(32 - 13), offsets


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each language: all possible splits for up to seven, else
    the draw (of many) whose closest two rows differ most."""
    if languages <= 7:
        splits = np.arange(1, 1 << max(0, languages - 1))
        bits = splits[None, :] >> np.arange(languages)[:, None] & 1
        return 2.0 * bits - 1
    rng, width = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    best, apart = None, -1
    for _ in range(50):
        drawn = rng.choice([-1.0, 1.0], (languages, width))
        drawn[0, np.abs(drawn.sum(0)) == languages] *= -1  # a bit has to split the languages
        near = (width - drawn @ drawn.T) / 2 + width * np.eye(languages)
        if near.min() > apart:
            best, apart = drawn, near.min()
    return best


@dataclass
class LanguageModel:
    """``weights`` by feature and bit; ``code`` and ``trust`` by language and bit."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    trust: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and its share of the belief (0 to 1)."""
        names: list[str] = []
        scores: list[np.ndarray] = []
        for _, part in slices(texts, (1 << 22) // max(8, self.code.shape[1])):
            found, offsets = _trigrams(part)
            sums = np.zeros((len(part), self.code.shape[1]))
            there = np.flatnonzero(np.diff(offsets))
            if len(there) and self.code.shape[1]:
                sums[there] = np.add.reduceat(self.weights[found], offsets[there], axis=0)
            loss = np.logaddexp(0, -np.clip(sums, -50, 50)[:, None, :] * self.code)
            belief = -(loss * self.trust).sum(2)
            belief = np.exp(belief - belief.max(1, initial=-np.inf, keepdims=True))
            share = belief / belief.sum(1, keepdims=True)
            best = share.argmax(1) if self.languages else np.zeros(len(part), int)
            letters = self._letters(part) if self.languages else np.zeros(len(part), bool)
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            scores.append(np.where(letters, share.max(1, initial=0), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)

    @staticmethod
    def _letters(texts: pa.Array) -> np.ndarray:
        """Which texts have a letter of any script."""
        raw, offsets = buffers(texts)
        so_far = np.concatenate(([0], np.cumsum(_ASCII_LETTER[raw])))
        out = so_far[offsets[1:]] > so_far[offsets[:-1]]
        for k in np.flatnonzero(~out & (np.diff(offsets) > 0)):
            out[k] = any(map(str.isalpha, texts[int(k)].as_py()))
        return out


def _count(language: str, text: str):
    """For each task: how often each language has each feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch[language].to_pylist(), object)
            for first, part in slices(batch[text]):
                found, offsets = _trigrams(part)
                own = names[first : first + len(part)]
                for name in set(own):
                    mine = np.repeat(own == name, np.diff(offsets))
                    seen = np.bincount(found[mine], minlength=FEATURES)
                    totals[name] = totals.get(name, 0) + seen
        for name, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pa.record_batch(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(seen[at], pa.int64())],
                ["language", "feature", "n"],
            )

    return count


def train_language_model(labelled: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from all rows that have a language. The driver receives one count for each
    language and feature (8,192 of them), whatever the size of the corpus."""
    bound_batches(labelled.sparkSession)
    counts = (
        labelled.where(F.col(language).isNotNull())
        .select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
        .mapInArrow(_count("language", "text"), "language string, feature int, n long")
        .groupBy("language", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["language"].unique())
    table = np.full((len(languages), FEATURES), 0.5)
    table[np.searchsorted(languages, counts["language"]) if languages else [], counts["feature"].astype(int)] += counts["n"].astype(float)
    share = table / table.sum(1, keepdims=True)
    code = codewords(len(languages))
    ones = (code.T > 0).astype(float)
    weights = (
        np.log(ones @ share / np.maximum(ones.sum(1, keepdims=True), 1))
        - np.log((1 - ones) @ share / np.maximum((1 - ones).sum(1, keepdims=True), 1))
    ).T if languages else np.zeros((FEATURES, 0))
    trust = np.maximum(share @ weights * code, 1e-6)
    trust *= code.shape[1] / np.maximum(trust.sum(1, keepdims=True), 1e-6)
    # Neighbouring trigrams share bytes, so each tells about a third of what it seems to.
    return LanguageModel(languages, (weights / 3).astype(np.float32), code, trust)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``."""
    spark = docs.sparkSession
    bound_batches(spark)
    learned = spark.sparkContext.broadcast(model)  # languages x 8,192 numbers at most
    docs = docs.drop("lang_pred", "score", "ambiguous")
    rows = docs.select(F.struct("*").alias("doc"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = learned.value.predict(batch["doc"].field(text))
            yield pa.record_batch(
                [batch["doc"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc", "lang_pred", "score"],
            )

    schema = T.StructType(
        [*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    return rows.mapInArrow(predict, schema).select(
        "doc.*", "lang_pred", "score", (F.col("score") < CLEAR).alias("ambiguous")
    )


def fold(number: Column, folds: int) -> Column:
    """A fixed fold of each row, by its number."""
    return F.crc32(F.coalesce(number.cast("string"), F.lit("")).cast("binary")) % folds


def identify_language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the two folds that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose text has a letter."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = [LanguageModel._letters(part) for _, part in slices(batch["doc"].field(text))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *letters])))

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(keep, rows.schema).select("doc.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, learning from their own ``lang`` labels.
    Texts without a letter go; short or mixed texts, which are merely ambiguous, stay. Without
    any label there is nothing to tell languages by, and every text with a letter stays."""
    model = train_language_model(docs)
    if not model.languages:
        return _with_letters(docs)
    return identify_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*[F.col(f"`{c}`") for c in docs.columns])
