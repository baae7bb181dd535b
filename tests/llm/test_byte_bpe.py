"""Byte-level BPE ids against the tokenizer library on whole texts, and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

from starloom.llm import byte_bpe
from starloom.llm.tokenizing import tokenizer_path

RANKS = tokenizer_path(byte_bpe.RANKS)
BITS = ["a", "é ", "日本", "  ", "\n", "\n\n ", " x", "'s", "12", "...", "<|endoftext|>", "\t", " ", "\x1c", " b", " c d", "😀"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(BITS, rng.integers(0, 2_000))) for _ in range(40)]
    return texts + [None, "", "x" * 5_000, "日本" * 3_000, " " * 30_000 + "a", "a" + "\n" * 20_000, "a b", "a b"]


@pytest.mark.parametrize("sizes", [{}, {"chunk": 500, "overlap": 60}])
def test_ids_are_those_of_whole_texts_and_decode_to_them(spark, texts, sizes):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._read_ranks(RANKS), special_tokens={})
    rows = [(k, t, "old", 1, 2, 3) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, kept int, body int, place int").repartition(3)
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS, **sizes), RANKS)
    assert out.columns == ["doc_id", "text", "kept", "body", "place", "ids", "decoded"]
    found = {r.doc_id: r for r in out.collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert found[k].ids == library.encode_ordinary(text or "")
        assert bytes(found[k].decoded) == (text or "").encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), RANKS), RANKS).count() == 0


def test_white_space_too_long_for_the_library():
    own = byte_bpe.codec(RANKS)
    for text in (" " * 1_000_000 + "a", "a" + "\n" * 1_000_000, "b\n" + " " * 300_000 + "\n. c"):
        assert own.decode(own.encode(text)) == text.encode()
