"""The training-data operators against brute force, exact round trips and held-out
accuracy, on small rows made up here and on the smallest tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    golomb,
    language_id,
    line_dedup,
    near_dedup,
    ngram_lm,
    packing,
    token_files,
    tokenizing,
    url_filter,
)
from starloom.llm.words import word_hashes
from tests.helpers import same_rows

BYTE = tokenizing.tokenizer_path(tokenizing.BYTE_BPE)
WORD = tokenizing.tokenizer_path(tokenizing.WORD_BPE)
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"

# Made-up rows: nulls, blanks, repeats, a long word, a long text, and columns named like the
# operators' own.
ODD = [
    (1, "the cat sat on the mat, and then it slept for hours", "en"),
    (2, "the cat sat on the mat, and then it slept for hours", "en"),
    (2, "the cat sat on the mat, and then it slept for hours", "en"),
    (3, None, "en"),
    (4, "", None),
    (5, "", "en"),
    (6, " \n\t ", None),
    (7, "x" * 20_000, "en"),
    (8, "Der Hund schläft\nunter dem  Tisch. " * 2_000, "de"),
    (9, "12 34 !!", None),
    (None, "no number here", "en"),
    (None, None, None),
    (10, f"before it {PASSAGE} and after it", "en"),
]
SCHEMA = "doc_id long, text string, lang string, source string, doc string, place int, block string, n int, id int, marks int, share int"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(a, b, c, "site", None, 1, "b", None, 7, 8, 9) for a, b, c in ODD]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


def key(value):
    return -math.inf if value is None else value


def test_golomb_lists_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 2, 500):
        values = np.unique(rng.integers(0, 1 << 48, n).astype(np.uint64))
        for _, base, count, width, coded, part in golomb.coded_parts(values, 7, 48):
            assert (golomb.golomb_decode(coded, count, width) + np.uint64(base) == values[part]).all()


def test_exact_duplicates_equal_grouping_by_text(odd, none):
    groups = defaultdict(list)
    for number, text, _ in ODD:
        groups[text or ""].append(number)
    want = Counter()
    for number, text, _ in ODD:
        same = groups[text or ""]
        want[number, max(same, key=key), len(same), hashlib.sha256((text or "").encode()).hexdigest()] += 1
    rows = exact_dedup.exact_duplicates(odd).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_equal_fingerprints_do_not_make_duplicates(odd, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    assert exact_dedup.drop_exact_duplicates(odd).count() == len({text or "" for _, text, _ in ODD})


@pytest.mark.parametrize(
    "job, sql",
    [
        (url_filter.judge_pages_job, url_filter.JUDGE_PAGES_SQL),
        (line_dedup.drop_boilerplate_lines_job, line_dedup.DROP_BOILERPLATE_LINES_SQL),
        (chat_format.format_chats_job, chat_format.MAXIMAL_CONVERSATIONS_SQL),
    ],
)
def test_jobs_equal_reference_sql(spark, small, job, sql):
    import duckdb

    con = duckdb.connect()
    for name in ("pages", "documents", "conversations"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{small}/{name}.parquet')")
    assert same_rows(job(spark, small).collect(), con.execute(sql).fetchall())


def test_longest_url_rule_wins(spark):
    rules = url_filter.rule_table(
        spark, [("net", "/", "block"), ("b.net", "/x", "allow"), ("b.net", "/xy/", "block"), ("b.net", "/x", "allow")]
    )
    cases = {
        "http://a.net/": "block",
        "http://a.net": "allow",  # an empty path does not begin with the rule's
        "HTTPS://A.B.NET/x1?q=/xy/": "allow",
        "http://b.net/xy/z#f": "block",
        "http://ab.net/x": "block",
        "http://net/x": "block",
        "b.net/x": "allow",
        "http://b.network/x": "allow",
        "": "allow",
        None: "allow",
    }
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, rule string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert {r.url: r.verdict for r in rows} == cases
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_boilerplate_is_judged_by_site(spark):
    rows = [(k, s, f"menu\nown {s} {k}\n\nend") for s in "ab" for k in range(20)]
    rows = [(k, s, t if s == "a" else t.replace("menu", f"menu {k}")) for k, s, t in rows] + [(99, None, None)]
    pages = spark.createDataFrame(rows, "page long, source string, text string")
    found = {(r.page, r.source): r for r in line_dedup.drop_boilerplate_lines(pages).collect()}
    assert found[3, "a"].text == "own a 3\n" and found[3, "a"].lines_dropped == 2
    assert found[3, "b"].text == "menu 3\nown b 3\n"
    assert found[99, None].text is None and found[99, None].lines_dropped == 0


def test_boilerplate_of_a_few_pages_goes_but_not_what_only_copies_share(spark):
    """Made-up pages: 3 % of a site have a footer, and one page has ten copies."""
    rows = [(k, "a", f"page {k}" + "\nfooter" * (k % 33 == 0)) for k in range(200)]
    rows += [(200 + k, "a", "copied\ntext") for k in range(10)]
    pages = spark.createDataFrame(rows, "page long, source string, text string")
    found = {r.page: r for r in line_dedup.drop_boilerplate_lines(pages).collect()}
    assert {n for n, r in found.items() if r.lines_dropped} == set(range(0, 200, 33))
    assert found[66].text == "page 66" and found[203].text == "copied\ntext"


def test_snapshots_of_a_chat_collapse(spark):
    # Made-up chats.
    long = ["hi", "hello", "more", "yes"]
    rows = [(1, k, "user", t) for k, t in enumerate(long)]
    rows += [(2, k, "user", t) for k, t in enumerate(long[:2])] + [(3, 0, "user", "hi"), (3, 1, "user", "other")]
    rows += [(4, k + 5, "user", t) for k, t in enumerate(long)] + [(3, 0, "user", "hi"), (None, None, None, None)]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.n_turns, r.text) for r in out.collect()}
    assert set(found) == {1, 3, None}
    assert found[3] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nother<|im_end|>\n")


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up chats.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (None, 0, "user", "hi"), (None, 1, "bot", "hello")]
    rows += [(None, 0, "user", "what"), (None, 7, "user", "what"), (2, 3, "user", "bye"), (None, 3, "user", "bye")]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    said = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert Counter(map(tuple, out.collect())) == Counter(
        [
            (1, 2, said("user", "hi") + said("bot", "hello")),
            (2, 1, said("user", "bye")),
            (None, 1, said("bot", "hello")),
            (None, 1, said("user", "what")),
        ]
    )


def test_language_is_right_for_held_out_texts(spark, small, odd, none):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = language_id.identify_language_job(spark, small).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    model = language_id.train_language_model(odd)
    told = language_id.identify_language(odd, model).collect()
    assert len(told) == len(ODD)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in told)
    nothing = language_id.train_language_model(none)
    assert {r.lang_pred for r in language_id.identify_language(odd, nothing).collect()} == {"und"}


def test_texts_without_any_label_stay_if_they_have_a_letter(odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_identified(unlabelled)
    assert kept.columns == odd.columns
    assert Counter(r.text for r in kept.collect()) == Counter(t for _, t, _ in ODD if re.search(r"[^\W\d_]", t or ""))


def test_number_signs_are_no_letters():
    texts = ["½ ² Ⅷ ٣ _ 1", "ª", "日", "", None, "é"]
    assert language_id.LanguageModel._letters(pa.array(texts)).tolist() == [False, True, True, False, False, True]


def test_many_short_texts_stay_apart(spark):
    """More texts in one batch than a slice may have, each with words of its own."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "40000")
    docs = spark.range(0, 20_000, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("text"), "id").alias("text"))
    found = near_dedup.near_duplicates(docs).where("doc_id <> class_id").count()
    spark.conf.set(key, before)
    assert found == 0


def test_codewords_differ():
    for n in (2, 3, 7, 30):
        code = language_id.codewords(n)
        assert len({tuple(row) for row in code}) == n
        assert (np.abs(code.sum(0)) < n).all()


def shingle_set(text):
    words = re.findall(r"[^\s]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def assert_near_duplicates_equal_brute_force(docs):
    rows = [(r.doc_id, shingle_set(r.text)) for r in docs.collect()]
    of = {number: number for number, _ in rows}

    def top(x):
        while of[x] != x:
            x = of[x]
        return x

    for k, (a, left) in enumerate(rows):
        for b, right in rows[:k]:
            if left and right and len(left & right) >= 0.8 * len(left | right):
                of[top(a)] = top(b)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert len({(top(n), found[n]) for n in of}) == len({top(n) for n in of}) == len(set(found.values()))


def test_near_duplicates_equal_brute_force(spark, small):
    assert_near_duplicates_equal_brute_force(spark.read.parquet(f"{small}/documents.parquet"))


def test_near_duplicates_among_texts_that_share_a_passage(spark, monkeypatch):
    """Made-up texts: one long passage, and endings that only some pairs share."""
    monkeypatch.setattr(near_dedup, "CENTRES", 1)
    passage = " ".join(f"common{k}" for k in range(70))
    endings = [" ".join(f"own{k // 2}x{j}" for j in range(16)) + f" last{k}" for k in range(40)]
    rows = [(k, f"{passage} {ending}") for k, ending in enumerate(endings)]
    assert_near_duplicates_equal_brute_force(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))


def test_near_duplicates_of_which_one_repeats_a_line(spark):
    """Made-up pairs: the second text has a line 50 times that the first lacks."""
    rows = []
    for k in range(40):
        common = " ".join(f"common{k}x{j}" for j in range(104))
        line = " ".join(f"line{k}x{j}" for j in range(15))
        rows += [(2 * k, common), (2 * k + 1, common + f"\n{line}" * 50)]
    assert_near_duplicates_equal_brute_force(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))


def test_near_duplicates_of_odd_rows(odd, none):
    rows = near_dedup.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    blank = sum(not (text or "").strip() for _, text, _ in ODD)
    assert sum(r.kept for r in rows) == blank + len({t for _, t, _ in ODD if (t or "").strip()})
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.drop_near_duplicates(odd).columns == odd.columns


def test_signatures_estimate_similarity():
    left, right = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    text = np.repeat([0, 1], 1000)
    made = near_dedup.prob_minhash(text, np.concatenate([left, right]), np.ones(2000), 2, 2000)
    assert abs((made[0] == made[1]).mean() - 800 / 1200) < 0.05


def test_scores_equal_counting(odd, none, spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(odd.select("doc_id", "text"))
    number = F.col("doc_id")
    rows = ngram_lm.score_texts(docs, language_id.fold(number, 10) == 0, language_id.fold(number, 10) == 1).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]

    def tokens(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]

    held = lambda n: zlib.crc32(b"" if n is None else str(n).encode()) % 10 == 0
    counts = Counter(w for n, t in texts if not held(n) for w in tokens(t))
    total, whole = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = Counter()
    for n, t in texts:
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.1) / whole) for w in own)
        want[n, held(n), len(own), sum(counts[w] > 0 for w in own), total, round(base, 5)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == want
    apart = [r for r in rows if r.held_out]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    assert ngram_lm.score_texts(none, number == 0, number == 1).count() == 0


def test_shares_are_the_most_likely():
    ratio, n = np.array([0.0, 4.0]), np.array([60.0, 40.0])
    share = ngram_lm.learn_shares(np.array([2, 2]), ratio, n)[2]
    likely = lambda s: (n * np.log(1 - s + s * ratio)).sum()
    assert likely(share) >= max(likely(s) for s in np.linspace(0, 0.99, 100)) - 1e-9


def test_rearranged_benchmark_passages_are_found(spark, odd, none):
    a, b = PASSAGE.split(" seven ")
    items = spark.createDataFrame(
        [(1, PASSAGE), (2, None), (3, "short"), (4, "none of these words are in any document at all")], "item_id long, text string"
    )
    docs = spark.createDataFrame(
        [(1, f"Seven {b} in between {a.upper()}"), (2, "one two three four five"), (3, None), (4, "short")], "doc_id long, text string"
    )
    for words in (5, 1_000):  # the benchmark in several blocks, and in one
        found = {r.doc_id: r.leaks for r in decontaminate.find_leaks(docs, items, block_words=words).collect()}
        assert {n for n, leaks in found.items() if leaks} == {1}
        assert found[1][0].item_id == 1 and found[1][0].covered == 1
    kept = decontaminate.drop_leaking(odd, items)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 1
    assert decontaminate.drop_leaking(odd, items.limit(0)).count() == len(ODD)
    assert decontaminate.find_leaks(none, items).count() == 0


def test_tiles_are_longest_first_and_apart():
    assert decontaminate.tile(np.array([0, 1, 2, 0]), np.array([10, 11, 12, 50])) == [(0, 10, 7)]
    assert sorted(decontaminate.tile(np.array([0, 6, 7]), np.array([20, 0, 1]))) == [(0, 20, 5), (6, 0, 6)]


ODD_TEXTS = [
    "hi <|endoftext|> a", "<|ENDOFTEXT|>", "a ", "a   b", " a b", "x\u3000 y", "", " ", "  a", "a  b", "a \n b", "x\ty", "x a.\nB c", "x a\n\nb\n", "x \nb.\n", "x a\n.b\nc", "it's don't", "<|endoftext|> a", "A.B,c ...", "é é", "日本 語 1 2a", "\x1c a", "😀 a", "ª º"
]


plain = cache(Tokenizer.from_file)


def plain_ids(path, text):
    return plain(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTE, WORD])
def test_ids_are_those_of_whole_texts(path, small):
    texts = pq.read_table(f"{small}/documents.parquet", columns=["text"])["text"].combine_chunks().slice(0, 100)
    texts = pa.concat_arrays([pa.array([*ODD_TEXTS, None, *ODD_TEXTS]), texts.cast(pa.string())])
    for _ in range(2):  # the second time every word is known
        ids, ends = tokenizing.encoder(path)(texts)
        for text, a, b in zip(texts.to_pylist(), ends, ends[1:]):
            assert ids[a:b].tolist() == plain_ids(path, text)


def test_token_files_round_trip(spark, odd, none, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(odd, path, BYTE, segment_ids=50)
    texts = sorted(((n, t or "") for n, t, _ in ODD), key=lambda r: (key(r[0]), r[1]))
    want = [np.array([*plain_ids(BYTE, t), 2], "<u4").tobytes() for _, t in texts]
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [n for n, _ in texts]
    assert sorted(bytes(r.ids) for r in rows) == sorted(want)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    stream = np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u4")
    asked = spark.range(0, len(stream) + 50, 37).withColumnRenamed("id", "position")
    found = {r.position: r.token for r in token_files.tokens_at(asked, path).collect()}
    assert found == {k: stream[k] for k in range(0, len(stream), 37)}
    token_files.write_token_files(none, f"{path}-none", BYTE)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_direct_codes_give_every_value():
    values = np.random.default_rng(2).integers(0, 1 << 20, 3_000).astype(np.uint32)
    codes = token_files.DirectCodes.encode(values)
    assert (codes.decode() == values).all()
    assert [codes[k] for k in range(0, 3_000, 7)] == values[::7].tolist()


def test_packing_is_gapless_and_tight(odd, none):
    rows = packing.pack_documents(odd, WORD, room=64, share=400).toPandas().sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    # Each document's pieces are all there, one after the other, with its own ids.
    want = Counter()
    for number, text, _ in ODD:
        ids = np.array([*plain_ids(WORD, text), 1], "<u4")
        want.update((number, k, 64 * k, len(ids[64 * k : 64 * k + 64]), zlib.crc32(ids[64 * k : 64 * k + 64])) for k in range(-(-len(ids) // 64)))
    found = rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)
    assert Counter((None if math.isnan(r[0]) else r[0], *r[1:]) for r in found) == want
    assert packing.pack_documents(none, WORD).count() == 0
    lengths = np.random.default_rng(3).integers(1, 2_000, 5_000)
    sequence, _ = packing.best_two_fit(lengths)
    assert np.bincount(sequence, lengths).max() <= 4_096
    assert sequence.max() + 1 <= math.ceil(lengths.sum() / 4_096) + 2


def test_word_hashes_depend_on_words_alone():
    hashes, starts = word_hashes(pa.array(["A b", None, "", "b  a\n", "ab"]))
    assert starts.tolist() == [0, 2, 2, 2, 4, 5]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_pipeline_stages_keep_columns_and_take_effect(spark, odd, none, small):
    docs = odd
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small).checkpoint()
        assert stage(spark, none, small).count() == 0
        if name != "packing":
            assert kept.columns == odd.columns and kept.count() <= docs.count()
            docs = kept
    assert sorted(r.doc_id for r in docs.collect() if r.doc_id) == [2, 7, 8, 10]
    assert {r.doc_id for r in kept.collect()} == {None, 2, 7, 8, 10}


def test_words_already_known_are_not_learned_again(monkeypatch):
    """The sentences are made up for the test."""
    encode = tokenizing.encoder(tokenizing.tokenizer_path(tokenizing.BYTE_BPE), 5_000)
    remembering, asked = encode.__self__, []
    learn = remembering._learn
    monkeypatch.setattr(remembering, "_learn", lambda words: (asked.append(set(words)), learn(words))[1])
    texts = pa.array(["a quick brown fox, and Zo\u00eb x\u00b2 met", "and the fox left."])
    first = encode(texts)[0].tolist()
    asked.clear()
    assert encode(texts)[0].tolist() == first and not any(asked)
    assert encode(pa.array(["a quick owl left."])) and asked[-1] == {"owl"}
    whole = [remembering.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
    assert first == whole[0] + whole[1]


@pytest.mark.parametrize("name", [tokenizing.BYTE_BPE, tokenizing.WORD_BPE])
def test_words_are_learned_without_the_punctuation_after_them(name):
    """The sentences are made up for the test."""
    encode = tokenizing.encoder(tokenizing.tokenizer_path(name), 6_000)
    texts = ["a fox, a fox. a fox", "a don't, x.. .b, , c1, d., İx, ǅ. fiﬁ, é. \U0001d41a, go.", "a İx ǅ ﬁn ª,"]
    ids, ends = encode(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:]):
        assert ids[a:b].tolist() == plain_ids(tokenizing.tokenizer_path(name), text)
    known = encode.__self__.young
    assert "fox" in known and not {"fox,", "fox."} & set(known)
