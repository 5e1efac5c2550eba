"""Word arrays, shards, packing, boilerplate lines and quality rules on small made-up texts."""

import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimstack.llm.boilerplate import remove_boilerplate
from dimstack.llm.packing import ChunkTokenizer, binary_lengths, pack_pieces
from dimstack.llm.quality import RULES, cascade, keep_good, quality_report, repeated_words
from dimstack.llm.shards import assign_shards, minimax_cuts
from dimstack.llm.words import shingle_hashes, texts_of

# All texts here are made up. Odd ones: null, empty, blank, Unicode spaces, a long text, equal texts.
ODD = [None, "", " \n\t ", "a", "Ä ö ü   x", "one two three\nfour", "x " * 3000, "same text", "same text"]
SCHEMA = "doc_id long, text string, source string, n_words string, shard string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "s", "clash", None) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "s", None, None)], SCHEMA)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAb é\n\t ", max_size=30)), max_size=6))
def test_words_and_windows_match_a_regular_expression(column):
    texts = texts_of(pa.array(column, pa.string()), fold_case=True)
    want = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("A", "a")) for t in column]
    assert [b - a for a, b in zip(texts.words, texts.words[1:])] == [len(w) for w in want]
    windows, offsets = texts.windows(3, short=True)
    grams = [[tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1 if w else 0))] for w in want]
    assert [b - a for a, b in zip(offsets, offsets[1:])] == [len(g) for g in grams]
    flat = [g for row in grams for g in row]
    assert len(set(zip(flat, windows.tolist()))) == len(set(flat)) == len(set(windows.tolist()))
    for i in range(len(column)):
        words = texts.hashes[texts.words[i] : texts.words[i + 1]]
        if len(words) >= 3:
            assert (shingle_hashes(words, 3) == windows[offsets[i] : offsets[i + 1]]).all()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=9), st.integers(1, 4))
def test_cuts_give_the_smallest_largest_shard(sizes, shards):
    def best(rest, k):
        return sum(rest) if k == 1 else min(max(sum(rest[:i]), best(rest[i:], k - 1)) for i in range(len(rest) + 1))

    cuts = [0, *minimax_cuts(sizes, shards), len(sizes)]
    assert cuts == sorted(cuts)
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, shards)


def test_shards_keep_equal_texts_together_and_number_slots_without_gaps(spark, odd):
    rows = assign_shards(odd, 3).collect()
    assert len(rows) == odd.count()
    places = [(r["shard"], r["slot"]) for r in rows]
    assert sorted(places) == [(s, i) for s, n in sorted(Counter(s for s, _ in places).items()) for i in range(n)]
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[7] == shard[8] and shard[0] == shard[1]
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[0]["size"], by_id[0]["text_crc32"]) == (16, 0)
    assert by_id[3]["text_crc32"] == zlib.crc32(b"a")
    assert assign_shards(odd.limit(0), 3).count() == 0


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_binary_lengths():
    assert binary_lengths(1, 8) == [1]
    assert binary_lengths(23, 8) == [8, 8, 4, 2, 1]


def test_chunked_tokens_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [*ODD, "don't  stop's\t\tx   y 12ab  ", "<|endoftext|> a", "it<|endoftext|>\n<|endoftext|>s  end", "Ñ é\r\n x", "日本 語　x  y"]
    found = ChunkTokenizer(vocabulary("byte_bpe_50k.tiktoken")).encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_pieces_cover_every_token_once(odd):
    rows = pack_pieces(odd, vocabulary("byte_bpe_50k.tiktoken"), longest=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0 for r in rows)
    for doc in range(9):
        at, total = 0, 0
        for r in sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])[:: 2 if doc == 5 else 1]:
            assert r["start"] == at
            at, total = at + r["length"], r["doc_tokens"]
        assert at == total > 0
    assert [r["length"] for r in rows if r["doc_id"] == 0] == [1]
    assert pack_pieces(odd.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_boilerplate_goes_and_copied_documents_stay(spark):
    notice = [(i, f"own {i}\nAll rights kept.\nlast {i}", f"site{i}", "clash") for i in range(10)]
    copies = [(100 + i, "first line\nsecond line\nthird line", f"site{i}", "clash") for i in range(10)]
    odd = [(200, None, None, None), (201, "", "site1", None), (202, "\n\nAll rights kept.\n", None, None)]
    docs = spark.createDataFrame([*notice, *copies, *odd, odd[1]], "doc_id long, text string, source string, line string")
    found = remove_boilerplate(docs)
    assert found.columns == docs.columns and found.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts[3] == "own 3\nlast 3"
    assert texts[104] == "first line\nsecond line\nthird line"
    assert (texts[200], texts[201], texts[202]) == (None, "", "\n\n")
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_every_line_of_a_longer_notice_goes_however_often_it_stands(spark):
    notice = "Terms of use\nAll rights kept.\nWrite to us"
    rows = [(i, f"own {i}\n{notice}\nlast {i}", f"site{i % 10}", None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    assert {r["doc_id"]: r["text"] for r in remove_boilerplate(docs).collect()} == {i: f"own {i}\nlast {i}" for i in range(60)}


def test_repeated_words_by_hand():
    texts = texts_of(pa.array(["a b c x a b c", "a a a a", "a b c", None]))
    assert repeated_words(texts).tolist() == [6, 4, 0, 0]


def test_cascade_order_never_changes_the_verdict(odd):
    good = " ".join(f"word{i}" for i in range(80))
    column = pa.array([*ODD, good, good + " | | | | | | | | | | |"], pa.string())
    rules = list(RULES.values())
    assert cascade(column, rules).tolist() == cascade(column, rules[::-1]).tolist() == [False] * 9 + [True, False]
    report = {r["doc_id"]: r for r in quality_report(odd).collect()}
    assert report[5]["n_words"] == 4 and report[0]["base_failed"] and not report[0]["kept"]
    kept = keep_good(odd.unionByName(odd.limit(1).withColumn("text", F.lit(good))))
    assert kept.columns == odd.columns and [r["text"] for r in kept.collect()] == [good]
    assert keep_good(odd.limit(0)).count() == 0
