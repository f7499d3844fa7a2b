"""Token ids against the tokenizer library itself, and exact round trips."""

import random

import numpy as np
import pytest

from tidewater.llm.bpe import decode, encode, encoding, token_ids

SCHEMA = "doc_id long, text string, ids string"


def ids_of(df):
    return sorted((r[0], np.frombuffer(r[1], "<u4").tolist()) for r in df.select("doc_id", "ids").collect())


# Texts made up for the test: ordinary, odd and hard to cut.
RNG = random.Random(7)
MIXED = "".join(RNG.choice(["we're ", "Straße ", "  ", "\n\n", "x1 ", "漢字", "don't", "!?", "\t", "🙂 ", "1234 ", "<|endoftext|>"])
                for _ in range(600))
ODD = ["", "a", " ", "it's 5 o'clock", MIXED, "a" * 900, " " * 700 + "end", "word " * 300, "x\n" * 200 + " " * 90, "'" * 500 + "re"]


def test_ids_equal_the_library_for_any_cut(spark, ranks):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], SCHEMA)
    expected = [(i, encoding(ranks).encode_ordinary(t)) for i, t in enumerate(ODD)]
    for chunk, overlap in ((100, 40), (64, 64), (32_768, 1_024)):
        assert ids_of(encode(df, ranks, chunk_chars=chunk, overlap_chars=overlap)) == expected


def test_decoding_gives_the_bytes_back(spark, ranks):
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], SCHEMA)
    got = {r.doc_id: bytes(r.decoded).decode() for r in decode(encode(df, ranks, chunk_chars=100, overlap_chars=40), ranks).collect()}
    assert got == dict(enumerate(ODD))


def test_nulls_and_repeated_rows_each_keep_a_row(spark, ranks):
    long = "one two three " * 20
    df = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, long, ""), (2, long, ""), (2, long, ""), (2, long + "x", "")], SCHEMA)
    got = [(r[0], len(r[1])) for r in encode(df, ranks, chunk_chars=100, overlap_chars=40).collect()]
    n = 4 * len(encoding(ranks).encode_ordinary(long))
    m = 4 * len(encoding(ranks).encode_ordinary(long + "x"))
    assert sorted(got, key=str) == sorted([(1, 0), (1, 0), (None, n), (2, n), (2, n), (2, m)], key=str)


def test_an_empty_table_gives_an_empty_table(spark, ranks):
    assert decode(encode(spark.createDataFrame([], SCHEMA), ranks), ranks).collect() == []


def test_an_overlap_must_fit_its_chunk(spark, ranks):
    with pytest.raises(ValueError):
        encode(spark.createDataFrame([], SCHEMA), ranks, chunk_chars=10, overlap_chars=20)


def test_long_runs_of_white_space_and_letters(spark, ranks):
    for run in (" ", "\n", " \t", "\u3000"):
        for text in (run * 25_000, "end" + run * 25_000, run * 25_000 + "x", "a\n" + run * 20_001 + "!" + run * 30_000 + "\nb"):
            assert token_ids(text, ranks).tolist() == encoding(ranks).encode_ordinary(text)
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "z" * 1_000_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.decoded).decode() for r in decode(encode(df, ranks), ranks).collect()} == dict(enumerate(texts))
