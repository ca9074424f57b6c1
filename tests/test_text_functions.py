"""Column functions: cleaning, single-space tokens, hashtags, Soundex, n-grams, buckets."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from textpulse.functions import (
    ascii_clean,
    is_hashtag,
    letters_clean,
    soundex_code,
    space_split,
    split_bucket,
    sparse_entries,
    word_ngrams,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b   ", ["a", "b"]),
        ("   ", []),
        ("", [""]),
        ("a\tb\r c", ["a\tb\r", "c"]),
        (None, None),
    ],
)
def test_space_split_keeps_inner_and_leading_empty_tokens(spark, text, tokens):
    assert one(spark, space_split, text) == tokens


def test_ascii_clean_deletes_non_ascii_and_turns_line_feeds_into_spaces(spark):
    assert one(spark, ascii_clean, "#café 😀\nx\ty\r") == "#caf  x\ty\r"
    assert one(spark, ascii_clean, None) is None


def test_letters_clean_keeps_letters_and_white_space_then_trims(spark):
    assert one(spark, letters_clean, "  The network is GOOD!\t") == "the network is good"
    assert one(spark, letters_clean, "café! 12 x\x0by") == "caf  x\x0by"


@pytest.mark.parametrize(
    "token, tag", [("#love", True), ("#ab", False), ("#abc", True), ("x#no", False), ("#news,", True)]
)
def test_hashtags_start_with_hash_and_are_longer_than_three(spark, token, tag):
    assert one(spark, is_hashtag, token) is tag


@pytest.mark.parametrize(
    "term, code",
    [
        ("#Hello", "H400"),
        ("#2016", ""),
        ("b2b", "B000"),
        ("Ashcraft", "A261"),
        ("Pfister", "P236"),
        ("#luv", "L100"),
        ("#Love", "L100"),
        ("ÉCOLE", "C400"),
        ("  !!! ", ""),
        ("Tymczak", "T522"),
    ],
)
def test_soundex_strips_non_letters_first(spark, term, code):
    assert one(spark, soundex_code, term) == code


@pytest.mark.parametrize(
    "text, default, shortened",
    [
        ("a", ["a"], ["a"]),
        ("a b", ["a", "b", "a b"], ["a"]),
        ("a b c", ["a", "b", "c", "a b", "b c", "a b c"], ["a", "b", "a b", "a b c"]),
        ("a b c d", ["a", "b", "c", "d", "a b", "b c", "c d", "a b c", "b c d"],
         ["a", "b", "c", "a b", "b c", "a b c", "b c d"]),
    ],
)
def test_ngram_bags(spark, text, default, shortened):
    assert sorted(one(spark, lambda c: word_ngrams(space_split(c)), text)) == sorted(default)
    assert sorted(one(spark, lambda c: word_ngrams(space_split(c), drop_tail=True), text)) == sorted(shortened)


def test_split_bucket_is_md5_prefix_modulo(spark):
    for doc_id in [0, 7, -5, 5000000000007, 9223372036854775807]:
        expected = int(hashlib.md5(f"11:{doc_id}".encode()).hexdigest()[:8], 16) % 10000
        assert one(spark, split_bucket, doc_id, "bigint") == expected


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * blocks :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_buckets_are_murmur3_of_utf8_bytes(spark):
    tokens = ["a", "", "ab", "abc", "abcd", "abcde", "wörld", "😀", "#Love,", "a\tb"]
    df = spark.createDataFrame([(tokens,)], "tokens array<string>")
    vec = HashingTF(inputCol="tokens", outputCol="v", numFeatures=10000).transform(df)
    entries = vec.select(sparse_entries(F.col("v")).alias("e")).first()["e"]
    got = {e["bucket"]: e["value"] for e in entries}
    expected: dict[int, float] = {}
    for t in tokens:
        b = murmur3_x86_32(t.encode("utf-8")) % 10000
        expected[b] = expected.get(b, 0.0) + 1.0
    assert got == expected
