"""Encoding, packing, sharding and token files against the tokenizers library."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from textpulse.llm import bpe, encoding, packing, sharding, token_files
from textpulse.session import run_dir

# Made up for the test: runs of white space, contractions, accents, combining marks, other
# scripts, a special token spelt out, very long words and control characters.
TEXTS = [
    "", " ", "a  b", " a \n\nb", "a \n b", "don't 'tis we'll", "café cafés", "x y   z",
    "a<|endoftext|>b <|endoftext|>  c", "ab\t\tc 12a_b—-c", "ж abcж 漢字 kana", "a\x1cb \x1c c\x00",
    "Σας ΟΔΟΣ İx", "(x) 3d 4'll a\r\nb", "a" * 3000, "ab" * 900 + "c" * 7, "=-" * 500, "word " * 3000,
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "other") for n, text in enumerate(TEXTS)] + [(98, None, None), (99, "word", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def ids_of(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_wordwise_ids_equal_the_librarys(name):
    encoder = encoding.library_encoder(tokenizer(name))
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(name, text), text[:30]


def test_memory_of_words_is_bounded_and_exact():
    memo = encoding.Memo(len, size=3)
    assert [memo["a" * n] for n in [*range(20), *range(20)]] == [*range(20)] * 2
    assert len(memo) <= 3 and len(memo.older) <= 3


def test_prefix_encoding_and_decoding(spark, docs):
    for row in bpe.encode_and_decode(docs, tokenizer("byte_bpe_50k.json")).collect():
        assert row["tokens"] == ids_of("byte_bpe_50k.json", row["text"])
        assert row["decoded"] == (row["text"] or "")


def test_packing_places_every_piece_without_gaps(spark, docs):
    pieces = encoding.cut_into_pieces(docs, tokenizer("word_bpe_49k.json"), capacity=64, end_id=0)
    packed = packing.pack_pieces(pieces, 64, order=["doc_id", "piece"]).toPandas()
    for doc_id, rows in packed.sort_values("piece").groupby("doc_id"):
        text = dict(enumerate(TEXTS)).get(doc_id, "word" if doc_id == 99 else None)
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == [*ids_of("word_bpe_49k.json", text), 0]
        assert rows.start.tolist() == [64 * n for n in range(len(rows))]
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64


def test_pieces_that_fit_nowhere_stay_unplaced(spark):
    pieces = spark.createDataFrame([(1, 5), (2, None), (3, 11), (4, 0), (5, 5)], "id long, length long")
    got = {r["id"]: (r["sequence_id"], r["offset"]) for r in packing.pack_pieces(pieces, 10, ["id"]).collect()}
    assert got == {1: (0, 0), 5: (0, 5), 2: (None, None), 3: (None, None), 4: (None, None)}
    assert packing.pack_pieces(pieces.limit(0), 10, ["id"]).count() == 0


@pytest.mark.parametrize("capacity, longest, pieces", [(10, 10, 60), (2048, 2048, 9000), (2048, 30, 500), (7, 7, 1)])
def test_bin_plans_are_tight(capacity, longest, pieces):
    counts = Counter(np.random.default_rng(pieces).integers(1, longest + 1, pieces).tolist())
    plan = packing.BinPlan(counts, capacity)
    large = Counter()
    filled = Counter()
    for row in plan.placements:
        for piece in range(row.pieces):
            filled[row.first_sequence + piece // row.per_bin] += row.length
            large[row.first_sequence + piece // row.per_bin] += 3 * row.length > capacity
    assert sum(row.pieces for row in plan.placements) == pieces
    assert max(filled.values()) <= capacity and max(large.values()) <= 2
    assert len(filled) == plan.sequences <= 1.15 * sum(k * n for k, n in counts.items()) / capacity + 2


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutation_is_reversible(size):
    permutation = sharding.Permutation(size, seed=5)
    forward = permutation.forward(np.arange(size))
    assert sorted(forward) == list(range(size))
    assert permutation.backward(forward).tolist() == list(range(size))


def test_shards_are_even_and_reproducible(spark):
    rows = [(n % 40, "x" if n < 60 else None, 1) for n in range(103)]  # repeated ids and rows
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    runs = []
    for parts in (2, 5):
        placed, _ = sharding.shuffle_into_shards(df.repartition(parts), 4, ["doc_id", "text"], seed=1)
        runs.append(sorted(map(tuple, placed.select("shard", "slot", "doc_id", "text").collect()), key=repr))
    assert runs[0] == runs[1]
    assert sorted(r[:2] for r in runs[0]) == sorted((n % 4, n // 4) for n in range(103))
    assert sharding.shuffle_into_shards(df.limit(0), 4, ["doc_id"])[0].count() == 0


def test_token_files_keep_order_and_ids(spark, docs):
    folder = run_dir(spark, "test-token-files")
    token_files.write_token_files(docs, folder, tokenizer("byte_bpe_50k.json"), end_id=2)
    read = token_files.read_token_files(spark, folder)
    rows = read.withColumn("crc", token_files.tokens_crc32("tokens")).orderBy("doc_id").collect()
    at = 0
    texts = dict(enumerate(TEXTS)) | {98: None, 99: "word"}
    assert [row["doc_id"] for row in rows] == sorted(texts)
    for row in rows:
        ids = [*ids_of("byte_bpe_50k.json", texts[row["doc_id"]]), 2]
        assert (row["start"], row["n_tokens"], row["tokens"]) == (at, len(ids), ids)
        assert row["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert [r["doc_id"] for r in read.where("doc_id = 99").select("doc_id").collect()] == [99]
