"""Word vectors factorised in blocks: coverage, neighbourhoods and odd sentences."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from textpulse.operators import embeddings
from textpulse.operators.embeddings import factorised_word_vectors

SCHEMA = "tokens array<string>"


def test_words_that_share_contexts_lie_close(spark):
    # Made-up sentences: each topic has its own neighbours, its names never stand together.
    picks = random.Random(4)
    topics = {f"topic{t}": ([f"name{t}{n}" for n in range(5)], [f"near{t}{n}" for n in range(12)]) for t in range(8)}
    sentences = []
    for _ in range(4000):
        names, near = topics[picks.choice(list(topics))]
        sentences.append((picks.choices(near, k=3) + [picks.choice(names)] + picks.choices(near, k=3) + ["the"],))
    rows = factorised_word_vectors(spark.createDataFrame(sentences, SCHEMA), size=20, blocks=3).collect()
    vectors = {row["word"]: np.array(row["vector"]) / np.linalg.norm(row["vector"]) for row in rows}
    assert set(vectors) == {word for names, near in topics.values() for word in names + near} | {"the"}
    names = [(t, vectors[name]) for t, (own, _) in topics.items() for name in own]
    alike = [a @ b for i, (s, a) in enumerate(names) for t, b in names[:i] if s == t]
    others = [a @ b for i, (s, a) in enumerate(names) for t, b in names[:i] if s != t]
    assert np.mean(alike) > 0.8 and np.mean(others) < 0.3


def test_every_frequent_word_has_a_vector(spark):
    rows = [(["a", "b", None, "a"],)] * 5 + [(["alone"],)] * 5 + [(["rare", "a"],), ([],), (None,)]
    got = {row["word"]: row["vector"] for row in factorised_word_vectors(spark.createDataFrame(rows, SCHEMA), size=4).collect()}
    assert set(got) == {"a", "b", "alone"} and got["alone"] == [0.0] * 4
    assert all(len(vector) == 4 and np.isfinite(vector).all() for vector in got.values())
    assert factorised_word_vectors(spark.createDataFrame([(["x"],)], SCHEMA)).count() == 0
    assert factorised_word_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_are_counted_over_blocks_and_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 50)
    picks = random.Random(7)
    rows = [[picks.randrange(-3, 4) for _ in range(picks.randrange(9))] for _ in range(90)]
    expected = Counter(
        (word, near) for row in rows for i, word in enumerate(row) for j, near in enumerate(row) if 0 < abs(i - j) <= 3
    )
    sentences = spark.createDataFrame([(row,) for row in [*rows, None]], "tokens array<long>")
    got = [tuple(row) for row in embeddings.neighbour_counts(sentences, 3).collect()]
    assert {(word, near): n for word, near, n in got} == expected and len(got) == len(expected)
