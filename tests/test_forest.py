"""Regression forests on the words that texts hold, on texts made up for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from conftest import write_tables
from textpulse.operators import forest, models
from textpulse.operators.forest import grow_forest
from textpulse.operators.models import fit_forest
from textpulse.plans.models import split_corpus
from textpulse.session import run_dir


def test_a_tree_takes_the_split_that_lowers_the_variance_most(spark):
    words = [{0: 1, 5: 2}, {0: 2, 6: 1}, {5: 3}, {0: 3, 6: 1}, {}, {0: 3, 5: 1}, {0: 1, 6: 2}, {0: 2}]
    labels = [0.0, 0.0, 1.0, 1.0, 0.0, 1.0, 0.0, 1.0]
    rows = [(n, y, list(held), list(held.values())) for n, (held, y) in enumerate(zip(words * 40, labels * 40))]
    texts = spark.createDataFrame(rows, "draw long, label double, buckets array<int>, counts array<int>")
    forest = grow_forest(texts, width=8, trees=1, depth=6, bins=32, seed=3)

    def variance(bucket: int, cut: int) -> float:
        sides = [[y for held, y in zip(words, labels) if (held.get(bucket, 0) > cut) == side] for side in (True, False)]
        return sum(sum((y - sum(side) / len(side)) ** 2 for y in side) for side in sides if side)

    best = min(itertools.product((0, 5, 6), range(3)), key=lambda split: variance(*split))
    assert (forest.bucket[0, 1], forest.cut[0, 1]) == best == (0, 2)
    scored = texts.select("label", forest.score(F.col("buckets"), F.col("counts")).alias("score")).collect()
    assert all(row["score"] == row["label"] for row in scored if row["score"] in (0, 1))
    assert sum((row["score"] - row["label"]) ** 2 for row in scored) < 1


def test_the_forest_does_not_depend_on_partitions(spark):
    rows = [(n, f"w{n % 7} w{n % 11} w{n % 13} w{n % 7}", float(n % 7 > 3 or n % 11 == 0)) for n in range(600)]
    train = spark.createDataFrame(rows, "line_id long, text string, label double")
    settings = {"width": 1 << 12, "trees": 6, "depth": 5}
    one, other = (fit_forest(train, partitions=n, **settings).transform(train) for n in (16, 37))
    scores = {row["line_id"]: row["score"] for row in one.collect()}
    assert scores == {row["line_id"]: row["score"] for row in other.collect()}
    assert sum((scores[n] >= 0.5) == (label == 1.0) for n, _, label in rows) > 500


def test_the_forest_is_the_same_when_sums_are_cut_into_pieces(spark, monkeypatch):
    rows = [(n * 7919, float(n % 5 > 2), [n % 5, 5 + n % 7, 12 + n % 11], [1 + n % 3, 1, 2]) for n in range(400)]
    texts = spark.createDataFrame(rows, "draw long, label double, buckets array<int>, counts array<int>")
    settings = {"width": 32, "trees": 4, "depth": 4, "bins": 32, "seed": 5}
    whole = forest.grow_forest(texts, **settings)
    monkeypatch.setattr(forest, "BLOCK", 100)
    pieces = forest.grow_forest(texts, **settings)
    assert (whole.bucket >= 0).sum() > 8
    assert all((getattr(whole, name) == getattr(pieces, name)).all() for name in ("bucket", "cut", "mean"))


def test_levels_read_stored_texts_and_not_cached_ones(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(models, "grow_forest", lambda texts, *_: seen.append(texts))
    fit_forest(spark.createDataFrame([(1, "a b", 1.0), (2, "a c", 0.0)], "line_id long, text string, label double"))
    assert seen[0].count() == 2 and seen[0].inputFiles() and not seen[0].is_cached


def test_a_corpus_in_one_file_is_spread_over_the_cores(spark):
    folder = write_tables(spark, labelled_lines=[(n, "ds.csv", f"{n},{n % 2},some words") for n in range(50)])
    lines = f"{folder}/labelled_lines.parquet"
    spark.read.parquet(lines).coalesce(1).write.parquet(f"{folder}/one_file.parquet")
    train, _ = split_corpus(spark, f"{folder}/one_file.parquet", run_dir(spark, "test_spread"), 6000, 11)
    assert train.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
