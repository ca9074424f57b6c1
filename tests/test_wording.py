"""Themes, the classifier on word vectors, and changes of mood, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector

from conftest import utc
from textpulse.operators.mean_vectors import KnownWordMean
from textpulse.plans import corpus, models
from textpulse.plans.keywords import mood_changes
from textpulse.session import run_dir

NOON = utc("2025-03-03T12:00:00")


@pytest.fixture(scope="module")
def vector_job(spark, sf_odd):
    out = run_dir(spark, "word_vector_model")
    rows = models.word_vector_job(spark, f"{sf_odd}/labelled_lines.parquet", out).collect()
    return out, rows


def test_word_vector_classifier_beats_the_most_frequent_label(spark, sf_odd, vector_job):
    split = corpus.train_test_split(spark, sf_odd).where("NOT train").select("line_id")
    labels = corpus.corpus_parse(spark, sf_odd).join(split, "line_id").groupBy("label").count().collect()
    _, rows = vector_job
    assert {row["label"] for row in rows} == {row["label"] for row in labels}
    assert {row["total"] for row in rows} == {sum(row["count"] for row in labels)}
    assert all(row["correct"] > max(label["count"] for label in labels) for row in rows)


def test_saved_word_vector_model_averages_the_known_words_of_raw_text(spark, vector_job):
    model = PipelineModel.load(f"{vector_job[0]}/model")
    vectors = {row["word"]: row["vector"].toArray() for row in model.stages[1].getVectors().collect()}
    first, second = sorted(word for word in vectors if word)[:2]
    texts = [f"{first} {second} {first} neverseen", "neverseen", "", " ", f"{first} {second} {first}"]
    rows = model.transform(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    mean = (2 * vectors[first] + vectors[second]) / 3
    assert np.allclose(rows[0]["text_vector"].toArray(), mean) and np.allclose(rows[4]["text_vector"].toArray(), mean)
    assert not rows[1]["text_vector"].toArray().any() and not rows[3]["text_vector"].toArray().any()
    assert rows[0]["predicted_label"] == rows[4]["predicted_label"]


def test_means_are_worked_out_once_and_not_for_every_element(spark):
    rows = spark.createDataFrame([(["a", "b"], [1.0, 2.0])], "tokens array<string>, mean array<double>")
    counts = CountVectorizerModel.from_vocabulary(["a"], inputCol="tokens", outputCol="known")
    texts = counts.transform(rows.withColumn("mean", array_to_vector("mean")))
    scaled = KnownWordMean(meanCol="mean", tokensCol="tokens", knownCol="known", outputCol="scaled").transform(texts)
    assert scaled.first()["scaled"].toArray().tolist() == [2.0, 4.0]
    plan = scaled.select("scaled")._jdf.queryExecution().optimizedPlan().toString()
    for part in plan.split("lambdafunction(")[1:]:
        depths = itertools.accumulate({"(": 1, ")": -1}.get(letter, 0) for letter in part)
        assert "known#" not in "".join(letter for letter, _ in zip(part, itertools.takewhile(lambda depth: depth >= 0, depths)))


def test_mood_changes_follow_each_author_and_keyword(spark):
    picks = random.Random(6)
    mentions = [
        (picks.choice("xy"), picks.choice([1, 1, 1, 2, 3]), i, NOON + dt.timedelta(minutes=10 * picks.randrange(60)),
         picks.choice(["POSITIVE", "NEGATIVE"]))
        for i in range(300)
    ]
    schema = "keyword string, user_id long, post_id long, ts timestamp, sentiment string"
    got = mood_changes(spark.createDataFrame(mentions, schema)).select("keyword", "user_id", "post_id", "previous_post_id")
    ordered = sorted(mentions, key=lambda m: (m[0], m[1], m[3], m[2]))
    expected = {
        (b[0], b[1], b[2], a[2]) for a, b in itertools.pairwise(ordered) if a[:2] == b[:2] and a[4] != b[4]
    }
    rows = [tuple(row) for row in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
