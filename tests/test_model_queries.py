"""Model queries against values worked out from the feature and parameter tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from textpulse.plans import corpus, models, sentiment, streams
from textpulse.sources.posts import first_deliveries


@pytest.fixture(scope="module")
def predicted(spark, sf_small):
    """Label and prediction of every held-out line, by the rule of the parameter table."""
    weights, likelihoods, priors = defaultdict(dict), {}, {}
    for row in corpus.tfidf(spark, sf_small).collect():
        weights[row["line_id"]][row["bucket"]] = row["weight"]
    for row in models.nb_model_params(spark, sf_small).collect():
        likelihoods[row["label"], row["bucket"]] = row["log_likelihood"]
        priors[row["label"]] = row["log_prior"]
    split = {row["line_id"] for row in corpus.train_test_split(spark, sf_small).where("NOT train").collect()}
    labels = {row["line_id"]: row["label"] for row in corpus.corpus_parse(spark, sf_small).collect()}

    def best(line):
        scores = {c: p + sum(w * likelihoods[c, b] for b, w in weights[line].items()) for c, p in priors.items()}
        return max(scores, key=lambda c: (scores[c], -c))

    return {line: (labels[line], best(line)) for line in split}


def test_heldout_predictions_and_their_metrics(spark, sf_small, predicted):
    got = {row["line_id"]: (row["label"], row["prediction"]) for row in models.heldout_predictions(spark, sf_small).collect()}
    assert got == predicted
    pairs = Counter(predicted.values())
    found = {(row["label"], row["prediction"]): row["n"] for row in models.confusion_counts(spark, sf_small).collect()}
    assert found == dict(pairs)
    correct = sum(n for (label, guess), n in pairs.items() if label == guess)
    assert tuple(models.accuracy_counts(spark, sf_small).first()) == (correct, len(predicted))
    saved = {row["line_id"]: row["prediction"] for row in models.model_save_load(spark, sf_small).collect()}
    assert saved == {line: guess for line, (_, guess) in predicted.items()}


def test_comparison_repeats_the_single_jobs(spark, sf_small, predicted):
    rows = defaultdict(dict)
    for row in models.nb_comparison(spark, sf_small).collect():
        rows[row["model"]][row["label"]] = (row["f1"], row["correct"], row["total"])
    jobs = {"nb_tf": models.nb_tf_job, "nb_tfidf": models.nb_tfidf_job, "nb_ngram": models.nb_ngram_job}
    for name, job in jobs.items():
        assert {row["label"]: tuple(row)[1:] for row in job(spark, sf_small).collect()} == rows[name]
    correct = sum(label == guess for label, guess in predicted.values())
    assert {row[1:] for row in rows["nb_tfidf"].values()} == {(correct, len(predicted))}
    eighty = corpus.train_test_split(spark, sf_small).where("NOT train80").count()
    assert {row[2] for row in rows["nb_tf"].values()} == {eighty}


def test_posts_are_scored_alike_by_every_job(spark, sf_small):
    feed = spark.read.parquet(f"{sf_small}/feed_posts.parquet")
    posts = first_deliveries(feed, ["ts", "text"]).where("text IS NOT NULL").cache()
    scored = models.saved_model_scoring(spark, sf_small).cache()
    assert scored.count() == posts.count() == scored.join(posts, "post_id").count()
    streamed = streams.nb_stream_scoring(spark, sf_small)
    assert streamed.exceptAll(scored).count() == 0 and streamed.count() == scored.count()
    hour = F.date_trunc("hour", "ts").alias("hour")
    hourly = posts.join(scored, "post_id").groupBy(hour).agg(F.count(F.lit(1)), F.sum(F.col("prediction")).cast("long"))
    expected = {tuple(row) for row in hourly.collect()}
    assert {tuple(row)[:3] for row in models.nb_hourly_sentiment(spark, sf_small).collect()} == expected
    by_grams = streams.ngram_post_scoring(spark, sf_small)
    assert by_grams.join(posts, "post_id").count() == posts.count() == by_grams.count()


def test_forest_scores_cover_the_held_out_lines(spark, sf_small, predicted):
    rows = models.forest_scores(spark, sf_small).collect()
    assert {row["line_id"]: row["label"] for row in rows} == {line: label for line, (label, _) in predicted.items()}
    assert all(row["prediction"] == float(row["score"] >= 0.5) and 0 <= row["score"] <= 1 for row in rows)


def test_lexicon_agreement_names_every_label(spark, sf_small):
    labels = {row["label"] for row in corpus.corpus_parse(spark, sf_small).where("label IN (0, 1)").collect()}
    rows = sentiment.corpus_lexicon_f1(spark, sf_small).collect()
    assert {row["label"] for row in rows} == labels and all(0 < row["f1"] <= 1 for row in rows)


def test_previews_return_what_they_print(spark, sf_small, capfd):
    posts = streams.stream_preview(spark, sf_small).collect()
    assert len(posts) == 10 and str(posts[0]["post_id"]) in capfd.readouterr().out
    labelled = streams.result_stream_preview(spark, sf_small)
    assert labelled.count() == 10 and labelled.exceptAll(streams.sentiment_stream(spark, sf_small).select(*labelled.columns)).count() == 0
