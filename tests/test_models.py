"""Corpus parsing, features, Naive Bayes, metrics, save and load, forest, word vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from textpulse.operators import features, metrics, models
from textpulse.plans import corpus as corpus_plans
from textpulse.plans import models as model_plans
from textpulse.session import run_dir
from textpulse.sources.corpus import examples, parse_corpus, with_split


def lines_table(spark, lines):
    return write_tables(spark, labelled_lines=[(i, "ds.csv", line) for i, line in enumerate(lines)])


def test_parse_accepts_and_rejects_every_line_once(spark):
    # Invented raw lines: valid rows, a header, a short line, bad labels, CR endings.
    folder = lines_table(
        spark,
        [
            "1,1,happy good day",
            "2,0,web,sad bad day",
            '3,1.0,good, "really" good',
            "id,label,text",
            "4,1",
            "5,pos,nice",
            "",
            "6,0,\r",
            "7,1,late line\r",
            "x8,1,bad id",
            "99999999999999999999,1,too long",
            "9,,empty label",
        ],
    )
    accepted = {r["line_id"]: (r["doc_id"], r["label"], r["text"]) for r in corpus_plans.corpus_parse(spark, folder).collect()}
    rejects = {r["line_id"]: r["reason"] for r in corpus_plans.corpus_rejects(spark, folder).collect()}
    assert accepted == {
        0: (1, 1.0, "happy good day"),
        1: (2, 0.0, "web,sad bad day"),
        2: (3, 1.0, 'good, "really" good'),
        7: (6, 0.0, ""),
        8: (7, 1.0, "late line"),
    }
    assert rejects == {3: "bad_id", 4: "no_text", 5: "bad_label", 6: "bad_id", 9: "bad_id", 10: "bad_id", 11: "bad_label"}


def test_tokens_come_from_the_text_only(spark):
    folder = lines_table(spark, ["1,1,a  b ", "2,0,   ", "3,1,"])
    got = {r["line_id"]: r["tokens"] for r in corpus_plans.labelled_examples(spark, folder).collect()}
    assert got == {0: ["a", "", "b"], 1: [], 2: [""]}


F5 = [
    "1,1,happy good day",
    "2,1,happy happy good",
    "3,1,good rare",
    "4,0,sad bad day",
    "5,0,sad bad",
]


def test_texts_of_only_spaces_have_no_features(spark):
    folder = lines_table(spark, [*F5, "6,0,   "])
    for query in (corpus_plans.hashed_tf, corpus_plans.tfidf):
        assert {r["line_id"] for r in query(spark, folder).collect()} == {0, 1, 2, 3, 4}
    assert corpus_plans.idf_weights(spark, folder).count() == features.WIDTH
    assert model_plans.nb_model_params(spark, folder).count() > 0


def test_training_rows_are_dealt_alike_on_every_cluster(spark):
    rows = spark.range(100, numPartitions=3).withColumnRenamed("id", "line_id")
    dealt = [
        [r["line_id"] for r in models.spread(df, 5).where(F.spark_partition_id() == 2).collect()]
        for df in (rows, rows.repartition(7))
    ]
    assert dealt[0] == dealt[1] and models.spread(rows, 5).rdd.getNumPartitions() == 5


def test_naive_bayes_predicts_by_prior_and_likelihood(spark):
    folder = lines_table(spark, F5)
    train = parse_corpus(spark.read.parquet(f"{folder}/labelled_lines.parquet"))[0]
    model = models.fit_naive_bayes(train, idf=False)
    new = spark.createDataFrame([(1, "happy walk"), (2, "bad rain bad"), (3, "umbrella")], "id long, text string")
    got = {r["id"]: r["prediction"] for r in models.predictions(model, new, ["id"]).collect()}
    assert got == {1: 1.0, 2: 0.0, 3: 1.0}


def test_parameter_table_equals_fitted_model(spark, sf_small):
    params = model_plans.nb_model_params(spark, sf_small)
    data = with_split(parse_corpus(spark.read.parquet(f"{sf_small}/labelled_lines.parquet"))[0])
    model = models.fit_naive_bayes(data.where("train"))
    nb = model.stages[3]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    rows = params.where(F.col("bucket").isin(0, 1, 7, 4242, 9999)).collect()
    rows += params.orderBy(F.desc("log_likelihood")).limit(20).collect()
    for r in rows:
        c = int(r["label"])
        assert r["log_prior"] == pytest.approx(pi[c], rel=1e-9)
        assert r["log_likelihood"] == pytest.approx(theta[c][r["bucket"]], rel=1e-9)
    assert params.count() == 2 * features.WIDTH


def test_idf_table_equals_fitted_idf(spark, sf_small):
    idf = {r["bucket"]: r["idf"] for r in corpus_plans.idf_weights(spark, sf_small).collect()}
    data = with_split(parse_corpus(spark.read.parquet(f"{sf_small}/labelled_lines.parquet"))[0])
    model = models.fit_naive_bayes(data.where("train"))
    fitted = model.stages[2].idf.toArray()
    assert len(idf) == features.WIDTH
    assert max(abs(idf[b] - fitted[b]) for b in range(features.WIDTH)) < 1e-12


def test_hashed_counts_sum_to_token_counts(spark, sf_small):
    ex = corpus_plans.corpus_examples(spark, sf_small)
    hashed = corpus_plans.hashed_tf(spark, sf_small).groupBy("line_id").agg(F.sum("count").alias("s"))
    sizes = ex.select("line_id", F.size("tokens").cast("double").alias("s")).where("s > 0")
    assert hashed.exceptAll(sizes).count() == 0 and sizes.exceptAll(hashed).count() == 0


def test_metrics_from_a_confusion_table(spark):
    preds = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0)], "prediction double, label double")
    f1 = {r["label"]: r["f1"] for r in metrics.label_f1(preds).collect()}
    assert f1 == {0.0: pytest.approx(0.5), 1.0: pytest.approx(2 / 3)}
    acc = metrics.accuracy_counts(preds).first()
    assert (acc["correct"], acc["total"]) == (3, 5)
    ev = {r["label"]: (r["correct"], r["total"]) for r in metrics.evaluation(preds).collect()}
    assert ev == {0.0: (3, 5), 1.0: (3, 5)}


def test_saved_model_predicts_like_the_fitted_one(spark, sf_small):
    lines = f"{sf_small}/labelled_lines.parquet"
    out = run_dir(spark, "test_nb")
    metrics_rows = model_plans.naive_bayes_job(spark, lines, out)
    assert {r["label"] for r in metrics_rows.collect()} <= {0.0, 1.0}
    before = spark.read.parquet(f"{out}/predictions")
    _, test = model_plans.split_corpus(spark, lines, f"{out}/again", 6000, 11)
    after = model_plans.score_texts(model_plans.load(f"{out}/model"), test, ["line_id", "label"])
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    with pytest.raises(Exception):
        model_plans.save(model_plans.load(f"{out}/model"), f"{out}/model")
    model_plans.save(model_plans.load(f"{out}/model"), f"{out}/model", overwrite=True)
    stages = [type(s).__name__ for s in model_plans.load(f"{out}/model").stages]
    assert stages == ["SQLTransformer", "HashingTF", "IDFModel", "NaiveBayesModel", "SQLTransformer"]


def test_forest_scores_are_reproducible(spark, sf_small):
    lines = f"{sf_small}/labelled_lines.parquet"
    settings = model_plans.ForestSettings(trees=5, depth=4)
    a, b = run_dir(spark, "test_forest"), run_dir(spark, "test_forest")
    model_plans.forest_job(spark, lines, a, settings)
    model_plans.forest_job(spark, lines, b, settings)
    sa, sb = spark.read.parquet(f"{a}/scores"), spark.read.parquet(f"{b}/scores")
    assert sa.exceptAll(sb).count() == 0
    assert sa.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_word_vectors_cover_frequent_words(spark, sf_small):
    vectors = model_plans.word_vectors(spark, sf_small)
    accepted, _ = parse_corpus(spark.read.parquet(f"{sf_small}/labelled_lines.parquet"))
    words = examples(accepted).select(F.explode("tokens").alias("w")).groupBy("w").count().where("count >= 5")
    assert {r["word"] for r in vectors.collect()} == {r["w"] for r in words.collect()}
    first = vectors.first()["vector"]
    assert len(first) == 100 and all(math.isfinite(v) for v in first)


def test_jobs_replace_outputs_only_when_asked(spark, sf_small):
    lines = f"{sf_small}/labelled_lines.parquet"
    out = run_dir(spark, "test_rerun")
    settings = model_plans.NaiveBayesSettings(ngrams=True, drop_tail=True)
    first = {tuple(r) for r in model_plans.naive_bayes_job(spark, lines, out, settings, save_model=False).collect()}
    with pytest.raises(Exception):
        model_plans.naive_bayes_job(spark, lines, out, settings, save_model=False)
    again = model_plans.naive_bayes_job(spark, lines, out, settings, save_model=False, overwrite=True)
    assert {tuple(r) for r in again.collect()} == first


def test_large_corpora_are_trained_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(models, "VECTOR_TOKENS", 10)
    sentences = spark.createDataFrame([(["a", "b", "c"],)] * 21, "tokens array<string>")
    assert models.vector_partitions(sentences, 4) == 7 and models.vector_partitions(sentences.limit(2), 4) == 4
    assert models.vector_partitions(sentences.limit(0), 4) == 4
