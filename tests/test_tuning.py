"""Cross-validation from sums equals training a classifier for every fold and setting."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import write_tables
from textpulse.operators import models, tuning
from textpulse.plans import models as model_plans
from textpulse.session import run_dir
from textpulse.sources.corpus import parse_corpus, with_split


def test_scores_equal_separately_trained_classifiers(spark, sf_small):
    lines = f"{sf_small}/labelled_lines.parquet"
    settings = model_plans.TuningSettings(widths=(50, 3000), smoothings=(0.1, 10.0), folds=2)
    out = run_dir(spark, "test_tuning")
    got = {(r["buckets"], r["smoothing"]): r for r in model_plans.tuning_job(spark, lines, out, settings).collect()}
    train = with_split(parse_corpus(spark.read.parquet(lines))[0]).where("train").cache()
    for (width, smoothing), row in got.items():
        correct = 0
        for fold in (0, 1):
            own = F.col("bucket") % 2 == fold
            model = models.fit_naive_bayes(train.where(~own), width=width, smoothing=smoothing)
            correct += models.predictions(model, train.where(own), ["label"]).where("label = prediction").count()
        assert (row["correct"], row["total"]) == (correct, train.count())
    assert len(got) == 4
    best = min(got, key=lambda key: (-got[key]["correct"], key))
    assert [key for key, row in got.items() if row["best"]] == [best]
    saved = model_plans.load(f"{out}/model")
    again = models.fit_naive_bayes(train, width=best[0], smoothing=best[1])
    kept = [models.predictions(model, train, ["line_id"]) for model in (saved, again)]
    assert kept[0].exceptAll(kept[1]).count() == 0


def test_texts_without_tokens_follow_the_priors(spark):
    # Made-up lines: three of one label, with texts of spaces only.
    rows = [(n, "f.csv", f"{n},{int(n % 4 == 0)},   ") for n in range(40)]
    table = model_plans.nb_tuning_job(spark, write_tables(spark, labelled_lines=rows)).collect()
    train = with_split(parse_corpus(spark.createDataFrame(rows, "line_id long, file_name string, line string"))[0]).where("train")
    expected = train.where("label = 0").count()
    assert len(table) == 9 and {(row["correct"], row["total"]) for row in table} == {(expected, train.count())}
    assert [(row["buckets"], row["smoothing"]) for row in table if row["best"]] == [(1000, 0.1)]


def test_weights_are_sent_to_the_texts(spark, capsys):
    rows = [(n, float(n % 2), n % 3, ["some", "words"]) for n in range(12)]
    examples = spark.createDataFrame(rows, "line_id long, label double, fold int, tokens array<string>")
    tuning.cross_validate(examples, (10,), (1.0,)).explain("extended")
    assert "strategy=broadcast" in capsys.readouterr().out
