"""Text-model jobs and queries: Naive Bayes variants, random forest, word vectors.

Each ``*_job`` function is a complete batch job: it takes input and output
locations and settings, parses the corpus (writing rejected lines aside), splits it
reproducibly by doc id, fits on the training rows only, writes its metrics and
returns them. The ``(spark, tables_dir)`` queries run the jobs with outputs under a
fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import space_split
from textpulse.operators import features, metrics, models, tuning
from textpulse.operators.mean_vectors import fit_vector_classifier
from textpulse.session import run_dir
from textpulse.sources.corpus import parse_corpus, with_split
from textpulse.sources.posts import first_deliveries, utc_hour
from textpulse.sources.tables import LABELLED_LINES, parallel, read_table, table_path

#: Partitions that the word vectors are trained in at least.
WORD_VECTOR_PARTITIONS = 4


@dataclass(frozen=True)
class NaiveBayesSettings:
    """Settings of a Naive Bayes job; the defaults are the TF-IDF classifier."""

    width: int = features.WIDTH
    idf: bool = True
    ngrams: bool = False
    drop_tail: bool = False
    train_below: int = 6000
    seed: int = 11
    min_doc_freq: int = features.MIN_DOC_FREQ
    smoothing: float = 1.0
    max_classes: int = models.MAX_CLASSES


TFIDF = NaiveBayesSettings()
RAW_TF = NaiveBayesSettings(idf=False, train_below=8000)
NGRAM_TFIDF = NaiveBayesSettings(ngrams=True)


@dataclass(frozen=True)
class ForestSettings:
    """Settings of the random-forest job."""

    width: int = models.FOREST_WIDTH
    trees: int = 50
    depth: int = 10
    bins: int = 32
    seed: int = 11
    train_below: int = 6000


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def split_corpus(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    train_below: int,
    seed: int,
    overwrite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Parse, write rejects to ``output_dir/rejects``, and split into ``(train, test)``.

    Existing outputs are replaced only with ``overwrite``; otherwise writing fails.
    """
    lines = parallel(spark.read.schema(LABELLED_LINES).parquet(lines_path))
    accepted, rejects = parse_corpus(lines)
    rejects.write.mode(_mode(overwrite)).parquet(f"{output_dir}/rejects")
    data = with_split(accepted, seed=seed).withColumn(
        "train", F.col("bucket") < train_below
    )
    return data.where(F.col("train")), data.where(~F.col("train"))


def fit_naive_bayes(train: DataFrame, settings: NaiveBayesSettings) -> PipelineModel:
    """Fit the Naive Bayes pipeline of ``settings`` on training rows (persisted meanwhile)."""
    rows = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return models.fit_naive_bayes(
            rows,
            max_classes=settings.max_classes,
            width=settings.width,
            idf=settings.idf,
            min_doc_freq=settings.min_doc_freq,
            smoothing=settings.smoothing,
            ngrams=settings.ngrams,
            drop_tail=settings.drop_tail,
        )
    finally:
        rows.unpersist()


def naive_bayes_job(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    settings: NaiveBayesSettings = TFIDF,
    save_model: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Train and evaluate a Naive Bayes text classifier; returns ``label, f1, correct, total``.

    Writes ``rejects``, ``model`` (the whole pipeline, when ``save_model``),
    ``predictions`` and ``metrics`` under ``output_dir``; outputs of an earlier run
    are replaced only with ``overwrite``.
    """
    train, test = split_corpus(
        spark, lines_path, output_dir, settings.train_below, settings.seed, overwrite
    )
    model = fit_naive_bayes(train, settings)
    if save_model:
        save(model, f"{output_dir}/model", overwrite)
    return evaluate(spark, model, test, output_dir, overwrite)


def evaluate(
    spark: SparkSession, model: PipelineModel, test: DataFrame, output_dir: str, overwrite: bool = False
) -> DataFrame:
    """Write ``predictions`` and ``metrics`` of held-out rows; returns ``label, f1, correct, total``."""
    preds = models.predictions(model, test, ["line_id", "label"])
    preds.write.mode(_mode(overwrite)).parquet(f"{output_dir}/predictions")
    stored = spark.read.parquet(f"{output_dir}/predictions")
    metrics.evaluation(stored).write.mode(_mode(overwrite)).parquet(f"{output_dir}/metrics")
    return spark.read.parquet(f"{output_dir}/metrics")


def word_vector_job(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    train_below: int = 6000,
    seed: int = 11,
    overwrite: bool = False,
) -> DataFrame:
    """Train and evaluate a classifier on averaged word vectors; returns ``label, f1, correct, total``.

    Vectors and classifier are learned from the training rows only. Writes ``rejects``,
    ``model`` (one pipeline that takes raw text), ``predictions`` and ``metrics`` under
    ``output_dir``; outputs of an earlier run are replaced only with ``overwrite``.
    """
    train, test = split_corpus(spark, lines_path, output_dir, train_below, seed, overwrite)
    rows = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tokens = rows.select(space_split(F.col("text")).alias("tokens"))
        model = fit_vector_classifier(rows, models.vector_partitions(tokens, WORD_VECTOR_PARTITIONS))
    finally:
        rows.unpersist()
    save(model, f"{output_dir}/model", overwrite)
    return evaluate(spark, model, test, output_dir, overwrite)


@dataclass(frozen=True)
class TuningSettings:
    """What the tuning job tries: every width with every smoothing, over so many folds."""

    widths: tuple[int, ...] = (1000, 10_000, 100_000)
    smoothings: tuple[float, ...] = (0.1, 1.0, 10.0)
    folds: int = 5


def tuning_job(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    settings: TuningSettings = TuningSettings(),
    model_settings: NaiveBayesSettings = TFIDF,
    overwrite: bool = False,
) -> DataFrame:
    """Choose width and smoothing of the TF-IDF classifier by cross-validation on the training rows.

    Returns ``buckets, smoothing, correct, total, best``. Most correct predictions win, then
    fewer buckets, then less smoothing. Writes ``rejects``, ``scores`` and ``model``, the best
    setting fitted on all training rows, under ``output_dir``; outputs of an earlier run are
    replaced only with ``overwrite``. Held-out rows play no part.
    """
    train, _ = split_corpus(
        spark, lines_path, output_dir, model_settings.train_below, model_settings.seed, overwrite
    )
    fold = (F.col("bucket") % settings.folds).alias("fold")
    examples = train.select("line_id", "label", fold, space_split(F.col("text")).alias("tokens"))
    scores = tuning.cross_validate(examples, settings.widths, settings.smoothings, model_settings.min_doc_freq)
    best_first = Window.orderBy(F.desc("correct"), "buckets", "smoothing")
    ranked = scores.withColumn("best", F.row_number().over(best_first) == 1)
    ranked.write.mode(_mode(overwrite)).parquet(f"{output_dir}/scores")
    table = spark.read.parquet(f"{output_dir}/scores")
    best = table.where("best").first()
    if best is not None:
        chosen = replace(model_settings, width=best["buckets"], smoothing=best["smoothing"])
        save(fit_naive_bayes(train, chosen), f"{output_dir}/model", overwrite)
    return table


def forest_job(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Train a forest regressor on TF-IDF and evaluate it as a 0/1 classifier.

    Writes ``rejects``, ``scores`` and ``metrics`` under ``output_dir``; outputs of
    an earlier run are replaced only with ``overwrite``.
    """
    train, test = split_corpus(
        spark, lines_path, output_dir, settings.train_below, settings.seed, overwrite
    )
    rows = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = models.fit_forest(
            rows, settings.width, settings.trees, settings.depth, settings.bins, settings.seed
        )
    finally:
        rows.unpersist()
    scored = model.transform(test).select(
        "line_id",
        "label",
        "score",
        F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )
    scored.write.mode(_mode(overwrite)).parquet(f"{output_dir}/scores")
    stored = spark.read.parquet(f"{output_dir}/scores")
    metrics.evaluation(stored).write.mode(_mode(overwrite)).parquet(f"{output_dir}/metrics")
    return spark.read.parquet(f"{output_dir}/metrics")


def save(model: PipelineModel, folder: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; an existing folder is replaced only when ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(folder)


def load(folder: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save`."""
    return PipelineModel.load(folder)


def score_texts(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``*keep, prediction`` for rows holding ``text`` (tokenised by the model itself)."""
    return models.predictions(model, rows, keep)


# Queries over a folder of tables.


def _lines(tables_dir: str) -> str:
    return table_path(tables_dir, "labelled_lines")


def nb_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF Naive Bayes: train, save, evaluate on held-out rows."""
    return naive_bayes_job(spark, _lines(tables_dir), run_dir(spark, "nb_tfidf"), TFIDF)


def nb_tuning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of buckets and smoothing of the TF-IDF classifier, chosen by cross-validation."""
    return tuning_job(spark, _lines(tables_dir), run_dir(spark, "nb_tuning"))


def nb_tf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-count Naive Bayes with the 80/20 split."""
    return naive_bayes_job(spark, _lines(tables_dir), run_dir(spark, "nb_tf"), RAW_TF, save_model=False)


def nb_ngram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes on TF-IDF weighted word 1-, 2- and 3-grams."""
    return naive_bayes_job(
        spark, _lines(tables_dir), run_dir(spark, "nb_ngram"), NGRAM_TFIDF, save_model=False
    )


def nb_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-count, TF-IDF and n-gram Naive Bayes side by side."""
    frames = [
        nb_tf_job(spark, tables_dir).select(F.lit("nb_tf").alias("model"), "*"),
        nb_tfidf_job(spark, tables_dir).select(F.lit("nb_tfidf").alias("model"), "*"),
        nb_ngram_job(spark, tables_dir).select(F.lit("nb_ngram").alias("model"), "*"),
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def forest_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest regressor on TF-IDF, evaluated as a 0/1 classifier."""
    return forest_job(spark, _lines(tables_dir), run_dir(spark, "forest"))


def forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with the forest's mean output and its 0/1 prediction."""
    out = run_dir(spark, "forest")
    forest_job(spark, _lines(tables_dir), out)
    return spark.read.parquet(f"{out}/scores")


def heldout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out corpus rows predicted by the TF-IDF Naive Bayes model."""
    out = run_dir(spark, "nb_tfidf")
    naive_bayes_job(spark, _lines(tables_dir), out, TFIDF)
    return spark.read.parquet(f"{out}/predictions").select("line_id", "label", "prediction")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows per (label, prediction)."""
    return metrics.confusion_counts(heldout_predictions(spark, tables_dir))


def label_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 of each true label on the held-out predictions."""
    return metrics.label_f1(heldout_predictions(spark, tables_dir))


def accuracy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct held-out predictions and the test size."""
    return metrics.accuracy_counts(heldout_predictions(spark, tables_dir))


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save, load in a fresh step and score the test rows with the loaded model."""
    out = run_dir(spark, "nb_tfidf")
    naive_bayes_job(spark, _lines(tables_dir), out, TFIDF)
    _, test = split_corpus(spark, _lines(tables_dir), f"{out}/rescore", TFIDF.train_below, TFIDF.seed)
    return score_texts(load(f"{out}/model"), test, ["line_id"])


def scored_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Every distinct post with text, classified by the saved TF-IDF Naive Bayes model."""
    out = run_dir(spark, "nb_tfidf")
    naive_bayes_job(spark, _lines(tables_dir), out, TFIDF)
    feed = read_table(spark, tables_dir, "feed_posts")
    posts = first_deliveries(feed, [*columns, "text"]).where(F.col("text").isNotNull())
    return score_texts(load(f"{out}/model"), posts, ["post_id", *columns])


def saved_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every post's text with the saved and reloaded TF-IDF Naive Bayes model.

    The predictions are written and read back.
    """
    folder = run_dir(spark, "post_predictions")
    scored_posts(spark, tables_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def nb_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly share of posts the trained classifier calls positive."""
    scored = scored_posts(spark, tables_dir, "ts")
    hourly = scored.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive")
    )
    return hourly.withColumn("positive_share", F.col("positive") / F.col("posts"))


def nb_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes log priors and log likelihoods per class and bucket, as a table."""
    data = with_split(parse_corpus(read_table(spark, tables_dir, "labelled_lines"))[0])
    data = data.withColumn("tokens", space_split(F.col("text")))
    train = data.where(F.col("train"))
    hashed = features.hashed_counts(train, features.WIDTH, keep=("line_id", "label"))
    idf = features.idf_weights(spark, hashed, train.count(), features.WIDTH)
    weights = features.weighted(hashed, idf)
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("m_c"))
    return models.naive_bayes_parameters(weights, sizes, features.WIDTH)


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-dimensional skip-gram word vectors of the corpus texts."""
    accepted, _ = parse_corpus(read_table(spark, tables_dir, "labelled_lines"))
    sentences = accepted.select(space_split(F.col("text")).alias("tokens"))
    return models.word_vectors(sentences, partitions=WORD_VECTOR_PARTITIONS)


def word_vector_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classifier on averaged word vectors: train, save, evaluate on held-out rows."""
    return word_vector_job(spark, _lines(tables_dir), run_dir(spark, "word_vector_model"))
