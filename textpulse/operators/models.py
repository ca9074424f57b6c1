"""Text models: multinomial Naive Bayes, a random-forest regressor and word vectors.

The classifiers are ``pyspark.ml`` pipelines that start from the raw ``text`` column:
a SQL stage tokenises (single-space split, trailing empty tokens dropped), then
``HashingTF``, optionally ``IDF`` (fitted on the training rows only), then the
estimator, and a final SQL stage that maps class indices back to the original
label values. Saving the pipeline therefore saves tokenisation, hashing, IDF
weights, the classifier and the label mapping together, and a loaded model scores
new text, in batch or in a stream, exactly like the fitted one.

``naive_bayes_parameters`` restates the fitted Naive Bayes as a table with the
same formulas, computed with aggregates over the TF-IDF rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.features import MIN_DOC_FREQ, WIDTH
from textpulse.operators.forest import Forest, grow_forest
from textpulse.session import run_dir

#: Training fails with more distinct labels than this, unless a job sets its own number.
MAX_CLASSES = 1000
#: Partitions of training rows unless a job sets its own number.
TRAINING_PARTITIONS = 16
#: Tokens that one task trains word vectors on.
VECTOR_TOKENS = 4_000_000
FOREST_WIDTH = 1 << 20
SEED = 11

TOKENISE = (
    "SELECT *, CASE WHEN rtrim(text) = '' AND text <> '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(rtrim(text), ' ', -1) END AS tokens FROM __THIS__"
)


def gram_statement(max_order: int = 3, drop_tail: bool = False) -> str:
    """SQL stage adding ``grams``: the bag that ``functions.ngrams.word_ngrams`` makes of ``tokens``."""
    bags = []
    for order in range(1, max_order + 1):
        runs = f"transform(sequence(0, size(tokens) - {order}), i -> array_join(slice(tokens, i + 1, {order}), ' '))"
        if drop_tail and order < max_order:
            runs = f"IF(size(tokens) > 1, slice({runs}, 1, size(tokens) - {order}), {runs})"
        bags.append(f"IF(size(tokens) >= {order}, {runs}, CAST(array() AS ARRAY<STRING>))")
    return f"SELECT *, concat({', '.join(bags)}) AS grams FROM __THIS__"


def spread(rows: DataFrame, partitions: int, key: str = "line_id") -> DataFrame:
    """Training rows in ``partitions`` partitions, the same on every run and cluster.

    Estimators train one task per partition and draw random numbers by partition. Rows
    are hash-partitioned on ``key`` and sorted, so a seed gives the same model wherever
    it is trained. Large corpora need more partitions.
    """
    return rows.repartition(partitions, key).sortWithinPartitions(key)


class TooManyClassesError(ValueError):
    """Raised when the training labels hold more distinct values than supported."""


def training_classes(train: DataFrame, max_classes: int = MAX_CLASSES) -> list[float]:
    """Distinct label values of the training rows, ascending; an error beyond ``max_classes``."""
    rows = train.select("label").distinct().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise TooManyClassesError(f"more than {max_classes} distinct labels")
    return sorted(float(r["label"]) for r in rows)


def with_class_index(df: DataFrame, classes: list[float]) -> DataFrame:
    """Add ``label_index``: the position of ``label`` among ``classes``."""
    position = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label"))
    return df.withColumn("label_index", (position - 1).cast("double"))


def label_mapping(classes: list[float]) -> SQLTransformer:
    """SQL stage adding ``predicted_label``, the label value of ``class_index``."""
    values = ", ".join(f"CAST({c!r} AS DOUBLE)" for c in classes)
    return SQLTransformer(
        statement=(
            "SELECT *, element_at(array("
            + values
            + "), CAST(class_index AS INT) + 1) AS predicted_label FROM __THIS__"
        )
    )


def naive_bayes_pipeline(
    classes: list[float],
    width: int = WIDTH,
    idf: bool = True,
    min_doc_freq: int = MIN_DOC_FREQ,
    smoothing: float = 1.0,
    ngrams: bool = False,
    drop_tail: bool = False,
) -> Pipeline:
    """Tokenise, hash, optionally IDF-weight, and classify with multinomial Naive Bayes.

    With ``ngrams`` the bag of 1- to 3-grams is hashed instead of the tokens;
    ``drop_tail`` shortens that bag.
    """
    stages = [SQLTransformer(statement=TOKENISE)]
    if ngrams:
        stages.append(SQLTransformer(statement=gram_statement(drop_tail=drop_tail)))
    stages.append(HashingTF(inputCol="grams" if ngrams else "tokens", outputCol="tf", numFeatures=width))
    features = "tf"
    if idf:
        stages.append(IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq))
        features = "tfidf"
    stages.append(
        NaiveBayes(
            featuresCol=features,
            labelCol="label_index",
            predictionCol="class_index",
            rawPredictionCol="nb_raw",
            probabilityCol="nb_probability",
            smoothing=smoothing,
            modelType="multinomial",
        )
    )
    stages.append(label_mapping(classes))
    return Pipeline(stages=stages)


def fit_naive_bayes(
    train: DataFrame, partitions: int = TRAINING_PARTITIONS, max_classes: int = MAX_CLASSES, **settings
) -> PipelineModel:
    """Fit the Naive Bayes pipeline on training rows holding ``text`` and ``label``."""
    classes = training_classes(train, max_classes)
    return naive_bayes_pipeline(classes, **settings).fit(with_class_index(spread(train, partitions), classes))


def predictions(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``*keep, prediction`` (a label value) for each row of ``rows``."""
    scored = model.transform(rows)
    return scored.select(*keep, F.col("predicted_label").alias("prediction"))


def naive_bayes_parameters(
    train_weights: DataFrame,
    class_sizes: DataFrame,
    width: int = WIDTH,
    smoothing: float = 1.0,
) -> DataFrame:
    """One row per class and bucket: ``label, bucket, log_prior, log_likelihood``.

    ``train_weights`` holds ``label, bucket, weight`` for the training rows and
    ``class_sizes`` holds ``label, m_c``. log_prior = ln((m_c + s)/(m + C s)),
    log_likelihood = ln((w_cj + s)/(w_c + width s)) with s the smoothing.
    """
    per_bucket = train_weights.groupBy("label", "bucket").agg(F.sum("weight").alias("w_cj"))
    per_class = train_weights.groupBy("label").agg(F.sum("weight").alias("w_c"))
    totals = class_sizes.agg(F.sum("m_c").alias("m"), F.count(F.lit(1)).alias("c")).first()
    m, c = float(totals["m"]), float(totals["c"])
    grid = class_sizes.select(
        "label", "m_c", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bucket")
    )
    s = float(smoothing)
    joined = (
        grid.join(per_bucket, ["label", "bucket"], "left")
        .join(F.broadcast(per_class), "label", "left")
        .fillna(0.0, ["w_cj", "w_c"])
    )
    return joined.select(
        "label",
        "bucket",
        F.log((F.col("m_c") + s) / F.lit(m + c * s)).alias("log_prior"),
        F.log((F.col("w_cj") + s) / (F.col("w_c") + width * s)).alias("log_likelihood"),
    )


class ForestModel(NamedTuple):
    """A forest with the pipeline that turns raw text into its features."""

    weighting: PipelineModel
    forest: Forest

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score``, the mean output of all trees for their ``text``."""
        texts = with_weighted_words(self.weighting.transform(rows))
        return texts.select(*rows.columns, self.forest.score(F.col("buckets"), F.col("counts")).alias("score"))


def with_weighted_words(weighted: DataFrame) -> DataFrame:
    """Add ``buckets`` and ``counts`` of the entries of ``tf`` whose ``tfidf`` is not zero.

    All counts of a bucket have the same IDF factor, so a tree that splits them at a count
    splits the TF-IDF values too.
    """
    tf, tfidf = F.unwrap_udt("tf"), F.unwrap_udt("tfidf")
    entries = F.arrays_zip(tf["indices"].alias("bucket"), tf["values"].alias("n"), tfidf["values"].alias("weight"))
    used = F.filter(entries, lambda entry: entry["weight"] != 0)
    return weighted.withColumns({"buckets": used["bucket"], "counts": used["n"].cast("array<int>")})


def fit_forest(
    train: DataFrame,
    width: int = FOREST_WIDTH,
    trees: int = 50,
    depth: int = 10,
    bins: int = 32,
    seed: int = SEED,
    min_doc_freq: int = MIN_DOC_FREQ,
    partitions: int = TRAINING_PARTITIONS,
) -> ForestModel:
    """Fit tokenise, hash, IDF and a random-forest regressor on ``line_id, text, label`` rows.

    Buckets whose IDF weight is zero (fewer than ``min_doc_freq`` training documents) are
    constant zero and can never split a tree. Rows lie in ``partitions`` partitions, or in
    two per core where that is more; the forest does not depend on it. They are stored in the shared
    checkpoint folder: a level is as slow as the executor that has most to do, and cached rows stay
    where they were made.
    """
    partitions = max(partitions, 2 * train.sparkSession.sparkContext.defaultParallelism)
    weighting = Pipeline(
        stages=[
            SQLTransformer(statement=TOKENISE),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=width),
            IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq),
        ]
    ).fit(train)
    texts = with_weighted_words(weighting.transform(train.repartition(partitions, "line_id", "text"))).select(
        F.xxhash64("line_id", "text").alias("draw"), "label", "buckets", "counts"
    )
    folder = run_dir(train.sparkSession, "forest_texts")
    texts.write.parquet(folder)
    stored = train.sparkSession.read.schema(texts.schema).parquet(folder)
    return ForestModel(weighting, grow_forest(stored, width, trees, depth, bins, seed))


def skip_gram(
    size: int = 100,
    window: int = 5,
    min_count: int = 5,
    iterations: int = 1,
    step: float = 0.025,
    seed: int = SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> Word2Vec:
    """Skip-gram estimator over ``tokens`` arrays.

    Partitions are trained apart and averaged: more of them train faster, fewer give
    better vectors.
    """
    return Word2Vec(
        inputCol="tokens",
        vectorSize=size,
        windowSize=window,
        minCount=min_count,
        maxIter=iterations,
        stepSize=step,
        seed=seed,
        numPartitions=partitions,
    )


def vector_partitions(sentences: DataFrame, least: int) -> int:
    """Partitions to train word vectors of ``tokens`` arrays in: ``least``, and more for a large corpus.

    The number follows from the corpus alone, so a seed gives the same vectors on every cluster.
    """
    tokens = sentences.agg(F.sum(F.size("tokens"))).first()[0] or 0
    return max(least, math.ceil(tokens / VECTOR_TOKENS))


def word_vectors(sentences: DataFrame, partitions: int = TRAINING_PARTITIONS, **settings) -> DataFrame:
    """Embeddings of the ``tokens`` arrays by :func:`skip_gram`: ``word, vector`` as doubles.

    Large corpora are trained in more than ``partitions`` partitions, see :func:`vector_partitions`.
    """
    rows = sentences.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vectors = skip_gram(partitions=vector_partitions(rows, partitions), **settings).fit(rows).getVectors()
    finally:
        rows.unpersist()
    return vectors.select("word", vector_to_array("vector").alias("vector"))
