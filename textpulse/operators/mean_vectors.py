"""A text classifier on averaged word vectors, saved as one pipeline that takes raw text."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.models import (
    MAX_CLASSES,
    TOKENISE,
    TRAINING_PARTITIONS,
    label_mapping,
    skip_gram,
    spread,
    training_classes,
    with_class_index,
)


class KnownWordMean(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turn a mean over all tokens into the mean over the tokens that have a vector.

    ``Word2VecModel`` divides by the number of all tokens. ``knownCol`` counts the known ones
    per word. A text without known words keeps its vector of zeros.
    """

    meanCol = Param(Params._dummy(), "meanCol", "mean over all tokens", TypeConverters.toString)
    tokensCol = Param(Params._dummy(), "tokensCol", "tokens of the text", TypeConverters.toString)
    knownCol = Param(Params._dummy(), "knownCol", "counts of known words", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "mean over known tokens", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, meanCol=None, tokensCol=None, knownCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        known = F.aggregate(
            F.unwrap_udt(self.getOrDefault("knownCol"))["values"], F.lit(0.0), lambda total, count: total + count
        )
        factor = F.coalesce(F.try_divide(F.size(self.getOrDefault("tokensCol")), known), F.lit(0.0))
        # One struct per row: a column used inside a lambda is worked out again for every element.
        parts = F.array(F.struct(vector_to_array(self.getOrDefault("meanCol")).alias("mean"), factor.alias("factor")))
        scaled = F.transform(parts, lambda part: F.transform(part["mean"], lambda x: x * part["factor"]))
        return dataset.withColumn(self.getOrDefault("outputCol"), array_to_vector(scaled[0]))


def fit_vector_classifier(
    train: DataFrame,
    vector_partitions: int,
    partitions: int = TRAINING_PARTITIONS,
    max_classes: int = MAX_CLASSES,
    regularisation: float = 0.001,
) -> PipelineModel:
    """Learn word vectors and a logistic regression on their means from ``line_id, text, label`` rows."""
    classes = training_classes(train, max_classes)
    rows = with_class_index(spread(train, partitions), classes)
    vectors = Pipeline(
        stages=[
            SQLTransformer(statement=TOKENISE),
            skip_gram(partitions=vector_partitions).setOutputCol("token_mean"),
        ]
    ).fit(rows)
    words = sorted(row["word"] for row in vectors.stages[-1].getVectors().select("word").collect())
    means = [
        *vectors.stages,
        CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="known"),
        KnownWordMean(meanCol="token_mean", tokensCol="tokens", knownCol="known", outputCol="text_vector"),
    ]
    classifier = LogisticRegression(
        featuresCol="text_vector", labelCol="label_index", predictionCol="class_index", regParam=regularisation
    )
    features = PipelineModel(stages=means).transform(rows).select("text_vector", "label_index")
    return PipelineModel(stages=[*means, classifier.fit(features), label_mapping(classes)])
