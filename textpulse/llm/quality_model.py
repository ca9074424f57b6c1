"""Quality classifier: ordinal regression on graded ratings over hashed text features.

One weight per feature is shared by all grades; ordered thresholds cut the score into
grades (the cumulative-link model with a logistic link). A document gets its expected grade
and the probability of reaching the best one.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.llm.words import signs_of, texts_of, words_of

BUCKETS = 1 << 20
#: Bound on the labelled documents that one model is fitted on (expected number).
TRAINING_DOCS = 20_000
#: Features seen in fewer training documents get no weight.
LEAST_DOCS = 4
#: Bytes of the word beginnings that count as features of their own.
PREFIXES = (5, 7)
STEPS = 250
PENALTY = 3.0


def features(text: str) -> np.ndarray:
    """Buckets of the distinct words, word beginnings and signs of a text, and of how much it repeats itself."""
    words = words_of(text)
    distinct = set(words)
    variety = b" %d" % (10 * len(distinct) // len(words) if words else 0)
    seen = {*distinct, *signs_of(text), variety}
    for length in PREFIXES:
        seen.update(b"<" + word[:length] for word in distinct if len(word) > length)
    return np.fromiter(map(crc32, seen), np.int64, len(seen)) & (BUCKETS - 1)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def feature_buckets(texts: pa.Array) -> pa.Array:
    return pa.array([features(text).astype(np.int32) for text in texts_of(texts)], pa.list_(pa.int32()))


class QualityModel(NamedTuple):
    """Weights by bucket and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of a grade above each threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> tuple[np.ndarray, QualityModel]:
    """Fit by gradient ascent with momentum on the penalised likelihood.

    Returns the buckets that have a weight and the model over just these.
    """
    flat = np.concatenate(rows)
    buckets, column = np.unique(flat, return_inverse=True)
    enough = np.bincount(column) >= LEAST_DOCS
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])[enough[column]]
    column = (np.cumsum(enough) - 1)[column[enough[column]]]
    buckets = buckets[enough]

    shares = np.clip([(grades > cut).mean() for cut in range(n_grades - 1)], 1e-3, 1 - 1e-3)
    thresholds = np.maximum.accumulate(np.log((1 - shares) / shares) + 1e-3 * np.arange(n_grades - 1))
    weights = np.zeros(len(buckets))
    mean_w, square_w = np.zeros_like(weights), np.zeros_like(weights)
    mean_t, square_t = np.zeros_like(thresholds), np.zeros_like(thresholds)
    index = np.arange(len(rows))
    for step in range(1, STEPS + 1):
        score = np.bincount(owner, weights[column], len(rows))
        model = QualityModel(weights, thresholds)
        above = np.hstack([np.ones((len(rows), 1)), model.tail_probabilities(score), np.zeros((len(rows), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[index, grades] - above[index, grades + 1], 1e-9)
        by_score = (slope[index, grades] - slope[index, grades + 1]) / chance
        by_cut = np.array(
            [
                ((grades == cut) * slope[:, cut + 1] / chance - (grades == cut + 1) * slope[:, cut + 1] / chance).sum()
                for cut in range(n_grades - 1)
            ]
        )
        slope_w = np.bincount(column, by_score[owner], len(weights)) - PENALTY * weights
        for value, slope_v, mean, square, rate in (
            (weights, slope_w, mean_w, square_w, 0.03),
            (thresholds, by_cut, mean_t, square_t, 0.03),
        ):
            mean += 0.1 * (slope_v - mean)
            square += 0.01 * (slope_v**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return buckets, QualityModel(weights, thresholds)


def fit_quality_model(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = TRAINING_DOCS) -> QualityModel:
    """Fit on documents with a rating: ``ratings`` has ``doc_id`` and ``grade`` (0 is worst).

    At most about ``sample`` rated documents are used, chosen by a hash of their id. Texts
    are turned into features on the executors, one task fits the model on them. Without any
    rating, every document gets the best grade.
    """
    rated = ratings.where(F.col("grade").between(0, n_grades - 1) & F.col("doc_id").isNotNull())
    rated = rated.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def fit(batches):
        if not (filled := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(filled)
        order = np.argsort(table["doc_id"].to_numpy(), kind="stable")
        rows = [np.asarray(row, np.int64) for row in table["buckets"].to_pylist()]
        buckets, model = fit_ordinal([rows[at] for at in order], table["grade"].to_numpy()[order], n_grades)
        yield pa.RecordBatch.from_pydict(
            {"buckets": [buckets], "weights": [model.weights], "thresholds": [model.thresholds]}
        )

    fitted = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most about ``sample`` rows of two numbers
        .select("doc_id", "grade", feature_buckets("text").alias("buckets"))
        .repartition(1)
        .mapInArrow(fit, "buckets array<long>, weights array<double>, thresholds array<double>")
        .collect()
    )
    weights = np.zeros(BUCKETS, np.float32)
    if not fitted:
        return QualityModel(weights, np.full(n_grades - 1, -50.0))
    weights[fitted[0]["buckets"]] = fitted[0]["weights"]
    return QualityModel(weights, np.array(fitted[0]["thresholds"]))


def grade_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``best_probability`` (of the highest grade).

    A null text counts as empty. Columns already named so are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, whatever the corpus

    @F.arrow_udf("expected_grade double, best_probability double")
    def graded(texts: pa.Array) -> pa.Array:
        weights = shared.value.weights
        scores = np.array([weights[features(text)].sum(dtype=np.float64) for text in texts_of(texts)])
        tails = shared.value.tail_probabilities(scores)
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], ["expected_grade", "best_probability"]
        )

    grades = graded(docs[text])
    return docs.withColumns({name: grades[name] for name in ("expected_grade", "best_probability")})
