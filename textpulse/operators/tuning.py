"""Cross-validation of TF-IDF Naive Bayes for many settings at once.

A classifier of this kind is made of sums: documents per class, documents per bucket, term
counts per class and bucket. The sums of all folds but one are the totals less that fold.
So every fold is counted once for each number of buckets, whatever the number of settings,
and no classifier is trained: its weights follow from the sums, and one join with the hashed
texts scores all settings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.operators.features import BROADCAST_BUCKETS, MIN_DOC_FREQ, hashed_counts


def cross_validate(
    examples: DataFrame, widths: Sequence[int], smoothings: Sequence[float], min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """``buckets, smoothing, correct, total`` for every pair of a width and a smoothing.

    ``examples`` holds ``line_id, label, fold, tokens``. Every fold is predicted by the
    classifier that the other folds make, with their weights, classes and priors; equal
    scores go to the smaller label. Rows whose other folds are empty count as wrong.
    """
    sizes = examples.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    folds = sorted({row["fold"] for row in sizes})
    classes = {fold: _sizes_without(sizes, fold) for fold in folds}
    names = [f"score_{n}" for n in range(len(smoothings))]
    keep = ("line_id", "label", "fold")
    hashed = reduce(
        DataFrame.unionByName,
        [hashed_counts(examples, width, keep=keep).withColumn("buckets", F.lit(width)) for width in widths],
    )
    likelihoods = _likelihoods(hashed, classes, smoothings, names, min_doc_freq)
    # Settings bound the weights, not the corpus: sent to the texts, they spare sorting every token by bucket.
    if sum(widths) * sum(map(len, classes.values())) <= BROADCAST_BUCKETS:
        likelihoods = F.broadcast(likelihoods)
    by_words = hashed.join(likelihoods, ["buckets", "fold", "bucket"]).select(
        "line_id", "label", "buckets", "class", *((F.col("count") * F.col(name)).alias(name) for name in names)
    )
    priors = [
        _row(fold=fold, **{"class": label}, **{
            name: log((n + s) / (sum(own.values()) + len(own) * s)) for name, s in zip(names, smoothings)
        })
        for fold, own in classes.items() for label, n in own.items()
    ]
    by_class = examples.select(
        "line_id", "label", F.col("fold").alias("own"), F.explode(F.array(*map(F.lit, widths))).alias("buckets")
    ).select("*", F.inline(F.array(*priors))).where("own = fold") if priors else by_words
    scores = (
        by_words.unionByName(by_class.select(*by_words.columns))
        .groupBy("line_id", "label", "buckets", "class").agg(*(F.sum(name).alias(name) for name in names))
        .groupBy("line_id", "label", "buckets")
        .agg(*(F.max(F.struct(name, (-F.col("class")).alias("less"))).alias(name) for name in names))
    )
    results = F.array(*(
        F.struct(F.lit(float(s)).alias("smoothing"), (-F.col(name)["less"] == F.col("label")).alias("hit"))
        for name, s in zip(names, smoothings)
    ))
    return (
        scores.select("buckets", F.inline(results))
        .groupBy("buckets", "smoothing")
        .agg(F.count_if("hit").alias("correct"))
        .withColumn("total", F.lit(sum(row["n"] for row in sizes)).cast("long"))
    )


def _sizes_without(sizes: list, fold: int) -> dict[float, int]:
    """Documents per class in all folds but one."""
    found: dict[float, int] = {}
    for row in sizes:
        if row["fold"] != fold:
            found[row["label"]] = found.get(row["label"], 0) + row["n"]
    return found


def _row(**values) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def _likelihoods(
    hashed: DataFrame, classes: dict[int, dict[float, int]], smoothings: Sequence[float], names: list[str], min_doc_freq: int
) -> DataFrame:
    """What one occurrence in a bucket adds to a class's score, for the classifier without a fold.

    ``buckets, bucket, fold, class`` and a column per smoothing. Buckets that the other folds
    hold in fewer than ``min_doc_freq`` documents weigh nothing and have no row.
    """
    sets = F.array(*(
        F.struct(
            F.lit(fold).alias("fold"), F.lit(float(sum(own.values()))).alias("m"),
            F.array(*map(F.lit, own)).cast("array<double>").alias("classes"),
        )
        for fold, own in classes.items()
    )) if classes else F.array().cast("array<struct<fold: int, m: double, classes: array<double>>>")

    def total(parts: str, name: str) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda sum_, part: sum_ + part[name])

    # A bucket has one part per fold and class.
    counted = hashed.groupBy("buckets", "bucket", "fold", "label").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("df"))
    weighted = (
        counted.groupBy("buckets", "bucket").agg(F.collect_list(F.struct("fold", "label", "n", "df")).alias("parts"))
        .select("*", F.inline(sets))
        .withColumn("others", F.expr("filter(parts, part -> part.fold <> fold)"))
        .withColumn("df", total("others", "df"))
        .where(F.col("df") >= min_doc_freq)
        .withColumn("idf", F.log((F.col("m") + 1) / (F.col("df") + 1)))
        .select("buckets", "bucket", "fold", "idf", "others", F.explode("classes").alias("class"))
        .withColumn("own", F.expr("filter(others, part -> part.label = class)"))
        .withColumn("weight", F.col("idf") * total("own", "n"))
        .withColumn("all", F.sum("weight").over(Window.partitionBy("buckets", "fold", "class")))
    )
    scores = [
        (F.col("idf") * F.log((F.col("weight") + s) / (F.col("all") + F.col("buckets") * s))).alias(name)
        for name, s in zip(names, smoothings)
    ]
    return weighted.select("buckets", "bucket", "fold", "class", *scores)
