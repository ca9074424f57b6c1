"""Evaluation of ``(label, prediction)`` rows: confusion counts, per-label F1, accuracy.

Per-label counts come from one aggregation: every row adds a true positive or a
false negative to its label and, when wrong, a false positive to its prediction.
One pass over the predictions therefore feeds all metrics, with map-side partial
sums and a result of one row per label value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(preds: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair: ``label, prediction, n``."""
    return preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def label_f1(preds: DataFrame) -> DataFrame:
    """Per true label: ``label, f1`` with f1 = 2tp / (2tp + fp + fn), 0 when undefined."""
    return _f1_table(preds).select("label", "f1")


def accuracy_counts(preds: DataFrame) -> DataFrame:
    """One row: rows predicted exactly right and all rows (not a ratio)."""
    return preds.agg(
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
        F.count(F.lit(1)).alias("total"),
    )


def evaluation(preds: DataFrame) -> DataFrame:
    """Per true label: ``label, f1, correct, total`` (the last two repeated on every row)."""
    table = _f1_table(preds)
    everything = Window.partitionBy()
    return table.select(
        "label",
        "f1",
        F.sum("tp").over(everything).alias("correct"),
        F.sum(F.col("tp") + F.col("fn")).over(everything).alias("total"),
    )


def _f1_table(preds: DataFrame) -> DataFrame:
    hit = F.col("label") == F.col("prediction")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    contributions = F.array(
        F.struct(
            F.col("label").alias("k"),
            F.when(hit, one).otherwise(zero).alias("tp"),
            F.when(hit, zero).otherwise(one).alias("fn"),
            zero.alias("fp"),
        ),
        F.struct(
            F.col("prediction").alias("k"),
            zero.alias("tp"),
            zero.alias("fn"),
            F.when(hit, zero).otherwise(one).alias("fp"),
        ),
    )
    counts = (
        preds.select(F.explode(contributions).alias("c"))
        .groupBy(F.col("c.k").alias("label"))
        .agg(F.sum("c.tp").alias("tp"), F.sum("c.fn").alias("fn"), F.sum("c.fp").alias("fp"))
        .where((F.col("tp") + F.col("fn")) > 0)
    )
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom)
    return counts.select("label", "tp", "fp", "fn", f1.cast("double").alias("f1"))
