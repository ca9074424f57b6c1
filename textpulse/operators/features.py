"""Text features as tables: n-grams, hashed term counts, IDF weights, TF-IDF.

Hashing uses ``pyspark.ml.feature.HashingTF`` (32-bit MurmurHash3, seed 42, over the
UTF-8 bytes of each term, bucket = hash mod width made non-negative), so the tables
here agree bucket for bucket with the fitted text models. Sparse vectors are read
back as ``(bucket, value)`` rows without densifying them.

Scale notes: hashing needs no vocabulary pass; document frequencies are one hash
aggregate per bucket; the IDF table has exactly ``width`` rows, a bound fixed by a
parameter, so it is broadcast to the weighting join when ``width`` is at most
``BROADCAST_BUCKETS`` and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.hashing import sparse_entries
from textpulse.functions.ngrams import word_ngrams

WIDTH = 10_000
MIN_DOC_FREQ = 2
BROADCAST_BUCKETS = 4_194_304


def count_in_rows(rows: DataFrame, keys: Sequence[str], values: Column, name: str) -> DataFrame:
    """``*keys, name, n``: how often each value stands in the array of a row.

    The array is sorted, and runs of equal values are counted where the row lies, so nothing
    is shuffled.
    """
    starts = F.transform("_sorted", lambda value, at: F.when((at == 0) | (value != F.get("_sorted", at - 1)), at))
    runs = F.transform(
        "_starts",
        lambda start, at: F.struct(
            F.get("_sorted", start).alias(name),
            (F.coalesce(F.get("_starts", at + 1), F.size("_sorted")) - start).cast("long").alias("n"),
        ),
    )
    return (
        rows.select(*keys, F.array_sort(values).alias("_sorted"))
        .withColumn("_starts", F.filter(starts, lambda start: start.isNotNull()))
        .select(*keys, F.inline(runs))
    )


def ngram_rows(examples: DataFrame, tokens: str = "tokens", key: str = "line_id") -> DataFrame:
    """Per example and distinct gram: ``key, gram, n`` over the full 1- to 3-gram bag. Each example is one row."""
    return count_in_rows(examples, [key], word_ngrams(F.col(tokens)), "gram")


def ngram_totals(rows: DataFrame) -> DataFrame:
    """Corpus-wide ``gram, order, n, examples`` from per-example gram counts."""
    order = (F.size(F.split(F.col("gram"), " ", -1))).cast("int")
    return rows.groupBy("gram").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("examples")).select(
        "gram", order.alias("order"), "n", "examples"
    )


def hashed_counts(
    examples: DataFrame,
    width: int = WIDTH,
    tokens: str = "tokens",
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Per example and non-empty bucket: ``*keep, bucket, count`` (repeats counted)."""
    hashed = HashingTF(inputCol=tokens, outputCol="_tf", numFeatures=width).transform(
        examples.select(*keep, tokens)
    )
    entries = hashed.select(*keep, F.explode(sparse_entries(F.col("_tf"))).alias("_e"))
    return entries.select(
        *keep, F.col("_e.bucket").alias("bucket"), F.col("_e.value").alias("count")
    )


def idf_weights(
    spark: SparkSession,
    train_counts: DataFrame,
    train_examples: int,
    width: int = WIDTH,
    min_doc_freq: int = MIN_DOC_FREQ,
    key: str = "line_id",
) -> DataFrame:
    """One row per bucket 0..width-1: ``bucket, df, idf``.

    ``df`` counts training examples with the bucket; ``idf = ln((m+1)/(df+1))`` when
    ``df >= min_doc_freq``, else 0, with m the number of training examples.
    """
    df = train_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    joined = buckets.join(df, "bucket", "left").fillna(0, ["df"])
    m = F.lit(float(train_examples))
    idf = F.when(
        F.col("df") >= min_doc_freq, F.log((m + 1.0) / (F.col("df").cast("double") + 1.0))
    ).otherwise(F.lit(0.0))
    return joined.select("bucket", F.col("df").cast("bigint").alias("df"), idf.alias("idf"))


def weighted(counts: DataFrame, idf: DataFrame, width: int = WIDTH) -> DataFrame:
    """``counts`` rows with ``weight = count * idf`` of their bucket instead of ``count``."""
    table = idf.select("bucket", "idf")
    if width <= BROADCAST_BUCKETS:
        table = F.broadcast(table)
    joined = counts.join(table, "bucket")
    cols = [c for c in counts.columns if c not in ("bucket", "count")]
    return joined.select(*cols, "bucket", (F.col("count") * F.col("idf")).alias("weight"))
