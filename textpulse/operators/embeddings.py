"""Word vectors for vocabularies of any size, factorised in blocks.

Skip-gram training finds vectors whose products approach how much more often two words stand
close together than chance would have it. Here these values are counted first, which Spark
does in one aggregation, and then factorised by alternating least squares. Words and contexts
are dealt in blocks over the cluster, so that no process ever holds all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.session import ensure_checkpoint_dir, run_dir

#: Word numbers are dealt in so many groups; 2**31 numbers suffice for half a million words in each.
NUMBER_GROUPS = 4096
#: Tokens whose pairs a task counts together, or few more.
BLOCK = 1_000_000


def neighbour_counts(sentences: DataFrame, window: int) -> DataFrame:
    """``word, context, together``: how often two tokens stand at most ``window`` places apart.

    Takes ``tokens`` as arrays of 64-bit numbers. Each pair is counted in both directions.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch["tokens"]], size + len(batch["tokens"].flatten())
            if size >= BLOCK:
                yield pairs(held)
                held, size = [], 0
        if size:
            yield pairs(held)

    def pairs(arrays: list[pa.ListArray]) -> pa.RecordBatch:
        tokens = pa.concat_arrays(arrays)
        owner = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy())
        words, code = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        near = []
        for gap in range(1, window + 1):
            at = np.flatnonzero(owner[gap:] == owner[:-gap])
            one, other = code[at], code[at + gap]
            near.append(np.minimum(one, other) * len(words) + np.maximum(one, other))
        keys, together = np.unique(np.concatenate(near), return_counts=True)
        columns = words[keys // len(words)], words[keys % len(words)], together
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["low", "high", "n"])

    def row(word: str, context: str, together: Column) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(context).alias("context"), together.alias("together"))

    found = sentences.select("tokens").mapInArrow(counted, "low long, high long, n long")
    sums = found.groupBy("low", "high").agg(F.sum("n").alias("n"))
    both = F.array(row("low", "high", F.col("n")), row("high", "low", F.col("n")))
    return sums.select(F.inline(F.when(F.col("low") == F.col("high"), F.array(row("low", "high", F.col("n") * 2))).otherwise(both)))


def vocabulary(sentences: DataFrame, min_count: int) -> DataFrame:
    """``word, n, number`` of all words that occur ``min_count`` times; numbers are distinct 32-bit integers."""
    words = sentences.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    group = F.pmod(F.hash("word"), F.lit(NUMBER_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("word")) - 1
    frequent = words.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).withColumn("group", group)
    return frequent.select("word", "n", (place * NUMBER_GROUPS + F.col("group")).cast("int").alias("number"))


def factorised_word_vectors(
    sentences: DataFrame,
    size: int = 100,
    window: int = 5,
    min_count: int = 5,
    iterations: int = 5,
    blocks: int = 16,
    seed: int = 11,
) -> DataFrame:
    """``word, vector`` for every word that occurs at least ``min_count`` times in the ``tokens`` arrays.

    Raise ``blocks`` with the vocabulary: a task holds the vectors of one block and of its
    words' contexts. A word that never stands beside another frequent one has a vector of
    zeros. No sentences give no vectors.
    """
    spark = sentences.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_dir(spark, "word-vectors")
    sentences.select("tokens").write.parquet(f"{folder}/sentences")
    sentences = spark.read.parquet(f"{folder}/sentences")
    vocabulary(sentences, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    # Pairs are counted by 64-bit hashes: among a million words, two share one with a chance of 1 in 37 million.
    counted = neighbour_counts(sentences.select(F.transform("tokens", lambda word: F.xxhash64(word)).alias("tokens")), window)
    users = words.select(F.xxhash64("word").alias("word"), F.col("number").alias("user"))
    items = words.select(F.xxhash64("word").alias("context"), F.col("number").alias("item"))
    counted.join(users, "word").join(items, "context").select("user", "item", "together").write.parquet(f"{folder}/pairs")
    table = spark.read.parquet(f"{folder}/pairs")
    sums = table.groupBy("user").agg(F.sum("together").alias("user_sum"))
    item_sums = table.groupBy("item").agg(F.sum("together").alias("item_sum"))
    total = table.agg(F.sum("together")).first()[0]
    if total is None:
        return words.select("word", F.array_repeat(F.lit(0.0), size).alias("vector"))
    lift = F.log(F.col("together") * float(total) / (F.col("user_sum") * F.col("item_sum")))
    ratings = table.join(sums, "user").join(item_sums, "item").select("user", "item", lift.alias("rating")).where("rating > 0")
    model = ALS(
        rank=size, maxIter=iterations, implicitPrefs=True, alpha=4.0, regParam=0.05,
        numUserBlocks=blocks, numItemBlocks=blocks, seed=seed, checkpointInterval=4,
    ).fit(ratings)
    factors = model.userFactors.select(F.col("id").alias("number"), F.col("features").cast("array<double>").alias("vector"))
    nothing = F.array_repeat(F.lit(0.0), size)
    return words.join(factors, "number", "left").select("word", F.coalesce("vector", nothing).alias("vector"))
