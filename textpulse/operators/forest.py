"""Random-forest regression on the words of short texts.

A text holds a few words of a large vocabulary. Trees are grown level by level, all together:
each pass over the texts sums the labels for every word that a text does hold, and what lacks a
word follows from the total of its node. Time and memory so grow with the words in the texts, not
with texts times vocabulary. There are millions of sums in a level, so Spark shuffles them as a few
long arrays, grouped by tree, and not as a row each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that a task looks at together, or few more.
BLOCK = 1_000_000
#: Chances of being drawn at most 0, 1, 2, ... times when as many texts are drawn as there are.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)])


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Evenly spread numbers in [0, 1), always the same for the same 64-bit integers."""
    x = numbers.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x >>= np.uint64(11)
    return x.view(np.int64) * 2.0**-53


class Words(NamedTuple):
    """The words of ``texts`` texts: for each, the place of its text, its bucket and its count there."""

    texts: int
    owner: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def words_in(buckets: pa.ListArray, counts: pa.ListArray) -> Words:
    owner = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
    return Words(len(buckets), owner, buckets.flatten().to_numpy(), counts.flatten().to_numpy())


@dataclass
class Forest:
    """Trees as arrays by tree and node. The children of node ``i`` are ``2 * i`` and ``2 * i + 1``; the root is 1.

    A text goes to the second child if it holds ``bucket`` more than ``cut`` times. Leaves have
    bucket -1. ``mean`` is the mean label of the texts that a node was grown from.
    """

    bucket: np.ndarray
    cut: np.ndarray
    mean: np.ndarray

    def leaves(self, tree: int, words: Words) -> np.ndarray:
        """The node of ``tree`` where each text ends."""
        node = np.ones(words.texts, np.int64)
        while (inner := (wanted := self.bucket[tree, node]) >= 0).any():
            held = np.flatnonzero(wanted[words.owner] == words.bucket)
            owner = words.owner[held]
            second = np.zeros(words.texts, np.int64)
            second[owner[words.count[held] > self.cut[tree, node[owner]]]] = 1
            node = np.where(inner, 2 * node + second, node)
        return node

    def score(self, buckets: Column, counts: Column) -> Column:
        """The mean over all trees for texts given as arrays of buckets and their counts."""

        @F.arrow_udf(T.DoubleType())
        def scored(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            words = words_in(buckets, counts)
            total = sum(self.mean[tree, self.leaves(tree, words)] for tree in range(len(self.mean)))
            return pa.array(total / len(self.mean))

        return scored(buckets, counts)


def further_cuts(texts: DataFrame, bins: int) -> np.ndarray:
    """Counts above 0 at which buckets can be split, as ascending ``bucket << 32 | count``.

    Every count but a bucket's largest; quantiles where these would make more than ``bins`` groups.
    """
    held = texts.select(F.explode(F.arrays_zip("buckets", "counts")).alias("word")).select("word.*")
    sizes = held.groupBy("buckets", "counts").agg(F.count(F.lit(1)).alias("n"))
    shares = [at / (bins - 1) for at in range(1, bins - 1)] or [0.5]
    by_bucket = sizes.groupBy("buckets").agg(
        F.collect_list("counts").alias("all"),
        F.max("counts").alias("most"),
        F.percentile("counts", F.array(*map(F.lit, shares)), F.col("n")).cast("array<int>").alias("some"),
    )
    cuts = F.when(F.size("all") < bins, F.col("all")).otherwise(F.array_distinct("some"))
    rows = by_bucket.where("most > 1").select("buckets", "most", F.explode(cuts).alias("cut")).where("cut < most")
    found = rows.select(F.shiftleft(F.col("buckets").cast("long"), 32) + F.col("cut")).toArrow()
    return np.sort(found.column(0).to_numpy())


def grow_forest(texts: DataFrame, width: int, trees: int, depth: int, bins: int, seed: int) -> Forest:
    """Grow regression trees on ``draw, label, buckets, counts`` rows; buckets are below ``width``.

    Each tree draws as many texts as there are, with repeats, and each node tries a third of the
    buckets (all, if there is one tree only). A split is the one that lowers the variance most.
    Both draws follow from ``seed``, ``draw`` (a 64-bit number of the text) and the bucket, so the
    forest does not depend on how rows lie in partitions.
    """
    spark = texts.sparkSession
    cuts = further_cuts(texts, bins)
    splits = width + len(cuts)
    share = 1 / 3 if trees > 1 else 1.0
    salts = np.random.default_rng(seed).integers(0, 1 << 63, (trees, 2 << depth))
    forest = Forest(np.full((trees, 2 << depth), -1, np.int32), np.zeros((trees, 2 << depth), int), np.zeros((trees, 2 << depth)))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + len(batch) + len(batch["buckets"].flatten())
            if size >= BLOCK:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    def block(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, Words]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        words = words_in(*(rows[name].combine_chunks() for name in ("buckets", "counts")))
        return rows["draw"].to_numpy(), rows["label"].to_numpy(), words

    def times_drawn(draw: np.ndarray, tree: int) -> np.ndarray:
        return np.searchsorted(DRAWN, mixed(draw ^ salts[tree, 0]), "right")

    def totals(batches):
        for draw, label, words in blocks(batches):
            times = [times_drawn(draw, tree) for tree in range(trees)]
            sums = [[x.sum() for x in times], [float(x @ label) for x in times], [len(words.owner)] * trees]
            yield pa.RecordBatch.from_arrays([pa.array(range(trees), pa.int32()), *map(pa.array, sums)], ["tree", "n", "y", "words"])

    def split_sums(batches):
        grown, level, *_ = shared.value
        for draw, label, words in blocks(batches):
            number = words.bucket.astype(np.int64) * 0x1E3779B97F4A7C15
            for tree in range(trees):
                times, node = times_drawn(draw, tree), grown.leaves(tree, words)
                tried = mixed(salts[tree][node][words.owner] ^ number) < share
                at = np.flatnonzero(tried & ((times > 0) & (node >= 1 << level))[words.owner])
                if not len(at):
                    continue
                owner, bucket, count = words.owner[at], words.bucket[at].astype(np.int64), words.count[at]
                often = np.flatnonzero(count > 1)
                first = np.searchsorted(cuts, bucket[often] << 32)
                more = np.searchsorted(cuts, bucket[often] << 32 | count[often]) - first
                place = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                split = np.concatenate([bucket, width + np.repeat(first, more) + place])
                owner = np.concatenate([owner, np.repeat(owner[often], more)])
                keys, key = np.unique(node[owner] * splits + split, return_inverse=True)
                n = np.bincount(key, times[owner], len(keys)).astype(np.int64)
                y = np.bincount(key, (times * label)[owner], len(keys))
                order = np.argsort(keys % pieces, kind="stable")
                ends = pa.array(np.searchsorted((keys % pieces)[order], np.arange(pieces + 1)), pa.int32())
                sums = [pa.ListArray.from_arrays(ends, pa.array(values[order])) for values in (keys, n, y)]
                place = [pa.array([tree] * pieces, pa.int32()), pa.array(range(pieces), pa.int32())]
                yield pa.RecordBatch.from_arrays([*place, *sums], ["tree", "piece", "keys", "n", "y"])

    def best_splits(sums: pa.Table) -> pa.Table:
        """The best split of every node among those in one piece of a tree's sums."""
        _, _, node_n, node_y = shared.value
        tree = sums["tree"][0].as_py()
        all_keys, all_n, all_y = (pc.list_flatten(sums[name]).to_numpy() for name in ("keys", "n", "y"))
        keys, key = np.unique(all_keys, return_inverse=True)
        second_n, second_y = np.bincount(key, all_n, len(keys)), np.bincount(key, all_y, len(keys))
        node, split = keys // splits, keys % splits
        n, y = node_n[tree, node], node_y[tree, node]
        first_n, first_y = n - second_n, y - second_y
        gain = second_y * second_y / second_n + first_y * first_y / np.maximum(first_n, 1) - y * y / n
        useful = np.flatnonzero((first_n > 0) & (gain > 0))
        useful = useful[np.lexsort((split[useful], -gain[useful], node[useful]))]
        best = useful[np.unique(node[useful], return_index=True)[1]]
        columns = [node[best].astype(np.int32), split[best], second_n[best].astype(np.int64), second_y[best].astype(float), gain[best]]
        return pa.table([pa.array([tree] * len(best), pa.int32()), *columns], ["tree", "node", "split", "n", "y", "gain"])

    drawn = texts.mapInArrow(totals, "tree int, n long, y double, words long").groupBy("tree")
    node_n, node_y, pieces = np.zeros((trees, 2 << depth), int), np.zeros((trees, 2 << depth)), 1
    for tree, n, y, words in drawn.agg(F.sum("n"), F.sum("y"), F.sum("words")).collect():
        node_n[tree, 1], node_y[tree, 1], pieces = n, y, math.ceil(max(words, 1) / BLOCK)
    for level in range(depth):
        shared = spark.sparkContext.broadcast((forest, level, node_n, node_y))
        best = F.max_by(F.struct("split", "n", "y"), F.struct("gain", -F.col("split")))
        chosen = (
            texts.mapInArrow(split_sums, "tree int, piece int, keys array<long>, n array<long>, y array<double>")
            .groupBy("tree", "piece")
            .applyInArrow(best_splits, "tree int, node int, split long, n long, y double, gain double")
            .groupBy("tree", "node")
            .agg(best.alias("best"))
            .collect()
        )
        shared.destroy()
        for tree, node, (split, n, y) in chosen:
            cut = int(cuts[split - width]) if split >= width else split << 32
            forest.bucket[tree, node], forest.cut[tree, node] = cut >> 32, cut & 0xFFFFFFFF
            node_n[tree, 2 * node : 2 * node + 2] = node_n[tree, node] - n, n
            node_y[tree, 2 * node : 2 * node + 2] = node_y[tree, node] - y, y
        if not chosen:
            break
    np.divide(node_y, node_n, out=forest.mean, where=node_n > 0)
    return forest
