"""Reproducible global shuffle into shards through a keyed permutation of row numbers.

A Feistel network permutes the numbers of the smallest square power-of-two range that
holds all rows; numbers that land beyond the row count are sent through again until they
fall inside (cycle walking). What results is a permutation of exactly 0..rows-1, so a row's
shard and slot are computed from its number alone, and the row at any shard and slot too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.llm.ordering import free_name, number_rows

ROUNDS = 6


class Permutation:
    """A keyed permutation of 0..size-1; ``backward`` undoes ``forward``."""

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)

    def mix(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        """The round function: a multiply-and-shift hash of one half and the round's key."""
        mixed = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return (mixed ^ (mixed >> np.uint64(32))) & self.mask

    def network(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left, right = numbers >> self.half, numbers & self.mask
        for key in keys:
            left, right = right, left ^ self.mix(right, key)
        return (right << self.half) | left  # halves swapped, so that reversed keys undo it

    def walk(self, numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
        out = self.network(np.asarray(numbers).astype(np.uint64), keys)
        while (outside := out >= np.uint64(self.size)).any():
            out[outside] = self.network(out[outside], keys)
        return out.astype(np.int64)

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self.walk(numbers, self.keys)

    def backward(self, numbers: np.ndarray) -> np.ndarray:
        return self.walk(numbers, self.keys[::-1])


def shuffle_into_shards(
    df: DataFrame, shards: int, order: list[Column | str], seed: int = 0
) -> tuple[DataFrame, Permutation]:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. ``order`` gives the rows their numbers; where it
    tells all rows apart, the same rows and seed give the same shards on any cluster. The
    permutation returned maps a row number to ``slot * shards + shard`` and back. Columns
    already named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    df = df.drop("shard", "slot")
    number, position = free_name(df, "number"), free_name(df, "position")
    numbered, rows = number_rows(df, order, number)
    permutation = Permutation(rows, seed)

    @F.arrow_udf(T.LongType())
    def permuted(numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(numbers.to_numpy(zero_copy_only=False)))

    placed = numbered.withColumn(position, permuted(number))
    return (
        placed.withColumn("shard", (F.col(position) % shards).cast("int"))
        .withColumn("slot", F.floor(F.col(position) / shards))
        .drop(number, position),
        permutation,
    )
