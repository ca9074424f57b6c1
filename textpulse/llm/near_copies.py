"""Near-duplicate documents by word shingles, found with HyperMinHash sketches.

Documents with equal shingle sets form one class, and only classes are compared. The sketch
of a set deals its hashes to buckets and keeps, for the least hash of each, the count of
leading zeros and the bits that follow. Classes whose sketches agree in a band of registers
meet in a group. There, pairs that the sketches let through are compared by their full sets.
Links that add nothing to what a group already joined are not looked for, so a group gives
fewer links than it has members, however many of its pairs are similar.

Small sets are hashed several times under different seeds, so that every bucket gets hashes.
The number of times is a power of two that depends on the set's size. A set also gets the
sketch that somewhat smaller sets have, and so meets every set that it can be similar to.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.llm.components import connected_components
from textpulse.llm.encoding import Memo
from textpulse.llm.ordering import cut_lineage

BANDS, BAND_REGISTERS = 36, 6
REGISTERS = BANDS * BAND_REGISTERS
HASHES_PER_REGISTER = 8
MANTISSA = 10
#: Chance that two different hashes leave the same register.
COLLISION = 0.35 / (1 << MANTISSA)
#: Estimates this far below the threshold rule a pair out: five standard deviations.
MARGIN = 5 * (0.8 * 0.2 / REGISTERS) ** 0.5
#: Larger groups are compared in pairs of blocks of about this many members.
BLOCK = 500

MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """A reversible hash of 64-bit integers."""
    for _ in range(2):
        values = (values ^ (values >> HALF)) * MULTIPLIER
    return values ^ (values >> HALF)


WORD_HASHES = Memo(
    lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True), size=150_000
)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of all runs of ``size`` words; of all words together if there are fewer.

    Words are parted by ASCII white space; A-Z count as lower case. No words give no hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        rolled = mixed(rolled + hashes[at : at + len(rolled)])
    return np.unique(rolled)


def sketch_levels(size: int, threshold: float) -> set[int]:
    """Powers of two by which sets of this size and of the least similar size are multiplied."""
    wanted = REGISTERS * HASHES_PER_REGISTER
    return {max(0, int(np.ceil(np.log2(wanted / n)))) for n in (size, max(1, int(threshold * size)))}


def sketch(hashes: np.ndarray, level: int) -> bytes:
    """HyperMinHash registers: leading zeros and mantissa of the least hash of each bucket."""
    seeds = mixed(np.arange(1, (1 << level) + 1, dtype=np.uint64))
    spread = mixed((hashes[:, None] ^ seeds).reshape(-1))
    least = np.full(REGISTERS, (1 << 32) - 1, np.int64)
    np.minimum.at(least, (spread % np.uint64(REGISTERS)).astype(np.int64), (spread >> HALF).astype(np.int64))
    mantissa, exponent = np.frexp(least + 1.0)  # value = mantissa * 2**exponent, mantissa from 0.5
    bits = ((mantissa - 0.5) * (2 << MANTISSA)).astype(np.int64)
    return ((33 - exponent) << MANTISSA | bits).astype("<u2").tobytes()


def link_group(keys: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, threshold: float) -> list[tuple]:
    """Links that join all members of a group that are connected by similar pairs."""
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    members = np.split(flat, ends[:-1])
    marked = np.zeros(flat.max() + 1, bool)
    free = np.ones(len(sets), bool)
    links = []
    for seed in range(len(sets)):
        reached = [seed] if free[seed] else []
        free[seed] = False
        while reached and free.any():
            at = reached.pop()
            others = np.flatnonzero(free)
            fit = np.minimum(sizes[others], sizes[at]) >= threshold * np.maximum(sizes[others], sizes[at])
            others = others[fit]
            agreed = (registers[others] == registers[at]).mean(axis=1)
            others = others[(agreed - COLLISION) / (1 - COLLISION) >= threshold - MARGIN]
            marked[members[at]] = True
            for other in others:
                common = np.count_nonzero(marked[members[other]])
                if common >= threshold * (sizes[at] + sizes[other] - common) - 1e-9:
                    links.append((keys[at], keys[other]))
                    free[other] = False
                    reached.append(other)
            marked[members[at]] = False
    return links


def near_copies(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of ``threshold`` or
    more; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without words
    are linked with nothing. Rows that share an id count as one document. Rows without an id
    are not compared and have a null component. Other columns are left out.
    """

    @F.arrow_udf("n_shingles long, digest binary, sketches array<struct<level int, registers binary>>")
    def described(texts: pa.Array) -> pa.Array:
        rows = []
        for start in range(0, len(texts), 500):
            for text in texts.slice(start, 500).to_pylist():
                hashes = shingle_set(text, shingle_words)
                levels = sorted(sketch_levels(len(hashes), threshold)) if len(hashes) else []
                rows.append(
                    {
                        "n_shingles": len(hashes),
                        "digest": hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                        "sketches": [{"level": level, "registers": sketch(hashes, level)} for level in levels],
                    }
                )
        one = pa.struct({"level": pa.int32(), "registers": pa.binary()})
        return pa.array(rows, pa.struct({"n_shingles": pa.int64(), "digest": pa.binary(), "sketches": pa.list_(one)}))

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = cut_lineage(texts.select("doc_id", described("text").alias("about")).select("doc_id", "about.*"))
    usable = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = cut_lineage(
        usable.groupBy("digest").agg(F.min(F.struct("doc_id", "sketches")).alias("least")).select("digest", "least.*")
    )
    links = class_links(classes, texts, shingle_words, threshold)
    roots = connected_components(links)
    components = (
        classes.select("digest", F.col("doc_id").alias("node"))
        .join(roots, "node", "left")
        .select("digest", F.coalesce("root", "node").alias("component_id"))
    )
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return rows.join(components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id"),
    )


def class_links(classes: DataFrame, texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` between the documents that stand for their classes."""

    def band_key(level: Column, registers: Column) -> Column:
        width = 2 * BAND_REGISTERS
        return F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda band: F.xxhash64(level, band, F.substring(registers, band * width + 1, F.lit(width))),
        )

    sketches = classes.select("doc_id", F.explode("sketches").alias("sketch")).select("doc_id", "sketch.*")
    keys = sketches.select("doc_id", "level", F.explode(band_key(F.col("level"), F.col("registers"))).alias("key"))
    groups = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.bit_xor(F.xxhash64("doc_id")).alias("mix"),
        )
        .where("members > 1")
        .groupBy("members", "first", "last", "mix")  # the same members often meet in many bands
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id", "key"), "blocks")
    placed = (
        keys.join(groups, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 OR own != other")
        .select("doc_id", "level", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(group: pa.Table) -> pa.Table:
        sets = [shingle_set(text, shingle_words) for text in group["text"].to_pylist()]
        registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(len(sets), -1)
        links = link_group(group["doc_id"].to_numpy(), sets, registers, threshold)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (
        placed.join(sketches, ["doc_id", "level"])
        .join(texts, "doc_id")
        .groupBy("key", "low", "high")
        .applyInArrow(compare, "a long, b long")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, unchanged.

    Documents without an id or without words all stay.
    """
    found = near_copies(docs, shingle_words, threshold)
    copies = found.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
