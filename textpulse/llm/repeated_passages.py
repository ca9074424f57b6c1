"""Removes passages that repeat across documents, found by content-defined chunks.

Each word start has a gear rolling hash of the 16 bytes before it, and a chunk begins at the
smallest hash of every few word starts in a row. Equal passages so fall into equal chunks
wherever they stand, and text inserted before them shifts nothing.

Runs of chunks that hold enough words are compared by digest, each run as a whole: a later
document loses those that one earlier document holds from end to end. Short phrases that many
documents use do not add up to a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A chunk begins at least once in this many word starts in a row.
BORDER_WINDOW = 10
#: The fewest words that count as a passage. Every repeat of 51 words holds that many between its
#: first and last chunk border: the hashes of at most 8 words reach back before it, and the
#: borders are no further than a window from either end of the rest.
LEAST_WORDS = 20
GEAR = np.random.SeedSequence(1).generate_state(256, np.uint32)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def smallest_in_windows(hashes: np.ndarray) -> np.ndarray:
    """Where the smallest of each ``BORDER_WINDOW`` hashes in a row stands, the last of equal ones."""
    if len(hashes) < BORDER_WINDOW:
        return np.empty(0, np.int64)
    from_end = np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    least, size = (hashes.astype(np.uint64) << np.uint64(32)) | from_end, 1
    while size < BORDER_WINDOW:
        step = min(size, BORDER_WINDOW - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    at = len(hashes) - 1 - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)  # never falls
    return at[np.concatenate([[True], at[1:] > at[:-1]])]


def chunk_borders(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text begin and the last one ends, and the words before each border."""
    data = np.frombuffer(text, np.uint8)
    rolling = GEAR[data]
    for step in (1, 2, 4, 8):  # doubles the window up to 16 bytes
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    chosen = smallest_in_windows(rolling[starts - 1])
    before = int(not space[0])  # the word at 0 is not among the starts
    borders = np.concatenate([[0], starts[chosen], [len(text)]])
    return borders, np.concatenate([[0], chosen + before, [len(starts) + before]])


def passages(text: bytes) -> list[tuple[int, int]]:
    """Byte spans of the shortest runs of chunks with ``LEAST_WORDS`` words, in order.

    One run starts at each border and one ends there, where the text is long enough. The runs
    inside a longer repeat so cover it from its first border to its last.
    """
    if not text:
        return []
    borders, words = chunk_borders(text)
    ends = np.searchsorted(words, words + LEAST_WORDS)
    starts = np.searchsorted(words, words - LEAST_WORDS, side="right") - 1
    runs = {(a, b) for a, b in enumerate(ends.tolist()) if b < len(borders)}
    runs |= {(a, b) for b, a in enumerate(starts.tolist()) if a >= 0}
    at = borders.tolist()
    return [(at[a], at[b]) for a, b in sorted(runs)]


def digest(passage: bytes) -> int:
    return xxhash.xxh3_64_intdigest(passage) - (1 << 63)


def repeated_spans(text: bytes, repeated: set[int]) -> list[tuple[int, int]]:
    """Byte spans of the passages with these digests; those that touch or overlap are joined."""
    spans: list[tuple[int, int]] = []
    for start, end in passages(text):
        if digest(text[start:end]) in repeated:
            if spans and start <= spans[-1][1]:
                start, end = spans[-1][0], max(end, spans.pop()[1])
            spans.append((start, end))
    return spans


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` free of passages that a document with a smaller ``doc_id`` has.

    Adds ``removed``, the passages cut out (an empty array for most documents). Repeats within
    one document stay. Rows that share an id count as one document; rows without an id or
    text stay as they are. A column already named ``removed`` is replaced.
    """

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def passage_digests(texts: pa.Array) -> pa.Array:
        some = (text or b"" for at in range(0, len(texts), 500) for text in texts.slice(at, 500).to_pylist())
        return pa.array((list({digest(text[a:b]) for a, b in passages(text)}) for text in some), pa.list_(pa.int64()))

    @F.arrow_udf("text string, removed array<string>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, digests in zip(texts.to_pylist(), repeated.to_pylist()):
            kept, removed, at = [], [], 0
            for start, end in repeated_spans(text, set(digests)) if digests and text else ():
                kept.append(text[at:start])
                removed.append(text[start:end].decode())
                at = end
            rows.append({"text": None if text is None else b"".join([*kept, text[at:]]).decode(), "removed": removed})
        return pa.array(rows, pa.struct({"text": pa.string(), "removed": pa.list_(pa.string())}))

    docs = docs.drop("removed")
    held = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.explode(passage_digests(F.col("text").cast("binary"))).alias("digest")
    )
    first = (
        held.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    repeated = (
        held.join(first, "digest")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("digests"))  # no more than the document has passages
        .withColumnRenamed("doc_id", "of")
    )
    joined = docs.join(repeated, docs["doc_id"] == repeated["of"], "left")
    clean = cut(F.col("text").cast("binary"), "digests")
    return joined.withColumn("clean", clean).select(
        *(F.col("clean.text").alias("text") if name == "text" else docs[name] for name in docs.columns), "clean.removed"
    )
