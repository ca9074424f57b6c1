"""Occurrences and documents of every term, per group of documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.words import WORD_BYTES

#: Terms that a task holds before it hands over their counts.
HELD_TERMS = 400_000


def term_counts(docs: DataFrame, groups: list[str], text: str = "text", characters: bytes = WORD_BYTES) -> DataFrame:
    """``*groups, term, n, docs``: how often a term occurs in a group, and in how many documents.

    ``characters`` maps every byte to itself, to its lower case or to a space that ends a
    term. Every group also has a row whose term is null: it counts the group's documents
    and, as ``n``, all their terms. ``groups`` are text columns; null is a group of its own
    and a null text has no terms. Tasks add up their counts before Spark shuffles them.
    """
    schema = ", ".join([*(f"`{name}` string" for name in groups), "term string", "n long", "docs long"])
    names = [*groups, "term", "n", "docs"]

    def rows(group: tuple, found: Counter, docs_with: Counter, total: int, n_docs: int) -> pa.RecordBatch:
        terms = pa.array([None, *found], pa.binary()).cast(pa.string())
        columns = [pa.array([value] * len(terms), pa.string()) for value in group]
        counts = [pa.array([total, *found.values()]), pa.array([n_docs, *map(docs_with.__getitem__, found)])]
        return pa.RecordBatch.from_arrays([*columns, terms, *counts], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        size = 0
        for batch in batches:
            *keys, texts = batch.columns
            keys = list(zip(*(key.to_pylist() for key in keys))) or [()] * len(texts)
            for group, value in zip(keys, texts.cast(pa.binary())):
                words = (value.as_py() or b"").translate(characters).split()
                state = held.setdefault(group, [Counter(), Counter(), 0, 0])
                size -= len(state[0])
                state[0].update(words)
                state[1].update(set(words))
                state[2] += len(words)
                state[3] += 1
                size += len(state[0])
                if size >= HELD_TERMS:
                    yield from (rows(group, *state) for group, state in held.items())
                    held, size = {}, 0
        yield from (rows(group, *state) for group, state in held.items())

    wanted = docs.select(*(docs[name].cast("string") for name in groups), docs[text].cast("string"))
    partial = wanted.mapInArrow(count, schema)
    return partial.groupBy(*groups, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
