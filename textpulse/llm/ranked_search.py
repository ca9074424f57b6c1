"""The best documents for every item of a query set, by a whole-number relevance score.

Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A term's
weight falls with the number of documents that hold it, and what its occurrences add levels
off, the sooner the shorter the document.

A block of documents is grouped, item by item, by the mask of the item's terms that a
document holds. A mask's terms bound the score of all its documents. Masks are read from the
highest bound down, until no further one can enter the item's best documents.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.llm.words import texts_of, words_of

#: Items that are searched in one pass over the documents.
ITEM_BLOCK = 2000
MASK_BITS = 32
#: Documents scored before the end of the search is tested again.
STEP = 32
Found = tuple[int, bool, int]  # negative score, whether the id is null, id: best first


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; ids are
    whole numbers. Only scores above 0 count, so an item may have fewer than ``k`` rows, or
    none where its text is empty or null. Equal scores are ranked by ``doc_id``, null last.
    Repeated documents count each, items equal in id and text once.

    Items go through the driver in blocks of about ``ITEM_BLOCK``; every block is one pass
    over the documents for their statistics and one for the search.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, math.ceil(items.count() / ITEM_BLOCK))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks).cast("long"))
    parts = [search_block(docs, items.where(block == number).collect(), k) for number in range(blocks)]
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        reduce(DataFrame.unionByName, parts)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("item.item_id", "rank", "doc_id", "score")
    )


def search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``item, doc_id, score``: every task's ``k`` best documents for each of ``items``."""
    wanted = [Counter(words_of(item["text"])) for item in items]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*wanted)))}
    n_docs, n_words, holders = statistics(docs, vocabulary)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders]
    queries = [{vocabulary[word]: n * weights[vocabulary[word]] for word, n in words.items()} for words in wanted]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[Found]] = [[] for _ in queries]
        for batch in batches:
            ids, texts = batch.columns
            block = DocumentBlock(ids.to_pylist(), texts_of(texts), vocabulary, n_docs, n_words)
            best = [block.improve(found, query, k) for found, query in zip(best, queries)]
        rows = [(number, doc_id, -less) for number, found in enumerate(best) for less, _, doc_id in found]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame(
        [(number, (item["item_id"], number)) for number, item in enumerate(items)],
        "number long, item struct<item_id: long, number: long>",
    )
    return docs.mapInArrow(find, "number long, doc_id long, score long").join(F.broadcast(names), "number").drop("number")


def statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, list[int]]:
    """Documents with a term, all their terms, and how many documents hold each word of ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                if words := words_of(text):
                    holders[-2:] += 1, len(words)
                    holders[[vocabulary[word] for word in vocabulary.keys() & set(words)]] += 1
        places = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(holders[places])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = {row["place"]: row["n"] for row in counted.collect()}
    *holders, n_docs, n_words = (totals.get(place, 0) for place in range(len(vocabulary) + 2))
    return n_docs, n_words, holders


class DocumentBlock:
    """The query words of some documents, and what each occurrence count adds to a score."""

    def __init__(self, ids: list, texts: Iterator[str], vocabulary: dict[bytes, int], n_docs: int, n_words: int):
        self.ids = ids
        words, times, ends, damping = array("q"), array("q"), array("q", [0]), array("q")
        for text in texts:
            found = words_of(text)
            counts = Counter(found)
            held = counts.keys() & vocabulary.keys()
            words.extend(map(vocabulary.__getitem__, held))
            times.extend(map(counts.__getitem__, held))
            ends.append(len(words))
            damping.append(25 + (75 * len(found) * n_docs // n_words if found else 0))
        self.words, self.ends = np.array(words, np.int64), np.array(ends, np.int64)
        self.docs = np.repeat(np.arange(len(ids)), np.diff(self.ends))
        times = np.array(times, np.int64)
        self.gains = 1_000_000_000 * times // (1000 * times + 8 * np.array(damping, np.int64)[self.docs])
        self.by_word = np.argsort(self.words, kind="stable")
        self.edges = np.searchsorted(self.words[self.by_word], np.arange(len(vocabulary) + 1))
        self.weights = np.zeros(len(vocabulary), np.int64)

    def masks(self, query: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """The mask number of every document, and the highest score that each mask allows."""
        masks = np.zeros(len(self.ids), np.int64)
        bounds = np.zeros(len(self.ids), np.int64)
        words = [word for word, weight in query.items() if weight and self.edges[word] < self.edges[word + 1]]
        for at in range(0, len(words), MASK_BITS):
            bits = np.zeros(len(self.ids), np.int64)
            for bit, word in enumerate(words[at : at + MASK_BITS]):
                places = self.by_word[self.edges[word] : self.edges[word + 1]]
                bits[self.docs[places]] |= 1 << bit
                bounds[self.docs[places]] += query[word] * self.gains[places].max()
            _, first, masks = np.unique(masks << MASK_BITS | bits, return_index=True, return_inverse=True)
        return masks, bounds[first] if words else np.zeros(1, np.int64)

    def improve(self, best: list[Found], query: dict[int, int], k: int) -> list[Found]:
        """The ``k`` best of ``best`` and the documents of this block."""
        masks, bounds = self.masks(query)
        least = -best[-1][0] if len(best) == k else 1
        bounds = bounds[masks]
        able = np.flatnonzero(bounds >= least)
        able = able[np.argsort(-bounds[able], kind="stable")]
        self.weights[list(query)] = list(query.values())
        for at in range(0, len(able), STEP):
            if len(best) == k and bounds[able[at]] < -best[-1][0]:
                break
            for doc in able[at : at + STEP]:
                held = slice(self.ends[doc], self.ends[doc + 1])
                score = int(self.weights[self.words[held]] @ self.gains[held])
                if score > 0:
                    best.append((-score, self.ids[doc] is None, self.ids[doc]))
            best = sorted(best, key=lambda found: (found[0], found[1], found[2] or 0))[:k]
        self.weights[list(query)] = 0
        return best
