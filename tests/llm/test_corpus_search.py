"""Source divergence and ranked search against brute force on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from textpulse.llm import queries, ranked_search, source_divergence, term_counts

RANDOM = random.Random(5)
WORDS = ["the", "of", "Añb", "x1y", "déjà"] + ["".join(RANDOM.choices("abcd", k=RANDOM.randint(1, 4))) for _ in range(80)]


def prose(n: int) -> str:
    """Made-up words that mean nothing, common ones first."""
    return " ".join(WORDS[min(int(RANDOM.expovariate(0.08)), len(WORDS) - 1)] for _ in range(n))


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, n: int):
    rows = [(i, prose(RANDOM.randint(0, 40)), RANDOM.choice(["en", "fr", None]), RANDOM.choice("abé"), "n") for i in range(n)]
    rows += [(n, None, "en", "a", "n"), (n + 1, "", "en", "only empty", "n"), (n + 2, "!!! 12", "xx", None, "n")]
    rows += [(5, "the the Of", "en", "a", "n"), (5, "the the Of", "en", "a", "n"), (None, prose(30000), "fr", "b", "n")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")


def divergence(docs, top, min_docs=3):
    """Every term of every group on its own, in plain Python."""
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for row in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(row["text"]))
        groups[row["lang"] or "", row["source"] or ""].update(terms)
        holders[row["lang"] or ""].update(set(terms))
    rows = []
    for lang in holders:
        kept = [term for term, n in holders[lang].items() if n >= min_docs]
        counts = {source: groups[own, source] for own, source in groups if own == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 1) // (total + len(kept)) for term in kept}

        p = {source: shares(count) for source, count in counts.items()}
        q = shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in counts if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda f: (f[0], f[1].encode()))[:top])):
                rows += [(lang, source, part, item, -less, rank) for rank, (less, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.mark.parametrize("top", [3, 200])
def test_source_divergence_equals_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(term_counts, "HELD_TERMS", 50)
    monkeypatch.setattr(source_divergence, "ROWS", 7)
    docs = documents(spark, 150).cache()
    got = source_divergence.compare_sources(docs, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == divergence(docs.collect(), top)


def test_no_documents_give_no_rows(spark):
    docs = documents(spark, 0).limit(0)
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert source_divergence.compare_sources(docs).count() == 0
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(documents(spark, 5), items.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    import numpy as np

    counts, totals = [0, 10**15 - 1, 123_456_789_012], [10**15, 10**15 + 7, 10**13]
    got = source_divergence.shares(np.array(counts), np.array(totals))
    assert got.tolist() == [1 + 10**9 * (n + 1) // total for n, total in zip(counts, totals)]


def ranking(docs, items, k):
    """Every document scored for every item, in plain Python."""
    counts = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(row["text"]))) for row in docs]
    n_docs, n_words = sum(map(bool, counts)), sum(count.total() for count in counts)
    holders = Counter(term for count in counts for term in count)
    rows = []
    for item_id, text in items:
        terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        found = []
        for row, count in zip(docs, counts):
            m = 25 + 75 * count.total() * n_docs // n_words
            score = 0
            for term in terms:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * m))
            if score > 0:
                found.append((-score, row["doc_id"] is None, row["doc_id"] or 0, row["doc_id"]))
        rows += [(item_id, rank, doc_id, -less) for rank, (less, _, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return rows


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BLOCK", 20)
    monkeypatch.setattr(ranked_search, "STEP", 2)
    monkeypatch.setattr(ranked_search, "MASK_BITS", 5)
    docs = documents(spark, 300).repartition(3).cache()
    items = [(n, prose(RANDOM.randint(1, 60))) for n in range(50)] + [(60, "the the the"), (61, ""), (62, None), (63, "zzzz")]
    table = spark.createDataFrame(items + items[:3], "item_id long, text string")
    got = ranked_search.search(docs, table, k=4)
    key = lambda row: (row[0], row[1])
    assert sorted(map(tuple, got.collect()), key=key) == ranking(docs.collect(), items, 4)


def test_queries_over_the_small_tables(spark, sf_small):
    docs = queries.documents(spark, sf_small).collect()
    items = [tuple(row) for row in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted(map(tuple, queries.benchmark_search(spark, sf_small).collect()))
    assert got == sorted(ranking(docs, items, 10))
    assert sorted(map(tuple, queries.source_wording(spark, sf_small).collect())) == divergence(docs, 200)
