"""Quality, license, search and duplicate operators against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from textpulse.llm import licenses, near_copies, quality_model, quality_rules, repeated_passages, vector_search
from textpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, doc string, n_words string, removed string"
random.seed(11)
WORDS = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(3000)]


def prose(n: int) -> str:
    """Made-up words that mean nothing."""
    return " ".join(random.choices(WORDS, k=n))


def frame(spark, texts):
    """Documents beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, "a", "b", "c") for n, text in enumerate(texts)], SCHEMA)


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_measures(spark):
    texts = [None, "", " \n\t", "a b c d", "a b c d e a b c d e f", "x " * 50, "l 1\nl 1\n\n\nl 2\nl 1 ", "#*a |<> \U0001f600é",
             prose(30) + "\n" + prose(8), "the " + prose(2000)]
    got = quality_rules.score_quality(frame(spark, texts)).orderBy("doc.doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(row[name] for name in names) for row in got] == [measures(text) for text in texts]
    assert [row["base_failed"] for row in got] == [n < 10 or 100 * r > 20 * n for n, *_, r in map(measures, texts)]
    kept = quality_rules.keep_good_texts(frame(spark, texts))
    assert kept.columns == frame(spark, []).columns
    assert {row["doc_id"] for row in kept.collect()} == {row["doc"]["doc_id"] for row in got if row["kept"]}


@pytest.mark.parametrize(
    "text, found",
    [
        ("Released under the MIT License.", [("mit", 1, 4)]),
        ("gnu general public license version 3", [("gpl-3", 0, 6)]),
        ("GNU General Public License, either version 3 of it", [("gpl-3", 0, 7)]),
        ("GNU General Public License maybe version 3", []),
        ("retain the above copyright notice", []),
        ("Redistributions of source code must retain the above copyright notice", [("bsd", 0, 10)]),
        ("under the mit license under the mit license", [("mit", 0, 4), ("mit", 4, 4)]),
        (None, []),
    ],
)
def test_license_templates(spark, text, found):
    row = licenses.find_licenses(frame(spark, [text]), licenses.PHRASES | licenses.NOTICES).first()
    assert [(x["label"], x["first_word"], x["n_words"]) for x in row["licenses"]] == found
    assert row["n_words"] == len((text or "").split())


def test_templates_must_start_with_a_word():
    with pytest.raises(ValueError):
        licenses.Automaton("[ the ] license")


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 150)
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(size=8).tolist()) for n in range(300)]
    rows += [(n, [0.5] * 8) for n in range(300, 420)]  # ties
    rows += [(500, None), (501, [None] + [0.0] * 7), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, e array<double>")
    vectors = df.select("vec_id", vector_search.integer_vector(F.col("e")).alias("vector"))
    got = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=4)
    whole = {n: np.floor(256 * np.array(v)).astype(int) for n, v in rows[:420]}
    expected = []
    for query in range(0, 420, 20):
        best = sorted((-int(v @ whole[query]), n) for n, v in whole.items() if n != query)[:4]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert vector_search.nearest_vectors(vectors.limit(0), vectors, 4).count() == 0


def test_best_vectors_where_bounds_rule_none_out():
    vectors = np.random.default_rng(3).integers(-256, 256, size=(100, 8))
    file = vector_search.CellFile(np.arange(100), vectors, keep=6)
    query = np.zeros(8, np.int64)
    assert file.best(7, query, file.upper_bounds(query[None])[0], k=5) == [(0, n) for n in (0, 1, 2, 3, 4)]


def test_quality_model_on_held_out_texts(spark):
    # Made-up ratings: "vile" marks the worst grade, "dull" the middle one.
    marks = ["vile", "dull", "fine"]
    rows = [(n, f"{prose(40)} {marks[n % 3]} {prose(20)}", n % 3) for n in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, expected_grade int")
    ratings = spark.createDataFrame([(n, grade) for n, _, grade in rows if n < 600] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = quality_model.fit_quality_model(docs, ratings, n_grades=3)
    assert (np.diff(model.thresholds) >= 0).all()
    held = quality_model.grade_documents(docs.where("doc_id >= 600"), model).toPandas()
    grades = held.groupby(held.doc_id % 3).expected_grade.mean()
    assert grades[0] < grades[1] < grades[2]
    assert ((held.best_probability >= 0.5) == (held.doc_id % 3 == 2)).mean() > 0.95
    unrated = quality_model.fit_quality_model(docs, ratings.limit(0), n_grades=3)
    assert quality_model.grade_documents(frame(spark, [None, "x"]), unrated).where("best_probability > 0.9").count() == 2


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    base = [prose(60).split() for _ in range(6)]
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for n in range(160):
        words = list(base[min(n % 12, 5)])
        for _ in range(random.randint(0, 4)):
            words[random.randrange(len(words))] = random.choice(WORDS)
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for a, one in enumerate(sets):
            for b, other in enumerate(sets[:a]):
                if one and 100 * len(one & other) >= 80 * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = near_copies.near_copies(frame(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    assert [(row["n_shingles"], row["component_id"]) for row in got] == [(len(s), r) for s, r in zip(sets, root)]
    kept = near_copies.drop_near_copies(frame(spark, texts), shingle_words=4)
    assert {row["doc_id"] for row in kept.collect()} == {n for n, r in enumerate(root) if n == r}
    assert near_copies.near_copies(frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(40)]
    random.shuffle(chain)
    links = spark.createDataFrame(chain + [(100, 103), (101, 103), (103, 103), (102, 101)], "a long, b long")
    got = {row["node"]: row["root"] for row in connected_components(links).collect()}
    assert got == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 104)}


def test_repeated_passages_are_cut_from_later_documents(spark):
    passages = [prose(60) for _ in range(30)]
    texts = []
    for passage in passages:
        texts += [f"{prose(50)} {passage} {prose(random.randint(0, 50))}", f"{prose(random.randint(0, 90))} {passage}\n{prose(40)}"]
    texts += [None, "", "short", "short"]
    rows = repeated_passages.cut_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    share = []
    for n, row in enumerate(rows):
        if n >= 60 or n % 2 == 0:
            assert row["text"] == texts[n] and row["removed"] == []
        else:
            cut = " ".join(row["removed"]).split()
            share.append(len(cut) / 60)
            assert set(cut) <= set(passages[n // 2].split()) and len(row["text"]) < len(texts[n])
    assert sum(share) / len(share) > 0.7


def test_phrases_of_many_documents_are_no_passage(spark):
    words = prose(200).split()
    texts = [f"{prose(10)} {' '.join(words[at : at + 19])} {prose(10)}" for at in range(0, 185, 2)]
    texts.append(" ".join(words))  # made up of the phrases before it, none of 20 words
    rows = repeated_passages.cut_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(row["text"], row["removed"]) for row in rows] == [(text, []) for text in texts]


def test_every_repeat_of_51_words_is_cut(spark):
    texts = []
    for n in range(1000):
        passage = prose(51) if n % 2 else " ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=51))
        texts += [f"{prose(15)} {passage} {prose(15)}", f"{prose(15)} {passage} {prose(15)}"]
    rows = repeated_passages.cut_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [n for n, row in enumerate(rows) if row["removed"]] == list(range(1, 2000, 2))
