"""The whole pipeline over odd documents, with and without ratings, read from files."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from textpulse.llm import licenses, quality_rules, queries

RANDOM = random.Random(3)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, best_probability string, doc string"


def prose(n: int) -> str:
    """Made-up words with a share of real function words."""
    return " ".join(RANDOM.choice(["the", "of", "and"]) if RANDOM.random() < 0.3 else "".join(RANDOM.choices("abcdefg", k=5)) for _ in range(n))


def tables(spark, rows, labels):
    folder = tempfile.mkdtemp(prefix="textpulse-tables-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def row(number, text):
    return (number, text, "en", "s", len(text or ""), "own removed", "own probability", "own doc")


@pytest.mark.parametrize("rated", [True, False])
def test_every_stage_keeps_the_columns_of_its_documents(spark, rated):
    shared = prose(80)
    texts = [prose(60) for _ in range(20)] + [None, "", "short", prose(9000), f"{prose(40)} {shared}", f"{shared} {prose(70)}"]
    folder = tables(spark, [row(n, text) for n, text in enumerate([*texts, texts[0]])], [(n, 1, 0) for n in range(6 * rated)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
    for kept in docs.collect():
        assert (kept["removed"], kept["best_probability"], kept["doc"]) == ("own removed", "own probability", "own doc")
        assert kept["n_chars"] == len(kept["text"])
    ids = {kept["doc_id"] for kept in docs.collect()}
    assert ids == {*range(20), 23, 24, 25}  # the copy of the first text and those too short are gone
    assert {kept["doc_id"] for kept in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
    assert queries.model_quality(spark, folder).count() == len(texts) + 1


def test_no_documents_give_no_sequences(spark):
    folder = tables(spark, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
    assert queries.model_quality(spark, folder).count() == 0


def test_languages_without_a_stop_word_list_pass(spark):
    polish = ("Wczoraj wieczorem poszliśmy nad rzekę, ponieważ pogoda była piękna, dzieci chciały zobaczyć łabędzie "
              "pływające przy starym moście niedaleko naszego domu")
    rows = [(1, polish, "pl"), (2, polish, "en-GB"), (3, polish, None)]
    got = quality_rules.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r["doc"]["doc_id"]: r["kept"] for r in got.collect()} == {1: True, 2: False, 3: True}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Creative Commons Attribution 4.0 International Public License", {"cc-by"}),
        ("Creative Commons Attribution-NonCommercial International Public License", {"cc-by-nc"}),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", {"cc-by-nc-nd"}),
        ("Creative Commons Attribution-NoDerivs 3.0 Unported License", {"cc-by-nd"}),
        ("CC BY-SA 4.0", {"cc-by-sa"}),
        ("GNU General Public License v3", {"gpl-3"}),
        ("GPL-3.0-or-later", {"gpl-3"}),
        ("LGPL-3.0", set()),
        ("SPDX-License-Identifier: MIT", {"mit"}),
    ],
)
def test_license_names(spark, text, labels):
    docs = spark.createDataFrame([(text,)], "text string")
    found = licenses.find_licenses(docs, licenses.NOTICES | licenses.WHOLE_TEXTS).first()["licenses"]
    assert {place["label"] for place in found} == labels


def test_whole_licenses_allow_no_further_condition():
    for template, label in licenses.WHOLE_TEXTS.items():
        automaton = licenses.Automaton(template)
        words = [word for word in template.encode().split() if word not in (b"[", b"]") and not word.startswith(b"{")]
        assert automaton.match(words, 0) == len(words), label
        middle = len(words) // 2
        assert automaton.match([*words[:middle], b"noncommercial", *words[middle:]], 0) == 0
        assert automaton.match([*words[:middle], *words[middle + 1 :]], 0) == 0
