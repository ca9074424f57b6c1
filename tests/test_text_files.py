"""Text-file corpora and word lists, derived word lists and the daily keyword report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import utc, write_tables
from textpulse.functions.ngrams import word_ngrams
from textpulse.operators.models import gram_statement
from textpulse.plans.attention import original_text
from textpulse.plans.keywords import daily_report_job, keyword_related_words
from textpulse.plans.word_lists import build_word_lists, label_text_files
from textpulse.session import run_dir
from textpulse.sources.lexicon import MissingWordListError

# Made-up word lists and corpus lines.
WORDS = {"stop": "the\nand\n", "positive": "sunny\r\nwarm\r\n", "negative": "cold\nwet"}
CORPUS = "1,1,blog,The sunny, warm day\n2,0,blog,cold and wet\nx,1,blog,no id\n3,1,too short\n"


@pytest.fixture
def files(tmp_path) -> dict[str, str]:
    for name, text in (WORDS | {"corpus": CORPUS}).items():
        (tmp_path / name).write_bytes(text.encode())
    return {name: str(tmp_path / name) for name in (*WORDS, "corpus")}


def test_text_files_are_labelled_by_the_chosen_field(spark, files):
    out = run_dir(spark, "text-files")
    lists = {name: files[name] for name in WORDS}
    rows = label_text_files(spark, files["corpus"], lists, out, text_field=3).orderBy("doc_id").collect()
    assert [tuple(row) for row in rows] == [
        (1, 1.0, "The sunny, warm day", "POSITIVE"),
        (2, 0.0, "cold and wet", "NEGATIVE"),
    ]
    rejects = spark.read.parquet(f"{out}/rejects").select("reason").collect()
    assert sorted(row["reason"] for row in rejects) == ["bad_id", "no_text"]


def test_a_missing_or_empty_list_file_is_an_error(spark, files, tmp_path):
    (tmp_path / "empty").touch()
    for path in (tmp_path / "nowhere", tmp_path / "empty"):
        lists = {name: files[name] for name in WORDS} | {"negative": str(path)}
        with pytest.raises(MissingWordListError):
            label_text_files(spark, files["corpus"], lists, run_dir(spark, "text-files"))


def test_the_gram_stage_equals_the_gram_function(spark):
    texts = [(["a", "b", "c", "d"],), (["a", "", "c"],), (["a", "b"],), (["a"],), ([],)]
    rows = spark.createDataFrame(texts, "tokens array<string>")
    for drop_tail in (False, True):
        staged = spark.sql(gram_statement(drop_tail=drop_tail).replace("__THIS__", "{rows}"), rows=rows)
        expected = word_ngrams(F.col("tokens"), drop_tail=drop_tail)
        assert staged.where(F.col("grams") != expected).count() == 0


def test_derived_lists_are_written_one_word_per_line(spark):
    # Made-up labelled lines.
    lines = [(1, "f", "1,1,Sunny sunny walk"), (2, "f", "2,1,sunny"), (3, "f", "3,0,cold walk"), (4, "f", "4,0,cold once")]
    entries = [(1, "stop", "the"), (2, "positive", "sunny"), (3, "negative", "wet")]
    tables = write_tables(spark, labelled_lines=lines, lexicon_entries=entries)
    out = run_dir(spark, "lists")
    words = build_word_lists(spark, f"{tables}/labelled_lines.parquet", f"{tables}/lexicon_entries.parquet", out)
    got = {row["word"]: (row["positive"], row["negative"], row["list_name"], row["in_positive"]) for row in words.collect()}
    assert got == {
        "sunny": (3, 0, "positive", True),
        "cold": (0, 2, "negative", False),
        "walk": (1, 1, "negative", False),
    }
    written = spark.read.text(f"{out}/lists/list_name=negative").collect()
    assert sorted(row["value"] for row in written) == ["cold", "walk"]


@pytest.mark.parametrize(
    "text, original",
    [(" RT @a: RT @b_1:hi  there ", "hi  there"), ("RT @a:", ""), ("rt @a: hi", "rt @a: hi"), ("so RT @a: hi", "so RT @a: hi")],
)
def test_repost_prefixes_are_removed(spark, text, original):
    row = spark.createDataFrame([(text,)], "text string").select(original_text(F.col("text")).alias("o")).first()
    assert row["o"] == original


def test_a_day_reported_again_replaces_its_rows_only(spark):
    entries = [(1, "stop", "the"), (2, "positive", "good"), (3, "negative", "bad")]
    tracked = [(1, "Acme", utc("2025-03-03T00:00:00"))]

    def report(day: str, texts: list[str], out: str):
        ts = utc(f"{day}T10:00:00")
        posts = [(n, ts, ts, n, "en", text) for n, text in enumerate(texts)]
        tables = write_tables(spark, feed_posts=posts, lexicon_entries=entries, tracked_keywords=tracked)
        paths = [os.path.join(tables, f"{name}.parquet") for name in ("feed_posts", "tracked_keywords", "lexicon_entries")]
        return {str(row["day"]): (row["posts"], row["top_tag"]) for row in daily_report_job(spark, *paths, out).collect()}

    out = run_dir(spark, "daily-report")
    assert report("2025-03-03", ["good acme #tea", "ACME"], out) == {"2025-03-03": (2, "#tea")}
    report("2025-03-04", ["acme"], out)
    assert report("2025-03-03", ["acme"], out) == {"2025-03-03": (1, None), "2025-03-04": (1, None)}
    assert report("2025-03-03", ["nobody speaks of it"], out) == {"2025-03-04": (1, None)}
    assert report("2025-03-03", ["nothing at all"], run_dir(spark, "silent-report")) == {}


def test_related_words_are_ranked_by_similarity(spark, sf_small):
    by_keyword: dict[str, list] = {}
    for row in keyword_related_words(spark, sf_small).orderBy("keyword", "rank").collect():
        by_keyword.setdefault(row["keyword"], []).append(row)
    assert by_keyword
    for keyword, rows in by_keyword.items():
        similar = [row["similarity"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert similar == sorted(similar, reverse=True) and -1 <= similar[-1] <= similar[0] <= 1
        assert keyword not in {row["word"] for row in rows}
