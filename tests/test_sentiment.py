"""Lexicon sentiment, stop words, keywords; per-row and join plans agree."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import utc, write_tables
from textpulse.operators import sentiment
from textpulse.plans import sentiment as plans
from textpulse.sources import keywords as kw
from textpulse.sources.lexicon import MissingWordListError, load_lexicon
from textpulse.sources.posts import first_deliveries

STOP = ["the", "is", "not", "best", "so"]
POSITIVE = ["good", "great", "happy", "best"]
NEGATIVE = ["bad", "sad", "slow", "awful", "poor", "broken"]

# Invented short posts with their expected token count, hits and label.
CASES = [
    ("The network is GOOD!", 3, 1, 0, "POSITIVE"),
    ("not good", 1, 1, 0, "POSITIVE"),
    ("slow, bad service :(", 3, 0, 2, "NEGATIVE"),
    ("best phone", 1, 0, 0, "POSITIVE"),
    ("good\nday", 1, 0, 0, "POSITIVE"),
    ("12345", 1, 0, 0, "POSITIVE"),
    ("sad", 1, 0, 1, "NEGATIVE"),
    ("good good good good good good good good bad bad bad bad bad bad bad bad bad", 17, 8, 9, "NEGATIVE"),
]


def lexicon_rows(stop=STOP, positive=POSITIVE, negative=NEGATIVE):
    rows, i = [], 0
    for name, words in (("stop", stop), ("positive", positive), ("negative", negative)):
        for w in words:
            rows.append((i, name, w))
            i += 1
    return rows


def post_rows(texts):
    return [(i, utc("2024-01-01 00:00:00"), utc("2024-01-01 00:00:00"), 1, "en", t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(
        spark,
        feed_posts=post_rows([c[0] for c in CASES]),
        lexicon_entries=lexicon_rows(),
        tracked_keywords=[(1, " Pixora ", utc("2024-01-01 00:00:00"))],
    )


def test_scores_labels_and_shares(spark, tables):
    scores = {r["post_id"]: r for r in plans.lexicon_scores(spark, tables).collect()}
    labels = {r["post_id"]: r["sentiment"] for r in plans.lexicon_sentiment(spark, tables).collect()}
    for i, (_, n, p, q, label) in enumerate(CASES):
        row = scores[i]
        assert (row["n"], row["p"], row["q"]) == (n, p, q)
        assert row["pos_score"] == pytest.approx(float(Fraction(p + 1, n + 4)))
        assert row["neg_score"] == pytest.approx(float(Fraction(q + 1, n + 6)))
        assert labels[i] == label


def test_ties_are_negative(spark):
    folder = write_tables(
        spark,
        feed_posts=post_rows(["nothing here"]),
        lexicon_entries=lexicon_rows(positive=["aa", "bb"], negative=["cc", "dd"]),
    )
    assert plans.lexicon_sentiment(spark, folder).first()["sentiment"] == "NEGATIVE"


def test_stop_removal_keeps_white_space_and_escapes_nothing(spark):
    folder = write_tables(
        spark,
        feed_posts=post_rows(["x the cat", "cow inc co", "THE"]),
        lexicon_entries=lexicon_rows(stop=["the", "co.", "inc."]),
    )
    got = {r["post_id"]: r["filtered_text"] for r in plans.stopword_removal(spark, folder).collect()}
    assert got == {0: "x  cat", 1: "cow inc co", 2: ""}


def test_missing_word_list_is_an_error(spark):
    entries = spark.createDataFrame(lexicon_rows(negative=[]), "entry_id long, list_name string, word string")
    with pytest.raises(MissingWordListError):
        load_lexicon(entries)


def test_join_plan_equals_per_row_plan(spark, sf_small):
    posts = plans.cleaned_posts(spark, sf_small)
    entries = spark.read.parquet(f"{sf_small}/lexicon_entries.parquet")
    small, large = load_lexicon(entries), load_lexicon(entries, literal_limit=0)
    assert small.literals is not None and large.literals is None
    cols = ["post_id", "filtered_text", "n", "p", "q", "pos_score", "neg_score", "sentiment"]
    a = sentiment.score_texts(posts, small, "post_id").select(*cols)
    b = sentiment.score_texts(posts, large, "post_id").select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    tokens = posts.select("post_id", F.posexplode(F.split("clean_text", " ")).alias("pos", "token"))
    x = sentiment.subtract_stop_tokens(tokens, small)
    y = sentiment.subtract_stop_tokens(tokens, large)
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


@pytest.mark.parametrize(
    "text, hits",
    [
        ("Pixora's new phone", ["pixora"]),
        ("#pixora rocks", ["pixora"]),
        ("(PIXORA)", ["pixora"]),
        ("pixoras", []),
        ("_pixora", []),
        ("I like c++ and pix.one!", ["c++", "pix.one"]),
        ("pixXone", []),
        ("c++x", []),
        ("x+c++!", ["c++"]),
        ("xc++", []),
        ("pixoraı", ["pixora"]),
        ("İpixora", ["pixora"]),
        ("pixoraſ", ["pixora"]),
        (None, []),
    ],
)
def test_keyword_matching_is_whole_word_and_case_blind(spark, text, hits):
    keywords = ["pixora", "c++", "pix.one"]
    df = spark.createDataFrame([(1, text)], "post_id long, text string")
    got = df.select(kw.mentioned_keywords(F.col("text"), keywords).alias("k")).first()["k"]
    assert sorted(got) == sorted(hits)


def test_dead_entries(spark):
    folder = write_tables(
        spark, lexicon_entries=lexicon_rows(positive=["good", "Best", "best", "", "co.", "x\ty"])
    )
    dead = {(r["word"], r["reason"]) for r in plans.lexicon_dead_entries(spark, folder).collect()}
    assert dead == {("Best", "not_lower_letters"), ("best", "stop_word"), ("co.", "not_lower_letters")}
