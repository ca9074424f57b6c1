"""Hashtag trends on a handful of hand-made posts with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, utc, write_tables
from textpulse.operators import trends
from textpulse.plans import attention
from textpulse.plans import trends as plans

# Invented posts, one second apart, covering repeats, case, sound-alikes,
# punctuation, non-ASCII letters, letterless tags, other languages and null language.
POSTS = [
    (1, "2024-01-01 00:00:01", "en", "#love #love #ab"),
    (2, "2024-01-01 00:00:05", "en", "#luv\n#Love"),
    (3, "2024-01-01 00:00:11", "fr", "#love"),
    (4, "2024-01-01 00:00:12", "en", "#café #news, x#no"),
    (5, "2024-01-01 00:00:15", "en", "#2016 #1234"),
    (6, "2024-01-01 00:00:16", None, "#love"),
    (7, "2024-01-01 00:10:01", "en", "#love"),
]


def feed_rows(posts=POSTS, copies=()):
    rows = [(pid, utc(ts), utc(ts), 100 + pid, lang, text) for pid, ts, lang, text in posts]
    for pid, delay_ts, text in copies:
        src = next(p for p in posts if p[0] == pid)
        rows.append((pid, utc(src[1]), utc(delay_ts), 100 + pid, src[2], text))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    # Post 1 is delivered again later with a different text; only the first counts.
    return write_tables(spark, feed_posts=feed_rows(copies=[(1, "2024-01-01 01:00:00", "#zzzz")]))


def window_rows(df, end):
    return [r.asDict() for r in df.where(F.col("window_end") == utc(end)).orderBy("rank").collect()]


def test_tag_counts_are_exact_and_repeats_count(spark, tables):
    counts = {r["tag"]: r["n"] for r in plans.tag_counts(spark, tables).collect()}
    assert counts == {"#love": 3, "#luv": 1, "#Love": 1, "#caf": 1, "#news,": 1, "#2016": 1, "#1234": 1}


def test_sliding_windows_rank_and_count_topics(spark, tables):
    top = plans.window_top_tags(spark, tables)
    first = window_rows(top, "2024-01-01 00:00:20")
    assert [(r["rank"], r["tag"], r["n"]) for r in first] == [
        (1, "#love", 2), (2, "#1234", 1), (3, "#2016", 1), (4, "#Love", 1),
        (5, "#caf", 1), (6, "#luv", 1), (7, "#news,", 1),
    ]
    late = window_rows(top, "2024-01-01 00:10:10")
    assert [r["tag"] for r in late] == ["#1234", "#2016", "#caf", "#love", "#news,"]
    totals = {r["window_end"]: r["topics"] for r in plans.topic_totals(spark, tables).collect()}
    assert totals[utc("2024-01-01 00:00:20").replace(tzinfo=None)] == 7
    assert totals[utc("2024-01-01 00:10:10").replace(tzinfo=None)] == 5


def test_each_occurrence_lands_in_sixty_windows(spark, tables):
    sliding = plans.sliding_tag_counts(spark, tables)
    per_tag = {r["tag"]: r["s"] for r in sliding.groupBy("tag").agg(F.sum("n").alias("s")).collect()}
    counts = {r["tag"]: r["n"] for r in plans.tag_counts(spark, tables).collect()}
    assert per_tag == {t: 60 * n for t, n in counts.items()}


def test_merge_after_top_k_groups_sound_alikes(spark, tables):
    merged = plans.window_top_tags_merged(spark, tables)
    first = window_rows(merged, "2024-01-01 00:00:20")
    assert [(r["rank"], r["label"], r["n"], r["topics"]) for r in first] == [
        (1, "#luv/#Love/#love", 4, 7), (2, "#2016/#1234", 2, 7), (3, "#caf", 1, 7), (4, "#news,", 1, 7),
    ]


def test_merge_of_a_shorter_top_list(spark, tables):
    sliding = plans.sliding_tag_counts(spark, tables)
    merged = trends.merge_sound_alikes(
        trends.window_top_tags(sliding, k=3), ["window_start", "window_end"]
    )
    first = window_rows(merged, "2024-01-01 00:00:20")
    assert [(r["label"], r["n"]) for r in first] == [("#2016/#1234", 2), ("#love", 2)]
    codes = trends.group_by_code(sliding, ["window_start", "window_end"])
    row = codes.where((F.col("window_end") == utc("2024-01-01 00:00:20")) & (F.col("code") == "L100")).first()
    assert (row["n"], row["n_spellings"], row["label"]) == (4, 3, "#love")


def test_report_lines(spark, tables):
    lines = plans.trend_report_lines(spark, tables)
    first = lines.where(F.col("window_end") == utc("2024-01-01 00:00:20")).orderBy("line_no").collect()
    assert [r["line"] for r in first] == [
        "Popular topics out of 7 total topics received:",
        "#luv/#Love/#love (4 tweets)",
        "#2016/#1234 (2 tweets)",
        "#caf (1 tweets)",
        "#news, (1 tweets)",
    ]


def test_count_export_round_trip_keeps_tabs_in_tags(spark):
    # Invented tag holding a tab, which the export must not split on.
    folder = write_tables(spark, feed_posts=feed_rows([(1, "2024-01-01 00:00:01", "en", "#a\tb #a\tb #xyz")]))
    back = {(r["tag"], r["n"]) for r in plans.count_export(spark, folder).collect()}
    assert back == {("#a\tb", 2), ("#xyz", 1)}


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = {tuple(r) for r in plans.window_top_tags_merged(spark, sf_small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = {tuple(r) for r in plans.window_top_tags_merged(spark, sf_small).collect()}
    assert a == b


def test_merged_groups_never_exceed_their_code_counts(spark, sf_small):
    merged = plans.top_tags_merged(spark, sf_small).collect()
    codes = {r["code"]: r["n"] for r in plans.phonetic_counts(spark, sf_small).collect()}
    top = plans.top_tags(spark, sf_small).collect()
    assert sum(r["n"] for r in merged) == sum(r["n"] for r in top)
    for row in merged:
        first_tag = row["label"].split("/")[0]
        code = spark.range(1).select(trends.soundex_code(F.lit(first_tag))).first()[0]
        assert row["n"] <= codes[code]


def test_tag_pairs_count_each_post_once(spark):
    folder = write_tables(
        spark,
        feed_posts=feed_rows(
            [
                (1, "2024-01-01 00:00:01", "en", "#aaaa #bbbb #aaaa #cccc"),
                (2, "2024-01-01 00:00:02", "en", "#bbbb #aaaa"),
                (3, "2024-01-01 00:00:03", "en", "#solo"),
            ]
        ),
    )
    pairs = {(r["tag_a"], r["tag_b"]): r["posts"] for r in plans.tag_cooccurrence(spark, folder).collect()}
    assert pairs == {("#aaaa", "#bbbb"): 2, ("#aaaa", "#cccc"): 1, ("#bbbb", "#cccc"): 1}


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_sketch_estimates_stay_within_their_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {r["tag"]: r["n"] for r in plans.tag_counts(spark, tables).collect()}
    total = sum(exact.values())
    estimates = [(r["tag"], r["n_est"]) for r in plans.approx_tag_counts(spark, tables).collect()]
    assert len({t for t, _ in estimates}) == len(estimates)
    listed = dict(estimates)
    assert all(t in listed for t, n in exact.items() if n >= total / 1000)
    assert all(abs(n_est - exact[t]) <= total / 10000 for t, n_est in listed.items())

    def within(pairs):
        rel = [abs(est - true) / true for true, est in pairs]
        assert all(est == true for true, est in pairs if true <= 20)
        assert max(rel) <= 0.15 and sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)

    topics = {r["window_start"]: r["topics"] for r in plans.topic_totals(spark, tables).collect()}
    approx = {r["window_start"]: r["topics_est"] for r in plans.approx_topic_totals(spark, tables).collect()}
    assert approx.keys() == topics.keys()
    within([(topics[k], approx[k]) for k in topics])
    authors = {r["tag"]: r["authors"] for r in plans.tag_authors(spark, tables).collect()}
    approx_authors = {r["tag"]: r["authors_est"] for r in plans.approx_tag_authors(spark, tables).collect()}
    assert approx_authors.keys() == authors.keys()
    within([(authors[k], approx_authors[k]) for k in authors])


@pytest.mark.parametrize("first", [0, 7])
def test_bursts_start_once_wherever_they_begin(spark, first):
    # Invented posts: tags that are busy when the first whole history ends, across later multiples
    # of three hours, with short breaks, and all the time.
    times = {
        "#early": range(10_500, 11_400, 30), "#across": range(21_300, 22_000, 25), "#late": range(32_390, 32_420, 5),
        "#broken": [*range(15_000, 15_100, 10), *range(15_800, 15_900, 10), *range(30_000, 30_050, 7)],
        "#steady": range(first, 40_000, 100),
    }
    start = utc("2024-01-01 00:00:00")
    at = [(tag, start + dt.timedelta(seconds=second)) for tag, seconds in times.items() for second in seconds]
    tables = write_tables(spark, feed_posts=[(n, ts, ts, 1, "en", tag) for n, (tag, ts) in enumerate(at)])
    expected = duck(tables, attention.TAG_BURSTS_SQL)
    assert set(expected["tag"]) >= {"#early", "#across", "#late", "#broken"}
    assert_same(attention.tag_bursts(spark, tables), expected)
