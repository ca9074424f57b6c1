"""Streams land each post once, survive restarts, drop late rows and agree with batch."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import assert_same, duck, utc, write_tables
from textpulse.operators import trends
from textpulse.plans import models as model_plans
from textpulse.plans import streams as stream_plans
from textpulse.session import run_dir
from textpulse.sources import passed_on
from textpulse.sources.lexicon import LIST_NAMES
from textpulse.sources.passed_on import FAN, PassedOnPosts, live_tables
from textpulse.sources.posts import first_deliveries, merge_batch, read_merged, read_posts_table
from textpulse.sources.tables import FEED_POSTS
from textpulse.streaming import jobs, panes
from textpulse.streaming.common import StreamSettings, finish, read_batch_folders, read_posts

T0 = utc("2024-01-01 00:00:00")


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def land(spark, folder, rows):
    """Land one file of invented post rows in the folder."""
    spark.createDataFrame(rows, FEED_POSTS).coalesce(1).write.mode("append").parquet(folder)


def post(pid, minute, text, lang="en", received_delay=0.1):
    return (pid, at(minute), at(minute + received_delay), 7, lang, text)


def test_ingest_restarts_without_loss_or_repeats(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    base = run_dir(spark, "test_ingest")
    settings = StreamSettings(available_now=True, max_files_per_trigger=1)
    first = [post(1, 0, "#one"), post(2, 1, "#two"), post(3, 2, "#three first", received_delay=0.1),
             post(3, 2, "#three resent", received_delay=0.5)]
    land(spark, landing, first)
    land(spark, landing, [post(4, 3, "#four")])
    finish(jobs.ingest_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    land(spark, landing, [post(5, 4, "#five"), post(1, 0, "#one late copy", received_delay=90)])
    finish(jobs.ingest_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    table = {r["post_id"]: r["text"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert table == {1: "#one", 2: "#two", 3: "#three first", 4: "#four", 5: "#five"}


def test_sliding_counts_stream_closes_windows_and_drops_late_rows(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    base = run_dir(spark, "test_sliding")
    settings = StreamSettings(available_now=True, max_files_per_trigger=1)
    early = [post(1, 0.1, "#aaaa #bbbb"), post(2, 3, "#aaaa"), post(3, 5, "#cccc"), post(3, 5, "#cccc")]
    later = [post(4, 21, "#aaaa"), post(5, 23, "#dddd", lang="fr")]
    late = [post(6, 1, "#late"), post(2, 3, "#aaaa", received_delay=60), post(7, 30, "#eeee")]
    land(spark, landing, early)
    land(spark, landing, later)
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    land(spark, landing, late)
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    got = read_batch_folders(spark, f"{base}/out", jobs.WINDOW_COUNTS)

    # The late post 6 is behind the watermark when read (max ts then is minute 23).
    kept = [r for r in early + later + late if r[0] != 6]
    posts = first_deliveries(spark.createDataFrame(kept, FEED_POSTS)).where("user_lang = 'en'")
    expected = trends.sliding_counts(trends.post_tags(posts, ["ts"]))
    cutoff = at(30) - dt.timedelta(minutes=10)
    expected = expected.where(F.col("window_end") <= F.lit(cutoff))
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.groupBy("window_start", "tag").count().where("count > 1").count() == 0


def test_trend_report_stream_matches_batch_on_closed_windows(spark, sf_small):
    got = stream_plans.trend_report_stream(spark, sf_small)
    batch = trends.window_top_merged(
        trends.sliding_counts(
            trends.post_tags(
                first_deliveries(spark.read.schema(FEED_POSTS).parquet(f"{sf_small}/feed_posts.parquet"))
                .where("user_lang = 'en'"),
                ["ts"],
            )
        )
    )
    max_ts = spark.read.parquet(f"{sf_small}/feed_posts.parquet").agg(F.max("ts")).first()[0]
    batch = batch.where(F.col("window_end") <= F.lit(max_ts - dt.timedelta(minutes=10)))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_scoring_equals_batch_scoring(spark, sf_small):
    model_dir = run_dir(spark, "test_model")
    model_plans.naive_bayes_job(spark, f"{sf_small}/labelled_lines.parquet", model_dir)
    base = run_dir(spark, "test_scoring")
    settings = StreamSettings(file_glob="feed_posts.parquet", available_now=True)
    finish(jobs.classifier_stream(spark, sf_small, f"{model_dir}/model", f"{base}/out", f"{base}/cp", settings))
    streamed = read_merged(spark, f"{base}/out", T.StructType.fromDDL("post_id bigint, prediction double"))
    feed = spark.read.schema(FEED_POSTS).parquet(f"{sf_small}/feed_posts.parquet")
    posts = first_deliveries(feed, ["text"]).where(F.col("text").isNotNull())
    batch = model_plans.score_texts(model_plans.load(f"{model_dir}/model"), posts, ["post_id"])
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_preview_prints_the_first_rows_of_each_batch(spark, capfd):
    landing = tempfile.mkdtemp(prefix="landing-")
    land(spark, landing, [post(i, i, f"#post{i}") for i in range(30)])
    base = run_dir(spark, "test_preview")
    settings = StreamSettings(available_now=True)
    finish(jobs.preview_stream(read_posts(spark, landing, settings), f"{base}/cp", settings, out_dir=f"{base}/out"))
    assert spark.read.parquet(f"{base}/out").count() == 10
    assert "#post" in capfd.readouterr().out


def test_posts_merge_skips_batches_already_merged(spark):
    table = run_dir(spark, "test_merge")
    batch = spark.createDataFrame([post(1, 0, "#a"), post(2, 1, "#b")], FEED_POSTS)
    assert merge_batch(spark, batch, 1, table)
    assert not merge_batch(spark, batch, 1, table)
    again = spark.createDataFrame([post(2, 1, "#b changed", received_delay=9), post(3, 2, "#c")], FEED_POSTS)
    assert merge_batch(spark, again, 2, table)
    got = {r["post_id"]: r["text"] for r in read_posts_table(spark, table).collect()}
    assert got == {1: "#a", 2: "#b", 3: "#c"}


def test_posts_exactly_on_the_watermark_count(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    base = run_dir(spark, "test_watermark")
    settings = StreamSettings(available_now=True)
    land(spark, landing, [post(1, 20, "#first")])
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    just_behind = 10 - 1 / 60_000  # one millisecond
    land(spark, landing, [post(2, 10, "#onmark"), post(3, just_behind, "#behind"), post(4, 60, "#last")])
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    counts = spark.read.parquet(f"{base}/out").groupBy("tag").count().collect()
    assert {r["tag"]: r["count"] for r in counts} == {"#first": 60, "#onmark": 60}


def test_batches_merged_out_of_order_add_a_post_once(spark):
    table = run_dir(spark, "test_order")
    batches = {6: [post(1, 0, "#one"), post(2, 1, "#two")], 5: [post(1, 0, "#one"), post(3, 2, "#three")]}
    for number, rows in batches.items():
        assert merge_batch(spark, spark.createDataFrame(rows, FEED_POSTS), number, table)
    assert sorted(r["post_id"] for r in read_posts_table(spark, table).collect()) == [1, 2, 3]


def test_landing_posts_twice_gives_the_same_table(spark, sf_small):
    from textpulse.sources.posts import ingest_posts

    table = run_dir(spark, "test_landing")
    first = ingest_posts(spark, f"{sf_small}/feed_posts.parquet", table).toPandas()
    again = ingest_posts(spark, f"{sf_small}/feed_posts.parquet", table).toPandas()
    assert len(first) and first.sort_values("post_id", ignore_index=True).equals(
        again.sort_values("post_id", ignore_index=True)
    )


def test_batches_open_few_id_tables_however_many_came_before():
    for merges in range(3000):
        tables = live_tables(merges)
        assert len(tables) <= 45
        held = sorted(n for level, number in tables for n in range(number * FAN**level, (number + 1) * FAN**level))
        assert held == list(range(merges))


def test_ids_stay_known_when_their_tables_are_joined(spark, monkeypatch):
    monkeypatch.setattr(passed_on, "FAN", 2)
    table = run_dir(spark, "test_join")
    for number in range(7):
        rows = [post(number, number, f"#new{number}"), post(max(0, number - 3), 0, "#again", received_delay=60)]
        assert merge_batch(spark, spark.createDataFrame(rows, FEED_POSTS), number, table)
    got = {r["post_id"]: r["text"] for r in read_posts_table(spark, table).collect()}
    assert got == {n: "#new" + str(n) for n in range(7)}
    # 7 batches: their ids lie in tables of four, two and one of them, each one file.
    for level, number in ((2, 0), (1, 2), (0, 6)):
        assert len(glob.glob(f"{table}/_seen/level={level}/number={number}/*.parquet")) == 1
    assert len(glob.glob(f"{table}/batch_id=*/*.parquet")) == 7


def test_an_interrupted_merge_is_done_again(spark, monkeypatch):
    table = run_dir(spark, "test_interrupted")
    batch = spark.createDataFrame([post(1, 0, "#a")], FEED_POSTS)
    broken = PassedOnPosts(spark, table)
    monkeypatch.setattr(broken, "spark", None)  # fails once the ids are written
    with pytest.raises(AttributeError):
        broken.merges = 0
        broken.add(batch, 1)
    assert merge_batch(spark, batch, 1, table)
    assert read_posts_table(spark, table).count() == 1


def test_an_empty_feed_gives_empty_posts(spark):
    feed = write_tables(spark, feed_posts=[])
    assert stream_plans.post_ingest(spark, feed).count() == 0
    assert stream_plans.posts_merge(spark, feed).count() == 0


def window_posts():
    """Invented posts in three files: bursts, a silent hour and repeated deliveries, in order of arrival."""
    tags = ["#sunny", "#suny", "#rain", "#snowy", "#wind of #rain"]
    rows = [post(n, n % 40 * 0.35, tags[n % 5], lang="en" if n % 7 else "fr", received_delay=0.2) for n in range(90)]
    rows += [post(n + 90, 80 + n * 0.5, tags[n % 4], received_delay=0.2) for n in range(30)]
    rows += [post(95, 82.5, "#again", received_delay=20), post(200, 102, "no tag"), post(201, 102.1, None)]
    rows.sort(key=lambda row: row[2])
    return [rows[:50], rows[50:100], rows[100:]]


@pytest.mark.parametrize(
    "job, schema, build",
    [
        (jobs.sliding_counts_stream, jobs.WINDOW_COUNTS, lambda counts: counts),
        (jobs.trend_report_stream, jobs.TREND_REPORT, trends.window_top_merged),
        (jobs.phonetic_trend_stream, jobs.PHONETIC_TREND, trends.window_top_codes),
        (jobs.arrival_trend_stream, jobs.TREND_REPORT, trends.window_top_merged),
    ],
)
def test_window_streams_restart_after_every_file(spark, job, schema, build):
    landing, base = tempfile.mkdtemp(prefix="landing-"), run_dir(spark, "test_windows")
    files = window_posts()
    for rows in files:
        land(spark, landing, rows)
        finish(job(spark, landing, f"{base}/out", f"{base}/cp", StreamSettings(available_now=True)))
    got = read_batch_folders(spark, f"{base}/out", schema)

    time, delay = ("received_ts", 0) if job is jobs.arrival_trend_stream else ("ts", 10)
    posts = first_deliveries(spark.createDataFrame(sum(files, []), FEED_POSTS)).where("user_lang = 'en'")
    counts = trends.sliding_counts(trends.post_tags(posts.withColumn("ts", F.col(time)), ["ts"]))
    latest = max(row[2 if delay == 0 else 1] for row in sum(files, []))
    expected = build(counts.where(F.col("window_end") <= F.lit(latest - dt.timedelta(minutes=delay))))
    if delay == 0:
        ends = [row[0] for row in got.select("window_end").distinct().orderBy("window_end").collect()]
        assert {after - before for before, after in zip(ends, ends[1:])} == {dt.timedelta(seconds=10)}
        silent = got.where("rank = 0")
        assert silent.count() > 100 and silent.where("label = '' AND n = 0 AND topics = 0").count() == silent.count()
        got = got.where("rank > 0")
    assert got.count() > 100
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_window_batch_that_runs_again_changes_nothing(spark, monkeypatch):
    landing, base = tempfile.mkdtemp(prefix="landing-"), run_dir(spark, "test_again")
    settings = StreamSettings(available_now=True)
    first, second, third = window_posts()
    land(spark, landing, first + second)
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    land(spark, landing, third)
    whole = panes.progress_path
    monkeypatch.setattr(panes, "progress_path", lambda out, batch: whole(out, batch) if batch == 0 else 1 / 0)
    with pytest.raises(StreamingQueryException):  # stops once its windows are written
        finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    monkeypatch.setattr(panes, "progress_path", whole)
    before = read_batch_folders(spark, f"{base}/out", jobs.WINDOW_COUNTS).toPandas()
    finish(jobs.sliding_counts_stream(spark, landing, f"{base}/out", f"{base}/cp", settings))
    after = read_batch_folders(spark, f"{base}/out", jobs.WINDOW_COUNTS).toPandas()
    order = ["window_start", "tag"]
    assert before.sort_values(order, ignore_index=True).equals(after.sort_values(order, ignore_index=True))


@pytest.fixture(scope="module")
def feed_in_files(spark):
    """Tables whose feed is a folder of three files."""
    words = [(n, name, word) for n, (name, word) in enumerate(zip(LIST_NAMES, ["the", "good", "bad"]))]
    tables = write_tables(spark, feed_posts=[], lexicon_entries=words, tracked_keywords=[(1, "rain", T0)])
    for rows in window_posts():
        land(spark, f"{tables}/feed_posts.parquet", rows)
    return tables


@pytest.mark.parametrize("name", ["arrival_trend_stream", "phonetic_trend_stream", "sliding_tag_counts_stream", "trend_report_stream"])
def test_window_streams_read_a_feed_of_many_files(spark, feed_in_files, name):
    expected = duck(feed_in_files, getattr(stream_plans, f"{name.upper()}_SQL"))
    assert len(expected) > 100
    assert_same(getattr(stream_plans, name)(spark, feed_in_files), expected)


def test_previews_of_a_feed_of_many_files_show_ten_posts(spark, feed_in_files):
    assert stream_plans.stream_preview(spark, feed_in_files).count() == 10


def test_result_previews_of_a_feed_of_many_files_show_ten_posts(spark, feed_in_files):
    assert stream_plans.result_stream_preview(spark, feed_in_files).where("clean_text LIKE '%rain%'").count() == 10
