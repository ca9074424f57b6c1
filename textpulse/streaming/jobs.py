"""Continuous jobs over landed post files.

Each function starts one Structured Streaming query and returns it. Inputs and
outputs are folders; settings choose the trigger (every 10 seconds by default)
and micro-batch size. All jobs restart from their checkpoint without losing or
repeating rows.

* ``ingest_stream`` lands each post once into the posts table.
* ``sliding_counts_stream`` appends each closed 10-minute window's tag counts.
* ``trend_report_stream`` and ``phonetic_trend_stream`` rank every closed window.
  ``arrival_trend_stream`` does so by the time of arrival, silent windows included.
* ``ingest_stream``, ``keyword_posts_stream``, ``sentiment_stream`` and
  ``classifier_stream`` merge every micro-batch exactly once (earliest copy per
  post, posts seen in earlier batches left out), then apply a per-row filter,
  lexicon scoring or a fitted pipeline to the new posts.
* ``preview_stream`` prints the first rows of every micro-batch, of posts or of results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.text import letters_clean
from textpulse.operators import sentiment, trends
from textpulse.sources.keywords import mention_pattern, normalised_keywords
from textpulse.sources.lexicon import load_lexicon
from textpulse.sources.tables import LEXICON_ENTRIES, TRACKED_KEYWORDS
from textpulse.streaming.common import (
    StreamSettings,
    once_per_post_sink,
    read_posts,
    with_trigger,
)
from textpulse.streaming.panes import window_stream

WINDOW_COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
TREND_REPORT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("topics", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
PHONETIC_TREND = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_spellings", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)


def ingest_stream(
    spark: SparkSession, input_dir: str, table_dir: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each post once, as its first-landed row, to the posts table."""
    return once_per_post_sink(read_posts(spark, input_dir, settings), None, table_dir, checkpoint, settings)


def sliding_counts_stream(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Append the tag counts of every closed window to a table."""
    return window_stream(read_posts(spark, input_dir, settings), lambda counts: counts, out_dir, checkpoint, settings)


def trend_report_stream(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Per closed window: top ten tags merged by sound, with the topic total."""
    return window_stream(read_posts(spark, input_dir, settings), trends.window_top_merged, out_dir, checkpoint, settings)


def phonetic_trend_stream(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Per closed window: the ten largest sound-alike groups over all spellings."""
    return window_stream(read_posts(spark, input_dir, settings), trends.window_top_codes, out_dir, checkpoint, settings)


def arrival_trend_stream(
    spark: SparkSession, input_dir: str, out_dir: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """The trend report of the posts that arrived in the last 10 minutes, every 10 seconds.

    A window without hashtags is one row with rank 0, so that silence can be told from a
    report that is missing. Posts have to be read in the order of their arrival.
    """

    def with_silence(report: DataFrame, windows: DataFrame) -> DataFrame:
        joined = windows.join(report, ["window_start", "window_end"], "left")
        return joined.fillna({"topics": 0, "rank": 0, "label": "", "n": 0})

    posts = read_posts(spark, input_dir, settings)
    by_arrival = replace(settings, by_arrival=True)
    return window_stream(posts, trends.window_top_merged, out_dir, checkpoint, by_arrival, with_silence)


class TrackedKeywords:
    """Normalised keywords, loaded once when a stream starts."""

    def __init__(self, spark: SparkSession, keywords_path: str) -> None:
        table = normalised_keywords(spark.read.schema(TRACKED_KEYWORDS).parquet(keywords_path))
        self.words = sorted(row["keyword"] for row in table.collect())

    def mentioning(self, posts: DataFrame) -> DataFrame:
        """The rows of ``posts`` whose text mentions at least one keyword."""
        if not self.words:
            return posts.where(F.lit(False))
        return posts.where(F.col("text").rlike(mention_pattern(self.words)))


def keyword_posts_stream(
    spark: SparkSession,
    input_dir: str,
    keywords_path: str,
    out_dir: str,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Pass on ``post_id, text`` of every new post that mentions a tracked keyword."""
    keywords = TrackedKeywords(spark, keywords_path)

    def build(firsts: DataFrame) -> DataFrame:
        return keywords.mentioning(firsts).select("post_id", "text")

    return once_per_post_sink(read_posts(spark, input_dir, settings), build, out_dir, checkpoint, settings)


def keyword_sentiment(spark: SparkSession, keywords_path: str, lexicon_path: str) -> Callable[[DataFrame], DataFrame]:
    """A function that scores those posts of a table that mention a tracked keyword."""
    lex = load_lexicon(spark.read.schema(LEXICON_ENTRIES).parquet(lexicon_path))
    keywords = TrackedKeywords(spark, keywords_path)

    def build(firsts: DataFrame) -> DataFrame:
        matching = keywords.mentioning(firsts)
        cleaned = matching.select("post_id", letters_clean(F.col("text")).alias("clean_text"))
        return sentiment.score_texts(cleaned, lex, "post_id").select(
            "post_id", "clean_text", "n", "p", "q", "pos_score", "neg_score", "sentiment"
        )

    return build


def sentiment_stream(
    spark: SparkSession,
    input_dir: str,
    keywords_path: str,
    lexicon_path: str,
    out_dir: str,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Label every new keyword-mentioning post POSITIVE or NEGATIVE.

    The three word lists are loaded and validated once, before the stream starts;
    a missing or empty list stops the job with an error.
    """
    build = keyword_sentiment(spark, keywords_path, lexicon_path)
    return once_per_post_sink(read_posts(spark, input_dir, settings), build, out_dir, checkpoint, settings)


def classifier_stream(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    out_dir: str,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Classify every new post with text using a saved pipeline, loaded once."""
    model = PipelineModel.load(model_dir)

    def build(firsts: DataFrame) -> DataFrame:
        scored = model.transform(firsts.where(F.col("text").isNotNull()))
        return scored.select("post_id", F.col("predicted_label").alias("prediction"))

    return once_per_post_sink(read_posts(spark, input_dir, settings), build, out_dir, checkpoint, settings)


def preview_stream(
    stream: DataFrame,
    checkpoint: str,
    settings: StreamSettings,
    rows: int = 10,
    out_dir: str | None = None,
    build: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch of any stream.

    ``build`` turns a micro-batch into the result to print, such as ranked groups of closed
    windows or labelled posts. With ``out_dir`` the printed rows are also kept, one folder
    per batch.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        head = (batch if build is None else build(batch)).limit(rows)
        if out_dir is not None:
            kept = f"{out_dir}/batch_id={batch_id}"
            head.write.mode("overwrite").parquet(kept)
            head = batch.sparkSession.read.schema(head.schema).parquet(kept)
        head.show(rows, truncate=False)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(show)
    return with_trigger(writer, settings).start()
