"""Named queries that run the landing and streaming jobs over a folder of tables.

The streams read ``feed_posts`` where it lies, one file or a folder of files,
process everything that has landed (``availableNow``) and stop; the result is the
output table read back. Outputs and checkpoints go to a fresh folder under
the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textpulse.plans import models as model_plans
from textpulse.plans.oracle_sql import POSTS, SLIDING, WINDOW_TOP, coded_labels_sql
from textpulse.plans.sentiment import CLEANED, KEYWORDS, LEXICON, scored_sql
from textpulse.session import run_dir
from textpulse.sources import posts as post_tables
from textpulse.sources.posts import read_merged
from textpulse.sources.tables import FEED_POSTS, table_path
from textpulse.streaming import jobs
from textpulse.streaming.common import StreamSettings, finish, read_batch_folders, read_posts

BACKFILL = StreamSettings(available_now=True)
POST_COLUMNS = "post_id, ts, received_ts, user_id, user_lang, text"
ARRIVED_TOP = WINDOW_TOP.replace("SELECT * FROM feed_posts", "SELECT * REPLACE (received_ts AS ts) FROM feed_posts", 1)
CLOSED = "window_end <= (SELECT make_timestamp(epoch_us(max(ts)) - 600000000) FROM feed_posts)"


def landed_feed(tables_dir: str) -> str:
    """The feed as a stream source, be it one file or a folder of files.

    A plain path has to be a folder. A pattern may match either; only the feed matches this one.
    """
    path = table_path(tables_dir, "feed_posts")
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


POST_INGEST_SQL = f"""WITH {POSTS},
deliveries AS (SELECT post_id, count(*) AS deliveries FROM feed_posts GROUP BY post_id)
SELECT post_id, ts AT TIME ZONE 'UTC' AS ts, received_ts AT TIME ZONE 'UTC' AS received_ts,
       user_id, user_lang, text, deliveries
FROM posts JOIN deliveries USING (post_id)"""


def post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed as a clean posts table partitioned by day; returns the table."""
    out, _ = _run(spark, "post_ingest")
    table = post_tables.ingest_posts(spark, table_path(tables_dir, "feed_posts"), out)
    return table.select(*POST_COLUMNS.split(", "), "deliveries")


POSTS_MERGE_SQL = f"""WITH {POSTS}
SELECT post_id, ts AT TIME ZONE 'UTC' AS ts, received_ts AT TIME ZONE 'UTC' AS received_ts,
       user_id, user_lang, text FROM posts"""


def posts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert hourly landing batches into the posts table by post id, in order."""
    out, _ = _run(spark, "posts_merge")
    return post_tables.merge_hourly_batches(spark, table_path(tables_dir, "feed_posts"), out)


POST_INGEST_STREAM_SQL = POSTS_MERGE_SQL


def post_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed into the posts table, each post once."""
    out, checkpoint = _run(spark, "post_ingest_stream")
    finish(jobs.ingest_stream(spark, landed_feed(tables_dir), out, checkpoint, BACKFILL))
    return read_merged(spark, out, FEED_POSTS)


SLIDING_TAG_COUNTS_STREAM_SQL = f"""WITH {SLIDING}
SELECT window_start, window_end, tag, n FROM sliding WHERE {CLOSED}"""


def sliding_tag_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 10-minute tag counts maintained over the post stream, closed windows only."""
    out, checkpoint = _run(spark, "sliding_tag_counts_stream")
    finish(jobs.sliding_counts_stream(spark, landed_feed(tables_dir), out, checkpoint, BACKFILL))
    return read_batch_folders(spark, out, jobs.WINDOW_COUNTS)


TREND_REPORT_STREAM_SQL = f"WITH {WINDOW_TOP} SELECT * FROM wranked WHERE {CLOSED}"


def trend_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed window's top ten hashtags, sound-alikes merged, from the stream."""
    out, checkpoint = _run(spark, "trend_report_stream")
    finish(jobs.trend_report_stream(spark, landed_feed(tables_dir), out, checkpoint, BACKFILL))
    return read_batch_folders(spark, out, jobs.TREND_REPORT)


ARRIVAL_TREND_STREAM_SQL = f"""WITH {ARRIVED_TOP},
reports AS (
    SELECT make_timestamp(e * 10000000) AS window_end FROM (
        SELECT unnest(range(epoch_us(min(received_ts)) // 10000000 + 1, epoch_us(max(received_ts)) // 10000000 + 1)) AS e
        FROM feed_posts))
SELECT window_end - INTERVAL 10 MINUTE AS window_start, window_end, coalesce(topics, 0) AS topics,
       coalesce(rank, 0) AS rank, coalesce(label, '') AS label, coalesce(n, 0) AS n
FROM reports LEFT JOIN wranked USING (window_end)"""


def arrival_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ten hashtags of the last 10 minutes' arrivals every 10 seconds, silence included."""
    out, checkpoint = _run(spark, "arrival_trend_stream")
    finish(jobs.arrival_trend_stream(spark, landed_feed(tables_dir), out, checkpoint, BACKFILL))
    return read_batch_folders(spark, out, jobs.TREND_REPORT)


PHONETIC_TREND_STREAM_SQL = f"""WITH {SLIDING},
{coded_labels_sql("SELECT * FROM sliding", ["window_start", "window_end"])}
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, code) AS INTEGER) AS rank,
       code, n, n_spellings, label
FROM labelled WHERE {CLOSED} QUALIFY rank <= 10"""


def phonetic_trend_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed window's ten largest sound-alike groups, from the stream."""
    out, checkpoint = _run(spark, "phonetic_trend_stream")
    finish(jobs.phonetic_trend_stream(spark, landed_feed(tables_dir), out, checkpoint, BACKFILL))
    return read_batch_folders(spark, out, jobs.PHONETIC_TREND)


KEYWORD_POSTS_STREAM_SQL = f"WITH {POSTS}, {KEYWORDS} SELECT DISTINCT post_id, text FROM mentions"


def keyword_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of arriving posts that mention a tracked keyword."""
    out, checkpoint = _run(spark, "keyword_posts_stream")
    keywords = table_path(tables_dir, "tracked_keywords")
    finish(jobs.keyword_posts_stream(spark, landed_feed(tables_dir), keywords, out, checkpoint, BACKFILL))
    return read_merged(spark, out, T.StructType.fromDDL("post_id bigint, text string"))


SENTIMENT_STREAM_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}, {KEYWORDS}
SELECT post_id, clean_text, n, p, q, pos_score, neg_score, sentiment FROM scores
WHERE post_id IN (SELECT post_id FROM mentions)"""


def sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon labels of arriving keyword-mentioning posts."""
    out, checkpoint = _run(spark, "sentiment_stream")
    finish(
        jobs.sentiment_stream(
            spark,
            landed_feed(tables_dir),
            table_path(tables_dir, "tracked_keywords"),
            table_path(tables_dir, "lexicon_entries"),
            out,
            checkpoint,
            BACKFILL,
        )
    )
    schema = (
        "post_id bigint, clean_text string, n bigint, p bigint, q bigint, "
        "pos_score double, neg_score double, sentiment string"
    )
    return read_merged(spark, out, T.StructType.fromDDL(schema))


def nb_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving posts classified by the saved TF-IDF Naive Bayes model, loaded once."""
    return _classified_posts(spark, tables_dir, model_plans.TFIDF)


def ngram_post_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving posts classified by the saved n-gram Naive Bayes model, straight from their raw text."""
    return _classified_posts(spark, tables_dir, model_plans.NGRAM_TFIDF)


def _classified_posts(
    spark: SparkSession, tables_dir: str, settings: model_plans.NaiveBayesSettings
) -> DataFrame:
    model_run = run_dir(spark, "naive_bayes")
    model_plans.naive_bayes_job(spark, table_path(tables_dir, "labelled_lines"), model_run, settings)
    out, checkpoint = _run(spark, "classified_posts")
    finish(jobs.classifier_stream(spark, landed_feed(tables_dir), f"{model_run}/model", out, checkpoint, BACKFILL))
    return read_merged(spark, out, T.StructType.fromDDL("post_id bigint, prediction double"))


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first 10 rows of every micro-batch; returns the printed rows."""
    out, checkpoint = _run(spark, "stream_preview")
    finish(jobs.preview_stream(read_posts(spark, landed_feed(tables_dir), BACKFILL), checkpoint, BACKFILL, out_dir=out))
    return spark.read.schema(FEED_POSTS).parquet(out)


def result_stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first 10 labelled keyword posts of every micro-batch; returns the printed rows."""
    out, checkpoint = _run(spark, "result_stream_preview")
    score = jobs.keyword_sentiment(
        spark, table_path(tables_dir, "tracked_keywords"), table_path(tables_dir, "lexicon_entries")
    )
    posts = read_posts(spark, landed_feed(tables_dir), BACKFILL)
    finish(
        jobs.preview_stream(
            posts, checkpoint, BACKFILL, out_dir=out, build=lambda batch: score(post_tables.first_deliveries(batch))
        )
    )
    return spark.read.parquet(out).drop("batch_id")
