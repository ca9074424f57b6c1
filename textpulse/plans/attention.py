"""What drives attention: starting bursts, late posts, busy authors and reposts.

Every query takes ``(spark, tables_dir)``; ``<NAME>_SQL`` constants restate the exact
results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import WHITESPACE_CLASS, trim_whitespace
from textpulse.operators import bursts, trends
from textpulse.operators.delays import hourly_delays
from textpulse.plans.oracle_sql import EN_TAGS, POSTS, SLIDING
from textpulse.plans.trends import english_tags
from textpulse.session import run_dir
from textpulse.sources.posts import english, first_deliveries, utc_hour
from textpulse.sources.tables import FEED_POSTS, read_table, table_path

REPOST_PREFIX = rf"^(?:RT @[A-Za-z0-9_]+:[{WHITESPACE_CLASS}]*)+"

TAG_BURSTS_SQL = f"""WITH {SLIDING},
hot AS (
  SELECT s.tag, s.window_start, s.window_end, s.n, count(t.ts) AS past
  FROM (SELECT * FROM sliding WHERE n >= 5) s LEFT JOIN tags t
    ON t.tag = s.tag AND epoch_us(t.ts) < epoch_us(s.window_start)
   AND epoch_us(t.ts) >= epoch_us(s.window_start) - 10800000000
  WHERE epoch_us(s.window_start) >= (SELECT epoch_us(min(ts)) FROM feed_posts) + 10800000000
  GROUP BY ALL HAVING s.n * 18 > 3 * count(t.ts)
)
SELECT tag, window_start, window_end, n, past / 18 AS baseline FROM hot h
WHERE NOT EXISTS (
  SELECT 1 FROM hot p WHERE p.tag = h.tag AND epoch_us(p.window_start) = epoch_us(h.window_start) - 10000000
)"""


def tag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags at the start of each burst: far more use than their average of three hours."""
    first_ts = read_table(spark, tables_dir, "feed_posts").agg(F.min("ts").alias("ts"))
    return bursts.burst_starts(english_tags(spark, tables_dir, "ts"), first_ts)


LATE_TREND_CORRECTIONS_SQL = f"""WITH {EN_TAGS},
spread AS (
  SELECT t.tag, p.received_ts, epoch_us(t.ts) // 10000000 - unnest(generate_series(0, 59)) AS w
  FROM tags t JOIN posts p USING (post_id)
)
SELECT make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 60) * 10000000) AS window_end, tag,
       count(*) FILTER (WHERE epoch_us(received_ts) <= (w + 120) * 10000000) AS published_n, count(*) AS n
FROM spread GROUP BY w, tag HAVING published_n <> n"""


def late_corrections_job(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Write the window counts that late posts corrected; an earlier run's table is replaced."""
    feed = spark.read.schema(FEED_POSTS).parquet(feed_path)
    posts = english(first_deliveries(feed, ["user_lang", "text", "ts", "received_ts"]))
    corrections = bursts.late_corrections(trends.post_tags(posts, ["ts", "received_ts"]))
    corrections.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def late_trend_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding-window hashtag counts that changed after the window was published."""
    return late_corrections_job(
        spark, table_path(tables_dir, "feed_posts"), run_dir(spark, "late_trend_corrections")
    )


ARRIVAL_DELAY_REPORT_SQL = f"""WITH {POSTS},
delays AS (
  SELECT epoch_us(ts) // 3600000000 AS h, (epoch_us(received_ts) - epoch_us(ts)) / 1000000 AS delay FROM posts
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY delay) AS place, count(*) OVER (PARTITION BY h) AS total FROM delays
)
SELECT make_timestamp(h * 3600000000) AS hour, count(*) AS posts,
       min(delay) FILTER (WHERE place * 100 >= total * 50) AS delay_50,
       min(delay) FILTER (WHERE place * 100 >= total * 95) AS delay_95,
       min(delay) FILTER (WHERE place * 100 >= total * 99) AS delay_99,
       max(delay) AS delay_max, count(*) FILTER (WHERE delay > 600) AS late_posts
FROM placed GROUP BY h"""


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late posts arrive in each hour, to choose how long trend windows stay open."""
    return hourly_delays(first_deliveries(read_table(spark, tables_dir, "feed_posts"), ["ts", "received_ts"]))


AUTHOR_HOURLY_SHARE_SQL = f"""WITH {EN_TAGS},
by_author AS (
  SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour, user_id, count(*) AS n
  FROM tags GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC) AS place FROM by_author)
SELECT hour, sum(n) AS n, count(*) AS authors, sum(n) FILTER (WHERE place <= 10) AS top_n,
       sum(n) FILTER (WHERE place <= 10) / sum(n) AS top_share
FROM ranked GROUP BY hour"""


def author_hourly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the share of hashtag use that comes from the ten busiest authors."""
    tags = english_tags(spark, tables_dir, "ts", "user_id")
    by_author = trends.tag_counts(tags.withColumn("hour", utc_hour(F.col("ts"))), ["hour", "user_id"])
    totals = by_author.groupBy("hour").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("authors"))
    busiest = trends.top_k_per_group(by_author, ["hour"], "user_id").groupBy("hour").agg(F.sum("n").alias("top_n"))
    return totals.join(busiest, "hour").withColumn("top_share", F.col("top_n") / F.col("n"))


def original_text(text: Column) -> Column:
    """The trimmed text without the repost prefixes (``RT @handle:``) at its start."""
    return F.regexp_replace(trim_whitespace(text), REPOST_PREFIX, "")


def is_repost(text: Column) -> Column:
    """Whether a text repeats another: it starts with a repost prefix and goes on after it."""
    return trim_whitespace(text).rlike(REPOST_PREFIX) & (original_text(text) != "")


_TRIMMED = "regexp_replace(text, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
REPOST_CHAINS_SQL = f"""WITH {POSTS},
trimmed AS (SELECT {_TRIMMED} AS text FROM posts WHERE text IS NOT NULL),
originals AS (
  SELECT regexp_replace(text, '^(RT @[A-Za-z0-9_]+:[ \\t\\n\\x0B\\f\\r]*)+', '') AS original_text,
         regexp_matches(text, '^RT @[A-Za-z0-9_]+:') AS repost
  FROM trimmed
)
SELECT original_text, count(*) FILTER (WHERE repost) AS reposts, count(*) FILTER (WHERE NOT repost) AS own_posts
FROM originals WHERE original_text <> '' GROUP BY original_text HAVING reposts > 0"""


def repost_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reposted text, the posts that repeat it and those that carry it themselves."""
    posts = first_deliveries(read_table(spark, tables_dir, "feed_posts"), ["text"]).where("text IS NOT NULL")
    texts = posts.select(original_text(F.col("text")).alias("original_text"), is_repost(F.col("text")).alias("repost"))
    counts = texts.where("original_text != ''").groupBy("original_text").agg(
        F.count_if("repost").alias("reposts"), F.count_if(~F.col("repost")).alias("own_posts")
    )
    return counts.where("reposts > 0")
