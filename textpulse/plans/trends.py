"""Named hashtag-trend queries over a folder of tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. They read
``feed_posts``, keep each post's earliest delivery, and follow the English-author
hashtag pipeline: clean to ASCII, split at single spaces, keep tokens that start
with '#' and are longer than 3 characters, then count, rank, window and merge
sound-alike spellings. ``<NAME>_SQL`` constants restate the exact results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.phonetic import soundex_code
from textpulse.functions.text import ascii_clean
from textpulse.operators import sketches, tags, trends
from textpulse.plans.oracle_sql import (
    ASCII_CLEAN,
    EN_TAGS,
    POSTS,
    SLIDING,
    TOP_TAGS,
    WINDOW_TOP,
    coded_labels_sql,
    soundex_sql,
    space_split_sql,
)
from textpulse.session import run_dir
from textpulse.sources.posts import english, first_deliveries
from textpulse.sources.tables import read_table


def english_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """De-duplicated posts of English-language authors with the given columns."""
    feed = read_table(spark, tables_dir, "feed_posts")
    return english(first_deliveries(feed, ["user_lang", *columns]))


def english_tags(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    """Hashtag occurrences of English posts: ``post_id, *keep, pos, tag``.

    Hashtags are taken out of every delivery, so that no text has to be shuffled to find the
    first one of each post.
    """
    tags = F.when(F.col("user_lang") == "en", trends.placed_tags(F.col("text")))
    feed = read_table(spark, tables_dir, "feed_posts").withColumn("tags", tags)
    return first_deliveries(feed, ["tags", *keep]).select("post_id", *keep, F.inline("tags"))


def english_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.tag_counts(english_tags(spark, tables_dir))


def english_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.sliding_counts(english_tags(spark, tables_dir, "ts"))


LANGUAGE_FILTER_SQL = f"WITH {POSTS} SELECT post_id, text FROM posts WHERE user_lang = 'en'"


def language_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts reduced to id and text."""
    return english_posts(spark, tables_dir, "text").select("post_id", "text")


ASCII_CLEAN_SQL = f"WITH {EN_TAGS} SELECT post_id, clean_text FROM en"


def ascii_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English post texts without non-ASCII characters and line feeds."""
    posts = english_posts(spark, tables_dir, "text")
    return posts.select("post_id", ascii_clean(F.col("text")).alias("clean_text"))


POST_TOKENS_SQL = f"WITH {EN_TAGS} SELECT post_id, CAST(pos AS INTEGER) AS pos, token FROM tokens"


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per single-space token of each cleaned English post."""
    return trends.post_tokens(english_posts(spark, tables_dir, "text"))


HASHTAGS_SQL = f"WITH {EN_TAGS} SELECT post_id, CAST(pos AS INTEGER) AS pos, tag FROM tags"


def hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence of English posts."""
    return english_tags(spark, tables_dir)


TAG_COUNTS_SQL = f"WITH {EN_TAGS} SELECT tag, count(*) AS n FROM tags GROUP BY tag"


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each hashtag in English posts."""
    return english_tag_counts(spark, tables_dir)


TOP_TAGS_SQL = f"WITH {TOP_TAGS} SELECT rank, tag, n FROM top_tags"


def top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags over the whole table."""
    return trends.top_k(english_tag_counts(spark, tables_dir))


PHONETIC_KEYS_SQL = (
    f"WITH {EN_TAGS} SELECT tag, {soundex_sql('tag')} AS code FROM (SELECT DISTINCT tag FROM tags)"
)


def phonetic_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Soundex code of each distinct hashtag of English posts."""
    counts = english_tag_counts(spark, tables_dir)
    return counts.select("tag", soundex_code(F.col("tag")).alias("code"))


TOP_TAGS_MERGED_SQL = f"""WITH {TOP_TAGS},
merged AS (
  SELECT {soundex_sql('tag')} AS code, sum(n) AS n, string_agg(tag, '/' ORDER BY rank DESC) AS label
  FROM top_tags GROUP BY code
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank, label, n FROM merged"""


def top_tags_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags, then sound-alike spellings among them merged."""
    return trends.merge_sound_alikes(top_tags(spark, tables_dir))


TOPIC_TOTALS_SQL = f"""WITH {SLIDING}
SELECT window_start, window_end, count(*) AS topics, sum(n) AS occurrences
FROM sliding GROUP BY ALL"""


def topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hashtags and occurrences in each sliding 10-minute window."""
    return trends.window_totals(english_sliding_counts(spark, tables_dir))


PHONETIC_COUNTS_SQL = f"""WITH {EN_TAGS},
{coded_labels_sql("SELECT tag, count(*) AS n FROM tags GROUP BY tag", [])}
SELECT code, n, n_spellings, label FROM labelled"""


def phonetic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag use grouped by Soundex code over the whole table, all spellings included."""
    return trends.group_by_code(english_tag_counts(spark, tables_dir)).select(
        "code", "n", "n_spellings", "label"
    )


SLIDING_TAG_COUNTS_SQL = f"WITH {SLIDING} SELECT window_start, window_end, tag, n FROM sliding"


def sliding_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts in every 10-minute window advancing by 10 seconds."""
    return english_sliding_counts(spark, tables_dir)


SLIDING_PHONETIC_COUNTS_SQL = f"""WITH {SLIDING},
{coded_labels_sql("SELECT * FROM sliding", ["window_start", "window_end"])}
SELECT window_start, window_end, code, n, n_spellings, label FROM labelled"""


def sliding_phonetic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag use by Soundex code in every sliding 10-minute window."""
    sliding = english_sliding_counts(spark, tables_dir)
    return trends.group_by_code(sliding, ["window_start", "window_end"]).select(
        "window_start", "window_end", "code", "n", "n_spellings", "label"
    )


WINDOW_TOP_TAGS_SQL = f"WITH {WINDOW_TOP} SELECT window_start, window_end, rank, tag, n FROM wtop"


def window_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags in every sliding window."""
    return trends.window_top_tags(english_sliding_counts(spark, tables_dir))


WINDOW_TOP_TAGS_MERGED_SQL = f"WITH {WINDOW_TOP} SELECT * FROM wranked"


def window_top_tags_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the top ten hashtags with sound-alikes merged, plus the topic total."""
    return trends.window_top_merged(english_sliding_counts(spark, tables_dir))


WINDOW_TOP_PHONETIC_SQL = f"""WITH {SLIDING},
{coded_labels_sql("SELECT * FROM sliding", ["window_start", "window_end"])}
SELECT window_start, window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, code) AS INTEGER) AS rank,
       code, n, n_spellings, label
FROM labelled QUALIFY rank <= 10"""


def window_top_phonetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the ten largest sound-alike groups counted over all spellings."""
    return trends.window_top_codes(english_sliding_counts(spark, tables_dir))


TREND_REPORT_LINES_SQL = f"""WITH {WINDOW_TOP}
SELECT window_end, 0 AS line_no,
       'Popular topics out of ' || topics || ' total topics received:' AS line
FROM totals
UNION ALL
SELECT window_end, rank AS line_no, label || ' (' || n || ' tweets)' AS line FROM wranked"""


def trend_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-window trend report as text lines, written to a table and read back."""
    folder = run_dir(spark, "trend_report")
    trends.report_lines(window_top_tags_merged(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


COUNT_EXPORT_SQL = f"WITH {TOP_TAGS} SELECT tag, n FROM top_tags"


def export_counts(counts: DataFrame, folder: str) -> None:
    """Write ``tag, n`` rows as ``<tag><TAB><n>`` lines, replacing the folder."""
    lines = counts.select(F.concat_ws("\t", "tag", F.col("n").cast("string")).alias("value"))
    lines.write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_exported_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported count folder back as ``tag, n``; tags may hold tabs."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    pattern = r"(?s)^(.*)\t(-?[0-9]+)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias("tag"),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def count_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the top hashtag counts as tab-separated text and read the folder back."""
    folder = run_dir(spark, "count_export")
    export_counts(top_tags(spark, tables_dir), folder)
    return read_exported_counts(spark, folder)


HOURLY_TAG_COUNTS_SQL = f"""WITH {EN_TAGS}
SELECT make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS hour, tag,
       count(*) AS n, count(DISTINCT post_id) AS posts
FROM tags GROUP BY ALL"""


def hourly_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag use per UTC calendar hour."""
    return tags.hourly_tag_counts(english_tags(spark, tables_dir, "ts"))


TAG_COUNTS_BY_LANG_SQL = f"""WITH {POSTS},
toks AS (SELECT user_lang, {space_split_sql(ASCII_CLEAN)} AS tk FROM posts),
tokens AS (SELECT user_lang, unnest(tk) AS token FROM toks)
SELECT user_lang, token AS tag, count(*) AS n FROM tokens
WHERE starts_with(token, '#') AND length(token) > 3 GROUP BY ALL"""


def tag_counts_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag use per author language, over all posts."""
    feed = read_table(spark, tables_dir, "feed_posts")
    posts = first_deliveries(feed, ["user_lang", "text"])
    return trends.tag_counts(trends.post_tags(posts, ["user_lang"]), ["user_lang", "tag"])


TAG_FIRST_SEEN_SQL = f"""WITH {EN_TAGS}
SELECT tag, min(ts) AT TIME ZONE 'UTC' AS first_ts,
       first(post_id ORDER BY ts, post_id) AS first_post_id,
       max(ts) AT TIME ZONE 'UTC' AS last_ts, count(*) AS n
FROM tags GROUP BY tag"""


def tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hashtag first and last appeared, and its first post."""
    return tags.tag_first_seen(english_tags(spark, tables_dir, "ts"))


TAG_AUTHORS_SQL = f"""WITH {EN_TAGS},
per_author AS (SELECT tag, user_id, count(*) AS k FROM tags GROUP BY ALL)
SELECT tag, sum(k) AS n, count(*) AS authors, max(k) / sum(k) AS top_author_share
FROM per_author GROUP BY tag"""


def tag_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors per hashtag and the busiest author's share, to expose promotion."""
    return tags.tag_authors(english_tags(spark, tables_dir, "user_id"))


TAG_COOCCURRENCE_SQL = f"""WITH {EN_TAGS},
sets AS (SELECT DISTINCT post_id, tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM sets a JOIN sets b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY ALL"""


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per pair of hashtags used together in one English post."""
    posts = english_posts(spark, tables_dir, "text")
    sets = posts.select(trends.distinct_post_tags(F.col("text")).alias("tags"))
    return tags.tag_pairs(sets)


def approx_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter hashtags with bounded memory and bounded count error."""
    return sketches.heavy_hitters(english_tags(spark, tables_dir))


def approx_topic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hashtags per sliding window from mergeable pane sketches."""
    return sketches.window_distinct_estimates(english_tags(spark, tables_dir, "ts"))


def approx_tag_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag from mergeable sketches."""
    return sketches.distinct_estimates(english_tags(spark, tables_dir, "user_id"), "tag", "user_id")
