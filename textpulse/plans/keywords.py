"""Reports on tracked keywords: trend windows, companion and related words, daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions.text import WHITESPACE_CLASS, letters_clean, space_split
from textpulse.operators import embeddings, models, sentiment, trends
from textpulse.plans.attention import is_repost
from textpulse.plans.models import WORD_VECTOR_PARTITIONS
from textpulse.plans.oracle_sql import EN_TAGS, LETTERS_CLEAN, POSTS
from textpulse.plans.sentiment import (
    CLEANED,
    KEYWORDS,
    LEXICON,
    SUBTRACTED,
    cleaned_posts,
    lexicon,
    scored_mentions,
    scored_sql,
)
from textpulse.session import run_dir
from textpulse.sources.keywords import keyword_mentions, mentioned_keywords, normalised_keywords
from textpulse.sources.lexicon import load_lexicon
from textpulse.sources.posts import first_deliveries, utc_day, utc_hour
from textpulse.sources.tables import FEED_POSTS, LEXICON_ENTRIES, TRACKED_KEYWORDS, read_table, table_path

KEYWORD_TREND_WINDOWS_SQL = f"""WITH {POSTS}, {KEYWORDS},
spread AS (SELECT keyword, epoch_us(ts) // 10000000 - unnest(generate_series(0, 59)) AS w FROM mentions)
SELECT make_timestamp(w * 10000000) AS window_start, make_timestamp((w + 60) * 10000000) AS window_end,
       keyword, count(*) AS posts
FROM spread GROUP BY w, keyword"""


def keyword_trend_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that mention each tracked keyword, per sliding 10-minute window."""
    posts = first_deliveries(read_table(spark, tables_dir, "feed_posts"), ["ts", "text"])
    keywords = normalised_keywords(read_table(spark, tables_dir, "tracked_keywords"))
    counts = trends.sliding_counts(keyword_mentions(posts, keywords).select("keyword", "ts"), key="keyword")
    return counts.withColumnRenamed("n", "posts")


KEYWORD_COMPANION_WORDS_SQL = f"""WITH {SUBTRACTED}, {KEYWORDS},
words AS (SELECT DISTINCT post_id, token AS word FROM kept WHERE token <> ''),
used AS (SELECT word, count(*) AS posts FROM words GROUP BY word),
about AS (SELECT keyword, count(*) AS k FROM mentions GROUP BY keyword),
together AS (SELECT keyword, word, count(*) AS keyword_posts FROM mentions JOIN words USING (post_id) GROUP BY ALL)
SELECT keyword, word, keyword_posts, posts,
       (keyword_posts / k) / (posts / (SELECT count(*) FROM cleaned)) AS lift
FROM together JOIN used USING (word) JOIN about USING (keyword)
WHERE word <> regexp_replace(keyword, '[^A-Za-z]', '', 'g')"""


def keyword_companion_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of posts about each keyword, and how much more common they are there than elsewhere.

    Words are counted once per set of keywords that their posts mention; everything else
    follows from these counts.
    """
    keywords = normalised_keywords(read_table(spark, tables_dir, "tracked_keywords"))
    tracked = sorted(row["keyword"] for row in keywords.collect())
    posts = cleaned_posts(spark, tables_dir).select(
        "clean_text", mentioned_keywords(F.col("text"), tracked).alias("keywords")
    )
    tokens = posts.select("keywords", F.explode(F.array_distinct(space_split(F.col("clean_text")))).alias("token"))
    words = sentiment.subtract_stop_tokens(tokens.where("token != ''"), lexicon(spark, tables_dir))
    counts = words.groupBy("keywords", F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("k"))
    used = counts.groupBy("word").agg(F.sum("k").alias("posts"))
    together = (
        counts.select(F.explode("keywords").alias("keyword"), "word", "k")
        .groupBy("keyword", "word")
        .agg(F.sum("k").alias("keyword_posts"))
    )
    sets = posts.groupBy("keywords").agg(F.count(F.lit(1)).alias("k"))
    about = sets.select(F.explode("keywords").alias("keyword"), "k").groupBy("keyword").agg(F.sum("k").alias("about"))
    sizes = about.join(F.broadcast(sets.agg(F.sum("k").alias("total"))))  # one row per keyword
    lift = (F.col("keyword_posts") / F.col("about")) / (F.col("posts") / F.col("total"))
    return (
        together.where(F.col("word") != F.regexp_replace("keyword", "[^A-Za-z]", ""))
        .join(used, "word")
        .join(F.broadcast(sizes), "keyword")
        .select("keyword", "word", "keyword_posts", "posts", lift.alias("lift"))
    )


KEYWORD_DAILY_REPORT_SQL = f"""WITH {EN_TAGS},
cleaned AS (SELECT post_id, {LETTERS_CLEAN} AS clean_text FROM posts WHERE text IS NOT NULL),
{LEXICON}, {scored_sql('cleaned', 'post_id')}, {KEYWORDS},
about AS (
  SELECT CAST(make_timestamp(epoch_us(m.ts)) AS DATE) AS day, m.keyword, m.post_id, p.user_id, s.p, s.q, s.sentiment,
         regexp_matches(m.text, '^[ \\t\\n\\x0B\\f\\r]*(RT @[A-Za-z0-9_]+:[ \\t\\n\\x0B\\f\\r]*)+')
         AND regexp_replace(m.text, '^[ \\t\\n\\x0B\\f\\r]*(RT @[A-Za-z0-9_]+:[ \\t\\n\\x0B\\f\\r]*)+', '') <> '' AS repost
  FROM mentions m JOIN posts p USING (post_id) JOIN scores s USING (post_id)
),
top AS (
  SELECT day, keyword, tag FROM about JOIN tags USING (post_id) GROUP BY day, keyword, tag
  QUALIFY row_number() OVER (PARTITION BY day, keyword ORDER BY count(*) DESC, tag) = 1
),
report AS (
  SELECT day, keyword, count(*) AS posts, count(DISTINCT user_id) AS authors, count(*) FILTER (WHERE repost) AS reposts,
         count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive, sum(p) AS good_words, sum(q) AS bad_words
  FROM about GROUP BY day, keyword
)
SELECT r.*, posts / sum(posts) OVER (PARTITION BY day) AS voice_share, tag AS top_tag
FROM report r LEFT JOIN top USING (day, keyword)"""


def daily_report_job(
    spark: SparkSession, feed_path: str, keywords_path: str, lexicon_path: str, output_path: str
) -> DataFrame:
    """Write the daily keyword report, partitioned by day, and return the whole table.

    Days that the feed covers replace their earlier rows in the table; other days stay. A day
    without mentions is stored as one row without a keyword, which this function leaves out.
    """
    lists = load_lexicon(spark.read.schema(LEXICON_ENTRIES).parquet(lexicon_path))
    keywords = normalised_keywords(spark.read.schema(TRACKED_KEYWORDS).parquet(keywords_path))
    tracked = sorted(row["keyword"] for row in keywords.collect())
    feed = spark.read.schema(FEED_POSTS).parquet(feed_path)
    posts = (
        first_deliveries(feed, ["ts", "user_id", "user_lang", "text"])
        .withColumn("keywords", mentioned_keywords(F.col("text"), tracked))
        .where(F.size("keywords") > 0)
        .withColumn("clean_text", letters_clean(F.col("text")))
    )
    english_tags = F.when(F.col("user_lang") == "en", trends.text_tags(F.col("text")))
    about = sentiment.score_texts(posts, lists, "post_id").select(
        utc_day(F.col("ts")).alias("day"),
        F.explode("keywords").alias("keyword"),
        "user_id",
        is_repost(F.col("text")).alias("repost"),
        (F.col("sentiment") == "POSITIVE").alias("positive"),
        "p",
        "q",
        english_tags.alias("tags"),
    )
    by_author = about.groupBy("day", "keyword", "user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if("repost").alias("reposts"),
        F.count_if("positive").alias("positive"),
        F.sum("p").alias("good_words"),
        F.sum("q").alias("bad_words"),
    )
    sums = [F.sum(name).alias(name) for name in ("reposts", "positive", "good_words", "bad_words")]
    report = by_author.groupBy("day", "keyword").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"), *sums
    )
    tag_counts = trends.tag_counts(about.withColumn("tag", F.explode("tags")), ["day", "keyword", "tag"])
    top = tag_counts.groupBy("day", "keyword").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "tag"))["tag"].alias("top_tag")
    )
    share = F.col("posts") / F.sum("posts").over(Window.partitionBy("day"))
    rows = report.withColumn("voice_share", share).join(top, ["day", "keyword"], "left")
    (
        feed.select(utc_day(F.col("ts")).alias("day")).distinct()
        .join(rows, "day", "left")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(output_path)
    )
    return spark.read.schema(rows.schema).parquet(output_path).where("keyword IS NOT NULL").select(*rows.columns)


def keyword_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and keyword: mentions, authors, reposts, mood, share of voice and main hashtag."""
    return daily_report_job(
        spark,
        table_path(tables_dir, "feed_posts"),
        table_path(tables_dir, "tracked_keywords"),
        table_path(tables_dir, "lexicon_entries"),
        run_dir(spark, "keyword_daily_report"),
    )


KEYWORD_MOOD_CHANGES_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}, {KEYWORDS},
followed AS (
  SELECT m.keyword, p.user_id, m.post_id, m.ts, s.sentiment, lag(s.sentiment) OVER post_order AS previous_sentiment,
         lag(m.post_id) OVER post_order AS previous_post_id, lag(m.ts) OVER post_order AS previous_ts
  FROM mentions m JOIN posts p USING (post_id) JOIN scores s USING (post_id)
  WINDOW post_order AS (PARTITION BY m.keyword, p.user_id ORDER BY m.ts, m.post_id)
)
SELECT keyword, user_id, post_id, ts, sentiment, previous_post_id, previous_ts
FROM followed WHERE sentiment <> previous_sentiment"""


def mood_changes(mentions: DataFrame) -> DataFrame:
    """Mentions whose sentiment differs from that of the author's last mention of the keyword.

    Takes ``keyword, user_id, post_id, ts, sentiment``. Mentions are followed within each hour,
    and then from hour to hour by the first and last of each, so a busy author's posts need
    not be sorted in one place.
    """
    author = ["keyword", "user_id"]
    post = F.struct("ts", "post_id", "sentiment")
    hours = (
        mentions.select(*author, utc_hour(F.col("ts")).alias("hour"), post.alias("post"))
        .repartition(*author, "hour")
    )
    within = hours.withColumn("previous", F.lag("post").over(Window.partitionBy(*author, "hour").orderBy("post")))
    ends = hours.groupBy(*author, "hour").agg(F.min("post").alias("post"), F.max("post").alias("last"))
    between = ends.withColumn("previous", F.lag("last").over(Window.partitionBy(*author).orderBy("hour"))).drop("last")
    return (
        within.unionByName(between)
        .where(F.col("post.sentiment") != F.col("previous.sentiment"))
        .select(
            *author, "post.post_id", "post.ts", "post.sentiment",
            F.col("previous.post_id").alias("previous_post_id"), F.col("previous.ts").alias("previous_ts"),
        )
    )


def keyword_mood_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose posts about a tracked keyword turn from positive to negative or back."""
    return mood_changes(scored_mentions(spark, tables_dir, "user_id", "ts"))


def post_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``tokens`` of every cleaned post, cut at white space."""
    words = F.split("clean_text", f"[{WHITESPACE_CLASS}]+")
    return cleaned_posts(spark, tables_dir).select(F.filter(words, lambda word: word != "").alias("tokens"))


def post_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of all frequent words of posts, for vocabularies that no single process can hold."""
    return embeddings.factorised_word_vectors(post_sentences(spark, tables_dir))


def keyword_related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words used most like each tracked keyword, by word vectors of all posts."""
    sentences = post_sentences(spark, tables_dir)
    folder = run_dir(spark, "post_word_vectors")
    models.word_vectors(sentences, partitions=WORD_VECTOR_PARTITIONS).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    keywords = normalised_keywords(read_table(spark, tables_dir, "tracked_keywords"))
    known = vectors.join(keywords, F.col("word") == F.col("keyword")).select("keyword", F.col("vector").alias("wanted"))

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    cosine = dot("vector", "wanted") / F.sqrt(dot("vector", "vector") * dot("wanted", "wanted"))
    pairs = vectors.join(F.broadcast(known), F.col("word") != F.col("keyword")).select(
        "keyword", "word", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)).alias("n")
    )
    top = trends.top_k_per_group(pairs, ["keyword"], "word")
    return top.select("keyword", "rank", "word", F.col("n").alias("similarity"))
