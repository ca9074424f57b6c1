"""Named lexicon-sentiment and keyword queries.

Posts are the de-duplicated feed with null texts skipped, cleaned to lower-case
ASCII letters and white space. Word lists come from ``lexicon_entries`` and are
validated before use; keywords come from ``tracked_keywords``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import letters_clean, space_split
from textpulse.operators import metrics, sentiment, trends
from textpulse.operators.features import count_in_rows
from textpulse.plans.oracle_sql import EN_TAGS, LETTERS_CLEAN, POSTS
from textpulse.sources.corpus import parse_corpus
from textpulse.sources.keywords import keyword_mentions, mentioned_keywords, normalised_keywords
from textpulse.sources.lexicon import Lexicon, lexicon_entries_table, list_sizes, load_lexicon
from textpulse.sources.posts import english, first_deliveries, utc_hour
from textpulse.sources.tables import read_table

WS = "[ \\t\\n\\x0B\\f\\r]"

LEXICON = f"""stop AS (SELECT DISTINCT word FROM lexicon_entries WHERE list_name = 'stop'),
pos AS (SELECT DISTINCT word FROM lexicon_entries WHERE list_name = 'positive'),
neg AS (SELECT DISTINCT word FROM lexicon_entries WHERE list_name = 'negative'),
sizes AS (SELECT (SELECT count(*) FROM pos) AS big_p, (SELECT count(*) FROM neg) AS big_n),
stop_pattern AS (
  SELECT '\\b(' || coalesce(string_agg(word, '|'), '') || ')\\b' AS pat
  FROM stop WHERE regexp_full_match(word, '[a-z]+')
)"""


def scored_sql(cleaned: str, key: str) -> str:
    """CTEs ``filtered`` and ``scores`` over a CTE ``cleaned(key, clean_text, ...)``."""
    return f"""filtered AS (
  SELECT c.*, regexp_replace(regexp_replace(c.clean_text, sp.pat, '', 'g'),
                             '^{WS}+|{WS}+$', '', 'g') AS filtered_text
  FROM {cleaned} c, stop_pattern sp
),
ftoks AS (SELECT {key}, unnest(string_split(filtered_text, ' ')) AS token FROM filtered),
counts AS (
  SELECT {key}, count(*) AS n,
         count(*) FILTER (WHERE token IN (SELECT word FROM pos)) AS p,
         count(*) FILTER (WHERE token IN (SELECT word FROM neg)) AS q
  FROM ftoks GROUP BY {key}
),
scores AS (
  SELECT f.*, n, p, q, (p + 1) / (n + big_p) AS pos_score, (q + 1) / (n + big_n) AS neg_score,
         CASE WHEN (p + 1) * (n + big_n) > (q + 1) * (n + big_p) THEN 'POSITIVE' ELSE 'NEGATIVE' END
           AS sentiment
  FROM filtered f JOIN counts USING ({key}), sizes
)"""


CLEANED = f"""{POSTS},
cleaned AS (SELECT post_id, ts, text, {LETTERS_CLEAN} AS clean_text FROM posts WHERE text IS NOT NULL)"""

KEYWORDS = f"""kw AS (
  SELECT DISTINCT lower(regexp_replace(keyword, '^{WS}+|{WS}+$', '', 'g')) AS keyword
  FROM tracked_keywords
),
mentions AS (
  SELECT p.post_id, k.keyword, p.text, p.ts FROM posts p JOIN kw k
    ON regexp_matches(p.text, '(?i)(^|[^A-Za-z0-9_])' || regexp_escape(k.keyword) || '([^A-Za-z0-9_]|$)')
  WHERE p.text IS NOT NULL AND k.keyword <> ''
)"""


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The validated stop, positive and negative lists."""
    return load_lexicon(read_table(spark, tables_dir, "lexicon_entries"))


def cleaned_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """De-duplicated posts with text, cleaned: ``post_id, *columns, text, clean_text``."""
    feed = read_table(spark, tables_dir, "feed_posts")
    posts = first_deliveries(feed, [*columns, "text"]).where(F.col("text").isNotNull())
    return posts.withColumn("clean_text", letters_clean(F.col("text")))


def scored_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Cleaned posts with ``filtered_text, n, p, q, pos_score, neg_score, sentiment``."""
    posts = cleaned_posts(spark, tables_dir, *columns)
    return sentiment.score_texts(posts, lexicon(spark, tables_dir), "post_id")


LEXICON_LOAD_SQL = "SELECT list_name, word, count(*) AS entries FROM lexicon_entries GROUP BY ALL"


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three word lists as sets with line counts; fails when a list is missing."""
    entries = read_table(spark, tables_dir, "lexicon_entries")
    list_sizes(entries)
    return lexicon_entries_table(entries)


KEYWORD_TRACK_SQL = f"WITH {POSTS}, {KEYWORDS} SELECT post_id, keyword, text FROM mentions"


def keyword_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning tracked keywords by whole word, ignoring case."""
    feed = read_table(spark, tables_dir, "feed_posts")
    posts = first_deliveries(feed, ["text"]).where(F.col("text").isNotNull())
    keywords = normalised_keywords(read_table(spark, tables_dir, "tracked_keywords"))
    return keyword_mentions(posts, keywords).select("post_id", "keyword", "text")


LETTERS_CLEAN_SQL = f"WITH {CLEANED} SELECT post_id, clean_text FROM cleaned"


def letters_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts reduced to lower-case ASCII letters and white space."""
    return cleaned_posts(spark, tables_dir).select("post_id", "clean_text")


STOPWORD_REMOVAL_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}
SELECT post_id, clean_text, filtered_text FROM filtered"""


def stopword_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned texts with stop words deleted, the unfiltered text alongside."""
    posts = cleaned_posts(spark, tables_dir)
    filtered = sentiment.remove_stop_words(posts, lexicon(spark, tables_dir), "post_id")
    return filtered.select("post_id", "clean_text", "filtered_text")


SUBTRACTED = f"""{CLEANED}, {LEXICON},
toks AS (SELECT post_id, string_split(clean_text, ' ') AS tk FROM cleaned),
tokens AS (
  SELECT post_id, CAST(unnest(generate_series(0, len(tk) - 1)) AS INTEGER) AS pos, unnest(tk) AS token
  FROM toks
),
kept AS (SELECT post_id, pos, token FROM tokens WHERE token NOT IN (SELECT word FROM stop))"""

STOPWORD_SUBTRACT_SQL = f"WITH {SUBTRACTED} SELECT post_id, pos, token FROM kept"


def stopword_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token stream of cleaned posts without stop words, repeats of others kept."""
    posts = cleaned_posts(spark, tables_dir)
    tokens = posts.select("post_id", F.posexplode(space_split(F.col("clean_text"))).alias("pos", "token"))
    return sentiment.subtract_stop_tokens(tokens, lexicon(spark, tables_dir))


TOKEN_COUNTS_SQL = f"""WITH {SUBTRACTED}
SELECT token, count(*) AS n, count(DISTINCT post_id) AS posts FROM kept WHERE token <> '' GROUP BY token"""


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all posts after cleaning and stop-word removal."""
    tokens = space_split(F.col("clean_text"))
    per_post = count_in_rows(cleaned_posts(spark, tables_dir), ["post_id"], tokens, "token")
    kept = sentiment.subtract_stop_tokens(per_post, lexicon(spark, tables_dir)).where(F.col("token") != "")
    return kept.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("posts"))


LEXICON_SCORES_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}
SELECT post_id, n, p, q, pos_score, neg_score FROM scores"""


def lexicon_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative word shares of each post."""
    return scored_posts(spark, tables_dir).select("post_id", "n", "p", "q", "pos_score", "neg_score")


LEXICON_SENTIMENT_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}
SELECT post_id, sentiment FROM scores"""


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POSITIVE or NEGATIVE per post from its lexicon scores."""
    return scored_posts(spark, tables_dir).select("post_id", "sentiment")


KEYWORD_SENTIMENT_HOURLY_SQL = f"""WITH {CLEANED}, {LEXICON}, {scored_sql('cleaned', 'post_id')}, {KEYWORDS}
SELECT m.keyword, make_timestamp(epoch_us(m.ts) // 3600000000 * 3600000000) AS hour,
       count(*) AS posts,
       count(*) FILTER (WHERE s.sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE s.sentiment = 'NEGATIVE') AS negative
FROM mentions m JOIN scores s USING (post_id) GROUP BY ALL"""


def scored_mentions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``post_id, *columns, sentiment, keyword`` of every mention; other posts are not scored."""
    keywords = normalised_keywords(read_table(spark, tables_dir, "tracked_keywords"))
    tracked = sorted(row["keyword"] for row in keywords.collect())
    posts = (
        first_deliveries(read_table(spark, tables_dir, "feed_posts"), [*columns, "text"])
        .withColumn("keywords", mentioned_keywords(F.col("text"), tracked))
        .where(F.size("keywords") > 0)
        .withColumn("clean_text", letters_clean(F.col("text")))
    )
    scored = sentiment.score_texts(posts, lexicon(spark, tables_dir), "post_id")
    return scored.select("post_id", *columns, "sentiment", F.explode("keywords").alias("keyword"))


def keyword_sentiment_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly positive and negative posts about each tracked keyword."""
    mentions = scored_mentions(spark, tables_dir, "ts")
    positive = F.col("sentiment") == "POSITIVE"
    return mentions.groupBy("keyword", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(positive, 1)).alias("positive"),
        F.count(F.when(~positive, 1)).alias("negative"),
    )


TAG_SENTIMENT_SQL = f"""WITH {EN_TAGS},
cleaned AS (SELECT post_id, {LETTERS_CLEAN} AS clean_text FROM posts WHERE text IS NOT NULL),
{LEXICON}, {scored_sql('cleaned', 'post_id')},
post_tags AS (SELECT DISTINCT post_id, tag FROM tags)
SELECT tag, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive,
       count(*) FILTER (WHERE sentiment = 'POSITIVE') / count(*) AS positive_share
FROM post_tags JOIN scores USING (post_id) GROUP BY tag"""


def tag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon sentiment of the English posts behind each hashtag."""
    scored = sentiment.score_texts(
        english(cleaned_posts(spark, tables_dir, "user_lang")),
        lexicon(spark, tables_dir),
        "post_id",
    )
    per_post = scored.select(
        F.explode(trends.distinct_post_tags(F.col("text"))).alias("tag"),
        (F.col("sentiment") == "POSITIVE").alias("positive"),
    )
    counted = per_post.groupBy("tag").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("positive"), 1)).alias("positive")
    )
    return counted.withColumn("positive_share", F.col("positive") / F.col("posts"))


LEXICON_DEAD_ENTRIES_SQL = f"""WITH {LEXICON},
scored AS (SELECT DISTINCT list_name, word FROM lexicon_entries WHERE list_name IN ('positive', 'negative'))
SELECT list_name, word,
       CASE WHEN NOT regexp_full_match(word, '[a-z\\t\\n\\x0B\\f\\r]*') THEN 'not_lower_letters'
            WHEN word <> '' AND word IN (SELECT word FROM stop) THEN 'stop_word' END AS reason
FROM scored WHERE reason IS NOT NULL"""


def lexicon_dead_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative entries that can never score, with the reason."""
    return sentiment.dead_entries(lexicon(spark, tables_dir))


def corpus_lexicon_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon predictions (1.0 POSITIVE, 0.0 NEGATIVE) for accepted corpus rows."""
    accepted, _ = parse_corpus(read_table(spark, tables_dir, "labelled_lines"))
    cleaned = accepted.withColumn("clean_text", letters_clean(F.col("text")))
    scored = sentiment.score_texts(cleaned, lexicon(spark, tables_dir), "line_id")
    prediction = F.when(F.col("sentiment") == "POSITIVE", 1.0).otherwise(0.0)
    return scored.select("line_id", "label", prediction.alias("prediction"))


def corpus_lexicon_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well lexicon sentiment agrees with the labelled corpus, per label."""
    return metrics.evaluation(corpus_lexicon_predictions(spark, tables_dir))
