"""Jobs around word lists: label text files with them, and derive them from a labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.text import WHITESPACE_CLASS, letters_clean
from textpulse.operators import sentiment
from textpulse.operators.features import count_in_rows
from textpulse.plans.oracle_sql import LETTERS_CLEAN
from textpulse.plans.sentiment import LEXICON, WS, scored_sql
from textpulse.session import run_dir
from textpulse.sources.corpus import parse_corpus
from textpulse.sources.lexicon import load_lexicon
from textpulse.sources.tables import LABELLED_LINES, LEXICON_ENTRIES, table_path
from textpulse.sources.text_files import read_lines, read_word_lists


def label_text_files(
    spark: SparkSession, corpus_path: str, word_lists: dict[str, str], output_dir: str, text_field: int = 2
) -> DataFrame:
    """Label every line of a text corpus POSITIVE or NEGATIVE: ``doc_id, label, text, sentiment``.

    ``word_lists`` gives the text file of each list; a missing or empty one is an error. Lines
    that do not parse go to ``output_dir/rejects``, the others to ``output_dir/labelled``.
    """
    lists = load_lexicon(read_word_lists(spark, word_lists))
    accepted, rejects = parse_corpus(read_lines(spark, corpus_path), text_field)
    rejects.write.parquet(f"{output_dir}/rejects")
    scored = sentiment.score_texts(accepted.withColumn("clean_text", letters_clean(F.col("text"))), lists, "line_id")
    scored.select("doc_id", "label", "text", "sentiment").write.parquet(f"{output_dir}/labelled")
    return spark.read.parquet(f"{output_dir}/labelled")


def build_word_lists(
    spark: SparkSession, lines_path: str, lexicon_path: str, output_dir: str, least_examples: int = 2
) -> DataFrame:
    """Words of a 0/1-labelled corpus with their polarity and whether the supplied lists hold them.

    Words of fewer than ``least_examples`` examples are left out before anything is counted.
    Writes ``rejects``, ``words`` (the returned table) and ``lists``: text files with one word
    per line in one folder per list.
    """
    entries = spark.read.schema(LEXICON_ENTRIES).parquet(lexicon_path)
    accepted, rejects = parse_corpus(spark.read.schema(LABELLED_LINES).parquet(lines_path))
    rejects.write.parquet(f"{output_dir}/rejects")
    cleaned = accepted.where("label IN (0, 1)").withColumn("clean_text", letters_clean(F.col("text")))
    texts = sentiment.remove_stop_words(cleaned, load_lexicon(entries), "line_id")
    words = count_in_rows(texts, ["label"], F.split("filtered_text", f"[{WHITESPACE_CLASS}]+"), "word")

    def occurrences(label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))

    counts = (
        words.where("word != ''")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("examples"), occurrences(1).alias("positive"), occurrences(0).alias("negative"))
        .where(F.col("examples") >= least_examples)
    )
    sums = counts.agg(
        F.sum("positive").alias("all_positive"), F.sum("negative").alias("all_negative"), F.count(F.lit(1)).alias("size")
    )
    supplied = entries.groupBy("word").agg(
        F.max(F.col("list_name") == "positive").alias("in_positive"),
        F.max(F.col("list_name") == "negative").alias("in_negative"),
    )
    positive, negative = F.col("positive") + 1, F.col("negative") + 1
    for_positive, for_negative = F.col("all_positive") + F.col("size"), F.col("all_negative") + F.col("size")
    # Decimals keep the products exact.
    leans = positive.cast("decimal(18,0)") * for_negative.cast("decimal(18,0)") > negative.cast(
        "decimal(18,0)"
    ) * for_positive.cast("decimal(18,0)")
    table = (
        counts.join(F.broadcast(sums))  # one row
        .join(supplied, "word", "left")
        .select(
            "word",
            "positive",
            "negative",
            F.log((positive / for_positive) / (negative / for_negative)).alias("polarity"),
            F.when(leans, "positive").otherwise("negative").alias("list_name"),
            F.coalesce("in_positive", F.lit(False)).alias("in_positive"),
            F.coalesce("in_negative", F.lit(False)).alias("in_negative"),
        )
    )
    table.write.parquet(f"{output_dir}/words")
    stored = spark.read.parquet(f"{output_dir}/words")
    stored.select("list_name", "word").write.partitionBy("list_name").text(f"{output_dir}/lists")
    return stored


_LINE = "regexp_replace(line, '\\r$', '')"
LEXICON_BUILD_JOB_SQL = f"""WITH parts AS (
  SELECT line_id, regexp_extract({_LINE}, '^-?[0-9]+,([01](\\.0+)?),', 1) AS label,
         regexp_replace({_LINE}, '^[^,]*,[^,]*,', '') AS text
  FROM labelled_lines
),
cleaned AS (SELECT line_id, CAST(label AS DOUBLE) AS label, {LETTERS_CLEAN} AS clean_text FROM parts WHERE label <> ''),
{LEXICON}, {scored_sql('cleaned', 'line_id')},
tokens AS (SELECT line_id, label, unnest(regexp_split_to_array(filtered_text, '{WS}+')) AS word FROM filtered),
word_counts AS (
  SELECT word, count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 0) AS negative
  FROM tokens WHERE word <> '' GROUP BY word HAVING count(DISTINCT line_id) >= 2
),
sums AS (SELECT sum(positive) AS p, sum(negative) AS n, count(*) AS v FROM word_counts)
SELECT word, positive, negative, ln(((positive + 1) / (p + v)) / ((negative + 1) / (n + v))) AS polarity,
       CASE WHEN (positive + 1) * (n + v) > (negative + 1) * (p + v) THEN 'positive' ELSE 'negative' END AS list_name,
       word IN (SELECT word FROM pos) AS in_positive, word IN (SELECT word FROM neg) AS in_negative
FROM word_counts, sums"""


def lexicon_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word lists derived from the labelled corpus, compared with the supplied ones."""
    return build_word_lists(
        spark,
        table_path(tables_dir, "labelled_lines"),
        table_path(tables_dir, "lexicon_entries"),
        run_dir(spark, "lexicon_build"),
    )
