"""Named queries over the labelled corpus (``labelled_lines``): parsing, splits, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import features
from textpulse.plans.oracle_sql import space_split_sql
from textpulse.session import run_dir
from textpulse.sources.corpus import examples, parse_corpus, with_split
from textpulse.sources.tables import read_table

WIDTH = features.WIDTH

PARSED = f"""stripped AS (
  SELECT line_id, line, regexp_replace(line, '\\r$', '') AS l FROM labelled_lines
),
fields AS (
  SELECT line_id, line,
         CASE WHEN regexp_full_match(split_part(l, ',', 1), '-?[0-9]+')
              THEN TRY_CAST(split_part(l, ',', 1) AS BIGINT) END AS doc_id,
         CASE WHEN strpos(l, ',') > 0 AND regexp_full_match(split_part(l, ',', 2), '-?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST(split_part(l, ',', 2) AS DOUBLE) END AS label,
         regexp_matches(l, '^[^,]*,[^,]*,') AS has_text,
         regexp_extract(l, '^[^,]*,[^,]*,((?s:.*))$', 1) AS text
  FROM stripped
),
accepted AS (
  SELECT line_id, doc_id, label, text FROM fields
  WHERE doc_id IS NOT NULL AND label IS NOT NULL AND has_text
),
examples AS (SELECT line_id, doc_id, label, {space_split_sql('text')} AS tokens FROM accepted)"""


def corpus(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` of the labelled lines."""
    return parse_corpus(read_table(spark, tables_dir, "labelled_lines"))


def corpus_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return examples(corpus(spark, tables_dir)[0])


CORPUS_PARSE_SQL = f"WITH {PARSED} SELECT line_id, doc_id, label, text FROM accepted"


def corpus_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted corpus lines as ``line_id, doc_id, label, text``; the others go to a rejects table."""
    accepted, rejects = corpus(spark, tables_dir)
    rejects.write.parquet(f"{run_dir(spark, 'corpus')}/rejects")
    return accepted


CORPUS_REJECTS_SQL = f"""WITH {PARSED}
SELECT line_id, line,
       CASE WHEN doc_id IS NULL THEN 'bad_id' WHEN label IS NULL THEN 'bad_label' ELSE 'no_text' END AS reason
FROM fields WHERE doc_id IS NULL OR label IS NULL OR NOT has_text"""


def corpus_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with the reason."""
    return corpus(spark, tables_dir)[1]


LABELLED_EXAMPLES_SQL = f"WITH {PARSED} SELECT line_id, doc_id, label, tokens FROM examples"


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted line's label with the single-space tokens of its own text."""
    return corpus_examples(spark, tables_dir)


TRAIN_TEST_SPLIT_SQL = f"""WITH {PARSED}
SELECT line_id, doc_id, CAST(('0x' || substr(md5('11:' || doc_id), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket,
       bucket < 6000 AS train, bucket < 8000 AS train80
FROM accepted"""


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 60/40 and 80/20 split flags from a hash of the doc id."""
    return with_split(corpus(spark, tables_dir)[0]).select(
        "line_id", "doc_id", "bucket", "train", "train80"
    )


GRAMS = f"""{PARSED},
starts AS (SELECT line_id, tokens, unnest(generate_series(1, len(tokens))) AS i FROM examples),
grams AS (
  SELECT line_id, array_to_string(tokens[i:i + k - 1], ' ') AS gram
  FROM starts, range(1, 4) o(k)
  WHERE i + k - 1 <= len(tokens)
)"""

NGRAMS_SQL = f"WITH {GRAMS} SELECT line_id, gram, count(*) AS n FROM grams GROUP BY ALL"


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus example and distinct word 1-, 2- or 3-gram, its count."""
    return features.ngram_rows(corpus_examples(spark, tables_dir))


NGRAM_COUNTS_SQL = f"""WITH {GRAMS}
SELECT gram, CAST(len(string_split(gram, ' ')) AS INTEGER) AS "order", count(*) AS n,
       count(DISTINCT line_id) AS examples
FROM grams GROUP BY gram"""


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide frequency of each word 1-, 2- and 3-gram."""
    return features.ngram_totals(ngrams(spark, tables_dir))


def split_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples with tokens, split bucket and flags."""
    return with_split(corpus_examples(spark, tables_dir))


def hashed_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per example and bucket of 10,000, the number of its tokens hashed there."""
    return features.hashed_counts(corpus_examples(spark, tables_dir), WIDTH)


def fitted_idf(spark: SparkSession, tables_dir: str, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(hashed rows of all examples with label and train flag, idf table)``."""
    data = split_examples(spark, tables_dir)
    hashed = features.hashed_counts(data, width, keep=("line_id", "label", "train"))
    train = hashed.where(F.col("train"))
    m = data.where(F.col("train")).count()
    return hashed, features.idf_weights(spark, train, m, width)


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF weight per bucket fitted on the training rows only."""
    return fitted_idf(spark, tables_dir)[1]


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example's hashed counts weighted by the training IDF."""
    hashed, idf = fitted_idf(spark, tables_dir)
    return features.weighted(hashed, idf).select("line_id", "bucket", "weight")
