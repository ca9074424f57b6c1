"""Typed readers for the raw input tables.

Every table is read with an explicit schema, never inferred, so a batch read and a
streaming read of the same folder produce the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

LABELLED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TERM_LIST = T.StructType(
    [T.StructField("term_id", T.LongType()), T.StructField("term", T.StringType())]
)

LEXICON_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("word", T.StringType()),
    ]
)

TRACKED_KEYWORDS = T.StructType(
    [
        T.StructField("keyword_id", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("added_ts", T.TimestampType()),
    ]
)

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "labelled_lines": LABELLED_LINES,
    "term_list": TERM_LIST,
    "lexicon_entries": LEXICON_ENTRIES,
    "tracked_keywords": TRACKED_KEYWORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of tables (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    A table stored in fewer splittable pieces than the cluster has cores (one
    large file with one row group, say) is spread over the default parallelism,
    so per-row work such as cleaning, tokenising and hashing does not run in one
    task. Tables of many files are left as read.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return parallel(df)


FEW_PARTITIONS = 64


def parallel(df: DataFrame) -> DataFrame:
    """``df`` spread over the default parallelism when it was read in very few pieces.

    Only scans of fewer than ``min(default parallelism, FEW_PARTITIONS)`` splits
    are repartitioned, so the extra shuffle never exceeds a few dozen file splits;
    large tables keep their scan partitioning.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(wanted, FEW_PARTITIONS):
        return df
    return df.repartition(wanted)
