"""From landed feed rows to a clean posts table.

The feed delivers some posts more than once: exact copies, or re-sends with a later
``received_ts``. A post is represented by its earliest-received row. Downstream
analytics read the posts, never the raw feed, so repeated deliveries are never
counted twice.

Scale notes: de-duplication is one hash shuffle on ``post_id`` carrying only the
columns the caller asks for. Post ids are unique apart from re-deliveries, so the
shuffle has no hot key even when one author writes a large share of the feed.
Production deployments run :func:`ingest_posts` (or the streaming ingest) once and
point analytics at the written table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.sources.passed_on import PassedOnPosts
from textpulse.sources.tables import FEED_POSTS, SCHEMAS

POST_COLUMNS = [f.name for f in FEED_POSTS.fields]


def first_deliveries(
    feed: DataFrame, columns: Sequence[str] | None = None, count_deliveries: bool = False
) -> DataFrame:
    """One row per ``post_id``: the earliest-received row, reduced to ``columns``.

    Rows equal in ``post_id`` and ``received_ts`` are copies, so the choice is
    deterministic. With ``count_deliveries`` a ``deliveries`` column counts the
    landed rows of each post.
    """
    wanted = [c for c in (columns or POST_COLUMNS) if c != "post_id"]
    aggs = [F.min_by(F.struct(*wanted), "received_ts").alias("_first")]
    if count_deliveries:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    out = feed.groupBy("post_id").agg(*aggs)
    extra = ["deliveries"] if count_deliveries else []
    return out.select("post_id", *[F.col(f"_first.{c}").alias(c) for c in wanted], *extra)


def english(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose author language equals ``lang`` exactly (null never matches)."""
    return posts.where(F.col("user_lang") == lang)


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def ingest_posts(spark: SparkSession, feed_path: str, posts_path: str) -> DataFrame:
    """Land raw post files as a clean posts table and return it.

    Reads ``feed_path`` with the declared schema, keeps each post's earliest
    delivery plus the number of deliveries, and writes Parquet partitioned by the UTC
    day of ``ts``; every task writes its own part of each day. Re-running replaces the table instead of appending to it.
    """
    feed = spark.read.schema(SCHEMAS["feed_posts"]).parquet(feed_path)
    posts = first_deliveries(feed, count_deliveries=True).withColumn("day", utc_day(F.col("ts")))
    posts.write.mode("overwrite").partitionBy("day").parquet(posts_path)
    written = T.StructType([*FEED_POSTS.fields, T.StructField("deliveries", T.LongType())])
    return spark.read.schema(written).parquet(posts_path).drop("day")


def merge_once(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    build: Callable[[DataFrame], DataFrame] | None = None,
    passed_on: PassedOnPosts | None = None,
) -> bool:
    """Pass each post of a landing batch on once, as its earliest-received row.

    Posts already passed on by an earlier batch are left out, at any delay; the rest go
    through ``build`` (the identity by default) and are written to ``root/batch_id=<id>``.
    Merging a batch again changes nothing, and batches may arrive in any order.
    :class:`PassedOnPosts` keeps the ids; a job of many batches opens it once. Returns
    True when the batch was merged now.
    """
    passed_on = passed_on or PassedOnPosts(spark, root)
    if passed_on.has_merged(batch_id):
        return False
    earlier = passed_on.ids_near(batch, batch_id)
    fresh = first_deliveries(batch).join(earlier, "post_id", "left_anti")
    out = fresh if build is None else build(fresh)
    out.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    passed_on.add(batch.select("post_id").distinct().join(earlier, "post_id", "left_anti"), batch_id)
    return True


def merge_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, passed_on: PassedOnPosts | None = None
) -> bool:
    """Upsert one landing batch into the posts table at ``table_path`` by ``post_id``.

    A post not yet in the table is inserted with its earliest-received row of the
    batch; a post already present is left unchanged; re-running a batch is a no-op.
    """
    return merge_once(spark, batch, batch_id, table_path, passed_on=passed_on)


def merge_hourly_batches(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Merge the landed feed into the posts table one UTC landing hour at a time, in order.

    Each hour is selected with a range predicate on ``received_ts`` that Parquet
    pushes down; rows are stored in landing order, so row-group statistics skip
    most of the feed for every hour. Only the list of hour numbers reaches the
    driver. Returns the posts table after all batches.
    """
    feed = spark.read.schema(FEED_POSTS).parquet(feed_path)
    hour_no = F.floor(F.unix_seconds(F.col("received_ts")) / 3600)
    hours = sorted(r[0] for r in feed.select(hour_no.alias("h")).distinct().collect())
    passed_on = PassedOnPosts(spark, table_path)
    for hour in hours:
        start = F.timestamp_seconds(F.lit(hour * 3600))
        end = F.timestamp_seconds(F.lit((hour + 1) * 3600))
        batch = feed.where((F.col("received_ts") >= start) & (F.col("received_ts") < end))
        merge_batch(spark, batch, hour, table_path, passed_on)
    return read_posts_table(spark, table_path)


def read_posts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged posts table, without its batch partition column."""
    return read_merged(spark, table_path, FEED_POSTS).select(*POST_COLUMNS)


def read_merged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows written by :func:`merge_once` under ``root`` (all merged batches); none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/batch_id=*")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
