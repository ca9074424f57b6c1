"""Further hashtag analytics: authorship, first use, languages, hours, pairs.

All are hash aggregates over tag occurrences. Where a key can be hot (one author
writing a large share of the feed, or a promoted tag), the first aggregate is on a
composite key and partially aggregated map-side before any shuffle, so a hot key
is collapsed to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.sources.posts import utc_hour


def tag_authors(tags: DataFrame) -> DataFrame:
    """Per tag: ``tag, n, authors, top_author_share``.

    ``tags`` holds ``tag, user_id``. Counting per (tag, author) first makes the
    promotional account one row per map task before the shuffle.
    """
    per_author = tags.groupBy("tag", "user_id").agg(F.count(F.lit(1)).alias("k"))
    return per_author.groupBy("tag").agg(
        F.sum("k").alias("n"),
        F.count(F.lit(1)).alias("authors"),
        (F.max("k") / F.sum("k")).alias("top_author_share"),
    )


def tag_first_seen(tags: DataFrame) -> DataFrame:
    """Per tag: first and last use, the first post (smallest id at the first time) and n."""
    first = F.min(F.struct("ts", "post_id"))
    return tags.groupBy("tag").agg(
        first["ts"].alias("first_ts"),
        first["post_id"].alias("first_post_id"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n"),
    )


def hourly_tag_counts(tags: DataFrame) -> DataFrame:
    """Per UTC hour and tag: occurrences ``n`` and distinct ``posts``."""
    per_post = tags.groupBy(utc_hour(F.col("ts")).alias("hour"), "tag", "post_id").agg(
        F.count(F.lit(1)).alias("k")
    )
    return per_post.groupBy("hour", "tag").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts")
    )


def tag_pairs(post_tag_sets: DataFrame) -> DataFrame:
    """Posts per unordered pair of distinct tags used together: ``tag_a, tag_b, posts``.

    ``post_tag_sets`` holds one sorted, de-duplicated ``tags`` array per post. Pairs
    are built inside each row (no self-join) and counted with partial aggregation.
    """
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(tags) - 1),
            lambda i: F.transform(
                F.slice(tags, i + 1, F.size(tags)),
                lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    exploded = post_tag_sets.where(F.size(tags) >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts")
    )
