"""How late posts arrive: exact delay percentiles per hour.

Delays are counted, not collected. Counts per whole second show which second holds each
percentile, and only the delays of that second are then ranked. So the longest ranking is as
long as the longest delay in seconds, or a million microseconds, however many posts an hour has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.sources.posts import utc_hour

SECOND = 1_000_000


def hourly_delays(posts: DataFrame, percents: Sequence[int] = (50, 95, 99), late_after: int = 600) -> DataFrame:
    """``hour, posts, delay_<percent>..., delay_max, late_posts`` for posts with ``ts`` and ``received_ts``.

    ``delay_95`` is the smallest delay of the hour that at least 95% of its posts don't exceed.
    Delays are in seconds; ``late_posts`` took more than ``late_after`` of them.
    """
    delay = F.unix_micros("received_ts") - F.unix_micros("ts")
    counts = (
        posts.select(utc_hour(F.col("ts")).alias("hour"), delay.alias("delay"))
        .withColumn("second", F.floor(F.col("delay") / SECOND))
        .groupBy("hour", "second", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def reached(percent: int, posts_so_far: Column) -> Column:
        return posts_so_far * 100 >= F.col("total") * percent

    by_second = Window.partitionBy("hour").orderBy("second")
    seconds = (
        counts.groupBy("hour", "second")
        .agg(F.sum("n").alias("here"))
        .withColumn("before", F.sum("here").over(by_second) - F.col("here"))
        .withColumn("total", F.sum("here").over(Window.partitionBy("hour")))
    )
    wanted = F.lit(False)
    for percent in percents:
        wanted |= ~reached(percent, F.col("before")) & reached(percent, F.col("before") + F.col("here"))
    by_delay = Window.partitionBy("hour", "second").orderBy("delay")
    ranked = (
        counts.join(seconds.where(wanted).drop("here"), ["hour", "second"])
        .withColumn("place", F.col("before") + F.sum("n").over(by_delay))
    )
    percentiles = ranked.groupBy("hour").agg(
        *[(F.min(F.when(reached(p, F.col("place")), F.col("delay"))) / SECOND).alias(f"delay_{p}") for p in percents]
    )
    late = F.when(F.col("delay") > late_after * SECOND, F.col("n")).otherwise(0)
    totals = counts.groupBy("hour").agg(
        F.sum("n").alias("posts"), (F.max("delay") / SECOND).alias("delay_max"), F.sum(late).alias("late_posts")
    )
    return totals.join(percentiles, "hour").select(
        "hour", "posts", *[f"delay_{p}" for p in percents], "delay_max", "late_posts"
    )
