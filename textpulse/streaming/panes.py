"""Sliding windows over a stream of posts, summed from a table of 10-second panes.

A micro-batch counts its new posts per pane and hashtag and appends these counts to the pane
table. Then it sums the windows that have closed since the batch before, from the panes they
cover. A count is so kept once, not in each of the 60 windows that it belongs to, and the
stream itself holds no state: the pane table and one row of progress per batch are enough to
go on from. A batch that is run again finds its panes written, reads the progress of the
batch before, and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.operators import trends
from textpulse.sources.passed_on import PassedOnPosts
from textpulse.sources.posts import english, merge_once
from textpulse.streaming.common import StreamSettings, with_trigger

PANE_MICROS = trends.PANE_SECONDS * 1_000_000
#: Panes in a window.
WIDTH = trends.WINDOW_SECONDS // trends.PANE_SECONDS
PANES = "pane long, tag string, n long"
PROGRESS = "latest long, closed long, pane_batches array<struct<batch_id: long, last: long>>"


@dataclass(frozen=True)
class Progress:
    """Where a batch left off: the latest time seen, and the batches whose panes are still needed.

    Windows are named by the pane that follows them. All up to ``closed`` are written.
    """

    latest: int | None = None
    closed: int | None = None
    pane_batches: tuple[tuple[int, int], ...] = ()


def window_stream(
    posts: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    settings: StreamSettings,
    fill: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write ``build`` of the tag counts of every closed window to ``out_dir``, each window once.

    Windows follow the posts' own time and close ``settings.watermark_seconds`` behind the
    latest one seen; posts from before that are left out. With ``settings.by_arrival`` they
    follow the time of arrival and close at once, so no post is late. ``fill(result,
    windows)`` may add rows for windows without tags: ``windows`` lists all that have closed.
    """
    spark = posts.sparkSession
    time = "received_ts" if settings.by_arrival else "ts"
    delay = 0 if settings.by_arrival else settings.watermark_seconds * 1_000_000
    passed_on = PassedOnPosts(spark, f"{out_dir}/_panes")

    def count_panes(late_before: int | None) -> Callable[[DataFrame], DataFrame]:
        def panes(fresh: DataFrame) -> DataFrame:
            if late_before is not None and not settings.by_arrival:
                fresh = fresh.where(F.unix_micros(time) >= late_before)
            tags = english(fresh).select(
                trends.pane_number(F.col(time)).alias("pane"), F.explode(trends.text_tags(F.col("text"))).alias("tag")
            )
            return tags.groupBy("pane", "tag").agg(F.count(F.lit(1)).alias("n"))

        return panes

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_progress(spark, out_dir, batch_id - 1)
        batch.persist()
        try:
            first, last = batch.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
            late_before = None if before.latest is None else before.latest - delay
            merge_once(spark, batch, batch_id, f"{out_dir}/_panes", count_panes(late_before), passed_on)
        finally:
            batch.unpersist()
        progress = advance(before, batch_id, first, last, delay)
        start = first // PANE_MICROS if before.closed is None and first is not None else before.closed
        needed = sorted({number for number, _ in before.pane_batches} | {batch_id})
        panes = spark.read.schema(PANES).parquet(*(f"{out_dir}/_panes/batch_id={number}" for number in needed))
        closed = closed_windows(panes, start or 0, progress.closed or 0)
        result = build(closed)
        if fill is not None:
            ends = spark.range(start or 0, max(start or 0, progress.closed or 0))
            result = fill(result, ends.select(*window_times(F.col("id") + 1)))
        result.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        row = (progress.latest, progress.closed, list(progress.pane_batches))
        spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("overwrite").parquet(progress_path(out_dir, batch_id))

    writer = posts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, settings).start()


def progress_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/_progress/batch_id={batch_id}"


def read_progress(spark: SparkSession, out_dir: str, batch_id: int) -> Progress:
    if batch_id < 0:
        return Progress()
    row = spark.read.schema(PROGRESS).parquet(progress_path(out_dir, batch_id)).first()
    return Progress(row["latest"], row["closed"], tuple(map(tuple, row["pane_batches"])))


def advance(before: Progress, batch_id: int, first: int | None, last: int | None, delay: int) -> Progress:
    """The progress after a batch whose times run from ``first`` to ``last`` (none if it is empty)."""
    if last is None:
        return before
    latest = max(last, before.latest or last)
    closed = (latest - delay) // PANE_MICROS
    batches = [*before.pane_batches, (batch_id, last // PANE_MICROS)]
    return Progress(latest, closed, tuple(pair for pair in batches if pair[1] > closed - WIDTH))


def closed_windows(panes: DataFrame, start: int, end: int) -> DataFrame:
    """``window_start, window_end, tag, n`` of the windows that end after pane ``start`` and up to ``end``."""
    pane = F.col("pane")
    ends = F.sequence(F.greatest(pane, F.lit(start)) + 1, F.least(pane + WIDTH, F.lit(end)))
    counts = (
        panes.where(pane.between(start + 1 - WIDTH, end - 1) & (F.lit(start) < end))
        .select(F.explode(ends).alias("end"), "tag", "n")
        .groupBy("end", "tag").agg(F.sum("n").alias("n"))
    )
    return counts.select(*window_times(F.col("end")), "tag", "n")


def window_times(end: Column) -> list[Column]:
    return [trends.pane_start(end - WIDTH).alias("window_start"), trends.pane_start(end).alias("window_end")]
