"""Shared pieces of the streaming jobs: the post source, de-duplication, sinks, triggers.

Sources are folders where post files land. Every stream reads them with the
declared schema, and every query keeps its progress in a checkpoint folder, so a
query stopped after any micro-batch resumes where it left off. ``foreachBatch`` writers
put each micro-batch in its own folder with overwrite, so a batch replayed after a
failure rewrites the same rows instead of adding them twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from textpulse.sources.passed_on import PassedOnPosts
from textpulse.sources.posts import merge_once
from textpulse.sources.tables import FEED_POSTS

WATERMARK_SECONDS = 600
TRIGGER = "10 seconds"


@dataclass(frozen=True)
class StreamSettings:
    """How a stream is read and triggered.

    ``file_glob`` limits the source folder to matching file names;
    ``max_files_per_trigger`` bounds each micro-batch; ``available_now`` processes
    everything that has landed and stops (backfills and tests), otherwise the
    query triggers every ``trigger_interval``. Windows close ``watermark_seconds`` behind
    the latest post; with ``by_arrival`` they follow the time of arrival instead.
    """

    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    available_now: bool = False
    trigger_interval: str = TRIGGER
    watermark_seconds: int = WATERMARK_SECONDS
    by_arrival: bool = False


def read_posts(spark: SparkSession, input_dir: str, settings: StreamSettings) -> DataFrame:
    """Landed post files of ``input_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(FEED_POSTS)
    if settings.file_glob:
        reader = reader.option("pathGlobFilter", settings.file_glob)
    if settings.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_trigger)
    return reader.parquet(input_dir)


def once_per_post_sink(
    stream: DataFrame,
    build: Callable[[DataFrame], DataFrame] | None,
    root: str,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start ``stream`` so that each post is passed on once, as its first delivery.

    Every micro-batch is merged with :func:`textpulse.sources.posts.merge_once`:
    earliest-received copy per post within the batch, posts passed on by earlier
    batches left out (at any delay), ``build`` applied, outputs written per batch
    and recorded in a ledger so a replayed batch changes nothing.
    """
    spark = stream.sparkSession
    passed_on = PassedOnPosts(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_once(spark, batch, batch_id, root, build, passed_on)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, settings).start()


def with_trigger(writer: DataStreamWriter, settings: StreamSettings) -> DataStreamWriter:
    if settings.available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=settings.trigger_interval)


def read_batch_folders(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All rows written by a per-batch folder sink (the batch column dropped)."""
    return spark.read.schema(schema).parquet(f"{out_dir}/batch_id=*")


def finish(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
