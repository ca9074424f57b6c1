"""Which posts earlier batches have already passed on.

Every merged batch adds one table of its post ids. As soon as ``FAN`` tables have piled up,
they are joined into one larger table, ``FAN`` of these into a still larger one, and so on.
The number of merged batches alone tells which tables hold all ids, so a batch opens a
handful of tables however many came before it, and nothing has to be deleted: tables that
were joined are no longer read, and may be removed at any time.

A batch does its work in this order: result, ids, joined tables, and last its marks. One
that was interrupted does all of it again and replaces what it had written.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of one size that are joined into the next larger one.
FAN = 16
#: Post ids grow with time. Ids equal above this many bits are read together: some hours'
#: worth where an id starts with its milliseconds. There are at most 2**18 such ranges.
ID_RANGE_BITS = 46
IDS = "post_id bigint, id_range bigint, seen_in bigint"


def live_tables(merges: int) -> list[tuple[int, int]]:
    """Level and number of the tables that together hold the ids of the first ``merges`` batches."""
    tables, level = [], 0
    while merges:
        merges, single = divmod(merges, FAN)
        tables += [(level, merges * FAN + n) for n in range(single)]
        level += 1
    return tables


class PassedOnPosts:
    """The ids that the batches merged under ``root`` have passed on. One job at a time adds to them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def table(self, level: int, number: int) -> str:
        return f"{self.root}/_seen/level={level}/number={number}"

    def exists(self, path: str) -> bool:
        try:
            self.spark.read.schema("batch_id long").parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def has_merged(self, batch_id: int) -> bool:
        return self.exists(f"{self.root}/_batches/batch_id={batch_id}")

    @cached_property
    def merges(self) -> int:
        """How many batches are merged: their marks are numbered from 0 without a gap."""
        bound = 1
        while self.exists(f"{self.root}/_merges/number={bound - 1}"):
            bound *= 2
        return bisect_left(range(bound), True, key=lambda n: not self.exists(f"{self.root}/_merges/number={n}"))

    def ids_near(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """``post_id`` of posts passed on by other batches, from the id ranges of ``posts`` on.

        Tables are sorted by id, so Parquet skips what lies outside these ranges. A batch
        of new posts and a few late ones touches one or two; for one that touches more
        than ten, everything between its first and last range is read.
        """
        ranges = [row[0] for row in posts.select(id_range()).distinct().collect()]
        paths = [self.table(*table) for table in live_tables(self.merges)]
        if not paths:
            return self.spark.createDataFrame([], "post_id bigint")
        seen = self.spark.read.schema(IDS).parquet(*paths)
        return seen.where(F.col("id_range").isin(ranges) & (F.col("seen_in") != batch_id)).select("post_id")

    def add(self, posts: DataFrame, batch_id: int) -> None:
        """Keep the ids of ``posts``, join tables that have piled up, and mark the batch as merged."""
        ids = posts.select("post_id", id_range().alias("id_range"), F.lit(batch_id).cast("long").alias("seen_in"))
        ids.sortWithinPartitions("post_id").write.mode("overwrite").parquet(self.table(0, self.merges))
        level, number = 1, self.merges + 1
        while number % FAN == 0:
            number //= FAN
            parts = [self.table(level - 1, part) for part in range((number - 1) * FAN, number * FAN)]
            joined = self.spark.read.schema(IDS).parquet(*parts)
            ordered = joined.repartitionByRange("post_id").sortWithinPartitions("post_id")
            ordered.write.mode("overwrite").parquet(self.table(level, number - 1))
            level += 1
        mark = self.spark.range(batch_id, batch_id + 1, numPartitions=1).withColumnRenamed("id", "batch_id")
        mark.write.mode("overwrite").parquet(f"{self.root}/_merges/number={self.merges}")
        mark.write.mode("overwrite").parquet(f"{self.root}/_batches/batch_id={batch_id}")
        self.merges += 1


def id_range() -> Column:
    return F.shiftright("post_id", ID_RANGE_BITS)
