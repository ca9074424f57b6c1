"""Numbers for the rows of a large table in a global order, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.session import ensure_checkpoint_dir

#: ``monotonically_increasing_id`` keeps the partition above this many bits.
PARTITION_BITS = 33


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe from lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(df: DataFrame, keys: list[Column | str], column: str) -> tuple[DataFrame, int]:
    """Add ``column``, the row's number from 0 in the order of ``keys``; also return the row count.

    Rows are range-partitioned and sorted by the keys, so hot key values need a further key
    that tells their rows apart. Rows equal in all keys are numbered in any order. Only one
    count per partition reaches the driver. A column already named so is replaced.
    """
    spark = df.sparkSession
    df = df.drop(column)
    place, part, first = (free_name(df, name) for name in ("place", "part", "first"))
    placed = cut_lineage(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(place, F.monotonically_increasing_id())
    ).withColumn(part, F.shiftright(place, PARTITION_BITS))
    counts = sorted((row[0], row[1]) for row in placed.groupBy(part).count().collect())
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total - (number << PARTITION_BITS)))
        total += count
    offsets = spark.createDataFrame(starts, f"{part} long, {first} long")
    numbered = placed.join(F.broadcast(offsets), part).withColumn(column, F.col(place) + F.col(first))
    return numbered.drop(place, part, first), total
