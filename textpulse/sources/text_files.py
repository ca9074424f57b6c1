"""Corpora and word lists kept as plain text files, one entry per line.

A line ends at a line feed, a carriage return or the two together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.sources.lexicon import MissingWordListError


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder: ``line_id, line``. Ids are unique and ascend within a file."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def read_word_lists(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Word lists by name (``stop``, ``positive``, ``negative``), one file or folder each: ``list_name, word``."""
    lists = []
    for name, path in paths.items():
        try:
            words = spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingWordListError(f"word list missing: {name} at {path}") from error
            raise
        lists.append(words.select(F.lit(name).alias("list_name"), F.col("value").alias("word")))
    return reduce(DataFrame.unionByName, lists)
