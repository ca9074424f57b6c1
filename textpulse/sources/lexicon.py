"""Word lists for lexicon sentiment: stop, positive and negative.

Entries are compared exactly as stored: no trimming, no case folding; comment and
empty lines count as entries. A list that is missing or empty is an error rather
than an empty set, because an empty list silently turns every text negative or
positive.

Matching strategy: the lists are counted first (one tiny aggregate). When all three
together stay under ``literal_limit`` distinct entries, the words are collected
once (their number is now known) and matched as hash-set literals inside each row,
which needs no shuffle at all. Above the limit the scoring operators fall back to
joins against the word tables, which Spark plans as broadcast or shuffle joins by
their measured size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_NAMES = ("stop", "positive", "negative")
LITERAL_LIMIT = 20_000


class MissingWordListError(ValueError):
    """Raised when one of the stop, positive or negative lists is missing or empty."""


@dataclass
class Lexicon:
    """Distinct word lists with their sizes, and the words themselves when small."""

    words: DataFrame
    sizes: dict[str, int]
    literals: dict[str, list[str]] | None = field(default=None)

    def table(self, list_name: str) -> DataFrame:
        """Distinct stored words of one list: ``word``."""
        return self.words.where(F.col("list_name") == list_name).select("word")


def lexicon_entries_table(entries: DataFrame) -> DataFrame:
    """One row per list and distinct stored word, with the number of lines holding it."""
    return entries.groupBy("list_name", "word").agg(F.count(F.lit(1)).alias("entries"))


def list_sizes(entries: DataFrame) -> dict[str, int]:
    """Distinct entries per list; raises :class:`MissingWordListError` on a missing list."""
    rows = (
        entries.where(F.col("list_name").isin(*LIST_NAMES))
        .groupBy("list_name")
        .agg(F.count_distinct("word").alias("size"))
        .collect()
    )
    sizes = {r["list_name"]: int(r["size"]) for r in rows}
    missing = [name for name in LIST_NAMES if sizes.get(name, 0) == 0]
    if missing:
        raise MissingWordListError(f"word lists missing or empty: {', '.join(missing)}")
    return sizes


def load_lexicon(entries: DataFrame, literal_limit: int = LITERAL_LIMIT) -> Lexicon:
    """Validate the three lists and prepare them for matching.

    One job collects at most ``literal_limit + 1`` distinct entries: when they all
    fit, they are the literals and give the sizes; otherwise the sizes come from an
    aggregate and matching uses the word tables.
    """
    words = entries.where(F.col("list_name").isin(*LIST_NAMES)).select("list_name", "word").distinct()
    rows = words.limit(literal_limit + 1).collect()
    if len(rows) > literal_limit:
        return Lexicon(words=words, sizes=list_sizes(entries), literals=None)
    literals: dict[str, list[str]] = {name: [] for name in LIST_NAMES}
    for row in rows:
        literals[row["list_name"]].append(row["word"])
    missing = [name for name in LIST_NAMES if not literals[name]]
    if missing:
        raise MissingWordListError(f"word lists missing or empty: {', '.join(missing)}")
    sizes = {name: len(literals[name]) for name in LIST_NAMES}
    return Lexicon(words=words, sizes=sizes, literals={k: sorted(v) for k, v in literals.items()})
