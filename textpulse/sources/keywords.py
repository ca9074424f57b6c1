"""Tracked keywords and whole-word, case-insensitive mention matching.

A post mentions a keyword when its text contains the keyword, ignoring case, with
no ASCII letter, digit or underscore directly before or after it. Characters such as
'.' and '+' in a keyword match literally.

The tracked keywords are a small table kept by hand. They are turned into one pattern that
rules most texts out, and one pattern per keyword for the texts that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import trim_whitespace

_WORD = "A-Za-z0-9_"


def normalised_keywords(tracked: DataFrame) -> DataFrame:
    """Distinct keywords trimmed of white space and lower-cased: ``keyword``."""
    kw = F.lower(trim_whitespace(F.col("keyword")))
    return tracked.select(kw.alias("keyword")).where(F.col("keyword") != "").distinct()


def _escape(keyword: str) -> str:
    # Backslash before any ASCII non-alphanumeric character is a literal in Java regex.
    return "".join(
        "\\" + ch if ord(ch) < 128 and not ch.isalnum() else ch for ch in keyword
    )


def mention_pattern(keywords: list[str]) -> str:
    """Case-insensitive, word-bounded pattern matching any of ``keywords``."""
    body = "|".join(_escape(k) for k in sorted(keywords, key=lambda k: (-len(k), k)))
    return f"(?<![{_WORD}])(?iu:{body})(?![{_WORD}])"


def mentioned_keywords(text: Column, keywords: list[str]) -> Column:
    """Array of the ``keywords`` a text mentions (empty when none, null text gives empty)."""
    if not keywords:
        return F.array().cast("array<string>")
    hits = F.array_compact(
        F.array(*[F.when(text.rlike(mention_pattern([k])), F.lit(k)) for k in keywords])
    )
    return F.when(text.rlike(mention_pattern(keywords)), hits).otherwise(
        F.array().cast("array<string>")
    )


def keyword_mentions(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every post row paired with each keyword it mentions (all post columns kept)."""
    words = sorted(row["keyword"] for row in keywords.collect())
    return posts.select("*", F.explode(mentioned_keywords(F.col("text"), words)).alias("keyword"))
