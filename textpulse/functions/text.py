"""Text cleaning and tokenising as built-in column expressions.

Every function takes and returns a ``Column`` so it can be used in batch and
streaming plans alike and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space kept by the letters-only cleaning: space, tab, line feed,
# vertical tab, form feed and carriage return (Java's ``\s``).
WHITESPACE_CLASS = r" \t\n\x0B\f\r"

def _empty_tokens() -> Column:
    return F.array().cast("array<string>")


def ascii_clean(text: Column) -> Column:
    """Delete every character above U+007F, then turn each line feed into a space.

    Tabs and carriage returns stay; nothing is trimmed or case-folded.
    """
    return F.translate(F.regexp_replace(text, r"[^\x00-\x7F]", ""), "\n", " ")


def letters_clean(text: Column) -> Column:
    """Keep ASCII letters and white space, trim white space at both ends, lower-case."""
    kept = F.regexp_replace(text, rf"[^A-Za-z{WHITESPACE_CLASS}]", "")
    return F.lower(trim_whitespace(kept))


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space of all six kinds, not only spaces."""
    return F.regexp_replace(text, rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z", "")


def space_split(text: Column) -> Column:
    """Cut a text at every single space, dropping only the empty tokens at the end.

    Inner and leading empty tokens stay. A text of only spaces gives no tokens, an
    empty text gives one empty token and a null text gives null. Tabs and carriage
    returns are ordinary characters.
    """
    stripped = F.rtrim(text)
    return F.when((stripped == "") & (text != ""), _empty_tokens()).otherwise(
        F.split(stripped, " ", -1)
    )


def is_hashtag(token: Column) -> Column:
    """A hashtag starts with '#' and is longer than 3 characters, counting the '#'."""
    return token.startswith("#") & (F.length(token) > 3)


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, "\r\\z", "")
