"""Column expressions shared by batch and streaming plans."""

from textpulse.functions.hashing import sparse_entries, split_bucket
from textpulse.functions.ngrams import grams_of_order, word_ngrams
from textpulse.functions.phonetic import SOUNDEX_CODE_LIMIT, soundex_code
from textpulse.functions.text import (
    ascii_clean,
    is_hashtag,
    letters_clean,
    space_split,
    strip_trailing_cr,
    trim_whitespace,
)

__all__ = [
    "SOUNDEX_CODE_LIMIT",
    "ascii_clean",
    "grams_of_order",
    "is_hashtag",
    "letters_clean",
    "soundex_code",
    "space_split",
    "sparse_entries",
    "split_bucket",
    "strip_trailing_cr",
    "trim_whitespace",
    "word_ngrams",
]
