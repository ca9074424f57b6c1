"""Sound-alike keys.

American Soundex as Spark implements it, applied after deleting every character
that is not an ASCII letter. Spark's ``soundex`` returns its input unchanged when the
first character is not a letter (so ``#Hello`` would stay ``#Hello``); stripping
first gives ``H400``. A term without letters gets the empty code.

The code space is bounded: a letter followed by three digits 1-6 or padding zeros,
at most 26 * 259 + 1 = 6,735 values including the empty code. Tables keyed by code
therefore have a proven size bound and may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SOUNDEX_CODE_LIMIT = 26 * (1 + 6 + 36 + 216) + 1


def soundex_code(term: Column) -> Column:
    """Soundex code of ``term`` with non-letters deleted first; '' when no letters."""
    return F.soundex(F.regexp_replace(term, "[^A-Za-z]", ""))
