"""Texts of Arrow columns and their words."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

DIGITS, SMALL, CAPITAL = range(48, 58), range(97, 123), range(65, 91)
#: Lower case for A-Z; a space for every other ASCII character but digits and small letters.
WORD_BYTES = bytes(
    byte + 32 if byte in CAPITAL else byte if byte >= 128 or byte in DIGITS or byte in SMALL else 32
    for byte in range(256)
)
#: A space for everything but ASCII signs.
SIGN_BYTES = bytes(byte if 32 < byte < 127 and WORD_BYTES[byte] == 32 else 32 for byte in range(256))


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one by one; null is the empty text."""
    for start in range(0, len(column), 500):
        for text in column.slice(start, 500).to_pylist():
            yield text or ""


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(WORD_BYTES).split()


def signs_of(text: str) -> list[bytes]:
    """Runs of ASCII punctuation."""
    return text.encode().translate(SIGN_BYTES).split()
