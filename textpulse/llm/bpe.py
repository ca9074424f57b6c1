"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

For every prefix of a word, exactly one vocabulary token can end its encoding. An automaton
over the vocabulary lists the tokens that end at each byte; of these, the right one is the
one that may follow the last token of the prefix before it. Whether two tokens may stand
side by side follows from the merge ranks alone. Following the last tokens backwards gives
the ids, in time linear in the text however long a word is.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textpulse.llm.encoding import BYTE_LETTERS, Memo, WordwiseEncoder
from textpulse.llm.words import texts_of

#: How the byte-level vocabulary splits text into words before merging.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NEVER = 1 << 60


class PrefixEncoder(WordwiseEncoder):
    """Encoder and decoder of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letter_bytes = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.bytes_of = {n: bytes(letter_bytes[x] for x in token) for token, n in self.ids.items()}
        self.bytes_of |= {n: token.encode() for token, n in self.special.items()}
        self.ranks: dict[tuple[str, str], int] = {}
        self.parts_of: dict[str, tuple[str, str]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[left, right] = rank
            self.parts_of.setdefault(left + right, (left, right))
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            if len(token) == 1 or token in self.parts_of:
                self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.edges = Memo(self.edge_tokens, 100_000)
        self.pairs = Memo(lambda pair: self.may_follow(*pair))
        specials = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_pattern = re.compile(f"({specials})") if specials else None
        super().__init__(self.encode_words)

    def edge_tokens(self, key: tuple[str, int]) -> list[tuple[str, int]]:
        """The tokens at the right (side 1) or left (side 0) edge while a token is merged together.

        With each comes the rank of the merge that uses it up.
        """
        token, side = key
        edge, used_up = [(token, NEVER)], NEVER
        while token in self.parts_of:
            used_up = self.ranks[self.parts_of[token]]
            token = self.parts_of[token][side]
            edge.append((token, used_up))
        return edge

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the joined text leaves both tokens as they are.

        It does not if two tokens that meet at the border merge before either is used up by
        its own side. Of equal merges, the leftmost comes first.
        """
        for a, a_used in self.edges[left, 1]:
            for b, b_used in self.edges[right, 0]:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's byte letters."""
        if word in self.parts_of or len(word) == 1:
            return [self.ids[word]]
        last: list[str] = [""] * (len(word) + 1)
        for end, token in self.automaton.iter(word):
            start = end + 1 - len(token)
            if not last[end + 1] and (not start or last[start] and self.pairs[last[start], token]):
                last[end + 1] = token
        ids, at = [], len(word)
        while at:
            ids.append(self.ids[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def encode_words(self, text: str) -> bytes:
        out = array("I")
        for word in WORD_PATTERN.findall(text):
            out.extend(self.encode_word(word.encode().decode("latin-1").translate(BYTE_LETTERS)))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens spelt out count as such."""
        if not any(token in text for token in self.special):
            return super().encode(text)
        parts = self.special_pattern.split(text)
        return b"".join(
            array("I", [self.special[part]]).tobytes() if part in self.special else self.encode_words(part)
            for part in parts
        )

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def prefix_encoder(path: str) -> PrefixEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return PrefixEncoder(path)


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` (array of ids) and ``decoded`` (the text that these ids give back).

    A null text counts as empty. Columns already named so are replaced.
    """

    @F.arrow_udf("tokens array<int>, decoded string")
    def coded(texts: pa.Array) -> pa.Array:
        coder = prefix_encoder(path)
        tokens, decoded = [], []
        for value in texts_of(texts):
            ids = array("i", coder.encode(value))
            tokens.append(ids)
            decoded.append(coder.decode(ids))
        offsets = array("i", [0])
        flat = array("i")
        for ids in tokens:
            flat.extend(ids)
            offsets.append(len(flat))
        values = pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)])
        lists = pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), len(offsets), [None, pa.py_buffer(offsets)]), values)
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["tokens", "decoded"])

    return docs.withColumns({"tokens": (both := coded(docs[text]))["tokens"], "decoded": both["decoded"]})
