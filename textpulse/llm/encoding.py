"""Token ids of whole texts, encoded word by word with a memory of the words met.

Pre-tokenizers of the byte-pair family never join text across a space that stands
before a visible character, nor across the edge of a run of letters. A text can so be
cut at such places and its parts encoded alone. Natural text repeats its words, so each
worker keeps the ids of the parts it has met and encodes only new ones.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from textpulse.llm.words import texts_of

CHUNKS = re.compile(r" (?=\S)")
MORE_SPACE = re.compile(r" (?:\s|$)")
# Latin letters; and ASCII signs and digits but for the apostrophe, which starts contractions.
LETTERS = r"[A-Za-zÀ-ÖØ-öø-ɏ]++"
SIGNS = r"[!-&(-@\[-`{-~]++"
PLAIN_CHUNK = re.compile(rf" ?(?:{LETTERS}|{SIGNS})(?:\n?(?:{LETTERS}|{SIGNS}))*\n?")
PARTS = re.compile(rf" ?{LETTERS}| ?{SIGNS}|\n")

REMEMBERED = 500_000
LONGEST_REMEMBERED = 40


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + n) for n, byte in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


class Memo(dict):
    """Values by text, computed when first asked for.

    Holds the last ``size`` to twice ``size`` texts that were asked for.
    """

    def __init__(self, compute: Callable, size: int = REMEMBERED):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, text: str):
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[text] = value
        return value


class WordwiseEncoder:
    """Encodes texts through ``encode_part``, which encodes any text whole but slowly.

    Ids are little-endian unsigned 32-bit integers in one bytes object.
    """

    def __init__(self, encode_part: Callable[[str], bytes]):
        self.encode_part = encode_part
        self.parts = Memo(encode_part, 50_000)
        self.first = Memo(self.encode_chunk, 10_000)
        self.spaced = Memo(lambda chunk: self.encode_chunk(" " + chunk))  # keys lack their space

    def encode_chunk(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() or not PLAIN_CHUNK.fullmatch(chunk):
            return self.encode_part(chunk)
        first, *others = PARTS.findall(chunk)
        if not others:
            return self.encode_part(first)
        start = self.spaced[first[1:]] if first[0] == " " else self.parts[first]
        return start + b"".join(map(self.parts.__getitem__, others))

    def encode(self, text: str) -> bytes:
        first, *spaced = CHUNKS.split(text) if MORE_SPACE.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.spaced.__getitem__, spaced))


class LibraryEncoder(WordwiseEncoder):
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Texts that spell out a special token go through the library whole, since it cuts
    such tokens out before it looks at words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.space, self.lower = self.word_form()
        super().__init__(self.encode_word)

    def word_form(self) -> tuple[str, bool]:
        """What the model gets for the space before a word, and whether it gets lower case."""
        text = " Ab"
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        form = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[-1][0]
        return form[:-2], form.endswith("ab")

    def encode_word(self, part: str) -> bytes:
        """Ids of a part; words of Latin-1 letters go straight to the library's model."""
        word = part.removeprefix(" ")
        if not (word.isalpha() and (word.isascii() or max(word) <= "ÿ")):
            return self.encode_whole(part)
        form = word.lower() if self.lower else word
        if not form.isascii():
            form = form.encode().decode("latin-1").translate(BYTE_LETTERS)
        tokens = self.model.tokenize(self.space + form if len(word) < len(part) else form)
        return array("I", [token.id for token in tokens]).tobytes()

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.encode_whole(text)
        return super().encode(text)


@functools.lru_cache(maxsize=1)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return LibraryEncoder(path)


def cut_into_pieces(docs: DataFrame, path: str, capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it into pieces of ``capacity`` ids.

    One row per piece, with the columns of ``docs`` but the text, and ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). These four replace columns of the same name. An empty or
    null text is one piece that holds ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def pieces(texts: pa.Array) -> pa.Array:
        encode = library_encoder(path).encode
        cut = []
        for value in texts_of(texts):
            ids = encode(value) + end
            cut.append([ids[at : at + width] for at in range(0, len(ids), width)])
        return pa.array(cut, pa.list_(pa.binary()))

    names = [name for name in docs.columns if name.lower() not in (text.lower(), "piece", "start", "length", "ids")]
    return (
        docs.select(*(docs[name] for name in names), F.posexplode(pieces(docs[text])).alias("piece", "ids"))
        .withColumn("start", F.col("piece").cast("long") * capacity)
        .withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    )
