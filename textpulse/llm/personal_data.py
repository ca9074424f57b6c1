"""Personal data in texts: where it stands, and the words that give it away.

E-mail and IP addresses, card and phone numbers are found by their form. Removing them is
not enough where other words tell whose they were: if "krasnov" stands in the corpus only near
one phone number, the name alone reveals that number. How much a word t reveals of a value
c is the information that they share, log2 p(c,t)/(p(c)p(t)). What stays open about c for a
reader who sees t is its own information less that, -log2 p(c|t): no bit if t never occurs
without c, one bit if it does so half of the time. Words that leave less open than a limit
are generalised, or removed, in the texts that hold the value.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.ordering import free_name
from textpulse.llm.term_counts import term_counts
from textpulse.llm.words import texts_of
from textpulse.session import run_dir

# A run of characters that cannot start a match as a whole cannot do so further on: matches
# start with a run, or where the match before them has ended.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = re.compile(rf"(?<!{LOCAL}){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_REST = re.compile(rf"{LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {capital: capital + 32 for capital in range(65, 91)}

KINDS = ["email", "ip", "card", "phone"]
#: Words taken on either side of a value, and the distinct surroundings that make a link certain.
NEIGHBOURS = 5
LEAST_SURROUNDINGS = 3
#: A word is generalised if it occurs near the value at least this share of the time (one bit
#: stays open), and removed from the second share on.
GENERALISE, REMOVE = 0.5, 0.9
HIDDEN = "text string, spans array<struct<kind: string, start: long, end: long>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while match := EMAIL_REST.match(text, at) or EMAIL.search(text, at):
        yield match.span()
        at = match.end()


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_values(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all personal data in a text, by kind and place."""
    found = []
    if "@" in text:
        found += [("email", *span) for span in emails(text)]
    for match in IP.finditer(text):
        if all(int(part.lstrip("0")[:4] or 0) < 256 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = digits_of(match[0]) if len(match[0]) > 15 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def value_key(kind: str, value: str) -> str:
    """One spelling for a value: no letter case, and only the digits of a number."""
    return f"{kind}:{value.translate(LOWER) if kind in ('email', 'ip') else digits_of(value)}"


def open_words(text: str, values: list[tuple[str, int, int]]) -> list[tuple[int, int, str]]:
    """Start, end and lower case of all words that are no part of a value."""
    words = [(*match.span(), match[0].translate(LOWER)) for match in WORD.finditer(text)]
    starts, ends = [start for start, _, _ in words], [end for _, end, _ in words]
    hidden = {n for _, start, end in values for n in range(bisect_right(ends, start), bisect_left(starts, end))}
    return [word for n, word in enumerate(words) if n not in hidden]


def neighbours(docs: DataFrame) -> DataFrame:
    """``digest, value, term, surroundings``: the words near each value, once per text and value."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts_of(batch.column(0)):
                if not (values := find_values(text)):
                    continue
                digest, words, seen = md5(text.encode()).digest(), open_words(text, values), set()
                starts = [start for start, _, _ in words]
                for kind, start, end in values:
                    value, at = value_key(kind, text[start:end]), bisect_left(starts, start)
                    near = [word for _, _, word in words[max(0, at - NEIGHBOURS) : at + NEIGHBOURS]]
                    around = md5(" ".join(near).encode()).digest()
                    rows += [(digest, value, term, around) for term in set(near) if (value, term) not in seen]
                    seen.update((value, term) for term in near)
                    rows.append((digest, value, None, None))
            types = [pa.binary(), pa.string(), pa.string(), pa.binary()]
            columns = list(zip(*rows)) or [()] * 4
            names = ["digest", "value", "term", "surroundings"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.mapInArrow(find, "digest binary, value string, term string, surroundings binary")


def revealing_words(near: DataFrame, corpus: DataFrame) -> DataFrame:
    """``value, term, share``: words that stand near a value at least ``GENERALISE`` of the times they occur.

    ``near`` comes from :func:`neighbours`, ``corpus`` counts the documents of every term. Copies
    of a text repeat its surroundings, so however many there are, they make no link certain.
    """
    together = (
        near.where("term IS NOT NULL")
        .groupBy("value", "term", "surroundings").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("surroundings"))
        .where(F.col("surroundings") >= LEAST_SURROUNDINGS)
    )
    share = F.col("n") / F.col("docs")
    counted = together.join(corpus.select("term", "docs"), "term")
    return counted.select("value", "term", share.alias("share")).where(F.col("share") >= GENERALISE)


def hide(text: str, values: list[tuple[str, int, int]], telling: dict[str, float]) -> tuple[str, list]:
    """The text without personal data and telling words, and the spans of both."""
    words = [(start, end, telling[word]) for start, end, word in open_words(text, values) if word in telling] if telling else []
    general = [("generalised", start, end) for start, end, share in words if share < REMOVE]
    spans = values + general + [("removed", start, end) for start, end, share in words if share >= REMOVE]
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end <= at:
            continue
        if kind == "generalised":
            kind = "number" if text[start:end].isdigit() else "name" if text[start].isupper() else "word"
        parts += [text[at : max(at, start)], "" if kind == "removed" else f"[{kind}]"]
        at = end
    return "".join(parts) + text[at:], spans


def hide_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and the words that reveal it replaced, and where these stood.

    A value becomes its kind in brackets, a word that is generalised ``[name]``,
    ``[number]`` or ``[word]``; removed words leave nothing. ``spans`` lists kind, start and
    end (in characters of the old text, end exclusive), by kind as in ``KINDS``, then
    ``generalised`` and ``removed``. It replaces a column of that name. Null texts stay null,
    have no spans and count as empty. Every row stays, repeated ones too.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "personal-data")
    texts = docs.select(docs[text].cast("string").alias("text"))
    neighbours(texts).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    telling = revealing_words(near, term_counts(texts, []))
    digest, words, out = (free_name(docs, name) for name in ("digest", "words", "hidden"))
    (
        near.where("term IS NULL").select("digest", "value").distinct()
        .join(telling, "value")
        .groupBy("digest", "term").agg(F.max("share").alias("share"))
        .groupBy(F.col("digest").alias(digest)).agg(F.collect_list(F.struct("term", "share")).alias(words))
        .write.parquet(f"{folder}/words")
    )
    # Written out, this table has a known size: Spark sends it to all tasks only if it is small.
    by_text = spark.read.parquet(f"{folder}/words")

    @F.arrow_udf(HIDDEN)
    def hidden(texts: pa.Array, telling: pa.Array) -> pa.Array:
        clean, kinds, starts, ends, edges = [], [], [], [], [0]
        for value, words in zip(texts, telling):
            whole = value.as_py()
            known = {word["term"]: word["share"] for word in words.as_py() or ()}
            shown, spans = hide(whole or "", find_values(whole or ""), known)
            clean.append(None if whole is None else shown)
            for column, values in zip((kinds, starts, ends), zip(*spans)):
                column += values
            edges.append(len(kinds))
        columns = [pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
        spans = pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays(columns, ["kind", "start", "end"]))
        return pa.StructArray.from_arrays([pa.array(clean, pa.string()), spans], ["text", "spans"])

    keyed = docs.withColumn(digest, F.unhex(F.md5(docs[text].cast("binary"))))
    joined = keyed.join(by_text, digest, "left").withColumn(out, hidden(F.col(f"`{text}`").cast("string"), F.col(words)))
    return joined.select(
        *(
            F.col(out)["text"].alias(name) if name.lower() == text.lower() else F.col(f"`{name}`")
            for name in docs.columns
            if name.lower() != "spans"
        ),
        F.col(out)["spans"].alias("spans"),
    )
