"""Personal data against plain patterns and invented people."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from textpulse.llm import personal_data, queries

RANDOM = random.Random(8)


def plain_values(text: str) -> list[tuple[str, int, int]]:
    """The same patterns without regard to speed, and the card check written out."""

    def card(value):
        digits = [int(c) for c in value if c.isdigit()]
        total = sum(d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(p) <= 255 for p in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 8 <= sum(c.isdigit() for c in value) <= 15),
    }
    return [(kind, *m.span()) for kind, (form, valid) in kinds.items() for m in re.finditer(form, text, re.ASCII) if valid(m[0])]


def test_values_equal_the_plain_patterns():
    pieces = ["a", "b.c", "@", "@", ".", "-", "_", "+", "1", "25", "255", "256", "0", " ", "(", ")", "4111111111111111",
              "4111 1111 1111 1111", "é", "\n", "10.0.0.1", "+1 (555) 010-9999", "x@y.zz"]
    for _ in range(30000):
        text = "".join(RANDOM.choices(pieces, k=RANDOM.randint(1, 25)))
        assert personal_data.find_values(text) == plain_values(text), text


@pytest.mark.parametrize("text", ["a" * 500_000, "1" * 500_000, "1." * 250_000, "+1" + " " * 500_000, "a@" * 250_000, "0" * 9000 + ".1.1.1"])
def test_very_long_runs_take_no_longer(text):
    personal_data.find_values(text + " @+")


def documents(spark):
    """Made-up people and numbers: one surname stands only near one phone number, another near two."""
    rows = []
    for n in range(12):
        talk = " ".join(RANDOM.choices("red green blue black white".split(), k=12))
        rows.append((f"{talk} Krasnov on +1 555 010 7777 {talk[::-1][:9]}x{n}", "k"))
        rows.append((f"{talk} miller at m{n}@example.com today", "m"))
        rows.append((f"{talk} krasnovs and {talk}", "clean"))
    rows += [("gone lorimer rang +1 555 010 8888 late", "copy")] * 40  # one text, however often
    rows += [(None, "null"), ("", "empty"), ("Krasnov alone", "clean"), ("+1 555 010 7777", "k")]
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, spans string")


def test_words_that_reveal_a_value_are_hidden_with_it(spark):
    docs = documents(spark).withColumnRenamed("spans", "digest")
    got = personal_data.hide_personal_data(docs)
    assert got.columns == ["doc_id", "text", "digest", "spans"]
    before = {row["doc_id"]: row["text"] for row in docs.collect()}
    for row in got.collect():
        text, old = row["text"], before[row["doc_id"]]
        kinds = [span["kind"] for span in row["spans"]]
        if row["digest"] in ("clean", "null", "empty"):
            assert text == old and kinds == []
        elif row["digest"] == "copy":
            assert text == "gone lorimer rang [phone] late" and kinds == ["phone"]
        elif row["digest"] == "m":
            assert "miller at [email] today" in text and kinds == ["email"]
        elif old != "+1 555 010 7777":
            assert "Krasnov" not in text and "[phone]" in text
            assert [old[s["start"] : s["end"]] for s in row["spans"]][:2] == ["+1 555 010 7777", "Krasnov"]
    assert personal_data.hide_personal_data(docs.limit(0)).count() == 0


def test_spans_of_the_small_tables(spark, sf_small):
    texts = {row["doc_id"]: row["text"] or "" for row in queries.documents(spark, sf_small).collect()}
    rows = queries.personal_data_spans(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        values = plain_values(texts[row["doc_id"]])
        listed = ",".join(":".join(map(str, value)) for value in values)
        assert row["base_sha256"] == sha256(listed.encode()).hexdigest() and row["spans"].startswith(listed)
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [[v[0] for v in values].count(k) for k in personal_data.KINDS]
