"""Labelled corpus: raw CSV lines to examples, with bad lines set aside.

A line is ``doc_id,label,text``: the id is a 64-bit decimal integer, the label a
decimal number, and the text everything after the second comma, commas and quotes
included. Parsing never aborts: every line is either accepted or returned as a
reject with its reason, so accepted plus rejected lines are all lines, each once.
Parsing is a narrow projection; it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.hashing import split_bucket
from textpulse.functions.text import space_split, strip_trailing_cr

_ID = r"^-?[0-9]+\z"
_LABEL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _fields(lines: DataFrame, text_field: int) -> DataFrame:
    parts = F.split(strip_trailing_cr(F.col("line")), ",", text_field + 1)
    id_part = F.get(parts, 0)
    label_part = F.get(parts, 1)
    doc_id = F.when(id_part.rlike(_ID), id_part.try_cast("bigint"))
    label = F.when(label_part.rlike(_LABEL), label_part.try_cast("double"))
    reason = (
        F.when(doc_id.isNull(), "bad_id")
        .when(label.isNull(), "bad_label")
        .when(F.size(parts) <= text_field, "no_text")
    )
    return lines.select(
        "line_id",
        "line",
        doc_id.alias("doc_id"),
        label.alias("label"),
        F.get(parts, text_field).alias("text"),
        reason.alias("reason"),
    )


def parse_corpus(lines: DataFrame, text_field: int = 2) -> tuple[DataFrame, DataFrame]:
    """Split raw labelled lines into ``(accepted, rejects)``.

    ``accepted``: ``line_id, doc_id, label, text``; repeated lines and repeated
    doc_ids stay. ``rejects``: ``line_id, line, reason`` with reason ``bad_id``,
    ``bad_label`` or ``no_text``, checked in that order. Fields count from 0; the text is
    everything from ``text_field`` on, which must be 2 or more.
    """
    fields = _fields(lines, text_field)
    accepted = fields.where(F.col("reason").isNull()).select("line_id", "doc_id", "label", "text")
    rejects = fields.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return accepted, rejects


def examples(accepted: DataFrame) -> DataFrame:
    """Accepted rows with the tokens of their own text (single-space split, no cleaning)."""
    return accepted.select(
        "line_id", "doc_id", "label", space_split(F.col("text")).alias("tokens")
    )


def with_split(df: DataFrame, seed: int = 11) -> DataFrame:
    """Add ``bucket`` and the 60/40 (``train``) and 80/20 (``train80``) split flags."""
    bucket = split_bucket(F.col("doc_id"), seed=seed)
    return (
        df.withColumn("bucket", bucket)
        .withColumn("train", F.col("bucket") < 6000)
        .withColumn("train80", F.col("bucket") < 8000)
    )
