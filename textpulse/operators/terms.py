"""Sound-alike matching over an ordered term list.

Two terms sound alike when their Soundex codes are equal and not empty. Instead of
comparing every pair of terms, terms are keyed by code: the earliest term of each
code is found with one aggregate and joined back on the code. The per-code table
has at most ``SOUNDEX_CODE_LIMIT`` rows whatever the input size, so it is broadcast
and the join needs no shuffle of the terms.

Member lists are built in two steps so that a huge code group (for instance the
empty code of all letterless terms) is first cut into id ranges and joined
partially in parallel; the final step only concatenates a few partial strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.phonetic import soundex_code

MEMBER_CHUNK = 4096


def term_codes(terms: DataFrame) -> DataFrame:
    """``term_id, term, code`` for every non-null term."""
    return terms.where(F.col("term").isNotNull()).select(
        "term_id", "term", soundex_code(F.col("term")).alias("code")
    )


def first_per_code(coded: DataFrame) -> DataFrame:
    """The earliest term of each non-empty code: ``code, first_id, first_term``."""
    first = F.min(F.struct(F.col("term_id").alias("id"), F.col("term").alias("t")))
    return (
        coded.where(F.col("code") != "")
        .groupBy("code")
        .agg(first["id"].alias("first_id"), first["t"].alias("first_term"))
    )


def sound_alike_links(coded: DataFrame) -> DataFrame:
    """Each term with an earlier sound-alike, linked to the earliest one of all."""
    firsts = F.broadcast(first_per_code(coded))
    return (
        coded.join(firsts, "code")
        .where(F.col("term_id") != F.col("first_id"))
        .select("first_id", "first_term", "term_id", "term")
    )


def sound_alike_survivors(coded: DataFrame) -> DataFrame:
    """Terms with no earlier sound-alike: all empty-code terms and each code's first."""
    firsts = F.broadcast(first_per_code(coded).select("code", "first_id"))
    joined = coded.join(firsts, "code", "left")
    keep = (F.col("code") == "") | (F.col("term_id") == F.col("first_id"))
    return joined.where(keep).select("term_id", "term", "code")


def sound_alike_clusters(coded: DataFrame, chunk: int = MEMBER_CHUNK) -> DataFrame:
    """Per code: ``code, survivor, members, n_terms``.

    ``members`` joins the code's terms with '/' in term_id order, repeats kept;
    ``survivor`` is the earliest term. Terms are first joined per (code, id chunk)
    with partial aggregation, then the chunks are concatenated in order.
    """
    partial = coded.groupBy("code", F.floor(F.col("term_id") / chunk).alias("chunk")).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("term_id", "term"))), lambda x: x["term"]
            ),
            "/",
        ).alias("part"),
        F.count(F.lit(1)).alias("k"),
        F.min(F.struct(F.col("term_id").alias("id"), F.col("term").alias("t"))).alias("first"),
    )
    return partial.groupBy("code").agg(
        F.min("first")["t"].alias("survivor"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("chunk", "part"))), lambda x: x["part"]),
            "/",
        ).alias("members"),
        F.sum("k").alias("n_terms"),
    )
