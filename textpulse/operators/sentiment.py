"""Lexicon sentiment: stop-word removal, positive and negative word shares, labels.

For a cleaned text (see :func:`textpulse.functions.letters_clean`):

* stop removal deletes every maximal run of letters equal to a stop entry and keeps
  the white space around it, then trims; entries with anything but lower-case
  letters never match, and negation is not handled ('not good' becomes 'good');
* the filtered text is cut at single spaces; ``n`` counts tokens (empty ones too),
  ``p`` and ``q`` count tokens equal to a positive or negative entry;
* ``pos_score = (p+1)/(n+P)`` and ``neg_score = (q+1)/(n+N)``, with P and N the
  distinct entries of each list, and the label is POSITIVE only when
  ``(p+1)(n+N) > (q+1)(n+P)`` in exact integer arithmetic.

With small word lists everything is a per-row expression (hash-set lookups inside
higher-order functions): no shuffle, no Python. With lists above the literal limit
the same results come from joins against the word tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import space_split, trim_whitespace
from textpulse.sources.lexicon import Lexicon

_LETTER_RUNS = r"\b"


def _stop_letter_words(lex: Lexicon) -> list[str]:
    return [w for w in lex.literals["stop"] if re.fullmatch("[a-z]+", w)]


def in_words(variable: str, words: list[str]) -> str:
    """SQL test that ``variable`` equals one of ``words``.

    Each word is written as hex-decoded bytes, so any character is safe whatever
    the parser settings; the optimizer folds the list into one hash set. Built as
    one SQL expression, a list of thousands of words costs one call to the JVM.
    """
    if not words:
        return "false"
    items = ", ".join(f"CAST(unhex('{w.encode('utf-8').hex()}') AS STRING)" for w in words)
    return f"({variable} IN ({items}))"


def _filter_runs(df: DataFrame, text: str, out: str, stop: list[str]) -> DataFrame:
    runs = df.withColumn("_runs", F.split(F.col(text), _LETTER_RUNS, -1))
    kept = F.expr(f"array_join(transform(_runs, r -> IF({in_words('r', stop)}, '', r)), '')")
    return runs.withColumn(out, trim_whitespace(kept)).drop("_runs")


def remove_stop_words(
    df: DataFrame, lex: Lexicon, key: str, text: str = "clean_text", out: str = "filtered_text"
) -> DataFrame:
    """Add ``out``: ``text`` with stop words deleted and the result trimmed."""
    if lex.literals is not None:
        return _filter_runs(df, text, out, _stop_letter_words(lex))
    stop = (
        lex.table("stop")
        .where(F.col("word").rlike("^[a-z]+$"))
        .select(F.col("word").alias("run"), F.lit(True).alias("_stop"))
    )
    runs = df.select(key, F.posexplode(F.split(F.col(text), _LETTER_RUNS, -1)).alias("pos", "run"))
    marked = runs.join(stop, "run", "left").select(
        key, "pos", F.when(F.col("_stop"), F.lit("")).otherwise(F.col("run")).alias("run")
    )
    rebuilt = marked.groupBy(key).agg(
        trim_whitespace(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct("pos", "run"))), lambda x: x["run"]),
                "",
            )
        ).alias(out)
    )
    return df.join(rebuilt, key).select(*df.columns, out)


def _count_hits(words: list[str]) -> Column:
    return F.expr(f"CAST(size(filter(_tokens, t -> {in_words('t', words)})) AS BIGINT)")


def count_lexicon_hits(
    df: DataFrame, lex: Lexicon, key: str, text: str = "filtered_text"
) -> DataFrame:
    """Add ``n, p, q`` for the tokens of ``text`` (cut at single spaces)."""
    tokens = space_split(F.col(text))
    if lex.literals is not None:
        with_tokens = df.withColumn("_tokens", tokens)
        return with_tokens.select(
            *df.columns,
            F.size("_tokens").cast("bigint").alias("n"),
            _count_hits(lex.literals["positive"]).alias("p"),
            _count_hits(lex.literals["negative"]).alias("q"),
        )
    flags = (
        lex.words.where(F.col("list_name").isin("positive", "negative"))
        .groupBy("word")
        .agg(
            F.max(F.col("list_name") == "positive").alias("_pos"),
            F.max(F.col("list_name") == "negative").alias("_neg"),
        )
    )
    exploded = df.select(key, F.explode(tokens).alias("word"))
    counted = (
        exploded.join(flags, "word", "left")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("_pos"), 1)).alias("p"),
            F.count(F.when(F.col("_neg"), 1)).alias("q"),
        )
    )
    joined = df.join(counted, key, "left").fillna(0, ["n", "p", "q"])
    return joined.select(*df.columns, "n", "p", "q")


def add_scores(df: DataFrame, lex: Lexicon) -> DataFrame:
    """Add ``pos_score``, ``neg_score`` and ``sentiment`` from ``n, p, q``."""
    big_p = F.lit(lex.sizes["positive"]).cast("bigint")
    big_n = F.lit(lex.sizes["negative"]).cast("bigint")
    n, p, q = F.col("n"), F.col("p"), F.col("q")
    positive = (p + 1) * (n + big_n) > (q + 1) * (n + big_p)
    return df.select(
        "*",
        ((p + 1) / (n + big_p)).cast("double").alias("pos_score"),
        ((q + 1) / (n + big_n)).cast("double").alias("neg_score"),
        F.when(positive, "POSITIVE").otherwise("NEGATIVE").alias("sentiment"),
    )


def score_texts(df: DataFrame, lex: Lexicon, key: str, text: str = "clean_text") -> DataFrame:
    """Stop removal, hit counts, scores and label for cleaned texts in one plan."""
    filtered = remove_stop_words(df, lex, key, text)
    return add_scores(count_lexicon_hits(filtered, lex, key), lex)


def subtract_stop_tokens(tokens: DataFrame, lex: Lexicon) -> DataFrame:
    """Drop token rows equal to any stop entry (exact match, repeats of others kept)."""
    if lex.literals is not None:
        return tokens.where(F.expr(f"NOT {in_words('token', lex.literals['stop'])}"))
    stop = lex.table("stop").select(F.col("word").alias("token"))
    return tokens.join(stop, "token", "left_anti").select(*tokens.columns)


def dead_entries(lex: Lexicon) -> DataFrame:
    """Positive and negative entries no scored token can ever equal, with the reason."""
    scored = lex.words.where(F.col("list_name").isin("positive", "negative"))
    stop = lex.table("stop").select(F.col("word"), F.lit(True).alias("_stop"))
    reason = F.when(
        ~F.col("word").rlike("^[a-z\\t\\n\\x0B\\f\\r]*\\z"), "not_lower_letters"
    ).when(F.col("_stop") & (F.col("word") != ""), "stop_word")
    return (
        scored.join(stop, "word", "left")
        .select("list_name", "word", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
