"""Rule-based quality filter: a table of thresholds compiled into one projection.

All measures are built from Spark's own functions and read the whole text. Words are runs
of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
#: Frequent function words of the languages below: English, French, German and Spanish.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "a an and are as at be by for from has have he in is it its not of on or that the they this to was were will with you "
    "au aux avec ce ces dans de des du elle en est et il je la le les leur mais ne nous on ou par pas pour que qui sa se ses "
    "son sont sur un une vous "
    "aber als am auch auf aus bei das dem den der die durch ein eine einen einer es für hat ich im ist mit nach nicht noch "
    "nur oder sich sie sind so und von vor war wie wir zu zum zur "
    "al como con del el ella era es esta este fue ha las lo los más me mi muy no nos para pero por si sin sobre su sus también "
    "todo una uno y ya"
).split()


class Rule(NamedTuple):
    """A text of ``min_words`` or more fails when ``measure`` lies below ``low`` or above ``high``.

    With ``languages``, the rule holds only for documents whose ``lang`` is one of them.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0
    languages: tuple[str, ...] = ()


RULES = (
    Rule("mean_word_length", 2, 20),
    Rule("symbol_ratio", high=0.25),
    Rule("exclamation_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.03, min_words=20, languages=STOP_WORD_LANGUAGES),
    Rule("duplicate_line_ratio", high=0.5),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in a struct ``doc``, beside the measures of its text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_exclamations``;
    ``n_stop_words``; ``n_lines`` (lines with a word); ``n_dup_lines`` (of these, equal to an
    earlier one); ``n_repeat_words`` (words in windows of five words that occur at least
    twice in the text). A null text has none of anything. Windows are compared by a 64-bit
    hash.
    """
    windows = F.transform(
        "words", lambda word, at: F.xxhash64(word, *(F.get("words", at + step) for step in range(1, WINDOW)))
    )
    sorted_windows = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("key"), at.alias("at"))))
    repeats = F.transform(
        "sorted_windows",
        lambda window, at: F.when(
            (window["key"] == F.get("sorted_windows", at - 1)["key"])
            | (window["key"] == F.get("sorted_windows", at + 1)["key"]),
            window["at"],
        ),
    )
    gaps = F.transform(
        "repeats", lambda start, at: F.least(F.lit(WINDOW), F.get("repeats", at + 1) - start)
    )  # least() passes over the null after the last start
    return (
        docs.select(F.struct(*(docs[name] for name in docs.columns)).alias("doc"), F.coalesce(docs[text], F.lit("")).alias("body"))
        .withColumns(
            {
                "words": F.array_remove(F.split("body", SPACE), ""),
                "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
            }
        )
        .withColumn("windows", F.slice(windows, 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
        .withColumn(
            "sorted_windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), sorted_windows)
        )
        .withColumn("repeats", F.sort_array(F.filter(repeats, lambda at: at.isNotNull())))
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.length("body") - F.length(F.regexp_replace("body", "!+", ""))).cast("long").alias("n_exclamations"),
            F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0))
            .cast("long")
            .alias("n_repeat_words"),
        )
    )


def ratios() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "exclamation_ratio": F.col("n_exclamations") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / lines,
    }


def out_of_bounds(value: Column, rule: Rule) -> Column:
    below = F.lit(False) if rule.low is None else value < rule.low
    return below if rule.high is None else below | (value > rule.high)


def applies(rule: Rule, docs: DataFrame) -> Column:
    """Whether a rule holds for a document. One of unknown language has only the rules for all languages."""
    enough = F.col("n_words") >= rule.min_words
    if not rule.languages:
        return enough
    if "lang" not in docs.columns:
        return F.lit(False)
    # Codes such as en-GB name a language and a region.
    language = F.lower(F.substring_index(F.col("doc.lang").cast("string"), "-", 1))
    return enough & F.coalesce(language.isin(*rule.languages), F.lit(False))


def score_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Measures of every document with ``base_failed``, ``failed_rules`` and ``kept``.

    The base check asks for ``min_words`` words and at most ``max_repeat_percent`` percent of
    them in repeated windows. ``kept`` holds when it passes and no rule fails. The original
    columns stay together in the struct ``doc``, so any name may occur among them.
    """
    values = ratios()
    failed = [F.when(applies(rule, docs) & out_of_bounds(values[rule.measure], rule), rule.measure) for rule in rules]
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        measured(docs)
        .withColumns({"base_failed": base_failed, "failed_rules": F.array_compact(F.array(*failed))})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass, unchanged.

    A plain filter would be pushed below the projections that hold the word lists, and these
    would be built again for every word. Generators are not moved.
    """
    return score_quality(docs).select(F.inline(F.when(F.col("kept"), F.array("doc"))))
