"""Hashtag trends: tag extraction, counts, top-k, sound-alike merging and sliding windows.

Plan shape, and why it scales:

* Tags come from a narrow projection of each post (clean, split, explode, filter);
  no shuffle until the first count.
* Every count is a hash aggregate with map-side partial aggregation, so a hot tag
  (for instance one pushed by a promotional account) is combined before the shuffle.
* Sliding 10-minute windows that advance by 10 seconds put each occurrence in 60
  windows. Instead of copying every occurrence 60 times, occurrences are first
  counted per 10-second pane and tag, and only the pane counts are spread over the
  60 windows and summed. Both steps partially aggregate.
* Per-window top-k uses ``row_number`` over a window partitioned by window start;
  Spark applies a group limit before the shuffle, so only k rows per window and
  partition travel.
* Sound-alike merging after top-k touches at most k rows per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.phonetic import soundex_code
from textpulse.functions.text import ascii_clean, is_hashtag, space_split

PANE = "10 seconds"
WINDOW = "10 minutes"
PANE_SECONDS = 10
WINDOW_SECONDS = 600
TOP_K = 10


def post_tokens(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of each post's ASCII-cleaned text: ``post_id, pos, token``.

    ``keep`` names extra post columns carried to every token row.
    """
    return posts.select(
        "post_id",
        *keep,
        F.posexplode(space_split(ascii_clean(F.col("text")))).alias("pos", "token"),
    )


def post_tags(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag occurrence: ``post_id, pos, tag`` plus ``keep`` columns."""
    tokens = post_tokens(posts, keep)
    return tokens.where(is_hashtag(F.col("token"))).select(
        "post_id", *keep, "pos", F.col("token").alias("tag")
    )


def placed_tags(text: Column) -> Column:
    """The hashtags of one text with their token positions, as an array of ``pos, tag``."""
    tokens = F.transform(
        space_split(ascii_clean(text)), lambda token, at: F.struct(at.cast("int").alias("pos"), token.alias("tag"))
    )
    return F.filter(tokens, lambda token: is_hashtag(token["tag"]))


def text_tags(text: Column) -> Column:
    """The hashtags of one text in order, as an array."""
    return F.filter(space_split(ascii_clean(text)), is_hashtag)


def distinct_post_tags(text: Column) -> Column:
    """The distinct hashtags of one text, sorted, as an array (no shuffle needed)."""
    return F.array_sort(F.array_distinct(text_tags(text)))


def tag_counts(tags: DataFrame, keys: Sequence[str] = ("tag",)) -> DataFrame:
    """Occurrences per key: ``*keys, n``."""
    return tags.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, key: str = "tag", k: int = TOP_K) -> DataFrame:
    """The k largest counts over the whole table: ``rank, key, n``.

    Ties are broken by the key ascending (code point order). Spark plans this as
    a take-ordered, so only k rows per partition reach the final merge.
    """
    top = counts.orderBy(F.desc("n"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc(key))
    return top.select(F.row_number().over(order).alias("rank"), key, "n")


def top_k_per_group(
    counts: DataFrame, group: Sequence[str], key: str = "tag", k: int = TOP_K
) -> DataFrame:
    """The k largest counts within each group, ranked 1..k: ``*group, rank, key, ...``."""
    order = Window.partitionBy(*group).orderBy(F.desc("n"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def merge_sound_alikes(top: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Merge ranked tags that share a Soundex code: ``*group, rank, label, n``.

    ``top`` holds ``rank, tag, n`` (at most k rows per group). The label joins a
    code's tags with '/', lowest-ranked first; n sums their counts; groups are
    re-ranked by n descending, then label ascending.
    """
    merged = (
        top.withColumn("code", soundex_code(F.col("tag")))
        .groupBy(*group, "code")
        .agg(
            F.sum("n").alias("n"),
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("rank", "tag")), asc=False),
                    lambda x: x["tag"],
                ),
                "/",
            ).alias("label"),
        )
    )
    order = (
        Window.partitionBy(*group).orderBy(F.desc("n"), F.asc("label"))
        if group
        else Window.orderBy(F.desc("n"), F.asc("label"))
    )
    return merged.select(*group, F.row_number().over(order).alias("rank"), "label", "n")


def group_by_code(counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Tag counts grouped by Soundex code: ``*group, code, n, n_spellings, label``.

    ``counts`` holds one row per group and tag with its count ``n``. The label is the
    code's most used tag, the first in order among equals.
    """
    coded = counts.withColumn("code", soundex_code(F.col("tag")))
    return coded.groupBy(*group, "code").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.min(F.struct((-F.col("n")).alias("less"), "tag"))["tag"].alias("label"),
    )


def pane_number(ts: Column, pane_seconds: int = PANE_SECONDS) -> Column:
    """Index of the ``pane_seconds``-long pane holding ``ts`` (exact integer arithmetic)."""
    micros = F.unix_micros(ts)
    step = F.lit(pane_seconds * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def window_numbers(pane: Column, window_seconds: int = WINDOW_SECONDS, pane_seconds: int = PANE_SECONDS) -> Column:
    """Pane numbers at which the sliding windows containing ``pane`` start."""
    return F.sequence(pane - (window_seconds // pane_seconds - 1), pane)


def pane_start(number: Column, pane_seconds: int = PANE_SECONDS) -> Column:
    """Start time of pane ``number``."""
    return F.timestamp_micros(number * (pane_seconds * 1_000_000))


def window_end(start: Column, window_seconds: int = WINDOW_SECONDS) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + window_seconds * 1_000_000)


def sliding_counts(
    tags: DataFrame,
    key: str = "tag",
    window_seconds: int = WINDOW_SECONDS,
    pane_seconds: int = PANE_SECONDS,
    ts: str = "ts",
) -> DataFrame:
    """Occurrences per sliding window and key: ``window_start, window_end, key, n``.

    Windows are ``[start, start + window)`` with start a multiple of the pane
    length. Panes are counted first; each pane lies inside exactly
    ``window / pane`` windows, so the pane counts are spread and summed. Sums are
    combined before they are shuffled by window and key.
    """
    panes = tags.groupBy(pane_number(F.col(ts), pane_seconds).alias("_pane"), key).agg(
        F.count(F.lit(1)).alias("n")
    )
    numbers = panes.select(
        F.explode(window_numbers(F.col("_pane"), window_seconds, pane_seconds)).alias("_w"), key, "n"
    )
    counts = numbers.groupBy("_w", key).agg(F.sum("n").alias("n"))
    return counts.withColumn("window_start", pane_start(F.col("_w"), pane_seconds)).select(
        "window_start", window_end(F.col("window_start"), window_seconds).alias("window_end"), key, "n"
    )


def window_totals(sliding: DataFrame) -> DataFrame:
    """Distinct keys and occurrences per window: ``window_start, window_end, topics, occurrences``."""
    return sliding.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("topics"), F.sum("n").alias("occurrences")
    )


def window_top_tags(sliding: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k tags per window: ``window_start, window_end, rank, tag, n``."""
    top = top_k_per_group(sliding, ["window_start", "window_end"], "tag", k)
    return top.select("window_start", "window_end", "rank", "tag", "n")


def window_top_merged(sliding: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per window, the top k tags merged by sound, with the window's topic total.

    Topics are counted and tags ranked apart: counts combine before the shuffle, and of
    every task and window only k ranked tags travel.
    """
    group = ["window_start", "window_end"]
    topics = sliding.groupBy(*group).agg(F.count("n").alias("topics"))  # reads n, so that both sides share the counts
    ranked = top_k_per_group(sliding, group, "tag", k).join(topics, group)
    merged = merge_sound_alikes(ranked, [*group, "topics"])
    return merged.select(*group, "topics", "rank", "label", "n")


def window_top_codes(sliding: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per window, the k largest sound-alike groups counted over all spellings."""
    group = ["window_start", "window_end"]
    coded = group_by_code(sliding, group)
    top = top_k_per_group(coded, group, "code", k)
    return top.select(*group, "rank", "code", "n", "n_spellings", "label")


def report_lines(merged: DataFrame) -> DataFrame:
    """Text lines of the trend report: ``window_end, line_no, line``.

    Line 0 of each window is a header with its topic total; then one
    ``<label> (<n> tweets)`` line per merged group in rank order. Every merged row
    yields its own line, and the rank-1 row also the header, in one pass.
    """
    header = F.struct(
        F.lit(0).alias("line_no"),
        F.format_string("Popular topics out of %d total topics received:", "topics").alias("line"),
    )
    group = F.struct(
        F.col("rank").alias("line_no"),
        F.format_string("%s (%d tweets)", "label", "n").alias("line"),
    )
    lines = F.when(F.col("rank") == 1, F.array(header, group)).otherwise(F.array(group))
    return merged.select("window_end", F.explode(lines).alias("l")).select(
        "window_end", F.col("l.line_no").alias("line_no"), F.col("l.line").alias("line")
    )
