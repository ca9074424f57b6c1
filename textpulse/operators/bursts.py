"""Changes in sliding-window counts: starting bursts, and counts that late posts correct.

Both count 10-second panes first. Corrections spread the pane counts over the windows, like
:func:`textpulse.operators.trends.sliding_counts`; bursts look only at windows where a count changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.operators.trends import PANE_SECONDS, WINDOW_SECONDS, pane_number, pane_start, window_end, window_numbers

HISTORY_SECONDS = 3 * 3600


def burst_starts(
    tags: DataFrame,
    first_ts: DataFrame,
    least: int = 5,
    factor: int = 3,
    history_seconds: int = HISTORY_SECONDS,
) -> DataFrame:
    """Windows in which a tag becomes hot: ``tag, window_start, window_end, n, baseline``.

    ``tags`` holds ``tag, ts`` per occurrence. A window is hot with ``least`` occurrences or
    more and more than ``factor`` times the tag's average per window length over the history
    before it. ``first_ts`` is one row with the time at which the feed begins (``ts``);
    windows that lack a whole history after it are never hot.

    Counts change only where a pane enters or leaves the window or its history, so a burst can
    start nowhere else, and these changes are summed instead of all windows. They are summed
    within one tag and one stretch of time, so that no task must hold all of a popular tag.
    """
    history, in_window = history_seconds // PANE_SECONDS, WINDOW_SECONDS // PANE_SECONDS
    per_window = history_seconds // WINDOW_SECONDS
    panes = tags.groupBy(pane_number(F.col("ts")).alias("pane"), "tag").agg(F.count(F.lit(1)).alias("k"))
    # The first window that starts no earlier than a whole history after the feed.
    whole = F.unix_micros("ts") + (history_seconds + PANE_SECONDS) * 1_000_000 - 1
    begin = first_ts.select(pane_number(F.timestamp_micros(whole)).alias("begin"))
    pane, k, none = F.col("pane"), F.col("k"), F.lit(0).cast("long")
    reached = F.sequence(F.floor((pane - in_window + 1) / history), F.floor((pane + 1) / history) + 1)

    def change(w, n, past):
        return F.struct(w.alias("w"), n.alias("n"), past.alias("past"))

    changes = F.array(
        change(pane - in_window + 1, k, none), change(pane + 1, -k, k), change(pane + 1 + history, none, -k)
    )
    # What changed before a stretch counts at the last window before it, which tells whether its first is a start.
    first = F.greatest(F.col("stretch") * history - 1, F.col("begin"))
    placed = (
        panes.join(F.broadcast(begin))  # one row
        .select("tag", "pane", "k", "begin", F.explode(reached).alias("stretch"))
        .repartition("tag", "stretch")
        .select("tag", "stretch", first.alias("first"), F.inline(changes))
        .withColumn("w", F.greatest("w", "first"))
        .where(F.col("w") < (F.col("stretch") + 1) * history)
        .groupBy("tag", "stretch", "w")
        .agg(F.sum("n").alias("n"), F.sum("past").alias("past"))
    )
    in_order = Window.partitionBy("tag", "stretch").orderBy("w")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (
        placed.select("tag", "stretch", "w", F.sum("n").over(so_far).alias("n"), F.sum("past").over(so_far).alias("past"))
        .withColumn("hot", (F.col("n") >= least) & (F.col("n") * per_window > F.col("past") * factor))
        .withColumn("was_hot", F.lag("hot", 1, False).over(in_order))
        .where(F.col("hot") & ~F.col("was_hot") & (F.col("w") >= F.col("stretch") * history))
        .withColumn("window_start", pane_start(F.col("w")))
    )
    return starts.select(
        "tag",
        "window_start",
        window_end(F.col("window_start")).alias("window_end"),
        "n",
        (F.col("past") / per_window).alias("baseline"),
    )


def late_corrections(tags: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Windows whose count grew after publication: ``window_start, window_end, tag, published_n, n``.

    ``tags`` holds ``tag, ts, received_ts`` per occurrence. A window is published
    ``delay_seconds`` after its end with the occurrences received until then.
    """
    in_window = WINDOW_SECONDS // PANE_SECONDS
    pane = pane_number(F.col("ts"))
    received = F.ceil(F.unix_micros("received_ts") / (PANE_SECONDS * 1_000_000))
    on_time_from = received - in_window - delay_seconds // PANE_SECONDS
    # First window start at which the occurrence is published; all earlier or no start count alike.
    known_from = F.greatest(pane - in_window + 1, F.least(pane + 1, on_time_from))
    panes = tags.groupBy("tag", pane.alias("pane"), known_from.alias("known_from")).agg(F.count(F.lit(1)).alias("k"))
    counts = (
        panes.select("tag", "known_from", "k", F.explode(window_numbers(F.col("pane"))).alias("w"))
        .groupBy("w", "tag")
        .agg(
            F.sum(F.when(F.col("w") >= F.col("known_from"), F.col("k")).otherwise(0)).alias("published_n"),
            F.sum("k").alias("n"),
        )
        .where("published_n != n")
        .withColumn("window_start", pane_start(F.col("w")))
    )
    return counts.select(
        "window_start", window_end(F.col("window_start")).alias("window_end"), "tag", "published_n", "n"
    )
