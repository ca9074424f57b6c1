"""Bounded-memory estimates: heavy hitters and distinct counts.

* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``): one pass, a
  fixed number of tracked items per task, and mergeable partial results. With
  ``MAX_TRACKED`` items the count error stays below T/10,000 for T occurrences,
  and every item with at least T/1,000 occurrences is among the top ``K_HEAVY``.
* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). For sliding
  windows a sketch is built per 10-second pane and the 60 pane sketches of each
  window are unioned, so no window ever holds its raw tags. Small sets stay in
  the sketch's exact list mode, so small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.trends import (
    PANE_SECONDS,
    WINDOW_SECONDS,
    pane_number,
    pane_start,
    window_end,
    window_numbers,
)

MAX_TRACKED = 65_536
K_HEAVY = 2_000
HLL_LG_K = 12


def heavy_hitters(
    items: DataFrame, key: str = "tag", k: int = K_HEAVY, max_tracked: int = MAX_TRACKED
) -> DataFrame:
    """Frequent ``key`` values with estimated counts: ``key, n_est``."""
    top = items.select(
        F.expr(f"approx_top_k(`{key}`, {int(k)}, {int(max_tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(key), F.col("e.count").cast("bigint").alias("n_est")
    )


def distinct_estimates(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Estimated distinct ``value`` per ``key``: ``key, <value>s_est``."""
    name = "authors_est" if value == "user_id" else f"{value}_est"
    return rows.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(name)
    )


def window_distinct_estimates(
    tags: DataFrame,
    key: str = "tag",
    window_seconds: int = WINDOW_SECONDS,
    pane_seconds: int = PANE_SECONDS,
    ts: str = "ts",
) -> DataFrame:
    """Estimated distinct keys per sliding window: ``window_start, window_end, topics_est``."""
    panes = tags.groupBy(pane_number(F.col(ts), pane_seconds).alias("_pane")).agg(
        F.hll_sketch_agg(key, HLL_LG_K).alias("sketch")
    )
    numbers = panes.select(
        F.explode(window_numbers(F.col("_pane"), window_seconds, pane_seconds)).alias("_w"), "sketch"
    )
    spread = numbers.select(pane_start(F.col("_w"), pane_seconds).alias("window_start"), "sketch")
    estimates = spread.groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("topics_est")
    )
    return estimates.select(
        "window_start", window_end(F.col("window_start"), window_seconds).alias("window_end"), "topics_est"
    )
