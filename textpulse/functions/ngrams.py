"""Word n-grams as array expressions (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _empty() -> Column:
    return F.array().cast("array<string>")


def grams_of_order(tokens: Column, order: int) -> Column:
    """Every run of ``order`` consecutive tokens joined by one space, in text order.

    Guarded so that fewer than ``order`` tokens give an empty array (``sequence``
    would otherwise count downwards).
    """
    last_start = F.size(tokens) - order
    grams = F.transform(
        F.sequence(F.lit(0), last_start),
        lambda i: F.array_join(F.slice(tokens, i + 1, order), " "),
    )
    return F.when(last_start >= 0, grams).otherwise(_empty())


def word_ngrams(tokens: Column, max_order: int = 3, drop_tail: bool = False) -> Column:
    """The bag of 1- to ``max_order``-grams of a token array.

    A text of k tokens gives k + (k-1) + ... grams. With ``drop_tail=True`` the bag
    omits the last unigram and the last bigram whenever there are two or more
    tokens, reproducing the shortened bag of the original experiments.
    """
    bags = []
    for order in range(1, max_order + 1):
        grams = grams_of_order(tokens, order)
        if drop_tail and order < max_order:
            grams = F.when(
                F.size(tokens) >= 2, F.slice(grams, 1, F.greatest(F.size(grams) - 1, F.lit(0)))
            ).otherwise(grams)
        bags.append(grams)
    return F.concat(*bags)
