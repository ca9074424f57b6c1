"""Best-fit packing of token pieces into training sequences of a fixed capacity.

Pieces of equal length are interchangeable, so the bins are planned on the count of
pieces per length: a table of at most ``capacity`` rows, whatever the size of the corpus.
Pieces above a third of the capacity go at most two to a bin: the longest is matched with
the longest that still fits beside it. Shorter pieces, longest first, then go where they
leave the smallest gap. The pieces are numbered by length in a distributed sort, and each
finds its bin by its number.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.ordering import cut_lineage, free_name, number_rows


class Placement(NamedTuple):
    """``per_bin`` pieces of ``length`` go to each of a run of sequences, from ``offset`` on."""

    length: int
    first_piece: int
    pieces: int
    per_bin: int
    first_sequence: int
    offset: int


class BinPlan:
    """Plans bins for counts of pieces by length; equal bins are handled as one run."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next_piece: dict[int, int] = {}
        total = 0
        for length in sorted(counts):
            self.next_piece[length] = total
            total += counts[length]
        self.sequences = 0
        self.placements: list[Placement] = []
        self.gaps: list[int] = []
        self.bins: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, how many)
        self.match_large()
        self.fit_small()

    def place(self, length: int, bins: int, per_bin: int, sequence: int, gap: int) -> None:
        pieces = bins * per_bin
        self.placements.append(
            Placement(length, self.next_piece[length], pieces, per_bin, sequence, self.capacity - gap)
        )
        self.next_piece[length] += pieces
        self.left[length] -= pieces
        self.add_gap(gap - per_bin * length, sequence, bins)

    def add_gap(self, gap: int, sequence: int, bins: int) -> None:
        if gap and bins:
            if gap not in self.bins:
                insort(self.gaps, gap)
            self.bins.setdefault(gap, []).append((sequence, bins))

    def take_gap(self, gap: int) -> tuple[int, int]:
        run = self.bins[gap].pop()
        if not self.bins[gap]:
            del self.bins[gap]
            self.gaps.remove(gap)
        return run

    def open_bins(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def match_large(self) -> None:
        """Pair each large piece, longest first, with the longest large piece that fits."""
        large = sorted(length for length, n in self.left.items() if 3 * length > self.capacity and n)
        while large:
            longest = large[-1]
            at = bisect_right(large, self.capacity - longest) - 1
            partner = large[at] if at >= 0 else None
            if partner == longest and self.left[longest] == 1:
                partner = large[at - 1] if at else None
            if partner is None:
                self.place(longest, self.left[longest], 1, self.open_bins(self.left[longest]), self.capacity)
            elif partner == longest:
                bins = self.left[longest] // 2
                self.place(longest, bins, 2, self.open_bins(bins), self.capacity)
            else:
                bins = min(self.left[longest], self.left[partner])
                sequence = self.open_bins(bins)
                self.place(longest, bins, 1, sequence, self.capacity)
                self.take_gap(self.capacity - longest)
                self.place(partner, bins, 1, sequence, self.capacity - longest)
                if not self.left[partner]:
                    large.remove(partner)
            if not self.left[longest]:
                large.remove(longest)

    def fit_small(self) -> None:
        """Put each small piece, longest first, where the smallest gap remains."""
        for length in sorted((length for length, n in self.left.items() if n), reverse=True):
            while self.left[length]:
                at = bisect_left(self.gaps, length)
                if at < len(self.gaps):
                    gap = self.gaps[at]
                    sequence, bins = self.take_gap(gap)
                else:
                    gap = self.capacity
                    bins = max(1, self.left[length] // (gap // length))
                    sequence = self.open_bins(bins)
                per_bin = min(gap // length, self.left[length])
                used = min(bins, self.left[length] // per_bin)
                self.place(length, used, per_bin, sequence, gap)
                self.add_gap(gap, sequence + used, bins - used)


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str], length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence that takes the piece and its place there.

    ``order`` names columns that tell pieces apart; with it, the result is the same on every
    run. Sequences are filled without gaps from offset 0. Pieces whose length is null or
    outside 1..capacity get null in both columns. Columns already named so are replaced, an
    empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    fits = F.col(length).between(1, capacity)
    counts = pieces.where(fits).groupBy(F.col(length).cast("int")).count().collect()
    plan = BinPlan({row[0]: row[1] for row in counts}, capacity)
    number = free_name(pieces, "number")
    # Unplaced pieces sort last and so leave the numbers of the others alone.
    numbered, _ = number_rows(pieces, [F.when(fits, F.col(length)).asc_nulls_last(), *order], number)
    placements = F.broadcast(spark.createDataFrame(plan.placements or [Placement(0, 0, 0, 1, 0, 0)])).alias("plan")
    rank = F.col(number) - F.col("plan.first_piece")
    return (
        numbered.alias("piece")
        .join(
            placements,
            (F.col(f"piece.{length}") == F.col("plan.length")) & (rank >= 0) & (rank < F.col("plan.pieces")),
            "left",
        )
        .select(
            *(F.col(f"piece.`{name}`") for name in pieces.columns),
            (F.col("plan.first_sequence") + F.floor(rank / F.col("plan.per_bin"))).alias("sequence_id"),
            (F.col("plan.offset") + rank % F.col("plan.per_bin") * F.col("plan.length")).alias("offset"),
        )
    )
