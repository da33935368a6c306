"""Pack token sequences of any length into sequences of one fixed size.

Best-fit decreasing: longest pieces first, each into the open sequence with
the least room that still holds it.  Pieces of equal length are
interchangeable, so the plan is made for the *counts* of each length: one
step places a whole run of equal pieces into a run of equally full
sequences.  A segment tree over the remaining capacities finds the tightest
open run in logarithmic time.  The plan has a few rows per length however
many documents there are, and gives exactly what placing them one by one
would give.

The pieces themselves never meet: each gets its rank among the pieces of its
length, from counts per block and a numbering within the block, and looks up
its place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telerelay.llm.storage import write_shared

PIECES_PER_BLOCK = 20_000


class CapacityTree:
    """Which remaining capacities have open sequences; leaf ``c`` is capacity ``c``."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, size: int) -> int | None:
        """The least open capacity of at least ``size``."""
        node = self.leaves + size
        if self.open[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Each row places the pieces of ``length`` with ranks from ``first_rank``
    on, ``per_sequence`` of them in each sequence from ``sequence`` on,
    starting at ``offset``.
    """
    tree = CapacityTree(capacity)
    open_runs: dict[int, list[tuple[int, int]]] = {}  # capacity -> (first sequence, how many)
    rows, sequences = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            open_runs.setdefault(room, []).append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                first, many = sequences, -(-left // (capacity // length))
                sequences += many
            else:
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(many, left // each)
            if full:
                rows.append((length, rank, each, first, capacity - room))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer than fill one more sequence
                rows.append((length, rank, left, first + full, capacity - room))
                leave(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(room, first + full, many - full)
    return pd.DataFrame(rows, columns=["length", "first_rank", "per_sequence", "sequence", "offset"]).astype("int64")


def pack_sequences(pieces: DataFrame, capacity: int, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that are ``length`` tokens long.

    ``length`` lies between 1 and ``capacity``.  ``order`` names columns that
    tell rows of equal length apart; rows equal in all of them may swap places.
    The input is written once to the shared folder, as it is read twice.  An
    empty table stays empty.
    """
    pieces = write_shared(pieces, "pieces")
    blocks = max(1, pieces.count() // PIECES_PER_BLOCK)
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = blocked.groupBy(F.col(length).alias("_length"), "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy(length, "_block").orderBy(*order)
    ranked = (
        blocked.withColumn("_within", F.row_number().over(within) - 1)
        .join(starts.withColumnRenamed("_block", "_of_block"), (F.col(length) == F.col("_length")) & (F.col("_block") == F.col("_of_block")))
        .withColumn("_rank", F.col("_before") + F.col("_within"))
    )
    # At most one row per length, whatever the size of the table.
    counts = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        steps = plan.value.sort_values(["length", "first_rank"])
        keys = steps["length"].to_numpy() * (1 << 48) + steps["first_rank"].to_numpy()
        for lengths, ranks in batches:
            step = steps.iloc[np.searchsorted(keys, lengths.to_numpy() * (1 << 48) + ranks.to_numpy(), side="right") - 1]
            nth = ranks.to_numpy() - step["first_rank"].to_numpy()
            each = step["per_sequence"].to_numpy()
            yield pd.DataFrame({
                "sequence_id": step["sequence"].to_numpy() + nth // each,
                "offset": step["offset"].to_numpy() + nth % each * lengths.to_numpy(),
            })

    placed = ranked.withColumn("_place", place(F.col(length).cast("long"), F.col("_rank")))
    return placed.select(*[pieces[c] for c in pieces.columns], "_place.sequence_id", "_place.offset")
