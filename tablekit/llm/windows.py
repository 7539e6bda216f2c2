"""Comparing neighbours in a sorted table without gathering a run of equal keys in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import with_positions


def neighbour_windows(rows: DataFrame, run: Sequence[str], order: Sequence[str], size: int) -> DataFrame:
    """Put any two rows with equal ``run`` columns together in exactly one bounded window.

    The table is sorted by ``run`` and ``order`` and cut into blocks of ``size`` rows.
    Window (left, right) holds the blocks of those numbers; ``block`` tells which one a
    row is from.  Most rows appear once, in the window of their own block.  Where a run
    reaches over several blocks, its rows appear once for each of them, so a window has
    at most twice ``size`` rows however long the run is.
    """
    placed = with_positions(rows, [F.asc(c) for c in [*run, *order]], "position")
    blocks = placed.withColumn("block", F.floor((F.col("position") - 1) / size)).drop("position")
    long_runs = (
        blocks.groupBy(*run)
        .agg(F.min("block").alias("first"), F.max("block").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    other = F.explode(F.sequence(F.coalesce("first", "block"), F.coalesce("last", "block")))
    return (
        blocks.join(long_runs, list(run), "left")
        .select(*rows.columns, "block", other.alias("other"))
        .select(
            *rows.columns,
            "block",
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
    )


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id reachable over links."""
    found = ids.copy()
    waiting = linked.any(axis=1)
    while waiting.any():
        members = np.zeros(len(ids), dtype=bool)
        fresh = members.copy()
        fresh[np.argmax(waiting)] = True
        while fresh.any():
            members |= fresh
            fresh = linked[fresh].any(axis=0) & ~members
        found[members] = ids[members].min()
        waiting &= ~members
    return found
