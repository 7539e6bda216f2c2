"""Global positions, ranks and per-group row numbers without a single-partition window.

A window with no partition (``rank() over (order by x)``) moves every row into one
task.  Here the rows are range-partitioned by the sort keys instead, numbered inside
each partition, and shifted by the row counts of the earlier partitions, which form a
table with one row per partition.  A hash of the whole row breaks ties in the sort,
so even a value held by a third of the rows spreads over many range partitions.

The numbered rows are checkpointed to the shared work folder: range boundaries come
from sampling, and a recomputation after a lost executor must see the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import work_root

_TIE = "_tk_tie"
_MID = "_tk_mid"
_PID = "_tk_pid"
_OFF = "_tk_off"
_LOCAL_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions in the given sort order; ties take any order.

    ``order`` holds sort expressions such as ``F.desc_nulls_last('age')``.
    """
    work_root(df.sparkSession)
    cols = df.columns
    tie = F.xxhash64(*[F.col(c) for c in cols]).alias(_TIE)
    numbered = (
        df.select(*cols, tie)
        .orderBy(*order, F.col(_TIE))
        .select(*cols, F.monotonically_increasing_id().alias(_MID))
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col(_MID), _LOCAL_BITS)
    local = F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = numbered.groupBy(pid.alias(_PID)).count()
    # One row per partition, so this window and the broadcast stay small.
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("count").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFF),
    )
    return (
        numbered.join(F.broadcast(offsets), pid == F.col(_PID))
        .select(*cols, (F.col(_OFF) + local + 1).alias(name))
    )


def _first_position(positioned: DataFrame, keys: Sequence[str], pos: str, name: str) -> DataFrame:
    """Attach the smallest position among rows with equal ``keys`` (NULL equals NULL)."""
    firsts = positioned.groupBy(*keys).agg(F.min(pos).alias(name))
    renamed = firsts.select(*[F.col(k).alias(f"_tk_k{i}") for i, k in enumerate(keys)], name)
    cond = [positioned[k].eqNullSafe(renamed[f"_tk_k{i}"]) for i, k in enumerate(keys)]
    return positioned.join(renamed, cond).drop(*[f"_tk_k{i}" for i in range(len(keys))])


def rank_by(df: DataFrame, order: Sequence[Column], keys: Sequence[str], name: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole table: 1 plus the rows sorting strictly before.

    ``keys`` are the columns whose equality makes a tie (the columns of ``order``).
    """
    positioned = with_positions(df, order, "_tk_pos")
    ranked = _first_position(positioned, keys, "_tk_pos", "_tk_first")
    return ranked.withColumn(name, F.col("_tk_first").cast("int")).drop("_tk_pos", "_tk_first")


def row_number_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rownum"
) -> DataFrame:
    """``row_number()`` within each ``partition`` group in ``order``; NULL keys form groups.

    A group larger than one task can hold is split across range partitions, so a
    hot key does not land on a single executor.
    """
    sort = [F.asc_nulls_first(p) for p in partition] + list(order)
    positioned = with_positions(df, sort, "_tk_pos")
    grouped = _first_position(positioned, partition, "_tk_pos", "_tk_first")
    return grouped.withColumn(
        name, (F.col("_tk_pos") - F.col("_tk_first") + 1).cast("int")
    ).drop("_tk_pos", "_tk_first")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Written as ``row_number() <= k`` so that Spark inserts a partial group limit
    before the shuffle: each map task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
