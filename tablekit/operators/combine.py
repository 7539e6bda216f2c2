"""Joins that keep both sides' columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keep_both(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str | tuple[str, str]],
    how: str = "inner",
    prefix: str = "",
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join that keeps every column of both sides, key columns included.

    ``on`` lists key names shared by both sides, or ``(left, right)`` pairs.
    Right-hand columns whose names clash with the left get ``prefix`` and
    ``suffix``.  Keys are compared with ``=``, so NULL keys never match.  Spark
    chooses a broadcast or a shuffled join from the measured sizes.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    taken = set(left.columns)
    names = {c: (f"{prefix}{c}{suffix}" if c in taken else c) for c in right.columns}
    r = right.select(*[F.col(c).alias(names[c]) for c in right.columns])
    cond = [left[lk] == r[names[rk]] for lk, rk in pairs]
    return left.join(r, cond, how)
