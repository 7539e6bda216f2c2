"""Summary rows over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max as five rows of doubles.

    One aggregation pass, then ``stack`` turns the single row into five.  Unlike
    ``DataFrame.describe`` the values stay numbers.
    """
    stats = {"count": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [fn(c).cast("double").alias(f"{s}__{c}") for s, fn in stats.items() for c in columns]
    args = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{c}`" for c in columns) for s in stats
    )
    return df.agg(*aggs).selectExpr(f"stack({len(stats)}, {args}) AS (summary, {', '.join(columns)})")
