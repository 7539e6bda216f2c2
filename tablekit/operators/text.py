"""Word counts, top tokens, distinct-token estimates and heavy hitters over text lines."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions import split_drop_trailing, split_keep_empty


def tokens(c, sep: str = " ", trailing: bool = True) -> Column:
    """Array of tokens split at every ``sep``.

    With ``trailing`` every empty token is kept (an empty line is one empty token);
    without it the empty tokens at the end of the line are dropped.
    """
    return split_keep_empty(c, sep) if trailing else split_drop_trailing(c, sep)


def word_count(lines: DataFrame, value: str = "value", sep: str = " ", trailing: bool = True) -> DataFrame:
    """Occurrences of each token across all lines: columns ``word`` and ``count``.

    Counting is a partial aggregate before the shuffle, so a very common token
    costs one row per map task.
    """
    words = lines.select(F.explode(tokens(F.col(value), sep, trailing)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties at the cut broken by the token text."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def distinct_estimate(
    token_rows: DataFrame, group: str, word: str = "word", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog estimate of distinct tokens per ``group`` plus an overall row.

    The overall row has ``group`` NULL.  Sketches are merged, not recounted, so the
    total costs no second pass.
    """
    return token_rows.rollup(group).agg(
        F.approx_count_distinct(word, rsd).alias("distinct_words")
    )


def frequent_tokens(token_rows: DataFrame, support: float, error: float, word: str = "word") -> DataFrame:
    """Every token with frequency at least ``support``, in one bounded-memory pass.

    Each partition keeps a Misra-Gries summary of ``ceil(1/error)`` counters and
    folds in one Arrow batch at a time, so memory per task is bounded by the
    counter count plus one batch.  Summaries are mergeable: summed counts
    undercount each token by at most ``N / (counters + 1)``, below ``error * N``.
    Tokens whose merged lower bound reaches ``(support - error) * N`` are returned
    with that bound as ``count``.  The summaries are kept in storage so that the
    total ``N`` and the merge read them without recounting the tokens.
    """
    import pandas as pd

    counters = math.ceil(1.0 / error)

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            col = batch[word]
            total += len(col)
            summary = summary.add(col.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {"word": list(summary.index) + [None], "count": list(summary.astype("int64")) + [total]}
        )

    from pyspark.storagelevel import StorageLevel

    # At most ``counters`` rows per input partition plus one total row each.
    partial = (
        token_rows.select(word)
        .mapInPandas(summarize, "word string, count long")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = partial.where(F.col("word").isNull()).agg(F.sum("count")).first()[0] or 0
    threshold = (support - error) * total
    return (
        partial.where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= F.lit(threshold))
    )


def pair_count(lines: DataFrame, value: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of each pair of adjacent tokens within a line: ``first``, ``second``, ``count``.

    Tokens are split as in ``word_count`` (empty tokens kept); a line of n tokens
    gives n - 1 pairs.  Counting is a partial aggregate before the shuffle.
    """
    toks = tokens(F.col(value), sep)
    n = F.size(toks)
    pairs = F.arrays_zip(F.slice(toks, 1, n - 1).alias("first"), F.slice(toks, 2, n - 1).alias("second"))
    return (
        lines.select(F.explode(F.when(n >= 2, pairs)).alias("p"))
        .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
