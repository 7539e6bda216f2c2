"""An inverted index over text lines, and searches in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, combining marks and numerals of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def index_words(text: Column) -> Column:
    """The words of a text in order, in lower case; everything but letters and numerals separates."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def inverted_index(lines: DataFrame, path: str = "path", line: str = "line_no", value: str = "value") -> DataFrame:
    """One row per word and file: ``occurrences``, the ascending ``lines`` that hold it, and ``weight``.

    The weight is occurrences times ln(files / files with the word), so a word found in
    every file weighs nothing.  Files without words count too.
    """
    words = lines.select(F.col(path).alias("path"), F.col(line).alias("line"), F.explode(index_words(F.col(value))).alias("word"))
    postings = words.groupBy("word", "path").agg(
        F.count("*").alias("occurrences"), F.array_sort(F.collect_set("line")).alias("lines")
    )
    files = lines.select(path).distinct().count()
    spread = postings.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("occurrences") * F.ln(F.lit(float(files)) / F.col("files"))
    return postings.join(spread, "word").select("word", "path", "occurrences", "lines", weight.alias("weight"))


def search_index(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` files that answer ``query`` best: those with most of its words, then by summed weight.

    Returns (path, found, weight, lines), ``lines`` being those with any of the words.
    """
    asked = index.sparkSession.range(1).select(F.explode(F.array_distinct(index_words(F.lit(query)))).alias("word"))
    return (
        index.join(F.broadcast(asked), "word")
        .groupBy("path")
        .agg(
            F.count("*").alias("found"),
            F.sum("weight").alias("weight"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("lines"),
        )
        .orderBy(F.desc("found"), F.desc("weight"), "path")
        .limit(k)
    )
