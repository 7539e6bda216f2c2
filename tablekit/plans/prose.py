"""Jobs over the notes folder (``prose_lines``: path, line_no, value).

Tokens are split at every single space; tabs and other white space are part of a
token, and case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import text
from tablekit.operators.ranking import top_k_per_group
from tablekit.operators.search import inverted_index
from tablekit.operators.udfs import token_udtf
from tablekit.session import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prose_lines")


def notes_word_count(lines: DataFrame) -> DataFrame:
    """Token counts of a frame of lines (column ``value``), empty tokens included."""
    return text.word_count(lines)


def corpus_word_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over the stored lines of the notes folder."""
    return notes_word_count(_lines(spark, folder))


_TOKENS_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM prose_lines"
CORPUS_WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"


def corpus_top_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens with their counts."""
    return text.top_words(corpus_word_count_table(spark, folder), k)


def corpus_word_count_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts where empty tokens at the end of a line do not count."""
    return text.word_count(_lines(spark, folder), trailing=False)


CORPUS_WORD_COUNT_TRIMMED_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM prose_lines)
GROUP BY word
"""


def prose_comma_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of comma-separated fragments, untrimmed, empty fragments kept."""
    return text.word_count(_lines(spark, folder), sep=",")


PROSE_COMMA_TOKEN_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ',')) AS word FROM prose_lines) GROUP BY word
"""


def prose_line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens on each line, empty tokens kept (an empty line has one)."""
    return _lines(spark, folder).select(
        "path", "line_no", F.size(text.tokens(F.col("value"))).cast("int").alias("tokens")
    )


PROSE_LINE_TOKEN_COUNTS_SQL = (
    "SELECT path, line_no, len(string_split(value, ' '))::INTEGER AS tokens FROM prose_lines"
)


def _nonempty_tokens(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return lines.select("path", F.explode(text.tokens(F.col("value"))).alias("word")).where(
        F.col("word") != ""
    )


def prose_top_words_per_file(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For each file its ``k`` most frequent non-empty tokens, ties by token text."""
    counts = _nonempty_tokens(spark, folder).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["path"], [F.desc("count"), F.asc("word")], k)
    return top.select("path", F.col("rank").cast("int").alias("rank"), "word", "count")


PROSE_TOP_WORDS_PER_FILE_SQL = """
WITH c AS (SELECT path, word, count(*) AS count FROM
             (SELECT path, unnest(string_split(value, ' ')) AS word FROM prose_lines) WHERE word <> ''
           GROUP BY path, word),
     r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY count DESC, word) AS rank FROM c)
SELECT path, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 3
"""


def prose_words_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token occurrence, produced by a user table function per line."""
    lines = _lines(spark, folder)
    tokens = token_udtf(" ")
    return lines.lateralJoin(tokens(F.col("value").outer())).select("path", "line_no", "word")


PROSE_WORDS_FLAT_MAP_SQL = (
    "SELECT path, line_no, unnest(string_split(value, ' ')) AS word FROM prose_lines"
)


def prose_distinct_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty tokens per file, and for the folder (path NULL)."""
    return text.distinct_estimate(_nonempty_tokens(spark, folder), "path")


def prose_frequent_words(
    spark: SparkSession, folder: str, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with lower-bound counts."""
    tokens = _lines(spark, folder).select(F.explode(text.tokens(F.col("value"))).alias("word"))
    return text.frequent_tokens(tokens, support, error)


def prose_bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent token pairs within each line of the notes folder."""
    return text.pair_count(_lines(spark, folder))


def prose_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Search index of the notes folder: per word, the files and lines that hold it, weighted."""
    return inverted_index(_lines(spark, folder))
