"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.language import UNKNOWN, fit_languages, held_out, identify_language
from tablekit.llm.packing import packed_pieces
from tablekit.llm.quality import fit_quality, judge_quality
from tablekit.llm.simhash import near_duplicates
from tablekit.llm.substring_dedup import remove_repeats
from tablekit.session import fresh_path, read_table

LANGUAGE_SCORE = 0.5
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Let a stage change or add nothing but the columns of documents.

    Other columns pass under private names, so a stage's own measures can't replace them.
    """

    @wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT}
        found = stage(spark, docs.withColumnsRenamed(others), folder)
        return found.select(*[others.get(c, c) for c in docs.columns]).toDF(*docs.columns)

    return run_apart


@keeps_columns
def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the counting rules or the quality model; null text fails them."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).where("kept")


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, and correct the others' ``lang``, null or not."""
    model = fit_languages(docs.where(~held_out()))
    found = identify_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE))
    return found.withColumn("lang", F.col("lang_pred"))


@keeps_columns
def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    A document without an id stays only where its group has none with one.  Of rows that
    share the smallest id, the one whose values have the smallest hash stays, and of equal
    rows one.  Dropped rows are few beside the texts, so these are looked up.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("row"))
    keyed = docs.withColumn("__key", key)
    path = fresh_path(spark, "copies")
    found = near_duplicates(keyed, shingle=4, differ=4, id_col="__key")
    rows = found.groupBy(F.col("id").alias("__key"), (F.col("id") == F.col("component")).alias("first")).agg(F.count("*").alias("rows"))
    rows.where("not first or rows > 1").write.parquet(path)
    copies = spark.read.parquet(path)
    alone = keyed.join(copies, "__key", "left_anti")
    repeated = keyed.join(copies.where("first"), "__key", "left_semi").dropDuplicates(["__key"])
    return alone.unionByName(repeated)


@keeps_columns
def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; ``n_chars`` follows the text.

    Whole copies are gone by now, so small groups of texts save as much shuffling as large ones.
    A document without an id keeps its text.
    """
    return remove_repeats(docs, length=13, group_bytes=2 << 20).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("repeated passage removal", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's output is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
