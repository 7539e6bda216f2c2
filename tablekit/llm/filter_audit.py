"""How the filters of a corpus overlap, and what each removes in every order of applying them."""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import fresh_path, read_table

#: Copies of one text that meet in one task; more are spread over several.
SHARE = 5000


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows (id, text, ...) whose text a row with a smaller id holds too.

    Rows meet by the text's hash, then the whole texts and the ids are compared.  Only texts
    whose hash occurs twice or more are shuffled.  Rows with a null id are never returned,
    and rows that share the smallest id of a text don't count as copies of each other.
    """
    spark = rows.sparkSession
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    path = fresh_path(spark, "shared-texts")
    hashed.groupBy("hash").agg(F.count("*").alias("copies")).where("copies > 1").write.parquet(path)
    shared = hashed.join(spark.read.parquet(path), "hash").withColumn("spread", F.floor(F.col("copies") / SHARE) + 1)
    firsts = (
        shared.groupBy("hash", "text", "spread")
        .agg(F.min("id").alias("first"))
        .select("hash", "text", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spread") - 1)).alias("salt"))
    )
    own = shared.withColumn("salt", F.pmod(F.xxhash64("id"), F.col("spread"))).alias("own")
    earlier = [F.col(f"own.{c}") == F.col(f"other.{c}") for c in ("hash", "salt", "text")]
    found = own.join(firsts.alias("other"), [*earlier, F.col("other.first") < F.col("own.id")], "left_semi")
    return found.select(rows.columns)


def failure_combinations(docs: DataFrame, filters: Mapping[str, Column], copies: str, part: str, id_col: str, text_col: str) -> DataFrame:
    """Number of documents per part and combination of failed filters.

    ``filters`` names the failure conditions, in columns of ``docs``; ``copies`` names the
    further filter that fails documents whose text an earlier id holds, wherever it is in the
    table.  Returns (id, part, failed, documents): bit i of ``failed`` stands for the i-th
    filter, ``copies`` being the last.  A null condition is no failure, null text is empty.
    Equal rows count each.
    """
    text = F.coalesce(text_col, F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    key = [F.col(id_col).alias("id"), F.col(part).alias("part")]
    failed = docs.select(*key, F.xxhash64(text).alias("version"), bits.alias("failed"), F.lit(1).alias("documents"))
    again = later_copies(docs.select(*key, text.alias("text"))).select(
        "id", "part", F.xxhash64("text").alias("version"), F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("documents")
    )
    return (
        failed.unionAll(again)
        .groupBy("id", "part", "version")
        .agg(F.bit_or("failed").alias("failed"), F.sum("documents").alias("documents"))
        .drop("version")
    )


def filter_orders(combinations: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order of the filters ``names``.

    ``combinations`` holds (part, failed, documents, good, toxic).  Returns one row per part,
    order and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (failing it
    but gone before), ``unique_fails`` (failing it alone), the good and toxic ones removed,
    and ``shapley``, what the filter removes summed over all orders.
    """
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "own": bit[name], "before": sum(bit[n] for n in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")
    rows = combinations.withColumn("at", F.explode(table)).select("*", "at.*")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    stays = F.col("failed").bitwiseAND(F.col("before").bitwiseOR(F.col("own"))) == 0

    def total(condition: Column, count: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    # Of all orders, one in as many as the filters it fails removes a document by this one.
    share = F.col("documents") * F.expr(f"{factorial(len(names))} div greatest(bit_count(failed), 1)")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(stays).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).cast("long").alias("shapley"),
    )


def text_failures(text: Column) -> dict[str, Column]:
    """Failures of a text by itself: too short, too repetitive, too many capitals, symbols of markup.

    Under 100 words; fewer than 80 distinct words in 100; more than 10 letters A to Z in 100
    characters; any of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The text filters and the filter of copies in all 120 orders, per language, with labelled losses."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    filters = text_failures(F.coalesce("text", F.lit("")))
    failed = failure_combinations(docs, filters, "E", "part", "doc_id", "text")
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    combinations = (
        failed.join(labels, "id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.col("documents") * F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.col("documents") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )
    return filter_orders(combinations, "ABCDE")
