"""Sets of items that occur together, grown level by level, and the rules that follow from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import fresh_path


def frequent_sets(baskets: DataFrame, least: int, id_col: str, items_col: str) -> DataFrame:
    """Every set of items that at least ``least`` baskets contain, with their number.

    ``items_col`` holds arrays; repeated and NULL items don't matter.  Returns ``items`` in
    ascending order and ``baskets``.  ``id_col`` must be unique.

    A basket's frequent sets of one size are kept as rows (basket, all items but the last,
    last item).  Two of them that differ in the last item only make a set of the next size,
    so a set is looked at only where both of these are frequent, and only in baskets that
    hold it.  Each level is written to the work folder before the next one reads it.
    """
    spark = baskets.sparkSession
    work = fresh_path(spark, "itemsets")
    item = F.explode(F.array_distinct(F.array_compact(items_col)))
    rows = baskets.select(F.col(id_col).alias("basket"), F.array().cast("array<string>").alias("head"), item.alias("last"))
    levels = []
    while True:
        candidates, found = (f"{work}/{kind}-{len(levels) + 1}" for kind in ("candidates", "sets"))
        rows.write.parquet(candidates)
        rows = spark.read.parquet(candidates)
        counts = rows.groupBy("head", "last").agg(F.count("*").alias("baskets"))
        counts.where(F.col("baskets") >= least).write.parquet(found)
        levels.append(spark.read.parquet(found))
        if levels[-1].isEmpty():
            break
        held = rows.join(levels[-1].drop("baskets"), ["head", "last"])
        other = held.withColumnRenamed("last", "next")
        rows = (
            held.join(other, ["basket", "head"])
            .where(F.col("last") < F.col("next"))
            .select("basket", F.array_append("head", F.col("last")).alias("head"), F.col("next").alias("last"))
        )
    return reduce(DataFrame.unionAll, levels).select(F.array_append("head", F.col("last")).alias("items"), "baskets")


def association_rules(sets: DataFrame, total: int) -> DataFrame:
    """Rules from the frequent ``sets`` of ``total`` baskets: one per set and item chosen from it.

    Returns ``antecedent`` (the set's other items), ``consequent``, ``baskets`` that contain the
    whole set, ``confidence`` (their share of those that contain the antecedent) and ``lift``
    (confidence over the consequent's share of all baskets).
    """
    chosen = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = chosen.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    known = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (
        rules.join(known, "antecedent")
        .join(single, "consequent")
        .select("antecedent", "consequent", "baskets", confidence.alias("confidence"), (confidence * total / F.col("with_consequent")).alias("lift"))
    )
