"""Jobs over the semicolon character files (``character_lines``) and friend lists.

Every file starts with a header line; names may be quoted and contain ``;``; height
and weight are integers, empty when unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.schema import conform
from tablekit.session import read_table
from tablekit.sources import read_csv_inferred

CHARACTER = (
    "name string, height int, weight int, eyecolor string, haircolor string, jedi string, species string"
)


def load_character_files(spark: SparkSession, path: str) -> DataFrame:
    """Read character CSV files (header per file, ``;``-separated, quoted) as records.

    Types are inferred from the values, then bound to the character record by
    column name.
    """
    raw = read_csv_inferred(spark, path, sep=";", header=True)
    return conform(raw, CHARACTER)


def character_records(lines: DataFrame) -> DataFrame:
    """Character records straight from stored lines: header line of each file dropped.

    Uses Spark's CSV parser on each line, so quoting and empty fields behave as in
    a file read, without staging files.
    """
    body = lines.where(F.col("line_no") != 1)
    parsed = F.from_csv(F.col("value"), CHARACTER, {"sep": ";", "quote": '"', "escape": '"'})
    return body.select(parsed.alias("r")).select("r.*")


def _characters(spark: SparkSession, folder: str) -> DataFrame:
    return character_records(read_table(spark, folder, "character_lines"))


def character_no_jedi(spark: SparkSession, folder: str) -> DataFrame:
    """Characters whose ``jedi`` is exactly ``no_jedi``."""
    return _characters(spark, folder).where(F.col("jedi") == "no_jedi")


def character_heavy(spark: SparkSession, folder: str, bound: int = 79) -> DataFrame:
    """Characters with a known weight above ``bound``; unknown weights are skipped."""
    return _characters(spark, folder).where(F.col("weight").isNotNull() & (F.col("weight") > bound))


def character_species_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per species: characters, jedi, and mean height and weight over known values."""
    return _characters(spark, folder).groupBy("species").agg(
        F.count(F.lit(1)).alias("characters"),
        F.count_if(F.col("jedi") == "jedi").cast("bigint").alias("jedi"),
        F.avg("height").alias("mean_height"),
        F.avg("weight").alias("mean_weight"),
    )


def character_friend_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each character with the friend list stored under the same name."""
    chars = _characters(spark, folder).select("name", "species", "jedi")
    friends = read_table(spark, folder, "friendships").select(F.col("name").alias("_k"), "friends")
    return chars.join(friends, chars["name"] == friends["_k"]).select("name", "species", "jedi", "friends")


def character_jedi_classifier(spark: SparkSession, folder: str, seed: int = 11) -> DataFrame:
    """Train a jedi classifier on height, weight, colours and species; score everyone.

    Rows are split by a hash of the name into training (80%) and held-out (20%)
    parts.  Unknown sizes are imputed with training means and colours and species
    are one-hot encoded for a logistic regression.  Returns name, label,
    prediction, probability of jedi and whether the row was held out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    chars = _characters(spark, folder).select(
        "name",
        F.col("height").cast("double").alias("height"),
        F.col("weight").cast("double").alias("weight"),
        *[F.coalesce(F.lower(F.col(c)), F.lit("unknown")).alias(c) for c in ("eyecolor", "haircolor", "species")],
        (F.col("jedi") == "jedi").cast("double").alias("label"),
    )
    held_out = F.pmod(F.xxhash64("name"), F.lit(5)) == 0
    data = chars.withColumn("held_out", held_out)
    cats = ["eyecolor", "haircolor", "species"]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=["height", "weight"], outputCols=["height_i", "weight_i"]),
            StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=["height_i", "weight_i"] + [f"{c}_oh" for c in cats], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data)
    return scored.select(
        "name",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.get(vector_to_array("probability"), 1).alias("probability"),
        "held_out",
    )


def character_weight_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown weights filled in with the mean of the same species' nearest known heights.

    Known weights are first summed per species and height, which leaves few rows however
    large a species is.  For each height in question the nearest known one below and the
    nearest above are then looked up in order.
    """
    own = _characters(spark, folder).select("name", "species", "height", "weight")
    seen = own.where(F.col("height").isNotNull()).groupBy("species", "height").agg(F.sum("weight").alias("sum"), F.count("weight").alias("n"))
    known = F.when(F.col("n") > 0, F.struct("height", "sum", "n"))
    order = Window.partitionBy("species").orderBy("height")
    below = F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    near = seen.select("species", "height", below.alias("below"), above.alias("above"))
    down, up = F.col("height") - F.col("below.height"), F.col("above.height") - F.col("height")
    both = (F.col("below.sum") + F.col("above.sum")) / (F.col("below.n") + F.col("above.n"))
    lower, upper = (F.col(f"{side}.sum") / F.col(f"{side}.n") for side in ("below", "above"))
    mean = F.when(F.col("above").isNull() | (down < up), lower).when(F.col("below").isNull() | (up < down), upper).otherwise(both)
    means = near.select(F.col("species").alias("s"), F.col("height").alias("h"), mean.alias("mean"))
    found = own.join(means, F.col("species").eqNullSafe(F.col("s")) & (F.col("height") == F.col("h")), "left")
    estimated = F.col("weight").isNull() & F.col("mean").isNotNull()
    return found.select("name", "species", "height", F.coalesce(F.col("weight").cast("double"), "mean").alias("weight"), estimated.alias("estimated"))
