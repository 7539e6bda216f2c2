"""Jobs over solids (``bodies``: id, width, height, depth, material, color)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.learning import kmeans_fixed_point
from tablekit.operators.udfs import volume_udf
from tablekit.session import read_table


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bodies")


def body_color_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per colour as stored: ids and the sums of width, height and depth."""
    return _bodies(spark, folder).groupBy(F.col("color").alias("group")).agg(
        F.count("id").alias("count_id"),
        F.sum("width").alias("sum_width"),
        F.sum("height").alias("sum_height"),
        F.sum("depth").alias("sum_depth"),
    )


BODY_COLOR_SUMMARY_SQL = """
SELECT color AS "group", count(id) AS count_id, sum(width) AS sum_width, sum(height) AS sum_height,
       sum(depth) AS sum_depth FROM bodies GROUP BY color
"""


def body_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Every solid with ``volume`` from a user function of its three sizes."""
    b = _bodies(spark, folder)
    return b.withColumn("volume", volume_udf()(F.col("width"), F.col("height"), F.col("depth")))


BODY_VOLUME_SQL = "SELECT *, width * height * depth AS volume FROM bodies"


def body_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Solids with all sizes known, in ``k`` size clusters at a k-means fixed point."""
    b = _bodies(spark, folder).where(
        F.col("width").isNotNull() & F.col("height").isNotNull() & F.col("depth").isNotNull()
    )
    return kmeans_fixed_point(b, ["width", "height", "depth"], k=k)
