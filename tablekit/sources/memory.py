"""Tables from literal rows and from distributed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small table from literal rows given in the job, with a declared schema.

    Its size is fixed by the caller's code, so it is safe to broadcast.
    """
    return spark.createDataFrame(list(rows), schema)


def rdd_roundtrip(df: DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """Pass rows through the record-level (RDD) interface and back into a table.

    Rows stay distributed throughout: each partition maps its own records and
    nothing is gathered on the driver.  Without ``schema`` field names and types
    are reflected from the records.
    """
    spark = df.sparkSession
    records = df.rdd.map(tuple)
    if schema is None:
        return spark.createDataFrame(df.rdd)
    return spark.createDataFrame(records, schema, verifySchema=False)
