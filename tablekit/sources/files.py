"""File readers: text folders, delimited files and JSON lines.

Schema inference costs an extra pass over the files; every reader that infers also
accepts an explicit schema for production runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators.lines import json_objects


def read_text_folder(spark: SparkSession, folder: str, with_path: bool = False) -> DataFrame:
    """One row per line of every file under ``folder`` (recursively), column ``value``.

    With ``with_path`` the file of each line is added as ``path``.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(folder)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("path"), "value")
    return df


def read_csv_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless CSV as text columns ``_c0``, ``_c1``, ... (no inference)."""
    return spark.read.option("recursiveFileLookup", "true").csv(path, sep=sep)


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    header: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """CSV read with a declared schema; an empty field is NULL.

    In the default permissive mode a bad number nulls only that field, short rows
    are padded with NULL and extra fields are dropped.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .schema(schema)
        .csv(path, sep=sep, header=header, mode=mode)
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = False,
    names: list[str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """CSV with types inferred from the values (or taken from ``schema``).

    With ``header`` the first line of every file gives the names and is dropped.
    ``names`` renames the columns by position, for headerless files.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path, sep=sep, header=header, inferSchema=schema is None, quote='"', escape='"')
    if names:
        df = df.toDF(*names)
    return df


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> tuple[DataFrame, DataFrame]:
    """JSON Lines files with an inferred (or given) schema, malformed lines kept apart.

    Returns ``(rows, rejects)`` as ``operators.lines.json_objects`` does; ``rejects`` holds
    the ``path`` and text (``value``) of each malformed line.
    """
    return json_objects(read_text_folder(spark, path, with_path=True), schema)
