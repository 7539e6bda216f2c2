"""Jobs that read files from a folder: CSV, JSON lines and text.

They take the folder of input files (and, for writes, the target table) as
arguments, so they run unchanged on any storage Spark can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.text import word_count
from tablekit.sources import (
    read_csv_declared,
    read_csv_inferred,
    read_csv_raw,
    read_json_lines,
    read_parquet_folder,
    read_text_folder,
    write_snapshot,
)

PERSON = "name string, age int, job string"


def csv_to_parquet(
    spark: SparkSession, csv_folder: str, target: str, schema: str = PERSON, files: int | None = 1
) -> DataFrame:
    """Load headerless CSV with a declared schema, save it as Parquet, read it back.

    The target is a versioned table: the new rows replace its content through a
    commit, so a rerun, or a rerun after a stop midway, leaves exactly one copy
    visible.  It is one data file unless ``files`` gives another number; with None every task
    writes its own, which suits large tables.  All Parquet files of the new version are read
    back through a pattern.
    """
    rows = read_csv_declared(spark, csv_folder, schema)
    version = write_snapshot(rows, target, files=files)
    return read_parquet_folder(spark, f"{version}/*.parquet")


def csv_infer_named(spark: SparkSession, csv_folder: str, names: tuple[str, ...] = ("name", "age", "job")) -> DataFrame:
    """Headerless CSV with inferred types, columns named by position."""
    return read_csv_inferred(spark, csv_folder, names=list(names))


def csv_positional(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Headerless CSV as positional text columns ``_c0``, ``_c1``, ..."""
    return read_csv_raw(spark, csv_folder)


def json_people(spark: SparkSession, json_folder: str) -> tuple[DataFrame, DataFrame]:
    """JSON-lines people with an inferred schema; returns (rows, malformed lines).

    Rows come in record order ``name, age, job``; inference alone orders keys
    alphabetically.
    """
    rows, rejects = read_json_lines(spark, json_folder)
    order = [c for c in ("name", "age", "job") if c in rows.columns]
    return rows.select(*order, *[c for c in rows.columns if c not in order]), rejects


def age_counts_shared(rows: DataFrame, view: str | None = None) -> DataFrame:
    """Count rows by ``age`` and serve the counts through an application-wide view.

    The view lives in ``global_temp`` and is queried here from a second session of
    the same application, as any other session would.
    """
    spark = rows.sparkSession
    view = view or f"age_counts_{uuid.uuid4().hex[:12]}"
    counts = rows.groupBy("age").agg(F.count(F.lit(1)).alias("persons"))
    counts.createOrReplaceGlobalTempView(view)
    return spark.newSession().sql(f"SELECT age, persons FROM global_temp.{view}")


def folder_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts over every line of every file in ``folder``."""
    return word_count(read_text_folder(spark, folder))
