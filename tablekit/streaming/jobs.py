"""Streaming jobs over files that arrive in a folder.

Sinks are versioned tables from ``tablekit.sources.tables``: each micro-batch is
committed under its batch id, and a batch that Spark re-executes after a failure
finds its id committed and writes nothing.  Jobs run with ``availableNow`` by
default, which processes what has arrived and stops; calling the job again resumes
from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import append_changes, append_committed


def _run(writer, available_now: bool, timeout: float | None):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination(timeout)
    return q


def ingest_text_files(
    spark: SparkSession,
    source: str,
    parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    rows_table: str,
    rejects_table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Parse text files as they arrive and append rows and rejects to two tables.

    ``parse`` turns a frame of lines (``value``) into ``(rows, rejects)``.
    """
    stream = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    lines = stream.text(source)

    def commit(batch: DataFrame, batch_id: int):
        rows, rejects = parse(batch)
        append_committed(rows, rows_table, batch_id)
        append_committed(rejects, rejects_table, batch_id)

    writer = lines.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, timeout)


def running_word_count(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    sep: str = " ",
    files_per_batch: int | None = None,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Keep word counts of text files arriving in ``source`` current in ``table``.

    The counts live in the stream's state store.  Each micro-batch emits only the
    words it changed (update mode) and appends their new totals to the change
    table ``table``; ``read_latest(spark, table, WORD_COUNT_SCHEMA, ["word"])``
    gives the current counts.
    """
    from tablekit.operators.text import tokens

    stream = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    words = stream.text(source).select(F.explode(tokens(F.col("value"), sep)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def commit(updates: DataFrame, batch_id: int):
        append_changes(updates, table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now, timeout)


WORD_COUNT_SCHEMA = "word string, count bigint"
PURCHASE_SCHEMA = (
    "purchase_id bigint, sold_at string, store string, product string, amount int, price int, "
    "received_at timestamp_ntz"
)
WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, product string, purchases bigint, amount_sum bigint"
)


def _purchase_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    stream = spark.readStream.schema(PURCHASE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(source)


def window_totals_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    duplicate_horizon: str = "1 hour",
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Five-minute product totals over purchase files read in arrival order.

    Redelivered copies are dropped by purchase id within ``duplicate_horizon`` of
    arrival time, which bounds the de-duplication state.  Sale-time windows keep
    their state for the whole stream, so a record however late for its sale time
    still lands in its window.  Each batch appends the new totals of the windows
    it changed to the change table ``table``; ``read_latest(spark, table,
    WINDOW_SCHEMA, ["window_start", "product"])`` gives the current totals.
    """
    from tablekit.plans.purchases import window_totals

    p = (
        _purchase_stream(spark, source, files_per_batch)
        .withColumn("_tk_arrival", F.col("received_at").cast("timestamp"))
        .withWatermark("_tk_arrival", duplicate_horizon)
        .dropDuplicatesWithinWatermark(["purchase_id"])
    )
    totals = window_totals(p)

    def commit(updates: DataFrame, batch_id: int):
        append_changes(updates, table, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now, timeout)


def watermarked_window_totals(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    files_per_batch: int | None = 1,
    available_now: bool = True,
    timeout: float | None = None,
):
    """Five-minute product totals that are final once the sale-time watermark passes.

    The watermark trails the latest sale time seen by ``lateness``; a record whose
    sale time is older than the watermark is dropped, and each window is emitted
    once, when it closes (append mode).  State stays bounded by the open windows.
    """
    from tablekit.functions import strict_utc_timestamp

    sale = strict_utc_timestamp(F.col("sold_at"))
    p = (
        _purchase_stream(spark, source, files_per_batch)
        .select("purchase_id", sale.alias("_tk_sale"), "product", "amount")
        .where(F.col("_tk_sale").isNotNull())
        .withWatermark("_tk_sale", lateness)
        .dropDuplicatesWithinWatermark(["purchase_id"])
    )
    totals = (
        p.groupBy(F.window("_tk_sale", "5 minutes").alias("w"), "product")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("bigint").alias("amount_sum"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "product",
            "purchases",
            "amount_sum",
        )
    )

    def commit(final: DataFrame, batch_id: int):
        append_committed(final, table, batch_id)

    writer = totals.writeStream.outputMode("append").foreachBatch(commit).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now, timeout)
