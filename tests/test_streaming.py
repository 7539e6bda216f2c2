"""Streaming jobs resume after a failed batch without losing or repeating rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.operators.lines import quoted_export
from tablekit.session import fresh_path
from tablekit.sources.tables import read_appended, read_latest
from tablekit.streaming import jobs

ROWS = "age int, job string, marital string, education string, balance int"


def _write_files(spark, folder, groups):
    for i, lines in enumerate(groups):
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(f"{folder}/f{i:03d}")


def test_ingest_resumes_after_a_failed_batch(spark):
    # Made-up export lines: a header, good rows, a cut-off row and an empty line.
    header = '"age";"job";"marital";"education";"default";"balance"'
    groups = [
        [header, '30;"admin.";"single";"primary";"no";10', '31;"chef";"married";"tertiary";"no";-5'],
        [header, '40;"nurse";"single";"secondary";"no";7', '41;"cut'],
        ["", '50;"pilot";"divorced";"primary";"yes";0'],
    ]
    source = fresh_path(spark, "ingest_src")
    _write_files(spark, source, groups)
    rows_t, rejects_t, ckpt = (fresh_path(spark, n) for n in ("rows", "rejects", "ckpt"))
    state = {"batches": 0}

    def failing_parse(df):
        state["batches"] += 1
        if state["batches"] == 2:
            raise RuntimeError("made-up failure in the second batch")
        return quoted_export(df)

    with pytest.raises(Exception):
        jobs.ingest_text_files(spark, source, failing_parse, rows_t, rejects_t, ckpt, files_per_batch=1)

    def fails_after_rows(df):
        # The rows of this batch are committed, then writing its rejects fails.
        rows, rejects = quoted_export(df)
        return rows, rejects.select(F.raise_error(F.lit("made-up failure after the rows")).cast("string").alias("value"))

    with pytest.raises(Exception):
        jobs.ingest_text_files(spark, source, fails_after_rows, rows_t, rejects_t, ckpt, files_per_batch=1)
    jobs.ingest_text_files(spark, source, quoted_export, rows_t, rejects_t, ckpt, files_per_batch=1)
    got = Counter(tuple(r) for r in read_appended(spark, rows_t, ROWS).collect())
    assert got == Counter(
        [(30, "admin.", "single", "primary", 10), (31, "chef", "married", "tertiary", -5),
         (40, "nurse", "single", "secondary", 7), (50, "pilot", "divorced", "primary", 0)]
    )
    rejects = sorted(r.value for r in read_appended(spark, rejects_t, "value string").collect())
    assert rejects == ["", '41;"cut']


def test_running_word_count_across_restarts(spark):
    source = fresh_path(spark, "words_src")
    table, ckpt = fresh_path(spark, "words"), fresh_path(spark, "words_ckpt")
    batches = [["a b", "b  c"], ["", "c c"], ["a"]]
    for i, lines in enumerate(batches):
        _write_files(spark, f"{source}/slice{i}", [lines])
        jobs.running_word_count(spark, source, table, ckpt)
    got = {r.word: r["count"] for r in read_latest(spark, table, jobs.WORD_COUNT_SCHEMA, ["word"]).collect()}
    want = Counter(t for lines in batches for line in lines for t in line.split(" "))
    assert got == dict(want)


def test_window_totals_stream_drops_redelivered_copies(spark, tmp_path):
    import datetime as dt

    rows = [
        (1, "2024-03-01 10:01:00", "s1", "pen", 2, 3, dt.datetime(2024, 3, 1, 10, 1, 5)),
        (1, "2024-03-01 10:01:00", "s1", "pen", 2, 3, dt.datetime(2024, 3, 1, 10, 1, 5)),
        (2, "2024-03-01 10:04:59", "s1", "pen", -1, 3, dt.datetime(2024, 3, 1, 10, 5, 1)),
        (3, "2024-03-01 10:05:00", "s2", None, 4, 1, dt.datetime(2024, 3, 1, 12, 0, 0)),
        (4, "N/A", "s2", "pen", 9, 1, dt.datetime(2024, 3, 1, 12, 0, 1)),
    ]
    df = spark.createDataFrame(rows, jobs.PURCHASE_SCHEMA)
    source = fresh_path(spark, "purchases_src")
    table, ckpt = fresh_path(spark, "totals"), fresh_path(spark, "totals_ckpt")
    df.where(F.col("purchase_id") <= 2).coalesce(1).write.parquet(f"{source}/a")
    jobs.window_totals_stream(spark, source, table, ckpt)
    df.where(F.col("purchase_id") > 2).coalesce(1).write.parquet(f"{source}/b")
    jobs.window_totals_stream(spark, source, table, ckpt)
    got = sorted(
        (r.window_start.strftime("%H:%M"), r.product, r.purchases, r.amount_sum)
        for r in read_latest(spark, table, jobs.WINDOW_SCHEMA, ["window_start", "product"]).collect()
    )
    assert got == [("10:00", "pen", 2, 1), ("10:05", None, 1, 4)]


def test_compacted_change_table_reads_the_same(spark):
    from tablekit.sources.tables import append_changes, compact_changes

    table = fresh_path(spark, "changes")
    schema = "k string, v long"
    append_changes(spark.createDataFrame([("a", 1), (None, 5)], schema), table, 0)
    append_changes(spark.createDataFrame([("a", 2), ("b", 1)], schema), table, 1)
    before = sorted(tuple(r) for r in read_latest(spark, table, schema, ["k"]).collect() if r.k)
    assert compact_changes(spark, table, schema, ["k"]) == 1
    append_changes(spark.createDataFrame([("b", 7)], schema), table, 2)
    after = {r.k: r.v for r in read_latest(spark, table, schema, ["k"]).collect()}
    assert before == [("a", 2), ("b", 1)]
    assert after == {"a": 2, "b": 7, None: 5}
