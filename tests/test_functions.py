"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tablekit.functions import (
    drop_final_cr,
    split_drop_trailing,
    split_keep_empty,
    strict_utc_date,
    strict_utc_timestamp,
    strip_white,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_keep_empty_matches_python(spark):
    values = ["a,1,", "", ",", "a,,b", "x", ",,,"]
    got = _one(spark, values, lambda c: split_keep_empty(c, ","))
    assert got == [v.split(",") for v in values]


def test_split_drop_trailing_is_jvm_like(spark):
    values = ["a,1,", "", ",", "a,,b", "x", ",,,", ",a"]
    got = _one(spark, values, lambda c: split_drop_trailing(c, ","))
    assert got == [["a", "1"], [""], [], ["a", "", "b"], ["x"], [], ["", "a"]]


def test_split_escapes_regex_characters(spark):
    assert _one(spark, ["a.b|c"], lambda c: split_keep_empty(c, "|")) == [["a.b", "c"]]


def test_drop_final_cr_only_at_end(spark):
    assert _one(spark, ["a\r", "a\r\r", "a\rb", "a"], drop_final_cr) == ["a", "a\r", "a\rb", "a"]


def test_strip_white_unicode(spark):
    assert _one(spark, [" a ", "　b\t", "c"], strip_white) == ["a", "b", "c"]


def test_strict_timestamp_and_date(spark):
    values = ["2024-03-01 12:05:00", "2024-02-30 10:00:00", "0000-00-00 00:00:00", "2024-03-01",
              "2024-03-01T12:05:00", "2024-03-01 12:05:00.5", "N/A", "", None]
    ts = _one(spark, values, lambda c: F.unix_timestamp(strict_utc_timestamp(c)))
    assert ts == [1709294700] + [None] * 8
    days = _one(spark, values, strict_utc_date)
    assert days == [dt.date(2024, 3, 1)] + [None] * 8


def test_strict_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one(spark, ["2024-03-01 00:30:00"], lambda c: F.unix_timestamp(strict_utc_timestamp(c)))
        day = _one(spark, ["2024-03-01 00:30:00"], strict_utc_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [1709253000]
    assert day == [dt.date(2024, 3, 1)]


def test_calendar_shifts_clamp_to_month_end(spark):
    from tablekit.functions import epoch_date

    # Made-up sale times around month and year ends, including a leap day.
    values = ["2023-12-31 23:59:59", "2024-02-29 00:00:00", "2024-01-30 12:00:00", "1970-01-01 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    day = strict_utc_date(F.col("v"))
    epoch = F.unix_timestamp(strict_utc_timestamp(F.col("v")))
    rows = df.select(
        F.add_months(day, 2).alias("m2"), F.date_add(day, 3).alias("d3"), F.last_day(day).alias("end"),
        epoch_date(epoch).alias("ed"), day.alias("d"),
    ).collect()
    assert [r.m2 for r in rows] == [dt.date(2024, 2, 29), dt.date(2024, 4, 29), dt.date(2024, 3, 30), dt.date(1970, 3, 1)]
    assert [r.d3 for r in rows] == [dt.date(2024, 1, 3), dt.date(2024, 3, 3), dt.date(2024, 2, 2), dt.date(1970, 1, 4)]
    assert [r.end for r in rows] == [dt.date(2023, 12, 31), dt.date(2024, 2, 29), dt.date(2024, 1, 31), dt.date(1970, 1, 31)]
    assert all(r.ed == r.d for r in rows)
