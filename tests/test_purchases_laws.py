"""Purchase jobs without an SQL statement of their answer, and the idempotent daily merge."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.plans import purchases
from tablekit.session import fresh_path
from tests import brute, oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_row_number(spark, scale):
    folder = oracle.data_dir(scale)
    rows = purchases.purchase_product_row_number(spark, folder).collect()
    assert len(rows) == len(brute.table(folder, "purchases"))
    groups = {}
    for r in rows:
        groups.setdefault(r.product, []).append((r.rownum, r.amount))
    for items in groups.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        amounts = [-(10**9) if a is None else a for _, a in items]
        assert amounts == sorted(amounts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_per_store(spark, scale):
    folder = oracle.data_dir(scale)
    src = brute.table(folder, "purchases")
    rows = purchases.purchase_one_per_store(spark, folder).collect()
    assert Counter(r.store for r in rows) == Counter({s: 1 for s in {r["store"] for r in src}})
    all_rows = {tuple(r.values()) for r in src}
    assert all(tuple(r) in all_rows for r in rows)


def test_merge_rerun_leaves_table_unchanged(spark):
    folder = oracle.data_dir("odd")
    p = spark.read.parquet(f"{folder}/purchases.parquet")
    report = fresh_path(spark, "merge_test")
    final = purchases.merge_by_arrival_day(spark, p, report)
    before = Counter(tuple(r) for r in final.collect())
    assert purchases.merge_batch(spark, p, report) is False
    assert Counter(tuple(r) for r in purchases.read_merged(spark, report).collect()) == before
    want = oracle.rows_of_duck(oracle.duck(folder), purchases.PURCHASE_DAILY_STORE_TOTALS_SQL)
    oracle.assert_same_multiset(oracle.rows_of_spark(final), want)


def test_merge_takes_days_in_any_order_and_days_that_grow(spark):
    folder = oracle.data_dir("odd")
    p = spark.read.parquet(f"{folder}/purchases.parquet")
    report = fresh_path(spark, "merge_order")
    late = F.dayofmonth("received_at") > 12
    half = F.col("purchase_id") % 2 == 0
    for part in (late & half, late & ~half, ~late & ~half, ~late):
        purchases.merge_batch(spark, p.where(part), report)
    want = oracle.rows_of_duck(oracle.duck(folder), purchases.PURCHASE_DAILY_STORE_TOTALS_SQL)
    oracle.assert_same_multiset(oracle.rows_of_spark(purchases.read_merged(spark, report)), want)


@pytest.mark.parametrize("job", [purchases.purchase_product_overlap, purchases.purchase_product_dropped])
def test_week_comparison_scans_once_and_sums_before_the_shuffle(spark, job):
    plan = job(spark, oracle.data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("partial_max") > 0 and plan.count("Exchange hashpartitioning") == 1


def test_merge_resumes_after_a_stop(spark):
    import datetime as dt

    folder = oracle.data_dir("odd")
    p = spark.read.parquet(f"{folder}/purchases.parquet")
    report = fresh_path(spark, "merge_resume")
    # The first run stops after the first days have arrived.
    early = p.where(F.col("received_at") < F.lit(dt.datetime(2024, 3, 10)).cast("timestamp_ntz"))
    purchases.merge_by_arrival_day(spark, early, report)
    final = purchases.merge_by_arrival_day(spark, p, report)
    want = oracle.rows_of_duck(oracle.duck(folder), purchases.PURCHASE_DAILY_STORE_TOTALS_SQL)
    oracle.assert_same_multiset(oracle.rows_of_spark(final), want)


def test_merge_batch_with_no_readable_sale(spark):
    import datetime as dt

    # Made-up batches: the first holds only unreadable sale times.
    rows = [
        (1, "N/A", "s1", "pen", 1, 2, dt.datetime(2024, 3, 1, 9)),
        (2, "2024-03-01 10:00:00", "s1", "pen", 3, 2, dt.datetime(2024, 3, 2, 9)),
        (2, "2024-03-01 10:00:00", "s1", "pen", 3, 2, dt.datetime(2024, 3, 2, 9)),
    ]
    df = spark.createDataFrame(rows, "purchase_id long, sold_at string, store string, product string, amount int, price int, received_at timestamp_ntz")
    report = fresh_path(spark, "merge_empty")
    got = [tuple(r) for r in purchases.merge_by_arrival_day(spark, df, report).collect()]
    assert got == [(dt.date(2024, 3, 1), "s1", 1, 3, 6)]


def test_merge_opens_few_folders(spark, monkeypatch):
    monkeypatch.setattr(purchases, "FOLD_AFTER", 3)
    # Made-up purchases, one a day; the first comes again every day.
    rows = [(i, f"2024-03-{i + 1:02} 10:00:00", "s", 2, 5) for i in range(9)]
    report = fresh_path(spark, "merge_fold")
    for i in range(9):
        table = spark.createDataFrame([rows[i], rows[0]], "purchase_id long, sold_at string, store string, amount int, price int")
        assert purchases.merge_batch(spark, table, report)
        assert not purchases.merge_batch(spark, table, report)
        assert len(purchases.folders_since(spark, report, purchases.FOLDED)) <= 3
    assert sorted(r.sale_date.day for r in purchases.read_merged(spark, report).collect()) == list(range(1, 10))
    assert {tuple(r)[1:] for r in purchases.read_merged(spark, report).collect()} == {("s", 1, 2, 10)}
