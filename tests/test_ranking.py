"""Positions, ranks and row numbers equal the built-in windows, also on skewed keys."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators.ranking import rank_by, row_number_within, top_k_per_group, with_positions


def _skewed(spark):
    # Made-up rows: one key holds a third of the rows, NULL keys and values included.
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 11}")
        val = None if i % 13 == 0 else (i * 7) % 23
        rows.append((i, key, val))
    rows += [(5000, "hot", 1), (5000, "hot", 1)]
    return spark.createDataFrame(rows, "id long, key string, val int").repartition(5)


def test_rank_equals_builtin_rank(spark):
    df = _skewed(spark)
    got = rank_by(df, [F.asc_nulls_first("val")], ["val"])
    want = df.withColumn("rank", F.rank().over(Window.orderBy(F.asc_nulls_first("val"))))
    assert sorted(got.select("id", "key", "val", "rank").collect()) == sorted(
        want.select("id", "key", "val", "rank").collect()
    )


def test_row_number_laws_with_hot_group(spark):
    df = _skewed(spark)
    got = row_number_within(df, ["key"], [F.asc_nulls_first("val")]).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, []).append((r.rownum, r.val))
    assert len(got) == df.count()
    for key, items in by_key.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1)), key
        vals = [(-1 if v is None else v) for _, v in items]
        assert vals == sorted(vals), key


def test_positions_follow_order_and_do_not_depend_on_partitions(spark):
    df = _skewed(spark)
    for parts in (1, 7):
        got = with_positions(df.repartition(parts), [F.desc_nulls_last("val"), F.asc("id")]).collect()
        got.sort(key=lambda r: r.position)
        assert [r.position for r in got] == list(range(1, len(got) + 1))
        keys = [(-(r.val) if r.val is not None else 10**9, r.id) for r in got]
        assert keys == sorted(keys)


def test_top_k_per_group(spark):
    df = _skewed(spark).where(F.col("val").isNotNull())
    got = top_k_per_group(df, ["key"], [F.desc("val"), F.asc("id")], 2).collect()
    assert all(r["rank"] <= 2 for r in got)
    rows = df.collect()
    for key in {r.key for r in rows}:
        best = sorted([r for r in rows if r.key == key], key=lambda r: (-r.val, r.id))[:2]
        mine = sorted([r for r in got if r.key == key], key=lambda r: r["rank"])
        assert [r.id for r in mine] == [r.id for r in best]
