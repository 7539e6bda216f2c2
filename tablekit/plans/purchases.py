"""Jobs over the shop purchase records (``purchases``).

Records arrive in order of ``received_at``; about one in a hundred is delivered
twice as an exact copy, so jobs that count purchases first keep one row per
``purchase_id``.  Sale times are text and count only when they read exactly as
``yyyy-MM-dd HH:mm:ss`` with a real calendar time, taken as UTC.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tablekit.functions import epoch_date, strict_utc_date, strict_utc_timestamp, utc_today
from tablekit.operators.ranking import rank_by, row_number_within
from tablekit.session import fresh_path, kept, read_table
from tablekit.sources import inline_table, read_versioned, write_snapshot
from tablekit.sources.tables import commit_folder, folders_since, read_files

SALE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


def once_per_purchase(df: DataFrame) -> DataFrame:
    """One row per ``purchase_id``; redelivered copies are identical, so any one is kept.

    Because a copy equals its original in every column, removing whole-row
    duplicates of the projected columns keeps exactly one row per purchase.  That
    runs as a hash aggregate with map-side combining, where a keyed
    ``dropDuplicates`` would need a sort to carry text columns.
    """
    return df.distinct()


def sale_ntz(c: Column) -> Column:
    """Readable sale time as a zone-less timestamp, for exact differences."""
    return F.when(strict_utc_timestamp(c).isNotNull(), F.to_timestamp_ntz(c, F.lit(SALE_FORMAT)))


SALE_TS = "_tk_sale_ts"


def with_sale_time(df: DataFrame) -> DataFrame:
    """Keep rows with a readable sale time and add that time as ``_tk_sale_ts``.

    The time is produced by exploding a one-element array, which materialises
    it once per row: filters and aggregates read the generated column instead of
    re-running the pattern check and the parse.
    """
    ts = strict_utc_timestamp(F.col("sold_at"))
    return df.select("*", F.explode(F.array(ts)).alias(SALE_TS)).where(F.col(SALE_TS).isNotNull())


def _timed(df: DataFrame) -> DataFrame:
    return df if SALE_TS in df.columns else with_sale_time(df)


def _sale_date() -> Column:
    return epoch_date(F.unix_seconds(F.col(SALE_TS)))


# --- windows and daily reports ------------------------------------------------------


def window_totals(purchases: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Purchases and units per product in epoch-aligned, half-open sale-time windows.

    Rows must already hold one row per purchase; rows without a readable sale
    time are left out.  No action is taken, so the same code also runs on a
    streaming frame.
    """
    return (
        _timed(purchases)
        .groupBy(F.window(SALE_TS, duration).alias("w"), "product")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("bigint").alias("amount_sum"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "product",
            "purchases",
            "amount_sum",
        )
    )


def purchase_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product in five-minute sale-time windows, each purchase once."""
    p = _purchases(spark, folder).select("purchase_id", "sold_at", "product", "amount")
    return window_totals(once_per_purchase(with_sale_time(p)))


PURCHASE_WINDOW_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, sold_at, product, amount FROM purchases
           WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
     t AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, strptime(sold_at, '%Y-%m-%d %H:%M:%S')) AS ws FROM p)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, product,
       count(*) AS purchases, sum(amount)::BIGINT AS amount_sum
FROM t GROUP BY ws, product
"""


def daily_store_totals(purchases: DataFrame) -> DataFrame:
    """Purchases, units and exact revenue per sale date and store.

    Rows must already hold one row per purchase; rows without a readable sale
    time are left out.  Revenue multiplies in 64 bits.
    """
    revenue = F.col("amount").cast("bigint") * F.col("price").cast("bigint")
    return (
        _timed(purchases)
        .select(_sale_date().alias("sale_date"), "store", "amount", revenue.alias("_tk_rev"))
        .groupBy("sale_date", "store")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("amount").cast("bigint").alias("units"),
            F.sum("_tk_rev").cast("bigint").alias("revenue"),
        )
    )


def _readable_once(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return once_per_purchase(with_sale_time(_purchases(spark, folder).select(*cols)))


def purchase_daily_store_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily report per store, written as a table whose content it replaces.

    ``target`` is the report table; by default a new table in the work folder.
    Returns the rows read back from the table.
    """
    target = target or fresh_path(spark, "purchase_daily_store_totals")
    report = daily_store_totals(
        _readable_once(spark, folder, ["purchase_id", "sold_at", "store", "amount", "price"])
    )
    write_snapshot(report, target, files=None)
    return read_versioned(spark, target)


PURCHASE_DAILY_STORE_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, sold_at, store, amount, price FROM purchases
           WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT CAST(substr(sold_at, 1, 10) AS DATE) AS sale_date, store, count(*) AS purchases,
       sum(amount)::BIGINT AS units, sum(amount::BIGINT * price::BIGINT)::BIGINT AS revenue
FROM p GROUP BY 1, 2
"""

REPORT_SCHEMA = "sale_date date, store string, purchases bigint, units bigint, revenue bigint"
LEDGER_SCHEMA = "purchase_id bigint, sale_date date"
#: Batches after which the report is folded into one folder, and how such folders are named.
FOLD_AFTER = 16
FOLDED = "base"


def merge_batch(spark: SparkSession, batch_rows: DataFrame, report: str) -> bool:
    """Add a batch of arrived purchases to the daily report; False if it holds nothing new.

    A purchase counts once, however often and in whatever batches it arrives: an anti join
    against the ledger of counted purchases removes the others, so a repeated batch changes
    nothing.  The ledger holds ids sorted by sale date.  A copy carries its original's sale time,
    so only the ledger's row groups of this batch's sale dates are read.

    Each batch writes its own ids and its own additions to the report's (sale_date, store)
    rows, and one marker makes both current.  If another writer commits first, the batch is
    counted anew against the ledger as it then is.  After ``FOLD_AFTER`` batches they are
    folded into one, so a batch opens a bounded number of folders.
    """
    arrived = (
        once_per_purchase(with_sale_time(batch_rows.select("purchase_id", "sold_at", "store", "amount", "price")))
        .withColumn("sale_date", strict_utc_date(F.col("sold_at")))
        .drop(SALE_TS)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        dates = [r[0] for r in arrived.select("sale_date").distinct().collect()]
        while dates:
            folders = folders_since(spark, report, FOLDED)
            fresh = arrived
            if folders:
                ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{folder}/ledger" for folder in folders.values()])
                earlier = ledger.where(F.col("sale_date").isin(dates))
                fresh = arrived.join(earlier, ["purchase_id", "sale_date"], "left_anti")
                if fresh.isEmpty():
                    break
            batch = max(folders, default=0) + 1
            folder = f"{report}/v{batch:020d}-{uuid.uuid4().hex}"
            fresh.select("purchase_id", "sale_date").sortWithinPartitions("sale_date").write.parquet(f"{folder}/ledger")
            daily_store_totals(fresh).write.parquet(f"{folder}/added")
            if commit_folder(spark, report, batch, folder):
                if len(folders) + 1 >= FOLD_AFTER:
                    fold_batches(spark, report)
                return True
        return False
    finally:
        arrived.unpersist()


def fold_batches(spark: SparkSession, report: str) -> bool:
    """Replace the committed batches by one that holds them all; False if another writer commits first.

    Readers and later batches start from it.  Nothing is deleted.
    """
    folders = folders_since(spark, report, FOLDED)
    batch = max(folders, default=0) + 1
    folder = f"{report}/{FOLDED}{batch:020d}-{uuid.uuid4().hex}"
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{f}/ledger" for f in folders.values()])
    ledger.repartitionByRange("sale_date", "purchase_id").sortWithinPartitions("sale_date").write.parquet(f"{folder}/ledger")
    _summed(spark, folders.values()).write.parquet(f"{folder}/added")
    return commit_folder(spark, report, batch, folder)


def _summed(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    added = spark.read.schema(REPORT_SCHEMA).parquet(*[f"{folder}/added" for folder in folders])
    measures = ("purchases", "units", "revenue")
    return added.groupBy("sale_date", "store").agg(*[F.sum(m).alias(m) for m in measures])


def read_merged(spark: SparkSession, report: str) -> DataFrame:
    """The daily report: the sum of what each committed batch added."""
    folders = folders_since(spark, report, FOLDED).values()
    if not folders:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return _summed(spark, folders)


def merge_by_arrival_day(spark: SparkSession, purchases: DataFrame, report: str) -> DataFrame:
    """Merge purchases into the report in batches by UTC date of ``received_at``.

    Each batch selects its rows with a range on ``received_at``, which the Parquet scan can
    use to skip row groups of other days.  A day that has grown since an earlier run adds
    its new purchases.  The list of days (one value per day) is brought to the driver.
    """
    day = F.to_date(F.col("received_at"))
    for d in sorted(r[0] for r in purchases.select(day.alias("d")).distinct().collect()):
        start = dt.datetime(d.year, d.month, d.day)
        arrived = (F.col("received_at") >= F.lit(start).cast("timestamp_ntz")) & (
            F.col("received_at") < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")
        )
        merge_batch(spark, purchases.where(arrived), report)
    return read_merged(spark, report)


def purchase_daily_totals_merge(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Keep the daily store report current by merging arrival-day batches into it."""
    report = report or fresh_path(spark, "purchase_daily_totals")
    cols = ["purchase_id", "sold_at", "store", "amount", "price", "received_at"]
    return merge_by_arrival_day(spark, _purchases(spark, folder).select(*cols), report)


PURCHASE_DAILY_TOTALS_MERGE_SQL = PURCHASE_DAILY_STORE_TOTALS_SQL


def purchase_unusual_days(spark: SparkSession, folder: str, times: float = 5.0) -> DataFrame:
    """Days on which a store's units lie more than ``times`` its usual spread from its usual units.

    Usual is the median over all sale dates, days without a sale counting 0, and the spread
    is the median distance from it.  A store has one row per day, so its days travel together.
    """
    cols = ["purchase_id", "sold_at", "store", "amount", "price"]
    days = daily_store_totals(_readable_once(spark, folder, cols)).select("sale_date", "store", F.coalesce("units", F.lit(0)).alias("units"))
    dates = days.agg(F.array_sort(F.collect_set("sale_date")).alias("dates"))
    sold = days.groupBy("store").agg(F.map_from_entries(F.collect_list(F.struct("sale_date", "units"))).alias("sold"))
    # One row on the right, holding one date per day of trade.
    every = sold.join(F.broadcast(dates)).select("store", F.explode("dates").alias("sale_date"), "sold")
    units = every.select("store", "sale_date", F.coalesce(F.col("sold")[F.col("sale_date")], F.lit(0)).alias("units"))
    usual = Window.partitionBy("store")
    spread = units.withColumn("usual", F.median("units").over(usual))
    away = F.abs(F.col("units") - F.col("usual"))
    judged = spread.withColumn("spread", F.median(away).over(usual))
    return judged.where((F.col("spread") > 0) & (away > times * F.col("spread"))).select("sale_date", "store", "units", "usual", "spread")


PURCHASE_UNUSUAL_DAYS_SQL = (
    "WITH d AS (" + PURCHASE_DAILY_STORE_TOTALS_SQL + """),
     g AS (SELECT s.store, t.sale_date FROM (SELECT DISTINCT store FROM d) s CROSS JOIN (SELECT DISTINCT sale_date FROM d) t),
     u AS (SELECT g.store, g.sale_date, coalesce(d.units, 0) AS units FROM g
           LEFT JOIN d ON g.store IS NOT DISTINCT FROM d.store AND g.sale_date = d.sale_date),
     m AS (SELECT *, median(units) OVER (PARTITION BY store) AS usual FROM u),
     a AS (SELECT *, median(abs(units - usual)) OVER (PARTITION BY store) AS spread FROM m)
SELECT sale_date, store, units, usual, spread FROM a WHERE spread > 0 AND abs(units - usual) > 5 * spread
"""
)


# --- week comparisons, counts and labels ----------------------------------------------

FIRST_WEEK = (dt.date(2024, 3, 1), dt.date(2024, 3, 7))
LAST_WEEK = (dt.date(2024, 3, 25), dt.date(2024, 3, 31))


def _products_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Every product sold in either week, with a flag for each; one scan and one shuffle."""
    day = strict_utc_date(F.col("sold_at"))
    first, last = (day.between(F.lit(a), F.lit(b)) for a, b in (FIRST_WEEK, LAST_WEEK))
    sold = _purchases(spark, folder).select("product", first.alias("first"), last.alias("last"))
    return sold.where("first or last").groupBy("product").agg(F.max("first").alias("first"), F.max("last").alias("last"))


def purchase_product_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold in both the first and the last week of March 2024."""
    return _products_by_week(spark, folder).where("first and last").select("product")


def purchase_product_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products of the first week of March 2024 never sold in its last week."""
    return _products_by_week(spark, folder).where("first and not last").select("product")


_WEEK_SQL = """
WITH p AS (SELECT product, CAST(substr(sold_at, 1, 10) AS DATE) AS d FROM purchases
           WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT product FROM p WHERE d BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
__OP__
SELECT product FROM p WHERE d BETWEEN DATE '2024-03-25' AND DATE '2024-03-31'
"""
PURCHASE_PRODUCT_OVERLAP_SQL = _WEEK_SQL.replace("__OP__", "INTERSECT")
PURCHASE_PRODUCT_DROPPED_SQL = _WEEK_SQL.replace("__OP__", "EXCEPT")


def purchase_amount_histogram(spark: SparkSession, folder: str, low: int = 0, high: int = 60) -> DataFrame:
    """Distinct purchases per unit count in ``[low, high)``, zero where none.

    The sequence is generated with ``range`` and left-joined to the counts, which
    hold at most ``high - low`` rows and are broadcast.
    """
    p = _purchases(spark, folder).select("purchase_id", "amount")
    counts = (
        p.where(F.col("amount").between(low, high - 1))
        .groupBy(F.col("amount").cast("bigint").alias("a"))
        .agg(F.count_distinct("purchase_id").alias("n"))
    )
    seq = spark.range(low, high).withColumnRenamed("id", "amount")
    return seq.join(F.broadcast(counts), seq["amount"] == counts["a"], "left").select(
        "amount", F.coalesce("n", F.lit(0)).cast("bigint").alias("purchases")
    )


PURCHASE_AMOUNT_HISTOGRAM_SQL = """
SELECT r.range::BIGINT AS amount, count(DISTINCT p.purchase_id)::BIGINT AS purchases
FROM range(0, 60) r LEFT JOIN purchases p ON p.amount = r.range
GROUP BY r.range
"""

PRODUCT_CATEGORIES = [
    ("note", "paper"),
    ("notebook", "paper"),
    ("sketchbook", "paper"),
    ("pencil", "writing"),
    ("marker", "writing"),
    ("highlighter", "writing"),
    ("bag", "carrying"),
]


def purchase_product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchases per product with a category from a small inline list."""
    cats = inline_table(spark, PRODUCT_CATEGORIES, "_k string, category string")
    counts = _purchases(spark, folder).groupBy("product").agg(
        F.count_distinct("purchase_id").alias("purchases")
    )
    return counts.join(F.broadcast(cats), counts["product"] == cats["_k"], "left").select(
        "product", "category", "purchases"
    )


PURCHASE_PRODUCT_LABELS_SQL = """
WITH c(k, category) AS (VALUES ('note','paper'), ('notebook','paper'), ('sketchbook','paper'),
     ('pencil','writing'), ('marker','writing'), ('highlighter','writing'), ('bag','carrying'))
SELECT p.product, c.category, count(DISTINCT p.purchase_id) AS purchases
FROM purchases p LEFT JOIN c ON p.product = c.k GROUP BY p.product, c.category
"""


def purchase_late_arrivals(spark: SparkSession, folder: str, bound_seconds: int = 600) -> DataFrame:
    """Purchases whose record arrived more than ``bound_seconds`` after the sale.

    The delay is compared exactly (arrival times carry microseconds) and reported
    in whole seconds rounded down.
    """
    p = once_per_purchase(_purchases(spark, folder).select("purchase_id", "sold_at", "received_at"))
    timed = p.select("*", F.explode(F.array(sale_ntz(F.col("sold_at")))).alias("_tk_sale")).where(
        F.col("_tk_sale").isNotNull()
    )
    late = (F.col("received_at") - F.col("_tk_sale")) > F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    delay = F.unix_timestamp(F.col("received_at")) - F.unix_timestamp(F.col("_tk_sale"))
    return timed.where(late).select(
        "purchase_id", "sold_at", "received_at", delay.cast("bigint").alias("delay_seconds")
    )


PURCHASE_LATE_ARRIVALS_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, sold_at, received_at,
                  strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS s FROM purchases
           WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT purchase_id, sold_at, received_at,
       floor(epoch_us(received_at) / 1000000)::BIGINT - epoch(s)::BIGINT AS delay_seconds
FROM p WHERE received_at - s > INTERVAL 600 SECOND
"""


# --- calendar -------------------------------------------------------------------------


def purchase_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds, date, date of the epoch, two months and three days later, month end."""
    p = _purchases(spark, folder).select("purchase_id", "sold_at")
    ts = strict_utc_timestamp(F.col("sold_at"))
    day = strict_utc_date(F.col("sold_at"))
    epoch = F.unix_timestamp(ts)
    return p.select(
        "purchase_id",
        epoch.cast("bigint").alias("epoch_seconds"),
        day.alias("sale_date"),
        epoch_date(epoch).alias("epoch_date"),
        F.add_months(day, 2).alias("plus_2_months"),
        F.date_add(day, 3).alias("plus_3_days"),
        F.last_day(day).alias("month_end"),
    )


PURCHASE_CALENDAR_SQL = """
WITH p AS (SELECT purchase_id,
                  CASE WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') END AS ts FROM purchases)
SELECT purchase_id, epoch(ts)::BIGINT AS epoch_seconds, ts::DATE AS sale_date, ts::DATE AS epoch_date,
       (ts::DATE + INTERVAL 2 MONTH)::DATE AS plus_2_months, (ts::DATE + INTERVAL 3 DAY)::DATE AS plus_3_days,
       last_day(ts::DATE) AS month_end
FROM p
"""


def purchases_before_today(spark: SparkSession, folder: str) -> DataFrame:
    """Count of records whose sale date is before today (UTC); the date is not returned."""
    day = strict_utc_date(F.col("sold_at"))
    p = _purchases(spark, folder).select("sold_at")
    return p.agg(F.count_if(day < utc_today()).cast("bigint").alias("purchases"))


PURCHASES_BEFORE_TODAY_SQL = """
SELECT count(*) AS purchases FROM purchases
WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S')::DATE < current_date
"""


# --- de-duplication and ranking -------------------------------------------------------


def purchase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase id, all columns unchanged.

    Keyed on the id alone, so it also holds for inputs whose copies differ.
    """
    return _purchases(spark, folder).dropDuplicates(["purchase_id"])


PURCHASE_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"


def purchase_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row once; NULL equals NULL."""
    return _purchases(spark, folder).distinct()


PURCHASE_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM purchases"


def purchase_one_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """One arbitrary record per store (NULL store is one group).

    The first-row aggregate is partial, so a store holding a third of all rows
    still sends one row per map task to the shuffle.
    """
    return _purchases(spark, folder).dropDuplicates(["store"])


def purchase_product_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Number records within each product by units, smallest (NULL) first."""
    p = _purchases(spark, folder).select("purchase_id", "product", "amount")
    return row_number_within(p, ["product"], [F.asc_nulls_first("amount")])


def purchase_amount_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every record by units over the whole table; ties share a rank."""
    p = _purchases(spark, folder).select("purchase_id", "amount")
    return rank_by(p, [F.asc_nulls_first("amount")], ["amount"])


PURCHASE_AMOUNT_RANK_SQL = """
SELECT purchase_id, amount, (rank() OVER (ORDER BY amount ASC NULLS FIRST))::INTEGER AS rank FROM purchases
"""


def purchase_store_day_top(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` stores with the highest revenue on each sale date, ties by store name.

    Built on the daily store report; the per-date limit is applied before the
    shuffle, so a busy date sends at most ``k`` rows per map task.
    """
    from tablekit.operators.ranking import top_k_per_group

    report = daily_store_totals(
        _readable_once(spark, folder, ["purchase_id", "sold_at", "store", "amount", "price"])
    )
    top = top_k_per_group(
        report, ["sale_date"], [F.desc_nulls_last("revenue"), F.asc_nulls_first("store")], k
    )
    return top.select("sale_date", F.col("rank").cast("int").alias("rank"), "store", "revenue")


PURCHASE_STORE_DAY_TOP_SQL = (
    "WITH r AS (" + PURCHASE_DAILY_STORE_TOTALS_SQL + "), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY sale_date ORDER BY revenue DESC NULLS LAST, "
    "store ASC NULLS FIRST) AS rank FROM r) "
    "SELECT sale_date, rank::INTEGER AS rank, store, revenue FROM n WHERE rank <= 3"
)


def purchase_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and units per UTC hour of day of the sale time, each purchase once."""
    p = _readable_once(spark, folder, ["purchase_id", "sold_at", "amount"])
    hour = (F.floor(F.unix_seconds(F.col(SALE_TS)) / 3600) % 24).cast("int")
    return p.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("bigint").alias("units")
    )


PURCHASE_HOURLY_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT purchase_id, sold_at, amount FROM purchases
           WHERE regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT hour(strptime(sold_at, '%Y-%m-%d %H:%M:%S'))::INTEGER AS hour, count(*) AS purchases,
       sum(amount)::BIGINT AS units
FROM p GROUP BY 1
"""


ARCHIVE_FORMATS = ("parquet", "csv", "json")


def archive_purchases(purchases: DataFrame, target: str, formats: Sequence[str] = ARCHIVE_FORMATS, files: int | None = None) -> dict[str, str]:
    """Save clean purchases under ``target`` in each format, and all others in ``quarantine``.

    A purchase is clean when its sale time is readable and nothing is missing; it is saved
    with that time.  Each format gets up to ``files`` files, by default one for each shuffle
    partition and four at least.  Returns the new version's folder per format and for the quarantine;
    a rerun makes new versions and leaves one copy current.

    Purchases are dealt to the files once, when copies are removed, and every format is
    written from there.
    """
    files = files or max(4, int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = once_per_purchase(purchases.repartition(files, "purchase_id")).withColumn(SALE_TS, strict_utc_timestamp(F.col("sold_at")))
    with kept(own) as checked:
        clean = F.lit(True)
        for c in checked.columns:
            clean &= F.col(c).isNotNull()
        rows = checked.where(clean).withColumn("sold_at", F.col(SALE_TS)).drop(SALE_TS)
        saved = {f: write_snapshot(rows, f"{target}/{f}", format=f) for f in formats}
        saved["quarantine"] = write_snapshot(checked.where(~clean).drop(SALE_TS), f"{target}/quarantine")
    return saved


def purchase_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean purchases saved as Parquet, CSV and JSON and read back, with the format of each row."""
    purchases = _purchases(spark, folder)
    saved = archive_purchases(purchases, fresh_path(spark, "purchase-archive"))
    columns = [f"{f.name} {'timestamp' if f.name == 'sold_at' else f.dataType.simpleString()}" for f in purchases.schema]
    back = [
        read_files(spark, f"{saved[f]}/part-*.{f}*", f, ", ".join(columns)).select(F.lit(f).alias("format"), "*") for f in ARCHIVE_FORMATS
    ]
    return reduce(DataFrame.unionByName, back)


PURCHASE_ARCHIVE_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
     t AS (SELECT * REPLACE (CASE WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                  THEN TRY_CAST(sold_at AS TIMESTAMP) END AS sold_at) FROM p)
SELECT unnest(['parquet', 'csv', 'json']) AS format, purchase_id, sold_at, store, product, amount, price, received_at FROM t
WHERE sold_at IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL AND price IS NOT NULL
"""
