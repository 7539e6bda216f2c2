"""Jobs over till receipts (``baskets``: basket_id, customer_id, store, paid_at, items).

``items`` lists a receipt's lines as (product, amount, price).  Returns have negative
amounts, and customers without a card have no id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.itemsets import association_rules, frequent_sets
from tablekit.operators.ranking import rank_by
from tablekit.session import read_table


def _baskets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "baskets")


def _revenue() -> Column:
    """Sum of amount times price over the lines that have both; NULL if none has."""
    lines = F.transform("items", lambda i: i["amount"].cast("long") * i["price"])
    known = F.array_compact(lines)
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0).cast("long"), lambda a, x: a + x))


def basket_product_rules(spark: SparkSession, folder: str, one_in: int = 100) -> DataFrame:
    """Which products are bought together: rules from frequent product sets of any size.

    A set counts as frequent when at least one basket in ``one_in`` contains all of it.
    """
    baskets = _baskets(spark, folder).select("basket_id", F.col("items.product").alias("products"))
    total = baskets.count()
    sets = frequent_sets(baskets, -(-total // one_in), "basket_id", "products")
    return association_rules(sets, total)


def customer_weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of first purchase and later week: how many of the week's new customers buy again.

    Every cohort has a row for each week up to the last one with a purchase, also where
    nobody of it came back.
    """
    week = F.date_trunc("week", "paid_at").cast("date")
    known = _baskets(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id", week.alias("week"))
    # A customer's weeks are few, so they travel as one row.
    own = known.groupBy("customer_id").agg(F.collect_set("week").alias("weeks"))
    visits = own.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = visits.groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    cohorts = active.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("active").alias("customers"))
    last = active.agg(F.max("week").alias("last_week"))
    every = F.explode(F.sequence("cohort_week", "last_week", F.expr("interval 7 days")))
    # One row on the right, so this is no growing product.
    grid = cohorts.join(F.broadcast(last)).select("cohort_week", "customers", every.alias("week"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "customers",
        count.alias("active"),
        (count / F.col("customers")).alias("retention"),
    )


CUSTOMER_WEEKLY_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT customer_id, date_trunc('week', paid_at)::DATE AS week FROM baskets WHERE customer_id IS NOT NULL),
     c AS (SELECT customer_id, min(week) AS cohort FROM v GROUP BY 1),
     s AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1),
     g AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(week) FROM v), INTERVAL 7 DAY))::DATE AS week FROM s),
     a AS (SELECT cohort, week, count(*) AS active FROM v JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_week, ((g.week - g.cohort) / 7)::INTEGER AS weeks_since, customers,
       coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM g LEFT JOIN a ON g.cohort = a.cohort AND g.week = a.week
"""


def basket_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: baskets, items per basket, revenue, customers, and those who came back.

    Items are summed inside each basket's list, so nothing is multiplied.  Baskets are
    added up per store and customer first, which also spreads a large store.
    """
    visits = (
        _baskets(spark, folder)
        .select("store", "customer_id", F.greatest(F.size(F.coalesce("items", F.array())), F.lit(0)).alias("n"), _revenue().alias("revenue"))
        .groupBy("store", "customer_id")
        .agg(F.count("*").alias("baskets"), F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    )
    return visits.groupBy("store").agg(
        F.sum("baskets").alias("baskets"),
        (F.sum("n") / F.sum("baskets")).alias("items_per_basket"),
        F.sum("revenue").alias("revenue"),
        F.count("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("baskets") > 1)).alias("repeat_customers"),
    )


BASKET_STORE_REPORT_SQL = """
WITH b AS (SELECT store, customer_id, coalesce(len(items), 0) AS n,
                  list_sum(list_transform(items, lambda i: i.amount::BIGINT * i.price)) AS revenue FROM baskets),
     c AS (SELECT store, customer_id, count(*) AS n FROM baskets WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT store, count(*) AS baskets, sum(n) / count(*) AS items_per_basket, sum(revenue)::BIGINT AS revenue,
       (SELECT count(*) FROM c WHERE c.store IS NOT DISTINCT FROM b.store) AS customers,
       (SELECT count(*) FROM c WHERE c.store IS NOT DISTINCT FROM b.store AND c.n > 1) AS repeat_customers
FROM b GROUP BY store
"""


def basket_returns_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned product with the customer's latest earlier basket in which it was bought."""
    lines = _baskets(spark, folder).select("basket_id", "customer_id", "paid_at", F.explode("items").alias("i"))
    known = lines.select("basket_id", "customer_id", "paid_at", "i.product", "i.amount").where(
        F.col("product").isNotNull() & (F.col("amount") != 0)
    )
    bought = F.sum(F.when(F.col("amount") < 0, -F.col("amount").cast("long"))).alias("returned")
    moves = known.groupBy("basket_id", "customer_id", "paid_at", "product").agg(bought, F.max("amount").alias("most"))
    # Without a card nothing can match, and such returns would all share one group.
    carded = moves.where(F.col("customer_id").isNotNull())
    seconds = F.unix_micros(F.col("paid_at").cast("timestamp"))
    earlier = Window.partitionBy("customer_id", "product").orderBy(seconds).rangeBetween(Window.unboundedPreceding, -1)
    sale = F.when(F.col("most") > 0, F.struct("paid_at", "basket_id"))
    matched = carded.withColumn("sale", F.max(sale).over(earlier))
    none = F.lit(None).cast(matched.schema["sale"].dataType)
    found = matched.unionByName(moves.where(F.col("customer_id").isNull()).withColumn("sale", none))
    return found.where(F.col("returned").isNotNull()).select(
        "basket_id", "product", "returned", F.col("sale.basket_id").alias("bought_basket_id"), F.col("sale.paid_at").alias("bought_at")
    )


BASKET_RETURNS_MATCHED_SQL = """
WITH i AS (SELECT basket_id, customer_id, paid_at, unnest(items) AS i FROM baskets),
     l AS (SELECT basket_id, customer_id, paid_at, i.product AS product, i.amount AS amount FROM i WHERE i.product IS NOT NULL),
     r AS (SELECT basket_id, customer_id, paid_at, product, sum(-amount)::BIGINT AS returned FROM l WHERE amount < 0 GROUP BY ALL),
     m AS (SELECT r.*, s.basket_id AS b, s.paid_at AS p,
                  row_number() OVER (PARTITION BY r.basket_id, r.product ORDER BY s.paid_at DESC NULLS LAST, s.basket_id DESC) AS n
           FROM r LEFT JOIN l s ON s.customer_id = r.customer_id AND s.product = r.product AND s.paid_at < r.paid_at AND s.amount > 0)
SELECT basket_id, product, returned, b AS bought_basket_id, p AS bought_at FROM m WHERE n = 1
"""


def customer_value_scores(spark: SparkSession, folder: str, grades: int = 5) -> DataFrame:
    """Customers scored 1 to 5 by how recently, how often and for how much they bought.

    A score follows from the share of customers with a smaller value, so equal values
    share a score.  Ranks are taken over value counts, which are far fewer than customers.
    """
    customers = (
        _baskets(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("paid_at").alias("last_paid_at"), F.count("*").alias("baskets"), F.coalesce(F.sum(_revenue()), F.lit(0)).alias("revenue"))
    )
    total = customers.count()
    scored = customers
    for value, name in (("last_paid_at", "recency"), ("baskets", "frequency"), ("revenue", "value")):
        ranks = rank_by(customers.select(value), [F.asc(value)], [value], "below").distinct()
        score = F.floor(F.lit(grades) * (F.col("below") - 1) / total) + 1
        scored = scored.join(ranks.select(value, score.cast("int").alias(f"{name}_score")), value)
    return scored.select("customer_id", "last_paid_at", "baskets", "revenue", "recency_score", "frequency_score", "value_score")


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(paid_at) AS last_paid_at, count(*) AS baskets,
                  coalesce(sum(list_sum(list_transform(items, lambda i: i.amount::BIGINT * i.price))), 0)::BIGINT AS revenue
           FROM baskets WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY baskets) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM c
"""
