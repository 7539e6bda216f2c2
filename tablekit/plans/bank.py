"""Jobs over the semicolon bank exports (``bank_lines``: path, line_no, value).

Exports are concatenated, so header lines can appear anywhere; they are recognised by
content.  Text fields are quoted, numbers are not, and some lines are cut short.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import remove_chars
from tablekit.operators.aggregates import describe_rows
from tablekit.operators.learning import held_out_scores, logistic_weights, score_quality
from tablekit.operators.lines import BANK_FIELDS, quoted_export
from tablekit.session import fresh_path, kept, read_table

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bank_lines")


def bank_export(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parsed customers (age, job, marital, education, balance) and rejected lines."""
    return quoted_export(_lines(spark, folder))


def bank_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the bank exports into age, job, marital, education and balance."""
    rows, _ = bank_export(spark, folder)
    return rows


BANK_EXPORT_LOAD_SQL = """
WITH l AS (SELECT value AS v FROM bank_lines),
     s AS (SELECT CASE WHEN v = '' THEN [''] WHEN rtrim(v, ';') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(v, ';'), ';') END AS p FROM l)
SELECT TRY_CAST(p[1] AS INTEGER) AS age, replace(p[2], '"', '') AS job, replace(p[3], '"', '') AS marital,
       replace(p[4], '"', '') AS education, TRY_CAST(p[6] AS INTEGER) AS balance
FROM s
WHERE coalesce(p[2], '') <> '"job"' AND len(p) >= 6
  AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[6], '[+-]?[0-9]+')
  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL
"""


def bank_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of lines across all export files, whatever they hold."""
    return _lines(spark, folder).agg(F.count(F.lit(1)).alias("lines"))


BANK_LINE_COUNT_SQL = "SELECT count(*) AS lines FROM bank_lines"


def bank_job_marital_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and total balance over all grouping sets of job and marital status."""
    rows, _ = bank_export(spark, folder)
    return rows.cube("job", "marital").agg(
        F.grouping("job").cast("tinyint").alias("grouping_job"),
        F.grouping("marital").cast("tinyint").alias("grouping_marital"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("balance").cast("bigint").alias("balance_sum"),
    )


BANK_JOB_MARITAL_CUBE_SQL = (
    "WITH b AS (" + BANK_EXPORT_LOAD_SQL + ") "
    "SELECT job, marital, grouping(job)::TINYINT AS grouping_job, grouping(marital)::TINYINT AS grouping_marital, "
    "count(*) AS customers, sum(balance)::BIGINT AS balance_sum FROM b GROUP BY CUBE (job, marital)"
)


def bank_balance_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of age and balance, five rows."""
    rows, _ = bank_export(spark, folder)
    return describe_rows(rows, ["age", "balance"])


BANK_BALANCE_DESCRIBE_SQL = (
    "WITH b AS (" + BANK_EXPORT_LOAD_SQL + ") "
    "SELECT 'count' AS summary, count(age)::DOUBLE AS age, count(balance)::DOUBLE AS balance FROM b "
    "UNION ALL SELECT 'mean', avg(age), avg(balance) FROM b "
    "UNION ALL SELECT 'stddev', stddev_samp(age), stddev_samp(balance) FROM b "
    "UNION ALL SELECT 'min', min(age)::DOUBLE, min(balance)::DOUBLE FROM b "
    "UNION ALL SELECT 'max', max(age)::DOUBLE, max(balance)::DOUBLE FROM b"
)

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def bank_balance_quantiles(
    spark: SparkSession, folder: str, probabilities: tuple[float, ...] = QUANTILES, error: float = 0.001
) -> DataFrame:
    """Approximate balance quantiles with relative rank error below ``error``.

    ``percentile_approx`` keeps a mergeable summary per partition; its accuracy
    parameter is the inverse of the rank error, set four times tighter here.
    """
    rows, _ = bank_export(spark, folder)
    accuracy = int(round(4.0 / error))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = rows.agg(F.percentile_approx("balance", probs, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.col("q")).alias("i", "balance")
    ).select(
        F.element_at(probs, F.col("i") + 1).alias("p"), F.col("balance").cast("int").alias("balance")
    )


SUBSCRIPTION_CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]
SUBSCRIPTION_NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def bank_subscription_model(spark: SparkSession, folder: str, l2: float = 0.005) -> DataFrame:
    """Weights of an L2-regularised logistic regression predicting ``y = yes``.

    Trains on lines with all seventeen fields readable.  Returns one row per
    feature (``field=value`` for indicators) plus ``intercept``.
    """
    rows, _ = quoted_export(
        _lines(spark, folder), keep=tuple(BANK_FIELDS), require_all=True
    )
    labelled = rows.withColumn("_tk_y", (F.col("y") == "yes").cast("int"))
    return logistic_weights(labelled, "_tk_y", SUBSCRIPTION_NUMERIC, SUBSCRIPTION_CATEGORICAL, l2)


def bank_subscription_scores(spark: SparkSession, folder: str, folds: int = 5, l2: float = 0.005) -> DataFrame:
    """Every customer line's probability of ``y = yes``, from a model that never saw the line.

    Lines fall into folds by their number in the file.  Log-loss and the area under the ROC
    curve over all lines are logged; ``bank_subscription_quality`` returns them.
    """
    scores = _held_out_lines(spark, folder, folds, l2)
    quality = score_quality(scores, "subscribed").first()
    log.info("held-out subscription scores: %s lines, log-loss %s, AUC %s", *quality)
    return scores


def bank_subscription_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well the held-out scores tell subscribers: number of lines, log-loss, area under the ROC curve."""
    return score_quality(_held_out_lines(spark, folder, 5, 0.005), "subscribed")


def _held_out_lines(spark: SparkSession, folder: str, folds: int, l2: float) -> DataFrame:
    """Held-out scores (path, line_no, subscribed, probability), written once to the work folder."""
    rows, _ = quoted_export(_lines(spark, folder), keep=tuple(BANK_FIELDS), require_all=True, carry=("path", "line_no"))
    labelled = rows.withColumns({"subscribed": (F.col("y") == "yes").cast("int"), "fold": F.pmod("line_no", F.lit(folds))})
    path = fresh_path(spark, "subscription-scores")
    with kept(labelled) as parsed:
        scored = held_out_scores(parsed, "fold", folds, "subscribed", SUBSCRIPTION_NUMERIC, SUBSCRIPTION_CATEGORICAL, l2)
        scored.select("path", "line_no", "subscribed", "probability").write.parquet(path)
    return spark.read.parquet(path)


def export_fields(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The export's lines as arrays of their 17 fields without quotes, and broken lines; headers are dropped."""
    parts = lines.select("path", "line_no", "value", F.split("value", ";", -1).alias("parts"))
    body = parts.where(~F.coalesce(F.get("parts", F.lit(1)) == '"job"', F.lit(False)))
    whole = F.size("parts") == len(BANK_FIELDS)
    fields = F.transform("parts", lambda p: remove_chars(p, '"'))
    return body.where(whole).select("path", "line_no", fields.alias("fields")), body.where(~whole).drop("parts")


def field_profile(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per position of ``fields``: filled, missing and distinct values, and the most frequent one.

    Values are counted before anything is compared, so a frequent value costs one row per task.
    """
    each = rows.select(F.posexplode("fields").alias("at", "value")).groupBy("at", "value").agg(F.count("*").alias("n"))
    filled = ~F.col("value").isin("", "unknown")
    top = F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "value")))
    found = each.groupBy("at").agg(
        F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
        F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("missing"),
        F.count_if(filled).alias("distinct_values"),
        top.alias("top"),
    )
    fields = rows.sparkSession.createDataFrame(list(enumerate(names)), "at int, field string")
    none = F.lit(0).cast("long")
    return fields.join(found, "at", "left").select(
        (F.col("at") + 1).alias("position"),
        "field",
        *[F.coalesce(c, none).alias(c) for c in ("filled", "missing", "distinct_values")],
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.less"), none).alias("top_count"),
    )


def export_reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Field profile, good and broken lines per file, and the broken lines, all from one kept parse."""
    target = fresh_path(spark, "bank-profile")
    rows, broken = export_fields(_lines(spark, folder))
    marked = rows.select("path", "line_no", "fields", F.lit(None).cast("string").alias("value"))
    with kept(marked.unionByName(broken.withColumn("fields", F.lit(None).cast("array<string>")))) as parsed:
        good = F.col("fields").isNotNull()
        field_profile(parsed.where(good), BANK_FIELDS).write.parquet(f"{target}/fields")
        files = parsed.groupBy("path").agg(F.count_if(good).alias("good_lines"), F.count_if(~good).alias("broken_lines"))
        files.write.parquet(f"{target}/files")
        parsed.where(~good).select("path", "line_no", "value").write.parquet(f"{target}/broken")
    return tuple(spark.read.parquet(f"{target}/{name}") for name in ("fields", "files", "broken"))


def bank_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the exports' 17 fields: missing, distinct and most frequent values."""
    return export_reports(spark, folder)[0]


BANK_EXPORT_PROFILE_SQL = """
WITH s AS (SELECT string_split(value, ';') AS p FROM bank_lines),
     g AS (SELECT p FROM s WHERE len(p) = 17 AND p[2] <> '"job"'),
     v AS (SELECT unnest(range(1, 18))::INTEGER AS position, replace(unnest(p), '"', '') AS value FROM g),
     c AS (SELECT position, value, count(*) AS n, value NOT IN ('', 'unknown') AS filled FROM v GROUP BY ALL),
     h AS (SELECT unnest(range(1, 18))::INTEGER AS position, unnest(string_split(
           'age job marital education default balance housing loan contact day month duration campaign pdays previous poutcome y', ' ')) AS field),
     t AS (SELECT position, value, n FROM c WHERE filled QUALIFY row_number() OVER (PARTITION BY position ORDER BY n DESC, value) = 1)
SELECT h.position, field, coalesce(sum(n) FILTER (WHERE filled), 0)::BIGINT AS filled, coalesce(sum(n) FILTER (WHERE NOT filled), 0)::BIGINT AS missing,
       count(*) FILTER (WHERE filled) AS distinct_values, (SELECT value FROM t WHERE t.position = h.position) AS top_value,
       coalesce((SELECT n FROM t WHERE t.position = h.position), 0) AS top_count
FROM h LEFT JOIN c ON c.position = h.position GROUP BY h.position, field
"""


def bank_balance_by_education(spark: SparkSession, folder: str, error: float = 0.001) -> DataFrame:
    """Customers, mean balance and its quartiles per education level, each within the rank ``error``."""
    rows, _ = bank_export(spark, folder)
    quartiles = F.percentile_approx("balance", [0.25, 0.5, 0.75], int(round(4.0 / error)))
    return rows.groupBy("education").agg(F.count("*").alias("customers"), F.avg("balance").alias("mean_balance"), quartiles.alias("q")).select(
        "education", "customers", "mean_balance", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    )


def bank_subscription_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per contact month: customers, subscriptions (y = yes) and the subscription rate.

    Reads lines with all seventeen fields readable, like the subscription model.
    """
    rows, _ = quoted_export(_lines(spark, folder), keep=tuple(BANK_FIELDS), require_all=True)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("y") == "yes").cast("bigint").alias("subscribed"),
        F.avg((F.col("y") == "yes").cast("double")).alias("rate"),
    )


BANK_SUBSCRIPTION_BY_MONTH_SQL = """
WITH s AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ';') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, ';'), ';') END AS p FROM bank_lines),
     ok AS (SELECT p FROM s WHERE len(p) >= 17 AND coalesce(p[2], '') <> '"job"'
              AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[6], '[+-]?[0-9]+')
              AND regexp_full_match(p[10], '[+-]?[0-9]+') AND regexp_full_match(p[12], '[+-]?[0-9]+')
              AND regexp_full_match(p[13], '[+-]?[0-9]+') AND regexp_full_match(p[14], '[+-]?[0-9]+')
              AND regexp_full_match(p[15], '[+-]?[0-9]+')
              AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[6] AS INTEGER) IS NOT NULL
              AND TRY_CAST(p[10] AS INTEGER) IS NOT NULL AND TRY_CAST(p[12] AS INTEGER) IS NOT NULL
              AND TRY_CAST(p[13] AS INTEGER) IS NOT NULL AND TRY_CAST(p[14] AS INTEGER) IS NOT NULL
              AND TRY_CAST(p[15] AS INTEGER) IS NOT NULL)
SELECT replace(p[11], '"', '') AS month, count(*) AS customers,
       count(*) FILTER (WHERE replace(p[17], '"', '') = 'yes') AS subscribed,
       avg(CASE WHEN replace(p[17], '"', '') = 'yes' THEN 1.0 ELSE 0.0 END)::DOUBLE AS rate
FROM ok GROUP BY 1
"""
