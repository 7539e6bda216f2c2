"""Allow and block lists over URLs by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import read_table

ALLOW, BLOCK = "allow", "block"
SHORT_HEX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules of the site lists: host and path, and what to do with URLs below them.
SITE_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def url_host(url: Column) -> Column:
    """The lower-cased (A-Z) text after the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_suffixes(host: Column, most: int) -> Column:
    """The host and its parent domains, of ``most`` labels at the longest."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.greatest(F.size(labels) - (most - 1), F.lit(1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def _path_prefixes(path: Column, most: int, lengths: list[int]) -> Column:
    """Prefixes of a path that end with one of its first ``most`` slashes, the empty one, and those of the given lengths."""
    parts = F.split(path, "/", most + 1)
    folders = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))),
    )
    cut = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]) if lengths else F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.concat(folders, cut)))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has (host, path, verdict), paths starting with a slash or empty.  A rule
    fits its host and all subdomains where the URL's path starts with the rule's.  Of the
    fitting rules the one with the longest text (host and path) wins, then the one with
    the longer host, then ``block`` over ``allow``.  Rules with a null host or path fit nothing.

    Returns the input's columns with ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict``, replacing columns of those names.  Null and malformed URLs have an
    empty host and path and get ``default``.

    Each distinct host and path is expanded once, so a popular address costs no more than a
    rare one, and no further than the longest rule reaches.  Expressions meet rules on the first 32 bits of a SHA-256 digest; the whole
    digest then confirms the match.
    """
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    # A rule path ends with a slash as a rule; the lengths of the others are few.
    odd = known.where(~F.col("rule_path").endswith("/") & (F.col("rule_path") != ""))
    lengths = sorted(r[0] for r in odd.select(F.length("rule_path")).distinct().collect())
    longest = [F.max(F.size(F.split(c, by, -1))) for c, by in (("rule_host", r"\."), ("rule_path", "/"))]
    labels, parts = (n or 1 for n in known.agg(*longest).first())
    text = F.concat("rule_host", F.lit("\n"), "rule_path")
    keyed = known.withColumns({"rule_digest": F.sha2(text, 256)}).withColumn("short", F.substring("rule_digest", 1, SHORT_HEX))

    parsed = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    addresses = parsed.select("host", "path").distinct()
    expressions = (
        addresses.select("host", "path", F.explode(_host_suffixes(F.col("host"), labels)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(_path_prefixes(F.col("path"), parts, lengths)).alias("prefix"))
        .withColumn("digest", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_HEX))
    )
    rank = F.struct(
        F.length("rule_host") + F.length("rule_path"),
        F.length("rule_host"),
        F.col("rule_verdict") == BLOCK,
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    judged = (
        expressions.join(keyed, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy(F.col("host").alias("judged_host"), F.col("path").alias("judged_path"))
        .agg(F.max(rank).alias("best"))
    )
    kept = [c for c in parsed.columns if c not in {"rule", "verdict"}]
    fits = (parsed["host"] == judged["judged_host"]) & (parsed["path"] == judged["judged_path"])
    return parsed.select(*kept).join(judged, fits, "left").select(
        *kept,
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the site lists."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
