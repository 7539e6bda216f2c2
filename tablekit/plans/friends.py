"""Jobs over friend lists (``friendships``: name, friends as comma-separated text).

Lists are messy: doubled names, oneself, irregular separators, trailing commas and
names with no row of their own.  ``friend_edges`` turns them into clean directed
edges; the other jobs read those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import graph
from tablekit.operators.lines import friend_edges as edges_of
from tablekit.operators.lines import friend_list_entries
from tablekit.operators.ranking import rank_by
from tablekit.session import read_table


def _friendships(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friendships")


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct (name, friend) named in the stored lists."""
    return edges_of(_friendships(spark, folder))


_EDGES_SQL = """
WITH e AS (SELECT DISTINCT name, trim(piece, ' ') AS friend
           FROM (SELECT name, unnest(string_split(friends, ',')) AS piece FROM friendships
                 WHERE friends IS NOT NULL)
           WHERE trim(piece, ' ') <> '')
"""
FRIEND_EDGES_SQL = _EDGES_SQL + "SELECT name, friend FROM e"


def friend_list_sizes(spark: SparkSession, folder: str, person: str = "Quorine Vash") -> DataFrame:
    """Per person: list length (repeats kept) and whether it names ``person``."""
    entries = friend_list_entries("friends")
    return _friendships(spark, folder).select(
        "name",
        F.size(entries).cast("int").alias("entries"),
        F.array_contains(entries, person).alias("names_given"),
    )


FRIEND_LIST_SIZES_SQL = """
SELECT name,
       CASE WHEN friends IS NULL THEN NULL
            ELSE len(list_filter(list_transform(string_split(friends, ','), lambda x: trim(x, ' ')), lambda x: x <> '')) END::INTEGER AS entries,
       CASE WHEN friends IS NULL THEN NULL
            ELSE list_contains(list_transform(string_split(friends, ','), lambda x: trim(x, ' ')), 'Quorine Vash') END AS names_given
FROM friendships
"""


def friend_reciprocal_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different people who name each other."""
    return graph.reciprocal_pairs(friend_edges(spark, folder))


FRIEND_RECIPROCAL_PAIRS_SQL = _EDGES_SQL + """
SELECT a.name AS person_a, a.friend AS person_b FROM e a JOIN e b ON a.name = b.friend AND a.friend = b.name
WHERE a.name < a.friend
"""


def friend_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: others named directly, and others reached within two steps."""
    return graph.two_step_reach(_friendships(spark, folder), friend_edges(spark, folder))


FRIEND_TWO_HOP_REACH_SQL = _EDGES_SQL + """,
     r AS (SELECT name, friend AS t FROM e UNION SELECT a.name, b.friend FROM e a JOIN e b ON a.friend = b.name)
SELECT f.name,
       (SELECT count(*) FROM e WHERE e.name = f.name AND e.friend <> f.name) AS direct,
       (SELECT count(*) FROM r WHERE r.name = f.name AND r.t <> f.name) AS within_two
FROM friendships f
"""


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone (list owners and listed friends) with the smallest name of their circle."""
    return graph.connected_components(_friendships(spark, folder), friend_edges(spark, folder))


def friend_popularity_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Names ranked by how many other people list them; ties share a rank."""
    e = friend_edges(spark, folder).where(F.col("name") != F.col("friend"))
    listed = e.groupBy(F.col("friend").alias("name")).agg(F.count(F.lit(1)).alias("listed_by"))
    return rank_by(listed, [F.desc("listed_by")], ["listed_by"])


FRIEND_POPULARITY_RANK_SQL = _EDGES_SQL + """,
     c AS (SELECT friend AS name, count(*) AS listed_by FROM e WHERE name <> friend GROUP BY friend)
SELECT name, listed_by, (rank() OVER (ORDER BY listed_by DESC))::INTEGER AS rank FROM c
"""


def friend_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone's influence, where being named by influential people counts for more."""
    return graph.influence(_friendships(spark, folder), friend_edges(spark, folder))


def friend_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to five people each person doesn't name yet, those whom most of their friends name."""
    return graph.suggestions(friend_edges(spark, folder), k)


FRIEND_SUGGESTIONS_SQL = _EDGES_SQL + """,
     f AS (SELECT * FROM e WHERE name <> friend),
     c AS (SELECT a.name, b.friend AS suggestion, count(*) AS common FROM f a JOIN f b ON a.friend = b.name
           WHERE a.name <> b.friend GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY common DESC, suggestion) AS rank
           FROM c ANTI JOIN f ON c.name = f.name AND c.suggestion = f.friend)
SELECT name, rank::INTEGER AS rank, suggestion, common FROM r WHERE rank <= 5
"""
