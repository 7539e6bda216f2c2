"""Directed friend edges: reciprocal pairs, two-step reach, components, influence, suggestions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import top_k_per_group
from tablekit.session import work_root


def reciprocal_pairs(edges: DataFrame, src: str = "name", dst: str = "friend") -> DataFrame:
    """Unordered pairs of different vertices joined by edges in both directions.

    ``edges`` must hold distinct (src, dst) rows.  Each pair appears once with
    ``person_a < person_b``.
    """
    a = edges.select(F.col(src).alias("a_src"), F.col(dst).alias("a_dst"))
    b = edges.select(F.col(src).alias("b_src"), F.col(dst).alias("b_dst"))
    return (
        a.where(F.col("a_src") < F.col("a_dst"))
        .join(b, (F.col("a_src") == F.col("b_dst")) & (F.col("a_dst") == F.col("b_src")))
        .select(F.col("a_src").alias("person_a"), F.col("a_dst").alias("person_b"))
    )


def two_step_reach(
    vertices: DataFrame, edges: DataFrame, name: str = "name", src: str = "name", dst: str = "friend"
) -> DataFrame:
    """Per vertex: distinct others named directly, and reached within two directed steps.

    The second step joins each edge's target to the edges leaving it.  Vertices
    without edges get 0 and 0.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    step2 = (
        e.join(e.select(F.col("s").alias("m"), F.col("t").alias("t2")), F.col("t") == F.col("m"))
        .select("s", F.col("t2").alias("t"))
    )
    direct = e.where(F.col("s") != F.col("t")).groupBy("s").agg(F.count(F.lit(1)).alias("direct"))
    reach = (
        e.unionByName(step2)
        .where(F.col("s") != F.col("t"))
        .distinct()
        .groupBy("s")
        .agg(F.count(F.lit(1)).alias("within_two"))
    )
    v = vertices.select(F.col(name).alias("name"))
    return (
        v.join(direct, v["name"] == direct["s"], "left")
        .drop("s")
        .join(reach, v["name"] == reach["s"], "left")
        .select(
            "name",
            F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
            F.coalesce("within_two", F.lit(0)).cast("bigint").alias("within_two"),
        )
    )


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    name: str = "name",
    src: str = "name",
    dst: str = "friend",
) -> DataFrame:
    """Undirected components, each named by its smallest vertex, as (name, component).

    Every vertex points to a parent, at first itself.  In each round every vertex
    offers its grandparent to its neighbours and to their parents, and each takes the
    smallest offer.  Hooking parents as well as vertices joins whole trees at once, so
    the rounds grow with the logarithm of a component's size, also for long chains.
    Parents are always vertices of the same component and never grow; the loop ends
    only when a round changes nothing, which is when every vertex points to its
    component's smallest vertex.

    A large component makes its minimum a hot key.  Offers are combined before the
    shuffle, and adaptive execution splits the skewed side of the joins.  Each round's
    parents are checkpointed to the shared work folder, which cuts the lineage.
    """
    work_root(vertices.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    links = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    parents = (
        vertices.select(F.col(name).alias("n"))
        .unionByName(links.select(F.col("u").alias("n")))
        .distinct()
        .select("n", F.col("n").alias("p"))
    )
    if links.isEmpty():
        return parents.select(F.col("n").alias("name"), F.col("p").alias("component"))
    # Vertices without an edge keep themselves and stay out of the rounds.
    tree = links.select(F.col("u").alias("n")).distinct().select("n", F.col("n").alias("p"))
    while True:
        above = tree.select(F.col("n").alias("p"), F.col("p").alias("g"))
        grand = tree.join(above, "p").select("n", "p", "g")
        offers = (
            links.join(grand.select(F.col("n").alias("u"), "g"), "u")
            .groupBy(F.col("v").alias("n"))
            .agg(F.min("g").alias("offer"))
        )
        hooked = grand.join(offers, "n").select("n", "p", F.least("g", "offer").alias("best"))
        lifted = hooked.groupBy(F.col("p").alias("n")).agg(F.min("best").alias("lift"))
        moved = (
            hooked.join(lifted, "n", "left")
            .select("n", F.least("best", "lift").alias("p"), F.col("p").alias("old"))
            .checkpoint()
        )
        tree = moved.select("n", "p")
        if moved.where(F.col("p") != F.col("old")).isEmpty():
            break
    found = tree.select("n", F.col("p").alias("found"))
    return parents.join(found, "n", "left").select(
        F.col("n").alias("name"), F.coalesce("found", "p").alias("component")
    )


def influence(
    vertices: DataFrame,
    edges: DataFrame,
    follow: float = 0.85,
    error: float = 1e-6,
    name: str = "name",
    src: str = "name",
    dst: str = "friend",
) -> DataFrame:
    """Score every vertex by who names it, as (name, score); the scores add up to 1.

    A vertex passes the share ``follow`` of its score on, in equal parts to those it names, or
    to all vertices if it names nobody; the rest is spread over all.  ``edges`` must hold
    distinct (src, dst) rows; loops don't count.

    Spreading scores over all vertices only scales the result.  So each vertex starts with 1,
    a round passes on what the last one brought, and the sums are scaled in the end.

    Rounds go on until every score is within the relative ``error`` of the fixed point.  What
    later rounds bring a vertex is at most the last round's largest relative gain each, and at
    most all that is still passed on, which shrinks by the factor ``follow``.  The number of
    rounds hardly depends on the number of vertices.

    Vertices are numbered, and links stay in place while scores move.  What a widely named
    vertex receives is summed before the shuffle.  Scores are checkpointed each round to the
    shared work folder.
    """
    from pyspark.storagelevel import StorageLevel

    work_root(vertices.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    degrees = e.groupBy("u").agg(F.count("*").alias("named"))
    people = (
        vertices.select(F.col(name).alias("n"))
        .unionByName(e.select(F.col("v").alias("n")))
        .unionByName(e.select(F.col("u").alias("n")))
        .distinct()
        .join(degrees, F.col("n") == F.col("u"), "left")
        .select("n", "named", F.monotonically_increasing_id().alias("id"))
        .checkpoint()
    )
    if people.isEmpty():
        return people.select(F.col("n").alias("name"), F.lit(0.0).alias("score"))
    links = (
        e.join(people.select(F.col("n").alias("u"), F.col("id").alias("source"), (F.lit(follow) / F.col("named")).alias("share")), "u")
        .join(people.select(F.col("n").alias("v"), F.col("id").alias("target")), "v")
        .select("source", "target", "share")
        .repartition("source")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    scores = people.select("id", F.lit(1.0).alias("gain"), F.lit(1.0).alias("score"))
    while True:
        passed = scores.where("gain > 0").select(F.col("id").alias("source"), "gain").hint("shuffle_hash")
        received = links.join(passed, "source").select(
            F.col("target").alias("id"), (F.col("share") * F.col("gain")).alias("gain"), F.lit(0.0).alias("score")
        )
        scores = (
            received.unionByName(scores.select("id", F.lit(0.0).alias("gain"), "score"))
            .groupBy("id")
            .agg(F.sum("gain").alias("gain"), (F.sum("score") + F.sum("gain")).alias("score"))
            .checkpoint()
        )
        most, moving, total = scores.agg(F.max(F.col("gain") / F.col("score")), F.sum("gain"), F.sum("score")).first()
        # after so many rounds, all that is passed on is less than the largest gain
        if not moving or most * (max(0, math.log(moving / most, 1 / follow)) + 1 / (1 - follow)) <= error:
            break
    links.unpersist()
    return people.join(scores, "id").select(F.col("n").alias("name"), (F.col("score") / total).alias("score"))


def suggestions(edges: DataFrame, k: int = 5, src: str = "name", dst: str = "friend") -> DataFrame:
    """Per vertex, up to ``k`` others that most of those it names do name, and it does not.

    Returns (name, rank, suggestion, common), ties by name.  ``edges`` must hold distinct
    (src, dst) rows; loops don't count.

    Two-step paths are counted per pair before the shuffle, so a widely named vertex sends
    one row per pair and task, and no task gathers all its pairs.  Direct edges join the same
    count as a mark, which saves a second pass to leave them out.
    """
    e = edges.select(F.col(src).alias("name"), F.col(dst).alias("via")).where(F.col("name") != F.col("via"))
    onward = e.select(F.col("name").alias("via"), F.col("via").alias("suggestion"))
    paths = e.join(onward, "via").where(F.col("name") != F.col("suggestion"))
    known = e.select("name", F.col("via").alias("suggestion"), F.lit(0).alias("path"), F.lit(True).alias("named"))
    counted = (
        paths.select("name", "suggestion", F.lit(1).alias("path"), F.lit(False).alias("named"))
        .unionByName(known)
        .groupBy("name", "suggestion")
        .agg(F.sum("path").alias("common"), F.max("named").alias("named"))
        .where(~F.col("named"))
    )
    top = top_k_per_group(counted, ["name"], [F.desc("common"), F.asc("suggestion")], k)
    return top.select("name", F.col("rank").cast("int").alias("rank"), "suggestion", "common")
