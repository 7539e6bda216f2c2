"""A hash tree over a table, from which every row can be proved to belong to it.

Rows form one tree per group, and the groups' roots form a tree of their own.  Only every
third level is stored.  A proof rebuilds the levels between two stored ones from the
nodes below, takes the siblings it needs and drops the rest, so the stored digests above
the leaves are less than 1/500 of the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.ranking import with_positions
from tablekit.session import fresh_path, read_table

#: Nodes under one parent, and levels from one stored level to the next.
FAN = 8
RISE = 3
BLOCK = FAN**RISE


class Manifest(NamedTuple):
    """Folders of the stored levels, leaves first: within the groups, and over the groups' roots."""

    groups: list[str]
    top: list[str]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written with its length so that no two rows read alike.

    A null is a dash, anything else its UTF-8 byte count, a colon and the value.
    """
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _rising(digests: list[str], size: int) -> list[list[str]]:
    """A block's digests and the levels above them, up to the next stored one.

    ``size`` counts the nodes of the whole tree's level; a tree ends where one node is left.
    """
    levels = [digests]
    while size > 1 and len(levels) <= RISE:
        low = levels[-1]
        levels.append([sha256("".join(low[i : i + FAN]).encode()).hexdigest() for i in range(0, len(low), FAN)])
        size = -(-size // FAN)
    return levels


def _store_levels(nodes: DataFrame, folder: str) -> list[str]:
    """Write nodes (part, node, size, digest) and every third level above, until each part has one."""

    def summit(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        part, node, size = (block.column(c)[0].as_py() for c in ("part", "node", "size"))
        top = _rising(block.column("digest").to_pylist(), size)[-1][0]
        columns = {"part": [part], "node": [node // BLOCK], "size": [-(-size // BLOCK)], "digest": [top]}
        return pa.table(columns)

    paths: list[str] = []
    while True:
        paths.append(f"{folder}/level-{RISE * len(paths)}")
        nodes.write.parquet(paths[-1])
        stored = nodes.sparkSession.read.parquet(paths[-1])
        if (stored.agg(F.max("size")).first()[0] or 0) <= 1:
            return paths
        blocks = stored.select("part", "node", "size", "digest").groupBy("part", F.floor(F.col("node") / BLOCK))
        nodes = blocks.applyInArrow(summit, "part long, node long, size long, digest string")


def build_manifest(rows: DataFrame, group: str, order: str, digest: str = "digest", folder: str | None = None) -> Manifest:
    """Store the hash trees of a table whose column ``digest`` holds each row's digest.

    Within a group, rows stand in ascending ``order``, rows repeated under one value by
    digest; groups stand in ascending order, null first.  All columns are kept with the
    leaves.  Without ``folder`` the trees go to a new one in the work folder.  An empty
    table has an empty manifest.
    """
    folder = folder or fresh_path(rows.sparkSession, "manifest")
    leaves = rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"))
    placed = with_positions(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first(f"row.{order}"), F.asc("digest")])
    sizes = placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    parts = with_positions(sizes, [F.asc_nulls_first("group")], "part").withColumnRenamed("group", "__group")
    nodes = placed.join(parts, F.col("group").eqNullSafe(F.col("__group"))).select(
        F.col("part") - 1, (F.col("position") - F.col("first")).alias("node"), "size", "digest", "row"
    )
    nodes = nodes.toDF("part", "node", "size", "digest", "row")
    groups = _store_levels(nodes, f"{folder}/groups")
    roots = rows.sparkSession.read.parquet(groups[-1]).select("part", "digest")
    top = roots.select(F.lit(0).cast("long").alias("part"), F.col("part").alias("node"), F.lit(parts.count()).cast("long").alias("size"), "digest")
    return Manifest(groups, _store_levels(top, f"{folder}/top"))


def _descend(spark: SparkSession, paths: list[str], above: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Carry proofs (part, node, before, after, ...) of the highest nodes down to the lowest stored level."""
    known = [c for c in above.columns if c not in {"part", "node", "before", "after"}]

    def siblings(block: pa.Table, parent: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        size = block.column("size")[0].as_py() if len(block) else 0
        levels = _rising(block.column("digest").to_pylist(), size)
        levels = levels[:-1] if size > 1 else []
        higher = [parent.column(c)[0].as_py() for c in ("before", "after")]
        before, after = [], []
        for i in range(len(block)):
            left, right = [], []
            for height, level in enumerate(levels):
                own = i // FAN**height
                run = own - own % FAN
                left.append("".join(level[run:own]))
                right.append("".join(level[own + 1 : run + FAN]))
            before.append(left + higher[0])
            after.append(right + higher[1])
        found = {c: block.column(c) for c in block.column_names if c != "block"}
        found |= {c: pa.array([parent.column(c)[0].as_py()] * len(block), pa.string()) for c in known}
        lists = {"before": before, "after": after}
        return pa.table(found | {c: pa.array(v, pa.list_(pa.string())) for c, v in lists.items()})

    for path in reversed(paths):
        nodes = spark.read.parquet(path).withColumn("block", F.floor(F.col("node") / BLOCK))
        if wanted is not None and path == paths[0]:
            asked = nodes.where(wanted).select("part", "block").distinct()
            nodes = nodes.join(asked, ["part", "block"], "left_semi").select(nodes.columns)
        fields = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.drop("block").schema]
        schema = ", ".join([*fields, *[f"{c} string" for c in known], "before array<string>, after array<string>"])
        above = nodes.groupBy("part", "block").cogroup(above.groupBy("part", "node")).applyInArrow(siblings, schema)
        above = above if path == paths[0] else above.drop("size", "digest")
    return above if wanted is None else above.where(wanted)


def prove(spark: SparkSession, manifest: Manifest, wanted: Column | None = None) -> DataFrame:
    """Proofs of the rows that meet ``wanted`` (a condition on ``row.<column>``), by default of all.

    Returns ``row`` (the row's own columns), ``digest``, ``subroot``, ``root`` and the
    siblings by level from the leaf to the root: those ``before`` the path and those
    ``after`` it, joined.  Only the blocks that hold wanted rows are rebuilt.
    """
    none = F.array().cast("array<string>")
    summit = spark.read.parquet(manifest.top[-1]).select("part", "node", none.alias("before"), none.alias("after"), F.col("digest").alias("root"))
    groups = _descend(spark, manifest.top, summit).select(
        F.col("node").alias("part"), F.lit(0).cast("long").alias("node"), "before", "after", "root", F.col("digest").alias("subroot")
    )
    return _descend(spark, manifest.groups, groups, wanted).drop("part", "node", "size")


def folded(digest: Column) -> Column:
    """The root that a row's digest leads to with the siblings ``before`` and ``after`` of its proof."""
    steps = F.arrays_zip("before", "after")
    return F.aggregate(steps, digest, lambda low, s: F.sha2(F.concat(s["before"], low, s["after"]), 256))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, a third of them after a change of case, against the corpus manifest.

    The change lower-cases the letters A to Z; documents without any stay as they were
    and so still verify.
    """
    docs = read_table(spark, folder, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = row_digest([*others, F.translate("text", upper, upper.lower())])
    leaf = row_digest([*others, F.col("text")])
    touched = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(touched, changed).otherwise(leaf).alias("found"))
    proofs = prove(spark, build_manifest(rows, "lang", "doc_id", "leaf"))
    sides = F.zip_with("before", "after", lambda left, right: F.concat(left, right))
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(F.array_join(sides, ""), 256).alias("proof_sha256"), folded(F.col("row.found")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
