"""Near-duplicate embeddings by sorted random-projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.windows import neighbour_windows, smallest_linked
from tablekit.operators.graph import connected_components
from tablekit.session import read_table, work_root

WINDOW = 512
HASH_BITS = 62


def _passes(largest: int, cosine: float, missed: float) -> tuple[int, int]:
    """Prefix bits and number of passes for a label of ``largest`` vectors.

    Two vectors at ``cosine`` fall on one side of a random plane with a known probability,
    so their hashes share a prefix of b bits with its b-th power.  Enough passes follow
    to leave a pair at the very limit unmet with probability ``missed`` at most.
    """
    bits = min(HASH_BITS, max(1, math.ceil(math.log2(max(largest, 1) / (WINDOW / 2)))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-together))


def linked_vectors(
    rows: DataFrame,
    cosine: float = 0.98,
    missed: float = 1e-7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """Link vectors of equal, non-null group whose cosine is at least ``cosine``.

    Returns (id, n_links, component), one row per input row: the number of other vectors
    linked directly and the smallest id reachable over links.  Null and zero vectors, and
    those with null or non-finite components, link with nothing, nor do rows with a
    null id.  Repeated rows count as vectors of their own.

    Each pass sorts the vectors by a long random hash, one bit per plane, and compares
    those that share the hash's first bits, in bounded windows.  A pair found in several
    passes counts in the first of them only.  Equal vectors are compared once, with their
    number.  Windows return link counts and groups, never pairs.
    """
    work_root(rows.sparkSession)
    table = rows.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (
        F.col("id").isNotNull()
        & F.col("group").isNotNull()
        & F.coalesce(~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    classes = (
        table.where(usable)
        .groupBy("group", "vector")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    largest = classes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    bits, passes = _passes(largest, cosine, missed)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes = np.zeros((len(frame), passes), dtype=np.int64)
            sizes = frame["vector"].map(len).to_numpy()
            for size in np.unique(sizes):
                own = sizes == size
                matrix = np.stack(frame["vector"][own].to_list())
                for i in range(passes):
                    planes = np.random.default_rng([i, size]).standard_normal((size, HASH_BITS))
                    codes[own, i] = (matrix @ planes > 0) @ (1 << np.arange(HASH_BITS - 1, -1, -1))
            yield pd.DataFrame({"node": frame["node"], "codes": list(codes), "size": sizes})

    node = classes.select("node", "vector").mapInPandas(hashed, "node long, codes array<long>, size int")
    vectors = classes.join(node, "node").checkpoint()
    sorted_by = vectors.select("node", "group", "size", F.posexplode("codes").alias("pass", "code")).withColumn(
        "prefix", F.shiftright("code", HASH_BITS - bits)
    )
    windows = neighbour_windows(sorted_by, ["pass", "group", "size", "prefix"], ["code"], WINDOW)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        apart = rows["left"].iat[0] != rows["right"].iat[0]
        out = []
        for (nth, _, _, _), run in rows.groupby(["pass", "group", "size", "prefix"], sort=False):
            if len(run) < 2:
                continue
            matrix = np.stack(run["vector"].to_list())
            matrix /= np.linalg.norm(matrix / np.abs(matrix).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(matrix).max(axis=1, keepdims=True)
            linked = matrix @ matrix.T >= cosine
            np.fill_diagonal(linked, False)
            if apart:
                block = run["block"].to_numpy()
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            nodes, copies = run["node"].to_numpy(), run["copies"].to_numpy()
            root = smallest_linked(linked, nodes)
            prefixes = np.stack(run["codes"].to_list())[:, :nth] >> (HASH_BITS - bits)
            for earlier in prefixes.T:
                linked &= earlier[:, None] != earlier[None, :]
            out.append(pd.DataFrame({"node": nodes, "links": linked @ copies, "root": root}))
        found = pd.concat(out) if out else pd.DataFrame({"node": [], "links": [], "root": []})
        return found[(found["links"] > 0) | (found["root"] != found["node"])].astype("int64")

    found = (
        windows.drop("code")
        .join(vectors.select("node", "vector", "copies", "codes"), "node")
        .groupBy("left", "right")
        .applyInPandas(compare, "node long, links long, root long")
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    groups = connected_components(classes, found, "node", "node", "root")
    named = classes.join(groups.select(F.col("name").alias("node"), F.col("component").alias("class")), "node")
    smallest = named.groupBy("class").agg(F.min("first").alias("component"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        named.join(smallest, "class")
        .join(links, "node", "left")
        .select(
            F.col("group").alias("g"),
            F.col("vector").alias("v"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            "component",
        )
    )
    same = usable & (F.col("group") == F.col("g")) & (F.col("vector") == F.col("v"))
    return table.join(results, same, "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links, its group's smallest id, and whether it stays as the group's one."""
    found = linked_vectors(read_table(spark, folder, "embeddings"), cosine=0.98)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
    )
