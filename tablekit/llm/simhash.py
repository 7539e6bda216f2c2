"""Near-duplicate texts by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.windows import neighbour_windows, smallest_linked
from tablekit.operators.graph import connected_components
from tablekit.session import read_table, work_root

WINDOW = 1024
_PIVOTS = np.random.default_rng(10).integers(0, (1 << 64) - 1, 12, dtype=np.uint64, endpoint=True)
_BATCH = 1 << 16


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; bit i is 1 where over half of their hashes have it.

    Words are lower-cased (A-Z) and shingles are joined with one space.  A text with
    fewer words than ``shingle`` is one shingle; a text without words gives zero.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(sizes)
    width = min(shingle, len(words))
    starts = (ends - sizes)[: len(words) - width + 1].tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _BATCH):
        found = [digest(joined[a:b], 42) for a, b in zip(starts[i : i + _BATCH], stops[i : i + _BATCH], strict=True)]
        bits = np.unpackbits(np.array(found, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    over_half = (2 * ones > len(starts)).astype(np.uint8)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and its text's fingerprint, as a signed 64-bit ``bits``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = [text_fingerprint(x.as_py() or b"", shingle) for x in texts]
            bits = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(bits)], names=["id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scan, f"id {kind}, bits long")


def _shared_parts(distinct: int, differ: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``differ`` bits agree on at least one.

    The 64 bits are cut into parts; ``differ`` changed bits leave all but ``differ`` parts
    untouched.  More parts make longer masks, so that a run of equal masked bits stays
    near the window size for any number of fingerprints.
    """
    for parts in range(differ + 1, 65):
        cuts = [round(i * 64 / parts) for i in range(parts + 1)]
        pieces = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
        masks = [sum(chosen) for chosen in combinations(pieces, parts - differ)]
        if distinct >> min(m.bit_count() for m in masks) <= WINDOW or len(masks) > 500:
            break
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(bits: np.ndarray, differ: int) -> np.ndarray:
    """Which fingerprints lie within ``differ`` bits of each other, as a matrix.

    Distances to the pivots differ by no more than the distance between two fingerprints,
    so a pair with a larger difference at any pivot is out before its bits are compared.
    """
    table = np.bitwise_count(bits[:, None] ^ _PIVOTS[None, :]).astype(np.int8)
    maybe = np.ones((len(bits), len(bits)), dtype=bool)
    for column in table.T:
        maybe &= np.abs(column[:, None] - column[None, :]) <= differ
    left, right = np.nonzero(np.triu(maybe, 1))
    close = np.bitwise_count(bits[left] ^ bits[right]) <= differ
    linked = np.zeros_like(maybe)
    linked[left[close], right[close]] = True
    return linked | linked.T


def near_duplicates(
    docs: DataFrame, shingle: int = 4, differ: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose fingerprints are linked by ``differ`` or fewer differing bits.

    Returns (id, fingerprint, component): one row per input row, the fingerprint as 16
    hexadecimal digits and the smallest id reachable over links.  Texts with equal
    fingerprints are one vertex, whatever their number.  Distinct fingerprints that
    agree on one of several bit masks come together in bounded windows, where pivot
    distances discard most pairs and the rest are compared bit by bit; only each
    window's groups leave it, never its pairs.

    Null and empty texts have fingerprint zero and link like any other.  A null id is
    never the smallest; a group of null ids alone has a null component.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("id").alias("first"))
    masks = _shared_parts(classes.count(), differ)
    masked = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)]))
    parts = classes.select("bits", masked.alias("p")).select("bits", "p.mask", "p.part")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(rows["bits"].to_numpy())
        root = smallest_linked(_near(own.view(np.uint64), differ), own)
        moved = root != own
        return pd.DataFrame({"bits": own[moved], "root": root[moved]})

    links = (
        neighbour_windows(parts, ["mask", "part"], ["bits"], WINDOW)
        .groupBy("left", "right")
        .applyInPandas(compare, "bits long, root long")
    )
    # Most fingerprints link to none; they stay out of the grouping and name themselves.
    groups = connected_components(classes.limit(0), links, "bits", "bits", "root")
    linked = classes.join(groups.select(F.col("name").alias("bits"), F.col("component").alias("class")), "bits")
    smallest = linked.groupBy("class").agg(F.min("first").alias("component"))
    named = linked.join(smallest, "class").select("bits", "component")
    found = classes.join(named, "bits", "left").select("bits", F.coalesce("component", "first").alias("component"))
    return prints.join(found, "bits").select(
        "id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document its near copies lead to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, differ=4)
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))
