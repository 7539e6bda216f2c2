"""Removal of passages that repeat across documents, by winnowed anchors and extension."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.session import read_table

#: Words in an anchor.
GRAM = 6
#: Texts that a task compares among themselves before anything is shuffled; memory is about 30 times this.
GROUP_BYTES = 10 << 20


def _leftmost_smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` keys, the position of its first smallest key."""
    n = len(keys) - width + 1
    best, at = keys[:n].copy(), np.arange(n)
    for j in range(1, width):
        other = keys[j : j + n]
        less = other < best
        np.copyto(best, other, where=less)
        at[less] = np.flatnonzero(less) + j
    return at


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.append(starts, len(values)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def _others(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """All but the first value of each list; null where there is one only."""
    size = np.diff(np.append(starts, len(values)))
    rest = np.ones(len(values), dtype=bool)
    rest[starts] = False
    ends = np.concatenate([[0], np.cumsum(size - 1)]).astype(np.int32)
    alone = pa.array(np.append(size == 1, False))
    return pa.ListArray.from_arrays(pa.array(ends, mask=alone.to_numpy(zero_copy_only=False)), pa.array(values[rest], pa.int64()))


def _packed(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """First window and number of windows in one integer."""
    return (start.astype(np.int64) << 32) | count


class Stretches(NamedTuple):
    """Runs of neighbouring windows with one anchor: their text, anchor's hash, first word and number."""

    keys: np.ndarray
    place: np.ndarray
    doc: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _stretches(texts: list[bytes], length: int) -> Stretches:
    """Cut the windows of all texts into stretches; ``keys`` and ``place`` are each word's hash and text.

    The anchor of a window is the smallest hash among its word ``GRAM``-grams, so equal
    windows have equal anchors wherever they stand.
    """
    found = words.split(texts)
    keys = words.hashes(found.data, found.start, found.end)
    n = len(keys) - length + 1
    if n <= 0:
        none = np.empty(0, dtype=np.int64)
        return Stretches(keys, found.doc, none, none.astype(np.uint64), none, none)
    grams = words.rolling(keys, GRAM, 0x94D049BB133111EB)
    anchor = _leftmost_smallest(grams, length - GRAM + 1)[:n]
    inside = found.doc[:n] == found.doc[length - 1 :]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (found.doc[1:n] != found.doc[: n - 1])
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    return Stretches(keys, found.doc, found.doc[first], grams[anchor[first]], first, np.flatnonzero(ends) + 1 - first)


def _seeds(texts: list[bytes], rank: np.ndarray, length: int, shared: np.ndarray, owner: np.ndarray) -> Iterator[tuple]:
    """Stretches of a group of texts whose anchors are ``shared``, with the windows each one stands for.

    ``shared`` lists anchors and ``owner`` their texts.  Where two texts of the group hold
    the same stretch, it is settled here for the text of higher rank and only the lowest
    one's seed travels on.  Yields (text, key, starts, windows) as flat arrays, then the
    settled stretches.
    """
    found = _stretches(texts, length)
    wanted = np.isin(words.mixed(found.anchor) + found.doc.astype(np.uint64), words.mixed(shared) + owner.astype(np.uint64))
    doc, anchor, first, size = (x[wanted] for x in found[2:])
    if not len(first):
        return
    windows = words.rolling(found.keys, length)
    sums = np.zeros(len(windows) + 1, dtype=np.uint64)
    np.cumsum(windows, out=sums[1:])
    content = words.mixed(sums[first + size] - sums[first] + size.astype(np.uint64))
    begin = first - np.searchsorted(found.place, doc)

    order = np.lexsort((begin, doc, rank[doc], content))
    content, owner, doc, anchor = content[order], rank[doc][order], doc[order], anchor[order]
    begin, size, first = begin[order], size[order], first[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = content[1:] != content[:-1]
    lowest = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = owner > lowest
    yield doc[settled], _packed(begin[settled], size[settled])

    keep = ~settled
    content, doc, anchor, begin, size, first = (x[keep] for x in (content, doc, anchor, begin, size, first))
    lead = np.ones(len(doc), dtype=bool)
    lead[1:] = (content[1:] != content[:-1]) | (doc[1:] != doc[:-1])
    # In text order again: rows of one text stand together and shrink when compressed.
    heads = np.flatnonzero(lead)
    repeats = np.diff(np.append(heads, len(doc)))
    order = np.argsort(first[heads], kind="stable")
    heads, repeats = heads[order], repeats[order]
    starts = np.cumsum(repeats) - repeats
    begin = begin[np.arange(len(doc)) - np.repeat(starts - heads, repeats)]
    size, first = size[heads], first[heads]
    at = np.cumsum(size) - size
    each = np.arange(size.sum()) - np.repeat(at - first, size)
    yield doc[heads], anchor[heads], begin, starts, windows[each].view(np.int64), at


def shared_anchors(texts: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Per text, the anchors of its windows that other texts have too: (doc, anchors).

    ``texts`` has (doc, text), where ``doc`` is a hash that names the text.  Anchors that
    meet within a group of texts are known at once.  Each group asks for an anchor once, so a
    passage that most texts hold brings few rows to its task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc", "known"]
        for batch in batches:
            texts = words.as_bytes(batch.column(1))
            name = batch.column(0).to_numpy()
            for low, high in words.chunks(texts, group_bytes):
                found = _stretches(texts[low:high], length)
                if not len(found.first):
                    continue
                order = np.lexsort((found.doc, found.anchor))
                anchor, doc = found.anchor[order], found.doc[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = anchor[1:] != anchor[:-1]
                heads = np.flatnonzero(new)
                ends = np.append(heads[1:], len(order)) - 1
                met = np.repeat(doc[heads] != doc[ends], ends - heads + 1)
                heads = heads[np.argsort(doc[heads], kind="stable")]
                asked = [pa.array(anchor[heads].view(np.int64)), pa.array(name[doc[heads] + low])]
                yield pa.record_batch([*asked, pa.nulls(len(heads), pa.list_(pa.int64()))], names=names)
                order = np.flatnonzero(met)[np.argsort(doc[met], kind="stable")]
                anchor, doc = anchor[order].view(np.int64), doc[order]
                heads = np.flatnonzero(np.diff(doc, prepend=-1))
                own = name[doc[heads] + low]
                spread = words.mixed(own.view(np.uint64)).view(np.int64)
                yield pa.record_batch([pa.array(spread), pa.array(own), _lists(anchor, heads, pa.int64())], names=names)

    asked = texts.select("doc", "text").mapInArrow(scan, "anchor long, doc long, known array<long>")
    return (
        asked.withColumn("times", F.count("*").over(Window.partitionBy("anchor")))
        .where(F.col("known").isNotNull() | (F.col("times") > 1))
        .groupBy("doc")
        .agg(F.flatten(F.collect_list(F.coalesce("known", F.array("anchor")))).alias("anchors"))
    )


def repeated_windows(docs: DataFrame, length: int, id_col: str, text_col: str, group_bytes: int) -> DataFrame:
    """Per text, the word windows that also start in a text with a smaller id.

    ``docs`` has a column ``__doc`` with a hash of id and text.  Returns (doc, found), where
    ``found`` lists (id, spans), and ``spans`` are stretches of windows as (first word << 32
    | number of windows).

    First only anchors meet.  Then the texts that share some are extended from these to both
    sides: every window around a shared anchor is looked up among those around its other
    places.
    """
    named = docs.where(F.col(id_col).isNotNull()).select(F.col("__doc").alias("doc"), F.col(text_col).alias("text"))
    anchors = shared_anchors(named, length, group_bytes).withColumnsRenamed({"doc": "__doc", "anchors": "__anchors"})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "id", "doc", "start", "windows", "more"]
        for batch in batches:
            batch = batch.filter(batch.column(id_col).is_valid())
            texts = words.as_bytes(batch.column(text_col))
            ids, name, lists = (batch.column(c) for c in (id_col, "__doc", "__anchors"))
            _, rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
            name = name.to_numpy()
            for low, high in words.chunks(texts, group_bytes):
                part = lists.slice(low, high - low)
                shared = part.flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(high - low), part.value_lengths().to_numpy())
                parts = list(_seeds(texts[low:high], rank[low:high], length, shared, owner))
                if not parts:
                    continue
                (owner, spans), (doc, key, begin, heads, windows, at) = parts
                yield pa.record_batch(
                    [
                        pa.array(key.view(np.int64)),
                        ids.take(pa.array(doc + low)),
                        pa.array(name[doc + low]),
                        pa.array(begin[heads].astype(np.int32)),
                        _lists(windows, at, pa.int64()),
                        _others(begin, heads),
                    ],
                    names=names,
                )
                order = np.argsort(owner, kind="stable")
                owner, spans = owner[order], spans[order]
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                doc = owner[heads] + low
                yield pa.record_batch(
                    [
                        pa.array(words.mixed(name[doc].view(np.uint64)).view(np.int64)),
                        ids.take(pa.array(doc)),
                        pa.array(name[doc]),
                        pa.nulls(len(doc), pa.int32()),
                        pa.nulls(len(doc), pa.list_(pa.int64())),
                        _lists(spans, heads, pa.int64()),
                    ],
                    names=names,
                )

    kind = docs.schema[id_col].dataType.simpleString()
    # All columns go along, so that Spark shuffles the texts once for this and for the cutting.
    seeds = docs.join(anchors, "__doc").mapInArrow(
        scan, f"key long, id {kind}, doc long, start int, windows array<long>, more array<long>"
    )
    single = seeds.repartition("key").select("key", "id", "doc", "start", "more", F.posexplode_outer("windows").alias("nth", "window"))
    earliest = F.min("id").over(Window.partitionBy("key", "window"))
    first = F.array(F.col("start").cast("long"))
    starts = F.when(F.col("more").isNull(), first).otherwise(F.concat(first, "more"))
    begun = F.transform(starts, lambda s: F.shiftleft(s + F.col("nth"), 32) + 1)
    return (
        single.withColumn("earliest", earliest)
        .where(F.col("window").isNull() | (F.col("earliest") < F.col("id")))
        .select("id", "doc", F.when(F.col("window").isNull(), F.col("more")).otherwise(begun).alias("spans"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("id", "spans")).alias("found"))
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Cut every passage of ``length`` or more words that an earlier document holds too.

    A word goes if it lies in a window of ``length`` consecutive words that also starts in
    a document with a smaller id.  Returns the input's columns with the kept words, joined
    by one space, as the text, and ``n_words`` and ``n_removed`` (replacing columns of
    those names).  Passages are judged on the input, so a copy's copy goes as well.

    Null text becomes empty.  Rows with a null id keep their words and take none from
    others; rows that share an id take none from each other.

    ``group_bytes`` of text are compared within a task first, which saves shuffling where
    copies abound.  It changes the memory a task needs, not the result.
    """
    added = {"n_words", "n_removed"}
    others = [c for c in docs.columns if c != text_col and c not in added]
    named = docs.select(*others, text_col, F.xxhash64(id_col, text_col).alias("__doc"))
    found = repeated_windows(named, length, id_col, text_col, group_bytes).withColumnsRenamed({"doc": "__doc", "found": "__found"})
    own = F.filter("__found", lambda x: x["id"] == F.col(id_col))
    marked = named.join(found, "__doc", "left").withColumn("__spans", F.flatten(F.transform(own, lambda x: x["spans"])))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, gone = [], [], []
            for text, span in zip(batch.column(len(others)), batch.column(len(others) + 1), strict=True):
                own = (text.as_py() or "").encode().split()
                removed = 0
                if span.is_valid and len(span):
                    packed = span.values.to_numpy()
                    first, count = packed >> 32, packed & 0xFFFFFFFF
                    depth = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, first + count + (length - 1), -1)
                    kept = np.cumsum(depth[:-1]) == 0
                    removed = len(own) - int(kept.sum())
                texts.append(b" ".join(compress(own, kept.tolist()) if removed else own).decode())
                total.append(len(own))
                gone.append(removed)
            columns = [*batch.columns[: len(others)], pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.record_batch(columns, names=[*others, text_col, "n_words", "n_removed"])

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return marked.select(*others, text_col, "__spans").mapInArrow(
        cut, ", ".join([*fields, f"`{text_col}` string", "n_words long", "n_removed long"])
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those cut as repeats of earlier documents, and the kept text's digest."""
    kept = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
