"""Removal of byte strings that occur more than once in a corpus, by suffix order and earlier matches.

A suffix array over a whole corpus would have to sort every byte with what follows it.
Here, strings that can repeat are found first.  Every window of ``length`` bytes has an
anchor, the smallest hash among its shorter ranges, so equal windows have equal anchors.
Neighbouring windows with one anchor form a stretch.  Anchors that occur once are dropped,
equal stretches are counted once, and only different stretches with a common anchor are
put into suffix order together, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.session import fresh_path, read_table

#: Longest part of a text that a task hashes at once.
PART_BYTES = 4 << 20
#: Different stretches under one anchor that are sorted in one task; more are matched by their windows' hashes.
CROWD = 10_000
#: Bytes that one task sorts at a time; memory is about 60 times this.
SORT_BYTES = 4 << 20

PLACE = ["id", "version", "start"]


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys."""
    step = 1
    while 2 * step <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    rest = width - step
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def _stretches(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor: (text, first window, windows, anchor's hash, content's hash)."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    windows = np.diff(offsets) - length + 1
    long = windows > 0
    if not long.any():
        return (np.empty(0, dtype=np.int64),) * 5
    ranges = words.Ranges(data)
    anchor = max(1, length // 4)
    grams = ranges.every(anchor)
    # The hash in the high bits, the position in the low ones: the first smallest wins.
    low = np.uint64((1 << 24) - 1)
    at = (_smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - anchor + 1) & low).astype(np.int64)
    edges = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, (offsets[:-1] + windows)[long], -1)
    inside = np.cumsum(edges[:-1]) > 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= (edges[1:-1] != 0) | (at[1:] != at[:-1])
    ends[:-1] &= begins[1:] | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    text = np.searchsorted(offsets, first, side="right") - 1
    content = words.mixed(ranges.at(first, length) * np.uint64(3) + ranges.at(last, length) + (last - first).astype(np.uint64))
    return text, first - offsets[text], last - first + 1, grams[at[first]].view(np.int64), content.view(np.int64)


def _scan(docs: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text: (id, version, start, size, key, content)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = words.as_bytes(batch.column(2))
            parts = [(i, at) for i, t in enumerate(texts) for at in range(0, max(1, len(t) - length + 1), PART_BYTES)]
            cut = [texts[i][at : at + PART_BYTES + length - 1] for i, at in parts]
            owner, base = (np.array(x, dtype=np.int64) for x in zip(*parts, strict=True)) if parts else ((), ())
            for low, high in words.chunks(cut):
                text, start, size, key, content = _stretches(cut[low:high], length)
                if len(text):
                    own = pa.array(owner[text + low])
                    numbers = [(start + base[text + low]).astype(np.int32), size.astype(np.int32), key, content]
                    yield pa.record_batch(
                        [batch.column(0).take(own), batch.column(1).take(own), *map(pa.array, numbers)],
                        names=[*PLACE, "size", "key", "content"],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "version", "text").mapInArrow(scan, f"id {kind}, version long, start int, size int, key long, content long")


def earlier_matches(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of the ascending ``starts``, the nearest earlier one with the same ``length`` bytes, or -1.

    Suffixes are sorted to that depth by doubling, ties in position order.  So the previous
    smaller position of a suffix stands right before it wherever the two share so many bytes,
    and the next smaller one never does.  ``length`` must be 8 or more.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
    rank = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    rank = np.unique(rank, return_inverse=True)[1]
    depth = 8
    while 2 * depth < length:
        after = np.zeros_like(rank)
        after[:-depth] = rank[depth:] + 1
        rank = np.unique(rank * (len(data) + 1) + after, return_inverse=True)[1]
        depth *= 2
    whole = rank[starts] * (len(data) + 1) + rank[starts + length - depth]
    order = np.argsort(whole, kind="stable")
    same = whole[order[1:]] == whole[order[:-1]]
    found = np.full(len(starts), -1)
    found[order[1:][same]] = order[:-1][same]
    return found


def _runs(marked: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of marked windows of one piece."""
    new = np.ones(len(piece), dtype=bool)
    new[1:] = piece[1:] != piece[:-1]
    begins, ends = marked.copy(), marked.copy()
    begins[1:] &= new[1:] | ~marked[:-1]
    ends[:-1] &= new[1:] | ~marked[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _at_home(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Texts with the ``places`` that lie in them, given as rows of (id, version, ...)."""
    others = [c for c in places.columns if c not in {"id", "version"}]
    listed = places.groupBy("id", "version").agg(F.collect_set(F.struct(*others)).alias("places"))
    listed = _stored(listed, "places").withColumnsRenamed({"id": "__id", "version": "__version"})
    same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version"))
    return docs.select("id", "version", "text").join(listed, same).select("id", "version", "text", "places")


def _sorted_spans(docs: DataFrame, pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated windows among different stretches with a common anchor, by suffix order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(3).flatten()
            owner = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
            start, size = (places.field(c).to_numpy() for c in ("start", "size"))
            texts = words.as_bytes(batch.column(2))
            found = [texts[i][s : s + n + length - 1] for i, s, n in zip(owner, start, size, strict=True)]
            own = pa.array(owner)
            yield pa.record_batch(
                [places.field("bucket"), batch.column(0).take(own), batch.column(1).take(own), places.field("start"), pa.array(found, pa.binary())],
                names=["bucket", *PLACE, "piece"],
            )

    def spans(group: pa.Table) -> pa.Table:
        # Equal rows bring the same places.
        group = group.group_by(PLACE).aggregate([("piece", "min")]).rename_columns([*PLACE, "piece"])
        group = group.sort_by([(c, "ascending") for c in PLACE])
        texts = group.column("piece").to_pylist()
        size = np.array([len(t) - length + 1 for t in texts])
        offsets = np.cumsum([0, *map(len, texts)])[:-1]
        piece = np.repeat(np.arange(len(texts)), size)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size)
        earlier = earlier_matches(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets[piece] + nth, length)
        marked = earlier >= 0
        if not keep_first:
            marked[earlier[earlier >= 0]] = True
        first, last = _runs(marked, piece)
        own = group.take(pa.array(piece[first]))
        begin = own.column("start").to_numpy()
        return pa.table(
            {
                "id": own.column("id"),
                "version": own.column("version"),
                "first": (begin + nth[first]).astype(np.int32),
                "last": (begin + nth[last]).astype(np.int32),
            }
        )

    kind = docs.schema["id"].dataType.simpleString()
    total = pieces.agg(F.sum(F.col("size") + (length - 1))).first()[0] or 0
    placed = pieces.select(*PLACE, "size", F.pmod("key", F.lit(1 + 2 * total // SORT_BYTES)).alias("bucket"))
    texts = _at_home(docs, placed).mapInArrow(cut, f"bucket long, id {kind}, version long, start int, piece binary")
    return texts.groupBy("bucket").applyInArrow(spans, f"id {kind}, version long, first int, last int")


def _crowded_spans(docs: DataFrame, pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated windows under anchors of very many different stretches, by the windows' hashes."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, places) in enumerate(zip(words.as_bytes(batch.column(2)), batch.column(3).to_pylist(), strict=True)):
                for place in places:
                    start, size = place["start"], place["size"]
                    part = np.frombuffer(text[start : start + size + length - 1], dtype=np.uint8)
                    found = words.Ranges(part).every(length).view(np.int64)
                    own = pa.array(np.full(size, i))
                    yield pa.record_batch(
                        [
                            pa.array(np.full(size, place["key"])),
                            pa.array(found),
                            batch.column(0).take(own),
                            batch.column(1).take(own),
                            pa.array(np.arange(start, start + size, dtype=np.int32)),
                        ],
                        names=["key", "window", *PLACE],
                    )

    kind = docs.schema["id"].dataType.simpleString()
    each = _at_home(docs, pieces.select(*PLACE, "size", "key")).mapInArrow(
        windows, f"key long, window long, id {kind}, version long, start int"
    )
    least = [F.min(F.struct(*PLACE)).alias("least")] if keep_first else []
    seen = each.groupBy("key", "window").agg(F.count("*").alias("times"), *least).where("times > 1").drop("times")
    again = each.join(_stored(seen, "windows"), ["key", "window"])
    if keep_first:
        again = again.where(F.struct(*PLACE) != F.col("least"))
    return again.select("id", "version", F.col("start").alias("first"), F.col("start").alias("last"))


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Per text (id, version), the spans of windows (first, last) to remove."""
    stretches = _scan(docs, length)
    shared = _stored(stretches.groupBy("key").count().where("count > 1").select("key"), "anchors")
    met = _stored(stretches.join(shared, "key"), "stretches")
    place = F.struct(*PLACE, "size")
    pieces = _stored(met.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(place).alias("least")), "contents")
    several = pieces.groupBy("key").agg(F.count("*").alias("others")).where("others > 1")
    compared = _stored(pieces.join(several, "key").select("key", "others", "least.*"), "compared")
    copies = met.join(pieces.where("times > 1").select("key", "content", "least"), ["key", "content"])
    if keep_first:
        copies = copies.where(place != F.col("least"))
    spans = (
        copies.select("id", "version", F.col("start").alias("first"), (F.col("start") + F.col("size") - 1).alias("last"))
        .unionAll(_sorted_spans(docs, compared.where(F.col("others") <= CROWD), length, keep_first))
        .unionAll(_crowded_spans(docs, compared.where(F.col("others") > CROWD), length, keep_first))
    )
    return _stored(spans.groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("spans")), "spans")


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes occurring elsewhere too.

    Texts are taken as UTF-8 bytes; strings are matched within and across documents, may
    overlap, and are judged on the input.  With ``keep_first`` the first occurrence, by id and
    position, stays; without it all occurrences go.  Returns the id, ``kept`` (binary, as a cut
    may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    removed runs.  ``length`` must be 8 or more.

    Null text is empty.  A null id is the smallest.  Rows equal in id and text repeat each
    other, but count as one place, so ``keep_first`` keeps both.
    """
    if length < 8:
        raise ValueError("length must be 8 or more")
    text = F.coalesce(text_col, F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = repeated_spans(own, length, keep_first).withColumnsRenamed({"id": "__id", "version": "__version"})
    same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            texts = words.as_bytes(batch.column(1))
            for whole, found in zip(texts, batch.column(2), strict=True):
                if not found.is_valid:
                    kept.append(whole)
                    removed.append(0)
                    runs.append(0)
                    continue
                first, last = (found.values.field(c).to_numpy() for c in ("first", "last"))
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate(last[order] + length)
                new = np.ones(len(first), dtype=bool)
                new[1:] = first[1:] > end[:-1]
                heads = np.flatnonzero(new)
                begin, end = first[heads], end[np.append(heads[1:], len(end)) - 1]
                kept.append(b"".join(whole[a:b] for a, b in zip([0, *end], [*begin, len(whole)], strict=True)))
                removed.append(int((end - begin).sum()))
                runs.append(len(heads))
            columns = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (map(len, texts), removed, runs))]
            yield pa.record_batch([batch.column(0), *columns], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    marked = own.join(spans, same, "left").select("id", "text", "spans")
    result = marked.mapInArrow(cut, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    return result.withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in strings of 200 that occur elsewhere too, and the rest's digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = remove_repeated_strings(docs, length=200, keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
