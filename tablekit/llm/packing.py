"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.session import fresh_path, read_table

#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(vocabulary: bytes) -> object:
    """An encoder for a byte-level BPE vocabulary in the JSON form of ``tokenizers``.

    Such a vocabulary lists its pieces in the order of their merges, so ids serve as merge
    ranks.  Its pieces are spelled with printable letters that stand for bytes: printable
    Latin-1 bytes for themselves, the others for the letters from U+0100 on, in order.
    """
    import tiktoken

    told = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in told["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, also for texts with runs of white space of any length.

    Splitting a run of about a million blanks exceeds the fast encoder's stack.  The
    ``tokenizers`` library splits without one and gives the same ids, only slower.
    """
    from tokenizers import Tokenizer

    fast, steady = byte_level_encoding(vocabulary), []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            if not steady:
                steady.append(Tokenizer.from_buffer(vocabulary))
            return np.array(steady[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def token_table(docs: DataFrame, vocabulary_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each text once and keep the ids in a table of the shared work folder.

    Columns: id, part (the task's partition), before (ids earlier in that partition),
    size and ids (little-endian, two bytes each where the vocabulary allows it, else four).
    Each row of ``docs`` gives one, repeated rows and null ids included; a null or empty text
    holds the end id alone.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    kind = "<u2" if byte_level_encoding(vocabulary.value).max_token_value < 1 << 16 else "<u4"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        end = np.array([end_id], dtype=kind).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            found = [encode(x.as_py() or "").astype(kind).tobytes() + end for x in batch.column(1)]
            size = np.array([len(x) // len(end) for x in found], dtype=np.int64)
            first = before + np.cumsum(size) - size
            before += int(size.sum())
            yield pa.record_batch(
                [batch.column(0), pa.array(np.full(len(size), part, dtype=np.int32)), pa.array(first), pa.array(size), pa.array(found, pa.binary())],
                names=["id", "part", "before", "size", "ids"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    path = fresh_path(spark, "tokens")
    docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"id {id_type}, part int, before long, size long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack(tokens: DataFrame, length: int = 1024) -> DataFrame:
    """Join all documents into one stream and cut it into sequences of ``length`` ids.

    ``tokens`` is a :func:`token_table`.  Its partitions' totals, summed in order, give each
    partition's place in the stream, and so each document's.  A document that crosses a
    cut is returned as several pieces.  Only the last sequence can be short, and nothing is
    left out; an empty table has no pieces.

    Returns one row per piece: id, start (the document's ids before it), length,
    doc_tokens (all of the document's ids), sequence, offset (the piece's place in it) and
    ids (little-endian, four bytes each).
    """
    totals = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the token table.
    places = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("place"))
    placed = tokens.join(F.broadcast(places), "part").select("id", (F.col("place") + F.col("before")).alias("at"), "size", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, size = (batch.column(i).to_numpy() for i in (1, 2))
            pieces = (at + size - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + nth
            begin = np.maximum(at[doc], sequence * length)
            stop = np.minimum(at[doc] + size[doc], (sequence + 1) * length)
            start, count = begin - at[doc], stop - begin
            ids, last, whole = [], -1, np.empty(0, dtype="<u4")
            for d, a, n in zip(doc.tolist(), start.tolist(), count.tolist(), strict=True):
                if d != last:
                    raw = batch.column(3)[d].as_py()
                    last, whole = d, np.frombuffer(raw, dtype=f"<u{len(raw) // int(size[d])}").astype("<u4")
                ids.append(whole[a : a + n].tobytes())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(doc)), *(pa.array(x) for x in (start, count, size[doc], sequence, begin % length)), pa.array(ids, pa.binary())],
                names=["id", "start", "length", "doc_tokens", "sequence", "offset", "ids"],
            )

    kind = tokens.schema["id"].dataType.simpleString()
    return placed.mapInArrow(
        cut, f"id {kind}, start long, length long, doc_tokens long, sequence long, offset long, ids binary"
    )


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1,024 ids, each document closed by id 0; one row per piece."""
    path = vocabulary_path or vocabulary_file("byte_bpe_50k.json")
    pieces = pack(token_table(docs, path, end_id=0), length=1024)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    return packed_pieces(read_table(spark, folder, "documents"))
