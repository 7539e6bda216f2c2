"""Language identification by known words, with character n-grams for the others."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.session import read_table

LONGEST = 5
UNKNOWN = "und"
#: Rows of ids that may be sent to every task.
SMALL = 100_000
#: ASCII characters that are not letters separate words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


class Model(NamedTuple):
    """Per size (0: whole words, n: n characters), sorted hashes and log shares by language."""

    languages: list[str]
    keys: list[np.ndarray]
    shares: list[np.ndarray]


def _prepared(column: pa.Array) -> list[bytes]:
    return [(x or "").lower().encode().translate(_LETTERS) for x in column.to_pylist()]


def _grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` characters in a row within the given words, and each one's word."""
    text = b" ".join([data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True)]).decode(errors="replace")
    letters = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    found = words.rolling(letters + np.uint64(7), size)
    gaps = np.concatenate([[0], np.cumsum(letters == 32)])
    whole = gaps[size:] == gaps[:-size]
    return found[whole[: len(found)]], gaps[:-1][: len(found)][whole[: len(found)]]


def fit_languages(docs: DataFrame, per_language: int = 600, entries: int = 300_000) -> Model:
    """Learn from at most ``per_language`` texts of each non-null ``lang``.

    The sample takes the texts with the smallest hashes of their ids.  The ``entries`` most
    frequent words and n-grams of each language make the model, so one with little text
    keeps its words beside large ones.  Those seen once in a language's sample are left out:
    they are mostly names and slips, and texts held out are told apart as well without them.
    """
    known = docs.where(F.col("lang").isNotNull())
    smallest = Window.partitionBy("lang").orderBy("h", "doc_id")
    sample = (
        known.select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
        .withColumn("nth", F.row_number().over(smallest))
        .where(F.col("nth") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    if sample.count() <= SMALL:
        sample = F.broadcast(sample)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = _prepared(batch.column(1)), batch.column(0).to_pylist()
            for language in sorted(set(languages)):
                found = words.split([t for t, x in zip(texts, languages, strict=True) if x == language])
                keys = words.hashes(found.data, found.start, found.end)
                _, first, count = np.unique(keys, return_index=True, return_counts=True)
                for size in range(LONGEST + 1):
                    if size:
                        own, word = _grams(found.data, found.start[first], found.end[first], size)
                        own, inverse = np.unique(own, return_inverse=True)
                        n = np.bincount(inverse, weights=count[word], minlength=len(own)).astype(np.int64)
                    else:
                        own, n = keys[first], count
                    yield pa.record_batch(
                        [pa.array([language] * len(own), pa.string()), pa.array([size] * len(own), pa.int32()), pa.array(own.view(np.int64)), pa.array(n)],
                        names=["lang", "size", "key", "n"],
                    )

    counts = (
        known.join(sample, ["doc_id", "lang"], "left_semi")
        .select(F.col("lang").cast("string"), "text")
        .mapInArrow(scan, "lang string, size int, key long, n long")
        .groupBy("lang", "size", "key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 1)
        .withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "size", "key")))
        .where(F.col("nth") <= entries)
        .drop("nth")
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    keys, shares = [], []
    for size in range(LONGEST + 1):
        own = counts[counts["size"] == size]
        hashes, at = np.unique(own["key"].to_numpy(dtype=np.int64).view(np.uint64), return_inverse=True)
        table = np.full((len(hashes), len(languages)), 0.3)
        table[at, own["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)] += own["n"].to_numpy()
        logs = np.log(table / table.sum(axis=0)) if len(hashes) else table
        logs -= np.log(np.exp(logs).sum(axis=1, keepdims=True))
        keys.append(hashes)
        shares.append(logs)
    return Model(languages, keys, shares)


def _found(model: Model, size: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own = model.keys[size]
    at = np.minimum(np.searchsorted(own, keys), max(0, len(own) - 1))
    return at, own[at] == keys if len(own) else np.zeros(len(keys), dtype=bool)


def _evidence(model: Model, found: words.Words) -> np.ndarray:
    """Summed log probabilities of the languages for each text."""
    keys = words.hashes(found.data, found.start, found.end)
    kinds, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    at, known = _found(model, 0, kinds)
    table = np.zeros((len(kinds), len(model.languages)))
    table[known] = model.shares[0][at[known]]
    waiting = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        if not len(waiting):
            break
        grams, word = _grams(found.data, found.start[first[waiting]], found.end[first[waiting]], size)
        at, known = _found(model, size, grams)
        number = np.bincount(word[known], minlength=len(waiting))
        for i in range(len(model.languages)):
            total = np.bincount(word[known], weights=model.shares[size][at[known], i], minlength=len(waiting))
            table[waiting, i] = total / np.maximum(number, 1)
        waiting = waiting[number == 0]
    texts = len(found.offsets) - 1
    return np.stack([np.bincount(found.doc, weights=column[inverse], minlength=texts) for column in table.T], axis=1)


def text_language(model: Model) -> object:
    """A function of a text column that gives a struct of ``lang`` and ``score``."""

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        texts = _prepared(column)
        lettered = [any(map(str.isalpha, x or "")) for x in column.to_pylist()]
        languages, scores = [], []
        for low, high in words.chunks(texts) if model.languages else ():
            found = words.split(texts[low:high])
            evidence = _evidence(model, found)
            count = np.maximum(np.bincount(found.doc, minlength=high - low), 1)
            evidence = (evidence - evidence.max(axis=1, keepdims=True)) / np.sqrt(count)[:, None]
            share = np.exp(evidence)
            languages += [model.languages[i] for i in share.argmax(axis=1)]
            scores += (share.max(axis=1) / share.sum(axis=1)).tolist()
        if not model.languages:
            lettered = [False] * len(texts)
            languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        return pa.StructArray.from_arrays(
            [
                pa.array([x if ok else UNKNOWN for x, ok in zip(languages, lettered, strict=True)], pa.string()),
                pa.array([x if ok else 0.0 for x, ok in zip(scores, lettered, strict=True)], pa.float64()),
            ],
            ["lang", "score"],
        )

    return identify.asNondeterministic()  # evaluated once, also below a filter


def identify_language(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing columns of those names.

    Each word adds the log share that languages have in it.  A word the model has not seen
    is judged by its five-character pieces, or the longest shorter ones that are known.
    A text that is null or has no letter is ``und`` with score 0.
    """
    return (
        docs.withColumn("__language", text_language(model)(F.col(text_col)))
        .withColumns({"lang_pred": F.col("__language.lang"), "score": F.col("__language.score")})
        .drop("__language")
    )


def held_out() -> Column:
    """Documents left out of language training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
