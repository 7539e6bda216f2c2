"""Text quality: counting rules, and a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.session import read_table

BITS = 11
GRAM = 4
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
KEPT_FROM = 0.5


class Model(NamedTuple):
    """Weights of hashed words and character n-grams, and the calibrated offset."""

    word: np.ndarray
    gram: np.ndarray
    offset: float


def _buckets(found: words.Words, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word; bucket of each n-gram and the position after each text's last one."""
    grams = np.zeros(max(0, len(found.data) - GRAM + 1), dtype=np.uint32)
    for i in range(GRAM):
        grams |= found.data[i : i + len(grams)].astype(np.uint32) << np.uint32(8 * i)
    grams *= np.uint32(2654435769)
    last = np.maximum(found.offsets[1:] - GRAM, found.offsets[:-1])
    return (keys >> np.uint64(64 - BITS)).astype(np.int64), (grams >> np.uint32(32 - BITS)).astype(np.int64), last


def _shares(texts: list[bytes]) -> np.ndarray:
    """For each text, the share of its words and of its n-grams in each bucket."""
    out = np.zeros((len(texts), 2 << BITS), dtype=np.float32)
    for i, text in enumerate(texts):
        found = words.split([text])
        word, gram, last = _buckets(found, words.hashes(found.data, found.start, found.end))
        for half, own in enumerate((word, gram[: last[0]])):
            out[i, half << BITS : (half + 1) << BITS] = np.bincount(own, minlength=1 << BITS) / max(1, len(own))
    return out


def _logistic(rows: np.ndarray, good: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights and offset of a ridge-penalised logistic regression, by accelerated gradient steps."""
    spread = np.sqrt(rows.mean(axis=0) + 1e-6)
    mean = rows.mean(axis=0) / spread
    scaled = rows / spread
    scaled -= mean
    probe = np.ones(rows.shape[1], dtype=np.float32)
    for _ in range(15):
        probe = scaled.T @ (scaled @ probe)
        size = float(np.linalg.norm(probe))
        probe /= size or 1.0
    rate = 1 / (0.25 * (size / len(rows) + 1) + penalty)
    weight, ahead = np.zeros((2, rows.shape[1]), dtype=np.float32)
    offset = ahead_offset = 0.0
    for step in range(steps):
        miss = 1 / (1 + np.exp(-(scaled @ ahead + ahead_offset))) - good
        new = ahead - rate * (scaled.T @ miss / len(rows) + penalty * ahead)
        new_offset = ahead_offset - rate * float(miss.mean())
        pull = step / (step + 3)
        ahead, ahead_offset = new + pull * (new - weight), new_offset + pull * (new_offset - offset)
        weight, offset = new.astype(np.float32), new_offset
    return weight / spread, offset - float(mean @ weight)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Model:
    """Learn what good texts (quality 1) look like from at most ``per_class`` labelled texts of each class.

    The sample takes the labelled ids with the smallest hashes, so it is the same in every
    run.  Three quarters fit the weights; the rest calibrate the probability, which is then
    shifted to the classes' true shares.  With fewer than two classes every text passes.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    chosen = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * per_class rows

    def scan(batches):
        for batch in batches:
            texts = words.as_bytes(batch.column(2))
            for low in range(0, len(texts), 200):
                part = batch.slice(low, 200)
                shares = pa.array([x.tobytes() for x in _shares(texts[low : low + 200])], pa.binary())
                yield pa.record_batch([part.column(0), part.column(1), shares], names=["id", "quality", "shares"])

    found = (
        docs.select(F.col("doc_id").cast("string").alias("id"), "doc_id", "text")
        .join(sample, "doc_id")
        .select("id", F.col("quality").cast("int"), "text")
        .mapInArrow(scan, "id string, quality int, shares binary")
        .toArrow()
    )
    order = np.argsort(found["id"].to_numpy(), kind="stable")
    good = found["quality"].to_numpy()[order].astype(np.float32)
    zero = np.zeros(1 << BITS, dtype=np.float32)
    if len(np.unique(good)) < 2:
        return Model(zero, zero, 30.0)
    rows = np.empty((len(good), 2 << BITS), dtype=np.float32)
    for at, shares in zip(np.argsort(order).tolist(), found["shares"], strict=True):
        rows[at] = np.frombuffer(shares.as_buffer(), dtype=np.float32)
    del found, shares
    aside = np.arange(len(rows)) % 4 == 3
    if len(np.unique(good[aside])) < 2 or len(np.unique(good[~aside])) < 2:
        aside[:] = True
        weight, offset = _logistic(rows, good, 1e-3, 200)
    else:
        weight, offset = _logistic(rows[~aside], good[~aside], 1e-3, 200)
    raw = rows[aside] @ weight + offset
    ones = float(good[aside].sum())
    zeros = float(aside.sum()) - ones
    target = np.where(good[aside] == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    line, at = np.stack([raw, np.ones_like(raw)], axis=1).astype(np.float64), np.array([1.0, 0.0])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(line @ at, -30, 30)))
        curve = line.T @ (line * (guess * (1 - guess))[:, None]) + 1e-3 * np.eye(2)
        at -= np.linalg.solve(curve, line.T @ (guess - target) + 1e-3 * (at - [1.0, 0.0]))
    shift = np.log(sizes[1] / sizes[0]) - np.log(good.sum() / (len(good) - good.sum()))
    weight = weight * at[0]
    return Model(weight[: 1 << BITS], weight[1 << BITS :], float(offset * at[0] + at[1] + shift))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _measure(texts: list[bytes], model: Model) -> list[np.ndarray]:
    """Counts of each text and its probability of being good."""
    found = words.split(texts)
    n_texts, data = len(texts), found.data
    keys = words.hashes(data, found.start, found.end)
    n_words = np.bincount(found.doc, minlength=n_texts)
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    chars = _sums(((data & 0xC0) != 0x80) & ~words.SPACES[data], found.offsets)
    symbols = _sums(symbol[data], found.offsets)

    repeated = np.zeros(len(keys), dtype=bool)
    triples = words.rolling(keys, 3)
    own = np.flatnonzero(found.doc[: len(triples)] == found.doc[2:]) if len(triples) else np.empty(0, dtype=np.int64)
    tagged = words.mixed(triples[own] + found.doc[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(tagged, kind="stable")
    twin = tagged[order][1:] == tagged[order][:-1]
    for at in (own[order[1:][twin]], own[order[:-1][twin]]):
        for i in range(3):
            repeated[at + i] = True
    repeats = np.bincount(found.doc[repeated], minlength=n_texts)

    copies = np.zeros(n_texts, dtype=np.int64)
    for i, text in enumerate(texts):
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        copies[i] = len(lines) - len(set(lines))

    word, gram, last = _buckets(found, keys)
    weight = np.bincount(found.doc, weights=model.word[word], minlength=n_texts) / np.maximum(n_words, 1)
    total = np.concatenate([[0.0], np.cumsum(model.gram[gram], dtype=np.float64)])
    first = np.minimum(found.offsets[:-1], len(gram))
    last = np.minimum(last, len(gram))
    weight += (total[last] - total[first]) / np.maximum(last - first, 1) + model.offset
    return [n_words, chars, symbols, copies, repeats, 1 / (1 + np.exp(-np.clip(weight, -30, 30)))]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality"]


def text_measures(model: Model) -> object:
    """A function of a text column that gives a struct of ``MEASURES``."""

    @F.arrow_udf(", ".join(f"{m} {'double' if m == 'quality' else 'long'}" for m in MEASURES))
    def measure(column: pa.Array) -> pa.Array:
        texts = words.as_bytes(column)
        parts = [_measure(texts[low:high], model) for low, high in words.chunks(texts)] or [[np.empty(0)] * len(MEASURES)]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        arrays = [pa.array(np.concatenate(x), k) for x, k in zip(zip(*parts, strict=True), kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, MEASURES)

    return measure.asNondeterministic()  # evaluated once, also below a filter


def judge_quality(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of each text, ``base_failed`` and ``kept``, replacing columns of those names.

    A text fails the counting rules with fewer than ``MIN_WORDS`` words, or with over half
    of them in three-word windows that it holds twice.  Of the others, those the model gives
    a probability of ``KEPT_FROM`` or more are kept.  A null or empty text has no words.
    """
    measured = docs.withColumn("__measures", text_measures(model)(F.col(text_col)))
    measured = measured.withColumns({m: F.col(f"__measures.{m}") for m in MEASURES}).drop("__measures")
    failed: Column = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= KEPT_FROM)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).select("doc_id", *MEASURES, "base_failed", "kept")
