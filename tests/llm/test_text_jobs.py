"""Scoring, judging and tokenizing of small tables against plain Python and the libraries."""

import math
import pickle
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import language, packing, piece_codec, quality
from tablekit.llm.words import hashes, split


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tree_scores(texts, train, worth):
    """Log10 probabilities of texts by a suffix tree written down plainly, and its longest context."""
    tokens = {i: (*t.split(), None) for i, t in texts}
    total = sum(len(tokens[i]) for i in train)
    seen = Counter(t[a:b] for t in (tokens[i] for i in train) for b in range(1, len(t) + 1) for a in range(b))
    once = sum(len(s) == 1 and n == 1 for s, n in seen.items())
    unseen = (once + 1) / (total + 2)
    least = worth * math.log2(total)
    after = {}
    for s in seen:
        after.setdefault(s[:-1], []).append(s[-1])
    kept = {}

    def chance(context, word):
        if not context:
            n = seen[(word,)]
            return n / total * (1 - unseen) if n else unseen
        shorter = chance(context[1:], word)
        if context not in kept:
            return shorter
        own = max(0, seen[(*context, word)] - 0.75) / seen[context]
        return own + kept[context] * shorter

    for length in range(1, max(map(len, tokens.values()))):
        before = len(kept)
        for c in [c for c in seen if len(c) == length and c in after]:
            left = 1 - sum(seen[(*c, w)] - 0.75 for w in after[c]) / seen[c]
            old = {w: chance(c[1:], w) for w in after[c]}
            new = {w: (seen[(*c, w)] - 0.75) / seen[c] + left * old[w] for w in old}
            saved = sum(new[w] * math.log2(new[w] / old[w]) for w in old) + left * (1 - sum(old.values())) * math.log2(left)
            if seen[c] * saved >= least:
                kept[c] = left
        if len(kept) == before:
            break
    choices = [s[0] for s in seen if len(s) == 1] + ["unseen"]
    assert all(sum(chance(c, w) for w in choices) == pytest.approx(1) for c in kept)
    depth = max(map(len, kept), default=0)
    scores = {i: sum(math.log10(chance(t[max(0, j - depth) : j], t[j])) for j in range(len(t))) for i, t in tokens.items()}
    return scores, depth


def test_counting_rules(spark, odd_docs, odd_texts):
    model = quality.fit_quality(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {r.doc_id: r for r in quality.judge_quality(odd_docs, model).collect()}
    assert set(got) == {i for i, _ in odd_texts}
    for i, text in odd_texts:
        own, text = words(text), text or ""
        lines = [x for x in text.split("\n") if words(x)]
        seen = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {j + k for j in range(len(own) - 2) if seen[tuple(own[j : j + 3])] > 1 for k in range(3)}
        want = (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == r.kept ^ True == (len(own) < 50 or 2 * len(repeated) > len(own))


def test_quality_model_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))
    others = labels.where("doc_id % 3 = 0").select("doc_id", F.col("quality").alias("label"))
    judged = quality.judge_quality(docs.join(others, "doc_id"), model).where("not base_failed")
    found = judged.groupBy("label").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = {r[0]: r[1] for r in found}
    assert shares[1] > 0.97
    assert shares.get(0, 0) < 0.3


def test_languages_of_held_out_texts(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_languages(docs.where(~language.held_out()), per_language=60)
    found = language.identify_language(docs.where(language.held_out()), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify_language(odd_docs, model).collect()}
    blank = [i for i, r in odd.items() if not any(map(str.isalpha, r.text or ""))]
    assert len(blank) == 4
    assert all((odd[i].lang_pred, odd[i].score) == ("und", 0) for i in blank)
    assert all(r.lang_pred in model.languages and 0 < r.score <= 1 for i, r in odd.items() if i not in blank)
    none = language.fit_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify_language(odd_docs, none).where("lang_pred <> 'und'").isEmpty()


def test_small_languages_keep_their_words(spark):
    large = [(i, "en", "the house and the garden " * 20) for i in range(20)]
    small = [(i, "de", "das haus und der garten") for i in range(20, 23)]
    docs = spark.createDataFrame(large + small, "doc_id long, lang string, text string")
    model = language.fit_languages(docs, entries=30)
    found = language.identify_language(docs, model).where("lang_pred = lang")
    assert found.count() == docs.count()


def test_words_seen_once_are_left_out(spark):
    docs = spark.createDataFrame([(1, "en", "moss moss fern"), (2, "de", "fern fern moss")], "doc_id long, lang string, text string")
    model = language.fit_languages(docs)
    assert len(model.keys[0]) == 2
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs.withColumn("text", F.element_at(F.split("text", " "), 1)), model).collect()}
    assert found == {1: "en", 2: "de"}


def test_pieces_equal_the_library(spark, odd_docs, odd_texts):
    import sentencepiece

    path = packing.vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.id: r for r in piece_codec.round_trip(odd_docs, path).collect()}
    for i, text in [*odd_texts]:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, dtype="<u4").tolist() == ids
        assert (got[i].n_tokens, got[i].decoded) == (len(ids), library.decode(ids))


def test_pieces_of_random_text():
    import random

    import sentencepiece

    with open(packing.vocabulary_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), piece_codec.PieceCodec(model)
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(" ▁\t\nabcdehinorst.,'-ñé日本🎈\x00012A", k=rng.randint(0, 50)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert np.frombuffer(packed, dtype="<u4").tolist() == ids, ascii(text)
        assert codec.decode(packed) == library.decode(ids)


def test_packed_sequences_hold_every_id_once(spark, odd_docs, odd_texts):
    from tokenizers import Tokenizer

    path = packing.vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_table(odd_docs, path), length=64).collect()
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in odd_texts}
    got = {i: [] for i in ids}
    for r in sorted(pieces, key=lambda r: (r.id, r.start)):
        assert (r.start, r.doc_tokens) == (len(got[r.id]), len(ids[r.id]))
        assert len(r.ids) == 4 * r.length
        got[r.id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    assert got == ids
    at = 0
    for r in sorted(pieces, key=lambda r: (r.sequence, r.offset)):
        assert (r.sequence, r.offset) == divmod(at, 64)
        assert r.offset + r.length <= 64
        at += r.length
    assert packing.pack(packing.token_table(odd_docs.limit(0), path)).count() == 0


def test_vocabulary_folder(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/vocabularies")
    assert packing.vocabulary_file("x") == "/vocabularies/x"
    assert packing.vocabulary_file("x", "/a") == "/a/x"


def test_long_runs_of_blanks_are_packed(spark):
    from tokenizers import Tokenizer

    texts = ["a" + " " * 1_500_000 + "b", "\n" * 1_200_000, "plain words", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = packing.vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    tokens = packing.token_table(docs, path)
    for row in tokens.collect():
        want = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype=f"<u{len(row.ids) // row.size}").tolist() == [*want, 0]
    assert packing.pack(tokens).agg(F.sum("length")).first()[0] == tokens.agg(F.sum("size")).first()[0]
