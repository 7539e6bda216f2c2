"""The stages from raw documents to sequences, on small and odd tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Documents with columns named like the stages' measures."""
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    names = ("quality", "n_words", "score", "n_removed", "id", "component", "kept", "lang_pred")
    return table.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=lambda x: x if isinstance(x, str) else "")
def test_stages_keep_columns(spark, sf001, docs, name, stage):
    got = stage(spark, docs, sf001)
    assert got.columns == docs.columns
    known = {r.doc_id: r for r in docs.collect()}
    rows = got.collect()
    assert 0 < len(rows) <= len(known)
    for r in rows:
        same = set(docs.columns) - {"text", "lang", "n_chars"}
        assert all(r[c] == known[r.doc_id][c] for c in same)
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_one_row_of_each_group_stays(spark, sf001):
    # Made-up texts: a and b differ in all words.
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(3, a, "p"), (3, a, "p"), (3, a, "q"), (None, a, "p"), (7, a, "p"), (None, b, "p"), (None, b, "p"), (None, b, None), (9, c, None), (2, None, "x"), (4, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.one_of_each(spark, table, sf001).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(3, a), (None, b), (9, c), (2, None)])


def test_whole_pipeline(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    per_document = pieces.groupBy("doc_id").agg(F.sum("length").alias("length"), F.first("doc_tokens").alias("tokens"))
    assert per_document.count() > 100
    assert per_document.where("length != tokens").count() == 0
