"""Hash trees, filter overlaps and repeated strings of small tables against plain Python."""

import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tablekit.llm import filter_audit, manifest, suffix_repeats


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "b": 601}, {f"g{i:02}": 1 + i % 3 for i in range(70)}])
def test_every_row_leads_to_the_root(spark, sizes):
    rows = [(i, g, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "row long, block string, digest string").repartition(7)
    stored = manifest.build_manifest(table, "block", "row")
    subroots = {g: tree_root([d for i, own, d in rows if own == g]) for g in sizes}
    root = tree_root([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, g or ""))])
    got = manifest.prove(spark, stored).withColumn("found", manifest.folded(F.col("digest"))).collect()
    assert Counter((r.row.row, r.row.block, r.digest) for r in got) == Counter(rows)
    assert {(r.row.block, r.subroot) for r in got} == set(subroots.items())
    assert {r.root for r in got} == {r.found for r in got} == {root}
    some = manifest.prove(spark, stored, F.col("row.row") == 0)
    assert {(r.row.block, *r.before, *r.after) for r in some.collect()} == {
        (r.row.block, *r.before, *r.after) for r in got if r.row.row == 0
    }
    other = manifest.prove(spark, stored).select(manifest.folded(F.sha2("digest", 256)).alias("root"))
    assert other.where(F.col("root") == root).count() == 0


def test_row_digests_and_odd_rows(spark, odd_docs):
    table = spark.createDataFrame([(1, None, "é:1"), (1, "", "x")], "n int, a string, b string")
    got = [r[0] for r in table.select(manifest.row_digest([F.col("n"), F.col("a"), F.col("b")])).collect()]
    assert got == [digest("1:1", "-", "4:é:1"), digest("1:1", "0:", "1:x")]
    rows = odd_docs.withColumn("digest", manifest.row_digest([F.col("doc_id"), F.col("text")]))
    twice = rows.unionAll(rows).withColumn("doc_id", F.when(F.col("doc_id") > 5, F.col("doc_id")))
    proofs = manifest.prove(spark, manifest.build_manifest(twice, "lang", "doc_id"))
    assert proofs.where(manifest.folded(F.col("digest")) == F.col("root")).count() == twice.count()
    assert manifest.prove(spark, manifest.build_manifest(twice.limit(0), "lang", "doc_id")).count() == 0


def failing(texts):
    """Failed filters per row of (id, text)."""
    first = {}
    for i, text in texts:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            *("A" * (len(words) < 100)),
            *("B" * (100 * len(set(words)) < 80 * len(words))),
            *("C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text))),
            *("D" * bool(re.search(r"[#$%&*|]", text))),
            *("E" * (i is not None and first[text] < i)),
        }


def test_filters_in_every_order(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARE", 3)
    texts = [*odd_texts, *[(200 + i, "A COPY | MADE often") for i in range(12)], (None, ""), (None, "x"), (3, odd_texts[3][1])]
    rows = [(i, t, "ab"[(i or 0) % 2]) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    filters = filter_audit.text_failures(F.coalesce("text", F.lit("")))
    failed = filter_audit.failure_combinations(docs, filters, "E", "lang", "doc_id", "text")
    labelled = failed.withColumns({"good": F.lit(0), "toxic": F.col("documents") * (F.col("id") % 3 == 0).cast("int")})
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_orders(labelled.na.fill(0), "ABCDE").collect()}
    fails = list(failing(texts))
    assert len(got) == 2 * 120 * 5
    for part in "ab":
        own = [(f, i is not None and i % 3 == 0) for f, (i, _, lang) in zip(fails, rows, strict=True) if lang == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                row = got[part, "".join(order), step]
                removed = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[name] += len(removed)
                assert (row.kept, row.removed, row.good_lost) == (len(left), len(removed), 0)
                assert row.toxic_lost == sum(t for _, t in removed)
                assert row.redundant == sum(name in f for f, _ in own) - len(removed)
                assert row.unique_fails == sum(f == {name} for f, _ in own)
        assert all(got[part, "ABCDE", s].shapley == shapley[n] for s, n in enumerate("ABCDE", 1))


def test_no_documents_no_orders(spark, odd_docs):
    failed = filter_audit.failure_combinations(odd_docs.limit(0), {"A": F.lit(True)}, "E", "lang", "doc_id", "text")
    assert failed.count() == 0


def without_repeats(texts, length, keep_first):
    """Per (id, text): kept bytes and number of removed runs."""
    places = {}
    for i, text in sorted({(i, (t or "").encode()) for i, t in texts}):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    twice = Counter((i, (t or "").encode()) for i, t in texts)
    for i, text in texts:
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            found = places[text[at : at + length]]
            if found[0] != (i, at) if keep_first else len(found) > 1 or twice[i, text] > 1:
                gone[at : at + length] = b"\1" * length
        yield i, bytes(b for b, g in zip(text, gone, strict=True) if not g), len(re.findall(b"\1+", gone))


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [0, 10_000])
def test_strings_that_repeat(spark, odd_texts, keep_first, crowd, monkeypatch):
    monkeypatch.setattr(suffix_repeats, "CROWD", crowd)
    monkeypatch.setattr(suffix_repeats, "PART_BYTES", 5000)
    monkeypatch.setattr(suffix_repeats, "SORT_BYTES", 50_000)
    tails = [(300 + i, f"{i} the same line stands in many of these texts, then {i * 7919} follows") for i in range(25)]
    texts = [*odd_texts, *tails, (300, tails[0][1]), (7, "another text of the same id")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    found = suffix_repeats.remove_repeated_strings(docs, 30, keep_first).collect()
    got = Counter((r.doc_id, bytes(r.kept), r.n_spans) for r in found)
    assert got == Counter(without_repeats(texts, 30, keep_first))
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_texts_too_short_to_repeat(spark):
    docs = spark.createDataFrame([(1, "short"), (None, None), (2, "short")], "doc_id long, text string")
    found = suffix_repeats.remove_repeated_strings(docs, 30, False)
    assert {(r.doc_id, bytes(r.kept), r.n_removed) for r in found.collect()} == {(1, b"short", 0), (2, b"short", 0), (None, b"", 0)}
    assert suffix_repeats.remove_repeated_strings(docs.limit(0), 30).count() == 0
