"""SimHash groups and repeated passages against brute force."""

import re

import numpy as np
import xxhash

from tablekit.llm.simhash import near_duplicates
from tablekit.llm.substring_dedup import remove_repeats
from tablekit.llm.windows import neighbour_windows
from tablekit.llm.words import hashes, rolling, split


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    found = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def test_fingerprints_and_groups(spark, odd_docs, odd_texts):
    prints = {i: fingerprint(t) for i, t in odd_texts}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    got = {r.id: (r.fingerprint, r.component) for r in near_duplicates(odd_docs).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert len(set(group.values())) < len(group)


def removed(texts, length):
    first = {}
    for i, t in sorted(texts, key=lambda x: x[0]):
        own = words(t)
        for j in range(len(own) - length + 1):
            first.setdefault(tuple(own[j : j + length]), i)
    out = {}
    for i, t in texts:
        own = words(t)
        gone = set()
        for j in range(len(own) - length + 1):
            if first[tuple(own[j : j + length])] < i:
                gone.update(range(j, j + length))
        out[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return out


def test_repeats_match_every_window(odd_docs, odd_texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(odd_docs).collect()}
    assert got == removed(odd_texts, 13)


def test_repeats_are_the_same_for_any_group_size(odd_docs, odd_texts):
    expected = removed(odd_texts, 13)
    for group_bytes in (1, 2_000):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(odd_docs, group_bytes=group_bytes).collect()}
        assert got == expected


def test_repeats_with_overlapping_contexts(spark):
    rng = np.random.default_rng(3)
    base = [f"t{x}" for x in rng.integers(0, 50, 200)]
    texts = []
    for i in range(60):
        a, b = sorted(rng.integers(0, 200, 2))
        own = base[a:b]
        if len(own) > 20:
            own[int(rng.integers(0, len(own)))] = "edit"
        texts.append((i, " ".join(own + base[:a])))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    assert got == removed(texts, 13)


def test_passages_with_similar_hashes_stay(spark):
    common = "one two three four five six seven eight nine ten eleven twelve"
    last = [f"w{i}" for i in range(300_000)]
    found = split([f"{common} {w}".encode() for w in last])
    hashed = rolling(hashes(found.data, found.start, found.end), 13)[::13].astype(np.uint32)
    order = np.argsort(hashed, kind="stable")
    same = np.flatnonzero(np.diff(hashed[order]) == 0)
    assert len(same)
    texts = [(2 * i + j, f"{common} {last[order[k + j]]}") for i, k in enumerate(same) for j in (0, 1)]
    assert len({t for _, t in texts}) == len(texts)
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    assert remove_repeats(docs).where("n_removed > 0").count() == 0


def test_repeats_beside_columns_of_any_name(spark):
    text = " ".join(map(str, range(20)))
    rows = [(i, text, i, [i], "x", i) for i in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc long, anchors array<long>, id string, n_removed long")
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [(got[i].doc, got[i].anchors, got[i].id, got[i].n_removed) for i in (1, 2)] == [(1, [1], "x", 0), (2, [2], "x", 20)]


def test_rows_that_share_an_id_or_have_none(spark):
    text = " ".join(map(str, range(20)))
    rows = [(5, text), (5, text), (5, text + " more"), (None, text), (6, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 20, 0), (5, 20, 0), (5, 20, 0), (5, 21, 0), (6, 20, 20)]
    grouped = near_duplicates(docs)
    assert grouped.count() == 5
    assert {r.component for r in grouped.collect()} <= {5}
    empty = docs.limit(0)
    assert remove_repeats(empty).count() == near_duplicates(empty).count() == 0


def test_windows_join_each_pair_of_a_run_once(spark):
    rows = spark.createDataFrame([(i, 0 if i < 50 else i // 3) for i in range(90)], "id long, run long")
    seen = {}
    for r in neighbour_windows(rows, ["run"], ["id"], 8).collect():
        seen.setdefault((r.left, r.right), []).append(r)
    assert max(map(len, seen.values())) <= 16
    pairs = [
        (a.id, b.id)
        for (left, right), group in seen.items()
        for a in group
        for b in group
        if a.run == b.run and a.id < b.id and {a.block, b.block} == {left, right}
    ]
    assert len(pairs) == len(set(pairs)) == 50 * 49 // 2 + sum(
        n * (n - 1) // 2 for n in np.bincount(np.arange(50, 90) // 3)
    )
