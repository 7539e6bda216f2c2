"""Friend components against union-find; token sketches against exact counts."""

import random
from collections import Counter

import pytest

from tablekit.operators.graph import connected_components
from tablekit.plans import friends, prose
from tests import brute, oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = oracle.data_dir(scale)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in brute.table(folder, "friendships"):
        find(r["name"])
    for a, b in brute.friend_edges(folder):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    smallest = {}
    for v in parent:
        root = find(v)
        smallest[root] = min(smallest.get(root, v), v)
    want = {v: smallest[find(v)] for v in parent}
    got = {r.name: r.component for r in friends.friend_components(spark, folder).collect()}
    assert got == want


def test_long_shuffled_chain_is_one_component(spark):
    order = list(range(1500))
    random.Random(5).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    lone = spark.createDataFrame([(7000,), (3,)], "name long")
    got = {r.name: r.component for r in connected_components(lone, chain, src="a", dst="b").collect()}
    assert got == dict.fromkeys(order, 0) | {7000: 7000}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_words_bounds(spark, scale):
    folder = oracle.data_dir(scale)
    counts = Counter(brute.prose_tokens(folder))
    n = sum(counts.values())
    got = {r.word: r["count"] for r in prose.prose_frequent_words(spark, folder).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, c in got.items():
        assert counts[w] - 0.0005 * n <= c <= counts[w]


def test_frequent_words_summary_is_bounded(spark):
    from tablekit.operators.text import frequent_tokens

    # Made-up tokens: a few heavy ones among many distinct rare ones.
    rows = [("heavy",)] * 500 + [("mid",)] * 60 + [(f"rare{i}",) for i in range(4000)]
    df = spark.createDataFrame(rows, "word string").repartition(3)
    got = {r.word: r["count"] for r in frequent_tokens(df, 0.01, 0.005).collect()}
    assert set(got) == {"heavy", "mid"}
    assert 500 - 0.005 * len(rows) <= got["heavy"] <= 500


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, scale):
    folder = oracle.data_dir(scale)
    per_path = {}
    for r in brute.table(folder, "prose_lines"):
        per_path.setdefault(r["path"], set()).update(t for t in r["value"].split(" ") if t)
    exact = {p: len(s) for p, s in per_path.items()}
    exact[None] = len(set().union(*per_path.values()))
    got = {r.path: r.distinct_words for r in prose.prose_distinct_words_estimate(spark, folder).collect()}
    assert set(got) == set(exact)
    for p, e in exact.items():
        assert abs(got[p] - e) <= 0.05 * e, p


def test_top_words(spark):
    folder = oracle.data_dir("sf0.01")
    counts = Counter(brute.prose_tokens(folder))
    got = [(r.word, r["count"]) for r in prose.corpus_top_words(spark, folder).collect()]
    assert len(got) == 20
    cut = min(c for _, c in got)
    assert all(counts[w] == c for w, c in got)
    assert all(c <= cut for w, c in counts.items() if w not in dict(got))
    assert sorted(c for _, c in got) == sorted(counts.values())[-20:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bigram_counts_match_python(spark, scale):
    folder = oracle.data_dir(scale)
    want = Counter()
    for r in brute.table(folder, "prose_lines"):
        t = r["value"].split(" ")
        want.update(zip(t, t[1:]))
    got = {(r.first, r.second): r["count"] for r in prose.prose_bigram_count(spark, folder).collect()}
    assert got == dict(want)


def test_pair_count_odd_lines(spark):
    from tablekit.operators.text import pair_count

    lines = spark.createDataFrame([("",), ("solo",), ("a  b",), ("a b a b",)], "value string")
    got = {(r.first, r.second): r["count"] for r in pair_count(lines).collect()}
    assert got == {("a", ""): 1, ("", "b"): 1, ("a", "b"): 2, ("b", "a"): 1}
