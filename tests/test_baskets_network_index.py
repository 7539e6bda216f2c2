"""Product rules, friend scores and the search index against plain Python."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablekit.operators.graph import influence
from tablekit.operators.itemsets import frequent_sets
from tablekit.operators.search import inverted_index, search_index
from tablekit.plans import baskets, friends, prose
from tests import brute, oracle


def all_frequent(sets, least):
    """Frequent subsets by counting every candidate of each size in every set."""
    counts = {(i,): n for i, n in Counter(i for s in sets for i in s).items() if n >= least}
    level = counts
    while level:
        longer = {tuple(sorted({*a, *b})) for a, b in combinations(level, 2)}
        longer = [c for c in longer if len(c) == len(next(iter(level))) + 1]
        level = {c: n for c in longer if (n := sum(s.issuperset(c) for s in sets)) >= least}
        counts |= level
    return counts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_rules(spark, scale):
    folder = oracle.data_dir(scale)
    sets = [{i["product"] for i in r["items"] or [] if i and i["product"] is not None} for r in brute.table(folder, "baskets")]
    counts = all_frequent(sets, math.ceil(len(sets) / 100))
    want = {}
    for items, n in counts.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != c)
            want[rest, c] = (n, n / counts[rest], n / counts[rest] / (counts[c,] / len(sets)))
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, r.confidence, r.lift) for r in baskets.basket_product_rules(spark, folder).collect()}
    assert want and set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_frequent_sets_of_five(spark):
    rows = [(i, list("abcde") + [f"x{i}", None, "a"]) for i in range(4)] + [(10, ["a", "c"]), (11, []), (12, None)]
    table = spark.createDataFrame(rows, "id long, items array<string>")
    got = {tuple(r.items): r.baskets for r in frequent_sets(table, 4, "id", "items").select("items", "baskets").toPandas().itertuples()}
    want = {c: 4 for k in range(1, 6) for c in combinations("abcde", k)} | dict.fromkeys([("a",), ("c",), ("a", "c")], 5)
    assert got == want
    assert frequent_sets(table, 6, "id", "items").count() == 0


def exact_influence(names, edges):
    names = sorted(names)
    at = {n: i for i, n in enumerate(names)}
    named = Counter(a for a, _ in edges)
    flow = np.zeros((len(names), len(names)))
    for a, b in edges:
        flow[at[b], at[a]] = 1 / named[a]
    flow[:, [at[n] for n in names if not named[n]]] = 1 / len(names)
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, score, strict=True))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_influence_is_the_fixed_point(spark, scale):
    folder = oracle.data_dir(scale)
    edges = {(a, b) for a, b in brute.friend_edges(folder) if a != b}
    names = {r["name"] for r in brute.table(folder, "friendships")} | {b for _, b in edges}
    got = {r.name: r.score for r in friends.friend_influence(spark, folder).collect()}
    assert got == pytest.approx(exact_influence(names, edges), rel=1e-6, abs=0)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_in_a_slow_circle(spark):
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("c", "c")]
    table = spark.createDataFrame(edges, "name string, friend string")
    lone = spark.createDataFrame([("z",)], "name string")
    got = {r.name: r.score for r in influence(lone, table).collect()}
    assert got == pytest.approx(exact_influence("abcz", edges[:3]), rel=1e-6, abs=0)
    assert influence(lone.limit(0), table.limit(0)).count() == 0


def test_influence_takes_few_rounds(spark, monkeypatch):
    # All name one vertex, which names nobody: nothing is left to pass on after two rounds.
    names = [f"n{i}" for i in range(300)]
    edges = [(n, "hub") for n in names]
    table = spark.createDataFrame(edges, "name string, friend string")
    saved, save = [], type(table).checkpoint
    monkeypatch.setattr(type(table), "checkpoint", lambda self, *a: saved.append(1) or save(self, *a))
    got = {r.name: r.score for r in influence(table.select("name"), table).collect()}
    assert got == pytest.approx(exact_influence([*names, "hub"], edges), rel=1e-6, abs=0)
    assert len(saved) <= 3


def words(text):
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).lower().split()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_search_index(spark, scale):
    folder = oracle.data_dir(scale)
    found, files = defaultdict(list), set()
    for r in brute.table(folder, "prose_lines"):
        files.add(r["path"])
        for w in words(r["value"]):
            found[w, r["path"]].append(r["line_no"])
    spread = Counter(w for w, _ in found)
    got = {(r.word, r.path): r for r in prose.prose_search_index(spark, folder).collect()}
    assert set(got) == set(found)
    for (w, p), lines in found.items():
        r = got[w, p]
        assert (r.occurrences, r.lines) == (len(lines), sorted(set(lines)))
        assert r.weight == pytest.approx(len(lines) * math.log(len(files) / spread[w]), abs=1e-12)


def test_searching(spark):
    lines = [("a", 1, "Red fox, RED hen"), ("a", 2, "hen"), ("b", 1, "red"), ("b", 3, "Áé2 fox"), ("c", 1, "--")]
    index = inverted_index(spark.createDataFrame(lines, "path string, line_no int, value string"))
    got = [(r.path, r.found, r.lines) for r in search_index(index, "red HEN!").collect()]
    assert got == [("a", 2, [1, 2]), ("b", 1, [1])]
    assert not re.search(r"\W", "".join(r.word for r in index.collect()))
