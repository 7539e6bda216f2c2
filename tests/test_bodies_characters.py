"""Solids clusters meet the k-means laws; character records equal a CSV reader's."""

from collections import Counter

import numpy as np
import pytest

from tablekit.plans import bodies, characters
from tests import brute, oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_are_a_lloyd_fixed_point(spark, scale):
    folder = oracle.data_dir(scale)
    pts = {r["id"]: (r["width"], r["height"], r["depth"]) for r in brute.table(folder, "bodies")
           if None not in (r["width"], r["height"], r["depth"])}
    rows = bodies.body_clusters(spark, folder).collect()
    assert sorted(r.id for r in rows) == sorted(pts)
    members = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(r.id)
    assert sorted(members) == list(range(5))
    centres = {c: np.mean([pts[i] for i in ids], axis=0) for c, ids in members.items()}
    for r in rows:
        p = np.array(pts[r.id])
        own = np.linalg.norm(p - centres[r.cluster])
        assert abs(own - r.distance) <= 1e-6 * max(1.0, own)
        best = min(np.linalg.norm(p - c) for c in centres.values())
        assert own <= best * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_character_records_match_csv_reader(spark, scale):
    folder = oracle.data_dir(scale)
    want = brute.characters(folder)
    got = characters._characters(spark, folder).collect()
    assert Counter(tuple(r) for r in got) == Counter(want)
    heavy = Counter(tuple(r) for r in characters.character_heavy(spark, folder).collect())
    assert heavy == Counter(w for w in want if w[2] is not None and w[2] > 79)
    nojedi = Counter(tuple(r) for r in characters.character_no_jedi(spark, folder).collect())
    assert nojedi == Counter(w for w in want if w[5] == "no_jedi")


def test_species_summary(spark):
    folder = oracle.data_dir("sf0.01")
    want = {}
    for name, h, w, *_, jedi, species in brute.characters(folder):
        s = want.setdefault(species, [0, 0, [], []])
        s[0] += 1
        s[1] += jedi == "jedi"
        if h is not None:
            s[2].append(h)
        if w is not None:
            s[3].append(w)
    for r in characters.character_species_summary(spark, folder).collect():
        n, j, hs, ws = want[r.species]
        assert (r.characters, r.jedi) == (n, j)
        assert r.mean_height == pytest.approx(np.mean(hs)) and r.mean_weight == pytest.approx(np.mean(ws))


def test_jedi_classifier_learns_what_tells_jedi_apart(spark, tmp_path):
    # Made-up characters: the tall ones are jedi, but for a few.
    lines = [("c", 1, "header")] + [
        ("c", i + 2, f'n{i};{120 + i % 80};{50 + i % 30};"blue";"red";"{"jedi" if (i % 80 > 45) ^ (i % 29 == 0) else "no_jedi"}";"human"')
        for i in range(1200)
    ]
    spark.createDataFrame(lines, "path string, line_no int, value string").write.parquet(f"{tmp_path}/character_lines.parquet")
    rows = characters.character_jedi_classifier(spark, str(tmp_path)).collect()
    held = [r for r in rows if r.held_out]
    assert len(held) > 100 and all(0.0 <= r.probability <= 1.0 for r in rows)
    accuracy = np.mean([r.label == r.prediction for r in held])
    majority = max(np.mean([r.label for r in held]), 1 - np.mean([r.label for r in held]))
    assert accuracy > majority + 0.2


def test_both_character_readers_agree_on_quotes(spark, tmp_path):
    header = 'name;"height";"weight";"eyecolor";"haircolor";"jedi";"species"'
    body = ['"Ann ""Ace"" Lee";170;60;"blue";"red";"jedi";"human"', '"a;b";;;"";"";"no_jedi";"x"']
    (tmp_path / "c.csv").write_text("\n".join([header, *body]))
    lines = spark.createDataFrame([("c", i + 1, v) for i, v in enumerate([header, *body])], "path string, line_no int, value string")
    rows = {tuple(r) for r in characters.character_records(lines).collect()}
    assert rows == {tuple(r) for r in characters.load_character_files(spark, str(tmp_path)).collect()}
    assert 'Ann "Ace" Lee' in {r[0] for r in rows}


def test_friend_lists_are_attached_by_name(spark):
    folder = oracle.data_dir("odd")
    friends = {r["name"]: r["friends"] for r in brute.table(folder, "friendships")}
    got = Counter(tuple(r) for r in characters.character_friend_lists(spark, folder).collect())
    want = Counter((c[0], c[6], c[5], friends[c[0]]) for c in brute.characters(folder) if c[0] in friends)
    assert got == want
    assert want


def test_sizes_are_summed_as_stored(spark, tmp_path):
    rows = [(1, 1.25, 0.01, None, "wood", "red"), (2, 1.25, 0.02, 3.333, "wood", "red")]
    spark.createDataFrame(rows, "id long, width double, height double, depth double, material string, color string").write.parquet(f"{tmp_path}/bodies.parquet")
    found = bodies.body_color_summary(spark, str(tmp_path)).first()
    assert tuple(found)[1:] == (2, pytest.approx(2.5), pytest.approx(0.03), pytest.approx(3.333))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weight_estimates(spark, scale):
    folder = oracle.data_dir(scale)
    rows = [(c[0], c[6], c[1], c[2]) for c in brute.characters(folder)]
    want = Counter()
    for name, species, height, weight in rows:
        known = [(abs(h - height), w) for _, s, h, w in rows if s == species and h is not None and w is not None] if weight is None and height is not None else []
        near = [w for d, w in known if d == min(known)[0]]
        value = weight if weight is not None else sum(near) / len(near) if near else None
        want[name, species, height, value and round(value, 6), bool(near)] += 1
    got = characters.character_weight_estimates(spark, folder).collect()
    assert Counter((r.name, r.species, r.height, r.weight and round(r.weight, 6), r.estimated) for r in got) == want
