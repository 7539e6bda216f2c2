"""The merged register, file archives, held-out scores and JSON lines against plain Python."""

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest

from tablekit.operators.learning import score_quality
from tablekit.operators.lines import json_objects
from tablekit.plans import bank, people, purchases
from tablekit.session import fresh_path
from tablekit.sources import read_versioned, write_snapshot
from tests import brute, oracle


def test_json_keys_that_repeat_or_differ_in_case(spark):
    # Made-up lines: all are valid but the last four.
    good = ['{"name":"a","age":1}', '{"Name":"b","name":"c"}', '{"name":"x","name":"y","age":3}', '{"NAME":5}', " {} "]
    bad = ['{"age":NaN}', '{"age":4.5} junk', '{"age":7.5}}', '{"age":"text"},{"age":2}']
    lines = spark.createDataFrame([(i, v) for i, v in enumerate([*good, "", *bad])], "line_no int, value string")
    rows, rejects = json_objects(lines, carry=("line_no",))
    assert {f.name: f.dataType.simpleString() for f in rows.schema} == {
        "line_no": "int", "NAME_3": "bigint", "Name_2": "string", "age": "bigint", "name": "string"
    }
    at = [rows.columns.index(c) for c in ("line_no", "name", "age", "Name_2", "NAME_3")]
    got = {tuple(r[i] for i in at) for r in rows.collect()}
    assert got == {(0, "a", 1, None, None), (1, "c", None, "b", None), (2, "y", 3, None, None), (3, None, None, None, 5), (4, None, None, None, None)}
    assert sorted(r.value for r in rejects.collect()) == sorted(bad)
    declared, misfits = json_objects(lines, "name string, age int")
    assert declared.count() == len(good) and misfits.count() == len(bad)
    assert json_objects(lines, "name int")[1].count() > len(bad)


def strict_people(folder):
    for r in brute.table(folder, "person_lines"):
        p = brute.jvm_split(r["value"].removesuffix("\r"), ",")
        if len(p) == 3 and (age := brute.int32_any_digits(p[1])) is not None:
            yield p[0], age, p[2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_register(spark, scale):
    folder = oracle.data_dir(scale)
    objects, broken = [], 0
    for r in brute.table(folder, "person_json"):
        try:
            objects.append(json.loads(r["value"]))
        except ValueError:
            broken += bool(r["value"].strip())
    sources = [
        [(r["name"], r["age"], r["job"]) for r in brute.table(folder, "persons")],
        list(strict_people(folder)),
        [(o.get("name"), o.get("age"), o.get("job")) for o in objects],
    ]

    def clean(text):
        return (text or "").strip(" ") or None

    counts = [Counter((clean(n), a, (clean(j) or "").lower() or None) for n, a, j in s) for s in sources]
    codes = {r["job"]: r["code"] for r in brute.table(folder, "job_codes")}
    want = {k: (codes.get(k[2]), *(c[k] for c in counts)) for k in set().union(*counts)}
    register, rejects = people.merged_register(spark, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in register.collect()}
    assert got == want
    aside = Counter(r.source for r in rejects.where("path is not null and line_no is not null").collect())
    assert aside["json"] == broken
    assert aside["lines"] == len(brute.table(folder, "person_lines")) - len(sources[1])


def test_archive_keeps_odd_text_and_a_rerun_leaves_one_copy(spark):
    # Made-up purchases: text that formats tend to change, a missing price, and an unreadable time.
    odd = [" padded ", "", 'quo"ted', "comma, and\nline", "back\\slash", "\\N", "null", "Ünï 😀", "'", "\ttab", "#x", '""']
    seen = dt.datetime(2024, 3, 1, 10, 0, 0, 123457)
    rows = [(i, "2024-03-01 09:00:00", text, f"p{text}", -i, 5, seen) for i, text in enumerate(odd)]
    bad = [(90, "2024-02-30 09:00:00", "s", "p", 1, 1, seen), (91, "2024-03-01 09:00:00", "s", "p", 1, None, seen)]
    table = spark.createDataFrame(
        rows + rows[:2] + bad, "purchase_id long, sold_at string, store string, product string, amount int, price int, received_at timestamp_ntz"
    )
    target = fresh_path(spark, "archive")
    schema = table.schema.simpleString()[7:-1].replace("sold_at:string", "sold_at:timestamp")
    for _ in range(2):
        purchases.archive_purchases(table, target, files=3)
        for kind in purchases.ARCHIVE_FORMATS:
            back = read_versioned(spark, f"{target}/{kind}", schema.replace(":", " "), kind)
            assert sorted(tuple(r)[2:] for r in back.collect()) == sorted(r[2:] for r in rows)
            assert back.selectExpr("date_format(sold_at, 'HH:mm')").distinct().collect()[0][0] == "09:00"
            assert len(back.inputFiles()) == 3
        assert sorted(tuple(r) for r in read_versioned(spark, f"{target}/quarantine").collect()) == bad
    with pytest.raises(ValueError, match="schema"):
        read_versioned(spark, f"{target}/csv", format="csv")
    assert write_snapshot(table.limit(0), target)


def test_archive_deals_rows_to_files_once(spark, monkeypatch):
    seen = dt.datetime(2024, 3, 1, 10)
    rows = [(i, "2024-03-01 09:00:00", "s", "p", 1, 1, seen) for i in range(50)]
    table = spark.createDataFrame(
        rows, "purchase_id long, sold_at string, store string, product string, amount int, price int, received_at timestamp_ntz"
    )
    dealt, deal = [], type(table).repartition
    monkeypatch.setattr(type(table), "repartition", lambda self, *a: dealt.append(a) or deal(self, *a))
    saved = purchases.archive_purchases(table, fresh_path(spark, "archive"), files=3)
    assert len(dealt) == 1
    for kind in ("csv", "json"):
        found = spark.read.text(saved[kind])
        assert found.count() == 50 and all(f.endswith(f".{kind}.gz") for f in found.inputFiles())


def test_held_out_scores(spark):
    from tests.test_bank_laws import _newton

    folder = oracle.data_dir("sf0.01")
    data = bank.quoted_export(bank._lines(spark, folder), keep=tuple(bank.BANK_FIELDS), require_all=True, carry=("path", "line_no"))[0].toPandas()
    y = (data["y"] == "yes").astype(float).to_numpy()
    want = np.zeros(len(data))
    for fold in range(5):
        own = (data["line_no"] % 5 == fold).to_numpy()
        known, columns = data[~own], []
        for c in bank.SUBSCRIPTION_NUMERIC:
            columns.append((data[c] - known[c].mean()) / known[c].std(ddof=0))
        for c in bank.SUBSCRIPTION_CATEGORICAL:
            columns += [(data[c] == v).astype(float) for v in sorted(known[c].unique())]
        x = np.column_stack(columns).astype(float)
        w = _newton(x[~own], y[~own], 0.005)
        want[own] = 1 / (1 + np.exp(-(w[0] + x[own] @ w[1:])))
    keys = list(zip(data["path"], data["line_no"], strict=True))
    scores = bank.bank_subscription_scores(spark, folder)
    got = {(r.path, r.line_no): (r.subscribed, r.probability) for r in scores.collect()}
    assert len(got) == len(keys)
    assert np.allclose([got[k][1] for k in keys], want, atol=1e-6)
    quality = score_quality(scores, "subscribed").first()
    above = (want[y == 1][:, None] > want[y == 0]).mean()
    assert quality.lines == len(keys)
    assert quality.auc == pytest.approx(above, abs=1e-4)
    assert quality.log_loss == pytest.approx(-np.mean(np.log(np.where(y == 1, want, 1 - want))), abs=1e-6)


def test_score_quality_with_ties_and_one_class(spark):
    rows = spark.createDataFrame([(1, 0.5), (0, 0.5), (0, 0.1), (1, 1.0)], "y int, probability double")
    assert score_quality(rows, "y").first().auc == pytest.approx(0.875)
    assert score_quality(rows.where("y = 1"), "y").first().auc is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balance_quartiles_per_level(spark, scale):
    folder = oracle.data_dir(scale)
    levels = {}
    for r in bank.bank_export_load(spark, folder).collect():
        levels.setdefault(r.education, []).append(r.balance)
    got = {r.education: r for r in bank.bank_balance_by_education(spark, folder).collect()}
    assert set(got) == set(levels)
    for level, values in levels.items():
        values.sort()
        n, row = len(values), got[level]
        assert (row.customers, row.mean_balance) == (n, pytest.approx(sum(values) / n))
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low, high = max(1, int((p - 0.001) * n)), min(n, int(np.ceil((p + 0.001) * n)))
            assert values[low - 1] <= q <= values[high - 1] and q in values


def test_reports_of_one_parse(spark):
    folder = oracle.data_dir("odd")
    _, files, broken = bank.export_reports(spark, folder)
    lines = [(r["path"], r["line_no"], r["value"].split(";")) for r in brute.table(folder, "bank_lines")]
    body = [(p, n, len(v) == 17) for p, n, v in lines if len(v) < 2 or v[1] != '"job"']
    assert {(r.path, r.good_lines, r.broken_lines) for r in files.collect()} == {
        (p, sum(g for q, _, g in body if q == p), sum(not g for q, _, g in body if q == p)) for p in {p for p, _, _ in body}
    }
    assert {(r.path, r.line_no) for r in broken.collect()} == {(p, n) for p, n, g in body if not g}
