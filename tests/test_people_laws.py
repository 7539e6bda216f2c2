"""People jobs without an SQL statement of their answer, checked by their laws and plain Python."""

from collections import Counter

import pytest

from tablekit.plans import people
from tests import brute, oracle

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_row_number_within_job(spark, scale):
    folder = oracle.data_dir(scale)
    rows = people.person_age_row_number(spark, folder).collect()
    src = brute.table(folder, "persons")
    assert Counter((r.name, r.age, r.job) for r in rows) == Counter((r["name"], r["age"], r["job"]) for r in src)
    groups = {}
    for r in rows:
        groups.setdefault(r.job, []).append((r.rownum, r.age))
    for items in groups.values():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        ages = [-(10**9) if a is None else a for _, a in items]
        assert ages == sorted(ages)


@pytest.mark.parametrize("scale", SCALES)
def test_sort_age_name(spark, scale):
    folder = oracle.data_dir(scale)
    rows = sorted(people.person_sort_age_name(spark, folder).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    key = [((1, 0) if r.age is None else (0, -r.age), (0, "") if r.name is None else (1, r.name)) for r in rows]
    assert key == sorted(key)
    assert len(rows) == len(brute.table(folder, "persons"))


@pytest.mark.parametrize("scale", SCALES)
def test_sort_job_nulls_first(spark, scale):
    folder = oracle.data_dir(scale)
    rows = sorted(people.person_sort_job_nulls_first(spark, folder).collect(), key=lambda r: r.position)
    key = [(0, "") if r.job is None else (1, r.job) for r in rows]
    assert key == sorted(key)


def test_name_set_and_names_by_job(spark):
    folder = oracle.data_dir("odd")
    src = brute.table(folder, "persons")
    [row] = people.person_name_set(spark, folder).collect()
    assert row.names == sorted({r["name"] for r in src if r["name"] is not None})
    got = {r.job: r.names for r in people.person_names_by_job(spark, folder).collect()}
    want = {}
    for r in src:
        want.setdefault(r["job"], [])
        if r["name"] is not None:
            want[r["job"]].append(r["name"])
    assert got == {k: sorted(v) for k, v in want.items()}


def test_head_rows_is_a_sub_multiset(spark):
    folder = oracle.data_dir("sf0.01")
    src = Counter(tuple(r.values()) for r in brute.table(folder, "persons"))
    got = Counter(tuple(r) for r in people.person_head_rows(spark, folder).collect())
    assert sum(got.values()) == 3 and not (got - src)
    assert people.person_head_rows(spark, folder, 1).count() == 1


def test_strict_load_reads_good_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "ana,30,teacher\r"), ("f", 2, "bo,+7,"), ("f", 3, "cy,１２,chef")], "path string, line_no int, value string"
    )
    from tablekit.operators.lines import person_rejects, person_strict

    with pytest.raises(Exception):
        person_strict(lines).collect()
    rejects = person_rejects(lines).collect()
    assert [(r.line_no, r.fields, r.reason) for r in rejects] == [(2, 2, "field_count")]
    good = person_strict(lines.where("line_no <> 2")).collect()
    assert [tuple(r) for r in good] == [("ana", 30, "teacher"), ("cy", 12, "chef")]
