"""Readers, record binding and versioned tables on small rows built here."""

import pytest
from pyspark.sql import functions as F

from tablekit.operators.lines import friend_edges, quoted_export
from tablekit.operators.schema import conform
from tablekit.session import fresh_path
from tablekit.sources import read_json_lines, read_versioned, write_snapshot, write_versioned
from tablekit.sources.tables import append_committed, committed_batches, read_appended


def test_conform_binds_by_name_and_widens(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "age int, name string, extra double")
    out = conform(df, "name string, age long")
    assert out.columns == ["name", "age"] and out.schema["age"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        conform(df, "name string, job string")
    with pytest.raises(TypeError):
        conform(df.select(F.col("extra").alias("age")), "age int")


def test_conform_required_field_fails_on_null(spark):
    df = spark.createDataFrame([("a", None)], "name string, age int")
    with pytest.raises(Exception, match="required field age"):
        conform(df, "name string, age int", required=("age",)).collect()


def test_snapshot_replaces_without_deleting(spark):
    table = fresh_path(spark, "snap")
    write_snapshot(spark.range(3), table)
    write_snapshot(spark.range(5, 7), table)
    assert sorted(r.id for r in read_versioned(spark, table).collect()) == [5, 6]


def test_versioned_batch_commits_once(spark):
    table = fresh_path(spark, "ver")
    assert write_versioned(spark.range(2), table, 7)
    assert not write_versioned(spark.range(10), table, 7)
    assert committed_batches(spark, table) == {7}
    assert read_versioned(spark, table).count() == 2


def test_append_log_keeps_each_batch_once(spark):
    table = fresh_path(spark, "log")
    for b in (0, 1, 1, 2):
        append_committed(spark.range(b, b + 1), table, b)
    assert sorted(r.id for r in read_appended(spark, table, "id long").collect()) == [0, 1, 2]


def test_json_lines_keep_malformed_apart(spark, tmp_path):
    # Made-up JSON lines: valid objects, an empty line and a cut-off object.
    path = tmp_path / "people.json"
    path.write_text('{"name": "a", "age": 3}\n\n{"age": 4, "job": "x"}\n{"name": "b", "age":\n', encoding="utf-8")
    rows, rejects = read_json_lines(spark, str(tmp_path))
    got = sorted((r.age, r.name, r.job) for r in rows.collect())
    assert got == [(3, "a", None), (4, None, "x")]
    assert [r.value for r in rejects.collect()] == ['{"name": "b", "age":']


def test_quoted_export_headers_anywhere_and_rejects(spark):
    # Made-up export lines: a header, a good row, a repeated header, a cut-off row, an empty line.
    header = ";".join(f'"{f}"' for f in ["age", "job", "marital", "education", "default", "balance"])
    lines = spark.createDataFrame(
        [(header,), ('41;"admin.";"single";"tertiary";"no";-12;"yes"',), (header,), ('41;"admin."',), ("",)],
        "value string",
    )
    rows, rejects = quoted_export(lines)
    assert [tuple(r) for r in rows.collect()] == [(41, "admin.", "single", "tertiary", -12)]
    assert sorted(r.value for r in rejects.collect()) == ["", '41;"admin."']


def test_friend_edges_messy_separators(spark):
    # Made-up friend lists with doubled names, odd separators, oneself and a trailing comma.
    df = spark.createDataFrame(
        [("Ann Lee", "Bo Tan,  Cy Ng , Bo Tan, Ann Lee,"), ("Bo Tan", None), ("Cy Ng", "")],
        "name string, friends string",
    )
    got = sorted(tuple(r) for r in friend_edges(df).collect())
    assert got == [("Ann Lee", "Ann Lee"), ("Ann Lee", "Bo Tan"), ("Ann Lee", "Cy Ng")]


def test_join_keep_both_renames_clashes_and_skips_null_keys(spark):
    from tablekit.operators.combine import join_keep_both

    left = spark.createDataFrame([("a", 1, "x"), (None, 2, "y"), ("b", 3, "z")], "name string, age int, job string")
    right = spark.createDataFrame([("a", 1, "p"), (None, 2, "q"), ("a", 1, "r")], "name string, age int, job string")
    out = join_keep_both(left, right, ["name", "age"])
    assert out.columns == ["name", "age", "job", "name_right", "age_right", "job_right"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, "x", "a", 1, "p"), ("a", 1, "x", "a", 1, "r")]


def test_csv_readers_on_odd_rows(spark, tmp_path):
    from tablekit.sources import read_csv_declared, read_csv_inferred, read_csv_raw

    # Made-up CSV rows: an empty age, a short row, an extra field, a bad number and a padded name.
    (tmp_path / "people.csv").write_text("ana,30,teacher\nbo,,student\ncy\ndee,41,chef,extra\neve,x1,pilot\n fay,7,\n", encoding="utf-8")
    declared = read_csv_declared(spark, str(tmp_path), "name string, age int, job string")
    assert sorted(tuple(r) for r in declared.collect()) == sorted(
        [("ana", 30, "teacher"), ("bo", None, "student"), ("cy", None, None), ("dee", 41, "chef"),
         ("eve", None, "pilot"), (" fay", 7, None)]
    )
    raw = read_csv_raw(spark, str(tmp_path))
    assert raw.columns[:2] == ["_c0", "_c1"] and raw.count() == 6
    inferred = read_csv_inferred(spark, str(tmp_path), names=["name", "age", "job"])
    assert inferred.columns == ["name", "age", "job"]


def test_parquet_glob_reads_every_matching_file(spark):
    from tablekit.sources import read_parquet_folder

    root = fresh_path(spark, "glob")
    for part in range(3):
        spark.range(part * 10, part * 10 + 4).write.parquet(f"{root}/day={part}/x")
    got = sorted(r.id for r in read_parquet_folder(spark, f"{root}/day=*/x").collect())
    assert got == [0, 1, 2, 3, 10, 11, 12, 13, 20, 21, 22, 23]


def test_json_lines_that_are_not_one_object(spark, tmp_path):
    # Made-up lines: only the first two are valid.
    lines = ['{"name":"a","age":1}', ' {"name":"b"} ', "{'name':'single'}", '{"name":"trail","age":2} junk', '{"age":1}{"age":2}', '[{"age":3}]', "5", '"text"', '{"age":1},{"age":2}', '{"age":4}]']
    (tmp_path / "x.json").write_text("\n".join(lines))
    rows, rejects = read_json_lines(spark, str(tmp_path), "name string, age int")
    assert {tuple(r) for r in rows.collect()} == {("a", 1), ("b", None)}
    assert sorted(r.value for r in rejects.collect()) == sorted(lines[2:])
