"""Jobs over the people register (``persons``: name, age, job) and the job lookup.

The register is dirty on purpose: NULLs in every column, leading spaces, mixed case,
odd ages and repeated rows.  Comparisons are exact, and SQL three-valued logic
decides what happens to NULL unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.aggregates import describe_rows
from tablekit.operators.lines import json_objects, person_rejects, person_valid
from tablekit.operators.ranking import row_number_within, with_positions
from tablekit.session import fresh_path, read_table


def _persons(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "persons")


def _job_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_codes")


def person_add_age_renamed(spark: SparkSession, folder: str) -> DataFrame:
    """Append ``addAge = age + 10`` and rename ``name`` to ``famillyname``."""
    return (
        _persons(spark, folder)
        .withColumns({"addAge": F.col("age") + 10})
        .withColumnsRenamed({"name": "famillyname"})
    )


PERSON_ADD_AGE_RENAMED_SQL = "SELECT name AS famillyname, age, job, age + 10 AS addAge FROM persons"


def person_age_between(spark: SparkSession, folder: str, low: int = 20, high: int = 30) -> DataFrame:
    """People aged ``low`` to ``high``, both ends included; NULL ages are left out."""
    return _persons(spark, folder).where(F.col("age").between(low, high))


PERSON_AGE_BETWEEN_SQL = "SELECT * FROM persons WHERE age BETWEEN 20 AND 30"


def person_age_class(spark: SparkSession, folder: str, bound: int = 20) -> DataFrame:
    """``old`` when age > ``bound``, else ``young`` (a NULL age is young)."""
    p = _persons(spark, folder)
    return p.select("name", "age", F.when(F.col("age") > bound, "old").otherwise("young").alias("type"))


PERSON_AGE_CLASS_SQL = "SELECT name, age, CASE WHEN age > 20 THEN 'old' ELSE 'young' END AS type FROM persons"


def person_age_parity(spark: SparkSession, folder: str) -> DataFrame:
    """``even`` when age % 2 is 0, else ``odd``; the remainder keeps the sign of age."""
    p = _persons(spark, folder)
    return p.select("age", F.when(F.col("age") % 2 == 0, "even").otherwise("odd").alias("type"))


PERSON_AGE_PARITY_SQL = "SELECT age, CASE WHEN age % 2 = 0 THEN 'even' ELSE 'odd' END AS type FROM persons"


def person_age_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of age, one per row."""
    return describe_rows(_persons(spark, folder), ["age"]).withColumnRenamed("age", "value")


PERSON_AGE_DESCRIBE_SQL = """
SELECT 'count' AS summary, count(age)::DOUBLE AS value FROM persons
UNION ALL SELECT 'mean', avg(age)::DOUBLE FROM persons
UNION ALL SELECT 'stddev', stddev_samp(age)::DOUBLE FROM persons
UNION ALL SELECT 'min', min(age)::DOUBLE FROM persons
UNION ALL SELECT 'max', max(age)::DOUBLE FROM persons
"""


def person_age_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table min, max, exact sum and mean of age."""
    return _persons(spark, folder).agg(
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.sum("age").cast("bigint").alias("sum_age"),
        F.avg("age").alias("mean_age"),
    )


PERSON_AGE_STATS_SQL = """
SELECT min(age) AS min_age, max(age) AS max_age, sum(age)::BIGINT AS sum_age,
       avg(age)::DOUBLE AS mean_age FROM persons
"""


def person_doubled_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Append the table to itself; count non-NULL names and distinct names."""
    p = _persons(spark, folder)
    doubled = p.union(p)
    return doubled.agg(
        F.count("name").alias("names"), F.count_distinct("name").alias("distinct_names")
    )


PERSON_DOUBLED_NAME_COUNTS_SQL = """
SELECT count(name) AS names, count(DISTINCT name) AS distinct_names
FROM (SELECT * FROM persons UNION ALL SELECT * FROM persons)
"""


def person_name_set(spark: SparkSession, folder: str) -> DataFrame:
    """One row: every distinct non-NULL name once, in code-point order.

    Names are de-duplicated by a distributed distinct first, so only distinct
    names reach the single output row.
    """
    names = _persons(spark, folder).select("name").where(F.col("name").isNotNull()).distinct()
    return names.agg(F.sort_array(F.collect_list("name")).alias("names"))


def person_names_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per job (NULL is a group), the sorted list of its non-NULL names, repeats kept.

    Each job's list is one output row by definition, so the largest job's list is
    assembled in one task; the partial lists are built before the shuffle.
    """
    return _persons(spark, folder).groupBy("job").agg(
        F.sort_array(F.collect_list("name")).alias("names")
    )


def person_job_age_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ages per job plus a grand total flagged by ``grouping_job`` = 1."""
    return _persons(spark, folder).cube("job").agg(
        F.grouping("job").cast("tinyint").alias("grouping_job"),
        F.sum("age").cast("bigint").alias("age_sum"),
    )


PERSON_JOB_AGE_CUBE_SQL = """
SELECT job, grouping(job)::TINYINT AS grouping_job, sum(age)::BIGINT AS age_sum
FROM persons GROUP BY CUBE (job)
"""


def person_age_job_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ages over all four grouping sets of (age, job); age is also the measure."""
    return _persons(spark, folder).cube("age", "job").agg(
        F.grouping("age").cast("tinyint").alias("grouping_age"),
        F.grouping("job").cast("tinyint").alias("grouping_job"),
        F.sum("age").cast("bigint").alias("age_sum"),
    )


PERSON_AGE_JOB_CUBE_SQL = """
SELECT age, job, grouping(age)::TINYINT AS grouping_age, grouping(job)::TINYINT AS grouping_job,
       sum(age)::BIGINT AS age_sum
FROM persons GROUP BY CUBE (age, job)
"""


def person_head_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows, in no promised order."""
    return _persons(spark, folder).limit(n)


def person_job_fill(spark: SparkSession, folder: str, default: str = "unknown") -> DataFrame:
    """Replace a NULL job with ``default``."""
    return _persons(spark, folder).na.fill({"job": default})


PERSON_JOB_FILL_SQL = "SELECT name, age, coalesce(job, 'unknown') AS job FROM persons"


def person_job_grade(spark: SparkSession, folder: str) -> DataFrame:
    """``great`` for teacher, ``soso`` for student, ``???`` for anything else."""
    job = F.col("job")
    grade = F.when(job == "teacher", "great").when(job == "student", "soso").otherwise("???")
    return _persons(spark, folder).withColumn("result", grade)


PERSON_JOB_GRADE_SQL = """
SELECT name, age, job,
       CASE WHEN job = 'teacher' THEN 'great' WHEN job = 'student' THEN 'soso' ELSE '???' END AS result
FROM persons
"""


def person_job_in_list(spark: SparkSession, folder: str, jobs: tuple[str, ...] = ("teacher", "student")) -> DataFrame:
    """People whose job equals one of ``jobs`` exactly."""
    return _persons(spark, folder).where(F.col("job").isin(list(jobs)))


PERSON_JOB_IN_LIST_SQL = "SELECT * FROM persons WHERE job IN ('teacher', 'student')"


def person_job_not_in_list(spark: SparkSession, folder: str, jobs: tuple[str, ...] = ("teacher", "student")) -> DataFrame:
    """People whose job is not NULL and differs from every value of ``jobs``."""
    return _persons(spark, folder).where(~F.col("job").isin(list(jobs)))


PERSON_JOB_NOT_IN_LIST_SQL = "SELECT * FROM persons WHERE job NOT IN ('teacher', 'student')"


def person_job_known(spark: SparkSession, folder: str) -> DataFrame:
    """People whose job occurs in the lookup; a repeated lookup key never multiplies a row.

    A left semi join: each person row is emitted at most once.  The lookup keys
    are de-duplicated first, and Spark broadcasts them when they are small.
    """
    keys = _job_codes(spark, folder).select(F.col("job").alias("_k")).distinct()
    p = _persons(spark, folder)
    return p.join(keys, p["job"] == keys["_k"], "left_semi")


PERSON_JOB_KNOWN_SQL = "SELECT * FROM persons p WHERE p.job IN (SELECT job FROM job_codes)"


def person_job_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label the job through a user function; NULL reaches it and gets ``unknown``."""
    from tablekit.operators.udfs import job_label_udf

    return _persons(spark, folder).select("name", "job", job_label_udf()(F.col("job")).alias("label"))


PERSON_JOB_LABEL_SQL = """
SELECT name, job, CASE WHEN job = 'student' THEN 'poor' WHEN job = 'teacher' THEN 'better'
                       ELSE 'unknown' END AS label
FROM persons
"""


def person_job_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every person with the code of their job, NULL when the job is not in the lookup.

    The lookup is a left-joined small side; Spark broadcasts it when its size is
    under the broadcast threshold and shuffles otherwise.
    """
    codes = _job_codes(spark, folder).select(F.col("job").alias("_k"), "code")
    p = _persons(spark, folder)
    return p.join(codes, p["job"] == codes["_k"], "left").select("name", "age", "job", "code")


PERSON_JOB_LOOKUP_SQL = """
SELECT p.name, p.age, p.job, c.code FROM persons p LEFT JOIN job_codes c ON p.job = c.job
"""


def person_job_lookup_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join of people and lookup on job, keeping both key columns."""
    from tablekit.operators.combine import join_keep_both

    return join_keep_both(
        _persons(spark, folder), _job_codes(spark, folder), ["job"], prefix="lookup_", suffix=""
    ).select("name", "age", "job", "lookup_job", "code")


PERSON_JOB_LOOKUP_INNER_SQL = """
SELECT p.name, p.age, p.job, c.job AS lookup_job, c.code FROM persons p JOIN job_codes c ON p.job = c.job
"""


def person_job_recode(spark: SparkSession, folder: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Recode listed job values exactly; other values and NULL are unchanged."""
    mapping = mapping or {"teacher": "tt", "student": "ss"}
    return _persons(spark, folder).na.replace(mapping, subset=["job"])


PERSON_JOB_RECODE_SQL = """
SELECT name, age, CASE job WHEN 'teacher' THEN 'tt' WHEN 'student' THEN 'ss' ELSE job END AS job FROM persons
"""


def person_job_words(spark: SparkSession, folder: str) -> DataFrame:
    """Split each non-NULL job at every single space; one row per piece, empties kept."""
    from tablekit.functions import split_keep_empty

    p = _persons(spark, folder).where(F.col("job").isNotNull())
    return p.select(F.explode(split_keep_empty(F.col("job"), " ")).alias("word"))


PERSON_JOB_WORDS_SQL = "SELECT unnest(string_split(job, ' ')) AS word FROM persons WHERE job IS NOT NULL"


def person_name_contains(spark: SparkSession, folder: str, text: str = "ng") -> DataFrame:
    """People whose name contains ``text`` literally and case-sensitively."""
    return _persons(spark, folder).where(F.col("name").contains(text))


PERSON_NAME_CONTAINS_SQL = "SELECT * FROM persons WHERE contains(name, 'ng')"


def person_name_job_age_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ages per (name, job); NULL is an ordinary key value."""
    return _persons(spark, folder).groupBy("name", "job").agg(F.sum("age").cast("bigint").alias("age_sum"))


PERSON_NAME_JOB_AGE_SUMS_SQL = "SELECT name, job, sum(age)::BIGINT AS age_sum FROM persons GROUP BY name, job"


def person_next_age(spark: SparkSession, folder: str, bound: int = 30) -> DataFrame:
    """``changeAge = age + 1`` for ages above ``bound``, filtering on the dropped column."""
    p = _persons(spark, folder)
    return p.select((F.col("age") + 1).alias("changeAge")).where(p["age"] > bound)


PERSON_NEXT_AGE_SQL = "SELECT age + 1 AS changeAge FROM persons WHERE age > 30"


def person_null_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no NULL in any column."""
    return _persons(spark, folder).na.drop()


PERSON_NULL_DROP_SQL = "SELECT * FROM persons WHERE name IS NOT NULL AND age IS NOT NULL AND job IS NOT NULL"


def person_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Through the alias ``basic``: name, age as text, and age + 1."""
    basic = _persons(spark, folder).alias("basic")
    return basic.select(
        F.col("basic.name").alias("name"),
        F.col("basic.age").cast("string").alias("age_text"),
        (F.col("basic.age") + 1).alias("next_age"),
    )


PERSON_PROJECTION_SQL = "SELECT name, age::VARCHAR AS age_text, age + 1 AS next_age FROM persons"


def person_age_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Number people within each job from youngest to oldest (NULL ages first)."""
    return row_number_within(_persons(spark, folder), ["job"], [F.asc_nulls_first("age")])


def person_sort_age_name(spark: SparkSession, folder: str) -> DataFrame:
    """All people by age descending (NULL last), then name ascending (NULL first), numbered."""
    ordered = with_positions(
        _persons(spark, folder), [F.desc_nulls_last("age"), F.asc_nulls_first("name")]
    )
    return ordered.select("position", "name", "age", "job")


def person_sort_job_nulls_first(
    spark: SparkSession, folder: str, descending: bool = False, nulls_first: bool = True
) -> DataFrame:
    """All people by job with NULL jobs first (by default), numbered."""
    job = F.col("job")
    if descending:
        key = job.desc_nulls_first() if nulls_first else job.desc_nulls_last()
    else:
        key = job.asc_nulls_first() if nulls_first else job.asc_nulls_last()
    ordered = with_positions(_persons(spark, folder), [key])
    return ordered.select("position", "name", "age", "job")


def person_sql_age_over_20(spark: SparkSession, folder: str, view: str = "people", bound: int = 20) -> DataFrame:
    """Register the register as a view and select name and age above ``bound`` in SQL.

    Registering the same view name again replaces the earlier binding.
    """
    _persons(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name, age FROM {view} WHERE age > :bound", args={"bound": bound})


PERSON_SQL_AGE_OVER_20_SQL = "SELECT name, age FROM persons WHERE age > 20"


def person_rdd_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Rows through the record-level interface and back with the declared schema."""
    from tablekit.sources import rdd_roundtrip

    return rdd_roundtrip(_persons(spark, folder), "name string, age int, job string")


PERSON_RDD_ROUNDTRIP_SQL = "SELECT * FROM persons"



def person_job_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People per job code after the lookup join; unknown or missing jobs count under NULL."""
    return person_job_lookup(spark, folder).groupBy("code").agg(F.count(F.lit(1)).alias("persons"))


PERSON_JOB_CODE_COUNTS_SQL = (
    "SELECT c.code, count(*) AS persons FROM persons p LEFT JOIN job_codes c ON p.job = c.job GROUP BY c.code"
)


def _cleaned(rows: DataFrame, source: str) -> DataFrame:
    """Name and job without outer spaces, job in lower case, empty text as NULL, and a mark of the source."""
    name, job = F.trim("name"), F.lower(F.trim("job"))
    sources = [F.lit(int(s == source)).alias(s) for s in ("in_table", "in_lines", "in_json")]
    return rows.select(F.nullif(name, F.lit("")).alias("name"), F.col("age").cast("long").alias("age"), F.nullif(job, F.lit("")).alias("job"), *sources)


def merged_register(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The register merged from the people table, text files and JSON files, and the lines set aside.

    Rejects are (source, path, line_no, value).
    """
    text, json = (read_table(spark, folder, t) for t in ("person_lines", "person_json"))
    objects, broken = json_objects(json, "name string, age long, job string")
    place = ["path", "line_no", "value"]
    rejects = person_rejects(text).select(F.lit("lines").alias("source"), *place).unionAll(broken.select(F.lit("json"), *place))
    everyone = _cleaned(read_table(spark, folder, "persons"), "in_table").unionAll(_cleaned(person_valid(text), "in_lines"))
    counts = everyone.unionAll(_cleaned(objects, "in_json")).groupBy("name", "age", "job").agg(
        *[F.sum(s).alias(s) for s in ("in_table", "in_lines", "in_json")]
    )
    codes = read_table(spark, folder, "job_codes")
    return counts.join(codes, "job", "left").select("name", "age", "job", "code", "in_table", "in_lines", "in_json"), rejects


def people_register(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct person of three sources, with the job's code and how often each source has it.

    Malformed text and JSON lines are saved to the work folder with their path and line number.
    """
    register, rejects = merged_register(spark, folder)
    rejects.write.parquet(fresh_path(spark, "register-rejects"))
    return register
