"""Text lines to typed records, as native Spark expressions.

Every parser takes a frame with a line column and returns ``(rows, rejects)`` or a
single frame.  Delimiters, names and defaults are parameters, so the same code reads
other exports of the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablekit.functions import (
    drop_final_cr,
    parse_int32,
    parse_integer_lenient,
    remove_chars,
    split_drop_trailing,
    split_keep_empty,
    strip_white,
)


def _fields(lines: DataFrame, value: str, sep: str, keep_trailing: bool) -> DataFrame:
    line = drop_final_cr(F.col(value))
    parts = split_keep_empty(line, sep) if keep_trailing else split_drop_trailing(line, sep)
    # Exploding a one-element array materialises the split once per line: filters
    # and fields read the generated column instead of repeating the split (and its
    # regular expressions) for every field they test.
    split_once = lines.select("*", F.explode(F.array(parts)).alias("_tk_parts"))
    return split_once.withColumn("_tk_n", F.size("_tk_parts"))


def _part(i: int):
    return F.get(F.col("_tk_parts"), i)


def person_rejects(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Lines that break the strict three-field rule, with field count and reason.

    After dropping a final carriage return and trailing empty fields a good line has
    exactly three fields, the second an integer of any script fitting 32 bits.
    """
    f = _fields(lines, value, sep, keep_trailing=False)
    bad_count = F.col("_tk_n") != 3
    bad_age = parse_int32(_part(1)).isNull()
    return (
        f.where(bad_count | bad_age)
        .withColumn("fields", F.col("_tk_n").cast("int"))
        .withColumn("reason", F.when(bad_count, F.lit("field_count")).otherwise(F.lit("bad_age")))
        .drop("_tk_parts", "_tk_n")
    )


def person_strict(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Strict ``name,age,job`` parse: any malformed line fails the whole job.

    The check is an expression evaluated per row with ``raise_error``, so the job
    fails inside the tasks that meet a bad line and no partial result is returned.
    """
    f = _fields(lines, value, sep, keep_trailing=False)
    age = parse_int32(_part(1))
    good = (F.col("_tk_n") == 3) & age.isNotNull()
    message = F.concat(F.lit("malformed person line: "), F.col(value))
    checked = f.where(F.when(good, F.lit(True)).otherwise(F.raise_error(message)))
    return checked.select(_part(0).alias("name"), age.alias("age"), _part(2).alias("job"))


def person_valid(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """The lines that ``person_strict`` would accept, as name, age and job; the others are left out.

    ``person_rejects`` lists those.
    """
    f = _fields(lines, value, sep, keep_trailing=False)
    rows = f.where(F.col("_tk_n") == 3).select(_part(0).alias("name"), parse_int32(_part(1)).alias("age"), _part(2).alias("job"))
    return rows.where(F.col("age").isNotNull())


def person_lenient(
    lines: DataFrame,
    value: str = "value",
    sep: str = ",",
    default_age: int = 0,
    default_text: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Lenient ``name[,age[,job]]`` parse with defaults; four or more fields are rejects.

    Missing trailing fields take the defaults and an unreadable age becomes
    ``default_age``.  Name and job keep their text exactly.  Returns
    ``(rows, rejects)``.
    """
    f = _fields(lines, value, sep, keep_trailing=False)
    n = F.col("_tk_n")
    rows = f.where(n < 4).select(
        F.coalesce(_part(0), F.lit(default_text)).alias("name"),
        F.coalesce(parse_int32(_part(1)), F.lit(default_age)).alias("age"),
        F.coalesce(_part(2), F.lit(default_text)).alias("job"),
    )
    rejects = f.where(n >= 4).drop("_tk_parts", "_tk_n")
    return rows, rejects


def named_text_table(lines: DataFrame, names: str, value: str = "value", sep: str = ",", strip: Sequence[int] = (1,)) -> DataFrame:
    """All-text table whose columns are named by a space-separated list.

    Fields are split keeping empties; a line with fewer fields than names gives no
    row, extra fields are ignored, and the fields at positions ``strip`` lose
    surrounding Unicode white space.
    """
    cols = names.split()
    f = _fields(lines, value, sep, keep_trailing=True)
    out = []
    for i, name in enumerate(cols):
        piece = _part(i)
        out.append((strip_white(piece) if i in strip else piece).alias(name))
    return f.where(F.col("_tk_n") >= len(cols)).select(*out)


def name_age_lines(lines: DataFrame, value: str = "value", sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """``name,age`` lines with the age read like Python's ``int()``, unbounded.

    Returns ``(rows, rejects)``; ``rows`` has ``name`` and a bigint ``age`` that is
    NULL when a valid integer exceeds 64 bits.  Lines with fewer than two fields or
    a non-integer age are rejects.
    """
    f = _fields(lines, value, sep, keep_trailing=True)
    ok, age = parse_integer_lenient(_part(1))
    good = (F.col("_tk_n") >= 2) & ok
    rows = f.where(good).select(_part(0).alias("name"), age.alias("age"))
    rejects = f.where(~good).drop("_tk_parts", "_tk_n")
    return rows, rejects


BANK_FIELDS = (
    "age job marital education default balance housing loan contact "
    "day month duration campaign pdays previous poutcome y"
).split()
BANK_NUMERIC = {"age", "balance", "day", "duration", "campaign", "pdays", "previous"}


def quoted_export(
    lines: DataFrame,
    keep: Sequence[str] = ("age", "job", "marital", "education", "balance"),
    value: str = "value",
    sep: str = ";",
    fields: Sequence[str] = tuple(BANK_FIELDS),
    numeric: frozenset[str] | set[str] = frozenset(BANK_NUMERIC),
    header_field: int = 1,
    header_word: str = '"job"',
    require_all: bool = False,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Parse a quoted, ``sep``-separated export whose files may be concatenated.

    Lines are split without regard to quoting and trailing empty fields are
    dropped.  A line whose field ``header_field`` is ``header_word`` is a header and
    is dropped wherever it occurs.  Every kept field loses all double quotes;
    numeric fields must be optional-sign integers fitting 32 bits.  A line needs
    enough fields for the last kept column (all fields with ``require_all``).
    Returns ``(rows, rejects)``; ``carry`` names columns of ``lines`` that rows keep too.
    """
    f = _fields(lines, value, sep, keep_trailing=False)
    idx = {name: i for i, name in enumerate(fields)}
    needed = len(fields) if require_all else max(idx[k] for k in keep) + 1
    is_header = F.coalesce(_part(header_field) == F.lit(header_word), F.lit(False))
    body = f.where(~is_header)
    exprs = []
    checks = [F.col("_tk_n") >= needed]
    check_cols = fields if require_all else keep
    for name in check_cols:
        if name in numeric:
            checks.append(F.coalesce(_part(idx[name]).rlike(r"\A[+-]?[0-9]+\z"), F.lit(False)))
            checks.append(_part(idx[name]).try_cast("int").isNotNull())
    for name in keep:
        text = remove_chars(_part(idx[name]), '"')
        exprs.append((_part(idx[name]).try_cast("int") if name in numeric else text).alias(name))
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    rows = body.where(good).select(*carry, *exprs)
    rejects = body.where(~good).drop("_tk_parts", "_tk_n")
    return rows, rejects


def friend_edges(friendships: DataFrame, name: str = "name", lists: str = "friends", sep: str = ",") -> DataFrame:
    """One row per distinct (name, friend): lists split at ``sep``, pieces trimmed of spaces.

    Empty pieces are dropped; NULL or empty lists give no row.
    """
    pieces = F.transform(F.split(F.col(lists), sep, -1), lambda p: F.trim(p))
    return (
        friendships.where(F.col(lists).isNotNull())
        .select(F.col(name).alias("name"), F.explode(pieces).alias("friend"))
        .where(F.col("friend") != "")
        .distinct()
    )


def friend_list_entries(lists_col: str = "friends", sep: str = ","):
    """Column of trimmed, non-empty list pieces (repeats kept); NULL for a NULL list."""
    pieces = F.transform(F.split(F.col(lists_col), sep, -1), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


CORRUPT = "_tk_corrupt"
_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json_object(line: Column) -> Column:
    """Whether a line is one JSON object with nothing after it; keys may repeat.

    The parser stops after the first value, so what follows breaks the line only inside
    brackets.  An end of the wrong kind passes one of the two wrappings, never both.
    """
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,string>>", _JSON)
    named = F.from_json(F.concat(F.lit('{"r":'), line, F.lit("}")), "r map<string,string>", _JSON)
    return listed.isNotNull() & named["r"].isNotNull()


def infer_json_schema(lines: DataFrame, value: str = "value") -> StructType:
    """Schema of JSON object lines, with keys that differ in case as fields of their own.

    Lines that repeat a key within one object take no part.
    """
    spark = lines.sparkSession.newSession()
    spark.conf.set("spark.sql.caseSensitive", "true")
    plain = lines.where(F.try_parse_json(value).isNotNull()).select(value)
    return spark.read.json(plain.rdd.map(lambda row: row[0])).schema


def json_objects(lines: DataFrame, schema: StructType | str | None = None, value: str = "value", carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """JSON object lines as rows with an inferred (or given) schema, other lines kept apart.

    Returns ``(rows, rejects)``.  ``rows`` has one row per line that is one JSON object:
    absent keys are NULL, of a repeated key the last value counts, and keys must match in
    case.  Where keys differ in case only, the lower-case one keeps its name and the
    others get ``_2``, ``_3`` and so on added.  Rejects keep all columns of ``lines``; they
    are malformed, or hold a value that doesn't fit a given schema.  Blank lines give
    neither.  The schema is inferred from accepted lines alone; give one to save that pass.
    """
    full = lines.where(~F.col(value).rlike(r"\A[ \t\r\n]*\z"))
    judged = full.select("*", _is_json_object(F.col(value)).alias("_tk_ok"))
    if schema is None:
        schema = infer_json_schema(judged.where("_tk_ok"), value)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    # Spark names columns regardless of case, so spellings of one name are parsed one after another.
    turns: list[list[StructField]] = []
    for field in sorted(schema.fields, key=lambda f: f.name.swapcase()):
        same = [t for t in turns if all(field.name.lower() != f.name.lower() for f in t)]
        if not same:
            turns.append([])
        (same or turns[-1:])[0].append(field)
    corrupt = StructField(CORRUPT, StringType())
    options = _JSON | {"columnNameOfCorruptRecord": CORRUPT}
    parsed = [F.from_json(value, StructType([*t, corrupt]), options).alias(f"_tk_r{i}") for i, t in enumerate(turns)]
    read = judged.select("*", *parsed)
    fits = F.col("_tk_ok")
    for i in range(len(turns)):
        fits &= F.col(f"_tk_r{i}.{CORRUPT}").isNull()
    place = {f.name: i for i, t in enumerate(turns) for f in t}
    values = [
        F.col(f"_tk_r{place[f.name]}").getField(f.name).alias(f.name if not place[f.name] else f"{f.name}_{place[f.name] + 1}")
        for f in schema.fields
    ]
    return read.where(fits).select(*carry, *values), read.where(~fits).select(*lines.columns)
