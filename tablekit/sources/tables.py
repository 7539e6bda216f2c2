"""Parquet sinks: versioned tables with snapshot replacement and idempotent commits.

Versioned tables never delete anything.  Each write lands in a new version folder,
and a small commit marker written afterwards, named by batch id, makes it current.
A writer that stops midway leaves an uncommitted folder that readers ignore.  A
marker is created only if absent, so a batch id that is already committed is
refused, and rerunning a batch cannot change the table.

Markers are plain files written through Hadoop's FileSystem API, the same layer
Spark's own writers use, so they work on any storage Spark can reach and cost no
Spark job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "_commits"
_PREFIX = "c"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _markers(spark: SparkSession, table: str) -> dict[int, str]:
    """Committed batch id -> marker path (a listing of one small folder)."""
    fs, folder = _fs(spark, f"{table}/{_COMMITS}")
    if not fs.exists(folder):
        return {}
    out = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            out[int(name[len(_PREFIX):])] = status.getPath().toString()
    return out


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_marker(spark: SparkSession, table: str, batch: int, version: str) -> bool:
    """Create the marker of ``batch`` pointing at ``version``; False if it exists."""
    fs, p = _fs(spark, f"{table}/{_COMMITS}/{_PREFIX}{batch:020d}")
    try:
        out = fs.create(p, False)
    except Exception as exc:
        if "FileAlreadyExists" in str(exc) or "already exists" in str(exc):
            return False
        raise
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    return True


def committed_batches(spark: SparkSession, table: str) -> set[int]:
    """Batch ids already committed to a versioned table (a small set)."""
    return set(_markers(spark, table))


def committed_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each committed batch, in the order of their ids."""
    return {batch: _read_text(spark, path) for batch, path in sorted(_markers(spark, table).items())}


def folders_since(spark: SparkSession, table: str, base: str) -> dict[int, str]:
    """Like ``committed_folders``, from the latest one on whose name starts with ``base``; all if none does.

    Markers are read from the newest back, so the cost doesn't grow with the table's age.
    """
    found = {}
    for batch, path in sorted(_markers(spark, table).items(), reverse=True):
        found[batch] = _read_text(spark, path)
        if found[batch].rsplit("/", 1)[-1].startswith(base):
            break
    return dict(sorted(found.items()))


def commit_folder(spark: SparkSession, table: str, batch: int, folder: str) -> bool:
    """Make ``folder`` current as the rows of ``batch``; False if that batch is committed already."""
    return _create_marker(spark, table, batch, folder)


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the latest committed version, or None for an empty table."""
    markers = _markers(spark, table)
    if not markers:
        return None
    return _read_text(spark, markers[max(markers)])


def write_versioned(df: DataFrame, table: str, batch: int, check: bool = True) -> bool:
    """Write ``df`` as the version of ``table`` produced by ``batch``.

    Returns False when that batch is already committed (``check=False`` skips the
    up-front lookup when the caller has just made it; the marker is still created
    only if absent).  The marker is written only after the data, so a stop midway
    leaves the previous version current.
    """
    spark = df.sparkSession
    if check and batch in committed_batches(spark, table):
        return False
    version = f"{table}/v{batch:020d}-{uuid.uuid4().hex}"
    df.write.parquet(version)
    return _create_marker(spark, table, batch, version)


_STAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_STAMPS = {"timestampFormat": f"{_STAMP}XXX", "timestampNTZFormat": _STAMP}
#: Settings under which text formats give back what was written: white space, empty text, quotes, microseconds.
LOSSLESS: dict[str, dict[str, str]] = {
    "csv": _STAMPS
    | {"escape": '"', "quoteAll": "true", "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # Quotes don't tell a null from text of the same letters, so it is a control character.
    | {"nullValue": "\x01", "multiLine": "true", "header": "false", "mode": "FAILFAST"},
    "json": _STAMPS | {"ignoreNullFields": "false", "mode": "FAILFAST"},
}
#: Text formats take several times the room of Parquet unless compressed.
_PACKED = {"csv": {"compression": "gzip"}, "json": {"compression": "gzip"}}


def write_snapshot(df: DataFrame, table: str, files: int | None = None, format: str = "parquet") -> str:
    """Replace the content of versioned ``table`` with ``df``; return the new version folder.

    Nothing is deleted: the rows land in a new version folder and a commit marker
    makes it current, so readers see exactly one copy, and a stop midway leaves
    the previous content current.  Versions are numbered in the order of their
    commits.  ``files`` sets the data file count; by default every task writes its
    own.  ``format`` names any format that Spark writes; CSV and JSON files are gzipped.
    """
    spark = df.sparkSession
    version = f"{table}/s-{uuid.uuid4().hex}"
    options = LOSSLESS.get(format, {}) | _PACKED.get(format, {})
    (df if files is None else df.repartition(files)).write.format(format).options(**options).save(version)
    while not _create_marker(spark, table, max(_markers(spark, table), default=0) + 1, version):
        pass  # another writer took that number
    return version


def read_files(spark: SparkSession, pattern: str, format: str, schema: StructType | str) -> DataFrame:
    """Files that ``write_snapshot`` wrote in ``format``, chosen by a path or file-name pattern."""
    return spark.read.format(format).schema(schema).options(**LOSSLESS.get(format, {})).load(pattern)


def read_versioned(spark: SparkSession, table: str, schema: StructType | str | None = None, format: str = "parquet") -> DataFrame:
    """Rows of the latest committed version; an empty frame of ``schema`` if none.

    ``format`` is the one it was written in.  CSV and JSON need a ``schema``.
    """
    version = current_version(spark, table)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version in {table}")
        return spark.createDataFrame([], schema)
    if format == "parquet":
        return spark.read.parquet(version)
    if schema is None:
        raise ValueError(f"{format} files don't hold their schema; pass one")
    return read_files(spark, version, format, schema)


def read_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file in ``folder``, or those that match it as a pattern."""
    return spark.read.parquet(folder)


def append_committed(df: DataFrame, table: str, batch: int, check: bool = True) -> bool:
    """Append ``df`` to an append-only ``table`` as the rows of ``batch``, once.

    Returns False and writes nothing when the batch is already committed, so a
    re-executed stream batch cannot write its rows twice.
    """
    return write_versioned(df, table, batch, check)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Union of every committed batch of an append-only table."""
    folders = [_read_text(spark, m) for m in _markers(spark, table).values()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


BATCH_COL = "_tk_batch"


def append_changes(df: DataFrame, table: str, batch: int) -> bool:
    """Append the rows that ``batch`` changed, tagged with the batch id, once.

    A change table never rewrites old rows: each batch costs only its own
    changes, and ``read_latest`` picks the newest row per key.
    """
    return write_versioned(df.withColumn(BATCH_COL, F.lit(batch).cast("long")), table, batch)


_BASES = "_bases"


def _latest_base(spark: SparkSession, table: str) -> tuple[int, str] | None:
    fs, folder = _fs(spark, f"{table}/{_BASES}")
    if not fs.exists(folder):
        return None
    found = {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("b") and name[1:].isdigit():
            found[int(name[1:])] = status.getPath().toString()
    if not found:
        return None
    upto = max(found)
    return upto, _read_text(spark, found[upto])


def read_latest(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """Newest row per key (NULL is a key value) across the committed change batches.

    Starts from the latest compacted base, if any, and reads only the change
    batches committed after it; one aggregation picks the newest row per key.
    """
    names = [f.name for f in StructType.fromDDL(schema).fields]
    values = [c for c in names if c not in keys]
    full = f"{schema}, {BATCH_COL} long"
    base = _latest_base(spark, table)
    after = -1 if base is None else base[0]
    folders = [_read_text(spark, m) for b, m in _markers(spark, table).items() if b > after]
    if base is not None:
        folders.append(base[1])
    if not folders:
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(full).parquet(*folders)
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("_tk_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_tk_v.{c}").alias(c) for c in names])


def compact_changes(spark: SparkSession, table: str, schema: str, keys: list[str]) -> int | None:
    """Fold every committed change batch into a new base; return the last batch folded.

    Readers then start from the base and skip the older change folders, so a
    long-running stream's change table stays cheap to read.  Nothing is deleted;
    a retention job may remove folders older than the latest base.
    """
    markers = _markers(spark, table)
    if not markers:
        return None
    upto = max(markers)
    base = _latest_base(spark, table)
    if base is not None and base[0] >= upto:
        return base[0]
    folder = f"{table}/base{upto:020d}-{uuid.uuid4().hex}"
    latest = read_latest(spark, table, schema, keys)
    latest.withColumn(BATCH_COL, F.lit(upto).cast("long")).write.parquet(folder)
    fs, p = _fs(spark, f"{table}/{_BASES}/b{upto:020d}")
    try:
        out = fs.create(p, False)
    except Exception as exc:
        if "FileAlreadyExists" in str(exc) or "already exists" in str(exc):
            return upto
        raise
    try:
        out.write(bytearray(folder.encode("utf-8")))
    finally:
        out.close()
    return upto


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any storage Spark can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
