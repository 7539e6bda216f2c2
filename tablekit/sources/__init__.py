"""Readers and writers: text folders, CSV, JSON lines, Parquet, inline rows, RDDs."""

from tablekit.sources.files import (
    read_csv_declared,
    read_csv_inferred,
    read_csv_raw,
    read_json_lines,
    read_text_folder,
)
from tablekit.sources.memory import inline_table, rdd_roundtrip
from tablekit.sources.tables import (
    read_parquet_folder,
    read_versioned,
    write_snapshot,
    write_versioned,
)

__all__ = [
    "inline_table",
    "rdd_roundtrip",
    "read_csv_declared",
    "read_csv_inferred",
    "read_csv_raw",
    "read_json_lines",
    "read_parquet_folder",
    "read_text_folder",
    "read_versioned",
    "write_snapshot",
    "write_versioned",
]
