"""Column expressions: text splitting and cleaning, number parsing, calendar values.

All of them are built from Spark's JVM functions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from tablekit.functions.calendar import (
    epoch_date,
    strict_utc_date,
    strict_utc_timestamp,
    utc_today,
)
from tablekit.functions.strings import (
    drop_final_cr,
    remove_chars,
    split_keep_empty,
    split_drop_trailing,
    strip_white,
)

__all__ = [
    "drop_final_cr",
    "epoch_date",
    "remove_chars",
    "split_drop_trailing",
    "split_keep_empty",
    "strict_utc_date",
    "strict_utc_timestamp",
    "strip_white",
    "utc_today",
]
