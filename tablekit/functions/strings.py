"""Text splitting and cleaning as Column expressions.

Two split flavours are offered because line formats disagree on trailing empties:

* ``split_keep_empty`` keeps every empty piece, like SQL ``split`` or Python
  ``str.split(sep)``: ``'a,1,'`` has three pieces and ``''`` has one.
* ``split_drop_trailing`` drops empty pieces at the end, like the JVM's
  ``String.split``: ``'a,1,'`` has two pieces, ``''`` has one empty piece and
  ``',,'`` has none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_final_cr(c) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_keep_empty(c, sep: str) -> Column:
    """Split at every literal ``sep``, keeping all empty pieces; ``''`` gives ``['']``."""
    c = _col(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, re.escape(sep), -1))


def split_drop_trailing(c, sep: str) -> Column:
    """Split at every literal ``sep`` and drop the empty pieces at the end."""
    c = _col(c)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{pattern})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def strip_white(c) -> Column:
    """Remove leading and trailing Unicode white space (any White_Space character)."""
    return F.regexp_replace(_col(c), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def remove_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")
