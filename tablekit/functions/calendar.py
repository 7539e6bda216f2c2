"""Calendar values from timestamp text, independent of the session time zone.

A sale time is readable when it matches ``yyyy-MM-dd HH:mm:ss`` exactly and names a
real calendar time.  It is read as UTC by appending an explicit offset, so the result
does not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utc_timestamp(c) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text read as UTC; NULL when unreadable."""
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(STRICT_DATETIME), parsed)


def strict_utc_date(c) -> Column:
    """UTC calendar date of a readable sale time; NULL when unreadable."""
    c = _col(c)
    return F.when(strict_utc_timestamp(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def epoch_date(epoch_seconds) -> Column:
    """UTC date of whole epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(epoch_seconds) / F.lit(86400)).cast("int"))


def utc_today() -> Column:
    """Today's date in UTC, whatever the session time zone."""
    return epoch_date(F.unix_seconds(F.current_timestamp()))
