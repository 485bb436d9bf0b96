"""Time helpers that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session's zone.

    Pure integer arithmetic on epoch seconds, so it stays inside generated code.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))
