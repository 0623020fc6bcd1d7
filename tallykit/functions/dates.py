"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
