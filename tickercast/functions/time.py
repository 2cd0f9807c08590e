"""Time-zone independent date and timestamp expressions.

The pipeline defines days in UTC. These expressions work on the instant
itself, so they give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86_400))


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    return F.lit(str(value)).cast("date")


# The one publication-time format the news feed promises, e.g. 2024-09-03T10:00:00Z.
PUBLISHED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_published_at(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` strictly as a UTC instant, else null.

    Fractional seconds, offsets, unpadded fields and impossible dates or times
    give null. The offset is spelled out as +00:00 so the result does not depend
    on the session time zone.
    """
    parsed = F.try_to_timestamp(
        F.concat(F.substring(text, 1, 19), F.lit("+00:00")),
        F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"),
    )
    return F.when(text.rlike(PUBLISHED_AT_PATTERN), parsed)
