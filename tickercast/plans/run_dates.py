"""Run parameters shared by the jobs.

A daily run is described by ``as_of``, the UTC date on which it runs. When a
caller gives none, the jobs replay the tables as of the day after their newest
loaded session, which is what a run right after the last price load sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First day of training history used by the training job.
TRAINING_START = dt.date(2024, 8, 2)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def replay_as_of(bars: DataFrame) -> dt.date:
    """The day after the newest bar date; today (UTC) when there are no bars."""
    newest = bars.agg(F.max("date").alias("d")).first()["d"]
    if newest is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return newest + dt.timedelta(days=1)
