"""Exchange sessions: weekdays that are not listed holidays.

Holidays are an input table (``date, name``); callers add one-off closures to
it. Calendars here span a date range, so their size is known from the range
before they are built and broadcasting them is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickercast.functions.time import as_date

# Calendars up to this many days are broadcast to the tasks that look dates up.
BROADCAST_CALENDAR_DAYS = 200_000


def is_weekday(d: Column) -> Column:
    return F.dayofweek(d).between(2, 6)


def dates_between(spark: SparkSession, from_date, to_date) -> DataFrame:
    """One row per date of the inclusive range, as column ``date``."""
    return spark.range(1).select(F.explode(F.sequence(as_date(from_date), as_date(to_date))).alias("date"))


def trading_calendar(holidays: DataFrame, from_date, to_date) -> DataFrame:
    """Sessions in the inclusive range: Monday to Friday and not a holiday."""
    spark = holidays.sparkSession
    days = dates_between(spark, from_date, to_date).where(is_weekday(F.col("date")))
    closed = holidays.select("date").distinct()
    return days.join(F.broadcast(closed) if _small(holidays) else closed, "date", "left_anti")


def default_range(as_of) -> tuple[dt.date, dt.date]:
    """Seven days either side of ``as_of``."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return d - dt.timedelta(days=7), d + dt.timedelta(days=7)


def _small(holidays: DataFrame) -> bool:
    return holidays.count() <= BROADCAST_CALENDAR_DAYS


def next_session_table(holidays: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``(day, next_session)`` for every date from ``first_day`` to ``last_day``.

    The next session strictly after ``day``: a session day moves forward too.
    The lookup table is built far enough past ``last_day`` that every day finds
    a session: any 7 consecutive days hold 5 weekdays, so ``7 * (H + 1)`` days
    hold a session even if all ``H`` holidays fall there.
    """
    spark = holidays.sparkSession
    n_holidays = holidays.select("date").distinct().count()
    horizon = last_day + dt.timedelta(days=7 * (n_holidays + 1))
    sessions = trading_calendar(holidays, first_day, horizon).withColumn("is_session", F.lit(True))
    days = dates_between(spark, first_day, horizon).join(sessions, "date", "left")
    # The range is a calendar span, not data, so one ordered pass over it is cheap.
    ahead = Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("is_session"), F.col("date"))).over(ahead)
    table = days.select(F.col("date").alias("day"), nxt.alias("next_session"))
    return table.where(F.col("day") <= as_date(last_day))


def attach_next_session(df: DataFrame, day_col: str, holidays: DataFrame, out_col: str = "next_session",
                        bounds: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """``df`` with the first session strictly after ``day_col``; null days get null.

    ``bounds`` (first and last possible day) spare a pass over ``df`` to find
    them, which matters when ``df`` is expensive to compute; days outside the
    bounds get null.
    """
    if bounds is None:
        row = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).first()
        bounds = (row["lo"], row["hi"])
    lo, hi = bounds
    if lo is None:
        return df.withColumn(out_col, F.lit(None).cast("date"))
    lo = lo if isinstance(lo, dt.date) else dt.date.fromisoformat(str(lo))
    hi = hi if isinstance(hi, dt.date) else dt.date.fromisoformat(str(hi))
    table = next_session_table(holidays, lo, hi)
    span = (hi - lo).days + 1
    table = table.withColumnRenamed("day", "_day").withColumnRenamed("next_session", out_col)
    if span <= BROADCAST_CALENDAR_DAYS:
        table = F.broadcast(table)
    return df.join(table, df[day_col] == table["_day"], "left").drop("_day")


TRADING_CALENDAR_SQL_TEMPLATE = """
SELECT CAST(d AS DATE) AS date FROM range(DATE '{from_date}', DATE '{to_date}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM holidays)
"""

NEXT_TRADING_DAY_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', pub_date) AS DATE) AS day FROM news_articles
              WHERE pub_date IS NOT NULL),
cal AS (SELECT CAST(d AS DATE) AS s FROM range((SELECT min(day) FROM days),
                                               (SELECT max(day) FROM days) + INTERVAL 400 DAY, INTERVAL 1 DAY) t(d)
        WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM holidays))
SELECT day, (SELECT min(s) FROM cal WHERE s > day) AS next_session FROM days
"""
