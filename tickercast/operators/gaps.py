"""Missing days: news days never landed, and exchange sessions without a price bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickercast.functions.calendar import BROADCAST_CALENDAR_DAYS, trading_calendar
from tickercast.functions.time import as_date, utc_date
from tickercast.operators.search import CORPUS_LANGUAGE


def news_gap_requests(articles: DataFrame) -> DataFrame:
    """The days without news of each company, as dated search requests that the backfill job can run.

    One row per longest run of consecutive days without an article, between the company's first covered day and the
    newest covered day of any company, so that a company whose news stopped is found too. ``articles`` has ``company``
    and ``pub_date``; undated articles cover no day.
    """
    # One row per company and day is small; it is stored because its newest day is needed first.
    covered = articles.where(F.col("pub_date").isNotNull()).select(
        "company", utc_date(F.col("pub_date")).alias("day")).distinct().checkpoint()
    newest = covered.agg(F.max("day").alias("day")).first()["day"]
    after_end = F.date_add(as_date(newest), 1) if newest else F.lit(None).cast("date")
    following = F.coalesce(F.lead("day").over(Window.partitionBy("company").orderBy("day")), after_end)
    return (
        covered.select("company", F.date_add("day", 1).alias("from_date"), F.date_sub(following, 1).alias("to_date"))
        .where("from_date <= to_date").withColumn("language", F.lit(CORPUS_LANGUAGE))
    )


def price_gaps(bars: DataFrame, landed_bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """The exchange sessions that each symbol has no bar for, and whether a landed response still holds one.

    A symbol's sessions run from its first bar to the newest bar of any symbol, so that a symbol whose loads stopped is
    found too. ``landed_bars`` are the valid bars of all landed responses. Repeated bars and bars on days without a
    session change nothing.
    """
    have = bars.select("stock_symbol", "date").distinct()
    span = bars.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span["first"] is None:
        return have.withColumn("recoverable", F.lit(False))
    sessions = trading_calendar(holidays, span["first"], span["last"])
    if (span["last"] - span["first"]).days < BROADCAST_CALENDAR_DAYS:
        sessions = F.broadcast(sessions)
    listed = have.groupBy("stock_symbol").agg(F.min("date").alias("listed"))
    expected = listed.select("stock_symbol", F.explode(F.sequence("listed", as_date(span["last"]))).alias("date")).join(sessions, "date", "left_semi")
    landed = landed_bars.select("stock_symbol", "date", F.lit(True).alias("landed")).distinct()
    key = ["stock_symbol", "date"]
    return expected.join(have, key, "left_anti").join(landed, key, "left").select(
        *key, F.coalesce("landed", F.lit(False)).alias("recoverable"))


# Reference SQL; {articles} are the flattened news rows, {landed} the valid bars of landed responses.
NEWS_GAP_REQUESTS_SQL_TEMPLATE = """
WITH covered AS (SELECT DISTINCT company, CAST(timezone('UTC', pub_date) AS DATE) AS day FROM ({articles}) WHERE pub_date IS NOT NULL),
spans AS (SELECT company, min(day) AS first, (SELECT max(day) FROM covered) AS last FROM covered GROUP BY company),
missing AS (SELECT company, CAST(d AS DATE) AS day FROM spans, range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
            EXCEPT SELECT company, day FROM covered),
numbered AS (SELECT company, day, day - CAST(row_number() OVER (PARTITION BY company ORDER BY day) AS INTEGER) AS run FROM missing)
SELECT company, min(day) AS from_date, max(day) AS to_date, 'en' AS language FROM numbered GROUP BY company, run
"""

PRICE_GAPS_SQL_TEMPLATE = """
WITH spans AS (SELECT stock_symbol, min(date) AS first, (SELECT max(date) FROM price_bars) AS last FROM price_bars GROUP BY stock_symbol)
SELECT stock_symbol, CAST(d AS DATE) AS date,
       (stock_symbol, CAST(d AS DATE)) IN (SELECT (stock_symbol, date) FROM ({landed})) AS recoverable
FROM spans, range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM holidays)
  AND (stock_symbol, CAST(d AS DATE)) NOT IN (SELECT (stock_symbol, date) FROM price_bars)
"""
