"""Keep one row per key, with a deterministic survivor.

Re-fetches and reloads repeat rows in the clean tables. Each dedup keeps the
first row of its key under an explicit order on the remaining columns, so the
result does not depend on partitioning or arrival order. ``row_number() == 1``
lets Catalyst plan a partial group limit before the shuffle, which drops most
exact repeats map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickercast.functions.time import utc_date

NEWS_KEY = ["pub_date", "title", "url", "source_name", "company"]
NEWS_TIEBREAK = ["author", "description", "score_description", "score_title"]
NEWS_COLUMNS = ["company", "pub_date", "title", "url", "source_name", "author",
                "description", "score_title", "score_description"]

STOCK_KEY = ["stock_symbol", "date"]
STOCK_TIEBREAK = ["open", "high", "low", "close", "volume"]
STOCK_COLUMNS = ["stock_symbol", "date", "open", "high", "low", "close", "volume"]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal), the first by ``order`` ascending, nulls last."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_news(news: DataFrame) -> DataFrame:
    """One clean-news row per (pub_date, title, url, source_name, company)."""
    return first_per_key(news, NEWS_KEY, NEWS_TIEBREAK).select(*NEWS_COLUMNS)


def dedup_news_by_day(news: DataFrame) -> DataFrame:
    """``dedup_news`` plus a ``day`` column (the UTC day of ``pub_date``).

    The day is a function of ``pub_date``, so adding it to the key changes
    nothing. The shuffle hashes on the whole article key, never on a coarser
    (company, day): a news storm about one ticker on one day spreads over its
    distinct articles, and a partial group limit before the shuffle collapses
    repeated copies map-side, so no task receives a hot group whole. Callers
    aggregate per (company, day) afterwards, from narrow columns, with a
    map-side partial aggregate.
    """
    with_day = news.withColumn("day", utc_date(F.col("pub_date")))
    return first_per_key(with_day, NEWS_KEY + ["day"], NEWS_TIEBREAK)


def dedup_stocks(bars: DataFrame) -> DataFrame:
    """One price bar per (stock_symbol, date)."""
    return first_per_key(bars, STOCK_KEY, STOCK_TIEBREAK).select(*STOCK_COLUMNS)


DEDUP_NEWS_SQL = """
SELECT company, pub_date, title, url, source_name, author, description, score_title, score_description
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pub_date, title, url, source_name, company
    ORDER BY author ASC NULLS LAST, description ASC NULLS LAST,
             score_description ASC NULLS LAST, score_title ASC NULLS LAST) AS rn
  FROM news_articles)
WHERE rn = 1
"""

DEDUP_STOCKS_SQL = """
SELECT stock_symbol, date, open, high, low, close, volume
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY stock_symbol, date
    ORDER BY open ASC NULLS LAST, high ASC NULLS LAST, low ASC NULLS LAST,
             close ASC NULLS LAST, volume ASC NULLS LAST) AS rn
  FROM price_bars)
WHERE rn = 1
"""
