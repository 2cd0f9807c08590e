"""Daily sentiment and the daily panel of prices and sentiment.

The panel joins the mean sentiment of each company and UTC day to the
deduplicated price bar of the same symbol and date. Both sides are laid out by
(ticker, day) before the join, so the join itself adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.operators.dedup import DEDUP_NEWS_SQL, DEDUP_STOCKS_SQL, dedup_news_by_day, dedup_stocks
from tickercast.schemas import PANEL_COLUMNS

PANEL_VIEW = "daily_panel"


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Mean title and description score per company and UTC day of deduplicated news.

    Null scores are skipped and zeros count; a null company or day is a group.
    """
    return (
        dedup_news_by_day(news)
        .groupBy("company", "day")
        .agg(F.avg("score_description").alias("avg_score_description"),
             F.avg("score_title").alias("avg_score_title"))
        .select("company", F.col("day").alias("pub_date"), "avg_score_description", "avg_score_title")
    )


def _sides(news: DataFrame, bars: DataFrame):
    daily = daily_sentiment(news).withColumnRenamed("pub_date", "day")
    prices = dedup_stocks(bars)
    cond = (prices["stock_symbol"] == daily["company"]) & (prices["date"] == daily["day"])
    return daily, prices, cond


def panel_keep_prices(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Every deduplicated bar, with that day's mean sentiment where there is news."""
    daily, prices, cond = _sides(news, bars)
    joined = prices.join(daily, cond, "left")
    return joined.select(
        daily["avg_score_description"], daily["avg_score_title"],
        prices["stock_symbol"].alias("company"), prices["date"].alias("pub_date"),
        prices["open"], prices["high"], prices["low"], prices["close"], prices["volume"],
    )


def panel_keep_news(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Every news day; keys and prices come from the matching bar, so unmatched days get nulls."""
    daily, prices, cond = _sides(news, bars)
    joined = daily.join(prices, cond, "left")
    return joined.select(
        daily["avg_score_description"], daily["avg_score_title"],
        prices["stock_symbol"].alias("company"), prices["date"].alias("pub_date"),
        prices["open"], prices["high"], prices["low"], prices["close"], prices["volume"],
    )


def publish_panel(spark: SparkSession, panel: DataFrame, name: str = PANEL_VIEW) -> DataFrame:
    """Materialise the panel once and register it under ``name``.

    The checkpoint is written to the shared checkpoint folder, so every later
    job of the run reads the same rows, and the lineage back to the raw tables
    is cut: a lost executor recomputes from the checkpoint, not from the news.
    """
    from tickercast.session import checkpoint_root

    checkpoint_root(spark)
    stored = panel.select(*PANEL_COLUMNS).checkpoint(eager=True)
    stored.createOrReplaceTempView(name)
    return spark.table(name)


def newest_first(panel: DataFrame) -> DataFrame:
    return panel.orderBy(F.col("pub_date").desc())


DAILY_SENTIMENT_SQL = f"""
SELECT company, CAST(timezone('UTC', pub_date) AS DATE) AS pub_date,
       avg(score_description) AS avg_score_description, avg(score_title) AS avg_score_title
FROM ({DEDUP_NEWS_SQL})
GROUP BY ALL
"""

PANEL_KEEP_PRICES_SQL = f"""
SELECT d.avg_score_description, d.avg_score_title, s.stock_symbol AS company, s.date AS pub_date,
       s.open, s.high, s.low, s.close, s.volume
FROM ({DEDUP_STOCKS_SQL}) s
LEFT JOIN ({DAILY_SENTIMENT_SQL}) d ON s.stock_symbol = d.company AND s.date = d.pub_date
"""

PANEL_KEEP_NEWS_SQL = f"""
SELECT d.avg_score_description, d.avg_score_title, s.stock_symbol AS company, s.date AS pub_date,
       s.open, s.high, s.low, s.close, s.volume
FROM ({DAILY_SENTIMENT_SQL}) d
LEFT JOIN ({DEDUP_STOCKS_SQL}) s ON s.stock_symbol = d.company AND s.date = d.pub_date
"""

DAILY_PANEL_SQL = PANEL_KEEP_PRICES_SQL + "ORDER BY pub_date DESC\n"
