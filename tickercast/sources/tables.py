"""Reading the pipeline's Parquet tables by name.

Every table lives at ``{tables_dir}/{name}.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_NEWS = "raw_news"
NEWS_LEDGER = "news_ledger"
NEWS_ARTICLES = "news_articles"
RAW_STOCKS = "raw_stocks"
PRICE_BARS = "price_bars"
FORECASTS = "forecasts"
MODEL_STORE = "model_store"
SEARCH_REQUESTS = "search_requests"
LEXICON = "lexicon"
HOLIDAYS = "holidays"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
