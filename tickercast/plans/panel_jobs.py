"""Jobs that read the clean tables and build the daily panel and features.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; the caller decides when to run it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.operators import dedup, features, panel, regression
from tickercast.plans.run_dates import TRAINING_START, replay_as_of, to_date
from tickercast.session import prepare
from tickercast.sources.tables import NEWS_ARTICLES, PRICE_BARS, read_table


def _inputs(spark: SparkSession, tables_dir: str):
    prepare(spark)
    return read_table(spark, tables_dir, NEWS_ARTICLES), read_table(spark, tables_dir, PRICE_BARS)


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    news, bars = _inputs(spark, tables_dir)
    return panel.panel_keep_prices(news, bars)


def stored_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily panel computed once and kept in the shared checkpoint folder.

    For jobs that read the panel twice (a fit and the rows it scores, or
    forecasts and the closes they are checked against): without it, the news
    dedup and daily means behind the panel would run once per use. The panel
    has one row per company and session, far smaller than the news it
    summarises.
    """
    return build_panel(spark, tables_dir).checkpoint(eager=True)


def dedup_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    news, _ = _inputs(spark, tables_dir)
    return dedup.dedup_news(news)


def dedup_stocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, bars = _inputs(spark, tables_dir)
    return dedup.dedup_stocks(bars)


def daily_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    news, _ = _inputs(spark, tables_dir)
    return panel.daily_sentiment(news)


def panel_keep_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    news, bars = _inputs(spark, tables_dir)
    return panel.panel_keep_news(news, bars)


def panel_keep_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_panel(spark, tables_dir)


def daily_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialise the panel, register it as ``daily_panel`` and return it newest first."""
    published = panel.publish_panel(spark, build_panel(spark, tables_dir))
    return panel.newest_first(published)


def scan_by_company_job(spark: SparkSession, tables_dir: str,
                        companies: Sequence[str] = ()) -> DataFrame:
    """Panel rows of the listed tickers; an empty list means all."""
    rows = build_panel(spark, tables_dir)
    if companies:
        rows = rows.where(F.col("company").isin(list(companies)))
    return rows


def freshness_gate(daily_panel: DataFrame, as_of) -> DataFrame:
    """One row: whether the newest panel date is the day before ``as_of``."""
    as_of_col = F.lit(str(to_date(as_of))).cast("date")
    latest = daily_panel.agg(F.max("pub_date").alias("latest_date"))
    fresh = F.coalesce(F.col("latest_date") == F.date_sub(as_of_col, 1), F.lit(False))
    return latest.select(as_of_col.alias("as_of"), "latest_date", fresh.alias("fresh"))


def freshness_gate_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    news, bars = _inputs(spark, tables_dir)
    as_of = to_date(as_of) if as_of is not None else replay_as_of(bars)
    return freshness_gate(panel.panel_keep_prices(news, bars), as_of)


def validate_dates(rows: DataFrame, strict: bool, rejected_path: str | None = None) -> DataFrame:
    """Rows with a valid ``pub_date``.

    Strict mode looks for a null date at once and raises ``ValueError`` if there is one, whichever columns
    the caller reads later. Otherwise the null-date
    rows are written to ``rejected_path`` (when given) and left out.
    """
    if strict:
        if not rows.where(F.col("pub_date").isNull()).isEmpty():
            raise ValueError("panel row with a null pub_date")
        return rows
    if rejected_path is not None:
        rows.where(F.col("pub_date").isNull()).write.mode("append").parquet(rejected_path)
    return rows.where(F.col("pub_date").isNotNull())


def validate_dates_job(spark: SparkSession, tables_dir: str, strict: bool = False,
                       rejected_path: str | None = None) -> DataFrame:
    from tickercast.session import fresh_dir

    news, bars = _inputs(spark, tables_dir)
    if rejected_path is None and not strict:
        rejected_path = fresh_dir(spark, "rejected-panel-dates")
    return validate_dates(panel.panel_keep_news(news, bars), strict, rejected_path)


def date_cutoff_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return features.date_cutoff(build_panel(spark, tables_dir), from_date)


def next_close_target_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return features.next_close_target(build_panel(spark, tables_dir), from_date)


def fill_sentiment_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return features.fill_sentiment(build_panel(spark, tables_dir), from_date)


def rolling_average_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START,
                        n: int = features.DEFAULT_ROLLING_WINDOW) -> DataFrame:
    return features.rolling_average(build_panel(spark, tables_dir), from_date, n=n)


def standardize_features_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return features.standardize_features(build_panel(spark, tables_dir), from_date)


def train_score_split_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return features.train_score_split(build_panel(spark, tables_dir), from_date)


def fit_per_company_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return regression.fit_per_company(build_panel(spark, tables_dir), from_date)


def predict_next_close_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return regression.predict_next_close(stored_panel(spark, tables_dir), from_date)


def training_mae_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    return regression.training_mae(stored_panel(spark, tables_dir), from_date)


# Reference SQL for the panel-side jobs, over views named after the tables.
# The run date is replayed from the tables: the day after the newest bar.
FRESHNESS_GATE_SQL = """
WITH run AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM price_bars)
SELECT (SELECT as_of FROM run) AS as_of, max(pub_date) AS latest_date,
       coalesce(max(pub_date) = CAST((SELECT as_of FROM run) - INTERVAL 1 DAY AS DATE), false) AS fresh
FROM ({panel})
"""

VALIDATE_DATES_SQL_TEMPLATE = "SELECT * FROM ({panel}) WHERE pub_date IS NOT NULL"
