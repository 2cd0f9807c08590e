"""The training job, its calendar and forecast shaping, and the walk-forward replay."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickercast.functions.calendar import attach_next_session, default_range, trading_calendar
from tickercast.functions.time import utc_date, utc_midnight
from tickercast.operators import backtest, features, prototype, regression
from tickercast.plans.panel_jobs import build_panel, freshness_gate, stored_panel
from tickercast.plans.run_dates import TRAINING_START, replay_as_of, to_date
from tickercast.schemas import FEATURES, PREDICTION_SCHEMA, SCALED_FEATURES
from tickercast.session import fresh_dir, prepare
from tickercast.sources import typed_tables
from tickercast.sources.tables import HOLIDAYS, MODEL_STORE, NEWS_ARTICLES, PRICE_BARS, read_table

log = logging.getLogger(__name__)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, name)


def trading_calendar_job(spark: SparkSession, tables_dir: str, from_date=None, to_date_=None,
                         as_of=None) -> DataFrame:
    """Sessions between two dates; by default seven days either side of ``as_of``."""
    holidays = _read(spark, tables_dir, HOLIDAYS)
    if from_date is None or to_date_ is None:
        if as_of is None:
            as_of = replay_as_of(_read(spark, tables_dir, PRICE_BARS))
        lo, hi = default_range(to_date(as_of))
        from_date = from_date or lo
        to_date_ = to_date_ or hi
    return trading_calendar(holidays, from_date, to_date_)


def next_trading_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each UTC day with news, the first session strictly after it."""
    news = _read(spark, tables_dir, NEWS_ARTICLES)
    days = news.where(F.col("pub_date").isNotNull()).select(utc_date(F.col("pub_date")).alias("day")).distinct()
    return attach_next_session(days, "day", _read(spark, tables_dir, HOLIDAYS)).select("day", "next_session")


def prediction_rows(predictions: DataFrame, holidays: DataFrame, bounds=None) -> DataFrame:
    """Shape ``company, pub_date, predicted_value`` as predictions-table rows for the next session.

    ``bounds`` are the first and last possible ``pub_date``, when known.
    """
    dated = attach_next_session(predictions, "pub_date", holidays, bounds=bounds)
    return dated.select(
        F.concat(F.col("company"), F.lit("_"), F.date_format("pub_date", "yyyy-MM-dd")).alias("model_name"),
        "company",
        utc_midnight(F.col("next_session")).alias("date"),
        "predicted_value",
        F.lit(None).cast("double").alias("true_value"),
    )


def prediction_rows_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    preds = regression.predict_next_close(stored_panel(spark, tables_dir), from_date)
    newest = replay_as_of(_read(spark, tables_dir, PRICE_BARS)) - dt.timedelta(days=1)
    return prediction_rows(preds, _read(spark, tables_dir, HOLIDAYS), bounds=(to_date(from_date), newest))


def pooled_forecast_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START) -> DataFrame:
    """Next-session forecasts of every company, newly listed ones included, from one shared model."""
    frame = features.model_frame(build_panel(spark, tables_dir), from_date).checkpoint(eager=True)
    dated = attach_next_session(regression.pooled_forecast(frame), "pub_date", _read(spark, tables_dir, HOLIDAYS))
    return dated.select("company", utc_midnight(F.col("next_session")).alias("date"), "predicted_value", "n_train")


def model_table_rows(frame: DataFrame, models: DataFrame) -> DataFrame:
    """Fitted models with the means and scales used to standardise their inputs."""
    stats = frame.where("is_score").select(
        "company",
        F.array(F.lit(0.0), F.lit(0.0), *[F.col(f"mean_{c}") for c in SCALED_FEATURES]).alias("means"),
        F.array(F.lit(1.0), F.lit(1.0), *[F.col(f"scale_{c}") for c in SCALED_FEATURES]).alias("scales"),
    )
    return models.join(stats, "company").select(
        "company", F.col("model_date").alias("date"), F.lit(None).cast("string").alias("model_name"),
        F.array(*[F.lit(f) for f in FEATURES]).alias("features"), "means", "scales", "coefficients",
        "intercept", "n_train")


def upsert_predictions(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Write prediction rows keyed on model name, replacing a rerun's rows instead of repeating them.

    The table is laid out by the forecast session; only touched sessions are rewritten.
    """
    rows = rows.withColumn("session", utc_date(F.col("date")))
    existing = typed_tables.read_if_exists(spark, table_path)
    if existing is None:
        merged = rows
    else:
        touched = existing.join(rows.select("session").distinct(), "session", "left_semi")
        kept = touched.join(rows.select("model_name"), "model_name", "left_anti")
        merged = kept.unionByName(rows.select(*kept.columns)).checkpoint(eager=True)
    (merged.hint("rebalance", "session").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session").parquet(table_path))


def train_and_predict(spark: SparkSession, panel: DataFrame, holidays: DataFrame, as_of, from_date,
                      predictions_path: str, models_path: str) -> DataFrame:
    """Gate, build features, fit per company, forecast the next session, store forecasts and models.

    Returns the forecast rows, or no rows when the panel is not fresh.
    """
    gate = freshness_gate(panel, as_of).first()
    if not gate["fresh"]:
        log.info("panel not fresh as of %s (latest %s); nothing to do", as_of, gate["latest_date"])
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    frame = features.model_frame(panel, from_date).checkpoint(eager=True)
    models = regression.fit_from_frame(frame).checkpoint(eager=True)
    bounds = (to_date(from_date), to_date(as_of))
    preds = prediction_rows(regression.predict_from_frame(frame, models), holidays, bounds).checkpoint(eager=True)
    upsert_predictions(spark, preds, predictions_path)
    typed_tables.write_models(spark, model_table_rows(frame, models), models_path)
    return preds


def train_and_predict_job(spark: SparkSession, tables_dir: str, as_of=None, from_date=TRAINING_START,
                          predictions_path: str | None = None, models_path: str | None = None) -> DataFrame:
    panel = build_panel(spark, tables_dir)
    bars = _read(spark, tables_dir, PRICE_BARS)
    as_of = to_date(as_of) if as_of is not None else replay_as_of(bars)
    return train_and_predict(spark, panel, _read(spark, tables_dir, HOLIDAYS), as_of, from_date,
                             predictions_path or fresh_dir(spark, "predictions"),
                             models_path or fresh_dir(spark, "models"))


def walk_forward_backtest_job(spark: SparkSession, tables_dir: str, from_date=TRAINING_START,
                              start=None, end=None) -> DataFrame:
    """Forecast history over every session from ``start`` (default ``from_date``) to ``end``
    (default the newest bar date)."""
    panel = stored_panel(spark, tables_dir)
    if end is None:
        end = replay_as_of(_read(spark, tables_dir, PRICE_BARS)) - dt.timedelta(days=1)
    start = start or from_date
    return backtest.walk_forward(panel, _read(spark, tables_dir, HOLIDAYS), from_date, start, end)


def incremental_fit_job(spark: SparkSession, tables_dir: str, eta: float = prototype.DEFAULT_ETA) -> DataFrame:
    return prototype.incremental_fit(_read(spark, tables_dir, MODEL_STORE), _read(spark, tables_dir, PRICE_BARS), eta)


def prototype_mae_job(spark: SparkSession, tables_dir: str, eta: float = prototype.DEFAULT_ETA) -> DataFrame:
    """In-sample error of each company's prototype after its gradient step on the later bars."""
    return prototype.prototype_mae(_read(spark, tables_dir, MODEL_STORE), _read(spark, tables_dir, PRICE_BARS), eta)


# Sessions seven days either side of the replayed run date (the day after the newest bar).
TRADING_CALENDAR_REPLAY_SQL = """
WITH run AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS DATE) AS as_of FROM price_bars)
SELECT CAST(d AS DATE) AS date
FROM range((SELECT as_of FROM run) - INTERVAL 7 DAY, (SELECT as_of FROM run) + INTERVAL 8 DAY, INTERVAL 1 DAY) t(d)
WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT date FROM holidays)
"""
