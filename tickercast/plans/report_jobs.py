"""Jobs that evaluate stored forecasts against settled prices."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickercast.operators import evaluation
from tickercast.plans.panel_jobs import build_panel
from tickercast.session import fresh_dir, prepare
from tickercast.sources.tables import FORECASTS, PRICE_BARS, read_table

log = logging.getLogger(__name__)


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, FORECASTS)


def settled_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.settled_predictions(_forecasts(spark, tables_dir))


def prediction_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_errors(_forecasts(spark, tables_dir))


def error_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.error_metrics(_forecasts(spark, tables_dir))


def latest_per_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.latest_per_model(_forecasts(spark, tables_dir))


def asof_prior_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    forecasts = _forecasts(spark, tables_dir)
    return evaluation.asof_prior_day(forecasts, build_panel(spark, tables_dir))


def write_filled_snapshot(spark: SparkSession, forecasts: DataFrame, bars: DataFrame,
                          out_path: str) -> tuple[DataFrame, int]:
    """Write the predictions with actuals filled in as a new snapshot at ``out_path``.

    ``out_path`` must not be where ``forecasts`` is read from. Writing the same
    snapshot again replaces it, so a rerun gives the same table. Returns the
    snapshot and the number of values filled, counted while it is written.
    """
    filled = evaluation.fill_true_values(forecasts, bars)
    counter = Observation("filled_true_values")
    (filled.observe(counter, F.sum(F.col("filled").cast("long")).alias("n_filled"))
     .drop("filled").write.mode("overwrite").parquet(out_path))
    n_filled = counter.get.get("n_filled") or 0
    return spark.read.parquet(out_path), int(n_filled)


def fill_true_values_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    forecasts = _forecasts(spark, tables_dir)
    bars = read_table(spark, tables_dir, PRICE_BARS)
    snapshot, n_filled = write_filled_snapshot(spark, forecasts, bars,
                                               out_path or fresh_dir(spark, "predictions"))
    log.info("filled %d true values", n_filled)
    return snapshot


def build_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_report(_forecasts(spark, tables_dir), build_panel(spark, tables_dir))


def prediction_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_report(spark, tables_dir)


def direction_verdict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.direction_verdict(build_report(spark, tables_dir))


def direction_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.direction_accuracy(build_report(spark, tables_dir))


def sentiment_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.sentiment_extent(build_report(spark, tables_dir))


def busiest_company(forecasts: DataFrame) -> str | None:
    """The ticker with the most settled forecasts (ties to the smallest name)."""
    row = (evaluation.settled_predictions(forecasts).groupBy("company").count()
           .orderBy(F.col("count").desc(), F.col("company")).first())
    return row["company"] if row else None


def company_history_job(spark: SparkSession, tables_dir: str, company: str | None = None) -> DataFrame:
    """Report rows of ``company``; by default the ticker with the most settled forecasts."""
    if company is None:
        company = busiest_company(_forecasts(spark, tables_dir)) or "AAPL"
    return evaluation.company_history(build_report(spark, tables_dir), company)


def latest_summary_job(spark: SparkSession, tables_dir: str,
                       companies: Sequence[str] | None = None) -> DataFrame:
    """Newest report row per company; by default every company of the forecasts."""
    forecasts = _forecasts(spark, tables_dir)
    if companies is None:
        wanted = forecasts.select("company").distinct()
    else:
        wanted = spark.createDataFrame([(c,) for c in companies], "company string")
    return evaluation.latest_summary(build_report(spark, tables_dir), wanted)


BUSIEST_COMPANY_SQL = """
SELECT company FROM forecasts
WHERE model_name IS NOT NULL AND company IS NOT NULL AND date IS NOT NULL
  AND predicted_value IS NOT NULL AND true_value IS NOT NULL
GROUP BY company ORDER BY count(*) DESC, company LIMIT 1
"""

COMPANY_HISTORY_SQL_TEMPLATE = f"""
SELECT * FROM ({{report}}) WHERE company = ({BUSIEST_COMPANY_SQL}) ORDER BY date DESC
"""
