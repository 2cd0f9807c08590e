"""The whole daily order as one job.

Land news and price responses, register new payloads in the ledger, clean and
score pending news, load new price bars, fill settled actuals, rebuild the
daily panel, then train and forecast. Tables that change in place (ledger,
predictions) are written as new snapshots for the run date; the caller points
the next run at them. Each step reads what the previous one wrote, so a
failed run is resumed by rerunning the same day: landing appends only ids it
has not stored, bars are added only for (symbol, date) keys the clean table
lacks, the run-date snapshots are replaced, and forecasts and models replace
their run's rows. The one exception is cleaning, whose append may repeat
articles of a run that failed after it; such repeats are exact copies, which
the news dedup in front of the panel removes.

Work per run grows with that run's landing, not with the history: bars come
from the price payloads just landed, and a session missed earlier is added
as soon as any later payload lists it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickercast.operators import panel
from tickercast.plans import ingest_jobs, news_jobs, report_jobs, training_jobs
from tickercast.plans.run_dates import TRAINING_START, to_date
from tickercast.schemas import LEDGER_SCHEMA
from tickercast.session import prepare
from tickercast.sources import ledger, typed_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Locations of the pipeline's tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def snapshot(self, name: str, as_of: dt.date) -> str:
        return self.path(f"{name}/as_of={as_of.isoformat()}")


def _count(df: DataFrame) -> int:
    return df.count()


def daily_refresh(spark: SparkSession, warehouse: Warehouse, news_landing: str, price_landing: str,
                  holidays: DataFrame, lexicon: DataFrame, previous_ledger: str, previous_predictions: str,
                  as_of, from_date=TRAINING_START) -> DataFrame:
    """Run one day and return ``step, rows`` for each step."""
    prepare(spark)
    as_of = to_date(as_of)
    for name, previous in (("ledger", previous_ledger), ("predictions_settled", previous_predictions)):
        if previous.rstrip("/") == warehouse.snapshot(name, as_of):
            raise ValueError(f"the previous {name} must not be this run's own snapshot: {previous}")
    report: list[tuple[str, int]] = []

    accepted_news, _ = ingest_jobs.ingest_news_files(spark, news_landing, warehouse.path("raw_news"),
                                                     warehouse.path("news_quarantine"))
    report.append(("land news", _count(accepted_news)))
    accepted_prices, _ = ingest_jobs.ingest_stock_files(spark, price_landing, warehouse.path("raw_stocks"),
                                                        warehouse.path("price_quarantine"))
    report.append(("land prices", _count(accepted_prices)))

    raw_news = spark.read.parquet(warehouse.path("raw_news"))
    current = typed_tables.read_if_exists(spark, previous_ledger, LEDGER_SCHEMA)
    if current is None:
        current = spark.createDataFrame([], LEDGER_SCHEMA)
    registered = ledger.unregistered_ids(raw_news, current).checkpoint(eager=True)
    report.append(("register", _count(registered)))
    with_new = current.unionByName(registered)

    cleaned = news_jobs.clean_news(spark, raw_news, with_new, lexicon, warehouse.path("clean_news"),
                                   warehouse.snapshot("ledger", as_of))
    report.append(("clean news", _count(cleaned)))

    loaded = ingest_jobs.load_missing_bars(spark, accepted_prices, warehouse.path("price_bars"),
                                           warehouse.snapshot("rejected_bars", as_of))
    report.append(("load bars", _count(loaded)))

    bars = spark.read.parquet(warehouse.path("price_bars"))
    _, n_filled = report_jobs.write_filled_snapshot(spark, spark.read.parquet(previous_predictions), bars,
                                                    warehouse.snapshot("predictions_settled", as_of))
    report.append(("fill actuals", n_filled))

    news = spark.read.parquet(warehouse.path("clean_news"))
    daily = panel.publish_panel(spark, panel.panel_keep_prices(news, bars))
    report.append(("rebuild panel", _count(daily)))

    forecasts = training_jobs.train_and_predict(spark, daily, holidays, as_of, from_date,
                                                warehouse.path("predictions_new"), warehouse.path("models"))
    report.append(("train and predict", _count(forecasts)))
    for step, n in report:
        log.info("%s: %d", step, n)
    return spark.createDataFrame(report, "step string, rows bigint")
