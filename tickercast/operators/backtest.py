"""Walk-forward replay of the training job in one ordered pass per company.

Replaying training for every past session d naively multiplies the panel by
the number of sessions. Instead, observe that for run d the scored row of a
company is its last row on or before d, and its training rows are exactly the
earlier rows: their targets (the next row's close) and trailing means are the
same as in the full panel. So each company's rows are read once in order,
with one small triangular factor (``least_squares``) that grows by a row at a
time. What it holds before row r is the fit for run dates from r until the
company's next row.

The same factor also answers for models that use only some of the features,
which is how ``sentiment_ablation`` compares forecasts with and without news.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickercast.functions.calendar import BROADCAST_CALENDAR_DAYS, attach_next_session, trading_calendar
from tickercast.functions.time import as_date, utc_midnight
from tickercast.operators import least_squares
from tickercast.operators.features import DEFAULT_ROLLING_WINDOW, date_cutoff, rolling_mean_expr
from tickercast.plans.run_dates import to_date
from tickercast.schemas import FEATURES, SCALED_FEATURES, SENTIMENT_FEATURES

FORECAST_SCHEMA = "company string, pub_date date, next_pub_date date, close double, forecasts array<double>"


def ordered_rows(panel: DataFrame, from_date, end, n: int) -> DataFrame:
    """Each company's rows in order, with features, the scales of the slice that ends there, and the next close."""
    w = Window.partitionBy("company").orderBy("pub_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        date_cutoff(panel, from_date).where(F.col("pub_date") <= as_date(end))
        .fillna(0.0, subset=SENTIMENT_FEATURES)
        .withColumn("volume", F.col("volume").cast("double"))
        .withColumn("rolling_avg_close", rolling_mean_expr("close", n))
    )
    spread = lambda f: F.stddev_pop(f).over(upto) if f in SCALED_FEATURES else F.lit(1.0)
    return rows.select(
        "company", "pub_date", F.lead("pub_date").over(w).alias("next_pub_date"), "close",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("x"),
        F.array(*[F.when(spread(f) == 0, 1.0).otherwise(spread(f)) for f in FEATURES]).alias("scale"),
        F.lead("close").over(w).alias("target"),
    ).sortWithinPartitions("company", "pub_date")


def _forecaster(feature_sets: Sequence[Sequence[int]]):
    """Forecasts of each row from the rows before it, one per set of feature places."""
    width = len(FEATURES) + 2

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The state outlives a batch, since a company's rows can go on in the next one.
        company, origin, triangle, n_rows = None, None, None, 0
        for pdf in batches:
            scored, factors, counts, origins = [], [], [], []
            features, targets = np.array(pdf["x"].tolist(), dtype=float).reshape(-1, len(FEATURES)), pdf["target"].to_numpy(float)
            for i, name in enumerate(pdf["company"]):
                if name != company or triangle is None:
                    company, origin, triangle, n_rows = name, None, np.zeros((width, width)), 0
                if n_rows:
                    scored.append(i)
                    factors.append(triangle)
                    counts.append(n_rows)
                    origins.append(origin)
                row = np.append(features[i], targets[i])
                if not np.isnan(row).any():
                    # Measured from the first row, prices far from zero lose no digits.
                    origin = row if origin is None else origin
                    triangle = least_squares.factor(np.vstack([triangle, np.append(1.0, row - origin)]))
                    n_rows += 1
            if not scored:
                continue
            factors, counts, origins = np.stack(factors), np.array(counts), np.stack(origins)
            x = features[scored] - origins[:, :-1]
            scales = np.array(pdf["scale"].iloc[scored].tolist(), dtype=float)
            forecasts = []
            for places in map(list, feature_sets):
                columns = [0, *[place + 1 for place in places], width - 1]
                beta, means, target = least_squares.solve(factors[:, :, columns], counts, scales[:, places])
                forecasts.append(origins[:, -1] + target + np.einsum("ni,ni->n", beta, (x[:, places] - means) / scales[:, places]))
            out = pdf.iloc[scored][["company", "pub_date", "next_pub_date", "close"]].reset_index(drop=True)
            yield out.assign(forecasts=list(np.stack(forecasts, axis=1)))
    return forecast


def replay(panel: DataFrame, holidays: DataFrame, from_date, start, end, feature_sets: Sequence[Sequence[str]] = (FEATURES,),
           n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """One row per session d in [start, end] and company with a model on that day.

    ``forecasts`` has one value per set of features, ``close`` is the scored row's own close, ``date`` the session that
    the forecasts are for and ``true_value`` its close, null while unknown.
    """
    places = [[FEATURES.index(f) for f in chosen] for chosen in feature_sets]
    forecasts = ordered_rows(panel, from_date, end, n).mapInPandas(_forecaster(places), FORECAST_SCHEMA)
    first = F.greatest(F.col("pub_date"), as_date(start))
    last = F.least(F.coalesce(F.date_sub("next_pub_date", 1), as_date(end)), as_date(end))
    runs = forecasts.where(first <= last).withColumn("run_date", F.explode(F.sequence(first, last)))
    sessions = trading_calendar(holidays, start, end).select(F.col("date").alias("run_date"))
    span_days = (to_date(end) - to_date(start)).days + 1
    if span_days <= BROADCAST_CALENDAR_DAYS:
        sessions = F.broadcast(sessions)
    runs = runs.join(sessions, "run_date", "left_semi")
    dated = attach_next_session(runs, "pub_date", holidays, "target_session",
                                bounds=(to_date(from_date), to_date(end)))
    closes = panel.select("company", F.col("pub_date").alias("target_session"), F.col("close").alias("true_value"))
    return dated.join(closes, ["company", "target_session"], "left").select(
        "company", "run_date", utc_midnight(F.col("target_session")).alias("date"), "forecasts", "close", "true_value")


def walk_forward(panel: DataFrame, holidays: DataFrame, from_date, start, end,
                 n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """One forecast per session d in [start, end] and company with a model on that day."""
    return replay(panel, holidays, from_date, start, end, n=n).select(
        "company", "run_date", "date", F.col("forecasts")[0].alias("predicted_value"), "true_value")


def sentiment_ablation(panel: DataFrame, holidays: DataFrame, from_date, start, end,
                       n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """Per company, the mean absolute error of forecasts with news sentiment, without it, and of an unchanged close.

    All three are compared over the same ``n`` run dates, those whose actual close is known. A company with a model
    but no such date has an ``n`` of 0 and null errors.
    """
    plain = [f for f in FEATURES if f not in SENTIMENT_FEATURES]
    runs = replay(panel, holidays, from_date, start, end, (FEATURES, plain), n)
    error = lambda forecast: F.avg(F.abs(F.col("true_value") - forecast))
    return runs.groupBy("company").agg(
        F.count("true_value").alias("n"),
        error(F.col("forecasts")[0]).alias("mae_with_sentiment"),
        error(F.col("forecasts")[1]).alias("mae_without_sentiment"),
        error(F.col("close")).alias("mae_unchanged"))
