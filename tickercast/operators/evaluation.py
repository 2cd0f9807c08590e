"""Evaluating forecasts once actual closes are known.

Forecast rows carry ``model_name, company, date, predicted_value, true_value``.
The operators here filter settled rows, compute errors, attach the prior
session's context with a backward as-of join, and shape the report, verdict
and summary rows a dashboard shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickercast.functions.rounding import round_half_away, round_half_even
from tickercast.functions.time import utc_date
from tickercast.operators.dedup import dedup_stocks

PREDICTION_COLUMNS = ["model_name", "company", "date", "predicted_value", "true_value"]
REPORT_COLUMNS = ["avg_score_title", "company", "model_name", "true_value", "predicted_value",
                  "date", "mape", "mae", "pub_date", "close"]


def first_by(df: DataFrame, keys: Sequence, order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def absolute_error(t: Column, p: Column) -> Column:
    return F.abs(t - p)


def absolute_percentage_error(t: Column, p: Column) -> Column:
    """``|(t - p) / t| * 100``; null when ``t`` is null or 0, or ``p`` is null."""
    return F.when(t != 0, F.abs(F.try_divide(t - p, t)) * 100)


def settled_predictions(forecasts: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in PREDICTION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return forecasts.where(cond).select(*PREDICTION_COLUMNS)


def prediction_errors(forecasts: DataFrame) -> DataFrame:
    t, p = F.col("true_value"), F.col("predicted_value")
    return forecasts.select(*PREDICTION_COLUMNS, absolute_error(t, p).alias("mae"),
                            absolute_percentage_error(t, p).alias("mape"))


def error_metrics(forecasts: DataFrame) -> DataFrame:
    """MAPE, MAE, MSE and RMSE per company over all forecast rows, repeats included."""
    t, p = F.col("true_value"), F.col("predicted_value")
    err = t - p
    metrics = forecasts.groupBy("company").agg(
        F.avg(absolute_percentage_error(t, p)).alias("mape"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    return metrics.select("company", "mape", "mae", "mse", F.sqrt("mse").alias("rmse"))


def latest_per_model(forecasts: DataFrame) -> DataFrame:
    """The newest settled prediction of each model name."""
    order = [F.col("date").desc(), F.col("company").asc_nulls_last(),
             F.col("predicted_value").asc_nulls_last(), F.col("true_value").asc_nulls_last()]
    return first_by(settled_predictions(forecasts), ["model_name"], order).select(*PREDICTION_COLUMNS)


_PRIOR_TYPE = "struct<pub_date:date,close:double,avg_score_title:double>"


def _as_of_stack(key_rows: DataFrame, daily_panel: DataFrame, carried: T.DataType | None) -> DataFrame:
    """Key rows (kind 0) and panel rows (kind 1) per company, each key row with the newest earlier panel row.

    Panel rows sort after key rows of the same day, so the same day never
    matches, and the panel's pub_date, close and title score travel as one
    struct so a null score is never filled from an older row.
    """
    extra = [F.lit(None).cast(carried).alias("_row")] if carried is not None else []
    panel_rows = daily_panel.where(F.col("pub_date").isNotNull()).select(
        "company", F.col("pub_date").alias("day"), F.lit(1).alias("kind"),
        F.struct("pub_date", "close", "avg_score_title").alias("prior"), *extra)
    w = (Window.partitionBy("company").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stacked = key_rows.unionByName(panel_rows)
    return stacked.withColumn("prior", F.last("prior", ignorenulls=True).over(w)).where(F.col("kind") == 0)


def with_prior_panel_row(rows: DataFrame, daily_panel: DataFrame) -> DataFrame:
    """``rows`` (at most one per company and ``day``) with the newest panel row strictly before ``day``.

    The rows ride through the as-of window as one struct, so they need no
    join back: one shuffle by company serves both sides.
    """
    carried_cols = [c for c in rows.columns if c not in ("company", "day")]
    carried = rows.select(F.struct(*carried_cols).alias("_row")).schema["_row"].dataType
    key_rows = rows.select("company", "day", F.lit(0).alias("kind"), F.lit(None).cast(_PRIOR_TYPE).alias("prior"),
                           F.struct(*carried_cols).alias("_row"))
    matched = _as_of_stack(key_rows, daily_panel, carried)
    return matched.select("company", "day", *[F.col(f"_row.{c}").alias(c) for c in carried_cols],
                          F.col("prior.pub_date").alias("pub_date"), F.col("prior.close").alias("close"),
                          F.col("prior.avg_score_title").alias("avg_score_title"))


def prior_panel_row(keys: DataFrame, daily_panel: DataFrame) -> DataFrame:
    """For each distinct (company, day), the newest panel row strictly before ``day``.

    Backward as-of join written as a union and a running ``last``: panel rows
    sort after key rows of the same day, so the same day never matches, and
    the panel's pub_date, close and title score travel as one struct so a
    null score is never filled from an older row. Both sides hold at most one
    row per company and day, so no partition grows with repeated forecasts.
    """
    key_rows = keys.select("company", "day", F.lit(0).alias("kind"), F.lit(None).cast(_PRIOR_TYPE).alias("prior"))
    matched = _as_of_stack(key_rows, daily_panel, None)
    return matched.select("company", "day", F.col("prior.pub_date").alias("pub_date"),
                          F.col("prior.close").alias("close"),
                          F.col("prior.avg_score_title").alias("avg_score_title"))


def asof_prior_day(forecasts: DataFrame, daily_panel: DataFrame) -> DataFrame:
    """Every forecast row with the company's newest panel row before its UTC day."""
    rows = forecasts.withColumn("day", utc_date(F.col("date")))
    keys = rows.select("company", "day").distinct()
    context = prior_panel_row(keys, daily_panel)
    return rows.join(context, ["company", "day"], "left").select(
        *PREDICTION_COLUMNS, "pub_date", "close", "avg_score_title")


def fill_true_values(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Null actuals become the close of the deduplicated bar of that company and UTC day.

    Existing actuals are never changed, and no row is added or removed,
    because the bars are unique on (symbol, date) after deduplication.
    """
    closes = dedup_stocks(bars).select(F.col("stock_symbol").alias("company"),
                                       F.col("date").alias("day"), F.col("close").alias("_close"))
    rows = forecasts.withColumn("day", utc_date(F.col("date")))
    joined = rows.join(closes, ["company", "day"], "left")
    return joined.select(
        "model_name", "company", "date", "predicted_value",
        F.coalesce(F.col("true_value"), F.col("_close")).alias("true_value"),
        (F.col("true_value").isNull() & F.col("_close").isNotNull()).alias("filled"),
    )


def prediction_report(forecasts: DataFrame, daily_panel: DataFrame) -> DataFrame:
    """Settled forecasts, one per company and UTC day, with errors and prior-day context."""
    latest = latest_per_model(forecasts).withColumn("day", utc_date(F.col("date")))
    per_day = first_by(latest, ["company", "day"], [F.col("model_name").asc_nulls_last()])
    t, p = F.col("true_value"), F.col("predicted_value")
    return with_prior_panel_row(per_day, daily_panel).select(
        "avg_score_title", "company", "model_name", "true_value", "predicted_value", "date",
        round_half_away(absolute_percentage_error(t, p)).alias("mape"),
        round_half_away(absolute_error(t, p)).alias("mae"),
        "pub_date", "close",
    )


def direction_verdict(report: DataFrame) -> DataFrame:
    """Did the forecast call the move from the prior close, and which way did it call it?"""
    p = round_half_even(F.col("predicted_value"))
    t = round_half_even(F.col("true_value"))
    c = round_half_even(F.col("close"))
    correct = ((p > c) & (t > c)) | ((p < c) & (t < c))
    verdict = F.when(F.coalesce(correct, F.lit(False)), "Correct").otherwise("Incorrect")
    direction = F.when(p > c, "up").when(p < c, "down").when(p == c, "flat")
    return report.select("company", "model_name", "date", verdict.alias("verdict"), direction.alias("direction"))


def direction_accuracy(report: DataFrame) -> DataFrame:
    """Per company, how often its reported forecasts called the move from the prior close.

    ``n_called`` counts forecasts with a prior close, the ones a direction can
    be judged for; ``hit_rate`` is the share of those that were correct, null
    when there is none. One grouped aggregate with map-side partial counts.
    """
    v = direction_verdict(report)
    called = F.count("direction")
    correct = F.count_if(F.col("verdict") == "Correct")
    return v.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_forecasts"), called.alias("n_called"), correct.alias("n_correct"),
        F.try_divide(correct.cast("double"), called.cast("double")).alias("hit_rate"))


def sentiment_extent(report: DataFrame) -> DataFrame:
    """Symmetric display range around zero of each company's title scores."""
    agg = report.groupBy("company").agg(F.min("avg_score_title").alias("lo"), F.max("avg_score_title").alias("hi"))
    m = F.greatest(F.abs("lo"), F.abs("hi"))
    return agg.select("company", m.alias("m"), (-m - 0.1).alias("lower"), (m + 0.1).alias("upper"))


def company_history(report: DataFrame, company: str = "AAPL") -> DataFrame:
    """One company's report rows, newest first."""
    return report.where(F.col("company") == F.lit(company)).orderBy(F.col("date").desc())


def latest_summary(report: DataFrame, companies: DataFrame) -> DataFrame:
    """Newest report row per listed company, rounded; ``No data`` for a company without rows.

    ``companies`` is a one-column (``company``) frame of the tickers to show.
    """
    newest = first_by(report, ["company"], [F.col("date").desc(), F.col("model_name").asc_nulls_last()])
    wanted = companies.select("company").distinct()
    joined = wanted.join(newest, "company", "left")
    found = F.col("model_name").isNotNull()
    p = round_half_even(F.col("predicted_value"))
    t = round_half_even(F.col("true_value"))
    return joined.select(
        "company",
        F.when(found, F.col("model_name")).otherwise(F.lit("No data")).alias("model_name"),
        F.col("date"),
        F.when(found, p).otherwise(F.lit(0.0)).alias("predicted_value"),
        F.when(found, t).otherwise(F.lit(0.0)).alias("true_value"),
        F.when(found, round_half_even(F.col("close"))).alias("close"),
        F.when(found, round_half_even(t - p)).otherwise(F.lit(0.0)).alias("difference"),
    )


# Reference SQL over views named after the tables. {panel} is the daily panel query.
SETTLED_PREDICTIONS_SQL = """
SELECT model_name, company, date, predicted_value, true_value FROM forecasts
WHERE model_name IS NOT NULL AND company IS NOT NULL AND date IS NOT NULL
  AND predicted_value IS NOT NULL AND true_value IS NOT NULL
"""

PREDICTION_ERRORS_SQL = """
SELECT model_name, company, date, predicted_value, true_value,
       abs(true_value - predicted_value) AS mae,
       CASE WHEN true_value <> 0 THEN abs((true_value - predicted_value) / true_value) * 100 END AS mape
FROM forecasts
"""

ERROR_METRICS_SQL = """
SELECT company,
       avg(CASE WHEN true_value <> 0 THEN abs((true_value - predicted_value) / true_value) * 100 END) AS mape,
       avg(abs(true_value - predicted_value)) AS mae,
       avg((true_value - predicted_value) * (true_value - predicted_value)) AS mse,
       sqrt(avg((true_value - predicted_value) * (true_value - predicted_value))) AS rmse
FROM forecasts GROUP BY company
"""

LATEST_PER_MODEL_SQL = f"""
SELECT model_name, company, date, predicted_value, true_value FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY date DESC, company ASC NULLS LAST,
         predicted_value ASC NULLS LAST, true_value ASC NULLS LAST) AS rn
  FROM ({SETTLED_PREDICTIONS_SQL}))
WHERE rn = 1
"""

ASOF_PRIOR_DAY_SQL_TEMPLATE = """
WITH p AS ({panel}),
f AS (SELECT *, CAST(timezone('UTC', date) AS DATE) AS day FROM forecasts)
SELECT f.model_name, f.company, f.date, f.predicted_value, f.true_value,
       m.pub_date, m.close, m.avg_score_title
FROM f LEFT JOIN LATERAL (
  SELECT p.pub_date, p.close, p.avg_score_title FROM p
  WHERE p.company = f.company AND p.pub_date < f.day
  ORDER BY p.pub_date DESC LIMIT 1) m ON true
"""

FILL_TRUE_VALUES_SQL_TEMPLATE = """
SELECT f.model_name, f.company, f.date, f.predicted_value, coalesce(f.true_value, s.close) AS true_value
FROM forecasts f
LEFT JOIN ({stocks}) s ON s.stock_symbol = f.company AND s.date = CAST(timezone('UTC', f.date) AS DATE)
"""

PREDICTION_REPORT_SQL_TEMPLATE = f"""
WITH p AS ({{panel}}),
l AS (SELECT *, CAST(timezone('UTC', date) AS DATE) AS day FROM ({LATEST_PER_MODEL_SQL})),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company, day ORDER BY model_name) AS rn FROM l)
      WHERE rn = 1)
SELECT m.avg_score_title, d.company, d.model_name, d.true_value, d.predicted_value, d.date,
       round(CASE WHEN d.true_value <> 0
                  THEN abs((d.true_value - d.predicted_value) / d.true_value) * 100 END, 3) AS mape,
       round(abs(d.true_value - d.predicted_value), 3) AS mae,
       m.pub_date, m.close
FROM d LEFT JOIN LATERAL (
  SELECT p.pub_date, p.close, p.avg_score_title FROM p
  WHERE p.company = d.company AND p.pub_date < d.day
  ORDER BY p.pub_date DESC LIMIT 1) m ON true
"""

DIRECTION_VERDICT_SQL_TEMPLATE = """
WITH r AS ({report})
SELECT company, model_name, date,
  CASE WHEN (round_even(predicted_value, 3) > round_even(close, 3) AND round_even(true_value, 3) > round_even(close, 3))
         OR (round_even(predicted_value, 3) < round_even(close, 3) AND round_even(true_value, 3) < round_even(close, 3))
       THEN 'Correct' ELSE 'Incorrect' END AS verdict,
  CASE WHEN round_even(predicted_value, 3) > round_even(close, 3) THEN 'up'
       WHEN round_even(predicted_value, 3) < round_even(close, 3) THEN 'down'
       WHEN round_even(predicted_value, 3) = round_even(close, 3) THEN 'flat' END AS direction
FROM r
"""

DIRECTION_ACCURACY_SQL_TEMPLATE = """
WITH v AS ({verdict})
SELECT company, count(*) AS n_forecasts, count(direction) AS n_called,
  count(*) FILTER (WHERE verdict = 'Correct') AS n_correct,
  CASE WHEN count(direction) > 0
       THEN CAST(count(*) FILTER (WHERE verdict = 'Correct') AS DOUBLE) / count(direction) END AS hit_rate
FROM v GROUP BY company
"""

SENTIMENT_EXTENT_SQL_TEMPLATE = """
SELECT company, greatest(abs(min(avg_score_title)), abs(max(avg_score_title))) AS m,
       -greatest(abs(min(avg_score_title)), abs(max(avg_score_title))) - 0.1 AS lower,
       greatest(abs(min(avg_score_title)), abs(max(avg_score_title))) + 0.1 AS upper
FROM ({report}) GROUP BY company
"""

LATEST_SUMMARY_SQL_TEMPLATE = """
WITH r AS ({report}),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY date DESC, model_name) AS rn FROM r)
      WHERE rn = 1),
c AS (SELECT DISTINCT company FROM ({companies}))
SELECT c.company, coalesce(n.model_name, 'No data') AS model_name, n.date,
       CASE WHEN n.model_name IS NULL THEN 0.0 ELSE round_even(n.predicted_value, 3) END AS predicted_value,
       CASE WHEN n.model_name IS NULL THEN 0.0 ELSE round_even(n.true_value, 3) END AS true_value,
       round_even(n.close, 3) AS close,
       CASE WHEN n.model_name IS NULL THEN 0.0
            ELSE round_even(round_even(n.true_value, 3) - round_even(n.predicted_value, 3), 3) END AS difference
FROM c LEFT JOIN n ON n.company = c.company
"""
