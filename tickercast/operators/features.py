"""Training features over the daily panel.

Feature rows are the panel rows on or after a start date; the cutoff comes
first, so no window ever sees an earlier row. Every window here is partitioned
by company, so the target, the rolling mean, the scaling statistics and the
scoring flag all come out of one shuffle and one sort. The panel holds one row
per company and session, so a company's partition is bounded by the number of
sessions in the history, however many articles a hot ticker has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickercast.functions.time import as_date
from tickercast.schemas import FEATURES, PANEL_COLUMNS, SCALED_FEATURES, SENTIMENT_FEATURES

DEFAULT_ROLLING_WINDOW = 3


def by_company() -> Window:
    return Window.partitionBy("company").orderBy("pub_date")


def whole_company() -> Window:
    return Window.partitionBy("company")


def date_cutoff(panel: DataFrame, from_date) -> DataFrame:
    """Panel rows with ``pub_date >= from_date``; a null date is dropped."""
    return panel.where(F.col("pub_date") >= as_date(from_date))


def target_expr(close: str = "close") -> Column:
    """The company's next close; the first row falls back to its own close when that is null."""
    w = by_company()
    return F.coalesce(F.lead(close).over(w), F.when(F.row_number().over(w) == 1, F.col(close)))


def rolling_mean_expr(column: str = "close", n: int = DEFAULT_ROLLING_WINDOW) -> Column:
    """Mean of the non-null values in the current row and up to ``n - 1`` rows before it."""
    if n < 1:
        raise ValueError("rolling window must hold at least one row")
    return F.avg(column).over(by_company().rowsBetween(1 - n, 0))


def scale_expr(column: str) -> Column:
    """Population standard deviation over the company's rows; a zero deviation counts as 1."""
    sd = F.stddev_pop(column).over(whole_company())
    return F.when(sd == 0, F.lit(1.0)).otherwise(sd)


def mean_expr(column: str) -> Column:
    return F.avg(column).over(whole_company())


def next_close_target(panel: DataFrame, from_date) -> DataFrame:
    rows = date_cutoff(panel, from_date)
    return rows.select("company", "pub_date", "close", target_expr().alias("target"))


def fill_sentiment(panel: DataFrame, from_date) -> DataFrame:
    """Null daily scores become 0.0; prices are never filled."""
    rows = date_cutoff(panel, from_date)
    return rows.fillna(0.0, subset=SENTIMENT_FEATURES).select(*PANEL_COLUMNS)


def rolling_average(panel: DataFrame, from_date, column: str = "close",
                    n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    rows = date_cutoff(panel, from_date)
    return rows.select("company", "pub_date", column,
                       rolling_mean_expr(column, n).alias(f"rolling_avg_{column}"))


def standardize_features(panel: DataFrame, from_date, n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """Per-company z-scores of the price features and the rolling mean."""
    rows = date_cutoff(panel, from_date).withColumn("rolling_avg_close", rolling_mean_expr("close", n))
    scaled = [((F.col(c) - mean_expr(c)) / scale_expr(c)).cast("double").alias(c) for c in SCALED_FEATURES]
    return rows.select("company", "pub_date", *scaled)


def train_score_split(panel: DataFrame, from_date) -> DataFrame:
    """``is_score`` marks each company's newest row."""
    rows = date_cutoff(panel, from_date)
    is_score = F.col("pub_date") == F.max("pub_date").over(whole_company())
    return rows.select("company", "pub_date", is_score.alias("is_score"))


def model_frame(panel: DataFrame, from_date, n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    """Everything the per-company fit needs, from one pass of company windows.

    Columns: company, pub_date, close, target, the raw features (sentiment
    filled with 0), ``z_<feature>`` for the eight model inputs, ``mean_<f>`` and
    ``scale_<f>`` of each scaled feature, ``is_score``, ``model_date`` (the
    scored row's date) and ``is_train`` (an earlier row with no null input).
    """
    rows = (
        date_cutoff(panel, from_date)
        .fillna(0.0, subset=SENTIMENT_FEATURES)
        .withColumn("volume", F.col("volume").cast("double"))
        .withColumn("rolling_avg_close", rolling_mean_expr("close", n))
        .withColumn("target", target_expr())
        .withColumn("model_date", F.max("pub_date").over(whole_company()))
    )
    stats = []
    for c in SCALED_FEATURES:
        stats += [mean_expr(c).alias(f"mean_{c}"), scale_expr(c).alias(f"scale_{c}")]
    rows = rows.select("*", *stats)
    z = [F.col(c).alias(f"z_{c}") for c in SENTIMENT_FEATURES]
    z += [((F.col(c) - F.col(f"mean_{c}")) / F.col(f"scale_{c}")).alias(f"z_{c}") for c in SCALED_FEATURES]
    rows = rows.select("*", *z).withColumn("is_score", F.col("pub_date") == F.col("model_date"))
    complete = F.col("target").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f"z_{f}").isNotNull()
    return rows.withColumn("is_train", ~F.col("is_score") & complete)


# Reference SQL over the panel; {from_date} is filled in by the caller.
FEATURE_ROWS_SQL_TEMPLATE = "SELECT * FROM ({panel}) WHERE pub_date >= DATE '{from_date}'"

NEXT_CLOSE_TARGET_SQL_TEMPLATE = """
SELECT company, pub_date, close,
       coalesce(lead(close) OVER w, CASE WHEN row_number() OVER w = 1 THEN close END) AS target
FROM ({rows})
WINDOW w AS (PARTITION BY company ORDER BY pub_date)
"""

FILL_SENTIMENT_SQL_TEMPLATE = """
SELECT coalesce(avg_score_description, 0.0) AS avg_score_description,
       coalesce(avg_score_title, 0.0) AS avg_score_title,
       company, pub_date, open, high, low, close, volume
FROM ({rows})
"""

ROLLING_AVERAGE_SQL_TEMPLATE = """
SELECT company, pub_date, close,
       avg(close) OVER (PARTITION BY company ORDER BY pub_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS rolling_avg_close
FROM ({rows})
"""

STANDARDIZE_FEATURES_SQL_TEMPLATE = """
WITH r AS (
  SELECT company, pub_date, open, high, low, close, CAST(volume AS DOUBLE) AS volume,
         avg(close) OVER (PARTITION BY company ORDER BY pub_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS rolling_avg_close
  FROM ({rows}))
SELECT company, pub_date,
  (open - avg(open) OVER c) / (CASE WHEN stddev_pop(open) OVER c = 0 THEN 1 ELSE stddev_pop(open) OVER c END) AS open,
  (high - avg(high) OVER c) / (CASE WHEN stddev_pop(high) OVER c = 0 THEN 1 ELSE stddev_pop(high) OVER c END) AS high,
  (low - avg(low) OVER c) / (CASE WHEN stddev_pop(low) OVER c = 0 THEN 1 ELSE stddev_pop(low) OVER c END) AS low,
  (close - avg(close) OVER c) / (CASE WHEN stddev_pop(close) OVER c = 0 THEN 1 ELSE stddev_pop(close) OVER c END) AS close,
  (volume - avg(volume) OVER c) / (CASE WHEN stddev_pop(volume) OVER c = 0 THEN 1 ELSE stddev_pop(volume) OVER c END) AS volume,
  (rolling_avg_close - avg(rolling_avg_close) OVER c)
    / (CASE WHEN stddev_pop(rolling_avg_close) OVER c = 0 THEN 1 ELSE stddev_pop(rolling_avg_close) OVER c END)
    AS rolling_avg_close
FROM r
WINDOW c AS (PARTITION BY company)
"""

TRAIN_SCORE_SPLIT_SQL_TEMPLATE = """
SELECT company, pub_date, pub_date = max(pub_date) OVER (PARTITION BY company) AS is_score
FROM ({rows})
"""
