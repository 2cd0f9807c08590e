"""Gradient updates of the stored prototype model (open, high, low, volume to close).

Each company's newest prototype row in the model table is updated by one
batch gradient step of squared error on the bars that arrived after it,
with the stored means and scales standardising the inputs. The step only
needs per-company averages of ``r * x_j`` and ``r``, so it is a single
grouped aggregation over the joined bars, with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickercast.operators.dedup import dedup_stocks
from tickercast.schemas import PROTOTYPE_FEATURES

DEFAULT_ETA = 0.01


def latest_prototypes(models: DataFrame) -> DataFrame:
    """Per company, the newest model row whose features are exactly the prototype's."""
    proto = models.where(F.col("features") == F.array(*[F.lit(f) for f in PROTOTYPE_FEATURES]))
    w = Window.partitionBy("company").orderBy(F.col("date").desc(), F.col("model_name").asc_nulls_last())
    return proto.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def standardised_batch(priors: DataFrame, bars: DataFrame) -> DataFrame:
    """Each prior model with every later complete bar of its company, inputs standardised.

    Columns: company, date, coefficients, intercept, bar_date, close and
    ``x1`` to ``xk``; a prior without later bars keeps one row with null
    ``bar_date``. The join is on company with the date bound as a filter, so
    a company's bars meet only its own model.
    """
    clean = bars.where(F.col("close").isNotNull())
    for f in PROTOTYPE_FEATURES:
        clean = clean.where(F.col(f).isNotNull())
    clean = clean.select(F.col("stock_symbol").alias("company"), F.col("date").alias("bar_date"), "close",
                         *[F.col(f).cast("double").alias(f) for f in PROTOTYPE_FEATURES])
    joined = priors.join(clean, (priors["company"] == clean["company"]) & (clean["bar_date"] > priors["date"]),
                         "left").drop(clean["company"])
    x = []
    for j, f in enumerate(PROTOTYPE_FEATURES):
        s = F.element_at("scales", j + 1)
        x.append(((F.col(f) - F.element_at("means", j + 1)) / F.when(s == 0, F.lit(1.0)).otherwise(s))
                 .alias(f"x{j + 1}"))
    return joined.select("company", "date", "coefficients", "intercept", "bar_date", "close", *x)


def linear_fit(coefficients: str, intercept: str) -> Column:
    """``intercept + sum_j coefficients[j] * x{j+1}`` over the standardised inputs."""
    fitted = F.col(intercept)
    for j in range(len(PROTOTYPE_FEATURES)):
        fitted = fitted + F.element_at(coefficients, j + 1) * F.col(f"x{j + 1}")
    return fitted


def gradient_step(priors: DataFrame, bars: DataFrame, eta: float = DEFAULT_ETA) -> DataFrame:
    """One batch gradient step per prior model over ``bars`` (symbol, date and prices).

    ``priors`` holds company, date, means, scales, coefficients, intercept. Bars
    after the prior's date with no null value form the batch; an empty batch
    keeps the weights.
    """
    k = len(PROTOTYPE_FEATURES)
    r = linear_fit("coefficients", "intercept") - F.col("close")
    grads = standardised_batch(priors, bars).groupBy("company", "date", "coefficients", "intercept").agg(
        F.count("bar_date").alias("n_batch"),
        F.avg(r).alias("g0"),
        *[F.avg(r * F.col(f"x{j + 1}")).alias(f"g{j + 1}") for j in range(k)],
    )
    new_coef = F.array(*[F.element_at("coefficients", j + 1) - eta * F.coalesce(F.col(f"g{j + 1}"), F.lit(0.0))
                         for j in range(k)])
    return grads.select(
        "company", F.col("date").alias("model_date"),
        (F.col("intercept") - eta * F.coalesce(F.col("g0"), F.lit(0.0))).alias("intercept"),
        new_coef.alias("coefficients"), "n_batch")


def step_mae(priors: DataFrame, bars: DataFrame, eta: float = DEFAULT_ETA) -> DataFrame:
    """In-sample mean absolute error of each updated prototype on the batch it stepped on.

    Evaluating needs the new weights, which need the whole batch, so the
    batch is read twice: once for the step's averages, once for the errors.
    ``mae`` is null for an empty batch.
    """
    new = gradient_step(priors, bars, eta).select(
        "company", F.col("model_date").alias("date"), F.col("coefficients").alias("new_c"),
        F.col("intercept").alias("new_b"))
    batch = standardised_batch(priors, bars).where(F.col("bar_date").isNotNull()).drop("coefficients", "intercept")
    errors = batch.join(new, ["company", "date"]).groupBy("company", "date").agg(
        F.avg(F.abs(linear_fit("new_c", "new_b") - F.col("close"))).alias("mae"),
        F.count(F.lit(1)).alias("n_batch"))
    # Every prior gets a row; one without later bars has no errors to average.
    return (priors.select("company", "date").join(errors, ["company", "date"], "left")
            .select("company", F.col("date").alias("model_date"), "mae",
                    F.coalesce("n_batch", F.lit(0)).cast("bigint").alias("n_batch")))


def prototype_mae(models: DataFrame, bars: DataFrame, eta: float = DEFAULT_ETA) -> DataFrame:
    return step_mae(latest_prototypes(models), dedup_stocks(bars), eta)


def incremental_fit(models: DataFrame, bars: DataFrame, eta: float = DEFAULT_ETA) -> DataFrame:
    return gradient_step(latest_prototypes(models), dedup_stocks(bars), eta)


# The prior prototypes (p), the deduplicated complete bars (b) and the standardised batch (j).
_BATCH_CTES = """
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY date DESC, model_name) AS rn
                 FROM model_store WHERE features = ['open', 'high', 'low', 'volume'])
  WHERE rn = 1),
b AS (
  SELECT stock_symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_symbol, date ORDER BY open, high, low, close, volume) AS rn
    FROM price_bars) WHERE rn = 1
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL),
j AS (
  SELECT p.company, p.date, p.coefficients AS c, p.intercept, b.date AS bar_date, b.close,
    (b.open - p.means[1]) / CASE WHEN p.scales[1] = 0 THEN 1 ELSE p.scales[1] END AS x1,
    (b.high - p.means[2]) / CASE WHEN p.scales[2] = 0 THEN 1 ELSE p.scales[2] END AS x2,
    (b.low - p.means[3]) / CASE WHEN p.scales[3] = 0 THEN 1 ELSE p.scales[3] END AS x3,
    (b.volume - p.means[4]) / CASE WHEN p.scales[4] = 0 THEN 1 ELSE p.scales[4] END AS x4
  FROM p LEFT JOIN b ON b.stock_symbol = p.company AND b.date > p.date)"""

INCREMENTAL_FIT_SQL = _BATCH_CTES + """,
r AS (SELECT *, intercept + c[1] * x1 + c[2] * x2 + c[3] * x3 + c[4] * x4 - close AS r FROM j)
SELECT company, date AS model_date,
  any_value(intercept) - 0.01 * coalesce(avg(r), 0) AS intercept,
  [any_value(c)[1] - 0.01 * coalesce(avg(r * x1), 0), any_value(c)[2] - 0.01 * coalesce(avg(r * x2), 0),
   any_value(c)[3] - 0.01 * coalesce(avg(r * x3), 0), any_value(c)[4] - 0.01 * coalesce(avg(r * x4), 0)]
    AS coefficients,
  count(bar_date) AS n_batch
FROM r GROUP BY company, date
"""


PROTOTYPE_MAE_SQL = _BATCH_CTES + f""",
s AS ({INCREMENTAL_FIT_SQL})
SELECT s.company, s.model_date,
  avg(abs(s.intercept + s.coefficients[1] * j.x1 + s.coefficients[2] * j.x2 + s.coefficients[3] * j.x3
          + s.coefficients[4] * j.x4 - j.close)) AS mae,
  any_value(s.n_batch) AS n_batch
FROM s LEFT JOIN j ON j.company = s.company AND j.date = s.model_date AND j.bar_date IS NOT NULL
GROUP BY s.company, s.model_date
"""
