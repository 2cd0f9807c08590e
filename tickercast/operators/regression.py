"""One least-squares model per company, fitted from mergeable factors.

A company's training rows never travel to one task as a whole. Each batch of rows is reduced to one small
triangular factor per company (``least_squares``), only these factors are shuffled, and a company's model is
solved from all of its factors together. When several solutions are equally good, the coefficients are the
minimum-norm one on mean-centred data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickercast.operators import least_squares
from tickercast.operators.features import DEFAULT_ROLLING_WINDOW, model_frame
from tickercast.schemas import FEATURES

MODEL_FIT_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("model_date", T.DateType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
])


FACTOR_SCHEMA = "company string, model_date date, n_train long, factor array<double>"


def _factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One factor per company in each batch of (company, model_date, row)."""
    for pdf in batches:
        parts = []
        for company, rows in pdf.groupby("company", sort=False, dropna=False):
            part = least_squares.factor(np.stack(rows["row"].to_numpy()))
            parts.append((company, rows["model_date"].iloc[0], len(rows), part.ravel()))
        if parts:
            yield pd.DataFrame(parts, columns=["company", "model_date", "n_train", "factor"])


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Models of companies that come with all of their factors."""
    for pdf in batches:
        if pdf.empty:
            continue
        width = math.isqrt(len(pdf["factors"].iloc[0][0]))
        merged = np.stack([least_squares.factor(np.concatenate([f.reshape(width, width) for f in factors])) for factors in pdf["factors"]])
        beta, means, target = least_squares.solve(merged, pdf["n_train"].to_numpy())
        yield pd.DataFrame({
            "company": pdf["company"],
            "model_date": pdf["model_date"],
            "intercept": target - np.einsum("ni,ni->n", beta, means),
            "coefficients": list(beta),
            "n_train": pdf["n_train"],
        })


def fit_from_frame(frame: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit one model per company over the ``is_train`` rows of ``model_frame``."""
    row = F.array(F.lit(1.0), *[F.col(f"z_{f}") for f in features], F.col("target"))
    factors = frame.where("is_train").select("company", "model_date", row.alias("row")).mapInPandas(_factors, FACTOR_SCHEMA)
    whole = factors.groupBy("company").agg(
        F.max("model_date").alias("model_date"), F.sum("n_train").alias("n_train"), F.collect_list("factor").alias("factors"))
    return whole.mapInPandas(_solve, MODEL_FIT_SCHEMA)


def fit_per_company(panel: DataFrame, from_date, n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    return fit_from_frame(model_frame(panel, from_date, n))


def linear_value(coefficients: Column, values: Column, intercept: Column) -> Column:
    """``intercept + sum(coefficients * values)``; null when any value is null."""
    products = F.zip_with(coefficients, values, lambda c, v: c * v)
    return intercept + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def z_vector(features: Sequence[str] = FEATURES) -> Column:
    return F.array(*[F.col(f"z_{f}") for f in features])


def predict_from_frame(frame: DataFrame, models: DataFrame) -> DataFrame:
    scored = frame.where("is_score").select("company", "pub_date", z_vector().alias("x"))
    joined = scored.join(models, "company")
    return joined.select("company", "pub_date",
                         linear_value(F.col("coefficients"), F.col("x"), F.col("intercept")).alias("predicted_value"))


def predict_next_close(panel: DataFrame, from_date, n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    frame = model_frame(panel, from_date, n)
    return predict_from_frame(frame, fit_from_frame(frame))


def training_mae_from_frame(frame: DataFrame, models: DataFrame) -> DataFrame:
    train = frame.where("is_train").select("company", "target", z_vector().alias("x"))
    fitted = linear_value(F.col("coefficients"), F.col("x"), F.col("intercept"))
    return (
        train.join(models.select("company", "coefficients", "intercept"), "company")
        .groupBy("company")
        .agg(F.avg(F.abs(F.col("target") - fitted)).alias("mae"), F.count(F.lit(1)).alias("n_train"))
    )


def training_mae(panel: DataFrame, from_date, n: int = DEFAULT_ROLLING_WINDOW) -> DataFrame:
    frame = model_frame(panel, from_date, n)
    return training_mae_from_frame(frame, fit_from_frame(frame))


def _factor_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One factor for all rows of a partition."""
    merged, n_train = None, 0
    for pdf in batches:
        if len(pdf):
            rows = np.stack(pdf["row"].to_numpy())
            merged = least_squares.factor(rows if merged is None else np.vstack([merged, rows]))
            n_train += len(rows)
    if merged is not None:
        yield pd.DataFrame({"n_train": [n_train], "factor": [merged.ravel()]})


def pooled_forecast(frame: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Forecasts of one linear model shared by all companies: (company, pub_date, predicted_value, n_train).

    Targets are measured in each company's own mean and deviation of the close, so companies count alike whatever their
    prices. A company with a single row gets a forecast too; ``n_train`` counts its own training rows. ``frame`` is a
    ``model_frame``. Without any training row there are no forecasts.
    """
    scaled = (F.col("target") - F.col("mean_close")) / F.col("scale_close")
    row = F.array(F.lit(1.0), *[F.col(f"z_{f}") for f in features], scaled)
    # One small factor per partition is all that reaches the driver.
    parts = frame.where("is_train").select(row.alias("row")).mapInPandas(_factor_of_partition, "n_train long, factor array<double>").collect()
    if not parts:
        return frame.where("false").select("company", "pub_date", F.lit(0.0).alias("predicted_value"), F.lit(0).cast("long").alias("n_train"))
    width = len(features) + 2
    merged = least_squares.factor(np.concatenate([np.reshape(part["factor"], (width, width)) for part in parts]))
    beta, means, target = least_squares.solve(merged[None], np.array([sum(part["n_train"] for part in parts)]))
    value = linear_value(F.array(*map(F.lit, beta[0].tolist())), z_vector(features), F.lit(float(target[0] - beta[0] @ means[0])))
    own = F.count_if("is_train").over(Window.partitionBy("company"))
    return frame.withColumn("n_train", own).where("is_score").select(
        "company", "pub_date", (F.col("mean_close") + F.col("scale_close") * value).alias("predicted_value"), "n_train")
