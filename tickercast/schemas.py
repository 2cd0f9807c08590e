"""Declared schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_NEWS_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("fetch_date", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

# A landed news response before it gets an id.
LANDED_NEWS_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("fetch_date", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType(), nullable=False),
    T.StructField("is_processed", T.BooleanType(), nullable=False),
])

CLEAN_NEWS_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("pub_date", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("score_description", T.DoubleType()),
    T.StructField("score_title", T.DoubleType()),
])

RAW_STOCKS_SCHEMA = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("fetch_date", T.TimestampType()),
])

PRICE_BAR_SCHEMA = T.StructType([
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("predicted_value", T.DoubleType()),
    T.StructField("true_value", T.DoubleType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("company", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("scales", T.ArrayType(T.DoubleType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
])

PANEL_COLUMNS = ["avg_score_description", "avg_score_title", "company", "pub_date",
                 "open", "high", "low", "close", "volume"]

# Model inputs, in the order the coefficients are stored.
FEATURES = ["avg_score_description", "avg_score_title", "open", "high", "low",
            "close", "volume", "rolling_avg_close"]
SENTIMENT_FEATURES = ["avg_score_description", "avg_score_title"]
SCALED_FEATURES = ["open", "high", "low", "close", "volume", "rolling_avg_close"]

# Inputs of the older prototype model that is updated by gradient steps.
PROTOTYPE_FEATURES = ["open", "high", "low", "volume"]
