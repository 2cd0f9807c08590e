"""Missing days, the lead of sentiment over prices, and forecasts with and without sentiment."""

import datetime as dt

import numpy as np
import pytest
from tickercast.operators import gaps


def test_runs_of_days_without_news(spark):
    march = lambda day: dt.datetime(2025, 3, day, 23, 59)
    rows = [("A", march(d)) for d in (1, 2, 5, 9, 5)] + [("B", march(d)) for d in (3, 10)] + [("C", None), ("D", march(10))]
    found = gaps.news_gap_requests(spark.createDataFrame(rows, "company string, pub_date timestamp")).collect()
    assert sorted((r.company, r.from_date.day, r.to_date.day, r.language) for r in found) == [
        ("A", 3, 4, "en"), ("A", 6, 8, "en"), ("A", 10, 10, "en"), ("B", 4, 9, "en")]
    assert gaps.news_gap_requests(spark.createDataFrame([("C", None)], "company string, pub_date timestamp")).count() == 0


def test_missing_sessions_of_a_symbol(spark):
    day = lambda d: dt.date(2025, 3, d)
    bars = spark.createDataFrame([("A", day(3)), ("A", day(3)), ("A", day(6)), ("B", day(7)), ("B", day(11))], "stock_symbol string, date date")
    landed = spark.createDataFrame([("A", day(5)), ("A", day(5)), ("C", day(4))], "stock_symbol string, date date")
    holidays = spark.createDataFrame([(day(10), "made up")], "date date, name string")
    found = sorted((r.stock_symbol, r.date.day, r.recoverable) for r in gaps.price_gaps(bars, landed, holidays).collect())
    assert found == [("A", 4, False), ("A", 5, True), ("A", 7, False), ("A", 11, False)]
