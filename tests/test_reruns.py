"""Jobs that land, clean or search: nothing is lost, nothing is stored twice. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickercast.operators.search import backfill_payloads
from tickercast.plans import ingest_jobs, panel_jobs


def test_backfill_lands_the_version_that_matches_each_request(spark):
    day = lambda d: dt.datetime(2024, 9, d, 12)
    articles = spark.createDataFrame(
        [("u1", "nothing here", None, day(1)), ("u1", "ABCD gains", None, day(3)), ("u2", "ABCD falls", None, day(9)),
         (None, "abcd without address", None, day(3))],
        "url string, title string, description string, pub_date timestamp").withColumn("source_name", F.lit("x")).withColumn(
        "author", F.lit(None).cast("string"))
    requests = spark.createDataFrame(
        [("ABCD", dt.date(2024, 9, 1), dt.date(2024, 9, 5), None), ("ABCD", dt.date(2024, 9, 2), dt.date(2024, 9, 5), "en")],
        "company string, from_date date, to_date date, language string")
    summary, landed = backfill_payloads(requests, articles)
    assert [r["n_articles"] for r in summary.collect()] == [2, 2]
    rows = landed.collect()
    assert len({r["data"] for r in rows}) == 2
    for row in rows:
        assert sorted(a["title"] for a in json.loads(row["data"])["articles"]) == ["ABCD gains", "abcd without address"]


def test_repeated_price_responses_are_all_stored_once(spark, scratch):
    good = json.dumps({"Meta Data": {}, "Time Series (Daily)": {}})
    landed = spark.createDataFrame([("A", dt.datetime(2024, 9, 3), good)] * 3, "stock_symbol string, fetch_date timestamp, raw_data string")
    for _ in range(2):
        ingest_jobs.ingest_stock_batch(spark, landed, f"{scratch}/raw", f"{scratch}/rejected")
        assert spark.read.parquet(f"{scratch}/raw").count() == 3


def test_broken_landed_lines_keep_their_text(spark, scratch):
    with open(f"{scratch}/landed.json", "w") as f:
        f.write('{"stock_symbol": "A", one\n{"stock_symbol": "B", two\n')
    ingest_jobs.ingest_stock_files(spark, f"{scratch}/landed.json", f"{scratch}/raw", f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected").select("raw_data", "reason").collect()
    assert sorted(map(tuple, rejected)) == [('{"stock_symbol": "A", one', "malformed"), ('{"stock_symbol": "B", two', "malformed")]


def test_strict_date_validation_fails_whatever_is_read(spark):
    rows = spark.createDataFrame([(1.0, dt.date(2024, 9, 3)), (2.0, None)], "close double, pub_date date")
    with pytest.raises(ValueError):
        panel_jobs.validate_dates(rows, strict=True)
    assert panel_jobs.validate_dates(rows, strict=False).count() == 1
