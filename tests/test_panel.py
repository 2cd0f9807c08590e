import datetime as dt

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from tickercast.operators import dedup, features, panel
from tickercast.plans import panel_jobs
from tickercast.plans.run_dates import TRAINING_START

CASES = [
    (panel_jobs.dedup_news_job, dedup.DEDUP_NEWS_SQL),
    (panel_jobs.dedup_stocks_job, dedup.DEDUP_STOCKS_SQL),
    (panel_jobs.daily_sentiment_job, panel.DAILY_SENTIMENT_SQL),
    (panel_jobs.panel_keep_prices_job, panel.PANEL_KEEP_PRICES_SQL),
    (panel_jobs.panel_keep_news_job, panel.PANEL_KEEP_NEWS_SQL),
    (panel_jobs.daily_panel_job, panel.DAILY_PANEL_SQL),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql))


def _rows_sql(from_date=TRAINING_START):
    return features.FEATURE_ROWS_SQL_TEMPLATE.format(panel=panel.PANEL_KEEP_PRICES_SQL, from_date=from_date)


FEATURE_CASES = [
    (panel_jobs.date_cutoff_job, "SELECT * FROM ({rows})"),
    (panel_jobs.next_close_target_job, features.NEXT_CLOSE_TARGET_SQL_TEMPLATE),
    (panel_jobs.fill_sentiment_job, features.FILL_SENTIMENT_SQL_TEMPLATE),
    (panel_jobs.rolling_average_job, features.ROLLING_AVERAGE_SQL_TEMPLATE),
    (panel_jobs.standardize_features_job, features.STANDARDIZE_FEATURES_SQL_TEMPLATE),
    (panel_jobs.train_score_split_job, features.TRAIN_SCORE_SPLIT_SQL_TEMPLATE),
]


@pytest.mark.parametrize("job,template", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_features_match_sql(spark, odd, job, template):
    want = duck_rows(duck(odd), template.format(rows=_rows_sql()))
    assert_same_rows(spark_rows(job(spark, odd)), want, rel=1e-7, abs_=1e-9)


def test_daily_panel_is_newest_first_and_registered(spark, sf001):
    out = panel_jobs.daily_panel_job(spark, sf001)
    dates = [r.pub_date for r in out.select("pub_date").collect()]
    assert dates == sorted(dates, reverse=True)
    assert spark.table("daily_panel").count() == len(dates)


def test_small_panel_edge_cases(spark):
    # Friday and Saturday news; bars on Friday and Monday.
    news = spark.createDataFrame(
        [("AAPL", dt.datetime(2024, 1, 12, 15), "t1", "u1", "s", None, "d", 0.5, 0.25),
         ("AAPL", dt.datetime(2024, 1, 12, 15), "t1", "u1", "s", None, "d", 0.5, 0.25),
         ("AAPL", dt.datetime(2024, 1, 13, 15), "t2", "u2", "s", None, "d", 0.0, None)],
        "company string, pub_date timestamp, title string, url string, source_name string, author string,"
        " description string, score_title double, score_description double")
    bars = spark.createDataFrame(
        [("AAPL", dt.date(2024, 1, 12), 1.0, 2.0, 0.5, 1.5, 10),
         ("AAPL", dt.date(2024, 1, 15), 1.0, 2.0, 0.5, 1.7, 10)],
        "stock_symbol string, date date, open double, high double, low double, close double, volume bigint")
    keep_news = panel.panel_keep_news(news, bars).collect()
    assert sorted((r.company, r.pub_date) for r in keep_news if r.company) == [("AAPL", dt.date(2024, 1, 12))]
    assert len(keep_news) == 2 and sum(r.company is None for r in keep_news) == 1
    keep_prices = {r.pub_date: r for r in panel.panel_keep_prices(news, bars).collect()}
    assert keep_prices[dt.date(2024, 1, 12)].avg_score_title == 0.5
    assert keep_prices[dt.date(2024, 1, 15)].avg_score_title is None


def test_daily_mean_skips_nulls_counts_zeros(spark):
    news = spark.createDataFrame(
        [("X", dt.datetime(2024, 1, 2, 1), "a", "u1", "s", None, "d", 0.5, 0.5),
         ("X", dt.datetime(2024, 1, 2, 2), "b", "u2", "s", None, "d", 0.0, 0.0),
         ("X", dt.datetime(2024, 1, 2, 3), "c", "u3", "s", None, None, None, None)],
        "company string, pub_date timestamp, title string, url string, source_name string, author string,"
        " description string, score_title double, score_description double")
    row = panel.daily_sentiment(news).collect()[0]
    assert row.avg_score_title == 0.25 and row.avg_score_description == 0.25
