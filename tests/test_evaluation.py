import datetime as dt

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from tickercast.operators import dedup, evaluation, panel
from tickercast.plans import report_jobs

REPORT_SQL = evaluation.PREDICTION_REPORT_SQL_TEMPLATE.format(panel=panel.PANEL_KEEP_PRICES_SQL)

CASES = [
    (report_jobs.settled_predictions_job, evaluation.SETTLED_PREDICTIONS_SQL),
    (report_jobs.prediction_errors_job, evaluation.PREDICTION_ERRORS_SQL),
    (report_jobs.error_metrics_job, evaluation.ERROR_METRICS_SQL),
    (report_jobs.latest_per_model_job, evaluation.LATEST_PER_MODEL_SQL),
    (report_jobs.asof_prior_day_job, evaluation.ASOF_PRIOR_DAY_SQL_TEMPLATE.format(panel=panel.PANEL_KEEP_PRICES_SQL)),
    (report_jobs.fill_true_values_job, evaluation.FILL_TRUE_VALUES_SQL_TEMPLATE.format(stocks=dedup.DEDUP_STOCKS_SQL)),
    (report_jobs.prediction_report_job, REPORT_SQL),
    (report_jobs.direction_verdict_job, evaluation.DIRECTION_VERDICT_SQL_TEMPLATE.format(report=REPORT_SQL)),
    (report_jobs.direction_accuracy_job, evaluation.DIRECTION_ACCURACY_SQL_TEMPLATE.format(
        verdict=evaluation.DIRECTION_VERDICT_SQL_TEMPLATE.format(report=REPORT_SQL))),
    (report_jobs.sentiment_extent_job, evaluation.SENTIMENT_EXTENT_SQL_TEMPLATE.format(report=REPORT_SQL)),
    (report_jobs.company_history_job, report_jobs.COMPANY_HISTORY_SQL_TEMPLATE.format(report=REPORT_SQL)),
    (report_jobs.latest_summary_job, evaluation.LATEST_SUMMARY_SQL_TEMPLATE.format(
        report=REPORT_SQL, companies="SELECT company FROM forecasts")),
]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(duck(tables_dir), sql), rel=1e-9, abs_=1e-9)


PRED = "model_name string, company string, date timestamp, predicted_value double, true_value double"


def test_error_metrics_example(spark):
    rows = [("m", "C", dt.datetime(2024, 1, 2), p, t) for t, p in [(100.0, 98.0), (50.0, 54.0), (0.0, 1.0), (None, 7.0)]]
    r = evaluation.error_metrics(spark.createDataFrame(rows, PRED)).collect()[0]
    assert r.mape == pytest.approx(5.0)
    assert r.mae == pytest.approx(2.333333, abs=1e-6)
    assert r.mse == pytest.approx(7.0)
    assert r.rmse == pytest.approx(2.645751, abs=1e-6)


def test_direction_verdict_examples(spark):
    rows = [(p, t, 100.0) for p, t in [(101.0, 105.0), (99.0, 98.0), (101.0, 99.0), (100.0, 101.0)]]
    report = spark.createDataFrame(
        [("C", f"m{i}", dt.datetime(2024, 1, 2 + i), p, t, c) for i, (p, t, c) in enumerate(rows)],
        "company string, model_name string, date timestamp, predicted_value double, true_value double, close double")
    got = [(r.verdict, r.direction) for r in evaluation.direction_verdict(report).orderBy("model_name").collect()]
    assert got == [("Correct", "up"), ("Correct", "down"), ("Incorrect", "up"), ("Incorrect", "flat")]


def test_direction_accuracy_counts_only_judgeable_forecasts(spark):
    rows = [("C", 101.0, 105.0, 100.0), ("C", 99.0, 98.0, 100.0), ("C", 101.0, 99.0, 100.0),
            ("C", 100.0, 101.0, 100.0),                 # a tie with the prior close: judged, not correct
            ("C", 101.0, 105.0, None),                  # no prior close: not judged
            ("D", 50.0, 51.0, None)]                    # nothing judgeable at all
    report = spark.createDataFrame(
        [(c, f"m{i}", dt.datetime(2024, 1, 2 + i), p, t, close) for i, (c, p, t, close) in enumerate(rows)],
        "company string, model_name string, date timestamp, predicted_value double, true_value double, close double")
    got = {r.company: (r.n_forecasts, r.n_called, r.n_correct, r.hit_rate)
           for r in evaluation.direction_accuracy(report).collect()}
    assert got == {"C": (5, 4, 2, 0.5), "D": (1, 0, 0, None)}


def test_fill_true_values_only_fills_nulls(spark):
    forecasts = spark.createDataFrame(
        [("a", "C", dt.datetime(2024, 1, 2), 1.0, None),
         ("b", "C", dt.datetime(2024, 1, 2), 1.0, 5.0),
         ("c", "C", dt.datetime(2024, 1, 3), 1.0, None)], PRED)
    bars = spark.createDataFrame([("C", dt.date(2024, 1, 2), 9.0, 9.0, 9.0, 9.0, 1)],
                                 "stock_symbol string, date date, open double, high double, low double,"
                                 " close double, volume bigint")
    got = {r.model_name: r.true_value for r in evaluation.fill_true_values(forecasts, bars).collect()}
    assert got == {"a": 9.0, "b": 5.0, "c": None}


def test_asof_keeps_null_score_of_matched_day(spark):
    panel_rows = spark.createDataFrame(
        [(0.5, "C", dt.date(2024, 1, 1), 10.0), (None, "C", dt.date(2024, 1, 2), 11.0),
         (0.9, "C", dt.date(2024, 1, 3), 12.0)],
        "avg_score_title double, company string, pub_date date, close double")
    forecasts = spark.createDataFrame(
        [("d1", "C", dt.datetime(2024, 1, 1), 1.0, 1.0), ("d3", "C", dt.datetime(2024, 1, 3), 1.0, 1.0)], PRED)
    got = {r.model_name: (r.pub_date, r.avg_score_title) for r in evaluation.asof_prior_day(forecasts, panel_rows).collect()}
    assert got == {"d1": (None, None), "d3": (dt.date(2024, 1, 2), None)}


def test_latest_summary_no_data_row(spark):
    report = spark.createDataFrame([], "avg_score_title double, company string, model_name string, true_value double,"
                                       " predicted_value double, date timestamp, mape double, mae double,"
                                       " pub_date date, close double")
    wanted = spark.createDataFrame([("AAPL",)], "company string")
    r = evaluation.latest_summary(report, wanted).collect()[0]
    assert (r.model_name, r.date, r.predicted_value, r.true_value, r.close, r.difference) == \
        ("No data", None, 0.0, 0.0, None, 0.0)
