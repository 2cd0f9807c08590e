import datetime as dt

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from tickercast.functions import calendar
from tickercast.operators import prototype, regression
from tickercast.plans import panel_jobs, training_jobs
from tickercast.plans.run_dates import TRAINING_START


def test_trading_calendar_matches_sql(spark, sf001):
    got = training_jobs.trading_calendar_job(spark, sf001, "2024-11-20", "2025-01-10")
    sql = calendar.TRADING_CALENDAR_SQL_TEMPLATE.format(from_date="2024-11-20", to_date="2025-01-10")
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), sql))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_next_trading_day_matches_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(spark_rows(training_jobs.next_trading_day_job(spark, d)),
                     duck_rows(duck(d), calendar.NEXT_TRADING_DAY_SQL))


def test_next_session_examples(spark, sf001):
    holidays = spark.read.parquet(f"{sf001}/holidays.parquet")
    days = spark.createDataFrame([(dt.date(2024, 1, 12),), (dt.date(2024, 3, 28),), (dt.date(2024, 8, 30),)], "day date")
    got = {r.day: r.next_session for r in calendar.attach_next_session(days, "day", holidays).collect()}
    assert got == {dt.date(2024, 1, 12): dt.date(2024, 1, 16), dt.date(2024, 3, 28): dt.date(2024, 4, 1),
                   dt.date(2024, 8, 30): dt.date(2024, 9, 3)}


def test_prediction_rows_shape(spark, sf001):
    rows = training_jobs.prediction_rows_job(spark, sf001).collect()
    preds = {r.company: r for r in panel_jobs.predict_next_close_job(spark, sf001).collect()}
    assert rows and len(rows) == len(preds)
    for r in rows:
        p = preds[r.company]
        assert r.model_name == f"{r.company}_{p.pub_date.isoformat()}"
        assert r.date.date() > p.pub_date and r.date.weekday() < 5 and r.true_value is None
        assert r.predicted_value == p.predicted_value


def test_train_and_predict_reruns_replace(spark, sf001, scratch):
    preds_path, models_path = f"{scratch}/preds", f"{scratch}/models"
    first = training_jobs.train_and_predict_job(spark, sf001, predictions_path=preds_path, models_path=models_path)
    n = first.count()
    assert n > 0
    training_jobs.train_and_predict_job(spark, sf001, predictions_path=preds_path, models_path=models_path)
    assert spark.read.parquet(preds_path).count() == n
    models = spark.read.parquet(models_path)
    assert models.count() == n
    stale = training_jobs.train_and_predict_job(spark, sf001, as_of="2030-01-01",
                                                predictions_path=f"{scratch}/p2", models_path=f"{scratch}/m2")
    assert stale.count() == 0


def test_backtest_last_run_equals_training(spark, sf001):
    end = dt.date(2025, 5, 30)
    bt = training_jobs.walk_forward_backtest_job(spark, sf001, start=end, end=end)
    got = {r.company: r.predicted_value for r in bt.collect()}
    panel = panel_jobs.build_panel(spark, sf001)
    want = {r.company: r.predicted_value for r in regression.predict_next_close(panel, TRAINING_START).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c] == pytest.approx(want[c], rel=1e-6, abs=1e-6)


def test_backtest_midway_equals_training_on_slice(spark, sf001):
    day = dt.date(2025, 1, 15)
    bt = training_jobs.walk_forward_backtest_job(spark, sf001, start=day, end=day)
    got = {r.company: (r.predicted_value, r.true_value) for r in bt.collect()}
    from pyspark.sql import functions as F
    panel = panel_jobs.build_panel(spark, sf001).where(F.col("pub_date") <= day)
    want = {r.company: r.predicted_value for r in regression.predict_next_close(panel, TRAINING_START).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][0] == pytest.approx(want[c], rel=1e-6, abs=1e-6)


def test_incremental_fit_matches_sql(spark, sf001):
    got = training_jobs.incremental_fit_job(spark, sf001)
    assert_same_rows(spark_rows(got), duck_rows(duck(sf001), prototype.INCREMENTAL_FIT_SQL), rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_prototype_mae_matches_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = training_jobs.prototype_mae_job(spark, d)
    assert_same_rows(spark_rows(got), duck_rows(duck(d), prototype.PROTOTYPE_MAE_SQL), rel=1e-9, abs_=1e-9)


def test_prototype_mae_by_hand(spark):
    models = spark.createDataFrame(
        [("AAA", dt.date(2025, 1, 1), "AAA_model_2025-01-01", ["open", "high", "low", "volume"],
          [0.0, 0.0, 0.0, 0.0], [1.0, 1.0, 0.0, 1.0], [1.0, 0.0, 0.0, 0.0], 0.0, 10),
         ("BBB", dt.date(2025, 1, 1), "BBB_model_2025-01-01", ["open", "high", "low", "volume"],
          [0.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0], [0.0, 0.0, 0.0, 0.0], 0.0, 10)],
        "company string, date date, model_name string, features array<string>, means array<double>, "
        "scales array<double>, coefficients array<double>, intercept double, n_train bigint")
    bars = spark.createDataFrame(
        [("AAA", dt.date(2025, 1, 2), 2.0, 0.0, 0.0, 1.0, 0),
         ("AAA", dt.date(2025, 1, 2), 2.0, 0.0, 0.0, 1.0, 0),    # loaded twice
         ("AAA", dt.date(2025, 1, 3), 4.0, 0.0, 0.0, 1.0, 0),
         ("AAA", dt.date(2024, 12, 31), 9.0, 0.0, 0.0, 0.0, 0),  # before the model: not in the batch
         ("AAA", dt.date(2025, 1, 6), 5.0, 0.0, 0.0, 1.0, None)],  # missing volume: not in the batch
        "stock_symbol string, date date, open double, high double, low double, close double, volume bigint")
    got = {r["company"]: r for r in prototype.prototype_mae(models, bars, eta=0.5).collect()}
    # AAA: x_open = open (the zero scale of low counts as 1); residuals r = open - close = 1 and 3.
    # Step: intercept 0 - 0.5 * mean(r) = -1; open weight 1 - 0.5 * mean(r * open) = 1 - 0.5 * 7 = -2.5.
    # New fits: -1 - 2.5 * 2 = -6 and -1 - 2.5 * 4 = -11, so errors 7 and 12 against close 1.
    assert got["AAA"]["n_batch"] == 2
    assert got["AAA"]["mae"] == pytest.approx(9.5)
    assert got["BBB"]["n_batch"] == 0
    assert got["BBB"]["mae"] is None


def test_backtest_equals_training_on_each_slice(spark, odd):
    from tickercast.operators import dedup

    holidays = {r.date for r in spark.read.parquet(f"{odd}/holidays.parquet").collect()}

    def next_session(d):
        d += dt.timedelta(days=1)
        while d.weekday() >= 5 or d in holidays:
            d += dt.timedelta(days=1)
        return d

    closes = {(s, d): c for s, d, c in duck(odd).execute(
        f"SELECT stock_symbol, date, close FROM ({dedup.DEDUP_STOCKS_SQL})").fetchall()}
    days = [dt.date(2024, 9, 3), dt.date(2024, 12, 24), dt.date(2025, 3, 14), dt.date(2025, 5, 30)]
    from pyspark.sql import functions as F
    bt = training_jobs.walk_forward_backtest_job(spark, odd, start=days[0], end=days[-1]).select(
        "company", "run_date", F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"),
        "predicted_value", "true_value")
    got = {(r.company, r.run_date): (r.date, r.predicted_value, r.true_value)
           for r in bt.collect() if r.run_date in days}
    want = {}
    for day in days:
        panel = panel_jobs.build_panel(spark, odd).where(F.col("pub_date") <= day)
        for r in regression.predict_next_close(panel, TRAINING_START).collect():
            session = next_session(r.pub_date)
            want[(r.company, day)] = (f"{session.isoformat()} 00:00:00", r.predicted_value,
                                      closes.get((r.company, session)))
    assert got.keys() == want.keys() and want
    for k, (date, pred, actual) in want.items():
        g_date, g_pred, g_actual = got[k]
        assert g_date == date, k
        assert g_pred == pytest.approx(pred, rel=1e-6, abs=1e-6), k
        assert g_actual == actual, k
