import datetime as dt

import numpy as np
import pytest

from tickercast.operators import features, panel, regression
from tickercast.plans.run_dates import TRAINING_START
from tickercast.schemas import FEATURES
from tickercast.sources.tables import read_table


def _frame(spark, tables_dir):
    p = panel.panel_keep_prices(read_table(spark, tables_dir, "news_articles"),
                                read_table(spark, tables_dir, "price_bars"))
    return features.model_frame(p, TRAINING_START)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_predictions_match_numpy_lstsq(spark, request, tables):
    frame = _frame(spark, request.getfixturevalue(tables)).cache()
    models = regression.fit_from_frame(frame)
    got = {r.company: r.predicted_value for r in regression.predict_from_frame(frame, models).collect()}
    mae = {r.company: r.mae for r in regression.training_mae_from_frame(frame, models).collect()}
    pdf = frame.select("company", "is_train", "is_score", "target", *[f"z_{f}" for f in FEATURES]).toPandas()
    checked = 0
    for company, g in pdf.groupby("company"):
        train = g[g.is_train]
        if train.empty:
            assert company not in got
            continue
        X = train[[f"z_{f}" for f in FEATURES]].to_numpy(float)
        y = train["target"].to_numpy(float)
        xm, ym = X.mean(axis=0), y.mean()
        beta, *_ = np.linalg.lstsq(X - xm, y - ym, rcond=None)
        x_score = g[g.is_score][[f"z_{f}" for f in FEATURES]].to_numpy(float)[0]
        want = ym + (x_score - xm) @ beta
        assert got[company] == pytest.approx(want, rel=1e-6, abs=1e-6)
        fitted = ym + (X - xm) @ beta
        assert mae[company] == pytest.approx(np.abs(y - fitted).mean(), rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 0


def _toy_frame(spark, duplicate: bool):
    rows = []
    for i, (x, y) in enumerate([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, None)]):
        rows.append(("C", dt.date(2024, 1, 1 + i), x, x if duplicate else 0.0, y, i == 3, i < 3))
    return spark.createDataFrame(
        rows, "company string, model_date date, z_a double, z_b double, target double,"
              " is_score boolean, is_train boolean")


@pytest.mark.parametrize("duplicate", [False, True])
def test_toy_fit_predicts_nine(spark, duplicate):
    frame = _toy_frame(spark, duplicate)
    model = regression.fit_from_frame(frame, ["a", "b"]).first()
    beta = np.array(model["coefficients"])
    pred = model["intercept"] + beta @ np.array([4.0, 4.0 if duplicate else 0.0])
    assert pred == pytest.approx(9.0)
    if duplicate:
        # minimum-norm: the weight is shared equally by the two copies
        assert beta[0] == pytest.approx(beta[1])


def test_features_that_nearly_coincide(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=3000)
    b = a * (1 + 1e-5 * rng.normal(size=3000))
    y = 3 * a - 2 * b + 7
    rows = [("C", dt.date(2024, 1, 1), float(i), float(j), float(t), True) for i, j, t in zip(a, b, y)]
    frame = spark.createDataFrame(rows, "company string, model_date date, z_a double, z_b double, target double, is_train boolean")
    model = regression.fit_from_frame(frame.repartition(5), ["a", "b"]).first()
    X = np.column_stack([a, b])
    want, *_ = np.linalg.lstsq(X - X.mean(axis=0), y - y.mean(), rcond=None)
    assert model["n_train"] == 3000
    assert model["coefficients"] == pytest.approx(list(want), rel=1e-6)
    assert np.abs(X @ model["coefficients"] + model["intercept"] - y).max() < 1e-8
