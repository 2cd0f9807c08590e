"""Rebuilding from landed responses, late news, the shared model and flags on the raw table."""

import datetime as dt
import json

import numpy as np
import pytest
from tickercast.operators import features, regression
from tickercast.plans import panel_jobs, training_jobs
from tickercast.plans.run_dates import TRAINING_START
from tickercast.schemas import FEATURES
from tickercast.sources import ledger


def test_pooled_model_is_least_squares_over_all_companies(spark, sf001):
    frame = features.model_frame(panel_jobs.build_panel(spark, sf001), TRAINING_START).checkpoint()
    rows = frame.toPandas()
    train = rows[rows.is_train]
    x, y = train[[f"z_{f}" for f in FEATURES]].to_numpy(float), ((train.target - train.mean_close) / train.scale_close).to_numpy(float)
    beta, *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
    scored = rows[rows.is_score]
    value = y.mean() + (scored[[f"z_{f}" for f in FEATURES]].to_numpy(float) - x.mean(axis=0)) @ beta
    want = dict(zip(scored.company, scored.mean_close + scored.scale_close * value))
    found = {r.company: r for r in regression.pooled_forecast(frame).collect()}
    assert found.keys() == want.keys()
    assert all(found[c].predicted_value == pytest.approx(want[c], rel=1e-7) for c in want)
    assert {c: r.n_train for c, r in found.items()} == {c: int((train.company == c).sum()) for c in want}
    assert training_jobs.pooled_forecast_job(spark, sf001).count() == len(want)
    assert regression.pooled_forecast(frame.where("false")).count() == 0


def test_flags_on_the_raw_table(spark, scratch):
    raw = spark.createDataFrame([("a", False), ("b", True), ("c", None), ("d", False)], "unique_id string, is_processed boolean")
    pending = ledger.flagged_pending(raw)
    assert sorted(r.unique_id for r in pending.collect()) == ["a", "d"]
    after = ledger.mark_flagged(raw, pending, f"{scratch}/raw")
    assert {r.unique_id: r.is_processed for r in after.collect()} == {"a": True, "b": True, "c": None, "d": True}
    assert ledger.flagged_pending(after).count() == 0
