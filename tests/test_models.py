"""Lifetime-value and churn models: held-out quality, persistence and refusal when untrained."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from custlytics.plans import clv_jobs


@pytest.fixture(scope="module")
def fitted(spark, odd):
    state, table = clv_jobs.train_state(spark, odd)
    return state, table


def _rmse(df, pred, actual="target"):
    return df.agg(F.sqrt(F.avg(F.pow(F.col(pred) - F.col(actual), 2)))).first()[0]


def test_regressors_beat_the_training_mean(fitted):
    state, t = fitted
    train, test = t.where("split = 'train'"), t.where("split = 'test'")
    mean = train.agg(F.avg("target")).first()[0]
    baseline = _rmse(test.withColumn("m", F.lit(mean)), "m")
    scored = clv_jobs.predict_clv(state, test)
    assert _rmse(scored, "clv_boosted") < baseline
    assert _rmse(scored, "clv_forest") < baseline
    lo, hi = train.agg(F.min("target"), F.max("target")).first()
    fmin, fmax = scored.agg(F.min("clv_forest"), F.max("clv_forest")).first()
    assert lo - 1e-9 <= fmin and fmax <= hi + 1e-9
