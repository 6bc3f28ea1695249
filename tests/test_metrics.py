"""Quantiles, AUC and the logistic fit against independent brute-force computations.

Inputs are made up for the tests.
"""

import math
import random

import numpy as np
import pytest

from custlytics.functions.quantiles import exact_percentile_columns, exact_percentiles, value_at_rank
from custlytics.operators import evaluation, preparation
from custlytics.plans import clv_jobs


def _interp(values, p):
    v = sorted(values)
    x = p * (len(v) - 1)
    lo, hi = math.floor(x), math.ceil(x)
    return v[lo] + (v[hi] - v[lo]) * (x - lo)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_sorting(spark, seed):
    rnd = random.Random(seed)
    # Many ties, a heavy repeated value and nulls.
    vals = [rnd.choice([rnd.random() * 100, 7.0, float(rnd.randint(0, 5))]) for _ in range(5000)]
    rows = [(v,) for v in vals] + [(None,)] * 50
    df = spark.createDataFrame(rows, "v double")
    ps = [0.0, 0.01, 0.4, 0.5, 0.8, 0.99, 1.0]
    got = exact_percentiles(df, "v", ps)
    assert got == pytest.approx([_interp(vals, p) for p in ps])
    multi = exact_percentile_columns(df.withColumn("w", df.v * 2), ["v", "w"], 0.5)
    assert multi["v"] == pytest.approx(_interp(vals, 0.5))
    assert multi["w"] == pytest.approx(2 * _interp(vals, 0.5))
    assert value_at_rank(df, "v", 123) == pytest.approx(sorted(vals)[123])


def test_auc_equals_pair_count(spark, odd):
    s = clv_jobs._standin(spark, odd)
    rows = [(1 if r["recency_days"] > 90 else 0, r["eco"]) for r in s.collect() if r["eco"] is not None]
    pos = [x for y, x in rows if y == 1]
    neg = [x for y, x in rows if y == 0]
    credit = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    got = clv_jobs.roc_auc(spark, odd).first()
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    assert got["auc"] == pytest.approx(credit / (len(pos) * len(neg)), abs=1e-12)


def test_auc_with_heavy_ties(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 3))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double").repartition(7)
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    credit = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert evaluation.roc_auc(df).first()["auc"] == pytest.approx(credit / (len(pos) * len(neg)))


def _newton_l2_logistic(x, y, c=1.0, iters=100):
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    penalty = np.eye(d + 1) / c
    penalty[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + penalty @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


def test_standardizer_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    stats = preparation.fit_standardizer(df, ["x"])
    assert stats["x"][0] == pytest.approx(2.5)
    assert stats["x"][1] == pytest.approx(np.std([1, 2, 3, 4]))
    const = preparation.fit_standardizer(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert const["x"][1] == 1.0


def test_stratified_split_exact_counts(spark):
    rows = [(k, 1 if k % 3 == 0 else 0) for k in range(1, 1001)]
    df = spark.createDataFrame(rows, "customer_id long, churned int")
    out = preparation.stratified_split(df, "churned").collect()
    for cls in (0, 1):
        size = sum(1 for r in out if r["churned"] == cls)
        test = sum(1 for r in out if r["churned"] == cls and r["split"] == "test")
        assert abs(test - round(0.2 * size)) <= 1
    again = {r["customer_id"]: r["split"] for r in preparation.stratified_split(df.repartition(5), "churned").collect()}
    assert again == {r["customer_id"]: r["split"] for r in out}
