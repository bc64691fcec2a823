"""Batch correction, forecasting models and the recurrent network on built data."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest

from immunage.functions import lstm
from immunage.functions.arima import fit_arima_regression
from immunage.operators import forecast as fc
from immunage.operators.batch import combat
from immunage.plans.expression import batch_sizes


def test_batch_sizes_mark_batches_of_two_or_more(spark):
    df = spark.createDataFrame([(b,) for b in "AABCCCD"], "batch string")
    got = {r["batch"]: (r["n_samples"], r["eligible"], r["runs"]) for r in batch_sizes(df).collect()}
    assert got == {"A": (2, True, True), "B": (1, False, True), "C": (3, True, True), "D": (1, False, True)}


def test_combat_removes_planted_batch_shifts(spark):
    rng = np.random.default_rng(0)
    rows = []
    for b, (shift, scale) in {"b1": (0.0, 1.0), "b2": (3.0, 2.0)}.items():
        for s in range(25):
            for f in range(10):
                rows.append((f"{b}-{s}", f"g{f}", b, float(f + shift + scale * rng.normal())))
    df = spark.createDataFrame(rows, "sample string, feature string, batch string, value double")
    out = combat(df, "sample", "feature", "value", "batch").toPandas()
    assert set(out["status"]) == {"empirical_bayes"} and len(out) == len(rows)
    means = out.groupby("batch")["corrected"].mean()
    sds = out.assign(c=out["corrected"] - out["feature"].str[1:].astype(float)).groupby("batch")["c"].std()
    assert abs(means["b1"] - means["b2"]) < 0.3
    assert sds["b1"] / sds["b2"] == pytest.approx(1.0, abs=0.25)


def test_combat_with_one_feature_is_location_scale(spark):
    rows = [(f"s{i}", "g", "A" if i < 5 else "B", float(i)) for i in range(10)]
    out = combat(spark.createDataFrame(rows, "sample string, feature string, batch string, value double"),
                 "sample", "feature", "value", "batch").toPandas()
    assert set(out["status"]) == {"location_scale"}
    assert out.groupby("batch")["corrected"].mean().diff().abs().iloc[-1] < 1e-9


def test_linear_model_equals_brute_force_least_squares(spark):
    rng = np.random.default_rng(1)
    rows = []
    for c in ("AAA", "BBB"):
        for t in range(40):
            w = rng.normal(size=(12, 3)).tolist()
            rows.append((c, dt.date(2020, 1, 6) + dt.timedelta(days=7 * t), w, float(rng.normal())))
    df = spark.createDataFrame(rows, "country_code string, week_date date, inputs array<array<double>>, label double")
    gram, xty, n = fc.gram_sums(df.repartition(3))
    coef = fc.least_squares(gram, xty)
    X = np.array([np.r_[np.ravel(r[2]), 1.0] for r in rows])
    y = np.array([r[3] for r in rows])
    assert n == 80
    assert np.allclose(coef, np.linalg.lstsq(X, y, rcond=None)[0], atol=1e-8)


def test_ar1_recursion_and_last_value_fallback(spark):
    x = [1.0, 2.0, 1.5, 2.5, 2.0, 3.0]
    rows = [("c", i, dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), v) for i, v in enumerate(x)]
    rows += [("k", i, dt.date(2020, 1, 6) + dt.timedelta(days=7 * i), 5.0) for i in range(4)]
    df = spark.createDataFrame(rows, "country_code string, t int, week_date date, v double")
    got = {(r["country_code"], r["step"]): r for r in fc.ar1_forecast(df, "v", "t", "week_date", ["country_code"], 3).collect()}
    phi, c = np.polyfit(x[:-1], x[1:], 1)
    f = x[-1]
    for h in (1, 2, 3):
        f = c + phi * f
        assert got[("c", h)]["value"] == pytest.approx(f)
    assert got[("k", 2)]["status"] == "last_value" and got[("k", 2)]["value"] == 5.0
    assert got[("c", 3)]["forecast_week"] == dt.date(2020, 3, 2)


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = lstm.init_params(3, 4, 2, 0)
    X, y = rng.normal(size=(5, 6, 3)), rng.normal(size=5)
    pred, cache = lstm.forward(params, X, 4, 2)
    grads = lstm.backward(params, cache, 2 * (pred - y) / 5, 4, 2)

    def loss(p):
        return np.mean((lstm.forward(p, X, 4, 2)[0] - y) ** 2)

    for name in params:
        idx = tuple(s - 1 for s in params[name].shape)
        bumped = {k: v.copy() for k, v in params.items()}
        bumped[name][idx] += 1e-6
        assert (loss(bumped) - loss(params)) / 1e-6 == pytest.approx(grads[name][idx], abs=1e-5)


def test_arima_regression_recovers_the_regressor_effect():
    rng = np.random.default_rng(1)
    n = 400
    x = rng.poisson(20, size=n).astype(float)
    e = rng.normal(scale=0.5, size=n)
    u = np.zeros(n)
    for t in range(2, n):
        u[t] = 0.5 * u[t - 1] - 0.2 * u[t - 2] + e[t] + 0.3 * e[t - 1]
    y = np.cumsum(u) + 0.05 * x
    params = fit_arima_regression(y, x)
    assert params is not None and params[0] == pytest.approx(0.05, abs=0.01)
    assert fit_arima_regression(y[:10], x[:10]) is None


def test_fit_horizon_cuts_repeats_and_fills_absent_models(spark):
    rows = [("c", "a", s, float(s)) for s in range(1, 15)] + [("c", "b", s, 10.0 * s) for s in (1, 2, 3)]
    df = spark.createDataFrame(rows, "country_code string, model string, step int, value double")
    got = {(r["model"], r["step"]): r["value"] for r in
           fc.fit_horizon(df, ["country_code"], ["a", "b", "z"], steps=12).collect()}
    assert len(got) == 36
    assert got[("a", 12)] == 12.0 and ("a", 13) not in got
    assert got[("b", 3)] == 30.0 and got[("b", 12)] == 30.0
    assert got[("z", 1)] == 0.0


def test_composite_index_equals_cell_component_when_baselines_are_constants(spark):
    from immunage.plans.cells import composite_index
    anchors = spark.createDataFrame([("p1", -1.0), ("p2", 0.0), ("p3", 1.0)], "project string, zcells double")
    anchors = anchors.selectExpr("project", "zcells * sqrt(1.5) AS zcells")
    base = spark.createDataFrame([(0.3, -2.0)], "repertoire_baseline double, expression_baseline double")
    got = {r["project"]: (r["zcells"], r["anchor_value"]) for r in composite_index(anchors, base).collect()}
    for z, v in got.values():
        assert v == pytest.approx(z)


def test_spark_scoring_equals_direct_forward_pass(spark):
    from immunage.operators.recurrent import predict, train_federated

    rng = np.random.default_rng(3)
    X, y = rng.normal(size=(40, 12, 3)), rng.normal(size=40)
    rows = [(f"c{i % 3}", i, [list(map(float, step)) for step in X[i]], float(y[i])) for i in range(40)]
    df = spark.createDataFrame(rows, "country string, pos int, inputs array<array<double>>, label double")
    params = lstm.init_params(3, 8, 2, 1)
    got = {r["pos"]: r["prediction"] for r in predict(df, lstm.flatten(params, 2), 3, 8, 2).collect()}
    want = lstm.forward(params, X, 8, 2)[0]
    assert np.allclose([got[i] for i in range(40)], want, rtol=1e-12, atol=1e-12)

    weights, history = train_federated(df, 3, ["country", "pos"], hidden=8, layers=2, epochs=2, shards=2)
    assert weights.shape == lstm.flatten(params, 2).shape and all(np.isfinite(history))


def test_predictions_take_memory_that_does_not_grow_with_the_windows():
    params, sizes = lstm.init_params(3, 64, 2, 1), []
    for n in (500, 4000):
        X = np.random.default_rng(2).normal(size=(n, 12, 3))
        tracemalloc.start()
        got = lstm.predict(params, X, 64, 2)
        sizes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert np.allclose(got, lstm.forward(params, X, 64, 2)[0], atol=1e-12)
    assert sizes[1] < 1.2 * sizes[0]


def test_predictions_go_on_from_the_state_before_a_step():
    params, X, seen = lstm.init_params(3, 8, 2, 1), np.random.default_rng(3).normal(size=(6, 5, 3)), []
    gates = lstm.gate_weights(params, 8, 2)
    whole = lstm.advance(gates, params, X, lstm.initial_state(6, 8, 2), seen)
    assert len(seen) == 5 and np.allclose(whole, lstm.forward(params, X, 8, 2)[0])
    for step in range(5):
        assert np.allclose(lstm.advance(gates, params, X[:, step:], seen[step]), whole)
