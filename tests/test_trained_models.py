"""ARIMA from a series' own past, forecasts with known answers, and the comparison of trained models."""

import datetime as dt

import numpy as np
import pytest

from immunage.functions.arima import _from_partials, arma_errors, fit_arma, forecast_own_past
from immunage.operators.stats import shift_tests
from immunage.operators.timeseries import interpolate_asof
from immunage.plans import forecasting
from immunage.sources.stages import StageStore

START = dt.date(2022, 1, 3)


def simulated(ar, ma, n, seed=1):
    e, d = np.random.default_rng(seed).normal(size=n), np.zeros(n)
    for t in range(n):
        d[t] = e[t] + sum(c * d[t - k - 1] for k, c in enumerate(ar) if t > k) + sum(c * e[t - k - 1] for k, c in enumerate(ma) if t > k)
    return d


def test_errors_follow_the_recursion():
    ar, ma = np.array([0.5, -0.3]), np.array([0.4, 0.2])
    d = simulated(ar, ma, 50)
    assert arma_errors(ar[None], ma[None], d)[0] == pytest.approx(np.random.default_rng(1).normal(size=50))


@pytest.mark.parametrize("ar, ma", [((0.6, 0.2), (0.4, 0.3)), ((-0.5, 0.3), (-0.9, 0.0)), ((1.2, -0.4), (0.0, 0.0))])
def test_fit_is_as_good_as_any_of_many_tries(ar, ma):
    d = simulated(ar, ma, 300)
    found = fit_arma(d)
    cost = (arma_errors(*[c[None] for c in found], d) ** 2).sum()
    tries = np.random.default_rng(0).uniform(-1, 1, (20_000, 4))
    others = (arma_errors(_from_partials(tries[:, :2]), -_from_partials(tries[:, 2:]), d) ** 2).sum(axis=1)
    assert cost <= min(others.min(), (arma_errors(np.array([ar]), np.array([ma]), d) ** 2).sum())
    for coefs in (found[0], -found[1]):  # stationary and invertible
        assert np.all(np.abs(np.roots([1, *-coefs])) < 1)


def test_own_past_forecast_of_a_known_recursion():
    x = np.cumsum([1.0, 2.0, 1.0, 0.5])
    got = forecast_own_past(x, np.array([0.5, 0.0]), np.zeros(2), 3)
    assert got == pytest.approx(x[-1] + np.cumsum([0.25, 0.125, 0.0625]))


def panel_rows(levels, weeks):
    return [(c, START + dt.timedelta(7 * w), w, float(level(w)), 3 + w % 7, 10 + w % 5) for c, level in levels.items() for w in range(weeks(c))]


SCHEMA = "country_code string, week_date date, time_idx bigint, age_index double, ah3 bigint, spec_processed_nb bigint"


def test_comparison_names_range_and_direction(spark):
    rows = [("c", "up", s, float(s)) for s in range(1, 13)] + [("c", "down", s, float((s - 6) ** 2 if s < 12 else 1)) for s in range(1, 13)]
    got = {r["model"]: r for r in forecasting.compare_forecasts(
        spark.createDataFrame(rows, "country_code string, model string, step int, value double")).collect()}
    assert (got["up"]["mean"], got["up"]["min_value"], got["up"]["max_value"], got["up"]["step1"], got["up"]["step12"]) == (6.5, 1, 12, 1, 12)
    assert got["up"]["sd"] == pytest.approx(np.std(range(1, 13)))
    assert (got["up"]["direction"], got["down"]["direction"]) == ("RECOVERY", "DECLINE")


def test_shifted_series_give_modest_p_values_for_smooth_ones(spark):
    rng = np.random.default_rng(9)
    rows = []
    for k in range(60):  # unrelated series, each much like its own past
        x, y = (np.convolve(rng.normal(size=230), np.ones(31), "valid") for _ in range(2))
        rows += [(str(k), t, float(x[t]), float(y[t])) for t in range(200)]
    rows += [("few", t, float(t), float(t)) for t in range(5)] + [("flat", t, 1.0, float(t)) for t in range(9)]
    got = shift_tests(spark.createDataFrame(rows, "k string, t int, x double, y double"), "x", "y", "t", ["k"]).toPandas()
    plain = got[got["method"] == "pearson"].set_index("k")
    assert plain.loc["few", "n"] == 5 and plain.loc[["few", "flat"], ["r", "p_value"]].isna().all(axis=None)
    assert (plain["p_value"] < 0.05).mean() < 0.15 and (plain["p_value"] >= 1 / 200).sum() == 60


def test_interpolation_across_ranges_equals_that_of_one_task(monkeypatch, spark):
    rng = np.random.default_rng(4)
    anchors = spark.createDataFrame([(k, START + dt.timedelta(int(d)), f"p{i}", float(rng.normal())) for k in ("a", "b")
                                     for i, d in enumerate(rng.integers(0, 900, 25))], "k string, day date, project string, v double")
    grid = spark.createDataFrame([(k, START + dt.timedelta(7 * w)) for k in ("a", "b", "c") for w in range(-3, 140)], "k string, week_date date")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts, store in ((old, None), ("1", StageStore.fresh(spark, "asof")), ("40", StageStore.fresh(spark, "asof"))):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(sorted(map(tuple, interpolate_asof(anchors, grid, "day", "v", ["project"], ["k"], store=store).collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1] == results[2] and len(results[0]) == 429
