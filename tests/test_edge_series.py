"""Constant and short series, infinite numbers, and runs whose input changes."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immunage.functions.parsing import lenient_double
from immunage.operators import forecast, normalize, recurrent, stats
from immunage.operators.timeseries import interpolate_asof
from immunage.plans import build


@pytest.fixture(scope="module")
def series(spark):
    """Key ``flat`` holds one value whose sums round differently in each of 8 partitions."""
    start, rng = dt.date(2020, 1, 6), random.Random(2)
    rows = [(key, i, start + dt.timedelta(7 * i), 3.3 if key == "flat" else rng.random(), rng.random())
            for i in range(392) for key in ("flat", "free")]
    return spark.createDataFrame(rows, "k string, t int, week date, v double, y double").repartition(8)


def by_key(df):
    return {key: [r for r in df.collect() if r["k"] == key] for key in ("flat", "free")}


def test_constant_series_have_no_correlation_and_stop_no_other(series):
    for rows, value in ((stats.correlation_tests(series, "v", "y", ["k"]), "r"),
                        (stats.autocorrelation(series, "v", "t", keys=["k"]), "acf"),
                        (stats.cross_correlation(series, "v", "y", "t", keys=["k"]), "r"),
                        (stats.linear_trend(series, "v", "t", ["k"]), "r")):
        got = by_key(rows)
        assert got["flat"] and all(r[value] is None for r in got["flat"])
        assert got["free"] and all(r[value] is not None for r in got["free"])


def test_correlations_match_numpy(series):
    rows = [r for r in series.collect() if r["k"] == "free"]
    got = {r["method"]: r["r"] for r in by_key(stats.correlation_tests(series, "v", "y", ["k"]))["free"]}
    assert got["pearson"] == pytest.approx(np.corrcoef([r["v"] for r in rows], [r["y"] for r in rows])[0, 1])


def test_constant_series_have_no_spread(series):
    flat = series.where("k = 'flat'")
    assert {r["z"] for r in normalize.zscore(flat, "v", "z").collect()} == {0.0}
    assert {r["s"] for r in normalize.scale_by_std(flat, ["v"], ["s"]).collect()} == {0.0}
    row = stats.describe(flat, "v", "week").first()
    assert row["sd"] == 0 and row["skewness"] is None and row["kurtosis"] is None
    assert stats.outliers(flat, "v").count() == 0 and stats.kernel_density(flat, "v").count() == 0
    assert by_key(stats.regression_line(series, "y", "v", ["k"]))["flat"][0]["slope"] is None


def test_infinite_numbers_are_no_numbers(spark):
    texts = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string")
    assert [r[0] for r in texts.select(lenient_double("t")).collect()] == [None, None, 1000.0]


def test_models_of_series_without_windows_are_empty(spark):
    windows = spark.createDataFrame([], "k string, inputs array<array<double>>, label double")
    gram, xty, n = forecast.gram_sums(windows)
    coef = forecast.least_squares(gram, xty)
    assert n == 0 and forecast.coefficient_table(spark, coef, ["a"], 12).count() == 0
    last = spark.createDataFrame([("x", i, 1.0) for i in range(12)], "k string, t int, a double")
    assert forecast.recursive_linear_forecast(last, coef, ["a"], "t", ["k"]).count() == 0
    assert recurrent.train_federated(windows, 1, ["k"], hidden=2, epochs=2)[1] == []


def test_recurrent_model_learns_and_ignores_row_order(spark):
    rng = random.Random(5)
    rows = [(i, [[rng.random()] for _ in range(4)]) for i in range(200)]
    rows = [(i, x, x[-1][0]) for i, x in rows]
    trained = [recurrent.train_federated(
        spark.createDataFrame(order, "k int, inputs array<array<double>>, label double"), 1, ["k"], hidden=4, epochs=12,
        lr=0.01, shards=2) for order in (rows, rows[::-1])]
    assert np.allclose(trained[0][0], trained[1][0])
    assert trained[0][1][-1] < 0.5 * trained[0][1][0]


def test_anchors_of_one_date_serve_the_side_they_lie_on(spark):
    day = dt.date(2024, 1, 1)
    anchors = spark.createDataFrame([(day, "a", 1.0), (day, "b", 2.0), (day, "c", 3.0), (day + dt.timedelta(14), "a", 5.0),
                                     (day + dt.timedelta(14), "b", 9.0)], "d date, p string, v double")
    grid = spark.createDataFrame([(day + dt.timedelta(7 * i),) for i in range(3)], "week_date date")
    got = interpolate_asof(anchors, grid, "d", "v", ["p"]).orderBy("week_date").collect()
    assert [r["value"] for r in got] == [3.0, 4.0, 9.0]  # between the last of one date and the first of the next


def test_a_named_run_follows_its_input(spark, data_root):
    small = build.panel_build_run(spark, f"{data_root}/sf0.001", run_name="edge").count()
    other = build.panel_build_run(spark, f"{data_root}/odd", run_name="edge").select(F.max("week_date")).first()[0]
    fresh = build.panel_build_run(spark, f"{data_root}/odd").select(F.max("week_date")).first()[0]
    assert small and other == fresh
    assert build.panel_build_run(spark, f"{data_root}/sf0.001", run_name="edge").count() == small
