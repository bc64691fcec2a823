"""Statistics against known values and brute-force NumPy on small built series."""

import datetime as dt
import math

import numpy as np
import pytest

from immunage.functions.distributions import shapiro_wilk, t_two_sided_p
from immunage.operators import stats
from immunage.plans.repertoire import shannon_entropy_by


def series(spark, values, start=dt.date(2020, 1, 6)):
    rows = [(start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "week_date date, age_index double")


def test_correlation_p_values_match_published_figures():
    assert t_two_sided_p(-0.22879327929183244, 350) == pytest.approx(1.542799444653202e-05, rel=1e-9)
    assert t_two_sided_p(-0.4312023211241421, 350) == pytest.approx(2.789480967387311e-17, rel=1e-9)
    assert t_two_sided_p(1.0, 10) == 0.0


def test_shapiro_wilk_textbook_example():
    w, p = shapiro_wilk([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    assert w == pytest.approx(0.78881, abs=1e-5)
    assert p == pytest.approx(0.0067, abs=2e-4)
    assert shapiro_wilk([1, 1, 1, 1]) == (None, None)
    assert shapiro_wilk([1, 2]) == (None, None)


def test_normality_job_is_order_free_and_null_for_constants(spark):
    vals = [3.0, 1.0, 4.0, 1.5, 5.0, 9.0, 2.0, 6.0]
    a = stats.normality(series(spark, vals), "age_index").collect()[0]
    b = stats.normality(series(spark, vals[::-1]), "age_index").collect()[0]
    assert a["w"] == pytest.approx(b["w"]) and a["n"] == 8
    c = stats.normality(series(spark, [2.0] * 5), "age_index").collect()[0]
    assert c["w"] is None and c["p_value"] is None


def test_describe_biased_moments_and_interpolated_quartiles(spark):
    vals = np.array([1.0, 2.0, 2.0, 3.0, 10.0])
    r = stats.describe(series(spark, vals), "age_index", "week_date").collect()[0]
    m, s = vals.mean(), vals.std()
    assert r["sd"] == pytest.approx(s)
    assert r["skewness"] == pytest.approx(np.mean((vals - m) ** 3) / s ** 3)
    assert r["kurtosis"] == pytest.approx(np.mean((vals - m) ** 4) / s ** 4 - 3)
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 2.0, 3.0)
    const = stats.describe(series(spark, [4.0, 4.0, 4.0]), "age_index", "week_date").collect()[0]
    assert const["sd"] == 0 and const["skewness"] is None and const["kurtosis"] is None


def test_autocorrelation_uses_each_slice_own_moments(spark):
    vals = np.array([1.0, 3.0, 2.0, 5.0, 4.0, 6.0, 8.0, 7.0])
    got = {r["lag"]: r for r in stats.autocorrelation(series(spark, vals), "age_index", "week_date").collect()}
    assert set(got) == {1, 4}
    assert got[1]["acf"] == pytest.approx(np.corrcoef(vals[1:], vals[:-1])[0, 1])
    assert got[4]["n_pairs"] == 4


def test_linear_trend_brute_force(spark):
    vals = np.array([0.5, 1.0, 0.7, 1.9, 2.2, 2.1])
    r = stats.linear_trend(series(spark, vals), "age_index", "week_date").collect()[0]
    t = np.arange(len(vals))
    slope, icpt = np.polyfit(t, vals, 1)
    rr = np.corrcoef(t, vals)[0, 1]
    assert r["slope"] == pytest.approx(slope) and r["intercept"] == pytest.approx(icpt)
    assert r["r"] == pytest.approx(rr) and r["r_squared"] == pytest.approx(rr ** 2)
    assert r["p_value"] == pytest.approx(t_two_sided_p(rr, len(vals)))


def test_spearman_averages_tied_ranks(spark):
    rows = [("c", float(x), float(y)) for x, y in [(1, 2), (2, 2), (3, 5), (4, 4), (5, 6), (6, 9), (7, 9)]]
    df = spark.createDataFrame(rows, "country_code string, x double, y double")
    got = {r["method"]: r for r in stats.correlation_tests(df, "x", "y", keys=["country_code"]).collect()}
    ry = [1.5, 1.5, 4, 3, 5, 6.5, 6.5]
    assert got["spearman"]["r"] == pytest.approx(np.corrcoef(range(1, 8), ry)[0, 1])
    short = spark.createDataFrame(rows[:5], "country_code string, x double, y double")
    assert all(r["r"] is None for r in stats.correlation_tests(short, "x", "y", keys=["country_code"]).collect())


def test_histogram_counts_cover_every_value(spark):
    vals = [0.0, 0.1, 0.1, 0.5, 0.9, 1.0, 1.0, 3.0]
    rows = stats.histogram(series(spark, vals), "age_index").orderBy("bin").collect()
    assert sum(r["count"] for r in rows) == len(vals)
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 3.0
    one = stats.histogram(series(spark, [2.0, 2.0]), "age_index").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in one] == [(1.5, 2.5, 2)]


def test_kernel_density_matches_direct_sum(spark):
    vals = np.array([0.0, 0.4, 1.0, 1.1, 2.5])
    rows = stats.kernel_density(series(spark, vals), "age_index").orderBy("point").collect()
    h = vals.std(ddof=1) * len(vals) ** -0.2
    x = rows[57]["x"]
    direct = np.mean(np.exp(-0.5 * ((x - vals) / h) ** 2) / (h * math.sqrt(2 * math.pi)))
    assert len(rows) == 200 and rows[57]["density"] == pytest.approx(direct)


def test_quartile_bins_share_ties_and_drop_repeated_edges(spark):
    df = spark.createDataFrame([("c", float(v)) for v in [1, 1, 1, 1, 2, 3]], "country_code string, v double")
    got = sorted((r["v"], r["bin"]) for r in stats.quantile_bins(df, "v", keys=["country_code"]).collect())
    # edges 1, 1, 1, 1.75, 3 -> distinct 1, 1.75, 3: two bins, the lowest also takes the minimum
    assert got == [(1.0, 1), (1.0, 1), (1.0, 1), (1.0, 1), (2.0, 2), (3.0, 2)]


def test_entropy_of_weights(spark):
    df = spark.createDataFrame([("s", 1.0), ("s", 1.0), ("s", 2.0), ("z", 0.0), ("n", 1.0), ("n", None),
                                ("o", 5.0), ("o", 0.0)], "sample string, w double")
    got = {r["sample"]: r["entropy"] for r in shannon_entropy_by(df, "sample", "w").collect()}
    assert got["s"] == pytest.approx(1.5 * math.log(2))
    assert got["z"] is None and got["n"] is None and got["o"] == pytest.approx(0.0)
