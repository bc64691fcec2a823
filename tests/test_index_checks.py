"""Report quarantine, bands on a shared grid, and the index forecast from its own past."""

import datetime as dt
import math

import pytest

from immunage.operators.forecast import backtest_ar1
from immunage.operators.stats import bootstrap_regression_band
from immunage.plans import surveillance
from immunage.sources.stages import StageStore


def test_quarantine_splits_the_latest_reports(spark, data_root):
    store = StageStore.fresh(spark, "quarantine-test")
    broken = surveillance.surveillance_quality_quarantine(spark, f"{data_root}/odd", store)
    latest = surveillance.surveillance_latest(spark, f"{data_root}/odd", store)
    clean, apart = (spark.read.parquet(store.path(f"surveillance_{part}")) for part in ("clean", "quarantined"))
    assert clean.columns == apart.columns == latest.columns
    both = clean.unionByName(apart)
    assert both.exceptAll(latest).count() == latest.exceptAll(both).count() == 0
    keys = list(surveillance.REVISION_KEY)
    assert broken.select(*keys).distinct().count() == apart.count()


def test_bands_share_one_grid_and_a_constant_country_has_no_heights(spark):
    rows = [("A", i, i / 10, 3.0 * i / 10 + 1 + math.sin(i)) for i in range(40)]
    rows += [("B", i, 7.5, float(i)) for i in range(5)] + [("C", i, 99.0 * i, 1.0) for i in range(2)]
    df = spark.createDataFrame(rows, "k string, id int, x double, y double")
    band = bootstrap_regression_band(df, "y", "x", "id", keys=["k"], n_boot=200, grid_points=11, shared_grid=True).collect()
    by = {k: sorted((r for r in band if r["k"] == k), key=lambda r: r["point"]) for k in "ABC"}
    assert [r["x"] for r in by["A"]] == [r["x"] for r in by["B"]] == pytest.approx([0.75 * i for i in range(11)])
    assert not by["C"]  # two rows are too few, and don't widen the grid
    assert all(r["fit"] is r["lower"] is r["upper"] is None and r["n"] == 5 for r in by["B"])
    assert all(r["lower"] <= r["fit"] <= r["upper"] for r in by["A"])


def test_backtest_ignores_values_after_an_origin(spark):
    walk = [("A", i, math.sin(i / 5) + i / 50) for i in range(56)]
    schema = "k string, i int, x double"
    before = backtest_ar1(spark.createDataFrame(walk[:54], schema), "x", "i", ["k"])
    wild = backtest_ar1(spark.createDataFrame([*walk[:54], ("A", 54, 1e6)], schema), "x", "i", ["k"])
    count = {(r["model"], r["step"]): r["n_forecasts"] for r in before.collect()}
    assert count == {(m, s): 3 - s for m in ("ar1", "last_value") for s in (1, 2)}
    # the added value is forecast at step 1 by one more origin, whose error it alone sets
    mae = [{(r["model"], r["step"]): r["mae"] * r["n_forecasts"] for r in t.collect()} for t in (before, wild)]
    assert mae[1]["last_value", 1] - mae[0]["last_value", 1] == pytest.approx(1e6 - walk[53][2])
    flat = backtest_ar1(spark.createDataFrame([("A", i, 2.0) for i in range(60)], schema), "x", "i", ["k"]).collect()
    assert all(r["mae"] == 0 and r["skill"] is None for r in flat)
