"""Values of the model and report jobs on small built tables with known answers."""

import csv
import glob

import numpy as np
import pytest

from immunage.functions import lstm
from immunage.operators.recurrent import recursive_forecast
from immunage.plans import forecasting, reports, statistics
from immunage.sources.stages import StageStore


def test_recursion_feeds_predictions_back_with_covariates_at_zero(spark):
    rng, params = np.random.default_rng(0), lstm.init_params(2, 4, 1, 3)
    window = rng.normal(size=(5, 2))
    table = spark.createDataFrame([("a", i, *map(float, row)) for i, row in enumerate(window)], "k string, t int, u double, v double")
    got = recursive_forecast(table, lstm.flatten(params, 1), ["u", "v"], "t", ["k"], 4, 1, steps=3).orderBy("step").collect()
    want = []
    for _ in range(3):
        want.append(float(lstm.forward(params, window[None], 4, 1)[0][0]))
        window = np.vstack([window[1:], [want[-1], 0.0]])
    assert [r["prediction"] for r in got] == pytest.approx(want)


def windows_table(spark, rng, n=600):
    rows = []
    for _ in range(n):
        past, known = rng.normal(size=(2, 1)), rng.normal(size=(1, 1))
        rows.append((past.tolist(), known.tolist(), [float(2 * past[1, 0] - known[0, 0] + rng.exponential())]))
    return spark.createDataFrame(rows, "encoder array<array<double>>, decoder_known array<array<double>>, target array<double>"), rows


def test_correlations_and_seasons_are_stacked_for_every_country(spark):
    correlations = spark.createDataFrame([("A", "pearson", 0.5, 0.01, 30), ("B", "spearman", None, None, 3)],
                                         "country_code string, method string, r double, p_value double, n int")
    seasons = spark.createDataFrame([("2023_full", "Children", 0.1, 0.2, 26, 55.0, 4)],
                                    "report_id string, age_subgroup string, season_mean double, season_sd double, n_weeks bigint, ve_mean double, n_networks bigint")
    countries = spark.createDataFrame([("A",), ("B",)], "country_code string")
    season = "Index season mean vs VE 2023_full Children"
    got = {(r[0], r[1]): tuple(r)[2:] for r in statistics.correlation_table(correlations, seasons, countries).collect()}
    assert got == {("A", "Index vs AH3 (Pearson)"): (0.5, 0.01, 30, None, None), ("B", "Index vs AH3 (Spearman)"): (None, None, 3, None, None),
                   ("A", season): (None, None, 26, 0.1, 55.0), ("B", season): (None, None, 26, 0.1, 55.0)}


def test_report_values_are_rounded_half_to_even(spark):
    table = spark.createDataFrame([("a", 0.00025, 0.0001234, 7), ("b", 0.00035, None, 8)], "name string, x double, p_value double, n int")
    assert [tuple(r) for r in reports.format_for_report(table).orderBy("name").collect()] == [("a", 0.0002, "1.234e-04", 7), ("b", 0.0004, None, 8)]


def test_report_files_hold_the_values_of_their_jobs(spark, data_root):
    data_dir, store = f"{data_root}/sf0.001", StageStore.fresh(spark, "report-values")
    paths = {r["table"]: r["path"].removeprefix("file:") for r in reports.report_tables_export(spark, data_dir, store).collect()}

    def read(table):
        with open(glob.glob(f"{paths[table]}/part-*")[0], newline="") as file:
            return list(csv.DictReader(file))

    ar1 = {(r["country_code"], str(r["step"])): r["value"] for r in forecasting.ar1_fallback_forecast(spark, data_dir, store).collect()}
    written = {(r["country_code"], r["step"]): float(r["value"]) for r in read("trajectories") if r["model"] == "ar1"}
    assert written == pytest.approx(ar1, abs=6e-5) and len(written) >= 12
    described = statistics.index_descriptives(spark, data_dir, store).first()
    row = read("descriptives")[0]
    assert (int(row["n"]), float(row["mean"]), row["first_week"]) == (described["n"], pytest.approx(described["mean"], abs=6e-5), str(described["first_week"]))
    assert {r["regime"]: int(r["n_weeks"]) for r in read("regimes")} == {
        r["regime"]: r["n_weeks"] for r in statistics.index_regimes(spark, data_dir, store).collect()}
