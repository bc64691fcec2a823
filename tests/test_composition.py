"""Cell-type composition, covariate adjustment and batch correction with covariates."""

import random

import numpy as np
import pytest

from immunage.plans import composition
from immunage.sources.stages import StageStore


def test_composition_counts_each_cell_once(spark):
    cells = spark.createDataFrame(
        [(1, "a", "B cell"), (1, "a", "B cell"), (2, "a", " b-CELL "), (3, "a", "T cell"), (4, "a", None), (5, "a", " "),
         (6, "b", "T cell"), (7, "c", None)], "obs_pos long, donor_id string, l1_label string")
    got = {(r["donor_id"], r["cell_type"]): (r["n_cells"], r["share"]) for r in composition.composition(cells).collect()}
    assert got == {("a", "b cell"): (2, 2 / 3), ("a", "t cell"): (1, 1 / 3), ("b", "b cell"): (0, 0.0),
                   ("b", "t cell"): (1, 1.0)}


def test_adjusted_ratio_is_the_least_squares_rest(spark):
    rng = random.Random(1)
    rows = [(str(i), rng.uniform(20, 90) if i % 7 else None, float(i % 2), 1, 0.5 if i % 9 else 20.0, rng.gauss(0, 1))
            for i in range(60)]  # disease is constant
    donors = spark.createDataFrame(
        rows, "donor_id string, age_num double, sex_code double, disease_flag int, bt_ratio double, ratio_z double")
    got = {r["donor_id"]: r["adjusted_z"] for r in composition.adjust_ratio(donors).collect()}
    fit = [r for r in rows if r[1] is not None and r[4] < 10]
    design = np.array([[1, *r[1:4]] for r in fit])
    z = np.array([r[5] for r in fit])
    rest = z - design @ np.linalg.lstsq(design, z, rcond=None)[0]
    assert [got[r[0]] for r in fit] == pytest.approx(rest.tolist(), abs=1e-9)
    assert sum(v is not None for v in got.values()) == len(fit)


def test_batch_shift_goes_and_covariate_effect_stays(spark):
    rng = random.Random(4)
    donors, batches, shares = [], [], []
    for i in range(240):
        batch, age = i % 3, rng.uniform(20, 90) + 10 * (i % 3)
        donors.append((str(i), age, float(rng.random() < 0.5), int(rng.random() < 0.3)))
        batches.append((str(i), f"batch {batch}"))
        for t in range(8):
            shares.append((str(i), f"type {t}", 0.2 + 0.002 * age * (-1) ** t + 0.1 * batch * (1 + t % 3) + rng.gauss(0, 0.02)))
        shares.append((str(i), "even", 0.5))
    table = spark.createDataFrame(donors, "donor_id string, age_num double, sex_code double, disease_flag int")
    got = composition.correct_composition(
        spark.createDataFrame(shares, "donor_id string, cell_type string, share double"), table,
        spark.createDataFrame(batches, "donor_id string, batch string"), StageStore.fresh(spark, "tests")).collect()
    ages = {d[0]: d[1] for d in donors}
    assert all(not r["corrected"] and r["share_corrected"] == 0.5 for r in got if r["cell_type"] == "even")
    for t in range(8):
        rows = [r for r in got if r["cell_type"] == f"type {t}"]
        design = np.array([[1, ages[r["donor_id"]], r["batch"] == "batch 1", r["batch"] == "batch 2"] for r in rows], float)
        found = np.linalg.lstsq(design, np.array([r["share_corrected"] for r in rows]), rcond=None)[0]
        assert found[1] == pytest.approx(0.002 * (-1) ** t, abs=2e-4)
        assert abs(found[2]) < 0.01 and abs(found[3]) < 0.01
