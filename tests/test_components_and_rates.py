"""Principal components against a singular value decomposition, and rate ratios against planted ones."""

import datetime as dt

import numpy as np
import pytest

from immunage.operators.rates import has_one_maximum, seasonal_association
from immunage.plans.expression import batch_components
from immunage.sources.stages import StageStore


def test_components_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(8)
    tpm = np.round(rng.gamma(1, 20, (15, 8)), 2)  # genes, samples
    tpm[:, 4:] *= 3
    names, batches = [f"s{i}" for i in range(8)], ["a"] * 4 + ["b"] * 4
    text = [[("NA" if (g, s) == (0, 0) else "-4" if (g, s) == (1, 1) else str(tpm[g, s])) for s in range(8)] for g in range(15)]
    tpm[0, 0] = tpm[1, 1] = 0
    rows = spark.createDataFrame([("m", g + 3, f"G{g}", f"S{g}", line) for g, line in enumerate(text)],
                                 "block_id string, line_no bigint, gene_id string, gene_symbol string, tpm array<string>").repartition(3)
    header = spark.createDataFrame([("m", i, n) for i, n in enumerate(names)], "block_id string, position int, sample_id string")
    samples = spark.createDataFrame(list(zip(names, batches)), "sample_id string, batch string").repartition(3)
    genes = spark.createDataFrame([(g + 3, g + 1) for g in range(15)], "line_no bigint, gene_rank int")
    got = sorted(batch_components(StageStore.fresh(spark, "components"), rows, header, samples, genes).collect())
    logs = np.log2(tpm.T + 1)
    u, sizes, _ = np.linalg.svd(logs - logs.mean(axis=0), full_matrices=False)
    scores = u * sizes
    between = sum(4 * scores[b].mean(axis=0) ** 2 for b in (slice(0, 4), slice(4, 8))) / np.maximum((scores ** 2).sum(axis=0), 1e-30)
    assert [r["component"] for r in got] == list(range(1, 8)) and {(r["n_samples"], r["n_genes"]) for r in got} == {(8, 15)}
    assert [r["variance_share"] for r in got] == pytest.approx((sizes ** 2 / (sizes ** 2).sum())[:7])
    assert [r["batch_share"] for r in got] == pytest.approx(between[:7], abs=1e-9)
    one = batch_components(StageStore.fresh(spark, "components"), rows, header, samples.where("sample_id = 's1'"), genes)
    assert one.count() == 0


def test_planted_rate_ratio_is_found_and_does_not_depend_on_the_unit_of_exposure(spark):
    rng, rows = np.random.default_rng(2), []
    for country, effect in (("up", 0.7), ("none", 0.0), ("flat", 0.0), ("few", 0.0)):
        for w in range(300 if country != "few" else 40):
            day = dt.date(2018, 1, 1) + dt.timedelta(7 * w)
            wave = 2 * np.pi * (day - dt.date(1970, 1, 1)).days / 365.25
            x, tested = (1.0 if country == "flat" else float(rng.normal())), int(rng.integers(0, 900))
            rows.append((country, day, int(rng.poisson(tested * np.exp(-3 + effect * x + np.sin(wave)))), tested, x))
    table = spark.createDataFrame(rows, "country string, week date, hits bigint, tested bigint, x double")
    got = {r["country"]: r for r in seasonal_association(table, "hits", "tested", "x", "week", ["country"]).collect()}
    assert got.keys() == {"up", "none", "flat"} and got["flat"]["effect"] is None and got["flat"]["n_weeks"] > 290
    assert got["up"]["effect"] == pytest.approx(0.7, abs=4 * got["up"]["std_error"]) and 0 < got["up"]["std_error"] < 0.05
    assert abs(got["none"]["effect"]) < 4 * got["none"]["std_error"] and got["up"]["rate_ratio"] == pytest.approx(np.exp(got["up"]["effect"]))
    again = {r["country"]: r for r in seasonal_association(table.withColumn("tested", table["tested"] * 1000), "hits", "tested", "x", "week", ["country"]).collect()}
    assert again["up"]["effect"] == pytest.approx(got["up"]["effect"], rel=1e-8)


def test_runaway_coefficients_are_noticed():
    x = np.r_[np.zeros(20), np.arange(1, 11)]
    design = np.column_stack([np.ones(30), x])
    counts = np.r_[np.ones(20), np.zeros(10)]  # all positive counts at one value, no count above it
    assert not has_one_maximum(design, counts)
    counts[-1] = 3
    assert has_one_maximum(design, counts)
