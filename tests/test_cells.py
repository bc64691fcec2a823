"""Donor ratios, first attributes, project anchors and the weekly interpolation on built rows."""

import datetime as dt

import pytest

from immunage.plans.cells import donor_profile, project_anchors, weekly_index
from immunage.sources.schemas import CELL_OBS

TS = dt.datetime(2024, 1, 1)


def cell(pos, donor, label, project="P1", date=None, age=None, sex=None, disease=None):
    return (f"c{pos}", pos, donor, project, label, date, age, sex, disease, "b1", 100, TS)


def test_ratio_counts_b_over_t_with_floor_of_one(spark):
    rows = [cell(i, "d1", lab) for i, lab in enumerate(["B cell", "B cell", "T cell", "T cell", "B cell"])]
    rows += [cell(10 + i, "d2", "B cell") for i in range(3)]
    got = {r["donor_id"]: r["bt_ratio"] for r in donor_profile(spark.createDataFrame(rows, CELL_OBS)).collect()}
    assert got == {"d1": 1.5, "d2": 3.0}


def test_copies_count_once_and_labels_match_exactly(spark):
    rows = [cell(1, "d1", "B cell"), cell(1, "d1", "B cell"), cell(2, "d1", "B cell "), cell(3, "d1", "b cell"),
            cell(4, "d1", None), cell(5, "d1", "T cell")]
    r = donor_profile(spark.createDataFrame(rows, CELL_OBS)).collect()[0]
    assert (r["n_b_cells"], r["n_t_cells"], r["bt_ratio"]) == (1, 1, 1.0)


def test_first_non_null_attribute_in_export_order(spark):
    rows = [cell(5, "d1", "B cell", date="2020-01-02", age="50", sex="male"),
            cell(2, "d1", "T cell", date=None, age="unknown", sex=None),
            cell(9, "d1", "T cell", date="2019-01-01", age="40", sex="female")]
    r = donor_profile(spark.createDataFrame(rows, CELL_OBS)).collect()[0]
    assert r["create_date"] == dt.date(2020, 1, 2)
    assert r["age_num"] is None
    assert r["sex_code"] == 0.0


def test_ratio_z_fits_on_ratios_below_ten(spark):
    rows = []
    for d, (nb, nt) in {"a": (1, 1), "b": (3, 1), "c": (20, 1)}.items():
        rows += [cell(len(rows) + i, d, "B cell") for i in range(nb)]
        rows += [cell(len(rows) + 100 + i, d, "T cell") for i in range(nt)]
    got = {r["donor_id"]: r["ratio_z"] for r in donor_profile(spark.createDataFrame(rows, CELL_OBS)).collect()}
    assert got["a"] == pytest.approx(-1.0) and got["b"] == pytest.approx(1.0) and got["c"] == 0.0


def test_weekly_interpolation_between_two_anchors(spark):
    anchors = spark.createDataFrame(
        [("p1", dt.date(2024, 1, 3), 0.0), ("p2", dt.date(2024, 1, 17), 14.0)],
        "project string, create_date date, zcells double")
    got = [(r["week_date"], r["age_index"]) for r in weekly_index(anchors).orderBy("week_date").collect()]
    assert got == [(dt.date(2024, 1, 8), 5.0), (dt.date(2024, 1, 15), 12.0)]


def test_same_date_anchors_and_clamped_end(spark):
    anchors = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 1.0), ("b", dt.date(2024, 1, 1), 3.0), ("c", dt.date(2024, 1, 15), 5.0),
         ("u", None, 100.0)], "project string, create_date date, zcells double")
    got = [(r["week_date"], r["age_index"]) for r in weekly_index(anchors).orderBy("week_date").collect()]
    # left anchor on 1 Jan is the last by project ("b"); the last Monday is the last anchor itself
    assert got == [(dt.date(2024, 1, 1), 3.0), (dt.date(2024, 1, 8), 4.0), (dt.date(2024, 1, 15), 5.0)]


def test_project_anchor_date_from_lowest_dated_donor(spark):
    donors = spark.createDataFrame(
        [("d2", "P", dt.date(2020, 1, 2), 50.0, 1.0), ("d1", "P", None, None, 3.0), ("d3", "P", dt.date(2019, 1, 1), 40.0, 2.0),
         ("d4", None, dt.date(2018, 1, 1), 30.0, 9.0), ("e1", "Q", None, None, 1.0)],
        "donor_id string, project string, create_date date, age_num double, bt_ratio double")
    got = {r["project"]: r for r in project_anchors(donors).collect()}
    assert set(got) == {"P", "Q"}
    assert got["P"]["create_date"] == dt.date(2020, 1, 2) and got["P"]["n_donors"] == 3
    assert got["P"]["zcells_raw"] == pytest.approx(2.0) and got["P"]["mean_age"] == pytest.approx(45.0)
    assert got["Q"]["create_date"] is None and got["Q"]["mean_age"] is None
