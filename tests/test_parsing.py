"""Lenient parsing, covariate codes and report-line parsing on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from immunage.functions.parsing import disease_flag, lenient_date, lenient_double, sex_code
from immunage.functions.reports import parse_estimate, parse_fraction, subgroup_slug


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accept_iso_prefix_and_day_first(spark):
    got = one_col(spark, ["2020-07-21T08:15:00Z", "2019-12-05 16:59:00", "08/08/2019", "not provided",
                          None, "2020-13-45", "8/8/2019"], lenient_date)
    assert got == [dt.date(2020, 7, 21), dt.date(2019, 12, 5), dt.date(2019, 8, 8), None, None, None, None]


def test_numbers_are_finite_decimals_or_null(spark):
    got = one_col(spark, [" 45 ", "86.0", "89+", "unknown", None, "nan", "-", "1e3", "inf"], lenient_double)
    assert got == [45.0, 86.0, None, None, None, None, None, 1000.0, None]


def test_sex_and_disease_codes(spark):
    assert one_col(spark, [" Male ", "female", "MALE", None, "F"], sex_code) == [0.0, 1.0, 0.5, 0.5, 0.5]
    assert one_col(spark, [None, " HC ", "nan", "", "normal", "COVID-19"], disease_flag) == [0, 0, 0, 0, 1, 1]


def test_estimates_with_dash_variants_and_signs(spark):
    rows = one_col(spark, ["-5 (-90–43)", "47 (46 –49)", "37(5–58)", "66 (50– 78)", "—", "-17 (-104 – -14)",
                           "-19(-48 –-8)"], parse_estimate)
    got = [tuple(r) for r in rows]
    assert got == [(-5.0, -90.0, 43.0), (47.0, 46.0, 49.0), (37.0, 5.0, 58.0), (66.0, 50.0, 78.0),
                   (None, None, None), (-17.0, -104.0, -14.0), (-19.0, -48.0, -8.0)]


def test_fractions_need_the_percent_sign(spark):
    got = [tuple(r) for r in one_col(spark, ["304/1309 (23%)", "20/68 (29)", "5 / 9 (55%)"], parse_fraction)]
    assert got == [(304, 1309, 23.0), (None, None, None), (5, 9, 55.0)]


def test_subgroup_slugs_first_match_wins(spark):
    got = one_col(spark, ["children (6m–17y)", "Adults 18-64y", "Older adults (>=65y)", "All adults (>=18y)",
                          "adults (≥18y)"], subgroup_slug)
    assert got == ["children", "adults_18_64", "older_adults", "all_adults", "all_adults"]
