"""The weekly panel: index, surveillance, season effectiveness and weekly estimates per country.

The index is one row per Monday of its calendar span, so it is broadcast to the per-country
surveillance totals: its size is bounded by the number of weeks, not by the data volume.
Season windows are attached with an equi-join on the season year (a week in October..March
belongs to the season starting that October), never with a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.functions.reports import SLUG_ORDER, season_year
from immunage.operators.normalize import spread
from immunage.operators.timeseries import with_time_index
from immunage.plans.cells import WEEKLY_INDEX_SQL, weekly_immune_index
from immunage.plans.surveillance import WEEKLY_TOTALS_SQL, weekly_surveillance_totals
from immunage.plans.ve import (
    BY_AGE_SUBGROUP_SQL, SEASON_PIVOT_SQL, ve_by_age_subgroup, ve_season_pivot, weekly_estimates_on_mondays,
)
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table

VE_COLUMNS = [f"ve_h3n2_{s}" for s in SLUG_ORDER]


def week_season_year(week_date) -> F.Column:
    """Year of the October that starts the season containing the week; NULL April..September."""
    d = F.col(week_date) if isinstance(week_date, str) else week_date
    m = F.month(d)
    return F.when(m >= 10, F.year(d)).when(m <= 3, F.year(d) - 1)


def attach_season(index: DataFrame, pivot: DataFrame, full_only: bool = True) -> DataFrame:
    """Season flag and the season report's effectiveness columns on each week in its window."""
    reports = pivot.filter(F.col("report_id").contains("_full")) if full_only else pivot
    reports = reports.select(season_year("report_id").alias("__sy"), "season_start", "season_end", *VE_COLUMNS)
    weeks = index.withColumn("__sy", week_season_year("week_date"))
    joined = weeks.join(reports, (weeks["__sy"] == reports["__sy"])
                        & weeks["week_date"].between(reports["season_start"], reports["season_end"]), "left")
    return joined.select(*[weeks[c] for c in index.columns],
                         reports["season_start"].isNotNull().alias("is_flu_season"),
                         *[reports[c] for c in VE_COLUMNS])


def attach_weekly_estimates(index: DataFrame, ve_weekly: DataFrame | None) -> DataFrame:
    """Left join of dated weekly estimates on the exact date; each match gives its own row."""
    if ve_weekly is None:
        return index.withColumn("ve_weekly", F.lit(None).cast("double"))
    est = ve_weekly.select(F.col("week_ending").alias("__we"), F.col("nd_weekly_estimate").alias("ve_weekly"))
    return index.join(est, index["week_date"] == est["__we"], "left").drop("__we")


def build_panel(index: DataFrame, totals: DataFrame, pivot: DataFrame, ve_weekly: DataFrame | None) -> DataFrame:
    """Inner join of the weekly index with weekly surveillance totals, plus season columns."""
    weeks = attach_weekly_estimates(attach_season(index, pivot), ve_weekly)
    panel = totals.join(F.broadcast(weeks), "week_date", "inner")
    panel = with_time_index(panel.withColumn("__tb", F.coalesce(F.col("ve_weekly"), F.lit(float("-inf")))),
                            ["week_date", "__tb"], keys=["country_code"])
    return panel.select("country_code", "week_date", "age_index", "ah3", "spec_processed_nb",
                        "is_flu_season", *VE_COLUMNS, "ve_weekly", "time_idx")


def season_comparison(index: DataFrame, by_group: DataFrame, pivot: DataFrame) -> DataFrame:
    """Per report and age subgroup: in-season index mean, sample SD and weeks, beside VE."""
    windows = pivot.select("report_id", season_year("report_id").alias("__sy"), "season_start", "season_end")
    weeks = index.select("week_date", "age_index", week_season_year("week_date").alias("__wsy"))
    inside = windows.join(weeks, (windows["__sy"] == weeks["__wsy"])
                          & weeks["week_date"].between(windows["season_start"], windows["season_end"]), "left")
    stats = inside.groupBy("report_id").agg(
        F.avg("age_index").alias("season_mean"), spread("age_index", sample=True).alias("season_sd"),
        F.count("week_date").alias("n_weeks"))
    return by_group.join(stats, "report_id", "left").select(
        "report_id", "age_subgroup", "season_mean", "season_sd",
        F.coalesce("n_weeks", F.lit(0)).cast("bigint").alias("n_weeks"), "ve_mean", "n_networks")


# ---------------------------------------------------------------------------------------------
# Named jobs


def weekly_panel(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Weekly panel per country, written partitioned by country."""
    store = store_for(spark, "weekly_panel", store)

    def build():
        return build_panel(weekly_immune_index(spark, data_dir, store),
                           weekly_surveillance_totals(spark, data_dir, store),
                           ve_season_pivot(spark, data_dir, store),
                           read_table(spark, data_dir, "ve_weekly"))

    return store.stage("weekly_panel", build, partition_by=["country_code"])


def weekly_panel_monday_estimates(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """The weekly panel with each weekly effectiveness estimate on the Monday that starts its week.

    Estimates are dated by the Saturday that ends their week while the panel is keyed by
    Mondays, so the exact-date join of ``weekly_panel`` never matches; here each estimate is
    moved to its week's Monday first.  Everything else is as in ``weekly_panel``: an estimate
    repeated for one week gives one panel row per estimate.  Written partitioned by country.
    """
    store = store_for(spark, "weekly_panel_monday_estimates", store)

    def build():
        moved = weekly_estimates_on_mondays(read_table(spark, data_dir, "ve_weekly")).select(
            F.col("week_date").alias("week_ending"), F.col("estimate").alias("nd_weekly_estimate"))
        return build_panel(weekly_immune_index(spark, data_dir, store),
                           weekly_surveillance_totals(spark, data_dir, store),
                           ve_season_pivot(spark, data_dir, store), moved)

    return store.stage("weekly_panel_monday_estimates", build, partition_by=["country_code"])


def season_ve_comparison(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "season_ve_comparison", store)
    return season_comparison(weekly_immune_index(spark, data_dir, store),
                             ve_by_age_subgroup(spark, data_dir, store),
                             ve_season_pivot(spark, data_dir, store))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the panel jobs return.

WEEKLY_PANEL_SQL = f"""
WITH idx AS ({WEEKLY_INDEX_SQL}), tot AS ({WEEKLY_TOTALS_SQL}),
fr AS (SELECT * FROM ({SEASON_PIVOT_SQL}) WHERE contains(report_id, '_full')),
wk AS (SELECT i.week_date, i.age_index, f.report_id IS NOT NULL AS is_flu_season,
              f.ve_h3n2_children, f.ve_h3n2_adults_18_64, f.ve_h3n2_older_adults, f.ve_h3n2_all_adults
       FROM idx i LEFT JOIN fr f ON i.week_date BETWEEN f.season_start AND f.season_end),
wv AS (SELECT wk.*, v.nd_weekly_estimate AS ve_weekly FROM wk LEFT JOIN ve_weekly v ON v.week_ending = wk.week_date)
SELECT t.country_code, wv.week_date, wv.age_index, t.ah3, t.spec_processed_nb, wv.is_flu_season,
       wv.ve_h3n2_children, wv.ve_h3n2_adults_18_64, wv.ve_h3n2_older_adults, wv.ve_h3n2_all_adults, wv.ve_weekly,
       row_number() OVER (PARTITION BY t.country_code ORDER BY wv.week_date,
                          coalesce(wv.ve_weekly, '-inf'::DOUBLE)) - 1 AS time_idx
FROM tot t JOIN wv USING (week_date)
"""

WEEKLY_PANEL_MONDAY_ESTIMATES_SQL = WEEKLY_PANEL_SQL.replace(
    "LEFT JOIN ve_weekly v ON v.week_ending = wk.week_date",
    "LEFT JOIN (SELECT date_trunc('week', week_ending)::DATE AS week_ending, nd_weekly_estimate FROM ve_weekly) v "
    "ON v.week_ending = wk.week_date")

SEASON_VE_COMPARISON_SQL = f"""
WITH idx AS ({WEEKLY_INDEX_SQL}), piv AS ({SEASON_PIVOT_SQL}), b AS ({BY_AGE_SUBGROUP_SQL}),
s AS (SELECT p.report_id, avg(i.age_index) AS season_mean, stddev_samp(i.age_index) AS season_sd,
             count(i.week_date) AS n_weeks
      FROM piv p LEFT JOIN idx i ON i.week_date BETWEEN p.season_start AND p.season_end GROUP BY p.report_id)
SELECT b.report_id, b.age_subgroup, s.season_mean, s.season_sd, coalesce(s.n_weeks, 0) AS n_weeks,
       b.ve_mean, b.n_networks
FROM b LEFT JOIN s USING (report_id)
"""
