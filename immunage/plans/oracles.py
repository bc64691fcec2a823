"""Reference SQL per job, for checking the Spark jobs against DuckDB over the same raw tables.

Each statement reads the raw tables as views named after them.  Jobs whose results include
p-values, fitted models or random resampling have no entry; they are checked against known
values, brute-force fits and round trips instead.
"""

from immunage.plans import build, cells, depth, expression, forecasting, panel, repertoire, statistics, surveillance, ve

ORACLE_SQL = {
    "cell_obs_typed": cells.CELL_OBS_TYPED_SQL,
    "donor_cell_profile": cells.DONOR_PROFILE_SQL,
    "project_cell_anchors": cells.PROJECT_ANCHORS_SQL,
    "weekly_immune_index": cells.WEEKLY_INDEX_SQL,
    "cell_depth_type_bias": depth.CELL_DEPTH_TYPE_BIAS_SQL,
    "repertoire_sample_entropy": repertoire.SAMPLE_ENTROPY_SQL,
    "repertoire_baseline": repertoire.BASELINE_SQL,
    "expression_matrix_long": expression.MATRIX_LONG_SQL,
    "blood_sample_qc": expression.BLOOD_QC_SQL,
    "matched_gene_lines": expression.MATCHED_LINES_SQL,
    "expression_sample_scores": expression.SAMPLE_SCORES_SQL,
    "expression_batch_sizes": expression.BATCH_SIZES_SQL,
    "expression_batch_correction": expression.BATCH_CORRECTION_SQL,
    "surveillance_latest_revisions": surveillance.LATEST_REVISIONS_SQL,
    "weekly_surveillance_totals": surveillance.WEEKLY_TOTALS_SQL,
    "surveillance_reporting_delay": surveillance.REPORTING_DELAY_SQL,
    "surveillance_coverage": surveillance.COVERAGE_SQL,
    "surveillance_descriptives": surveillance.SURVEILLANCE_DESCRIPTIVES_SQL,
    "ve_report_line_classes": ve.LINE_CLASSES_SQL,
    "ve_report_tidy": ve.TIDY_SQL,
    "ve_report_levels": ve.LEVELS_SQL,
    "ve_by_age_subgroup": ve.BY_AGE_SUBGROUP_SQL,
    "ve_season_pivot": ve.SEASON_PIVOT_SQL,
    "ve_weekly_on_mondays": ve.WEEKLY_ON_MONDAYS_SQL,
    "weekly_panel": panel.WEEKLY_PANEL_SQL,
    "weekly_panel_monday_estimates": panel.WEEKLY_PANEL_MONDAY_ESTIMATES_SQL,
    "panel_build_run": build.PANEL_BUILD_RUN_SQL,
    "season_ve_comparison": panel.SEASON_VE_COMPARISON_SQL,
    "index_descriptives": statistics.INDEX_DESCRIPTIVES_SQL,
    "index_autocorrelation": statistics.INDEX_AUTOCORRELATION_SQL,
    "index_outlier_weeks": statistics.INDEX_OUTLIERS_SQL,
    "index_histogram": statistics.INDEX_HISTOGRAM_SQL,
    "index_kernel_density": statistics.INDEX_KERNEL_DENSITY_SQL,
    "index_by_year": statistics.INDEX_BY_YEAR_SQL,
    "index_regimes": statistics.INDEX_REGIMES_SQL,
    "index_surveillance_cross_correlation": statistics.INDEX_CROSS_CORRELATION_SQL,
    "index_surveillance_shift_test": statistics.INDEX_SURVEILLANCE_SHIFT_TEST_SQL,
    "index_quartile_profile": statistics.INDEX_QUARTILE_PROFILE_SQL,
    "index_ah3_regression_line": statistics.INDEX_AH3_REGRESSION_LINE_SQL,
    "scaled_panel_features": forecasting.SCALED_FEATURES_SQL,
    "sliding_window_features": forecasting.SLIDING_WINDOWS_SQL,
    "horizon_windows": forecasting.HORIZON_WINDOWS_SQL,
    "surveillance_quality_quarantine": surveillance.QUALITY_QUARANTINE_SQL,
    "index_project_influence": statistics.INDEX_PROJECT_INFLUENCE_SQL,
    "forecast_backtest": forecasting.FORECAST_BACKTEST_SQL,
    "ar1_fallback_forecast": forecasting.AR1_FORECAST_SQL,
}

RAW_TABLES = ("cell_obs", "clonotypes", "tpm_rows", "tpm_header", "sample_attrs", "gene_panel",
              "flu_reports", "ve_report_lines", "ve_weekly")


def duckdb_connection(data_dir: str):
    """A DuckDB connection with every raw table of ``data_dir`` as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con
