"""Every job with reference SQL returns the same rows as DuckDB over the same raw tables, on a
regular data folder and on the folder of odd rows (NULLs, repeated rows and repeated keys)."""

import pytest

from immunage.plans import build, cells, depth, expression, forecasting, panel, repertoire, statistics, surveillance, ve
from immunage.plans.oracles import ORACLE_SQL, duckdb_connection
from immunage.sources.stages import StageStore
from tests.compare import assert_same_rows

MODULES = (build, cells, depth, expression, forecasting, panel, repertoire, statistics, surveillance, ve)

# Key columns of each result, used to line rows up before comparing values.
KEYS = {
    "cell_obs_typed": ["obs_pos"],
    "donor_cell_profile": ["donor_id"],
    "project_cell_anchors": ["project"],
    "weekly_immune_index": ["week_date"],
    "cell_depth_type_bias": ["cell_type"],
    "repertoire_sample_entropy": ["sample"],
    "expression_matrix_long": ["block_id", "line_no", "sample_id"],
    "blood_sample_qc": ["sampid"],
    "matched_gene_lines": ["line_no"],
    "expression_sample_scores": ["sample_id"],
    "expression_batch_sizes": ["batch"],
    "expression_batch_correction": ["sample_id"],
    "surveillance_latest_revisions": ["country_code", "iso_weekstartdate", "origin_source"],
    "weekly_surveillance_totals": ["country_code", "week_date"],
    "surveillance_reporting_delay": ["country_code", "delay_weeks"],
    "surveillance_coverage": ["country_code"],
    "surveillance_descriptives": ["country_code"],
    "ve_report_line_classes": ["report_id", "line_no"],
    "ve_report_tidy": ["report_id", "line_no"],
    "ve_by_age_subgroup": ["report_id", "age_subgroup"],
    "ve_season_pivot": ["report_id"],
    "weekly_panel": ["country_code", "week_date"],
    "weekly_panel_monday_estimates": ["country_code", "week_date"],
    "panel_build_run": ["country_code", "week_date"],
    "season_ve_comparison": ["report_id", "age_subgroup"],
    "index_autocorrelation": ["lag"],
    "index_outlier_weeks": ["week_date"],
    "index_histogram": ["bin"],
    "index_kernel_density": ["point"],
    "index_by_year": ["year"],
    "index_regimes": ["regime"],
    "index_surveillance_cross_correlation": ["country_code", "lag"],
    "index_surveillance_shift_test": ["country_code", "method"],
    "index_quartile_profile": ["country_code", "bin"],
    "index_ah3_regression_line": ["country_code"],
    "scaled_panel_features": ["country_code", "week_date"],
    "sliding_window_features": ["country_code", "week_date"],
    "horizon_windows": ["country_code", "origin_week"],
    "surveillance_quality_quarantine": ["country_code", "iso_weekstartdate", "origin_source", "rule"],
    "index_project_influence": ["project", "country_code"],
    "forecast_backtest": ["country_code", "model", "step"],
    "ar1_fallback_forecast": ["country_code", "step"],
}

FOLDERS = ("sf0.01", "odd")
_stores: dict = {}
_cons: dict = {}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if folder not in _stores:
        _stores[folder] = StageStore.fresh(spark, f"tests-{folder}")
        _cons[folder] = duckdb_connection(data_dir)
    df = job(name)(spark, data_dir, _stores[folder])
    rows = df.collect()
    cur = _cons[folder].execute(ORACLE_SQL[name])
    ref = cur.fetchall()
    ref_cols = [d[0] for d in cur.description]
    assert_same_rows(rows, df.columns, ref, ref_cols, keys=KEYS.get(name))


def test_batch_correction_matches_sql_where_batches_are_corrected(spark, data_root):
    # the larger folder has enough eligible samples for the correction to run
    data_dir = f"{data_root}/sf0.1"
    df = expression.expression_batch_correction(spark, data_dir)
    rows = df.collect()
    assert any(r["status"] == "corrected_location_scale" for r in rows)
    cur = duckdb_connection(data_dir).execute(ORACLE_SQL["expression_batch_correction"])
    assert_same_rows(rows, df.columns, cur.fetchall(), [d[0] for d in cur.description], keys=["sample_id"])
