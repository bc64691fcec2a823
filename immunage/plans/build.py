"""End-to-end build from the raw tables to the weekly panel, one stage table at a time.

Every stage is written into the run's folder and read back by the stages after it.  Starting
the same run again (same ``run_name``) skips the stages that finished and rewrites only an
unfinished one, so a stopped run and an uninterrupted run end with the same panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immunage.plans import cells, expression, panel, repertoire, surveillance, ve
from immunage.sources.stages import StageStore

STAGES = (
    "donor_cell_profile", "project_cell_anchors", "repertoire_sample_entropy", "expression_sample_scores",
    "weekly_immune_index", "surveillance_latest_revisions", "weekly_surveillance_totals", "ve_report_tidy",
    "ve_season_pivot", "weekly_panel",
)


def panel_build_run(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                    run_name: str | None = None) -> DataFrame:
    """Build every stage of the weekly panel and return the panel, written partitioned by country."""
    if store is None:
        store = (StageStore.named(spark, "panel_build_run", run_name, data_dir) if run_name
                 else StageStore.fresh(spark, "panel_build_run"))
    cells.project_cell_anchors(spark, data_dir, store)
    repertoire.repertoire_sample_entropy(spark, data_dir, store)
    expression.expression_sample_scores(spark, data_dir, store)
    cells.weekly_immune_index(spark, data_dir, store)
    surveillance.weekly_surveillance_totals(spark, data_dir, store)
    ve.ve_report_tidy(spark, data_dir, store)
    ve.ve_season_pivot(spark, data_dir, store)
    return panel.weekly_panel(spark, data_dir, store)


# Reference SQL (DuckDB, raw tables as views) stating what the build returns.
PANEL_BUILD_RUN_SQL = panel.WEEKLY_PANEL_SQL
