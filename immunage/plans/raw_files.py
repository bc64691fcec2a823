"""Jobs that start from raw text files instead of prepared tables.

Each reads its files once into typed stage tables and then runs the same plans as the table jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from immunage.plans import cells, panel
from immunage.plans.expression import blood_samples, matched_lines, raw_sample_scores
from immunage.operators.normalize import zscore
from immunage.sources.files import read_delimited, read_expression_matrix, read_ordered_report, write_table
from immunage.sources.schemas import SCHEMAS
from immunage.sources.stages import StageStore, store_for


def panel_from_files(spark: SparkSession, folder: str, store: StageStore | None = None) -> DataFrame:
    """The weekly panel from the text files below ``folder``.

    ``cell_obs``, ``flu_reports`` and ``ve_weekly`` are folders of comma-separated files with a header;
    ``ve_reports`` holds one sectioned file per effectiveness report, named by its id.  The weekly index is
    also written as comma-separated text, in the run's folder ``weekly_immune_index_csv``.
    """
    store = store_for(spark, "panel_from_files", store)
    for name in ("cell_obs", "flu_reports", "ve_weekly"):
        store.stage(f"{name}.parquet", lambda name=name: read_delimited(
            spark, f"{folder}/{name}", SCHEMAS[name], na_tokens=(), multiline=True))
    store.stage("ve_report_lines.parquet", lambda: read_ordered_report(spark, f"{folder}/ve_reports"))
    write_table(cells.weekly_immune_index(spark, store.run_dir, store), store.path("weekly_immune_index_csv"))
    return panel.weekly_panel(spark, store.run_dir, store)


def scores_from_matrix_files(spark: SparkSession, matrix_path: str, attrs: DataFrame, genes: DataFrame,
                             store: StageStore | None = None) -> DataFrame:
    """Gene-set scores of quality-controlled blood samples from expression matrix text files.

    ``attrs`` describes the samples and ``genes`` is the annotated gene panel.
    """
    store = store_for(spark, "scores_from_matrix_files", store)
    rows, header = read_expression_matrix(spark, matrix_path)
    rows, header = store.stage("matrix_rows", lambda: rows), store.stage("matrix_header", lambda: header)
    lines = store.stage("matched_gene_lines", lambda: matched_lines(rows, genes))
    raw = store.stage("expression_scores_raw", lambda: raw_sample_scores(rows, header, blood_samples(attrs), lines))
    return zscore(raw, "gene_score", "gene_score_z")
