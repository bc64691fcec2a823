"""Export of the ten report tables as CSV files with a header.

The tables are small aggregates (one row per statistic, year, bin, lag, report, model, outlier
week or period), so each is written as a single CSV file; doubles are rounded half-to-even to
four places and p-values written in scientific notation, as a report reader expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.operators.forecast import fit_horizon
from immunage.plans import forecasting, panel, statistics
from immunage.sources.stages import StageStore, store_for

REPORT_TABLES = (
    "descriptives", "by_year", "quartiles", "cross_correlation", "season_effectiveness", "model_comparison",
    "outliers", "correlations", "trajectories", "regimes",
)


def format_for_report(df: DataFrame, places: int = 4) -> DataFrame:
    """Round doubles half-to-even; write p-values as text in scientific notation."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name == "p_value":
            c = F.when(c.isNotNull(), F.format_string("%.3e", c)).alias(f.name)
        elif isinstance(f.dataType, T.DoubleType):
            c = F.bround(c, places).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def report_tables(spark: SparkSession, data_dir: str, store: StageStore) -> dict[str, DataFrame]:
    ar1 = forecasting.ar1_fallback_forecast(spark, data_dir, store).select(
        "country_code", F.lit("ar1").alias("model"), "step", "forecast_week", "value")
    lin = forecasting.linear_recursive_forecast(spark, data_dir, store).select(
        "country_code", F.lit("linear").alias("model"), "step", "forecast_week", "value")
    return {
        "descriptives": statistics.index_descriptives(spark, data_dir, store),
        "by_year": statistics.index_by_year(spark, data_dir, store),
        "quartiles": statistics.index_quartile_profile(spark, data_dir, store),
        "cross_correlation": statistics.index_surveillance_cross_correlation(spark, data_dir, store),
        "season_effectiveness": panel.season_ve_comparison(spark, data_dir, store),
        "model_comparison": forecasting.forecast_model_comparison(spark, data_dir, store),
        "outliers": statistics.index_outlier_weeks(spark, data_dir, store),
        "correlations": statistics.correlation_report_table(spark, data_dir, store),
        "trajectories": fit_horizon(ar1.unionByName(lin), ["country_code"], ["ar1", "linear"], steps=12),
        "regimes": statistics.index_regimes(spark, data_dir, store),
    }


def report_tables_export(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Write the ten report tables under the run folder; return (table, path, n_rows) per table."""
    store = store_for(spark, "report_tables_export", store)
    written = []
    for name, df in report_tables(spark, data_dir, store).items():
        path = store.path(f"report/{name}")
        # written first, so that one task only has to copy the finished rows
        rows = store.stage(f"report_{name}", lambda df=df: format_for_report(df))
        rows.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        written.append((name, path, rows.count()))
    return spark.createDataFrame(written, "table string, path string, n_rows bigint")
