"""Sequencing depth (molecules counted per cell): its course as cells arrive, and whether it sways cell typing.

Both jobs look at every cell.  Depths are counted or summarised where the cells are read, so no task sorts or holds
the cells of a day or of a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.operators.normalize import join_back
from immunage.operators.ordered import interpolated_quantiles, value_ranks
from immunage.plans.composition import cell_type
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import path_exists, read_table

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
#: Size of a day's summary (KLL sketch, about 25 KB): ranks are off by 0.4 % of the cells, with rare exceptions.
SKETCH = 1000
SUMMARY = "arrival_day date, last_arrival timestamp_ntz, n_day bigint, sketch binary"


def summarise_days(cells: DataFrame) -> DataFrame:
    """Per arrival day: distinct cells and a mergeable summary of their depths."""
    known = cells.select("obs_pos", "ingested_at", F.col("total_counts").cast("long")).distinct()
    return known.groupBy(F.to_date("ingested_at").alias("arrival_day")).agg(
        F.max("ingested_at").alias("last_arrival"), F.count("*").alias("n_day"),
        F.kll_sketch_agg_bigint("total_counts", SKETCH).alias("sketch"))


def add_days(cells: DataFrame, table: str) -> DataFrame:
    """The table of daily summaries at ``table``, after adding the cells that arrived since its last one.

    Earlier cells aren't read again: a day that goes on after it was summarised gets a second row.
    """
    spark = cells.sparkSession
    if path_exists(spark, table):
        last = spark.read.schema(SUMMARY).parquet(table).agg(F.max("last_arrival")).first()[0]
        cells = cells.where(F.col("ingested_at") > F.lit(last).cast("timestamp_ntz")) if last else cells
    summarise_days(cells).write.mode("append").parquet(table)
    return spark.read.schema(SUMMARY).parquet(table)


def running_quantiles(summaries: DataFrame) -> DataFrame:
    """Per day: cells so far and quantiles of their depths, from the summaries of all days up to it (one small row each)."""
    so_far = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    days = summaries.groupBy("arrival_day").agg(F.sum("n_day").alias("n_day"), F.kll_merge_agg_bigint("sketch", SKETCH).alias("sketch"))
    merged = days.select("arrival_day", "n_day", F.sum("n_day").over(so_far).alias("n_total"),
                              F.kll_merge_agg_bigint("sketch", SKETCH).over(so_far).alias("sketch"))
    return merged.select("arrival_day", "n_day", "n_total", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()])


def type_bias(store: StageStore, cells: DataFrame) -> DataFrame:
    """Per cell type: rank correlation of depth with being of that type, and its share of each depth quartile."""
    labelled = cells.select("obs_pos", cell_type(F.trim("l1_label")).alias("cell_type"), "total_counts").where(
        "cell_type is not null").distinct()
    counts = store.stage("type_depths", lambda: labelled.groupBy("cell_type", "total_counts").agg(F.count("*").alias("n")))
    ranks = value_ranks(store, "depth_order", counts, "total_counts", count=F.sum("n"))
    edges = interpolated_quantiles(ranks, "total_counts", [0.25, 0.5, 0.75])
    whole = ranks.agg(F.sum("n").alias("cells"), F.count("*").alias("depths"))
    placed = join_back(join_back(counts.join(ranks.select("total_counts", "rank"), "total_counts"), edges), whole)
    apart = F.col("rank") - (F.col("cells") + 1) / 2  # from the mean rank
    quartile = F.size(F.filter("edges", lambda e: e < F.col("total_counts"))) + 1
    in_quartile = [F.sum(F.when(quartile == q, F.col("n"))).alias(f"q{q}") for q in range(1, 5)]
    types = placed.groupBy("cell_type", "cells", "depths").agg(F.sum("n").alias("n_cells"), F.sum(F.col("n") * apart).alias("shared"),
                                                               *in_quartile)
    spread = placed.agg(F.sum(F.col("n") * apart * apart).alias("spread"), *[c.alias(f"all{i}") for i, c in enumerate(in_quartile, 1)])
    share = F.col("n_cells") / F.col("cells")
    r = F.col("shared") / F.sqrt(F.col("spread") * F.col("cells") * share * (1 - share))
    return join_back(types, spread).select(
        "cell_type", "n_cells", F.when((F.col("depths") > 1) & (F.col("n_cells") < F.col("cells")), r).alias("r"),
        *[(F.coalesce(f"q{q}", F.lit(0)) / F.col(f"all{q}")).alias(f"share_q{q}") for q in range(1, 5)])


# ---------------------------------------------------------------------------------------------
# Named jobs


def cell_depth_running_quantiles(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                                 table: str | None = None) -> DataFrame:
    """After each day: quantiles of molecules per cell over all cells received so far.

    Daily summaries are kept in ``table`` (default: one of this run), so a later run only reads new cells.
    """
    store = store_for(spark, "cell_depth_running_quantiles", store)
    return running_quantiles(add_days(read_table(spark, data_dir, "cell_obs"), table or store.path("depth_summaries")))


def cell_depth_type_bias(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per cell type: does depth go with the type, over all labelled cells?"""
    return type_bias(store_for(spark, "cell_depth_type_bias", store), read_table(spark, data_dir, "cell_obs"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views)

CELL_DEPTH_TYPE_BIAS_SQL = """
WITH c AS (SELECT DISTINCT ON (obs_pos) *,
                  nullif(trim(replace(lower(trim(l1_label)), '-', ' ')), '') AS cell_type FROM cell_obs),
l AS (SELECT cell_type, total_counts AS d FROM c WHERE cell_type IS NOT NULL),
r AS (SELECT *, rank() OVER (ORDER BY d) + (count(*) OVER (PARTITION BY d) - 1) / 2.0 AS k FROM l),
e AS (SELECT quantile_cont(d, [0.25, 0.5, 0.75]) AS edges FROM l),
q AS (SELECT r.*, 1 + len(list_filter(e.edges, lambda x: x < d)) AS quartile FROM r, e),
t AS (SELECT DISTINCT cell_type AS t FROM l),
s AS (SELECT t, count_if(cell_type = t) AS n_cells,
             CASE WHEN min(d) < max(d) AND count_if(cell_type = t) < count(*)
                  THEN corr(k, CASE WHEN cell_type = t THEN 1.0 ELSE 0.0 END) END AS r,
             count_if(cell_type = t AND quartile = 1) / nullif(count_if(quartile = 1), 0) AS share_q1,
             count_if(cell_type = t AND quartile = 2) / nullif(count_if(quartile = 2), 0) AS share_q2,
             count_if(cell_type = t AND quartile = 3) / nullif(count_if(quartile = 3), 0) AS share_q3,
             count_if(cell_type = t AND quartile = 4) / nullif(count_if(quartile = 4), 0) AS share_q4
      FROM q, t GROUP BY t)
SELECT t AS cell_type, n_cells, r, share_q1, share_q2, share_q3, share_q4 FROM s
"""
