"""Cell metadata jobs: typed cells, donor profiles, project anchors and the weekly immune index.

The cell table is the largest input.  Copies of one export row are identical, so they are
removed with keys-only hash aggregates over the few columns each result needs; no aggregate
over the whole table sorts it.  Donor counts shuffle only narrow rows (position, donor, two
label flags), and first recorded attributes are reduced map-side to a few rows per donor: a
donor holding a third of all cells costs one partial row per map task, never one task holding
the donor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.functions.parsing import disease_flag, lenient_date, lenient_double, sex_code
from immunage.operators.normalize import join_back, zscore
from immunage.operators.timeseries import interpolate_asof, weekly_grid
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table

B_CELL, T_CELL = "B cell", "T cell"
RATIO_FIT_LIMIT = 10.0


ATTRIBUTES = ("project", "create_date", "age", "sex", "disease")
TYPED_SOURCE_COLUMNS = ("cell_id", "obs_pos", "donor_id", "project", "l1_label", "batch", "total_counts",
                        "create_date", "age", "sex", "disease")


def typed_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells with dates, ages and covariates read leniently from their own row.

    Copies of one export row are identical, so a keys-only ``distinct`` over the kept columns
    removes them with a hash aggregate (no sort of the whole table), and the text is parsed
    after de-duplication.
    """
    return cells.select(*TYPED_SOURCE_COLUMNS).distinct().select(
        "cell_id", "obs_pos", "donor_id", "project", "l1_label", "batch", "total_counts",
        lenient_date("create_date").alias("create_day"),
        lenient_double("age").alias("age_num"),
        sex_code("sex").alias("sex_code"),
        disease_flag("disease").alias("disease_flag"),
    )


def donor_cell_counts(cells: DataFrame) -> DataFrame:
    """Per donor: B and T cells among distinct export rows.

    The only full-size shuffle of the cell table: rows narrowed to position, donor and two
    label flags, de-duplicated by a keys-only hash aggregate, then counted per donor with a
    partial/final aggregate (a donor holding a third of all cells adds one row per task).
    """
    label = F.col("l1_label")
    flags = cells.select("obs_pos", "donor_id", (label == B_CELL).alias("__b"), (label == T_CELL).alias("__t"))
    return (flags.distinct()
            .groupBy("donor_id")
            .agg(F.count_if(F.col("__b")).cast("bigint").alias("n_b_cells"),
                 F.count_if(F.col("__t")).cast("bigint").alias("n_t_cells")))


def donor_first_attributes(cells: DataFrame) -> DataFrame:
    """Per donor: first non-null project, date, age, sex and disease text in export order.

    Copies do not change which value comes first, so no de-duplication is needed.  Attributes
    repeat on every cell of a donor, so grouping by donor and attribute values keeps only the
    earliest position of each distinct combination; the map-side hash aggregate shrinks the
    table to a few rows per donor and task before anything is shuffled.  The per-column
    choice then runs on that small table.
    """
    combos = cells.groupBy("donor_id", *ATTRIBUTES).agg(F.min("obs_pos").alias("__pos"))
    return combos.groupBy("donor_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__pos"))).alias(f"{c}_text") for c in ATTRIBUTES])


def donor_attributes(cells: DataFrame) -> DataFrame:
    """Per donor: B and T counts, their ratio, first recorded attributes and covariates.

    Two branches over the cell table (narrow label counts, map-side reduced attributes) meet
    in a join of two donor-sized tables.
    """
    counts = donor_cell_counts(cells)
    firsts = donor_first_attributes(cells).withColumnRenamed("donor_id", "__donor")
    joined = counts.join(firsts, counts["donor_id"].eqNullSafe(firsts["__donor"]))
    return parsed_attributes(joined)


def parsed_attributes(donors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Donors with their first recorded texts as values, and the ratio of their counts."""
    return donors.select(*keys, "donor_id", F.col("project_text").alias("project"),
                         lenient_date("create_date_text").alias("create_date"),
                         lenient_double("age_text").alias("age_num"),
                         sex_code("sex_text").alias("sex_code"),
                         disease_flag("disease_text").alias("disease_flag"),
                         "n_b_cells", "n_t_cells",
                         (F.col("n_b_cells") / F.greatest(F.col("n_t_cells"), F.lit(1))).alias("bt_ratio"))


def with_ratio_z(donors: DataFrame, fit_limit: float = RATIO_FIT_LIMIT) -> DataFrame:
    """Ratio z-score fitted on donors with a ratio below ``fit_limit``; other donors get 0."""
    valid = F.col("bt_ratio") < F.lit(fit_limit)
    return zscore(donors, "bt_ratio", "ratio_z", valid=valid, invalid_value=0.0)


def donor_profile(cells: DataFrame, fit_limit: float = RATIO_FIT_LIMIT) -> DataFrame:
    """Per donor: B and T counts, their ratio, first recorded attributes, covariates, ratio z."""
    return with_ratio_z(donor_attributes(cells), fit_limit)


def project_anchors(donors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per project: date of its lowest dated donor, mean donor ratio, donors, mean age, z-score.

    ``keys`` set several tables of donors apart, each with projects and a standardisation of its own.
    """
    projects = (donors.filter(F.col("project").isNotNull())
                .groupBy(*keys, "project")
                .agg(F.min_by(F.col("create_date"),
                              F.when(F.col("create_date").isNotNull(), F.col("donor_id"))).alias("create_date"),
                     F.avg("bt_ratio").alias("zcells_raw"),
                     F.count(F.lit(1)).alias("n_donors"),
                     F.avg("age_num").alias("mean_age")))
    return zscore(projects, "zcells_raw", "zcells", keys).select(
        *keys, "project", "create_date", "zcells_raw", "n_donors", "mean_age", "zcells")


def composite_index(anchors: DataFrame, baselines: DataFrame) -> DataFrame:
    """Anchor value of the full index: the cell component plus the repertoire and expression
    baselines (one row, columns ``repertoire_baseline`` and ``expression_baseline``),
    standardised over all anchors.  The baselines are constants, so this equals ``zcells`` up
    to rounding."""
    names = ("repertoire_baseline", "expression_baseline")
    means = baselines.agg(*[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in names])
    summed = join_back(anchors, means).withColumn("__sum", F.col("zcells") + F.col(names[0]) + F.col(names[1]))
    return zscore(summed, "__sum", "anchor_value").drop("__sum")


def weekly_index(anchors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Anchors interpolated linearly onto every Monday between the first and last dated anchor.

    The index adds the repertoire and expression baselines to the cell component and
    standardises the sum over the same anchors; the baselines are population constants, so they
    cancel and each anchor's value is its ``zcells``.  Undated anchors only enter the z-score.
    """
    grid = weekly_grid(anchors, "create_date", keys)
    return interpolate_asof(anchors, grid, "create_date", "zcells", tiebreak=["project"], keys=keys,
                            out="age_index")


# ---------------------------------------------------------------------------------------------
# Named jobs: (spark, data_dir) -> DataFrame


def cell_obs_typed(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Typed cell table, written as Parquet partitioned by project."""
    store = store_for(spark, "cell_obs_typed", store)
    return store.stage("cell_obs_typed", lambda: typed_cells(read_table(spark, data_dir, "cell_obs")),
                       partition_by=["project"])


def donor_cell_profile(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Donor table, written as a stage of the run."""
    store = store_for(spark, "donor_cell_profile", store)

    def build():
        # the cell pass is written once; the z-score reads the small donor table twice
        attrs = store.stage("donor_attributes", lambda: donor_attributes(read_table(spark, data_dir, "cell_obs")))
        return with_ratio_z(attrs)

    return store.stage("donor_cell_profile", build)


def project_cell_anchors(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Project anchor table, written as a stage of the run."""
    store = store_for(spark, "project_cell_anchors", store)
    return store.stage("project_cell_anchors",
                       lambda: project_anchors(donor_cell_profile(spark, data_dir, store)))


def weekly_immune_index(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Weekly immune ageing index, written as a stage of the run."""
    store = store_for(spark, "weekly_immune_index", store)
    return store.stage("weekly_immune_index",
                       lambda: weekly_index(project_cell_anchors(spark, data_dir, store)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the cell jobs return.

# Text to date / number / covariate codes, as SQL expressions over a column placeholder {c}.
SQL_DATE = ("CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE "
            "WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
            "THEN try_strptime({c}, '%d/%m/%Y')::DATE END")
SQL_NUMBER = ("CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
              "THEN TRY_CAST(trim({c}) AS DOUBLE) END")
SQL_SEX = ("CASE WHEN trim({c}) IN ('male', 'Male') THEN 0.0 "
           "WHEN trim({c}) IN ('female', 'Female') THEN 1.0 ELSE 0.5 END")
SQL_DISEASE = "CASE WHEN {c} IS NULL OR lower(trim({c})) IN ('', 'nan', 'hc') THEN 0 ELSE 1 END"

CELL_OBS_TYPED_SQL = f"""
SELECT cell_id, obs_pos, donor_id, project, l1_label, batch, total_counts,
       {SQL_DATE.format(c='create_date')} AS create_day,
       {SQL_NUMBER.format(c='age')} AS age_num,
       {SQL_SEX.format(c='sex')} AS sex_code,
       {SQL_DISEASE.format(c='disease')} AS disease_flag
FROM (SELECT DISTINCT ON (obs_pos) * FROM cell_obs)
"""

DONOR_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (obs_pos) * FROM cell_obs),
d AS (
  SELECT donor_id,
         count_if(l1_label = 'B cell')::BIGINT AS n_b_cells,
         count_if(l1_label = 'T cell')::BIGINT AS n_t_cells,
         arg_min(project, obs_pos) FILTER (WHERE project IS NOT NULL) AS project,
         arg_min(create_date, obs_pos) FILTER (WHERE create_date IS NOT NULL) AS create_text,
         arg_min(age, obs_pos) FILTER (WHERE age IS NOT NULL) AS age_text,
         arg_min(sex, obs_pos) FILTER (WHERE sex IS NOT NULL) AS sex_text,
         arg_min(disease, obs_pos) FILTER (WHERE disease IS NOT NULL) AS disease_text
  FROM c GROUP BY donor_id),
p AS (
  SELECT donor_id, project,
         {SQL_DATE.format(c='create_text')} AS create_date,
         {SQL_NUMBER.format(c='age_text')} AS age_num,
         {SQL_SEX.format(c='sex_text')} AS sex_code,
         {SQL_DISEASE.format(c='disease_text')} AS disease_flag,
         n_b_cells, n_t_cells, n_b_cells / greatest(n_t_cells, 1) AS bt_ratio
  FROM d),
s AS (SELECT avg(bt_ratio) AS m, stddev_pop(bt_ratio) AS sd FROM p WHERE bt_ratio < 10)
SELECT p.*, CASE WHEN bt_ratio < 10 THEN CASE WHEN s.sd = 0 THEN 0.0 ELSE (bt_ratio - s.m) / s.sd END
                 ELSE 0.0 END AS ratio_z
FROM p, s
"""

PROJECT_ANCHORS_SQL = f"""
WITH donors AS ({DONOR_PROFILE_SQL}),
pr AS (
  SELECT project,
         arg_min(create_date, donor_id) FILTER (WHERE create_date IS NOT NULL) AS create_date,
         avg(bt_ratio) AS zcells_raw, count(*) AS n_donors, avg(age_num) AS mean_age
  FROM donors WHERE project IS NOT NULL GROUP BY project),
s AS (SELECT avg(zcells_raw) AS m, stddev_pop(zcells_raw) AS sd FROM pr)
SELECT project, create_date, zcells_raw, n_donors, mean_age,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (zcells_raw - s.m) / s.sd END AS zcells
FROM pr, s
"""

WEEKLY_INDEX_SQL = f"""
WITH anchors AS ({PROJECT_ANCHORS_SQL}),
dated AS (SELECT * FROM anchors WHERE create_date IS NOT NULL),
lefts AS (SELECT create_date AS d, arg_max(zcells, project) AS v FROM dated GROUP BY create_date),
rights AS (SELECT create_date AS d, arg_min(zcells, project) AS v FROM dated GROUP BY create_date),
span AS (SELECT min(create_date) AS lo, max(create_date) AS hi FROM dated),
grid AS (
  SELECT unnest(generate_series((lo + to_days(CAST((8 - isodow(lo)) % 7 AS INTEGER)))::TIMESTAMP,
                                hi::TIMESTAMP, INTERVAL 7 DAY))::DATE AS week_date
  FROM span WHERE lo IS NOT NULL),
l AS (SELECT g.week_date, lefts.d AS ld, lefts.v AS lv FROM grid g ASOF LEFT JOIN lefts ON g.week_date >= lefts.d),
r AS (SELECT g.week_date, rights.d AS rd, rights.v AS rv FROM grid g ASOF LEFT JOIN rights ON g.week_date < rights.d)
SELECT l.week_date,
       CASE WHEN r.rd IS NULL THEN l.lv
            WHEN l.ld IS NULL THEN r.rv
            ELSE l.lv + (r.rv - l.lv) * (l.week_date - l.ld) / (r.rd - l.ld) END AS age_index
FROM l JOIN r USING (week_date)
"""
