"""Cell-type composition of donors, and what remains of donor features without batch and covariates.

Cells are counted once per donor and type; everything after that works on that small table.  Linear
effects of age, sex and disease are fitted from covariances that Spark sums; only one number for each
pair of covariates reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.functions.parsing import ascii_lower
from immunage.operators.batch import combat
from immunage.operators.normalize import join_back
from immunage.plans.cells import RATIO_FIT_LIMIT, composite_index, donor_cell_profile, project_cell_anchors
from immunage.plans.expression import expression_batch_correction
from immunage.plans.repertoire import repertoire_baseline
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table

COVARIATES = ("age_num", "sex_code", "disease_flag")
MIN_DONORS, MIN_BATCH_DONORS, MIN_TYPES = 5, 2, 2


def cell_type(label: Column) -> Column:
    """Label without outer spaces, in lower case, hyphens as spaces; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(ascii_lower(label), "-", " "))
    return F.when(text != "", text)


def composition(cells: DataFrame) -> DataFrame:
    """Cells and share of every type for every donor with a labelled cell."""
    labelled = cells.select("obs_pos", "donor_id", cell_type(F.trim("l1_label")).alias("cell_type")).where(
        "cell_type is not null").distinct()
    counts = labelled.groupBy("donor_id", "cell_type").agg(F.count("*").alias("n_cells"))
    totals = counts.groupBy("donor_id").agg(F.sum("n_cells").alias("__all"))
    types = counts.agg(F.sort_array(F.collect_set("cell_type")).alias("__types"))  # a cell ontology's names
    full = join_back(totals, types).select("donor_id", "__all", F.explode("__types").alias("cell_type"))
    n = F.coalesce("n_cells", F.lit(0)).cast("bigint")
    return full.join(counts, ["donor_id", "cell_type"], "left").select(
        "donor_id", "cell_type", n.alias("n_cells"), (n / F.col("__all")).alias("share"))


def covariate_inverse(rows: DataFrame, columns: tuple[str, ...]) -> tuple[np.ndarray, int]:
    """Pseudo-inverse of the columns' covariance matrix, and its rank."""
    pairs = [(a, b) for a in columns for b in columns]
    values = rows.agg(*[F.covar_pop(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    size = len(columns)
    matrix = np.array([v or 0.0 for v in values]).reshape(size, size)
    scale = np.sqrt(np.diag(matrix))
    scale[scale <= 1e-9] = np.inf  # constant columns explain nothing
    standard = matrix / np.outer(scale, scale)
    return np.linalg.pinv(standard, rcond=1e-9, hermitian=True) / np.outer(scale, scale), int(
        np.linalg.matrix_rank(standard, tol=1e-9, hermitian=True))


def linear_effect(rows: DataFrame, value: str, columns: tuple[str, ...], inverse: np.ndarray,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Per key: least-squares slopes ``b0``, ``b1``, ... of ``value`` on the columns, and all means."""
    shared = [F.covar_pop(c, value) for c in columns]
    slopes = [sum((float(w) * s for w, s in zip(line, shared)), F.lit(0.0)).alias(f"b{i}") for i, line in enumerate(inverse)]
    return rows.groupBy(*keys).agg(*slopes, F.avg(value).alias("mean_value"),
                                   *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(columns)])


def explained(columns: tuple[str, ...]) -> Column:
    """The part of a value that its covariates explain, around its mean."""
    return sum((F.col(f"b{i}") * (F.col(c) - F.col(f"mean{i}")) for i, c in enumerate(columns)), F.lit(0.0))


def adjust_ratio(donors: DataFrame) -> DataFrame:
    """Ratio z-score without the linear effects of the covariates, for donors inside the fit."""
    fitted = F.col("age_num").isNotNull() & (F.col("bt_ratio") < RATIO_FIT_LIMIT)
    rows = donors.where(fitted)
    inverse, _ = covariate_inverse(rows, COVARIATES)
    joined = join_back(donors, linear_effect(rows, "ratio_z", COVARIATES, inverse))
    rest = F.col("ratio_z") - F.col("mean_value") - explained(COVARIATES)
    return joined.select("donor_id", "ratio_z", F.when(fitted, rest).alias("adjusted_z"))


def correct_composition(shares: DataFrame, donors: DataFrame, batches: DataFrame, store: StageStore) -> DataFrame:
    """Shares corrected for batch by empirical Bayes over all types, keeping the covariates' effects.

    Covariate slopes come from differences within batches, so they hold no batch effect.  Shares without
    their covariate part are corrected, then the part is added again.  Shares are kept where a donor's age
    or batch partners are missing, a type doesn't vary, or the design can't be fitted.
    """
    known = donors.where("age_num is not null").select("donor_id", *COVARIATES).join(batches, "donor_id")
    sizes = known.groupBy("batch").agg(F.count("*").alias("__n"), *[F.avg(c).alias(f"__{c}") for c in COVARIATES])
    inner = tuple(f"{c}_in" for c in COVARIATES)
    fit = store.stage("fitted_donors", lambda: known.join(sizes.where(F.col("__n") >= MIN_BATCH_DONORS), "batch").select(
        "donor_id", "batch", *COVARIATES, *[(F.col(c) - F.col(f"__{c}")).alias(i) for c, i in zip(COVARIATES, inner)]))
    rows = shares.select("donor_id", "cell_type", "share").join(fit, "donor_id")
    varied = rows.groupBy("cell_type").agg(F.min("share").alias("__lo"), F.max("share").alias("__hi")).where("__lo < __hi")
    rows = store.stage("fitted_shares", lambda: rows.join(varied.select("cell_type"), "cell_type"))
    counts = rows.agg(F.count_distinct("donor_id"), F.count_distinct("batch"), F.count_distinct("cell_type")).first()
    inverse, rank = covariate_inverse(fit, inner)
    left = shares.join(batches, "donor_id", "left")
    if (counts[0] < MIN_DONORS or counts[2] < MIN_TYPES or rank < len(COVARIATES)
            or counts[0] <= counts[1] + len(COVARIATES)):
        return left.select("donor_id", "cell_type", "batch", "share", F.col("share").alias("share_corrected"),
                           F.lit(False).alias("corrected"))
    slopes = linear_effect(rows, "share", inner, inverse, ("cell_type",)).select(
        "cell_type", *[f"b{i}" for i in range(len(inner))])
    part = sum((F.col(f"b{i}") * F.col(c) for i, c in enumerate(COVARIATES)), F.lit(0.0))
    plain = store.stage("plain_shares", lambda: rows.join(slopes, "cell_type").select(
        "donor_id", "cell_type", "batch", part.alias("part"), (F.col("share") - part).alias("rest")))
    fixed = combat(plain, "donor_id", "cell_type", "rest", "batch", persist=lambda name, df: store.stage(name, lambda: df))
    new = fixed.join(plain.select("donor_id", "cell_type", "part"), ["donor_id", "cell_type"]).select(
        "donor_id", "cell_type", (F.col("corrected") + F.col("part")).alias("__new"))
    return left.join(new, ["donor_id", "cell_type"], "left").select(
        "donor_id", "cell_type", "batch", "share", F.coalesce("__new", "share").alias("share_corrected"),
        F.col("__new").isNotNull().alias("corrected"))


# ---------------------------------------------------------------------------------------------
# Named jobs


def donor_cell_composition(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Cells and share per donor and cell type, written as a stage of the run."""
    store = store_for(spark, "donor_cell_composition", store)
    return store.stage("donor_cell_composition", lambda: composition(read_table(spark, data_dir, "cell_obs")))


def donor_composition_batch_correction(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Cell-type shares without batch effects, with those of age, sex and disease."""
    store = store_for(spark, "donor_composition_batch_correction", store)
    batches = store.stage("donor_batches", lambda: read_table(spark, data_dir, "cell_obs").groupBy(
        "donor_id", "batch").agg(F.min("obs_pos").alias("at")).groupBy("donor_id").agg(
        F.min_by("batch", "at").alias("batch")))
    return correct_composition(donor_cell_composition(spark, data_dir, store), donor_cell_profile(spark, data_dir, store),
                               batches, store)


def donor_ratio_covariate_adjusted(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per donor: the ratio z-score without linear effects of age, sex and disease."""
    return adjust_ratio(donor_cell_profile(spark, data_dir, store_for(spark, "donor_ratio_covariate_adjusted", store)))


def composite_index_anchors(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per project: cell score, repertoire and expression baselines, and their standardised sum."""
    store = store_for(spark, "composite_index_anchors", store)
    repertoire = repertoire_baseline(spark, data_dir, store).select(F.col("baseline").alias("repertoire_baseline"))
    expression = expression_batch_correction(spark, data_dir, store).agg(
        F.coalesce(F.max("baseline"), F.lit(0.0)).alias("expression_baseline"))
    baselines = store.stage("baselines", lambda: join_back(repertoire, expression))
    return composite_index(project_cell_anchors(spark, data_dir, store), baselines).select(
        "project", "create_date", "zcells", "repertoire_baseline", "expression_baseline",
        F.col("anchor_value").alias("composite_index"))
