"""Immune repertoire jobs: Shannon entropy of clone sizes per sample and the population baseline.

Entropy is computed in one pass per sample from three running sums,
``H = ln(S) - sum(w ln w) / S`` with ``S = sum(w)``, so it is a partial/final aggregate: a sample
holding a third of all contigs is summed map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunage.operators.normalize import center_by_group, zscore
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table


def shannon_entropy_by(df: DataFrame, group: str, weight: str) -> DataFrame:
    """Per group: row count and -sum(p ln p) with p = w / sum(w); terms with w = 0 give 0.

    NULL when any weight is NULL or the weights sum to 0.
    """
    w = F.col(weight)
    sums = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(w.isNull()).alias("__nulls"),
        F.sum(w).alias("__s"),
        F.sum(F.when(w > 0, w * F.log(w)).otherwise(F.lit(0.0))).alias("__swlnw"))
    h = F.log(F.col("__s")) - F.col("__swlnw") / F.col("__s")
    ok = (F.col("__nulls") == 0) & (F.col("__s") > 0)
    return sums.select(group, "n_rows", F.when(ok, F.greatest(h, F.lit(0.0))).alias("entropy"))


def sample_entropy_raw(contigs: DataFrame) -> DataFrame:
    """Per sample in one pass over the contigs: rows, entropy and first receptor type.

    Copies of a contig line are identical, so a keys-only hash ``distinct`` over the four
    needed columns removes them.  The running sums are then taken per (sample, receptor type)
    with fixed-width buffers (hash aggregate, map-side combined), and the per-sample totals and
    first receptor type come from that small table.
    """
    w = F.col("clone_id_size")
    rows = contigs.select("line_no", "sample", "clone_id_size", "receptor_type").distinct()
    parts = rows.groupBy("sample", "receptor_type").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(w.isNull()).alias("__nulls"),
        F.sum(w).alias("__s"),
        F.sum(F.when(w > 0, w * F.log(w)).otherwise(F.lit(0.0))).alias("__swlnw"),
        F.min("line_no").alias("__pos"))
    sums = parts.groupBy("sample").agg(
        F.sum("__n").alias("n_rows"),
        F.sum("__nulls").alias("__nulls"),
        F.sum("__s").alias("__s"),
        F.sum("__swlnw").alias("__swlnw"),
        F.min_by("receptor_type", F.when(F.col("receptor_type").isNotNull(), F.col("__pos"))).alias("receptor_type"))
    h = F.log(F.col("__s")) - F.col("__swlnw") / F.col("__s")
    ok = (F.col("__nulls") == 0) & (F.col("__s") > 0)
    return sums.select("sample", "receptor_type", "n_rows", F.when(ok, F.greatest(h, F.lit(0.0))).alias("entropy"))


def standardise_entropy(samples: DataFrame) -> DataFrame:
    """Entropy z-score over samples with an entropy, centred within receptor type."""
    z = zscore(samples, "entropy", "entropy_z", valid=F.col("entropy").isNotNull(), invalid_value=None)
    centred = center_by_group(z, "entropy_z", "receptor_type", "entropy_centered")
    return centred.select("sample", "receptor_type", "n_rows", "entropy", "entropy_z", "entropy_centered")


def sample_entropy(contigs: DataFrame) -> DataFrame:
    """Per sample: entropy of clone sizes, its z-score and the z-score centred within receptor type."""
    return standardise_entropy(sample_entropy_raw(contigs))


def population_baseline(entropies: DataFrame) -> DataFrame:
    """Mean centred entropy z-score over samples with an entropy, 0 when there are none."""
    return entropies.agg(F.count("entropy").alias("n_samples"),
                         F.coalesce(F.avg("entropy_centered"), F.lit(0.0)).alias("baseline"))


def repertoire_sample_entropy(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Sample entropy table, written as a stage."""
    store = store_for(spark, "repertoire_sample_entropy", store)

    def build():
        raw = store.stage("repertoire_entropy_raw", lambda: sample_entropy_raw(read_table(spark, data_dir, "clonotypes")))
        return standardise_entropy(raw)

    return store.stage("repertoire_sample_entropy", build)


def repertoire_baseline(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return population_baseline(repertoire_sample_entropy(spark, data_dir, store))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the repertoire jobs return.

SAMPLE_ENTROPY_SQL = """
WITH c AS (SELECT DISTINCT ON (line_no) * FROM clonotypes),
agg AS (
  SELECT sample, count(*) AS n_rows,
         count_if(clone_id_size IS NULL) AS nulls, sum(clone_id_size) AS s,
         arg_min(receptor_type, line_no) FILTER (WHERE receptor_type IS NOT NULL) AS receptor_type
  FROM c GROUP BY sample),
terms AS (
  SELECT c.sample, sum(CASE WHEN clone_id_size > 0 THEN (clone_id_size / a.s) * ln(clone_id_size / a.s)
                            ELSE 0 END) AS plnp
  FROM c JOIN agg a USING (sample) WHERE a.s > 0 AND a.nulls = 0 GROUP BY c.sample),
e AS (SELECT a.sample, a.receptor_type, a.n_rows, CASE WHEN a.nulls = 0 AND a.s > 0 THEN -t.plnp END AS entropy
      FROM agg a LEFT JOIN terms t USING (sample)),
st AS (SELECT avg(entropy) AS m, stddev_pop(entropy) AS sd FROM e),
z AS (SELECT e.*, CASE WHEN entropy IS NULL THEN NULL WHEN st.sd = 0 THEN 0.0
                       ELSE (entropy - st.m) / st.sd END AS entropy_z FROM e, st),
g AS (SELECT receptor_type, avg(entropy_z) AS gm FROM z GROUP BY receptor_type)
SELECT z.sample, z.receptor_type, z.n_rows, z.entropy, z.entropy_z, z.entropy_z - g.gm AS entropy_centered
FROM z LEFT JOIN g ON z.receptor_type IS NOT DISTINCT FROM g.receptor_type
"""

BASELINE_SQL = f"""
WITH e AS ({SAMPLE_ENTROPY_SQL})
SELECT count(entropy) AS n_samples, coalesce(avg(entropy_centered), 0.0) AS baseline FROM e
"""
