"""Expression matrix jobs: long matrix, sample quality control, gene matching, gene-set scores,
batch sizes and batch correction.

The matrix arrives as blocks: one row per gene line holding one text value per sample column,
and a header per block naming the sample at each position.  Genes are restricted before any
element is exploded (a semi-join against at most 500 matched lines, broadcast with that proven
bound), and so are samples (only the positions of quality-controlled samples are picked out of
each line), so the expensive explode only produces the values that are scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.functions.parsing import lenient_double
from immunage.operators.batch import Persist, combat, keep_lazy
from immunage.operators.components import principal_components
from immunage.operators.normalize import join_back, zscore
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table

BLOOD = "Blood"
MIN_RIN = 6.0
GENE_LIMIT = 500
MIN_BATCH = 2
MIN_CORRECTED = 5


def blood_samples(attrs: DataFrame, tissue: str = BLOOD, min_rin: float = MIN_RIN) -> DataFrame:
    """Samples of one tissue (exact text) with RNA integrity strictly above the limit, and batch."""
    return (attrs.filter((F.col("smts") == tissue) & (F.col("smrin") > min_rin))
            .select("sampid", "smrin", F.coalesce(F.col("smcenter"), F.lit("unknown")).alias("batch")))


def matched_lines(rows: DataFrame, panel: DataFrame, limit: int | None = GENE_LIMIT) -> DataFrame:
    """The first ``limit`` gene lines (by line number) whose id or symbol is a variable gene, or all of them.

    Two equi semi-joins (id, symbol) replace an OR join, which would be a nested loop.
    """
    genes = panel.filter(F.col("highly_variable").eqNullSafe(True)).select(F.col("gene_symbols").alias("name")).distinct()
    lines = rows.select("line_no", "gene_id", "gene_symbol")
    by_id = lines.join(genes, lines["gene_id"] == genes["name"], "left_semi")
    by_symbol = lines.join(genes, lines["gene_symbol"] == genes["name"], "left_semi")
    # every block lists the same genes in the same order: a keys-only distinct folds the blocks
    matched = by_id.unionByName(by_symbol).distinct()
    top = matched.orderBy("line_no").limit(limit) if limit else matched
    return top.select("line_no", "gene_id", "gene_symbol",
                      F.row_number().over(Window.orderBy("line_no")).cast("int").alias("gene_rank"))


def pick_columns(rows: DataFrame, header: DataFrame, keep: tuple[str, ...] = (), past_end: bool = False) -> DataFrame:
    """One row per (block, line, header entry) for the header entries given, with the ``keep``
    columns of the line, the sample id and numeric TPM.  Values at positions no header entry
    names give no row; header positions past a line's end give none either, or NULL with ``past_end``.

    The wanted positions are gathered per block (at most one entry per sample column of that
    block's file) and joined to the gene lines, so the join moves lines with their compact value
    arrays, never exploded elements; values are picked out of each line before exploding, so
    columns that are not wanted never become rows.
    """
    cols = header.groupBy("block_id").agg(F.collect_list(F.struct(
        F.col("position").cast("int").alias("pos"), F.col("sample_id"))).alias("__cols"))
    joined = rows.select("block_id", "line_no", *keep, "tpm").join(cols, "block_id")
    in_line = F.col("__cols") if past_end else F.filter("__cols", lambda c: c["pos"] < F.size("tpm"))
    picked = F.transform(in_line, lambda c: F.struct(c["sample_id"].alias("sample_id"),
                                                     F.get(F.col("tpm"), c["pos"]).alias("tpm_text")))
    return joined.select("block_id", "line_no", *keep, F.inline(picked)).select(
        "block_id", "line_no", *keep, "sample_id", lenient_double("tpm_text").alias("tpm"))


def raw_sample_scores(rows: DataFrame, header: DataFrame, qc: DataFrame, genes: DataFrame) -> DataFrame:
    """The one pass over the matrix: matched lines and quality-controlled sample columns only,
    picked, exploded and summed per sample.

    A sample may be in several blocks: all its values add up, but a line counts once.  The lines seen are
    marked in bits, so that counting them needs no second exchange.
    """
    lines = F.broadcast(genes.select("line_no", "gene_rank"))
    kept_rows = rows.join(lines, "line_no")
    kept_header = header.join(qc.select(F.col("sampid").alias("sample_id")), "sample_id", "left_semi")
    long = pick_columns(kept_rows, kept_header, keep=("gene_rank",), past_end=True)  # a line counts for every sample
    bit = F.expr("shiftleft(1L, gene_rank % 64)")
    seen = [F.coalesce(F.bit_count(F.bit_or(F.when(F.floor(F.col("gene_rank") / 64) == part, bit))), F.lit(0))
            for part in range(GENE_LIMIT // 64 + 1)]
    sums = long.groupBy("sample_id").agg(
        sum(seen[1:], seen[0]).cast("bigint").alias("n_genes"),
        F.coalesce(F.sum("tpm"), F.lit(0.0)).alias("__s"))
    scored = (sums.filter(F.col("n_genes") > 0)
              .join(qc.select(F.col("sampid").alias("sample_id"), "batch"), "sample_id")
              .select("sample_id", "batch", "n_genes",
                      F.log2(F.col("__s") / F.col("n_genes") + 1).alias("gene_score")))
    return scored


def batch_sizes(scores: DataFrame, min_batch: int = MIN_BATCH, min_rows: int = MIN_CORRECTED) -> DataFrame:
    """Members per batch, eligibility (at least ``min_batch``) and whether correction runs."""
    sizes = scores.groupBy("batch").agg(F.count(F.lit(1)).alias("n_samples"))
    sizes = sizes.withColumn("eligible", F.col("n_samples") >= min_batch)
    total = sizes.agg(F.coalesce(F.sum(F.when(F.col("eligible"), F.col("n_samples"))), F.lit(0)).alias("__eligible_rows"))
    return (join_back(sizes, total).withColumn("runs", F.col("__eligible_rows") >= min_rows)
            .select("batch", "n_samples", "eligible", "runs"))


def correct_scores(scores: DataFrame, min_batch: int = MIN_BATCH, min_rows: int = MIN_CORRECTED,
                   persist: Persist = keep_lazy) -> DataFrame:
    """Batch-correct sample gene scores across centres, then standardise; rows of small batches,
    or all rows when too few qualify, keep their score.  ``baseline`` is the population
    expression baseline: the mean corrected z-score (0 up to rounding).  ``persist(name, df)``
    may cut the plan at the tables that later steps read more than once."""
    sizes = batch_sizes(scores, min_batch, min_rows)
    with_size = persist("scores_with_batch_size", scores.join(sizes, "batch"))
    eligible = with_size.filter(F.col("eligible") & F.col("runs")).withColumn("__feature", F.lit("gene_score"))
    fixed = combat(eligible, "sample_id", "__feature", "gene_score", "batch", out="__corrected", persist=persist)
    merged = with_size.join(fixed.select("sample_id", "__corrected", F.col("status").alias("__method")),
                            "sample_id", "left")
    status = (F.when(F.col("__corrected").isNotNull(), F.concat(F.lit("corrected_"), F.col("__method")))
              .when(~F.col("runs"), F.lit("kept_too_few_rows"))
              .when(~F.col("eligible"), F.lit("kept_small_batch"))
              .otherwise(F.lit("kept_failed")))
    out = merged.select("sample_id", "batch", "gene_score",
                        F.coalesce(F.col("__corrected"), F.col("gene_score")).alias("corrected_score"),
                        status.alias("status"))
    out = zscore(persist("corrected_scores", out), "corrected_score", "corrected_z")
    baseline = out.agg(F.coalesce(F.avg("corrected_z"), F.lit(0.0)).alias("baseline"))
    return join_back(out, baseline)


# ---------------------------------------------------------------------------------------------
# Named jobs


def expression_matrix_long(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return pick_columns(read_table(spark, data_dir, "tpm_rows"), read_table(spark, data_dir, "tpm_header"),
                        keep=("gene_id", "gene_symbol"))


def blood_sample_qc(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return blood_samples(read_table(spark, data_dir, "sample_attrs"))


def matched_gene_lines(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return matched_lines(read_table(spark, data_dir, "tpm_rows"), read_table(spark, data_dir, "gene_panel"))


def expression_sample_scores(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Sample score table, written as a stage."""
    store = store_for(spark, "expression_sample_scores", store)

    def build():
        rows = read_table(spark, data_dir, "tpm_rows")
        genes = store.stage("matched_gene_lines", lambda: matched_lines(rows, read_table(spark, data_dir, "gene_panel")))
        raw = store.stage("expression_scores_raw", lambda: raw_sample_scores(
            rows, read_table(spark, data_dir, "tpm_header"), blood_samples(read_table(spark, data_dir, "sample_attrs")),
            genes))
        return zscore(raw, "gene_score", "gene_score_z")

    return store.stage("expression_sample_scores", build)


def expression_batch_components(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Leading principal components of the variable genes' expression, and how much of each lies between batches.

    Every sample's scores are written to the stage ``component_scores``.
    """
    store = store_for(spark, "expression_batch_components", store)
    rows, header = read_table(spark, data_dir, "tpm_rows"), read_table(spark, data_dir, "tpm_header")
    genes = store.stage("variable_gene_lines", lambda: matched_lines(rows, read_table(spark, data_dir, "gene_panel"), None))
    samples = blood_samples(read_table(spark, data_dir, "sample_attrs")).join(
        header.select(F.col("sample_id").alias("sampid")), "sampid", "left_semi").select(F.col("sampid").alias("sample_id"), "batch")
    return batch_components(store, rows, header, samples, genes)


def batch_components(store: StageStore, rows: DataFrame, header: DataFrame, samples: DataFrame, genes: DataFrame) -> DataFrame:
    """Components of log expression over ``samples`` (sample_id, batch), with the part of their variance between batches."""
    # the annotated panel bounds the number of genes
    kept = rows.join(F.broadcast(genes.select("line_no", F.col("gene_rank").alias("feature"))), "line_no")
    values = pick_columns(kept, header.join(samples, "sample_id", "left_semi"), keep=("feature",)).groupBy("sample_id", "feature").agg(
        F.log2(F.greatest(F.coalesce(F.sum("tpm"), F.lit(0.0)), F.lit(0.0)) + 1).alias("value"))
    vectors = store.stage("sample_vectors", lambda: samples.join(values.groupBy("sample_id").agg(
        F.collect_list(F.struct((F.col("feature") - 1).alias("at"), "value")).alias("values")), "sample_id", "left"))
    n_genes = genes.count()
    shares, scored = principal_components(vectors, "values", n_genes)
    scores = store.stage("component_scores", lambda: scored.select(
        "sample_id", "batch", F.posexplode("scores").alias("component", "score")).withColumn("component", F.col("component") + 1))
    batches = scores.groupBy("component", "batch").agg(F.count("*").alias("n"), F.sum("score").alias("sum"), F.sum(F.col("score") ** 2).alias("squares"))
    found = batches.groupBy("component").agg(
        (F.sum(F.col("sum") ** 2 / F.col("n")) / F.sum("squares")).alias("batch_share"), F.sum("n").alias("n_samples"))
    known = store.spark.createDataFrame([(i, share) for i, share in enumerate(shares, 1)], "component int, variance_share double")
    return known.join(found, "component").select("component", "variance_share", "batch_share", "n_samples", F.lit(n_genes).cast("bigint").alias("n_genes"))


def expression_batch_sizes(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return batch_sizes(expression_sample_scores(spark, data_dir, store))


def expression_batch_correction(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Corrected sample scores; the tables the correction reads several times are run stages."""
    store = store_for(spark, "expression_batch_correction", store)
    return correct_scores(expression_sample_scores(spark, data_dir, store),
                          persist=lambda name, df: store.stage(name, lambda: df))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the expression jobs return.

SQL_TPM = ("CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
           "THEN TRY_CAST(trim({c}) AS DOUBLE) END")

MATRIX_LONG_SQL = f"""
WITH e AS (
  SELECT block_id, line_no, gene_id, gene_symbol,
         unnest(tpm) AS tpm_text, unnest(range(len(tpm))) AS position
  FROM tpm_rows)
SELECT e.block_id, e.line_no, e.gene_id, e.gene_symbol, h.sample_id, {SQL_TPM.format(c='e.tpm_text')} AS tpm
FROM e JOIN tpm_header h ON e.block_id = h.block_id AND e.position = h.position
"""

BLOOD_QC_SQL = """
SELECT sampid, smrin, coalesce(smcenter, 'unknown') AS batch
FROM sample_attrs WHERE smts = 'Blood' AND smrin > 6.0
"""

MATCHED_LINES_SQL = """
WITH genes AS (SELECT DISTINCT gene_symbols AS name FROM gene_panel WHERE highly_variable),
m AS (SELECT DISTINCT ON (line_no) line_no, gene_id, gene_symbol FROM tpm_rows
      WHERE gene_id IN (SELECT name FROM genes) OR gene_symbol IN (SELECT name FROM genes)),
top AS (SELECT * FROM m ORDER BY line_no LIMIT 500)
SELECT line_no, gene_id, gene_symbol, CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS gene_rank FROM top
"""

SAMPLE_SCORES_SQL = f"""
WITH qc AS ({BLOOD_QC_SQL}),
lines AS ({MATCHED_LINES_SQL}),
long AS (
  SELECT * FROM ({MATRIX_LONG_SQL}) x
  WHERE line_no IN (SELECT line_no FROM lines) AND sample_id IN (SELECT sampid FROM qc)),
s AS (SELECT sample_id, count(DISTINCT line_no) AS n_genes, coalesce(sum(tpm), 0.0) AS total FROM long GROUP BY sample_id),
sc AS (SELECT s.sample_id, qc.batch, s.n_genes, log2(total / n_genes + 1) AS gene_score
       FROM s JOIN qc ON s.sample_id = qc.sampid WHERE n_genes > 0),
st AS (SELECT avg(gene_score) AS m, stddev_pop(gene_score) AS sd FROM sc)
SELECT sc.*, CASE WHEN st.sd = 0 THEN 0.0 ELSE (gene_score - st.m) / st.sd END AS gene_score_z FROM sc, st
"""

BATCH_SIZES_SQL = f"""
WITH sc AS ({SAMPLE_SCORES_SQL}),
b AS (SELECT batch, count(*) AS n_samples, count(*) >= 2 AS eligible FROM sc GROUP BY batch),
t AS (SELECT coalesce(sum(n_samples) FILTER (WHERE eligible), 0) AS k FROM b)
SELECT b.batch, b.n_samples, b.eligible, t.k >= 5 AS runs FROM b, t
"""

# With one feature (the sample gene score) the empirical-Bayes priors across features are
# undefined, so the correction is the per-batch location and scale adjustment written here.
BATCH_CORRECTION_SQL = f"""
WITH sc AS ({SAMPLE_SCORES_SQL}),
sz AS ({BATCH_SIZES_SQL}),
w AS (SELECT sc.sample_id, sc.batch, sc.gene_score, sz.eligible, sz.runs FROM sc JOIN sz USING (batch)),
e AS (SELECT * FROM w WHERE eligible AND runs),
bm AS (SELECT batch, avg(gene_score) AS bm FROM e GROUP BY batch),
f AS (SELECT avg(gene_score) AS alpha FROM e),
v AS (SELECT sqrt(avg(pow(e.gene_score - bm.bm, 2))) AS sd FROM e JOIN bm USING (batch)),
z AS (SELECT e.sample_id, e.batch, f.alpha, v.sd,
             CASE WHEN v.sd > 0 THEN (e.gene_score - f.alpha) / v.sd ELSE 0.0 END AS z
      FROM e, f, v),
m AS (SELECT batch, avg(z) AS g, var_samp(z) AS d FROM z GROUP BY batch),
c AS (SELECT z.sample_id, CASE WHEN m.d > 0 THEN z.sd * (z.z - m.g) / sqrt(m.d) + z.alpha END AS corrected
      FROM z JOIN m USING (batch)),
o AS (SELECT w.sample_id, w.batch, w.gene_score, coalesce(c.corrected, w.gene_score) AS corrected_score,
             CASE WHEN c.corrected IS NOT NULL THEN 'corrected_location_scale'
                  WHEN NOT w.runs THEN 'kept_too_few_rows'
                  WHEN NOT w.eligible THEN 'kept_small_batch'
                  ELSE 'kept_failed' END AS status
      FROM w LEFT JOIN c USING (sample_id)),
s AS (SELECT avg(corrected_score) AS m, stddev_pop(corrected_score) AS sd FROM o),
oz AS (SELECT o.*, CASE WHEN s.sd = 0 THEN 0.0 ELSE (corrected_score - s.m) / s.sd END AS corrected_z FROM o, s)
SELECT oz.*, coalesce((SELECT avg(corrected_z) FROM oz), 0.0) AS baseline FROM oz
"""
