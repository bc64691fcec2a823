"""Empirical-Bayes location and scale batch correction (Johnson, Li and Rabinovic, 2007).

Input is a long table ``(sample, feature, value, batch)``.  Everything the method needs is a
moment: per feature the pooled mean and residual variance, per (batch, feature) the mean and
sample variance of the standardised values, per batch the mean and variance of those moments
across features.  Each is one aggregate; the shrinkage iteration runs inside a SQL
``aggregate`` over a fixed number of steps on the (batch, feature) rows, so no sample matrix
is ever assembled in one place.

With fewer than two features per batch the priors are undefined (or degenerate), and the
correction falls back to a plain location and scale adjustment per batch; ``status`` says
which was applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.operators.normalize import join_back

EB = "empirical_bayes"
LOCATION_SCALE = "location_scale"


Persist = Callable[[str, DataFrame], DataFrame]


def keep_lazy(_name: str, df: DataFrame) -> DataFrame:
    """The default ``persist``: leave the table as a lazy plan."""
    return df


def combat(df: DataFrame, sample: str, feature: str, value: str, batch: str, iterations: int = 100,
           out: str = "corrected", persist: Persist = keep_lazy) -> DataFrame:
    """Batch-corrected ``value`` per row, with a ``status`` column.

    Batches need at least two samples (a sample variance); callers filter smaller batches.
    ``persist(name, df)`` may write and read back the standardised rows and the per-(batch,
    feature) estimates, each used by several later aggregates and joins, so the plan stays a
    short chain instead of repeating the upstream work in every branch.
    """
    y = F.col(value).cast("double")
    rows = df.select(sample, feature, batch, y.alias("__y"))
    batch_means = rows.groupBy(feature, batch).agg(F.avg("__y").alias("__bm"), F.count(F.lit(1)).alias("__nb"))
    feat = rows.groupBy(feature).agg(F.avg("__y").alias("__alpha"), F.count(F.lit(1)).alias("__nf"))
    resid = join_back(rows, batch_means, [feature, batch])
    pooled = (resid.groupBy(feature)
              .agg(F.avg((F.col("__y") - F.col("__bm")) ** 2).alias("__var"),
                   F.max(F.abs(F.col("__y") - F.col("__bm"))).alias("__off"), F.max(F.abs("__y")).alias("__size"))
              # a batch mean summed from several partitions can miss a constant by a rounding error
              .select(feature, F.when(F.col("__off") > 1e-12 * F.col("__size"), F.col("__var")).otherwise(
                  F.when(F.col("__off").isNotNull(), F.lit(0.0))).alias("__var")))
    std = join_back(join_back(rows, feat, [feature]), pooled, [feature])
    sd = F.sqrt(F.col("__var"))
    std = std.withColumn("__z", F.when(sd > 0, (F.col("__y") - F.col("__alpha")) / sd).otherwise(F.lit(0.0)))
    std = persist("combat_standardised", std.withColumn("__sd", sd).drop("__var"))
    sd = F.col("__sd")
    moments = std.groupBy(batch, feature).agg(
        F.count(F.lit(1)).alias("__n"), F.avg("__z").alias("__g"), F.var_samp("__z").alias("__d"))
    priors = moments.groupBy(batch).agg(
        F.count(F.lit(1)).alias("__nfeat"), F.avg("__g").alias("__gbar"), F.var_samp("__g").alias("__t2"),
        F.avg("__d").alias("__m"), F.var_samp("__d").alias("__s2"))
    priors = (priors
              .withColumn("__a", (2 * F.col("__s2") + F.col("__m") ** 2) / F.col("__s2"))
              .withColumn("__b", (F.col("__m") * F.col("__s2") + F.col("__m") ** 3) / F.col("__s2")))
    est = join_back(moments, priors, [batch])
    usable = ((F.col("__nfeat") >= 2) & (F.col("__t2") > 0) & (F.col("__s2") > 0)
              & ((F.col("__n") / 2 + F.col("__a") - 1) > 0))
    n, g, gbar, t2 = F.col("__n"), F.col("__g"), F.col("__gbar"), F.col("__t2")
    d, a, b = F.col("__d"), F.col("__a"), F.col("__b")

    def step(acc, _):
        g_new = (n * t2 * g + acc["d"] * gbar) / (n * t2 + acc["d"])
        ss = (n - 1) * d + n * (g - g_new) ** 2
        d_new = (b + ss / 2) / (n / 2 + a - 1)
        return F.struct(g_new.alias("g"), d_new.alias("d"))

    shrunk = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), F.struct(g.alias("g"), d.alias("d")), step)
    est = (est.withColumn("__eb", F.when(usable, shrunk))
           .select(batch, feature,
                   F.when(usable, F.col("__eb.g")).otherwise(g).alias("__gamma"),
                   F.when(usable, F.col("__eb.d")).otherwise(d).alias("__delta"),
                   F.when(usable, F.lit(EB)).otherwise(F.lit(LOCATION_SCALE)).alias("status")))
    est = persist("combat_estimates", est)
    fixed = join_back(std, est, [batch, feature])
    corrected = F.when(F.col("__delta") > 0,
                       sd * (F.col("__z") - F.col("__gamma")) / F.sqrt(F.col("__delta")) + F.col("__alpha"))
    return fixed.select(sample, feature, batch, F.col("__y").alias(value), corrected.alias(out), "status")
