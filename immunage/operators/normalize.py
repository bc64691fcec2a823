"""Whole-column and per-group standardisation.

Statistics are computed with one partial/final aggregate and joined back, never with an
unpartitioned window, so no task ever holds a whole column.  With no keys the statistics are
a single row, broadcast with a proven size of one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_back(df: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach per-key (or global, when ``keys`` is empty) statistics to every row.

    NULL keys match NULL keys, so a NULL group is its own group.
    """
    if not keys:
        return df.crossJoin(F.broadcast(stats))
    renamed = stats
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__key_{k}")
    cond = [df[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys]
    return df.join(renamed, cond, "left").drop(*[f"__key_{k}" for k in keys])


def spread(x: Column | str, sample: bool = False) -> Column:
    """Aggregate: the population (or sample) SD, exactly 0 for a constant column.

    Sums merged from several partitions can leave a constant with an SD near 1e-16, so constancy is
    decided by its smallest and largest value.
    """
    sd = F.stddev_samp(x) if sample else F.stddev_pop(x)
    return F.when(sd.isNotNull() & (F.min(x) == F.max(x)), F.lit(0.0)).otherwise(sd)


def safe_z(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, 0 when sd is 0, NULL when x is NULL."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
        (x - mean) / sd)


def zscore(df: DataFrame, value: str, out: str, keys: Sequence[str] = (),
           valid: Column | None = None, invalid_value: float | None = None) -> DataFrame:
    """Population z-score of ``value`` within ``keys``.

    When ``valid`` is given the mean and SD are fitted on valid rows only and other rows get
    ``invalid_value``.  A constant column gives 0.
    """
    fit = df if valid is None else df.filter(valid)
    stats = fit.groupBy(*keys).agg(F.avg(value).alias("__mean"), spread(value).alias("__sd"))
    joined = join_back(df, stats, keys)
    z = safe_z(F.col(value), F.col("__mean"), F.col("__sd"))
    if valid is not None:
        z = F.when(valid, z).otherwise(F.lit(invalid_value).cast("double"))
    return joined.withColumn(out, z).drop("__mean", "__sd")


def center_by_group(df: DataFrame, value: str, group: str, out: str) -> DataFrame:
    """``value`` minus the mean of its ``group``; a NULL group is its own group."""
    stats = df.groupBy(group).agg(F.avg(value).alias("__gmean"))
    return join_back(df, stats, [group]).withColumn(out, F.col(value) - F.col("__gmean")).drop("__gmean")


def scale_by_std(df: DataFrame, cols: Sequence[str], outs: Sequence[str], keys: Sequence[str] = (),
                 ddof: int = 0, eps: float = 1e-8, fill: float | None = 0.0,
                 constant_zero: bool = True) -> DataFrame:
    """``x / (SD + eps)`` per key, not centred; the SD is taken before NULLs are filled.

    With ``constant_zero`` a constant column gets 0.  ``ddof`` 0 is the population SD, 1 the
    sample SD.
    """
    stats = df.groupBy(*keys).agg(*[spread(c, sample=ddof != 0).alias(f"__sd_{c}") for c in cols])
    joined = join_back(df, stats, keys)
    for c, o in zip(cols, outs):
        sd = F.col(f"__sd_{c}")
        scaled = F.col(c) / (sd + F.lit(eps))
        if constant_zero:
            scaled = F.when(sd == 0, F.lit(0.0)).otherwise(scaled)
        if fill is not None:
            scaled = F.coalesce(scaled, F.lit(fill))
        joined = joined.withColumn(o, scaled)
    return joined.drop(*[f"__sd_{c}" for c in cols])
