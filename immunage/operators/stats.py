"""Statistical operators over keyed series.

Moments, correlations and regressions are single partial/final aggregates (``corr``,
``regr_slope``, ``skewness`` ...), so they scale with the rows and never hold a group.  Ranks,
lags and exact percentiles hold one series, whose length is bounded by its calendar.  Only the
final p-values and the Shapiro-Wilk statistic run in Python, on aggregated or size-checked rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.functions.distributions import correlation_p_value, shapiro_wilk
from immunage.functions.hashing import hash_int
from immunage.operators.normalize import join_back, spread

def _null_d():
    return F.lit(None).cast("double")


def _w(keys: Sequence[str], order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def describe(df: DataFrame, value: str, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """N, date range, mean, median, population SD, range, biased skewness and excess kurtosis,
    quartiles by linear interpolation and IQR.  Constant series: SD 0, NULL shape moments."""
    v = F.col(value).cast("double")
    d = df.filter(F.col(value).isNotNull())
    out = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(date).alias("first_week"), F.max(date).alias("last_week"),
        F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
        spread(v).alias("sd"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"),
        F.skewness(v).alias("__skew"), F.kurtosis(v).alias("__kurt"),
        F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.75).alias("q3"))
    const = F.col("sd").isNull() | (F.col("sd") == 0)
    return out.select(
        *keys, "n", "first_week", "last_week", "mean", "median", "sd", "min_value", "max_value",
        F.when(const, _null_d()).otherwise(F.col("__skew")).alias("skewness"),
        F.when(const, _null_d()).otherwise(F.col("__kurt")).alias("kurtosis"),
        "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson r, NULL when either side is constant (or there is no pair)."""
    return F.try_divide(F.covar_pop(x, y), spread(x) * spread(y))


def average_rank(df: DataFrame, value: str, keys: Sequence[str], out: str) -> DataFrame:
    """Rank of ``value`` within ``keys`` with ties given their mean rank."""
    tie = Window.partitionBy(*keys, value)
    return df.withColumn(out, F.rank().over(_w(keys, [value])).cast("double")
                         + (F.count(F.lit(1)).over(tie) - 1) / 2.0)


def correlation_tests(df: DataFrame, x: str, y: str, keys: Sequence[str] = (),
                      min_n: int = 6) -> DataFrame:
    """Pearson and Spearman r with two-sided p per key over complete pairs.

    r and p are NULL unless n >= ``min_n``, and NULL when either side is constant.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y"))
    ranked = average_rank(average_rank(pairs, "__x", keys, "__rx"), "__y", keys, "__ry")
    stats = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        guarded_corr(F.col("__x"), F.col("__y")).alias("pearson"),
        guarded_corr(F.col("__rx"), F.col("__ry")).alias("spearman"))
    long = stats.select(*keys, "n", F.explode(F.array(
        F.struct(F.lit("pearson").alias("method"), F.col("pearson").alias("r")),
        F.struct(F.lit("spearman").alias("method"), F.col("spearman").alias("r")))).alias("__m"))
    r = F.when(F.col("n") >= min_n, F.col("__m.r"))
    return long.select(*keys, F.col("__m.method").alias("method"), r.alias("r"), "n").select(
        *keys, "method", "r", correlation_p_value(F.col("r"), F.col("n")).alias("p_value"), "n")


def shift_tests(df: DataFrame, x: str, y: str, order: str, keys: Sequence[str] = (), min_n: int = 6) -> DataFrame:
    """Pearson and Spearman r per key, with p-values that hold for series whose neighbouring values are alike.

    ``x`` is moved against ``y`` by every number of rows, round the end; the p-value is the share of these shifts,
    none included, with a correlation at least as large.  So each series keeps its own course in the comparison.
    r and p are NULL unless n >= ``min_n``, and where either side is constant.  A series has one value for each step
    of its calendar and is shifted by one task.
    """
    ranked = average_rank(average_rank(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(order).alias("__at"), F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")),
        "__x", keys, "__rx"), "__y", keys, "__ry")
    fields = [f for f in ranked.schema.fields if f.name in keys]
    out = T.StructType([*fields, *T.StructType.fromDDL("method string, n bigint, r double, p_value double")])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__at")
        found = []
        for method, names in (("pearson", ("__x", "__y")), ("spearman", ("__rx", "__ry"))):
            a, b = (pdf[c].to_numpy(float) for c in names)
            r = p = None
            if len(a) >= min_n and np.ptp(a) > 0 and np.ptp(b) > 0:
                a, b = ((v - v.mean()) / (v.std() * math.sqrt(len(v))) for v in (a, b))
                # correlations at all shifts at once: the product of the spectra
                shifted = np.fft.irfft(np.fft.rfft(b) * np.conj(np.fft.rfft(a)), len(a))
                r = float(a @ b)
                p = float(np.mean(np.abs(shifted) >= abs(r) - 1e-9))
            found.append((*[pdf[f.name].iloc[0] for f in fields], method, len(a), r, p))
        return pd.DataFrame(found, columns=out.fieldNames())

    return ranked.groupBy(*keys).applyInPandas(test, out)


def autocorrelation(df: DataFrame, value: str, order: str, lags: Sequence[int] = (1, 4, 12, 26, 52),
                    keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of the series with itself shifted by k rows, each slice with its own
    mean and SD; lags k >= n are skipped.  NULL when a slice is constant."""
    w = _w(keys, [order])
    lagged = df.select(*keys, F.col(value).cast("double").alias("__x"),
                       *[F.lag(value, k).over(w).cast("double").alias(f"__l{i}") for i, k in enumerate(lags)])
    shifted = lagged.select(*keys, "__x", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"__l{i}").alias("__xl")) for i, k in enumerate(lags)]))
        .alias("__s"))
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    pairs = shifted.filter(F.col("__s.__xl").isNotNull()).select(
        *keys, F.col("__s.lag").alias("lag"), "__x", F.col("__s.__xl").alias("__xl"))
    acf = pairs.groupBy(*keys, "lag").agg(guarded_corr(F.col("__x"), F.col("__xl")).alias("acf"),
                                          F.count(F.lit(1)).alias("n_pairs"))
    out = join_back(acf, n, keys).filter(F.col("lag") < F.col("__n"))
    return out.select(*keys, F.col("lag").cast("int").alias("lag"), "acf", "n_pairs")


def cross_correlation(df: DataFrame, x: str, y: str, order: str,
                      lags: Sequence[int] = (-12, -8, -4, 0, 4, 8, 12),
                      keys: Sequence[str] = ()) -> DataFrame:
    """corr(x[t], y[t - lag]) over rows where both exist; shifts count rows."""
    w = _w(keys, [order])

    def shifted(k):
        if k > 0:
            return F.lag(y, k).over(w)
        if k < 0:
            return F.lead(y, -k).over(w)
        return F.col(y)

    lagged = df.select(*keys, F.col(x).cast("double").alias("__x"),
                       *[shifted(k).cast("double").alias(f"__y{i}") for i, k in enumerate(lags)])
    s = lagged.select(*keys, "__x", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"__y{i}").alias("__y")) for i, k in enumerate(lags)])).alias("__s"))
    n = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    pairs = s.select(*keys, F.col("__s.lag").alias("lag"), "__x", F.col("__s.__y").alias("__y"))
    r = (pairs.filter(F.col("__x").isNotNull() & F.col("__y").isNotNull())
         .groupBy(*keys, "lag").agg(guarded_corr(F.col("__x"), F.col("__y")).alias("r")))
    grid = n.select(*keys, "__n", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"))
    out = join_back(grid, r, [*keys, "lag"]).filter(F.abs(F.col("lag")) < F.col("__n"))
    direction = (F.when(F.col("lag") < 0, F.lit("Index leads AH3"))
                 .when(F.col("lag") > 0, F.lit("AH3 leads Index")).otherwise(F.lit("Synchronous")))
    return out.select(*keys, F.col("lag").cast("int").alias("lag"), direction.alias("direction"), "r",
                      (F.col("__n") - F.abs(F.col("lag"))).cast("bigint").alias("n_pairs"))


def linear_trend(df: DataFrame, value: str, order: str, keys: Sequence[str] = ()) -> DataFrame:
    """OLS of value on position 0..n-1: slope, intercept, r, r squared and two-sided p."""
    pos = df.withColumn("__t", (F.row_number().over(_w(keys, [order])) - 1).cast("double"))
    y = F.col(value).cast("double")
    agg = pos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, F.col("__t")).alias("__slope"),
        F.regr_intercept(y, F.col("__t")).alias("__icpt"),
        guarded_corr(F.when(y.isNotNull(), F.col("__t")), y).alias("__r"))
    r = F.when(F.col("n") >= 3, F.col("__r"))
    return agg.select(
        *keys, "n",
        F.when(F.col("n") >= 2, F.col("__slope")).alias("slope"),
        F.when(F.col("n") >= 2, F.col("__icpt")).alias("intercept"),
        r.alias("r"), (r * r).alias("r_squared"),
        correlation_p_value(r, F.col("n")).alias("p_value"))


def quantile_bins(df: DataFrame, value: str, keys: Sequence[str] = (), q: int = 4,
                  out: str = "bin") -> DataFrame:
    """Right-closed bins on interpolated quantile edges; repeated edges dropped, equal values
    share a bin, the lowest bin also takes the minimum."""
    probs = [i / q for i in range(q + 1)]
    edges = df.groupBy(*keys).agg(F.percentile(F.col(value).cast("double"), probs).alias("__edges"))
    edges = edges.withColumn("__edges", F.array_sort(F.array_distinct("__edges")))
    joined = join_back(df, edges, keys)
    inner = F.slice(F.col("__edges"), 2, F.greatest(F.size("__edges") - 2, F.lit(0)))
    b = F.size(F.filter(inner, lambda e: e < F.col(value))) + 1
    return joined.withColumn(out, F.when(F.col(value).isNotNull(), b.cast("int"))).drop("__edges")


def outliers(df: DataFrame, value: str, threshold: float = 2.0, keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose population z-score exceeds ``threshold`` in absolute value, with abs(z)."""
    stats = df.groupBy(*keys).agg(F.avg(value).alias("__m"), spread(value).alias("__s"))
    z = F.abs((F.col(value) - F.col("__m")) / F.col("__s"))
    return (join_back(df, stats, keys).filter(F.col("__s") > 0)
            .withColumn("abs_z", z).filter(F.col("abs_z") > threshold).drop("__m", "__s"))


def histogram(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram with the automatic width: the smaller of Sturges and
    Freedman-Diaconis (Sturges alone when the IQR is 0); last bin closed on the right."""
    v = F.col(value).cast("double")
    vals = df.filter(F.col(value).isNotNull())
    st = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min(v).alias("__lo"), F.max(v).alias("__hi"),
        (F.percentile(v, 0.75) - F.percentile(v, 0.25)).alias("__iqr"))
    rng = F.col("__hi") - F.col("__lo")
    hs = rng / (F.log2(F.col("__n")) + 1)
    hf = 2 * F.col("__iqr") * F.pow(F.col("__n"), -1.0 / 3.0)
    h = F.when(hf > 0, F.least(hs, hf)).otherwise(hs)
    st = st.withColumn("__k", F.when(rng == 0, F.lit(1))
                       .otherwise(F.greatest(F.ceil(rng / h), F.lit(1))).cast("int"))
    st = (st.withColumn("__first", F.when(rng == 0, F.col("__lo") - 0.5).otherwise(F.col("__lo")))
          .withColumn("__last", F.when(rng == 0, F.col("__lo") + 0.5).otherwise(F.col("__hi"))))
    width = (F.col("__last") - F.col("__first")) / F.col("__k")

    def edge(j):
        return F.col("__first") + j * width

    joined = join_back(vals, st, keys)
    j0 = F.least(F.greatest(F.floor((v - F.col("__first")) / width).cast("int") + 1, F.lit(1)), F.col("__k"))
    j1 = (F.when((j0 > 1) & (v < edge(j0 - 1)), j0 - 1)
          .when((j0 < F.col("__k")) & (v >= edge(j0)), j0 + 1).otherwise(j0))
    counts = joined.withColumn("bin", j1).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    bins = st.select(*keys, "__first", "__last", "__k",
                     F.explode(F.sequence(F.lit(1), F.col("__k"))).alias("bin"))
    out = join_back(bins, counts, [*keys, "bin"])
    w = (F.col("__last") - F.col("__first")) / F.col("__k")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"),
                      (F.col("__first") + (F.col("bin") - 1) * w).alias("lower"),
                      F.when(F.col("bin") == F.col("__k"), F.col("__last"))
                      .otherwise(F.col("__first") + F.col("bin") * w).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def kernel_density(df: DataFrame, value: str, points: int = 200, keys: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points over [min, max].

    Bandwidth is the sample SD times n^(-1/5).  Each value row emits its contribution to every
    grid point and the contributions are summed with a partial aggregate, so the work is linear
    in the rows and no task holds the series.  Empty when n < 2 or the SD is 0.
    """
    v = F.col(value).cast("double")
    vals = df.filter(F.col(value).isNotNull())
    st = (vals.groupBy(*keys)
          .agg(F.count(F.lit(1)).alias("__n"), F.min(v).alias("__lo"), F.max(v).alias("__hi"),
               spread(v, sample=True).alias("__sd"))
          .filter((F.col("__n") >= 2) & (F.col("__sd") > 0))
          .withColumn("__h", F.col("__sd") * F.pow(F.col("__n"), -0.2)))
    joined = join_back(vals, st, keys).filter(F.col("__h").isNotNull())
    step = (F.col("__hi") - F.col("__lo")) / (points - 1)
    expanded = joined.select(*keys, v.alias("__v"), "__lo", "__h", "__n", step.alias("__step"),
                             F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("__lo") + F.col("point") * F.col("__step")
    u = (x - F.col("__v")) / F.col("__h")
    kern = F.exp(-0.5 * u * u) / (F.col("__h") * math.sqrt(2 * math.pi))
    return (expanded.groupBy(*keys, "point")
            .agg(F.first(x).alias("x"), F.avg(kern).alias("density"))
            .select(*keys, F.col("point").cast("int").alias("point"), "x", "density"))


def regression_line(df: DataFrame, y: str, x: str, keys: Sequence[str] = (), min_n: int = 3) -> DataFrame:
    """OLS of y on x per key: n, slope and intercept; NULL line when x is constant."""
    fit = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    out = fit.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), spread(xs).alias("__sx"),
        F.regr_slope(ys, xs).alias("__slope"), F.regr_intercept(ys, xs).alias("__icpt"))
    ok = F.col("__sx") > 0
    return out.filter(F.col("n") >= min_n).select(
        *keys, "n", F.when(ok, F.col("__slope")).alias("slope"),
        F.when(ok, F.col("__icpt")).alias("intercept"))


# Cumulative Poisson(1) probabilities, used to turn a uniform hash into bootstrap counts.
_POISSON1_CDF = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(12)]).tolist()


def bootstrap_lines(fit: DataFrame, keys: Sequence[str], n_boot: int, seed: int) -> DataFrame:
    """Intercept ``a`` and slope ``b`` of the line of ``__y`` on ``__x`` in every replicate of the rows.

    Each row is given a Poisson(1) count per replicate, derived from a hash of (key, ``__id``, replicate, seed), so
    reruns give the same lines.  A task keeps one vector of weighted sums for each key it sees and hands on that
    alone; no row is copied.
    """
    rows = fit.select(*keys, F.xxhash64(*keys, F.col("__id").cast("string")).alias("__hash"), "__x", "__y")
    fields = [f for f in rows.schema.fields if f.name in keys]
    replicates = np.arange(1, n_boot + 1)

    def sums(part: pd.DataFrame) -> np.ndarray:
        total = np.zeros((5, n_boot))
        for at in range(0, len(part), 512):
            block = part.iloc[at:at + 512]
            hashes = hash_int(seed, hash_int(replicates, block["__hash"].to_numpy()[:, None]))
            weights = np.searchsorted(_POISSON1_CDF, (hashes & np.uint64(2 ** 53 - 1)) / 2.0 ** 53, side="right")
            x, y = (block[c].to_numpy(float) for c in ("__x", "__y"))
            total += np.stack([np.ones(len(x)), x, y, x * x, x * y]) @ weights
        return total

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}

        def handed_on() -> pd.DataFrame:
            return pd.DataFrame([(*key, total.tolist()) for key, total in held.items()], columns=[*keys, "sums"])

        for batch in batches:
            for key, part in batch.groupby(list(keys), dropna=False, sort=False) if keys else [((), batch)]:
                key = tuple(None if pd.isna(k) else k for k in key)
                held[key] = held.get(key, 0) + sums(part)
            if len(held) > 200:  # of 40 KB each
                yield handed_on()
                held.clear()
        if held:
            yield handed_on()

    partial = rows.mapInPandas(run, T.StructType([*fields, T.StructField("sums", T.ArrayType(T.ArrayType(T.DoubleType())))]))
    names = ("sw", "sx", "sy", "sxx", "sxy")
    zipped = F.arrays_zip(*[F.get("sums", F.lit(i)).alias(n) for i, n in enumerate(names)])
    lines = partial.select(*keys, F.posexplode(zipped).alias("at", "s")).groupBy(*keys, (F.col("at") + 1).alias("rep")).agg(
        *[F.sum(f"s.{n}").alias(n) for n in names])
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.abs(den) > 1e-12 * F.col("sw") * F.col("sxx"),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return lines.select(*keys, "rep", slope.alias("b"),
                        ((F.col("sy") - slope * F.col("sx")) / F.col("sw")).alias("a")).filter(F.col("b").isNotNull())


def bootstrap_regression_band(df: DataFrame, y: str, x: str, row_id: str, keys: Sequence[str] = (),
                              n_boot: int = 1000, grid_points: int = 100, level: float = 0.95,
                              seed: int = 0, min_n: int = 3, shared_grid: bool = False) -> DataFrame:
    """OLS fit of y on x with a percentile bootstrap band over a grid of x values.

    Every key has a grid over its own x values and none if they are constant.  With ``shared_grid`` all
    keys have one grid over the x values of all, and a key of constant x has NULL heights.
    """
    fit = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(row_id).alias("__id"), F.col(x).cast("double").alias("__x"),
        F.col(y).cast("double").alias("__y"))
    coefs = bootstrap_lines(fit, keys, n_boot, seed)
    varied = F.col("__sx") > 0
    st = fit.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("__x").alias("lo"), F.max("__x").alias("hi"),
                                F.regr_slope("__y", "__x").alias("slope"),
                                F.regr_intercept("__y", "__x").alias("intercept"),
                                spread("__x").alias("__sx")).filter(F.col("n") >= min_n)
    if shared_grid:
        st = join_back(st.drop("lo", "hi"), st.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    else:
        st = st.filter(varied)
    grid = st.select(*keys, "n", "lo", "hi", varied.alias("varied"),
                     F.when(varied, F.col("intercept")).alias("intercept"), F.when(varied, F.col("slope")).alias("slope"),
                     F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (grid_points - 1))
    height = F.when(F.col("varied"), F.col("a") + F.col("b") * F.col("x"))
    band = join_back(grid, coefs, keys).withColumn("__yhat", height)
    alpha = (1 - level) / 2
    return (band.groupBy(*keys, "n", "point", "x", "slope", "intercept")
            .agg(F.percentile("__yhat", alpha).alias("lower"), F.percentile("__yhat", 1 - alpha).alias("upper"))
            .select(*keys, F.col("point").cast("int").alias("point"), "x",
                    (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"), "lower", "upper", "n"))


def normality(df: DataFrame, value: str, keys: Sequence[str] = (), max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p per key (Royston 1995), NULL outside 3 <= n <= ``max_n`` or when
    constant.  Only series within the size limit reach Python, so a group is at most ``max_n``
    values."""
    vals = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("__v"))
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    if not keys:
        vals = vals.withColumn("__all", F.lit(0))
        counts = counts.withColumn("__all", F.lit(0))
    gkeys = list(keys) or ["__all"]
    small = vals.join(counts.filter(F.col("n") <= max_n).select(*gkeys), gkeys, "left_semi")
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema.fields
                           if f.name in gkeys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        w, p = shapiro_wilk(pdf["__v"].to_numpy())
        row = {k: [pdf[k].iloc[0]] for k in gkeys}
        row.update({"w": [w], "p_value": [p]})
        return pd.DataFrame(row)

    tests = small.groupBy(*gkeys).applyInPandas(fit, f"{key_schema}, w double, p_value double")
    out = counts.join(tests, gkeys, "left")
    return out.select(*keys, "n", "w", "p_value")
