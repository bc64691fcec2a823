"""Forecasting operators that scale with the number of series.

* AR(1) with a constant is two regression aggregates on a lagged column, and its steps are a
  closed recursion evaluated by a SQL ``aggregate``; no Python runs.
* The pooled linear next-step model sums the Gram matrix X'X and X'y per partition in Arrow
  batches and adds the partial sums with one aggregate; only the (features + 1)^2 sums reach the
  driver, whatever the number of windows.
* Recursive forecasts run per series on its last window only (12 rows), so a group is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.operators.normalize import spread


def ar1_forecast(df: DataFrame, value: str, order: str, date: str, keys: Sequence[str] = (),
                 steps: int = 12) -> DataFrame:
    """Per series: f(1) = c + phi x[n-1], f(h) = c + phi f(h-1) with c, phi the least-squares
    intercept and slope of x[t] on x[t-1]; the last value when n < 3 or x[0..n-2] is constant."""
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    x = F.col(value).cast("double")
    lagged = df.select(*keys, order, date, x.alias("__x"), F.lag(x, 1).over(w).alias("__xl"))
    fit = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.regr_intercept("__x", "__xl").alias("__c"), F.regr_slope("__x", "__xl").alias("__phi"),
        spread(F.when(F.col("__x").isNotNull(), F.col("__xl"))).alias("__vl"),
        F.max_by("__x", order).alias("__last"), F.max(date).alias("__last_week"))
    ok = (F.col("__n") >= 3) & (F.col("__vl") > 0) & F.col("__phi").isNotNull()
    fit = fit.withColumn("status", F.when(ok, F.lit("ar1")).otherwise(F.lit("last_value")))
    out = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    rec = F.aggregate(F.sequence(F.lit(1), F.col("step")), F.col("__last"),
                      lambda acc, _: F.col("__c") + F.col("__phi") * acc)
    return out.select(*keys, F.col("step").cast("int").alias("step"),
                      F.date_add(F.col("__last_week"), F.col("step") * 7).alias("forecast_week"),
                      F.when(F.col("status") == "ar1", rec).otherwise(F.col("__last")).alias("value"),
                      "status")


def backtest_ar1(df: DataFrame, value: str, order: str, keys: Sequence[str] = (), first_origin: int = 52,
                 steps: int = 12) -> DataFrame:
    """Errors of ``ar1_forecast`` and of repeating the last value, over all origins of each series.

    An origin T has the T rows before it; models are fitted to those alone, by running regression
    sums over the series, so no row is copied for each origin.  Returns per model and step the number of
    forecasts, ``mae``, ``rmse`` and ``skill`` against the repeated value (NULL if that made no error).
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    past = w.rowsBetween(Window.unboundedPreceding, 0)
    x, before = F.col("__x"), F.col("__xl")
    known = df.select(*keys, order, F.col(value).cast("double").alias("__x")).withColumn("__xl", F.lag("__x", 1).over(w))
    ahead = [F.struct(F.lit(h).alias("step"), F.lead("__x", h).over(w).alias("actual")) for h in range(1, steps + 1)]
    fits = known.select(
        *keys, "__x", F.row_number().over(w).alias("origin"), F.array(*ahead).alias("ahead"),
        F.regr_intercept(x, before).over(past).alias("c"), F.regr_slope(x, before).over(past).alias("phi"),
        (F.min(before).over(past) < F.max(before).over(past)).alias("varied")).where(F.col("origin") >= first_origin)
    pairs = fits.select("*", F.inline("ahead")).where("actual is not null")
    ar1 = F.aggregate(F.sequence(F.lit(1), F.col("step")), x, lambda last, _: F.col("c") + F.col("phi") * last)
    ar1 = F.when(F.col("varied") & F.col("phi").isNotNull(), ar1).otherwise(x)
    errors = pairs.select(*keys, "step", (ar1 - F.col("actual")).alias("ar1"), (x - F.col("actual")).alias("last_value"))
    models = ("ar1", "last_value")
    sums = errors.groupBy(*keys, "step").agg(F.count("*").alias("n_forecasts"), *[
        F.struct(F.lit(m).alias("model"), F.avg(F.abs(m)).alias("mae"), F.sqrt(F.avg(F.col(m) * F.col(m))).alias("rmse"))
        .alias(m) for m in models])
    base = F.col("last_value.rmse")
    return sums.select(*keys, "step", "n_forecasts", base.alias("__base"), F.inline(F.array(*models))).select(
        *keys, "model", "step", "n_forecasts", "mae", "rmse",
        F.when(F.col("__base") > 0, 1 - F.try_divide("rmse", "__base")).alias("skill"))


def gram_sums(windows: DataFrame, inputs: str = "inputs", label: str = "label") -> tuple[np.ndarray, np.ndarray, int]:
    """X'X and X'y (X with a trailing intercept column) summed over all windows.

    Each partition adds its windows in NumPy; the partial sums are added by one aggregate.
    """
    def partial(batches):
        g, b = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[inputs].to_numpy()).astype(float)
            X = np.hstack([X, np.ones((X.shape[0], 1))])
            y = pdf[label].to_numpy(dtype=float)
            g = X.T @ X if g is None else g + X.T @ X
            b = X.T @ y if b is None else b + X.T @ y
        if g is not None:
            yield pd.DataFrame({"gram": [g.ravel().tolist()], "xty": [b.tolist()]})

    parts = windows.select(F.flatten(inputs).alias(inputs), label).mapInPandas(
        partial, "gram array<double>, xty array<double>")
    summed = (parts.select(F.posexplode(F.concat("gram", "xty")).alias("i", "v"))
              .groupBy("i").agg(F.sum("v").alias("v")))
    values = {r["i"]: r["v"] for r in summed.collect()}
    if not values:
        return np.zeros((0, 0)), np.zeros(0), 0
    size = int(round((-1 + np.sqrt(1 + 4 * len(values))) / 2))
    flat = np.array([values[i] for i in range(len(values))])
    gram = flat[: size * size].reshape(size, size)
    return gram, flat[size * size:], int(round(gram[-1, -1]))  # the intercept's square sum counts the windows


def least_squares(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations (rank-deficient designs included)."""
    if gram.size == 0:
        return np.zeros(0)
    coef, *_ = np.linalg.lstsq(gram, xty, rcond=None)
    return coef


def coefficient_table(spark, coef: np.ndarray, features: Sequence[str], length: int) -> DataFrame:
    """Rows (feature, lag, coefficient); lag 1 is the most recent row, 0 the intercept.  No rows for a
    model that was fitted on no window."""
    nf = len(features)
    rows = []
    if not len(coef):
        return spark.createDataFrame(rows, "feature string, lag int, coefficient double")
    for i in range(length):
        for j, name in enumerate(features):
            rows.append((name, length - i, float(coef[i * nf + j])))
    rows.append(("intercept", 0, float(coef[-1])))
    return spark.createDataFrame(rows, "feature string, lag int, coefficient double")


def recursive_linear_forecast(last_rows: DataFrame, coef: np.ndarray, features: Sequence[str], order: str,
                              keys: Sequence[str], extra: Sequence[str] = (), steps: int = 12,
                              length: int = 12) -> DataFrame:
    """Per series, from its last ``length`` rows: predict the first feature, append
    [prediction, 0, ...] and drop the oldest row, ``steps`` times.

    ``last_rows`` must hold exactly the last ``length`` rows of each series; ``extra`` columns
    (constant within a series) are carried to the output.
    """
    coef = np.asarray(coef, dtype=float)
    if not len(coef):  # fitted on no window: nothing to forecast with
        coef, last_rows = np.zeros(length * len(features) + 1), last_rows.limit(0)
    weights, intercept = coef[:-1].reshape(length, len(features)), float(coef[-1])
    key_fields = [f for f in last_rows.schema.fields if f.name in keys or f.name in extra]
    schema = T.StructType(key_fields + [T.StructField("step", T.IntegerType()),
                                        T.StructField("prediction", T.DoubleType())])

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        window = pdf[list(features)].to_numpy(dtype=float)
        preds = []
        for _ in range(steps):
            p = intercept + float(np.sum(weights * window))
            preds.append(p)
            window = np.vstack([window[1:], np.r_[p, np.zeros(len(features) - 1)]])
        head = {f.name: [pdf[f.name].iloc[0]] * steps for f in key_fields}
        head.update({"step": list(range(1, steps + 1)), "prediction": preds})
        return pd.DataFrame(head)

    return last_rows.groupBy(*keys).applyInPandas(roll, schema)


def fit_horizon(forecasts: DataFrame, keys: Sequence[str], models: Sequence[str], steps: int = 12,
                model_col: str = "model", step_col: str = "step", value_col: str = "value") -> DataFrame:
    """Exactly ``steps`` rows per (keys, model): longer forecasts are cut, shorter ones repeat
    their last value, and a model with no forecast for a key gets zeros."""
    spark = forecasts.sparkSession
    model_rows = spark.createDataFrame([(m,) for m in models], f"{model_col} string")
    grid = (forecasts.select(*keys).distinct().crossJoin(F.broadcast(model_rows))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias(step_col)))
    have = forecasts.select(*keys, model_col, step_col, value_col)
    joined = grid.join(have, [*keys, model_col, step_col], "left")
    w = (Window.partitionBy(*keys, model_col).orderBy(step_col)
         .rowsBetween(Window.unboundedPreceding, 0))
    filled = F.last(value_col, ignorenulls=True).over(w)
    return joined.select(*keys, model_col, step_col, F.coalesce(filled, F.lit(0.0)).alias(value_col))
