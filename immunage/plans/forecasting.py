"""Forecasting jobs over the weekly panel: features, windows, AR(1), the pooled linear model,
recursive forecasts and their comparison.

Every country is forecast in the same job; series are independent, so the work grows with the
number of countries, and only model coefficients (a fixed number of values) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.operators import forecast as fc
from immunage.operators.normalize import join_back, scale_by_std
from immunage.operators.windows import horizon_windows as build_horizon_windows
from immunage.operators.windows import sliding_windows
from immunage.plans.panel import WEEKLY_PANEL_SQL, weekly_panel
from immunage.sources.stages import StageStore, store_for

COUNTRY = ["country_code"]
RAW_FEATURES = ["age_index", "ah3", "spec_processed_nb"]
FEATURES = ["age_index_s", "ah3_s", "spec_s"]
WINDOW = 12
STEPS = 12
EPS = 1e-8


def scaled_features(panel: DataFrame) -> DataFrame:
    """Index, H3 detections and specimens divided by their population SD per country."""
    scaled = scale_by_std(panel, RAW_FEATURES, FEATURES, keys=COUNTRY, ddof=0, eps=EPS)
    return scaled.select("country_code", "week_date", "time_idx", *FEATURES)


def window_features(scaled: DataFrame, length: int = WINDOW) -> DataFrame:
    w = sliding_windows(scaled, FEATURES, "age_index_s", "time_idx", keys=COUNTRY, length=length)
    return w.select("country_code", "week_date", "inputs", "label")


def horizon_features(panel: DataFrame) -> DataFrame:
    """Encoder/decoder windows; values divided by the sample SD + 1e-8, NULL then 0."""
    scaled = scale_by_std(panel, RAW_FEATURES, FEATURES, keys=COUNTRY, ddof=1, eps=EPS, constant_zero=False)
    hw = build_horizon_windows(scaled, FEATURES, FEATURES[1:], "age_index_s", "time_idx", keys=COUNTRY)
    return hw.select("country_code", F.col("week_date").alias("origin_week"), "encoder", "decoder_known", "target")


def fit_linear_model(windows: DataFrame):
    gram, xty, n = fc.gram_sums(windows)
    return fc.least_squares(gram, xty), n


def linear_forecast(scaled: DataFrame, panel: DataFrame, coef, length: int = WINDOW, steps: int = STEPS) -> DataFrame:
    """Recursive linear forecast per country from its last ``length`` scaled rows, on the index scale."""
    w = Window.partitionBy("country_code").orderBy(F.col("time_idx").desc())
    last = (scaled.withColumn("__from_end", F.row_number().over(w))
            .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("country_code")))
            .filter((F.col("__n") >= length) & (F.col("__from_end") <= length)))
    meta = panel.groupBy("country_code").agg(F.stddev_pop("age_index").alias("__s"),
                                             F.max("week_date").alias("__last_week"))
    last = join_back(last, meta, COUNTRY)
    preds = fc.recursive_linear_forecast(last, coef, FEATURES, "time_idx", COUNTRY,
                                         extra=["__s", "__last_week"], steps=steps, length=length)
    return preds.select("country_code", "step",
                        F.date_add("__last_week", F.col("step") * 7).alias("forecast_week"),
                        (F.col("prediction") * (F.col("__s") + F.lit(EPS))).alias("value"))


def compare_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per country and model: mean, population SD, range, steps 1 and 12 and the direction."""
    out = forecasts.groupBy("country_code", "model").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max(F.when(F.col("step") == 1, F.col("value"))).alias("step1"),
        F.max(F.when(F.col("step") == STEPS, F.col("value"))).alias("step12"))
    return out.withColumn("direction", F.when(F.col("step12") > F.col("step1"), F.lit("RECOVERY"))
                          .otherwise(F.lit("DECLINE")))


# ---------------------------------------------------------------------------------------------
# Named jobs


def scaled_panel_features(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "scaled_panel_features", store)
    return store.stage("scaled_panel_features", lambda: scaled_features(weekly_panel(spark, data_dir, store)))


def sliding_window_features(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "sliding_window_features", store)
    return store.stage("sliding_window_features",
                       lambda: window_features(scaled_panel_features(spark, data_dir, store)))


def horizon_windows(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "horizon_windows", store)
    return store.stage("horizon_windows", lambda: horizon_features(weekly_panel(spark, data_dir, store)))


def ar1_fallback_forecast(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    panel = weekly_panel(spark, data_dir, store_for(spark, "ar1_fallback_forecast", store))
    return fc.ar1_forecast(panel, "age_index", "time_idx", "week_date", keys=COUNTRY, steps=STEPS)


def forecast_backtest(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per country, model and step: errors of the autoregressive forecast made at every week from the 53rd on,
    beside those of repeating the last value."""
    panel = weekly_panel(spark, data_dir, store_for(spark, "forecast_backtest", store))
    return fc.backtest_ar1(panel, "age_index", "time_idx", keys=COUNTRY, steps=STEPS)


def linear_window_model(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Pooled least-squares next-step model: one row per (feature, lag) coefficient."""
    windows = sliding_window_features(spark, data_dir, store_for(spark, "linear_window_model", store))
    coef, _ = fit_linear_model(windows)
    return fc.coefficient_table(spark, coef, FEATURES, WINDOW)


def linear_recursive_forecast(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "linear_recursive_forecast", store)
    coef, _ = fit_linear_model(sliding_window_features(spark, data_dir, store))
    return linear_forecast(scaled_panel_features(spark, data_dir, store), weekly_panel(spark, data_dir, store), coef)


def forecast_model_comparison(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "forecast_model_comparison", store)
    ar1 = ar1_fallback_forecast(spark, data_dir, store).select(
        "country_code", F.lit("ar1").alias("model"), "step", "value")
    lin = linear_recursive_forecast(spark, data_dir, store).select(
        "country_code", F.lit("linear").alias("model"), "step", "value")
    return compare_forecasts(ar1.unionByName(lin))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the deterministic forecasting jobs.

SCALED_FEATURES_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
s AS (SELECT country_code, stddev_pop(age_index) AS sa, stddev_pop(ah3) AS sh, stddev_pop(spec_processed_nb) AS ss
      FROM p GROUP BY country_code)
SELECT country_code, week_date, time_idx,
       coalesce(CASE WHEN sa = 0 THEN 0.0 ELSE age_index / (sa + 1e-8) END, 0.0) AS age_index_s,
       coalesce(CASE WHEN sh = 0 THEN 0.0 ELSE ah3 / (sh + 1e-8) END, 0.0) AS ah3_s,
       coalesce(CASE WHEN ss = 0 THEN 0.0 ELSE spec_processed_nb / (ss + 1e-8) END, 0.0) AS spec_s
FROM p JOIN s USING (country_code)
"""

SLIDING_WINDOWS_SQL = f"""
WITH f AS ({SCALED_FEATURES_SQL}),
w AS (SELECT country_code, week_date,
             list([age_index_s, ah3_s, spec_s]) OVER (PARTITION BY country_code ORDER BY time_idx
                                                      ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs,
             age_index_s AS label
      FROM f)
SELECT * FROM w WHERE len(inputs) = 12
"""

HORIZON_WINDOWS_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
s AS (SELECT country_code, count(*) AS n, stddev_samp(age_index) AS sa, stddev_samp(ah3) AS sh,
             stddev_samp(spec_processed_nb) AS ss FROM p GROUP BY country_code),
f AS (SELECT p.country_code, p.week_date, p.time_idx, s.n,
             least(12, greatest(4, s.n // 4)) AS e, least(6, greatest(2, s.n // 8)) AS d,
             coalesce(age_index / (sa + 1e-8), 0.0) AS a, coalesce(ah3 / (sh + 1e-8), 0.0) AS h,
             coalesce(spec_processed_nb / (ss + 1e-8), 0.0) AS sp
      FROM p JOIN s USING (country_code)),
w AS (SELECT *, row_number() OVER c - 1 AS pos,
             list([a, h, sp]) OVER (c ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS enc,
             list([h, sp]) OVER (c ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS dec,
             list(a) OVER (c ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS tgt
      FROM f WINDOW c AS (PARTITION BY country_code ORDER BY time_idx))
SELECT country_code, week_date AS origin_week, enc[len(enc) - e + 1:len(enc)] AS encoder,
       dec[1:d] AS decoder_known, tgt[1:d] AS target
FROM w WHERE n >= e + d + 4 AND pos >= e AND pos + d <= n
"""

AR1_FORECAST_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
l AS (SELECT country_code, week_date, time_idx, age_index AS x,
             lag(age_index) OVER (PARTITION BY country_code ORDER BY time_idx) AS xl FROM p),
f AS (SELECT country_code, count(*) AS n, regr_intercept(x, xl) AS c, regr_slope(x, xl) AS phi,
             var_pop(xl) FILTER (WHERE x IS NOT NULL) AS vl, arg_max(x, time_idx) AS last, max(week_date) AS last_week
      FROM l GROUP BY country_code),
s AS (SELECT *, CASE WHEN n >= 3 AND vl > 0 AND phi IS NOT NULL THEN 'ar1' ELSE 'last_value' END AS status,
             unnest(range(1, 13)) AS step FROM f)
SELECT country_code, step::INTEGER AS step, (last_week + to_days(CAST(7 * step AS INTEGER)))::DATE AS forecast_week,
       CASE WHEN status = 'last_value' THEN last
            WHEN phi = 1 THEN last + c * step
            ELSE power(phi, step) * last + c * (1 - power(phi, step)) / (1 - phi) END AS value,
       status
FROM s
"""

# Every origin is fitted anew to its own rows, step by step.
FORECAST_BACKTEST_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED ({WEEKLY_PANEL_SQL}),
x AS MATERIALIZED (SELECT country_code, time_idx AS i, age_index AS v, lag(age_index) OVER (
                     PARTITION BY country_code ORDER BY time_idx) AS l FROM p),
f AS MATERIALIZED (
  SELECT o.country_code, o.i AS origin, regr_intercept(x.v, x.l) AS c, regr_slope(x.v, x.l) AS phi,
         min(x.l) < max(x.l) AS varied, arg_max(x.v, x.i) AS last
  FROM x o JOIN x ON x.country_code = o.country_code AND x.i < o.i
  WHERE o.i >= 52 GROUP BY o.country_code, o.i),
s AS (
  SELECT country_code, origin, c, phi, varied, last, 1 AS step, CASE WHEN varied THEN c + phi * last ELSE last END AS y
  FROM f
  UNION ALL
  SELECT country_code, origin, c, phi, varied, last, step + 1, CASE WHEN varied THEN c + phi * y ELSE last END
  FROM s WHERE step < 12),
e AS (SELECT s.country_code, step, y - v AS ar1, last - v AS naive
      FROM s JOIN x ON x.country_code = s.country_code AND x.i = s.origin + s.step - 1),
a AS (SELECT country_code, step, count(*) AS n_forecasts, avg(abs(ar1)) AS mae_a, sqrt(avg(ar1 * ar1)) AS rmse_a,
             avg(abs(naive)) AS mae_n, sqrt(avg(naive * naive)) AS rmse_n
      FROM e GROUP BY country_code, step)
SELECT country_code, 'ar1' AS model, step, n_forecasts, mae_a AS mae, rmse_a AS rmse,
       CASE WHEN rmse_n > 0 THEN 1 - rmse_a / rmse_n END AS skill FROM a
UNION ALL
SELECT country_code, 'last_value', step, n_forecasts, mae_n, rmse_n, CASE WHEN rmse_n > 0 THEN 0.0 END FROM a
"""
