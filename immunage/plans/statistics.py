"""Statistics of the weekly index and of its relation to surveillance, per country."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.operators import stats
from immunage.operators.normalize import spread
from immunage.operators.periods import find_periods
from immunage.operators.rates import seasonal_association
from immunage.operators.timeseries import interpolate_asof, weekly_grid
from immunage.plans.cells import PROJECT_ANCHORS_SQL, WEEKLY_INDEX_SQL, project_cell_anchors, weekly_immune_index
from immunage.plans.panel import WEEKLY_PANEL_SQL, season_ve_comparison, weekly_panel
from immunage.plans.surveillance import WEEKLY_TOTALS_SQL, describe_sql, weekly_surveillance_totals
from immunage.sources.stages import StageStore, store_for

COUNTRY = ["country_code"]

# Named periods of the index (inclusive bounds): early baseline, pandemic spike, stabilised.
REGIMES = (
    ("Early baseline", dt.date(2017, 1, 1), dt.date(2019, 12, 31)),
    ("COVID spike", dt.date(2021, 2, 1), dt.date(2021, 3, 31)),
    ("Stabilized", dt.date(2022, 1, 1), dt.date(2024, 12, 31)),
)


def index_descriptives(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_descriptives", store))
    d = stats.describe(idx, "age_index", "week_date")
    return d.select("n", "first_week", "last_week", "mean", "median", "sd",
                    F.col("min_value").alias("min_age_index"), F.col("max_value").alias("max_age_index"),
                    "skewness", "kurtosis", "q1", "q3", "iqr")


def index_normality(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_normality", store))
    return stats.normality(idx, "age_index")


def index_autocorrelation(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_autocorrelation", store))
    return stats.autocorrelation(idx, "age_index", "week_date")


def index_linear_trend(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_linear_trend", store))
    return stats.linear_trend(idx, "age_index", "week_date")


def index_outlier_weeks(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                        threshold: float = 2.0) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_outlier_weeks", store))
    return stats.outliers(idx, "age_index", threshold).select("week_date", "age_index", "abs_z")


def index_histogram(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_histogram", store))
    return stats.histogram(idx, "age_index")


def index_kernel_density(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    idx = weekly_immune_index(spark, data_dir, store_for(spark, "index_kernel_density", store))
    return stats.kernel_density(idx, "age_index")


def yearly_summary(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per calendar year of the index: mean, population SD, weeks, and projects dated that year."""
    years = (index.groupBy(F.year("week_date").alias("year"))
             .agg(F.avg("age_index").alias("mean_age_index"), spread("age_index").alias("sd_age_index"),
                  F.count(F.lit(1)).alias("n_weeks")))
    projects = (anchors.filter(F.col("create_date").isNotNull())
                .groupBy(F.year("create_date").alias("year")).agg(F.count(F.lit(1)).alias("n_projects")))
    return years.join(projects, "year", "left").select(
        F.col("year").cast("int").alias("year"), "mean_age_index", "sd_age_index", "n_weeks",
        F.coalesce("n_projects", F.lit(0)).cast("bigint").alias("n_projects"))


def index_by_year(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "index_by_year", store)
    return yearly_summary(weekly_immune_index(spark, data_dir, store), project_cell_anchors(spark, data_dir, store))


def regime_summary(index: DataFrame, regimes=REGIMES) -> DataFrame:
    """Index range and week count within each named period; periods without weeks get 0."""
    spark = index.sparkSession
    periods = spark.createDataFrame([(n, s, e) for n, s, e in regimes],
                                    "regime string, period_start date, period_end date")
    inside = F.broadcast(periods).join(
        index, index["week_date"].between(periods["period_start"], periods["period_end"]), "left")
    return inside.groupBy("regime", "period_start", "period_end").agg(
        F.min("age_index").alias("min_age_index"), F.max("age_index").alias("max_age_index"),
        F.count("week_date").alias("n_weeks"))


def index_regimes(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return regime_summary(weekly_immune_index(spark, data_dir, store_for(spark, "index_regimes", store)))


def index_regime_detection(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Periods of the weekly index that its own values set apart, each with dates, range, mean and weeks."""
    found = find_periods(weekly_immune_index(spark, data_dir, store_for(spark, "index_regime_detection", store)),
                         "age_index", "week_date")
    return found.select(
        F.col("period").alias("regime"), F.col("first_date").alias("period_start"), F.col("last_date").alias("period_end"),
        F.col("min_value").alias("min_age_index"), F.col("max_value").alias("max_age_index"),
        F.col("mean_value").alias("mean_age_index"), F.col("n").alias("n_weeks"))


def index_surveillance_correlation(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_surveillance_correlation", store))
    return stats.correlation_tests(panel, "age_index", "ah3", keys=COUNTRY)


def index_surveillance_shift_test(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per country: is the correlation of index and H3 detections larger than that of shifted series?"""
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_surveillance_shift_test", store))
    return stats.shift_tests(panel, "age_index", "ah3", "time_idx", keys=COUNTRY)


def index_h3_seasonal_association(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per country: does the index go with H3 detections, given the season and the number of specimens?"""
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_h3_seasonal_association", store))
    return seasonal_association(panel, "ah3", "spec_processed_nb", "age_index", "week_date", COUNTRY)


def index_surveillance_cross_correlation(spark: SparkSession, data_dir: str,
                                         store: StageStore | None = None) -> DataFrame:
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_surveillance_cross_correlation", store))
    return stats.cross_correlation(panel, "age_index", "ah3", "week_date", keys=COUNTRY)


def quartile_profile(panel: DataFrame) -> DataFrame:
    binned = stats.quantile_bins(panel, "age_index", keys=COUNTRY)
    return (binned.filter(F.col("bin").isNotNull())
            .groupBy("country_code", "bin")
            .agg(F.min("age_index").alias("age_index_min"), F.max("age_index").alias("age_index_max"),
                 F.avg("age_index").alias("age_index_mean"), F.avg("ah3").alias("ah3_mean"),
                 F.percentile(F.col("ah3").cast("double"), 0.5).alias("ah3_median"),
                 F.count(F.lit(1)).alias("n")))


def index_quartile_profile(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return quartile_profile(weekly_panel(spark, data_dir, store_for(spark, "index_quartile_profile", store)))


def index_ah3_regression_line(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_ah3_regression_line", store))
    return stats.regression_line(panel.filter(F.col("ah3") > 0), "ah3", "age_index", keys=COUNTRY)


def index_ah3_regression_band(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                              n_boot: int = 1000, seed: int = 0) -> DataFrame:
    """95% bootstrap band of the H3-on-index line over 100 index values per country."""
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_ah3_regression_band", store))
    return stats.bootstrap_regression_band(panel.filter(F.col("ah3") > 0), "ah3", "age_index", "week_date",
                                           keys=COUNTRY, n_boot=n_boot, seed=seed).drop("n")


def index_ah3_regression_band_fixed_grid(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                                         n_boot: int = 1000, seed: int = 0) -> DataFrame:
    """95% bootstrap bands of the H3-on-index lines over 100 index values that all countries share."""
    panel = weekly_panel(spark, data_dir, store_for(spark, "index_ah3_regression_band_fixed_grid", store))
    band = stats.bootstrap_regression_band(panel.filter(F.col("ah3") > 0), "ah3", "age_index", "week_date",
                                           keys=COUNTRY, n_boot=n_boot, seed=seed, shared_grid=True)
    return band.select("country_code", (F.col("point") + 1).alias("point"), F.col("x").alias("index_value"), "n",
                       F.col("fit").alias("fitted"), "lower", "upper")


def project_influence(anchors: DataFrame, totals: DataFrame) -> DataFrame:
    """Correlation of the weekly index with H3 detections, with each dated project left out in turn.

    Leaving a project out changes the index only if it is the first or last of its date, since
    interpolation uses no other.  So only those, at most two for each day of the calendar, are left
    out of an index of their own, made of the outer two anchors on either side of every date; all
    other projects have the result of the full index.  Standardising doesn't change a correlation, so
    the anchors' raw means are interpolated.
    """
    dated = anchors.where("create_date is not null").select("project", "create_date", "zcells_raw")
    day = Window.partitionBy("create_date")
    ranked = dated.withColumn("up", F.row_number().over(day.orderBy("project"))).withColumn(
        "down", F.row_number().over(day.orderBy(F.desc("project"))))
    outer = ranked.where((F.col("up") <= 2) | (F.col("down") <= 2))
    decisive = ranked.where((F.col("up") == 1) | (F.col("down") == 1))
    named = outer.crossJoin(F.broadcast(decisive.agg(F.collect_list("project").alias("names"))))
    every = F.concat(F.array(F.lit(None).cast("string")), "names")  # NULL: none is left out
    series = named.withColumn("left_out", F.explode(every)).where("left_out is null or left_out != project")
    index = interpolate_asof(series, weekly_grid(series, "create_date", ["left_out"]), "create_date", "zcells_raw",
                             tiebreak=["project"], keys=["left_out"], out="age_index")
    weeks = index.join(totals.select("country_code", "week_date", F.col("ah3").cast("double").alias("ah3")), "week_date")
    found = weeks.groupBy("left_out", "country_code").agg(
        F.count("*").alias("n"), stats.guarded_corr(F.col("age_index"), F.col("ah3")).alias("r")).withColumn(
        "r", F.when(F.col("n") > 5, F.col("r")))
    full = found.where("left_out is null").select("country_code", F.col("n").alias("n_all"), F.col("r").alias("r_all"))
    countries = totals.select("country_code").distinct().join(full, "country_code", "left")
    pairs = ranked.select("project", F.least("up", "down").alias("place")).crossJoin(F.broadcast(countries))
    own = found.where("left_out is not null").withColumnRenamed("left_out", "project")
    inner = F.col("place") > 1
    return pairs.join(own, ["project", "country_code"], "left").select(
        "project", "country_code", F.coalesce(F.when(inner, F.col("n_all")).otherwise(F.col("n")), F.lit(0)).alias("n"),
        F.when(inner, F.col("r_all")).otherwise(F.col("r")).alias("r"), "r_all")


def index_project_influence(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per dated project and country: the index's correlation with H3 detections without that project."""
    store = store_for(spark, "index_project_influence", store)
    return project_influence(project_cell_anchors(spark, data_dir, store), weekly_surveillance_totals(spark, data_dir, store))


def correlation_table(correlations: DataFrame, seasons: DataFrame, countries: DataFrame) -> DataFrame:
    """Correlation rows and season-versus-effectiveness rows stacked under one schema.

    Season rows repeat for every country of the panel; they come from the report table, whose
    size is fixed by the number of season reports and subgroups, so it is broadcast.
    """
    corr = correlations.select(
        "country_code",
        F.when(F.col("method") == "pearson", F.lit("Index vs AH3 (Pearson)"))
        .otherwise(F.lit("Index vs AH3 (Spearman)")).alias("comparison"),
        "r", "p_value", F.col("n").cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("season_mean"), F.lit(None).cast("double").alias("ve_mean"))
    season_rows = seasons.select(
        F.concat(F.lit("Index season mean vs VE "), F.concat_ws(" ", "report_id", "age_subgroup")).alias("comparison"),
        F.lit(None).cast("double").alias("r"), F.lit(None).cast("double").alias("p_value"),
        F.col("n_weeks").cast("bigint").alias("n"), "season_mean", "ve_mean")
    per_country = countries.crossJoin(F.broadcast(season_rows))
    return corr.unionByName(per_country.select(*corr.columns))


def correlation_report_table(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "correlation_report_table", store)
    panel = weekly_panel(spark, data_dir, store)
    return correlation_table(stats.correlation_tests(panel, "age_index", "ah3", keys=COUNTRY),
                             season_ve_comparison(spark, data_dir, store),
                             panel.select("country_code").distinct())



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) for the statistics whose result SQL can state.
# (Tests with p-values are checked against known values instead.)

INDEX_DESCRIPTIVES_SQL = (
    describe_sql(WEEKLY_INDEX_SQL, "age_index", "week_date")
    .replace("AS min_value", "AS min_age_index").replace("AS max_value", "AS max_age_index"))

INDEX_AUTOCORRELATION_SQL = f"""
WITH x AS (SELECT age_index AS v, row_number() OVER (ORDER BY week_date) AS i FROM ({WEEKLY_INDEX_SQL})),
lags AS (SELECT unnest([1, 4, 12, 26, 52]) AS lag)
SELECT lag::INTEGER AS lag,
       CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS acf,
       count(*) AS n_pairs
FROM lags JOIN x a ON TRUE JOIN x b ON b.i = a.i - lags.lag
GROUP BY lag
"""

INDEX_OUTLIERS_SQL = f"""
WITH x AS ({WEEKLY_INDEX_SQL}), s AS (SELECT avg(age_index) AS m, stddev_pop(age_index) AS sd FROM x)
SELECT week_date, age_index, abs((age_index - m) / sd) AS abs_z
FROM x, s WHERE sd > 0 AND abs((age_index - m) / sd) > 2
"""

INDEX_HISTOGRAM_SQL = f"""
WITH x AS (SELECT age_index AS v FROM ({WEEKLY_INDEX_SQL}) WHERE age_index IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM x),
h AS (SELECT *, (hi - lo) / (log2(n) + 1) AS hs, 2 * iqr * power(n, -1.0 / 3) AS hf FROM s WHERE n > 0),
k AS (SELECT *, CASE WHEN hi - lo = 0 THEN 1
                     ELSE greatest(ceil((hi - lo) / CASE WHEN hf > 0 THEN least(hs, hf) ELSE hs END), 1)
                END::INTEGER AS k,
             CASE WHEN hi - lo = 0 THEN lo - 0.5 ELSE lo END AS first,
             CASE WHEN hi - lo = 0 THEN lo + 0.5 ELSE hi END AS last FROM h),
w AS (SELECT *, (last - first) / k AS width FROM k),
j AS (SELECT x.v, w.*, least(greatest(CAST(floor((x.v - first) / width) AS INTEGER) + 1, 1), k) AS j0 FROM x, w),
b AS (SELECT CASE WHEN j0 > 1 AND v < first + (j0 - 1) * width THEN j0 - 1
                  WHEN j0 < k AND v >= first + j0 * width THEN j0 + 1 ELSE j0 END AS bin FROM j),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT unnest(range(1, k + 1)) AS bin, first, last, k FROM w)
SELECT g.bin::INTEGER AS bin, first + (g.bin - 1) * (last - first) / k AS lower,
       CASE WHEN g.bin = k THEN last ELSE first + g.bin * (last - first) / k END AS upper,
       coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (bin)
"""

INDEX_KERNEL_DENSITY_SQL = f"""
WITH x AS (SELECT age_index AS v FROM ({WEEKLY_INDEX_SQL}) WHERE age_index IS NOT NULL),
s AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd FROM x),
h AS (SELECT *, sd * power(n, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(range(200)) AS point, lo + unnest(range(200)) * (hi - lo) / 199 AS px, bw FROM h)
SELECT point::INTEGER AS point, px AS x,
       avg(exp(-0.5 * power((px - x.v) / bw, 2)) / (bw * sqrt(2 * pi()))) AS density
FROM g, x GROUP BY point, px
"""

INDEX_BY_YEAR_SQL = f"""
WITH i AS ({WEEKLY_INDEX_SQL}), a AS ({PROJECT_ANCHORS_SQL}),
y AS (SELECT year(week_date) AS year, avg(age_index) AS mean_age_index, stddev_pop(age_index) AS sd_age_index,
             count(*) AS n_weeks FROM i GROUP BY 1),
p AS (SELECT year(create_date) AS year, count(*) AS n_projects FROM a WHERE create_date IS NOT NULL GROUP BY 1)
SELECT y.year::INTEGER AS year, mean_age_index, sd_age_index, n_weeks, coalesce(n_projects, 0) AS n_projects
FROM y LEFT JOIN p USING (year)
"""

INDEX_REGIMES_SQL = f"""
WITH i AS ({WEEKLY_INDEX_SQL}),
r AS (SELECT * FROM (VALUES ('Early baseline', DATE '2017-01-01', DATE '2019-12-31'),
                            ('COVID spike', DATE '2021-02-01', DATE '2021-03-31'),
                            ('Stabilized', DATE '2022-01-01', DATE '2024-12-31')) t(regime, period_start, period_end))
SELECT regime, period_start, period_end, min(age_index) AS min_age_index, max(age_index) AS max_age_index,
       count(week_date) AS n_weeks
FROM r LEFT JOIN i ON i.week_date BETWEEN r.period_start AND r.period_end
GROUP BY regime, period_start, period_end
"""

INDEX_CROSS_CORRELATION_SQL = f"""
WITH p AS (SELECT country_code, age_index AS x, ah3 AS y,
                  row_number() OVER (PARTITION BY country_code ORDER BY week_date) AS i,
                  count(*) OVER (PARTITION BY country_code) AS n
           FROM ({WEEKLY_PANEL_SQL})),
lags AS (SELECT unnest([-12, -8, -4, 0, 4, 8, 12]) AS lag),
grid AS (SELECT DISTINCT p.country_code, p.n, lags.lag FROM p, lags WHERE abs(lags.lag) < p.n),
r AS (SELECT a.country_code, lags.lag,
             CASE WHEN stddev_pop(a.x) = 0 OR stddev_pop(b.y) = 0 THEN NULL ELSE corr(a.x, b.y) END AS r
      FROM lags JOIN p a ON TRUE JOIN p b ON b.country_code = a.country_code AND b.i = a.i - lags.lag
      WHERE a.x IS NOT NULL AND b.y IS NOT NULL
      GROUP BY a.country_code, lags.lag)
SELECT g.country_code, g.lag::INTEGER AS lag,
       CASE WHEN g.lag < 0 THEN 'Index leads AH3' WHEN g.lag > 0 THEN 'AH3 leads Index' ELSE 'Synchronous' END AS direction,
       r.r, g.n - abs(g.lag) AS n_pairs
FROM grid g LEFT JOIN r USING (country_code, lag)
"""

INDEX_QUARTILE_PROFILE_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
e AS (SELECT country_code, list_sort(list_distinct(quantile_cont(age_index, [0, 0.25, 0.5, 0.75, 1]))) AS edges
      FROM p GROUP BY country_code),
b AS (SELECT p.*, 1 + len(list_filter(e.edges[2:len(e.edges) - 1], lambda q: q < p.age_index)) AS bin
      FROM p JOIN e USING (country_code) WHERE p.age_index IS NOT NULL)
SELECT country_code, bin::INTEGER AS bin, min(age_index) AS age_index_min, max(age_index) AS age_index_max,
       avg(age_index) AS age_index_mean, avg(ah3) AS ah3_mean, quantile_cont(ah3, 0.5) AS ah3_median,
       count(*) AS n
FROM b GROUP BY country_code, bin
"""

INDEX_AH3_REGRESSION_LINE_SQL = f"""
SELECT country_code, count(*) AS n,
       CASE WHEN stddev_pop(age_index) > 0 THEN regr_slope(ah3, age_index) END AS slope,
       CASE WHEN stddev_pop(age_index) > 0 THEN regr_intercept(ah3, age_index) END AS intercept
FROM ({WEEKLY_PANEL_SQL}) WHERE ah3 > 0 AND age_index IS NOT NULL
GROUP BY country_code HAVING count(*) > 2
"""

# One whole index for each project left out ('' leaves out none), from standardised anchors.
INDEX_PROJECT_INFLUENCE_SQL = f"""
WITH anchors AS MATERIALIZED ({PROJECT_ANCHORS_SQL}),
totals AS MATERIALIZED ({WEEKLY_TOTALS_SQL}),
outs AS (SELECT project AS o FROM anchors WHERE create_date IS NOT NULL UNION ALL SELECT ''),
a AS MATERIALIZED (SELECT o, create_date AS d, project, zcells AS v FROM outs JOIN anchors ON project <> o
                   WHERE create_date IS NOT NULL),
lefts AS (SELECT o, d, arg_max(v, project) AS v FROM a GROUP BY o, d),
rights AS (SELECT o, d, arg_min(v, project) AS v FROM a GROUP BY o, d),
span AS (SELECT o, min(d) AS lo, max(d) AS hi FROM a GROUP BY o),
grid AS (SELECT o, t.week_date FROM span JOIN (SELECT DISTINCT week_date FROM totals) t ON t.week_date BETWEEN lo AND hi
         WHERE isodow(t.week_date) = 1),
l AS (SELECT g.*, lefts.d AS ld, lefts.v AS lv FROM grid g ASOF LEFT JOIN lefts ON g.o = lefts.o AND g.week_date >= lefts.d),
r AS (SELECT g.*, rights.d AS rd, rights.v AS rv FROM grid g
      ASOF LEFT JOIN rights ON g.o = rights.o AND g.week_date < rights.d),
i AS (SELECT l.o, l.week_date, CASE WHEN rd IS NULL THEN lv ELSE lv + (rv - lv) * (l.week_date - ld) / (rd - ld) END AS x
      FROM l JOIN r ON l.o = r.o AND l.week_date = r.week_date),
c AS (SELECT o, country_code, count(*) AS n,
             CASE WHEN count(*) > 5 AND min(x) < max(x) AND min(ah3) < max(ah3) THEN corr(x, ah3) END AS r
      FROM i JOIN totals USING (week_date) GROUP BY o, country_code)
SELECT p.o AS project, k.country_code, coalesce(c.n, 0) AS n, c.r, f.r AS r_all
FROM (SELECT o FROM outs WHERE o <> '') p CROSS JOIN (SELECT DISTINCT country_code FROM totals) k
LEFT JOIN c ON c.o = p.o AND c.country_code = k.country_code
LEFT JOIN c f ON f.o = '' AND f.country_code = k.country_code
"""

# Every series is shifted by joining its rows at a distance.
INDEX_SURVEILLANCE_SHIFT_TEST_SQL = f"""
WITH p AS (SELECT country_code, time_idx AS i, age_index AS x, ah3 AS y, count(*) OVER c AS n,
                  rank() OVER (c ORDER BY age_index) + (count(*) OVER (PARTITION BY country_code, age_index) - 1) / 2.0 AS rx,
                  rank() OVER (c ORDER BY ah3) + (count(*) OVER (PARTITION BY country_code, ah3) - 1) / 2.0 AS ry
           FROM ({WEEKLY_PANEL_SQL}) WINDOW c AS (PARTITION BY country_code)),
m AS (SELECT country_code, 'pearson' AS method, n, i, x, y FROM p UNION ALL SELECT country_code, 'spearman', n, i, rx, ry FROM p),
j AS (SELECT a.country_code, a.method, a.n, (b.i - a.i + a.n) % a.n AS shift, a.x, b.y
      FROM m a JOIN m b ON a.country_code = b.country_code AND a.method = b.method),
s AS (SELECT country_code, method, n, shift,
             CASE WHEN n > 5 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
      FROM j GROUP BY country_code, method, n, shift)
SELECT s.country_code, s.method, s.n, any_value(o.r) AS r,
       CASE WHEN any_value(o.r) IS NOT NULL THEN avg((abs(s.r) >= abs(o.r) - 1e-9)::INTEGER) END AS p_value
FROM s JOIN s o ON o.country_code = s.country_code AND o.method = s.method AND o.shift = 0
GROUP BY s.country_code, s.method, s.n
"""
