"""Laboratory surveillance jobs: latest revisions, weekly totals, coverage and descriptives.

Reports are revised: the same (country, week, site type) is published again with a later
``report_ts``.  The latest version per key is one partial/final ``max_by`` aggregate, which
needs no sort and is insensitive to arrival order, so re-running it on old plus new input, or
on input that adds older versions, gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.operators.normalize import join_back
from immunage.operators.stats import describe
from immunage.sources.schemas import FLU_REPORTS, SURVEILLANCE_COUNTS
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table
from immunage.sources.versioned import VersionedTable

REVISION_KEY = ("country_code", "iso_weekstartdate", "origin_source")


def latest_revisions(reports: DataFrame, key=REVISION_KEY, version_col: str = "report_ts") -> DataFrame:
    """The row with the greatest ``version_col`` per key, all columns copied.

    Rows sharing key and version are copies, so the pick among them does not matter.
    """
    cols = reports.columns
    picked = (reports.groupBy(*key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version_col)).alias("__row")))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def merge_latest(current: DataFrame | None, incoming: DataFrame, key=REVISION_KEY,
                 version_col: str = "report_ts") -> DataFrame:
    """Merge new report rows into a latest-version table: a stored row is replaced only by a
    later version; older or repeated rows change nothing."""
    incoming = incoming.select(*FLU_REPORTS.fieldNames())
    combined = incoming if current is None else current.unionByName(incoming)
    return latest_revisions(combined, key, version_col)


def weekly_totals(latest: DataFrame, measures=("ah3", "spec_processed_nb")) -> DataFrame:
    """Per country and week: sums over site types, 0 when every value is NULL, and sources."""
    return (latest.groupBy("country_code", F.col("iso_weekstartdate").alias("week_date"))
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
                 F.count(F.lit(1)).alias("n_sources")))


def coverage(latest: DataFrame, totals: DataFrame) -> DataFrame:
    """Per country: rows, weeks, date range, non-null counts, positive weeks and peak."""
    rows = (latest.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("iso_weekstartdate").alias("n_weeks"),
                 F.min("iso_weekstartdate").alias("first_week"),
                 F.max("iso_weekstartdate").alias("last_week"),
                 F.count("ah3").alias("n_ah3"),
                 F.count("spec_processed_nb").alias("n_spec")))
    peaks = (totals.groupBy("country_code")
             .agg(F.count_if(F.col("ah3") > 0).cast("bigint").alias("weeks_ah3_positive"),
                  F.max("ah3").alias("ah3_max")))
    return rows.join(peaks, "country_code", "left").select(
        "country_code", "n_rows", "n_weeks", "first_week", "last_week", "n_ah3", "n_spec",
        F.coalesce("weeks_ah3_positive", F.lit(0)).cast("bigint").alias("weeks_ah3_positive"),
        "ah3_max")


def broken_rules() -> Column:
    """Names of the field definitions that a report row breaks (array, empty for a consistent row).

    Parts of a sum that are NULL count as 0; a rule that needs a NULL total isn't broken.
    """
    def parts(*names: str) -> Column:
        return sum((F.coalesce(name, F.lit(0)) for name in names), F.lit(0))

    day = F.col("iso_weekstartdate")
    rules = {
        "total": F.col("inf_all") != F.col("inf_a") + F.col("inf_b"),
        "subtypes": parts("ah1n12009", "ah3", "ah5", "anotsubtyped") > F.col("inf_a"),
        "lineages": parts("bvic", "byam", "bnotdetermined") > F.col("inf_b"),
        "negative": F.least(*SURVEILLANCE_COUNTS) < 0,
        "week": ((F.weekday(day) != 0) | (F.extract(F.lit("YEAROFWEEK"), day) != F.col("iso_year"))
                 | (F.weekofyear(day) != F.col("iso_week"))),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def reporting_delay(reports: DataFrame, weeks: int = 52) -> DataFrame:
    """Per country and delay: how much of the finally reported H3 detections was known so many weeks after the start.

    Each version of a report changes what is known from one delay on, and a report leaves where the table ends before
    its cut-off.  Summing these changes over the delays gives every count, so no report is copied for each delay.
    """
    week_us = 7 * 86_400_000_000
    start = F.unix_micros(F.col("iso_weekstartdate").cast("timestamp"))
    at, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("report_ts", "end"))
    versions = reports.select(*REVISION_KEY, "report_ts", F.coalesce("ah3", F.lit(0)).alias("ah3")).distinct()
    by_time = Window.partitionBy(*REVISION_KEY).orderBy("report_ts")
    known = join_back(versions, reports.agg(F.max("report_ts").alias("end"))).select(
        "country_code", "ah3", F.greatest(F.floor((at - start) / week_us) + 1, F.lit(1)).alias("since"),
        (F.floor((end - start) / week_us) + 1).alias("until"), F.lag("ah3").over(by_time).alias("before"),
        F.lead("ah3").over(by_time).isNull().alias("final"))

    def change(delay: Column, sign: int, final: bool) -> Column:
        none = F.lit(0)
        reported = (none, none) if final else (F.when(F.col("before").isNull(), sign).otherwise(0),
                                               sign * (F.col("ah3") - F.coalesce("before", none)))
        counted = (F.lit(sign), sign * F.col("ah3")) if final else (none, none)
        values = dict(zip(("n_reports", "final_ah3", "n_published", "known_ah3"), (*counted, *reported)))
        return F.struct(delay.cast("int").alias("delay_weeks"), *[v.cast("long").alias(n) for n, v in values.items()])

    counted, seen = F.col("final") & (F.col("until") > 1), F.col("since") < F.col("until")
    changes = F.array(F.when(counted, change(F.lit(1), 1, True)), F.when(counted, change(F.col("until"), -1, True)),
                      F.when(seen, change(F.col("since"), 1, False)), F.when(seen, change(F.col("until"), -1, False)))
    names = ("n_reports", "n_published", "known_ah3", "final_ah3")
    sums = known.select("country_code", F.inline(F.array_compact(changes))).where(F.col("delay_weeks") <= weeks).groupBy(
        "country_code", "delay_weeks").agg(*[F.sum(n).alias(n) for n in names])
    grid = sums.select("country_code").distinct().select("country_code", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("delay_weeks"))
    so_far = Window.partitionBy("country_code").orderBy("delay_weeks").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(sums, ["country_code", "delay_weeks"], "left").select("country_code", "delay_weeks", *[
        F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names])
    return totals.where("n_reports > 0").withColumn("completeness", F.try_divide("known_ah3", "final_ah3"))


# ---------------------------------------------------------------------------------------------
# Named jobs


def surveillance_reporting_delay(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per country and number of weeks: the share of finally reported H3 detections already published by then."""
    return reporting_delay(read_table(spark, data_dir, "flu_reports"))


def surveillance_latest_revisions(spark: SparkSession, data_dir: str, store: StageStore | None = None,
                                  table_root: str | None = None) -> DataFrame:
    """Merge the reports into the latest-version surveillance table and return it.

    The table lives under ``table_root`` (default: a table of this run) as numbered versions;
    each merge writes the next version, so a stop never leaves a half-merged table.
    """
    store = store_for(spark, "surveillance_latest_revisions", store)
    root = table_root or store.path("surveillance_latest_revisions")
    table = VersionedTable(spark, root, FLU_REPORTS)
    current_version = table.current_version()
    incoming = read_table(spark, data_dir, "flu_reports")
    if current_version is None:
        return table.commit(merge_latest(None, incoming), 1)
    return table.commit(merge_latest(table.read(), incoming), current_version + 1)


def weekly_surveillance_totals(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "weekly_surveillance_totals", store)
    return store.stage("weekly_surveillance_totals",
                       lambda: weekly_totals(surveillance_latest(spark, data_dir, store)))


def surveillance_latest(spark: SparkSession, data_dir: str, store: StageStore) -> DataFrame:
    """The run's latest-version table: merged once per run, then read by later stages."""
    table = VersionedTable(spark, store.path("surveillance_latest_revisions"), FLU_REPORTS)
    current = table.read()
    if current is not None:
        return current
    return table.commit(merge_latest(None, read_table(spark, data_dir, "flu_reports")), 1)


def surveillance_quality_quarantine(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """One row per latest report row and field definition that it breaks.

    Consistent rows are written to the stage ``surveillance_clean`` and all others, once each, to
    ``surveillance_quarantined``, so that totals can be built from consistent rows alone.
    """
    store = store_for(spark, "surveillance_quality_quarantine", store)
    latest = surveillance_latest(spark, data_dir, store)
    store.stage("surveillance_clean", lambda: latest.where(F.size(broken_rules()) == 0))
    apart = store.stage("surveillance_quarantined", lambda: latest.where(F.size(broken_rules()) > 0))
    return apart.select(*REVISION_KEY, F.explode(broken_rules()).alias("rule"), "report_ts")


def surveillance_coverage(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "surveillance_coverage", store)
    latest = surveillance_latest(spark, data_dir, store)
    return coverage(latest, weekly_surveillance_totals(spark, data_dir, store))


def surveillance_descriptives(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Per country: descriptive statistics of weekly H3 detection totals."""
    store = store_for(spark, "surveillance_descriptives", store)
    totals = weekly_surveillance_totals(spark, data_dir, store)
    d = describe(totals, "ah3", "week_date", keys=["country_code"])
    return d.select("country_code", "n", "first_week", "last_week", "mean", "median", "sd",
                    F.col("min_value").cast("bigint").alias("min_ah3"),
                    F.col("max_value").cast("bigint").alias("max_ah3"),
                    "skewness", "kurtosis", "q1", "q3", "iqr")



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the surveillance jobs return.

LATEST_REVISIONS_SQL = """
SELECT DISTINCT ON (country_code, iso_weekstartdate, origin_source) *
FROM flu_reports ORDER BY country_code, iso_weekstartdate, origin_source, report_ts DESC
"""

QUALITY_QUARANTINE_SQL = f"""
WITH l AS ({LATEST_REVISIONS_SQL}),
broken AS (
  SELECT *, 'total' AS rule FROM l WHERE inf_all <> inf_a + inf_b
  UNION ALL SELECT *, 'subtypes' FROM l
  WHERE coalesce(ah1n12009, 0) + coalesce(ah3, 0) + coalesce(ah5, 0) + coalesce(anotsubtyped, 0) > inf_a
  UNION ALL SELECT *, 'lineages' FROM l
  WHERE coalesce(bvic, 0) + coalesce(byam, 0) + coalesce(bnotdetermined, 0) > inf_b
  UNION ALL SELECT *, 'negative' FROM l
  WHERE least(spec_received_nb, spec_processed_nb, ah1n12009, ah3, ah5, anotsubtyped, inf_a, bvic, byam,
              bnotdetermined, inf_b, inf_all, inf_negative) < 0
  UNION ALL SELECT *, 'week' FROM l
  WHERE isodow(iso_weekstartdate) <> 1 OR isoyear(iso_weekstartdate) <> iso_year OR week(iso_weekstartdate) <> iso_week)
SELECT country_code, iso_weekstartdate, origin_source, rule, report_ts FROM broken
"""

REPORTING_DELAY_SQL = f"""
WITH l AS ({LATEST_REVISIONS_SQL}), t AS (SELECT max(report_ts) AS latest FROM flu_reports),
g AS (SELECT l.*, d, iso_weekstartdate::TIMESTAMP + to_days(CAST(7 * d AS INTEGER)) AS cut
      FROM l, (SELECT unnest(range(1, 53)) AS d)),
k AS (SELECT g.country_code, g.d, g.iso_weekstartdate, g.origin_source, coalesce(any_value(g.ah3), 0) AS final,
             count(f.report_ts) > 0 AS published, coalesce(arg_max(coalesce(f.ah3, 0), f.report_ts), 0) AS known
      FROM g JOIN t ON g.cut <= t.latest
      LEFT JOIN flu_reports f ON f.country_code = g.country_code AND f.iso_weekstartdate = g.iso_weekstartdate
                             AND f.origin_source = g.origin_source AND f.report_ts < g.cut
      GROUP BY g.country_code, g.d, g.iso_weekstartdate, g.origin_source)
SELECT country_code, d::INTEGER AS delay_weeks, count(*) AS n_reports, count_if(published)::BIGINT AS n_published,
       sum(known)::BIGINT AS known_ah3, sum(final)::BIGINT AS final_ah3, sum(known) / nullif(sum(final), 0) AS completeness
FROM k GROUP BY country_code, d
"""

WEEKLY_TOTALS_SQL = f"""
SELECT country_code, iso_weekstartdate AS week_date,
       coalesce(sum(ah3), 0)::BIGINT AS ah3, coalesce(sum(spec_processed_nb), 0)::BIGINT AS spec_processed_nb,
       count(*) AS n_sources
FROM ({LATEST_REVISIONS_SQL}) GROUP BY country_code, iso_weekstartdate
"""

COVERAGE_SQL = f"""
WITH l AS ({LATEST_REVISIONS_SQL}), t AS ({WEEKLY_TOTALS_SQL}),
r AS (SELECT country_code, count(*) AS n_rows, count(DISTINCT iso_weekstartdate) AS n_weeks,
             min(iso_weekstartdate) AS first_week, max(iso_weekstartdate) AS last_week,
             count(ah3) AS n_ah3, count(spec_processed_nb) AS n_spec FROM l GROUP BY country_code),
p AS (SELECT country_code, count_if(ah3 > 0) AS weeks_ah3_positive, max(ah3) AS ah3_max FROM t GROUP BY country_code)
SELECT r.*, coalesce(p.weeks_ah3_positive, 0)::BIGINT AS weeks_ah3_positive, p.ah3_max
FROM r LEFT JOIN p USING (country_code)
"""


def describe_sql(source: str, value: str, date: str, keys: str = "", min_max_type: str = "DOUBLE") -> str:
    """Descriptive statistics (biased moments, interpolated quartiles) of ``value`` in ``source``."""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
WITH v AS (SELECT {sel}{date} AS d, CAST({value} AS DOUBLE) AS x FROM ({source}) WHERE {value} IS NOT NULL),
m AS (SELECT {sel}count(*) AS n, min(d) AS first_week, max(d) AS last_week, avg(x) AS mean,
             quantile_cont(x, 0.5) AS median, stddev_pop(x) AS sd, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v {group}),
c AS (SELECT {sel}avg(power(x - mean, 2)) AS m2, avg(power(x - mean, 3)) AS m3, avg(power(x - mean, 4)) AS m4
      FROM v {'JOIN m USING (' + keys + ')' if keys else ', m'} {group})
SELECT {('m.' + keys + ', ') if keys else ''}n, first_week, last_week, mean, median, sd,
       CAST(mn AS {min_max_type}) AS min_value, CAST(mx AS {min_max_type}) AS max_value,
       CASE WHEN sd > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN sd > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis,
       q1, q3, q3 - q1 AS iqr
FROM m {'JOIN c USING (' + keys + ')' if keys else ', c'}
"""


SURVEILLANCE_DESCRIPTIVES_SQL = (
    describe_sql(WEEKLY_TOTALS_SQL, "ah3", "week_date", "country_code", "BIGINT")
    .replace("AS min_value", "AS min_ah3").replace("AS max_value", "AS max_ah3"))
