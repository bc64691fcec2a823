"""Vaccine-effectiveness report jobs: line classes, tidy rows, levels, subgroup means, pivot.

A report is a sectioned file in which heading lines govern the data lines below them.  The
section state is carried down with running ``last(..., ignorenulls)`` windows partitioned by
report and ordered by line number, so many reports are parsed in parallel and one report is
one bounded window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunage.functions.reports import (
    SLUG_ORDER, heading_text, line_kind, parse_estimate, parse_fraction, season_year, setting,
    subgroup_label, subgroup_slug,
)
from immunage.operators.timeseries import monday_on_or_before
from immunage.sources.stages import StageStore, store_for
from immunage.sources.tables import read_table


def line_classes(lines: DataFrame) -> DataFrame:
    """Kind (subtype heading, subgroup heading or data), subgroup label and setting per line."""
    t = heading_text("network_setting")
    return (lines.filter(F.col("line_no") >= 1)
            .select("report_id", "line_no", line_kind(t).alias("kind"),
                    subgroup_label(t).alias("subgroup_label"), setting(t).alias("setting")))


def tidy_estimates(lines: DataFrame) -> DataFrame:
    """One row per parsed network estimate, with age group, subgroup and subtype carried down.

    A non-empty age group that differs from the current one sets group and subgroup; a
    subgroup heading then sets the subgroup; a subtype heading sets the subtype.  Data lines
    whose estimate does not parse give no row.
    """
    t = heading_text("network_setting")
    w = Window.partitionBy("report_id").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    age = F.trim(F.col("age_group"))
    body = (lines.filter(F.col("line_no") >= 1)
            .withColumn("__t", t)
            .withColumn("kind", line_kind(F.col("__t")))
            .withColumn("__label", subgroup_label(F.col("__t")))
            .withColumn("setting", setting(F.col("__t")))
            .withColumn("__age", F.when(age.isNotNull() & (age != ""), age)))
    body = body.withColumn("__prev_group", F.last("__age", ignorenulls=True).over(before))
    changed = F.col("__age").isNotNull() & (F.col("__prev_group").isNull()
                                            | (F.col("__age") != F.col("__prev_group")))
    body = (body.withColumn("__sub_event", F.coalesce(F.col("__label"), F.when(changed, F.col("__age"))))
            .withColumn("age_group", F.last("__age", ignorenulls=True).over(upto))
            .withColumn("age_subgroup", F.last("__sub_event", ignorenulls=True).over(upto))
            .withColumn("subtype", F.last(F.when(F.col("kind") == "subtype",
                                                 F.trim(F.col("network_setting"))), ignorenulls=True).over(upto)))
    data = (body.filter(F.col("kind") == "data")
            .withColumn("__est", parse_estimate("estimate_text"))
            .filter(F.col("__est.point").isNotNull())
            .withColumn("__pos", parse_fraction("positive_text"))
            .withColumn("__neg", parse_fraction("negative_text")))
    return data.select(
        "report_id", "line_no", "age_group", "age_subgroup", "subtype",
        F.trim(F.col("network_setting")).alias("network"), "setting",
        F.col("__est.point").alias("ve_point"), F.col("__est.lower").alias("ve_lower"),
        F.col("__est.upper").alias("ve_upper"),
        F.col("__pos.n").alias("n_pos_vaccinated"), F.col("__pos.total").alias("n_pos_total"),
        F.col("__pos.pct").alias("pct_pos_vaccinated"),
        F.col("__neg.n").alias("n_neg_vaccinated"), F.col("__neg.total").alias("n_neg_total"),
        F.col("__neg.pct").alias("pct_neg_vaccinated"))


def report_levels(tidy: DataFrame) -> DataFrame:
    """Distinct (report, subtype, subgroup) sections with their data row counts; NULL kept."""
    return tidy.groupBy("report_id", "subtype", "age_subgroup").agg(F.count(F.lit(1)).alias("n_rows"))


def by_age_subgroup(tidy: DataFrame, subtype_marker: str = "H3N2") -> DataFrame:
    """Unweighted mean effectiveness and network count per report and age subgroup."""
    return (tidy.filter(F.col("subtype").contains(subtype_marker) & F.col("age_subgroup").isNotNull())
            .groupBy("report_id", "age_subgroup")
            .agg(F.avg("ve_point").alias("ve_mean"), F.count(F.lit(1)).alias("n_networks")))


def season_pivot(by_group: DataFrame) -> DataFrame:
    """One row per report with one H3N2 effectiveness column per subgroup slug and its season
    window (1 October to 31 March of the next year).

    One aggregate per report: for each slug, the estimate of the greatest subgroup name with
    that slug (rows of other slugs have a NULL ordering, which ``max_by`` skips).
    """
    slugged = by_group.withColumn("slug", subgroup_slug("age_subgroup"))
    wide = slugged.groupBy("report_id").agg(*[
        F.max_by("ve_mean", F.when(F.col("slug") == s, F.col("age_subgroup"))).alias(s) for s in SLUG_ORDER])
    y = season_year("report_id")
    return wide.select(
        "report_id",
        F.make_date(y, F.lit(10), F.lit(1)).alias("season_start"),
        F.make_date(y + 1, F.lit(3), F.lit(31)).alias("season_end"),
        *[F.col(s).cast("double").alias(f"ve_h3n2_{s}") for s in SLUG_ORDER])


def weekly_estimates_on_mondays(ve_weekly: DataFrame) -> DataFrame:
    """Weekly estimates moved to the Monday that starts their week; repeats kept and counted."""
    moved = ve_weekly.select("week_ending", monday_on_or_before(F.col("week_ending")).alias("week_date"),
                             F.col("nd_weekly_estimate").alias("estimate"))
    counts = moved.groupBy("week_date").agg(F.count(F.lit(1)).alias("n_same_week"))
    return moved.join(counts, "week_date").select("week_ending", "week_date", "estimate", "n_same_week")


# ---------------------------------------------------------------------------------------------
# Named jobs


def ve_report_line_classes(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return line_classes(read_table(spark, data_dir, "ve_report_lines"))


def ve_report_tidy(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    """Tidy effectiveness table, written as a stage."""
    store = store_for(spark, "ve_report_tidy", store)
    return store.stage("ve_report_tidy", lambda: tidy_estimates(read_table(spark, data_dir, "ve_report_lines")))


def ve_report_levels(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return report_levels(ve_report_tidy(spark, data_dir, store))


def ve_by_age_subgroup(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return by_age_subgroup(ve_report_tidy(spark, data_dir, store))


def ve_season_pivot(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    store = store_for(spark, "ve_season_pivot", store)
    return store.stage("ve_season_pivot", lambda: season_pivot(ve_by_age_subgroup(spark, data_dir, store)))


def ve_weekly_on_mondays(spark: SparkSession, data_dir: str, store: StageStore | None = None) -> DataFrame:
    return weekly_estimates_on_mondays(read_table(spark, data_dir, "ve_weekly"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) stating what the report jobs return.

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_EST = rf"^\s*({_NUMBER})\s*\(\s*({_NUMBER})\s*-\s*({_NUMBER})\s*\)"
_FRAC = r"^\s*([0-9]+)\s*/\s*([0-9]+)\s*\(\s*([0-9]+(?:\.[0-9]+)?)\s*%\s*\)"

LINE_CLASSES_SQL = f"""
WITH l AS (SELECT *, translate(trim(network_setting), '{_UPPER}', '{_LOWER}') AS t
           FROM ve_report_lines WHERE line_no >= 1)
SELECT report_id, line_no,
       CASE WHEN starts_with(t, 'any influenza') OR starts_with(t, 'influenza a') OR starts_with(t, 'influenza b')
            THEN 'subtype'
            WHEN starts_with(t, 'all adults') OR starts_with(t, 'adults (aged') OR starts_with(t, 'older adults')
            THEN 'subgroup' ELSE 'data' END AS kind,
       CASE WHEN starts_with(t, 'all adults (aged') THEN 'All adults (>=18y)'
            WHEN starts_with(t, 'adults (aged 18') THEN 'Adults 18-64y'
            WHEN starts_with(t, 'older adults (aged') THEN 'Older adults (>=65y)' END AS subgroup_label,
       CASE WHEN contains(t, 'inpatient') THEN 'Inpatient' ELSE 'Outpatient' END AS setting
FROM l
"""

TIDY_SQL = f"""
WITH k AS (
  SELECT l.*, c.kind, c.subgroup_label, c.setting,
         CASE WHEN trim(l.age_group) <> '' THEN trim(l.age_group) END AS age
  FROM ve_report_lines l JOIN ({LINE_CLASSES_SQL}) c USING (report_id, line_no)),
p AS (SELECT *, last_value(age IGNORE NULLS) OVER (PARTITION BY report_id ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_group FROM k),
q AS (SELECT *, coalesce(subgroup_label, CASE WHEN age IS NOT NULL AND (prev_group IS NULL OR age <> prev_group)
                                              THEN age END) AS sub_event FROM p),
r AS (SELECT *, last_value(age IGNORE NULLS) OVER w AS cur_group,
             last_value(sub_event IGNORE NULLS) OVER w AS age_subgroup,
             last_value(CASE WHEN kind = 'subtype' THEN trim(network_setting) END IGNORE NULLS) OVER w AS subtype
      FROM q WINDOW w AS (PARTITION BY report_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
e AS (SELECT *, replace(replace(estimate_text, '–', '-'), '—', '-') AS est FROM r WHERE kind = 'data')
SELECT report_id, line_no, cur_group AS age_group, age_subgroup, subtype, trim(network_setting) AS network, setting,
       TRY_CAST(regexp_extract(est, '{_EST}', 1) AS DOUBLE) AS ve_point,
       TRY_CAST(regexp_extract(est, '{_EST}', 2) AS DOUBLE) AS ve_lower,
       TRY_CAST(regexp_extract(est, '{_EST}', 3) AS DOUBLE) AS ve_upper,
       CASE WHEN regexp_matches(positive_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(positive_text, '{_FRAC}', 1) AS BIGINT) END AS n_pos_vaccinated,
       CASE WHEN regexp_matches(positive_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(positive_text, '{_FRAC}', 2) AS BIGINT) END AS n_pos_total,
       CASE WHEN regexp_matches(positive_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(positive_text, '{_FRAC}', 3) AS DOUBLE) END AS pct_pos_vaccinated,
       CASE WHEN regexp_matches(negative_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(negative_text, '{_FRAC}', 1) AS BIGINT) END AS n_neg_vaccinated,
       CASE WHEN regexp_matches(negative_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(negative_text, '{_FRAC}', 2) AS BIGINT) END AS n_neg_total,
       CASE WHEN regexp_matches(negative_text, '{_FRAC}') THEN TRY_CAST(regexp_extract(negative_text, '{_FRAC}', 3) AS DOUBLE) END AS pct_neg_vaccinated
FROM e WHERE regexp_matches(est, '{_EST}')
"""

LEVELS_SQL = f"""
SELECT report_id, subtype, age_subgroup, count(*) AS n_rows FROM ({TIDY_SQL}) GROUP BY report_id, subtype, age_subgroup
"""

BY_AGE_SUBGROUP_SQL = f"""
SELECT report_id, age_subgroup, avg(ve_point) AS ve_mean, count(*) AS n_networks
FROM ({TIDY_SQL}) WHERE contains(subtype, 'H3N2') AND age_subgroup IS NOT NULL
GROUP BY report_id, age_subgroup
"""

SEASON_PIVOT_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN contains(lower(age_subgroup), 'children') THEN 'children'
                 WHEN contains(age_subgroup, '18-64') THEN 'adults_18_64'
                 WHEN contains(age_subgroup, '65') OR contains(lower(age_subgroup), 'older') THEN 'older_adults'
                 ELSE 'all_adults' END AS slug
  FROM ({BY_AGE_SUBGROUP_SQL})),
p AS (SELECT report_id, slug, arg_max(ve_mean, age_subgroup) AS ve FROM s GROUP BY report_id, slug),
y AS (SELECT *, TRY_CAST(nullif(regexp_extract(report_id, 've_([0-9]{{4}})', 1), '') AS INTEGER) AS yr FROM p)
SELECT report_id, make_date(yr, 10, 1) AS season_start, make_date(yr + 1, 3, 31) AS season_end,
       max(ve) FILTER (WHERE slug = 'children') AS ve_h3n2_children,
       max(ve) FILTER (WHERE slug = 'adults_18_64') AS ve_h3n2_adults_18_64,
       max(ve) FILTER (WHERE slug = 'older_adults') AS ve_h3n2_older_adults,
       max(ve) FILTER (WHERE slug = 'all_adults') AS ve_h3n2_all_adults
FROM y GROUP BY report_id, yr
"""

WEEKLY_ON_MONDAYS_SQL = """
SELECT week_ending, date_trunc('week', week_ending)::DATE AS week_date, nd_weekly_estimate AS estimate,
       count(*) OVER (PARTITION BY date_trunc('week', week_ending)) AS n_same_week
FROM ve_weekly
"""
