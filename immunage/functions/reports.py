"""Column expressions for sectioned vaccine-effectiveness reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immunage.functions.parsing import ascii_lower

# Section headings, as lower-case prefixes of the trimmed first column.
SUBTYPE_PREFIXES = ("any influenza", "influenza a", "influenza b")
SUBGROUP_PREFIXES = ("all adults", "adults (aged", "older adults")
# Subgroup heading prefix -> canonical subgroup label, first match wins.
SUBGROUP_LABELS = (
    ("all adults (aged", "All adults (>=18y)"),
    ("adults (aged 18", "Adults 18-64y"),
    ("older adults (aged", "Older adults (>=65y)"),
)
# Age-subgroup slug rules for pivoted effectiveness columns, first match wins.
SLUG_ORDER = ("children", "adults_18_64", "older_adults", "all_adults")

_NUM = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
ESTIMATE_PATTERN = rf"^\s*({_NUM})\s*\(\s*({_NUM})\s*-\s*({_NUM})\s*\)"
FRACTION_PATTERN = r"^\s*(\d+)\s*/\s*(\d+)\s*\(\s*(\d+(?:\.\d+)?)\s*%\s*\)"


def heading_text(c) -> Column:
    """Trimmed first column with ASCII letters lower-cased; other characters as written."""
    return ascii_lower(F.trim(F.col(c) if isinstance(c, str) else c))


def _starts_any(t: Column, prefixes) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | t.startswith(p)
    return cond


def line_kind(t: Column) -> Column:
    return (F.when(_starts_any(t, SUBTYPE_PREFIXES), F.lit("subtype"))
            .when(_starts_any(t, SUBGROUP_PREFIXES), F.lit("subgroup"))
            .otherwise(F.lit("data")))


def subgroup_label(t: Column) -> Column:
    expr = F.lit(None).cast("string")
    for prefix, label in reversed(SUBGROUP_LABELS):
        expr = F.when(t.startswith(prefix), F.lit(label)).otherwise(expr)
    return expr


def setting(t: Column) -> Column:
    return F.when(t.contains("inpatient"), F.lit("Inpatient")).otherwise(F.lit("Outpatient"))


def _dashes(c: Column) -> Column:
    # en dash and em dash read as a hyphen
    return F.translate(c, "–—", "--")


def parse_estimate(c) -> Column:
    """``P (L-U)`` with en/em dashes and optional spaces -> struct(point, lower, upper).

    Text that does not start with the pattern (such as a lone dash) gives NULL fields.
    """
    t = _dashes(F.col(c) if isinstance(c, str) else c)
    ok = t.rlike(ESTIMATE_PATTERN)

    def part(i):
        return F.when(ok, F.regexp_extract(t, ESTIMATE_PATTERN, i).try_cast("double"))

    return F.struct(part(1).alias("point"), part(2).alias("lower"), part(3).alias("upper"))


def parse_fraction(c) -> Column:
    """``n/t (p%)`` -> struct(n, total, pct); all three NULL without the ``%``."""
    t = F.col(c) if isinstance(c, str) else c
    ok = t.rlike(FRACTION_PATTERN)

    def part(i, typ):
        return F.when(ok, F.regexp_extract(t, FRACTION_PATTERN, i).try_cast(typ))

    return F.struct(part(1, "bigint").alias("n"), part(2, "bigint").alias("total"),
                    part(3, "double").alias("pct"))


def subgroup_slug(c) -> Column:
    """Column-name suffix of an age subgroup, first match wins."""
    s = F.col(c) if isinstance(c, str) else c
    low = F.lower(s)
    return (F.when(low.contains("children"), F.lit("children"))
            .when(s.contains("18-64"), F.lit("adults_18_64"))
            .when(s.contains("65") | low.contains("older"), F.lit("older_adults"))
            .otherwise(F.lit("all_adults")))


def season_year(report_id) -> Column:
    """The four digits after ``ve_`` in a report id, as an int."""
    r = F.col(report_id) if isinstance(report_id, str) else report_id
    y = F.regexp_extract(r, r"ve_(\d{4})", 1)
    return F.when(y != "", y.cast("int"))
