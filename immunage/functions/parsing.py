"""Lenient text parsing and covariate encodings as native column expressions.

All of these stay inside whole-stage code generation; none raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Trimmed text read as a finite decimal number; anything else (NA, nan, '-', inf) is NULL."""
    t = F.trim(_col(c))
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def lenient_date(c) -> Column:
    """Date from text that starts ``yyyy-mm-dd`` (time or zone after it ignored) or is
    ``dd/mm/yyyy``; other text and NULL give NULL."""
    t = _col(c)
    iso = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2})", 1)
    dmy = F.regexp_extract(t, r"^(\d{2})/(\d{2})/(\d{4})$", 0)
    return F.coalesce(
        F.when(iso != "", F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date")),
        F.when(dmy != "", F.try_to_timestamp(dmy, F.lit("dd/MM/yyyy")).cast("date")),
    )


def sex_code(c) -> Column:
    """Trimmed ``male``/``Male`` -> 0, ``female``/``Female`` -> 1, anything else or NULL -> 0.5."""
    t = F.trim(_col(c))
    return (F.when(t.isin("male", "Male"), F.lit(0.0))
            .when(t.isin("female", "Female"), F.lit(1.0))
            .otherwise(F.lit(0.5)))


def disease_flag(c) -> Column:
    """NULL, or trimmed lower-case '', 'nan' or 'hc' -> 0 (healthy); any other text -> 1."""
    t = F.lower(F.trim(_col(c)))
    return F.when(_col(c).isNull() | t.isin("", "nan", "hc"), F.lit(0)).otherwise(F.lit(1))


def ascii_lower(c) -> Column:
    """Lower-case only the ASCII letters, leaving other characters as written."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
