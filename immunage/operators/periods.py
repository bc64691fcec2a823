"""Periods of a series, found from its values.

A series has one value for each step of its calendar, so each is divided by one task; many series are divided
side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.functions.changepoints import best_breaks


def find_periods(df: DataFrame, value: str, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per period of each series: its number from 1, first and last date, and range, mean and count of values.

    NULL values are left out; a constant series is one period.
    """
    fields = [f for f in df.schema.fields if f.name in keys]
    out = T.StructType([*fields, *T.StructType.fromDDL(
        "period int, first_date date, last_date date, min_value double, max_value double, mean_value double, n bigint")])

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(date)
        values = rows[value].to_numpy(float)
        begins = best_breaks(values)
        ends = [*begins[1:], len(values)]
        parts = [values[a:b] for a, b in zip(begins, ends)]
        return pd.DataFrame({
            **{f.name: rows[f.name].iloc[0] for f in fields}, "period": np.arange(1, len(parts) + 1),
            "first_date": rows[date].iloc[begins].array, "last_date": rows[date].iloc[[b - 1 for b in ends]].array,
            "min_value": [p.min() for p in parts], "max_value": [p.max() for p in parts],
            "mean_value": [p.mean() for p in parts], "n": [len(p) for p in parts]})[out.fieldNames()]

    known = df.where(F.col(value).isNotNull()).select(*keys, date, F.col(value).cast("double").alias(value))
    return known.groupBy(*keys).applyInPandas(divide, out)
